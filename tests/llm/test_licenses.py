"""Licence notices among ordinary paragraphs."""

from recoflow.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.samples import odd_rows, table, text


def test_finds_each_family_and_its_paragraph(spark):
    notices = [(f, t) for f, ts in TEMPLATES.items() for t in ts]
    rows = [(i, f"{text(i, 30)}\n{text(i + 500, 20)}\n{t}\n{text(i + 900, 9)}") for i, (_, t) in enumerate(notices)]
    clean = [(1000 + i, "\n".join(text(3000 + 5 * i + k, 25) for k in range(5))) for i in range(300)]
    found = [r for r in scan_licenses(table(spark, rows + clean)).collect() if r.confirmed]
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 2, f) for i, (f, _) in enumerate(notices)}
    assert all(r.notice == notices[r.doc_id][1] for r in found)


def test_finds_notices_wrapped_in_comments(spark):
    notices = {
        "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated "
                "documentation files (the \"Software\"), to deal", "in the Software without restriction, including without limitation the rights",
                "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell", "copies of the Software."],
        "GPL": ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
                "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."],
        "Apache": ["Licensed under the Apache License, Version 2.0 (the \"License\");", "you may not use this file except in compliance with the License.",
                   "You may obtain a copy of the License at"],
    }
    marks = {"MIT": " * ", "GPL": "# ", "Apache": "// "}
    rows = [(i, "\n".join([marks[f] + text(i, 6), marks[f].rstrip(), *[marks[f] + x for x in lines], marks[f].rstrip(), text(i + 50, 30)]))
            for i, (f, lines) in enumerate(notices.items())]
    clean = [(1000 + i, "\n".join(text(3000 + 5 * i + k, 25) for k in range(5))) for i in range(300)]
    found = scan_licenses(table(spark, rows + clean)).where("confirmed").collect()
    assert sorted((r.doc_id, r.family, r.paragraph) for r in found) == [(i, f, 2) for i, f in enumerate(notices)]
    assert [r.notice for r in found if r.family == "GPL"] == ["\n".join("# " + x for x in notices["GPL"])]


def test_odd_rows(spark):
    assert [r for r in scan_licenses(table(spark, odd_rows())).collect() if r.confirmed] == []
    assert scan_licenses(table(spark, [])).collect() == []
