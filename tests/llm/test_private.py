"""Personal data spans, against the plain patterns.  All addresses and numbers here are made up."""

import random
import re
import time

from recoflow.llm import private
from tests.llm.samples import odd_rows, table

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def check_digit(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    keep = {"email": (EMAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and check_digit(digits(m))),
            "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15)}
    return [(k, *m.span()) for k, (pattern, good) in keep.items() for m in pattern.finditer(text) if good(m)]


def test_equals_plain_patterns_on_random_texts():
    draw = random.Random(4)
    pieces = ["a", "B", ".", "@", "-", " ", "1", "25", "0", "7", "+4", "(", ")", "a.b@c.d", "10.0.0.1", "é", "\U0001f600",
              "4111 1111 1111 1111", "+49 30 1234567", "\n", "%", "5500-0000-0000-0004"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        assert [s[:3] for s in private.spans(text) if s[0] != "iban"] == plain(text), text


def test_account_numbers_and_context():
    text = "My IBAN: GB82 WEST 1234 5698 7654 32 THANKS, not GB83 WEST 1234 5698 7654 32."
    (kind, start, end, score), = [s for s in private.spans(text) if s[0] == "iban"]
    assert text[start:end] == "GB82 WEST 1234 5698 7654 32" and score == 1.0
    near, far = private.spans("server 10.0.0.1")[0][3], private.spans("version 10.0.0.1")[0][3]
    assert near > 0.5 > far


def test_long_runs_take_linear_time():
    start = time.process_time()
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " " * 300_000, "1 " * 150_000):
        private.spans(text)
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    rows = private.find_private(table(spark, [*odd_rows(), (50, "x@y.zz")])).collect()
    assert len(rows) == len(odd_rows()) + 1
    assert [(r.doc_id, r.spans[0].kind, r.spans[0].end) for r in rows if r.spans] == [(50, "email", 6)]
    assert private.find_private(table(spark, [])).collect() == []
