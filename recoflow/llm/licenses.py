"""Find licence notices with a trained paragraph classifier and compare them with templates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import slices, text_bytes, text_hash
from recoflow.llm.words import LOWER, PUNCTUATION, bytes_and_offsets, find_words, hash_places, mix

#: Notices of common public licences, by family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause", "Licensed under the BSD 3-Clause License.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "Licensed under the MIT License.", "Released under the MIT license.", "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Proprietary": [
        "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
        "All rights reserved.",
    ],
}
FAMILIES = list(TEMPLATES)
WIDTHS = (1, 2, 3)
_FILTER_BITS = 18


@dataclass
class Paragraphs:
    """Lines or blocks of lines of a batch of texts: bounds in the joined bytes, text, and features."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    words: np.ndarray
    rows: np.ndarray  # paragraph of each feature
    grams: np.ndarray  # hash of each feature

    @classmethod
    def of(cls, texts: pa.Array, known: np.ndarray | None = None, blocks: bool = False) -> Paragraphs:
        """Word n-grams by line, each once; only those in ``known`` (a table by leading bits) if given.

        With ``blocks``, a paragraph goes on to the next line without a word, which may hold comment marks.
        """
        data, offsets = bytes_and_offsets(texts)
        breaks = np.flatnonzero(data == 10) + 1
        start = np.unique(np.concatenate([offsets[:-1], breaks]))
        start = start[start < len(data)]
        places = find_words(data, np.append(start, len(data)), PUNCTUATION)
        hashes = hash_places(LOWER[data], places)
        owner = np.searchsorted(start, places.starts, side="right") - 1
        if blocks and len(start):
            after_gap = np.append(True, np.bincount(owner, minlength=len(start))[:-1] == 0)
            start = start[after_gap | np.isin(start, offsets[:-1])]
            owner = np.searchsorted(start, places.starts, side="right") - 1
        end = np.append(start[1:], len(data))
        rows, grams = [], []
        for width in WIDTHS:
            n = max(0, len(hashes) - width + 1)
            total = np.full(n, width, dtype=np.uint64)
            for k in range(width):
                total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
            total = mix(total)
            keep = owner[:n] == owner[len(hashes) - n:] if n else np.zeros(0, dtype=bool)
            if known is not None:
                keep &= known[total >> np.uint64(64 - _FILTER_BITS)]
            rows.append(owner[:n][keep])
            grams.append(total[keep])
        pairs = np.unique(np.rec.fromarrays([np.concatenate(rows), np.concatenate(grams)], names="row,gram"))
        return cls(start, end, np.searchsorted(offsets, start, side="right") - 1,
                   np.bincount(owner, minlength=len(start)), pairs["row"], pairs["gram"])


@dataclass
class Classifier:
    """Sparse logistic regression over the n-grams of the templates; the last class is "no licence"."""

    grams: np.ndarray  # sorted
    weights: np.ndarray  # (grams + 2, families + 1): last but one for the share of unknown words, last the bias
    temperature: float
    templates: list[tuple[int, np.ndarray]]  # family and n-grams of each template

    def known(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, dtype=bool)
        table[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        return table

    def matched(self, found: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
        """(paragraph, n-gram number) of each known feature."""
        at = np.minimum(np.searchsorted(self.grams, found.grams), len(self.grams) - 1)
        hit = self.grams[at] == found.grams
        return found.rows[hit], at[hit]

    def probabilities(self, found: Paragraphs) -> np.ndarray:
        rows, at = self.matched(found)
        logits = np.repeat(self.weights[-1:], len(found.start), axis=0) + np.outer(
            _unknown(found, rows, at, self.grams), self.weights[-2])
        size = np.sqrt(np.maximum(1, np.bincount(rows, minlength=len(found.start))))
        np.add.at(logits, rows, self.weights[at] / size[rows, None])
        logits = logits / self.temperature
        p = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return p / p.sum(axis=1, keepdims=True)

    def similarity(self, grams: np.ndarray, family: int) -> float:
        """The largest share of a template of ``family`` that the n-grams of a paragraph hold."""
        return max(np.isin(own, grams).mean() for f, own in self.templates if f == family)


def _unknown(found: Paragraphs, rows: np.ndarray, at: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """1 less the share of a paragraph's places that known n-grams could fill."""
    places = np.maximum(1, len(WIDTHS) * found.words)
    return 1 - np.minimum(1, np.bincount(rows, minlength=len(found.start)) / places)


def _as_texts(lines: list[str]) -> pa.Array:
    return pa.array([x.encode() for x in lines], pa.binary())


def train_classifier(others: list[str], copies: int = 40, steps: int = 250, seed: int = 5) -> Classifier:
    """Train on varied copies of the templates and on ``others``, paragraphs of a corpus.

    Copies lose some words, and some get words of other paragraphs around them.  A paragraph of ``others`` that
    holds over half of a template isn't used as an example without a licence.  The temperature that makes the
    probabilities fit is chosen on a fifth of the examples, which training doesn't see.
    """
    draw = np.random.default_rng(seed)
    flat = [(f, t) for f, name in enumerate(FAMILIES) for t in TEMPLATES[name]]
    own = Paragraphs.of(_as_texts([t for _, t in flat]))
    templates = [(f, own.grams[own.rows == i]) for i, (f, _) in enumerate(flat)]
    model = Classifier(np.unique(own.grams), np.zeros((0, 0)), 1.0, templates)

    filler = [w for line in others[:500] for w in line.split()] or ["text"]
    lines, label = [], []
    for f, t in flat:
        for i in range(copies):
            words = [w for w in t.split() if i == 0 or draw.random() > 0.05] or t.split()
            if i % 3 == 2:
                extra = draw.choice(filler, 2 * int(draw.integers(1, 15))).tolist()
                words = extra[::2] + words + extra[1::2]
            lines.append(" ".join(words))
            label.append(f)
    noise = Paragraphs.of(_as_texts([" ".join(x.split()) for x in others]), model.known())
    rows, at = model.matched(noise)
    texts = noise.text[rows]
    held = {int(i) for i in np.unique(texts) if max(
        np.isin(own, model.grams[at[texts == i]]).mean() for _, own in templates) > 0.5}
    clean = [x for i, x in enumerate(others) if i not in held and x.strip()]
    lines += [" ".join(x.split()) for x in clean] or ["text"]
    label = np.array(label + [len(FAMILIES)] * (len(lines) - len(label)))

    found = Paragraphs.of(_as_texts(lines))
    rows, at = model.matched(found)
    x = np.zeros((len(lines), len(model.grams) + 2), dtype=np.float32)
    x[rows, at] = 1
    x /= np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))
    x[:, -2], x[:, -1] = _unknown(found, rows, at, model.grams), 1
    test = draw.random(len(lines)) < 0.2
    w, speed = np.zeros((x.shape[1], len(FAMILIES) + 1), dtype=np.float32), 0.0
    a, target = x[~test], np.eye(len(FAMILIES) + 1, dtype=np.float32)[label[~test]]
    weight = (1 / np.bincount(label, minlength=len(FAMILIES) + 1).clip(1))[label[~test]][:, None].astype(np.float32)
    weight /= weight.sum()
    for _ in range(steps):
        p = np.exp(a @ w)
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 4.0 * (a.T @ ((p - target) * weight) + 1e-5 * w)
        w += speed
    logits = x[test] @ w

    def loss(temperature: float) -> float:
        z = logits / temperature
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), label[test]]).mean()) if len(z) else 0.0

    model.weights, model.temperature = w, min((0.5, 0.7, 1.0, 1.4, 2.0), key=loss)
    return model


def scan_licenses(docs: DataFrame, most_examples: int = 2_500, most_chars: int = 2_000, least: float = 0.5) -> DataFrame:
    """Find the licence notices of every text, whether on one line or wrapped over several.

    Returns one row for each notice: doc_id, paragraph (the number of its first line in the text, from 0), family,
    probability, similarity (share of the nearest template's n-grams that it holds), confirmed (at least ``least``),
    notice (its lines) and text_key.  The classifier judges single lines and blocks of lines up to an empty one, comment
    marks aside, and must prefer a family to "no licence".  A block counts where it is confirmed and nearer to a
    template than each of its lines; lines that aren't confirmed are left out beside one that is.  Null and
    empty texts have no notice, null ids are returned as such, repeated rows each give their rows, further columns
    are not read, and no rows give no rows.

    The classifier is trained on the templates and on one line (its first ``most_chars`` characters) of each of about
    ``most_examples`` documents, chosen by a hash of id and text, so that copies count like other documents.
    N-grams that no template has carry no weight, so a paragraph costs little unless it holds some.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"),
                       text_bytes().alias("_bytes"))
    share = min(1.0, most_examples / max(1, docs.count()))
    lines = F.split("text", "\n")
    luck = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    chosen = docs.where("text <> ''").where(luck < int(share * 1_000_000)).select(F.substring(
        F.element_at(lines, (F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.size(lines)) + 1).cast("int")), 1, most_chars))
    model = docs.sparkSession.sparkContext.broadcast(train_classifier(sorted(r[0] for r in chosen.collect())))
    return rows.mapInArrow(_scan(lambda: model.value, least),
                           "doc_id bigint, paragraph bigint, family string, probability double, similarity double, "
                           "confirmed boolean, notice string, text_key bigint")


def _scan(model: Callable[[], Classifier], least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model().known()
        for batch in (part for whole in batches for part in slices(whole, "_bytes")):
            yield _notices(batch, model(), known, least)
    return run


def _judge(found: Paragraphs, model: Classifier) -> dict[int, tuple[float, str, float]]:
    """Similarity, family and probability of each paragraph that looks like a notice."""
    p = model.probabilities(found)
    best = p.argmax(axis=1) if len(p) else np.zeros(0, dtype=np.int64)
    judged = {}
    for i in np.flatnonzero(best < len(FAMILIES)).tolist():
        low, high = np.searchsorted(found.rows, [i, i + 1])
        judged[i] = float(model.similarity(found.grams[low:high], best[i])), FAMILIES[best[i]], float(p[i, best[i]])
    return judged


def _notices(batch: pa.RecordBatch, model: Classifier, known: np.ndarray, least: float) -> pa.RecordBatch:
    texts = batch.column("_bytes")
    lines, blocks = Paragraphs.of(texts, known), Paragraphs.of(texts, known, blocks=True)
    by_block: dict[int, dict] = {}
    for i, judged in _judge(lines, model).items():
        by_block.setdefault(int(np.searchsorted(blocks.start, lines.start[i], side="right")) - 1, {})[i, i] = judged
    for b, judged in _judge(blocks, model).items():
        own = by_block.setdefault(b, {})
        if judged[0] >= least and judged[0] > max((x[0] for x in own.values()), default=0):
            low, high = np.searchsorted(lines.start, [blocks.start[b], blocks.end[b]])
            by_block[b] = {(int(low), int(low + np.flatnonzero(lines.words[low:high])[-1])): judged}
    data, _ = bytes_and_offsets(texts)
    first = np.searchsorted(lines.text, np.arange(len(texts)))
    out = []
    for _, own in sorted(by_block.items()):
        confirmed = any(x[0] >= least for x in own.values())
        for (i, j), (near, family, p) in own.items():
            if near >= least or not confirmed:
                notice = bytes(data[lines.start[i]:lines.end[j]]).decode().rstrip("\n")
                out.append((lines.text[i], i - first[lines.text[i]], family, p, near, near >= least, notice))
    text, *rest = zip(*out) if out else [()] * 7
    text = pa.array(text, pa.int64())
    types = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(text), *(pa.array(x, t) for x, t in zip(rest, types)), batch.column("text_key").take(text)],
        names=["doc_id", "paragraph", "family", "probability", "similarity", "confirmed", "notice", "text_key"])
