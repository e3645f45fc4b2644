"""Packed sequences give every document back."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from recoflow.llm.common import read_raw
from recoflow.llm.packing import hilbert_key, pack
from tests.llm.samples import odd_rows, table

FOLDER = os.environ["TOKENIZER_DIR"]


def check(docs, length):
    pieces = pack(docs, FOLDER, length).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = sorted(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,) for r in docs.collect())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.start, p.length, p.doc_tokens, np.frombuffer(p.ids, "<u2")))
    rebuilt, open_ids, sizes = [], [], []
    for number in range(len(sequences)):  # pieces of a document follow each other
        at = 0
        for offset, start, size, total, ids in sorted(sequences[number], key=lambda p: p[0]):
            assert offset == at and size == len(ids) > 0 and start == len(open_ids)
            at += size
            open_ids.extend(ids.tolist())
            if len(open_ids) == total:
                rebuilt.append(tuple(open_ids))
                open_ids = []
        sizes.append(at)
    assert sorted(rebuilt) == want
    assert all(s <= length and s & (s - 1) == 0 for s in sizes)  # no padding is needed


def test_round_trip(spark, small_dir, odd_dir):
    check(read_raw(spark, small_dir, "documents"), 2048)
    check(table(spark, odd_rows()), 64)
    check(table(spark, [(1, "one <|endoftext|> two<|endoftext|><|endoftext|>\n"), (2, "<|endoftext|>"), (3, "<|endoftext|")]), 8)
    check(read_raw(spark, odd_dir, "documents"), 256)
    assert pack(table(spark, []), FOLDER).collect() == []


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    for axes in (2, 3):
        cells = np.stack(np.meshgrid(*[side] * axes), axis=-1).reshape(-1, axes)
        keys = hilbert_key(cells, bits=3)
        assert sorted(keys) == list(range(8 ** axes))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
