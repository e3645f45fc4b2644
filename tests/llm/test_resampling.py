"""Importance resampling against a plain version of the same rule."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from recoflow.llm import resampling
from recoflow.llm.common import read_raw
from recoflow.llm.resampling import draw_highest, feature_buckets, nth_highest, resample, weighted_median
from tests.llm.samples import odd_rows, table, text

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(t, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain(rows, target, longest=1):
    own = [(i, *features(t, longest)) for i, t in rows]
    s = Counter(b for _, _, f in own for b in f)
    t = Counter(b for x in target for b in features(x, longest)[1])
    total, wanted = s.total() + 10_000, t.total() + 10_000
    found = []
    for i, n, f in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in f)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = Counter()
    drawn = {id(r): k for k, r in enumerate(able[:len(able) * 10 // 100], 1)}
    for r in found:
        ranks[(r[0], *r[2:], drawn.get(id(r)))] += 1
    return ranks


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_version(spark, small_dir, longest):
    docs, items = (read_raw(spark, small_dir, t) for t in ("documents", "benchmark"))
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in items.collect()], longest)
    assert Counter(map(tuple, resample(docs, items, longest=longest).collect())) == want


def test_odd_rows_and_no_rows(spark):
    rows = odd_rows() + [(i, text(i, 25)) for i in range(50, 90)]
    docs, target = table(spark, rows), table(spark, [(1, text(60, 40)), (2, None)])
    assert Counter(map(tuple, resample(docs, target).collect())) == plain(rows, [text(60, 40), None])
    assert resample(docs.limit(0), target).collect() == []
    assert len(resample(docs, target.limit(0)).collect()) == len(rows)


def test_long_texts_are_read_in_pieces(monkeypatch):
    t = (text(3, 400) + " É!x,, ").encode()
    whole = [b for found, _ in feature_buckets(t, 3, 10_000) for b in found]
    monkeypatch.setattr(resampling, "_PIECE", 50)
    parts = list(feature_buckets(t, 3, 10_000))
    assert len(parts) > 20
    assert Counter(b for found, _ in parts for b in found) == Counter(whole)


def test_nth_highest_with_ties(spark):
    draw = random.Random(4)
    for values in ([5], [1] * 50, [draw.randrange(40) for _ in range(500)], [draw.randrange(-10 ** 12, 10 ** 12) for _ in range(3000)]):
        rows = spark.createDataFrame([(v,) for v in values], "value bigint").repartition(7)
        for n in {1, len(values), (len(values) + 1) // 3 or 1}:
            want = sorted(values, reverse=True)[n - 1]
            assert nth_highest(rows, n) == (want, sum(v > want for v in values))
    with pytest.raises(ValueError):
        nth_highest(rows, 0)


def test_weighted_median_splits_sizes():
    assert weighted_median([(1, 1), (9, 1), (5, 3)]) == 5
    assert weighted_median([(7, 2)]) == 7


def test_rows_equal_in_the_first_column_are_told_apart(spark):
    rows = [(1, i) for i in range(30)] + [(2, i) for i in range(3)]
    found = draw_highest(spark.createDataFrame(rows, "a bigint, b bigint"), 8, ["a", "b"]).collect()
    assert sorted(map(tuple, found)) == sorted(rows, reverse=True)[:8][::-1]
