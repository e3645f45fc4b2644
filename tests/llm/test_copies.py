"""Exact and near copies, against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from recoflow.llm.common import keep_rows, read_raw
from recoflow.llm.components import components
from recoflow.llm.exact import find_copies, split_buckets
from recoflow.llm.near import BANDS, ROWS, least_matches, similarity_join
from tests.llm.samples import odd_rows, table, text, words

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(t, width=5):
    w = (t or "").translate(UPPER).split()
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset()


def brute_classes(rows, threshold=0.8):
    """(class, links) by row number, from all pairs."""
    sets = [grams(t) for _, t in rows]
    label, links = list(range(len(rows))), Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a == sets[j] or len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label, links


def check_near(rows, found):
    label, links = brute_classes(rows)
    ids = [i for i, _ in rows]
    want = {i: (min((ids[k] for k in range(len(ids)) if label[k] == label[n] and ids[k] is not None), default=None),
                links[n]) for n, i in enumerate(ids)}
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == want
    assert sum(r.kept for r in found) == len(set(label))


def near_rows():
    draw = random.Random(5)
    rows = [(i, text(i, draw.randint(1, 80))) for i in range(60)]
    base = words(900, 120)
    for i in range(100, 160):  # a chain of versions, each changed a little more
        base = base.copy()
        base[draw.randrange(len(base))] = f"new{i}"
        rows.append((i, " ".join(base)))
    return rows + [(200, rows[3][1].upper()), (201, rows[3][1]), (202, ""), (203, None)]


@pytest.mark.parametrize("block_rows", [1000, 13])
def test_near_copies_equal_all_pairs(spark, block_rows):
    rows = near_rows()
    check_near(rows, similarity_join(table(spark, rows), block_rows=block_rows).collect())


def test_near_copies_of_a_real_table(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents")
    check_near([(r.doc_id, r.text) for r in docs.collect()], similarity_join(docs).collect())


def test_posterior_keeps_pairs_that_may_reach_the_threshold():
    least = least_matches(0.8, 1e-6)
    draws = np.random.default_rng(1).binomial(256, 0.8, 100_000)
    assert (draws >= least[256]).all()
    assert least[256] > 100  # dissimilar pairs are dropped


def test_pairs_at_the_threshold_share_a_band():
    equal = np.random.default_rng(2).random((50_000, BANDS, ROWS), dtype=np.float32) < 0.8
    assert equal.all(axis=2).any(axis=1).all()
    assert (1 - 0.8 ** ROWS) ** BANDS < 1e-6


def brute_exact(rows):
    same = {}
    for i, t in rows:
        same.setdefault((t or "").translate(UPPER), []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in same.items()}
    return sorted(((i, best[k := (t or "").translate(UPPER)], len(same[k]),
                    hashlib.sha256(k.encode()).hexdigest()) for i, t in rows), key=str)


def test_exact_copies_equal_brute_force(spark, odd_dir):
    docs = read_raw(spark, odd_dir, "documents")
    for table_, rows in ((docs, [(r.doc_id, r.text) for r in docs.collect()]), (table(spark, odd_rows()), odd_rows())):
        found = find_copies(table_, capacity=20).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == brute_exact(rows)
        kept = Counter(r.text_sha256 for r in found if r.kept)
        assert set(kept.values()) == {1} and len(kept) == len({r.text_sha256 for r in found})


def test_buckets_split_until_none_is_overfull():
    cells = {c: 10 for c in range(64)} | {5: 1000}
    found = split_buckets(cells, 6, 50)
    sizes = Counter()
    for c, b in found.items():
        sizes[b] += cells[c]
    assert set(found) == set(cells)
    assert all(n <= 50 for b, n in sizes.items() if b != found[5])
    assert split_buckets({}, 6, 50) == {}


def test_odd_rows_and_empty_tables(spark):
    docs = table(spark, odd_rows())
    assert similarity_join(docs).count() == len(odd_rows())
    for find in (find_copies, similarity_join):
        rest = keep_rows(docs, find(docs))
        assert rest.columns == docs.columns
        assert Counter(r.text for r in rest.collect()).most_common(1)[0][1] == 1
        assert find(docs.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100)]
    star = [(500, i) for i in range(501, 600)]
    found = dict(tuple(r) for r in components(
        spark.createDataFrame([*path, *star, (7, 7)], "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 600), 500)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


