"""Top-k scoring against a brute-force search, on both plans, with ties and exclusions."""

from __future__ import annotations

import numpy as np
import pytest

from recoflow.operators.topk import best_items, by_length, top_k_by_dot


def _brute(users, items, seen, k):
    out = {}
    for uid, uf in users:
        rows = []
        for iid, itf in items:
            if iid in seen.get(uid, set()):
                continue
            rows.append((-float(np.dot(np.asarray(uf, dtype=np.float64),
                                       np.asarray(itf, dtype=np.float64))), iid))
        rows.sort()
        out[uid] = [(iid, -s) for s, iid in rows[:k]]
    return out


@pytest.mark.parametrize("max_items,block", [(10_000, 4096), (17, 5)])
def test_top_k_matches_brute_force(spark, max_items, block):
    rng = np.random.default_rng(7)
    # Made-up factors; items 0-9 share one vector and items 10-14 another, so ties occur.
    shared_a, shared_b = rng.normal(size=4).astype(np.float32), rng.normal(size=4).astype(np.float32)
    items = []
    for i in range(60):
        v = shared_a if i < 10 else shared_b if i < 15 else rng.normal(size=4).astype(np.float32)
        items.append((i * 3 + 1, [float(x) for x in v]))
    users = [(u, [float(x) for x in rng.normal(size=4).astype(np.float32)]) for u in range(23)]
    seen = {u: {items[j][0] for j in rng.choice(60, size=u % 7 * 8, replace=False)} for u, _ in users}
    seen[0] = {iid for iid, _ in items}          # everything seen: no rows
    seen[1] = {iid for iid, _ in items[:55]}      # fewer candidates than k
    udf = spark.createDataFrame(users, "user_id bigint, features array<float>")
    idf = spark.createDataFrame(items, "item_id bigint, features array<float>")
    sdf = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s],
                                "user_id bigint, item_id bigint")
    got = top_k_by_dot(udf, idf, 8, exclude=sdf, max_broadcast_items=max_items,
                       users_per_block=block).collect()
    want = _brute(users, items, seen, 8)
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["item_id"], r["score"]))
    for uid, expected in want.items():
        rows = sorted(by_user.get(uid, []))
        assert [r[0] for r in rows] == list(range(1, len(expected) + 1))
        assert [r[1] for r in rows] == [e[0] for e in expected]
        for (_, _, s), (_, e) in zip(rows, expected):
            assert abs(s - e) <= 1e-9 * max(1.0, abs(e))
    assert 0 not in by_user
    assert len(by_user[1]) == 5


def test_blocks_of_users_meet_all_items_in_many_tasks(spark):
    rng = np.random.default_rng(5)  # made-up factors
    users, items = ([(i, rng.normal(size=3).astype(np.float32).tolist()) for i in range(n)] for n in (60, 90))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = top_k_by_dot(spark.createDataFrame(users, "user_id bigint, features array<float>"),
                           spark.createDataFrame(items, "item_id bigint, features array<float>"), 4, max_broadcast_items=25,
                           users_per_block=9).collect()
    finally:
        spark.conf.set(setting, before)
    want = {(u, rank, i) for u, best in _brute(users, items, {}, 4).items() for rank, (i, _) in enumerate(best, 1)}
    assert len(got) == len(want) and {(r["user_id"], r["rank"], r["item_id"]) for r in got} == want


def test_top_k_without_exclusion(spark):
    users = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    items = [(10, [1.0, 1.0]), (11, [2.0, 0.0]), (12, [0.0, 3.0]), (13, [1.0, 1.0])]
    got = top_k_by_dot(spark.createDataFrame(users, "user_id bigint, features array<float>"),
                       spark.createDataFrame(items, "item_id bigint, features array<float>"), 2)
    rows = sorted((r["user_id"], r["rank"], r["item_id"]) for r in got.collect())
    assert rows == [(1, 1, 11), (1, 2, 10), (2, 1, 12), (2, 2, 10)]


@pytest.mark.parametrize("block", [1, 7, 64, 5000])
def test_items_too_short_to_enter_a_list_are_skipped(block):
    rng = np.random.default_rng(3)
    # Made-up factors of very different lengths; every item comes twice, so that all scores tie.
    factors = np.repeat(rng.normal(size=(1000, 6)) * rng.pareto(1.5, size=(1000, 1)), 2, axis=0)
    ids = rng.permutation(2000).astype(np.int64)
    users = rng.normal(size=(40, 6))
    users[0] = 0
    seen = [None if u % 3 else np.sort(rng.choice(2500, 300, replace=False)) for u in range(40)]
    found, scored = best_items(users, seen, by_length(ids, factors), 10, block)
    for u, (got, scores) in enumerate(found):
        exact = (factors * users[u]).sum(axis=1)
        free = ~np.isin(ids, [] if seen[u] is None else seen[u])
        want = np.lexsort((ids[free], -exact[free]))[:10]
        assert got.tolist() == ids[free][want].tolist()
        assert np.array_equal(scores, exact[free][want])
    assert scored < 0.3 * 40 * 2000 or block == 5000


@pytest.mark.parametrize("users,items", [([], [(1, [1.0])]), ([(1, [1.0])], []), ([], [])])
def test_empty_tables_give_no_lists(spark, users, items):
    for most in (1, 100):
        got = top_k_by_dot(spark.createDataFrame(users, "user_id bigint, features array<float>"),
                           spark.createDataFrame(items, "item_id bigint, features array<float>"), 2, max_broadcast_items=most)
        assert got.collect() == []
