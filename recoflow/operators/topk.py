"""Exact top-k items per user by factor dot product, with seen items excluded.

Scores are computed in dense blocks with NumPy inside Spark tasks and only
the k best per user leave the task, so no user x item pair table is ever
materialised.  Two plans, chosen by a measured size:

* the candidate item factors fit the broadcast bound: they are broadcast once
  and users stream through ``mapInPandas`` in their existing partitions;
* otherwise items are cut into chunks under the bound, each (user block,
  item chunk) pair meets in a ``cogroup``, and the per-chunk top-k lists are
  merged with a window group limit (the global top-k is inside their union).

Items are scored by falling length of their factors, and a user is done as soon as no
later item can enter their list.  Ties are broken by the smaller item id, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.operators.aggregates import top_k_per_group

# Largest candidate set broadcast as one dense matrix: at most this many items
# and at most MAX_BROADCAST_BYTES of float64 factors plus ids.
MAX_BROADCAST_ITEMS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20
# Users scored at once inside a task.
USERS_AT_ONCE = 1024
# Bytes of users and of what they have seen that meet a chunk of items in one task, and the most users.
MAX_USER_BYTES = 64 << 20
USERS_PER_BLOCK = 1 << 17


class Items(NamedTuple):
    """Candidate items, the longest factors first."""

    ids: np.ndarray
    factors: np.ndarray
    lengths: np.ndarray
    by_id: np.ndarray  # places in order of ids


def by_length(ids: np.ndarray, factors: np.ndarray) -> Items:
    lengths = np.sqrt((factors * factors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return Items(ids[order], factors[order], lengths[order], np.argsort(ids[order], kind="stable"))


def _places(items: Items, ids: np.ndarray) -> np.ndarray:
    """Sorted places of those ``ids`` that are among the items."""
    at = np.searchsorted(items.ids, ids, sorter=items.by_id)
    found = items.by_id[at[at < len(items.ids)]]
    return np.sort(found[items.ids[found] == ids[at < len(items.ids)]])


def best_items(user_factors: np.ndarray, seen: Sequence[np.ndarray | None], items: Items, k: int,
               block: int = 1 << 13) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """The ``k`` best items (ids and scores) of each user, and how many scores it took to find them.

    A score is at most the product of both factors' lengths.  Items come in blocks by falling length, and a
    user is done once their k-th best score is above what any later item could reach.
    """
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(user_factors)
    taken = [np.zeros(0, np.int64) if s is None else _places(items, s) for s in seen]
    lengths = np.sqrt((user_factors * user_factors).sum(axis=1))
    least = np.full(len(user_factors), -np.inf)  # the k-th best score so far
    open_users, scored = np.arange(len(user_factors)), 0
    for lo in range(0, len(items.ids), block):
        reach = lengths * items.lengths[lo]
        slack = 1e-9 * reach  # more than rounding can add
        open_users = open_users[least[open_users] <= (reach + slack)[open_users]]
        if not len(open_users):
            break
        part = items.factors[lo:lo + block]
        scores = user_factors[open_users] @ part.T
        scored += scores.size
        for u, s in zip(open_users, scores):
            s[taken[u][slice(*np.searchsorted(taken[u], (lo, lo + block)))] - lo] = -np.inf
            low = least[u] if len(s) <= k else max(least[u], np.partition(s, len(s) - k)[len(s) - k])
            near = np.flatnonzero((s >= low - slack[u]) & (s > -np.inf))
            # Summed alike wherever an item lies, so that equal factors tie exactly.
            ids = np.append(best[u][0], items.ids[lo + near])
            exact = np.append(best[u][1], (part[near] * user_factors[u]).sum(axis=1))
            order = np.lexsort((ids, -exact))[:k]
            best[u] = ids[order], exact[order]
            if len(order) == k:
                least[u] = exact[order[-1]]
    return best, scored


def _lists(users: pd.DataFrame, items: Items, k: int, columns: list[str]) -> pd.DataFrame:
    """Rows of ``columns`` (user, rank, item, score) for users with _u, _uf and _seen."""
    ids, factors = users["_u"].to_numpy(dtype=np.int64), _matrix(users["_uf"])
    seen = [_seen_search_safe(s) for s in users["_seen"]]
    best = []
    for lo in range(0, len(ids), USERS_AT_ONCE) if len(items.ids) else ():
        best += best_items(factors[lo:lo + USERS_AT_ONCE], seen[lo:lo + USERS_AT_ONCE], items, k)[0]
    sizes = np.array([len(found) for found, _ in best], dtype=np.int64)
    values = (np.repeat(ids[:len(best)], sizes), np.concatenate([np.arange(1, n + 1) for n in sizes] or [[]]).astype(np.int32),
              np.concatenate([found for found, _ in best] or [[]]).astype(np.int64),
              np.concatenate([scores for _, scores in best] or [[]]).astype(np.float64))
    return pd.DataFrame(dict(zip(columns, values)))


def _matrix(features) -> np.ndarray:
    return np.asarray([np.asarray(f, dtype=np.float64) for f in features], dtype=np.float64)


def _seen_search_safe(seen):
    """A user's seen ids as a sorted, unique int64 array (None when there are none)."""
    return None if seen is None else np.unique(np.asarray(seen, dtype=np.int64))


def top_k_by_dot(users: DataFrame, items: DataFrame, k: int, exclude: DataFrame | None = None,
                 user_col: str = "user_id", item_col: str = "item_id",
                 max_broadcast_items: int = MAX_BROADCAST_ITEMS,
                 users_per_block: int = USERS_PER_BLOCK) -> DataFrame:
    """For each user, the ``k`` items with the largest dot product of factors.

    ``users`` is (user_col, features), ``items`` (item_col, features), one row
    per id.  ``exclude`` holds (user_col, item_col) pairs that must not be
    recommended (a user's seen items).  Returns user_col, rank, item_col, score;
    users with fewer than k candidates get fewer rows.
    """
    spark = users.sparkSession
    columns = [user_col, "rank", item_col, "score"]
    out_schema = f"{user_col} bigint, rank int, {item_col} bigint, score double"
    base = users.select(F.col(user_col).cast("bigint").alias("_u"), F.col("features").alias("_uf"))
    # Distinct pairs first: that shuffle hashes (user, item), so a very active
    # user's rows spread over many tasks, and a list that follows holds each
    # item once.
    pairs = None if exclude is None else exclude.select(
        F.col(user_col).cast("bigint").alias("_u"), F.col(item_col).cast("bigint").alias("_i")).distinct()
    if pairs is not None:
        u = base.join(pairs.groupBy("_u").agg(F.collect_list("_i").alias("_seen")), "_u", "left")
    else:
        u = base.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    it = items.select(F.col(item_col).cast("bigint").alias("_i"), F.col("features").alias("_if"))
    size = it.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_if")).alias("rank")).first()
    n_items, rank = size["n"], size["rank"] or 0
    fits = n_items <= max_broadcast_items and n_items * (rank + 1) * 8 <= MAX_BROADCAST_BYTES

    if fits:
        local = it.toPandas()
        bc = spark.sparkContext.broadcast(by_length(
            local["_i"].to_numpy(dtype=np.int64), _matrix(local["_if"]) if n_items else np.zeros((0, 0))))

        def score_partitions(batches):
            for pdf in batches:
                yield _lists(pdf, bc.value, k, columns)

        return u.mapInPandas(score_partitions, out_schema)

    per_chunk = max(1, min(max_broadcast_items, MAX_BROADCAST_BYTES // ((rank + 1) * 8)))
    n_chunks = max(1, math.ceil(n_items / per_chunk))
    # Items are copied once for each block of users, so blocks are as large as a task can hold.
    n_users = base.count()
    user_bytes = n_users * (rank * 8 + 200) + (0 if exclude is None else exclude.count() * 8 / n_chunks)
    n_blocks = max(1, math.ceil(n_users / users_per_block), math.ceil(user_bytes / MAX_USER_BYTES))

    def part_of(c, parts):
        # An int like the numbers that the other side is copied for: keys of two types would not meet in one task.
        return F.pmod(F.xxhash64(c), F.lit(parts)).cast("int")

    ub = (base.withColumn("_blk", part_of("_u", n_blocks))
          .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))))
    if pairs is not None:
        # Each (user, chunk) carries only the seen items of that chunk, so a
        # group's lists are bounded by the chunk size.
        per_chunk_seen = pairs.withColumn("_chunk", part_of("_i", n_chunks)).groupBy("_u", "_chunk").agg(
            F.collect_list("_i").alias("_seen"))
        ub = ub.join(per_chunk_seen, ["_u", "_chunk"], "left")
    else:
        ub = ub.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    ib = (it.withColumn("_chunk", part_of("_i", n_chunks))
          .withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))

    def score_pair(upd: pd.DataFrame, ipd: pd.DataFrame) -> pd.DataFrame:
        factors = _matrix(ipd["_if"]) if len(ipd) else np.zeros((0, 0))
        return _lists(upd, by_length(ipd["_i"].to_numpy(dtype=np.int64), factors), k, columns)

    partial = (ub.groupBy("_blk", "_chunk")
               .cogroup(ib.groupBy("_blk", "_chunk"))
               .applyInPandas(score_pair, out_schema))
    if n_chunks == 1:
        return partial
    merged = top_k_per_group(partial.drop("rank"), [user_col],
                             [F.col("score").desc(), F.col(item_col).asc()], k)
    return merged.select(user_col, "rank", item_col, "score")
