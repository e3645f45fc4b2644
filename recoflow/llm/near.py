"""N-gram Jaccard join: MinHash candidates, pruned by their posterior and verified exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import saved, slices, text_bytes, text_hash
from recoflow.llm.components import components
from recoflow.llm.words import Words, hash_words, windows

BANDS, ROWS = 48, 6  # a pair at a similarity of 0.8 shares no band with a probability under 1e-6
HASHES = BANDS * ROWS
_STEP = 32  # MinHash values compared before each pruning decision
_TILE = 1 << 7  # n-grams hashed at once

_random = np.random.default_rng(20)
_FACTOR = (_random.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFT = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array, width: int) -> Words:
    """The distinct word n-grams of each text, as sorted 64-bit hashes."""
    grams = windows(hash_words(texts), width)
    sets = [np.unique(grams.hashes[a:b]) for a, b in zip(grams.first, grams.first[1:])]
    return Words(np.concatenate([grams.hashes[:0], *sets]), np.cumsum([0, *map(len, sets)]))


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of one set of n-gram hashes, 16 bits each."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), _TILE):
        np.minimum(low, (values[at:at + _TILE] * _FACTOR + _SHIFT).min(axis=1), out=low)
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _sign(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_bytes")):
            sets = shingle_sets(batch.column("_bytes"), width)
            parts = [sets.hashes[a:b] for a, b in zip(sets.first, sets.first[1:])]
            prints = [int(np.bitwise_xor.reduce(p, initial=0)) ^ int(p.sum(dtype=np.uint64)) << 64
                      for p in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("row"),
                 pa.array([p.to_bytes(16, "little") for p in prints], pa.binary()),
                 pa.array([len(p) for p in parts], pa.int64()),
                 pa.array([signature(p).tobytes() for p in parts], pa.binary())],
                names=["doc_id", "text_key", "row", "grams", "size", "signature"])
    return run


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior, the similarity of a pair with ``m`` matches among ``n`` values follows a
    Beta(m + 1, n - m + 1) law.  It reaches ``threshold`` with the probability that a binomial count
    of ``n + 1`` trials at ``threshold`` is at most ``m``.
    """
    least = {}
    for n in range(_STEP, HASHES + 1, _STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def similar_pairs(signatures: np.ndarray, sets: Words, split: int | None, threshold: float,
                  least: dict[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later ones whose n-grams reach ``threshold`` in Jaccard similarity.

    With a ``split``, only texts before it are paired with those from it on.
    """
    n = len(signatures)
    _, column = np.unique(sets.hashes, return_inverse=True)
    size = np.diff(sets.first)
    seen = np.zeros(len(column) + 1, dtype=np.int64)
    for i in range(n if split is None else split):
        others = np.arange(i + 1 if split is None else split, n)
        matches = np.zeros(len(others), dtype=np.int64)
        for to in range(_STEP, HASHES + 1, _STEP):
            part = slice(to - _STEP, to)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            keep = matches >= least[to]
            others, matches = others[keep], matches[keep]
            if not len(others):
                break
        if not len(others):
            continue
        own = column[sets.first[i]:sets.first[i + 1]]
        seen[own] = 1
        lengths = size[others]
        begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        where = np.repeat(sets.first[others] - begin, lengths) + np.arange(lengths.sum())
        shared = np.add.reduceat(seen[column[where]], begin)
        seen[own] = 0
        linked = others[shared >= threshold * (lengths + len(own) - shared) - 1e-9]
        if len(linked):
            yield i, linked


def _verify(width: int, threshold: float, tolerance: float) -> Callable:
    least = least_matches(threshold, tolerance)

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("side", kind="stable", ignore_index=True)
        sets = shingle_sets(pa.array(rows["_bytes"], pa.binary()), width)
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, HASHES)
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        split = int((rows["side"] == 0).sum()) if rows["across"].iloc[0] else None
        for i, linked in similar_pairs(signatures, sets, split, threshold, least):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            merged = np.unique(np.append(label[linked], label[i]))
            if len(merged) > 1:
                label[np.isin(label, merged)] = merged[0]
        return pd.DataFrame({"node": node, "root": node[label], "links": links})

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([one(g) for _, g in rows.groupby(["component", "block"], sort=False)],
                         ignore_index=True)
    return run


def similarity_join(docs: DataFrame, width: int = 5, threshold: float = 0.8, tolerance: float = 1e-6,
                    block_rows: int = 1000, block_bytes: int = 1 << 23) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``threshold``.

    Returns one row for each row of ``docs``: doc_id, class_id (smallest id among the documents that
    links connect), n_links (other documents linked to this one, copies included), kept (one row of
    each class) and copies (rows with the same set).  Words end at ASCII white space; A-Z count as
    lower case.  A text with fewer words is one n-gram; null and empty texts have no n-gram and are
    copies of each other.  A null id is ignored as a class id unless the whole class has none.  Only
    ``doc_id`` and ``text`` are read; no rows give no rows.

    Documents with equal sets are folded into one first.  Texts that agree on a band of MinHash
    values are candidates; only each band's smallest member is linked to the others, and components
    of these links bound the search.  Within a component, cut into blocks of bounded size, MinHash
    values are compared step by step.  A pair is dropped once its similarity reaches ``threshold``
    with a probability below ``tolerance``; the rest is verified on the sets themselves.  Tasks
    return counts and one link to a block's root for each text, never the pairs.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"),
                       text_bytes().alias("_bytes"))
    signed = saved(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _sign(width), "doc_id bigint, text_key bigint, row bigint, grams binary, size bigint, "
                      "signature binary"), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "text_key", "size",
                           "signature")).alias("first")
    sets = saved(signed.groupBy("grams").agg(first, F.count(F.lit(1)).alias("copies")).select(
        F.monotonically_increasing_id().alias("node"), "grams", "copies", "first.*"), "sets")

    linked = saved(_verified(rows, sets, width, threshold, tolerance, block_rows, block_bytes), "links")
    classes = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = sets.select("node", "grams", "copies", "unnamed", "doc_id", "row").join(classes, "node", "left").join(
        links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = saved(named, "classes")
    heads = named.groupBy("component").agg(F.min(F.struct("unnamed", "doc_id", "row")).alias("head"))
    return (signed.select("doc_id", "text_key", "row", "grams")
            .join(named.select("grams", "copies", "links", "component"), "grams")
            .join(heads, "component")
            .select("doc_id", F.col("head.doc_id").alias("class_id"),
                    (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    (F.col("row") == F.col("head.row")).alias("kept"), "copies", "text_key"))


def _verified(rows: DataFrame, sets: DataFrame, width: int, threshold: float, tolerance: float,
              block_rows: int, block_bytes: int) -> DataFrame:
    """For each candidate set and block: its links there and the root of its links (node, root, links)."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring(F.col("signature"), b * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    bands = sets.where("size > 0").select("node", F.explode(band).alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where(
        "low < high").select("band", "low")
    near = components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = saved(sets.join(near, "node").select(
        "node", "component", "copies", "doc_id", "text_key", "size", "signature"), "members")

    n, grams = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = max(1, n // block_rows, 8 * grams // block_bytes)  # small components share a task's group
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_rows), F.ceil(F.sum("size") * 8 / block_bytes)).cast("int").alias("blocks"))
    home = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        (F.least(home, other) * F.col("blocks").cast("bigint") + F.greatest(home, other)).alias("block"),
        (home > other).cast("int").alias("side"), (home != other).alias("across")))
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(
        F.xxhash64("component", "block"))
    same_row = members["doc_id"].eqNullSafe(rows["doc_id"]) & (members["text_key"] == rows["text_key"])
    return (members.join(blocks, "component").join(rows, same_row)
            .select("node", "component", "copies", "signature", "_bytes", "blocks", F.inline(pairs))
            .withColumn("group", group).drop("blocks").groupBy("group")
            .applyInPandas(_verify(width, threshold, tolerance), "node bigint, root bigint, links bigint"))
