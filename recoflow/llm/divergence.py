"""Compare the word shares of sources within each language, over hash-consed segment trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoflow.llm.common import saved, text_bytes

UNIT = 1_000_000_000  # shares are integers, in parts of this
#: Bytes of terms (letters and non-ASCII characters), A-Z lower-cased; all others are gaps.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
_CELLS = 1 << 21  # node pairs held at once


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in a batch, by language and source; '' marks the group itself."""
    for batch in batches:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("_bytes")):
            uses, docs = groups.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            own = Counter(text.as_py().translate(_TERM_BYTES).split(b" "))
            own.pop(b"", None)
            uses.update(own)
            docs.update(own.keys())
        for (lang, source), (uses, docs) in groups.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(uses), pa.binary()).cast(pa.string()),
                 pa.array(list(uses.values()), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())],
                names=["lang", "source", "term", "uses", "docs"])


class Trees(NamedTuple):
    """Segment trees that share equal subtrees.

    ``leaves`` holds the distinct leaf values.  ``levels`` holds, from the leaves up, the two children of
    each distinct node as indices into the level below.  ``roots`` names each tree's root.
    """

    leaves: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray


def build_trees(values: np.ndarray) -> Trees:
    """One tree for each row of ``values``, whose width is a power of two; equal subtrees become one node."""
    leaves, nodes = np.unique(values, return_inverse=True)
    nodes, n, levels = nodes.reshape(values.shape), len(leaves), []
    while nodes.shape[1] > 1:
        found, above = np.unique(nodes[:, ::2] * n + nodes[:, 1::2], return_inverse=True)
        levels.append((found // n, found % n))
        nodes, n = above.reshape(len(values), -1), len(found)
    return Trees(leaves, levels, nodes[:, 0])


def divergence(p, q):
    """(p - q) ** 2 / (p + q), rounded down; 0 where both are 0."""
    return (p - q) ** 2 // np.maximum(p + q, 1)


def price_pairs(trees: Trees, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The summed divergence of the leaves of trees ``a[i]`` and ``b[i]``, for every i.

    Each pair of trees is walked from the roots down, all pairs side by side.  A pair of nodes that
    comes up again, in the same trees or in others, is priced once; equal nodes cost nothing.
    """
    sizes = [len(trees.leaves), *(len(left) for left, _ in trees.levels)]
    steps = []
    low, high = np.minimum(trees.roots[a], trees.roots[b]), np.maximum(trees.roots[a], trees.roots[b])
    for depth in range(len(trees.levels), -1, -1):
        found, place = np.unique(low * sizes[depth] + high, return_inverse=True)
        steps.append(place)
        low, high = found // sizes[depth], found % sizes[depth]
        if depth:
            left, right = trees.levels[depth - 1]
            one, other = np.concatenate([left[low], right[low]]), np.concatenate([left[high], right[high]])
            low, high = np.minimum(one, other), np.maximum(one, other)
    prices = divergence(trees.leaves[low], trees.leaves[high])[steps.pop()]
    while steps:
        half = len(prices) // 2
        prices = (prices[:half] + prices[half:])[steps.pop()]
    return prices


def _price_block(groups: pd.DataFrame) -> pd.DataFrame:
    """For each two sources of a language, their divergence over one block of terms."""
    groups = groups.sort_values("source", ignore_index=True)
    width = 1 + max((int(t.max()) for t in groups["terms"] if t is not None and len(t)), default=-1)
    values = np.zeros((len(groups), 1 << max(0, width - 1).bit_length()), dtype=np.int64)
    values[:, :width] = groups["unused"].to_numpy()[:, None]
    for row, terms, shares in zip(values, groups["terms"], groups["shares"]):
        if terms is not None:
            row[terms] = shares
    trees = build_trees(values)
    first, second = np.triu_indices(len(groups), 1)
    step = max(1, _CELLS // values.shape[1])
    parts = [price_pairs(trees, first[i:i + step], second[i:i + step]) for i in range(0, len(first), step)]
    source = groups["source"].to_numpy()
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": source[first], "item": source[second],
                         "value": np.concatenate([np.zeros(0, np.int64), *parts])})


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, block_terms: int = 2048) -> DataFrame:
    """Show how the sources of each language differ in their words, and by which words.

    Returns (lang, source, part, item, value, rank).  Part 'pair' lists every other source of the language
    with the divergence of the two; part 'term' the ``top`` terms that the source uses more than its
    language does.  Both go from the highest value down, ties by item.  Terms are runs of letters and
    non-ASCII characters, A-Z lower-cased, in at least ``least_docs`` documents of the language.  A
    share is (uses + 2) / (all uses + 2 * terms), as an integer in parts of ``UNIT``.

    Null texts, languages and sources count as ''; repeated rows count each time; a language with one source
    has no pairs, and one without terms has pairs of value 0.  No rows give no rows.  Only ``text``,
    ``lang`` and ``source`` are read.

    Tasks count the terms of their own batches first.  The terms of a language are then cut into
    blocks of about ``block_terms`` by hash, frequent ones first in a block, so that sources that use few of
    them have many equal subtrees.  Each block holds one segment tree for each source and is priced in
    one task; sums over blocks give the divergence of two sources.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], text_bytes().alias("_bytes"))
    counts = saved(texts.mapInArrow(_count_terms, "lang string, source string, term string, uses bigint, docs bigint")
                   .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "counts")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = saved(kept, "terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_uses").alias("lang_total"))
    langs = saved(counts.select("lang").distinct().join(langs, "lang", "left").na.fill(0).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / block_terms))), "langs")
    place = Window.partitionBy("lang", "block").orderBy(F.col("docs").desc(), "term")
    numbered = (kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
                .withColumn("place", (F.row_number().over(place) - 1).cast("int")).drop("docs"))
    uses = saved(counts.drop("docs").join(numbered, ["lang", "term"]), "uses")
    groups = saved(counts.where("term = ''").select("lang", "source").join(
        uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"]), "groups")

    def share(count: Column, total: Column) -> Column:
        """In decimals, because the product may pass 64 bits."""
        whole = F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                                (total + 2 * F.col("n_terms")).cast("decimal(20,0)"))
        return 1 + whole.cast("bigint")

    shares = uses.join(groups, ["lang", "source"]).withColumn("p", share(F.col("uses"), F.col("total"))).withColumn(
        "q", share(F.col("lang_uses"), F.col("lang_total")))
    listed = F.sort_array(F.collect_list(F.struct("place", "p")))  # at most one entry for each term of the block
    segments = shares.groupBy("lang", "source", "block").agg(listed.alias("leaves")).select(
        "lang", "source", "block", F.col("leaves.place").alias("terms"), F.col("leaves.p").alias("shares"))
    unused = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"))).otherwise(0)
    blocks = (groups.join(langs, "lang").select("lang", "source", unused.alias("unused"),
                                                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
              .join(segments, ["lang", "source", "block"], "left"))
    one_way = saved(blocks.groupBy("lang", "block").applyInPandas(_price_block, "lang string, source string, item string, value bigint")
                    .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pairs")
    pairs = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    gap = F.col("p") - F.col("q")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                         F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))
