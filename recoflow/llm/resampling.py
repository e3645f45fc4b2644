"""Resample documents towards a target distribution of hashed word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.llm.common import saved, text_bytes, text_hash

#: Bytes of words (digits, letters and non-ASCII characters), A-Z lower-cased; all others are gaps.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_PIECE = 1 << 20  # bytes of a text split at once, which bounds memory


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, int]]:
    """The bucket of every run of 1 to ``longest`` words of ``text``, and how many words there are, in pieces."""
    carried: list[bytes] = []
    at = 0
    while at < len(text):
        to = at + _PIECE
        while to < len(text) and _WORD_BYTES[text[to]] != 32:  # end between words
            to += 1
        words = text[at:to].translate(_WORD_BYTES).split(b" ")
        words = [w for w in words if w]
        line, old = carried + words, len(carried)
        runs = list(map(crc32, words))
        for n in range(2, longest + 1):
            runs += [crc32(b" ".join(line[i - n:i])) for i in range(max(n, old + 1), len(line) + 1)]
        yield np.array(runs, dtype=np.int64) % buckets, len(words)
        carried = line[max(0, len(line) - longest + 1):]
        at = to


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one binary column) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found, _ in feature_buckets(text.as_py(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row for each bucket
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, one added to each count, rounded down."""
    buckets = len(source)
    more = (target + 1.0) * (source.sum() + buckets)
    return np.floor(1000 * np.log(more / ((source + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, len(batch)), dtype=np.int64)
            for i, text in enumerate(batch.column("_bytes")):
                for found, words in feature_buckets(text.as_py(), longest, len(gains)):
                    sums[:, i] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *map(pa.array, sums)],
                                             names=["doc_id", "text_key", "n_words", "n_features", "weight"])
    return run


def weighted_median(medians: list[tuple[int, int]]) -> int:
    """The value at which the summed sizes of (value, size), from the highest value down, reach half."""
    medians = sorted(medians, reverse=True)
    half, total = sum(n for _, n in medians) / 2, 0
    for value, n in medians:
        total += n
        if total >= half:
            return value
    raise ValueError("no values")


def _part_medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    values = np.concatenate([np.zeros(0, np.int64), *(b["value"].to_numpy() for b in batches)])
    if len(values):
        middle = (len(values) - 1) // 2
        yield pd.DataFrame({"median": [np.partition(values, middle)[middle]], "n": [len(values)]})


def nth_highest(values: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th highest ``value`` (bigint) of all rows, and how many rows are above it.

    In each round, every partition names the median of its remaining values.  The median of these,
    weighted by what remains in the partition, has at least a quarter of all values on either side, so
    one count discards a quarter or more.  The driver sees one median for each partition.  Whenever
    half of the rows are gone, the rest is written, so all rounds together read a few times the input.
    """
    above, rest = 0, values.select("value")
    written = left = rest.count()
    if not 1 <= n <= left:
        raise ValueError(f"no {n}-th of {left} values")
    while True:
        pivot = weighted_median([tuple(r) for r in rest.mapInPandas(_part_medians, "median bigint, n bigint").collect()])
        higher, equal = rest.agg(F.count_if(F.col("value") > pivot), F.count_if(F.col("value") == pivot)).first()
        if above + higher < n <= above + higher + equal:
            return pivot, above + higher
        if n <= above + higher:
            rest, left = rest.where(F.col("value") > pivot), higher
        else:
            rest, left, above = rest.where(F.col("value") < pivot), left - higher - equal, above + higher + equal
        if 2 * left < written:
            rest, written = saved(rest, "remaining"), left


def draw_highest(scored: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows of ``scored`` by the bigint columns ``order``, each from high to low.

    The last of them is found column by column: among rows equal to it so far, the next column decides.
    ``order`` has to tell all rows apart.
    """
    drawn, level = F.lit(False), F.lit(True)
    for column in order:
        if n == 0:
            break
        cut, above = nth_highest(scored.where(level).select(F.col(column).alias("value")), n)
        drawn = drawn | (level & (F.col(column) > cut))
        level, n = level & (F.col(column) == cut), n - above
    return scored.where(drawn | level) if n else scored.where(drawn)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw documents so that their words are distributed like those of ``target`` texts.

    Returns one row for each row of ``docs``: doc_id, n_features, weight, score and rank (from 1 among the
    drawn documents, else null).  Features are runs of 1 to ``longest`` words, hashed into ``buckets``.
    ``weight`` is 1000 times the log of how much likelier the target makes the text's features.  Adding
    Gumbel noise, seeded by the id, and taking the highest scores draws ``percent`` of 100 documents with at
    least ``least_words`` words without replacement, in proportion to the exponent of their weights.  Ties
    go to the smaller id, a null id last.  Null and empty texts have no features and the weight 0.  Repeated
    rows are documents of their own.  Without documents there are no rows; without target texts, all
    gains come from the documents alone.  Only ``doc_id`` and ``text`` are read.

    Gains are one array of ``buckets`` numbers.  The lowest score drawn is found by ``nth_highest``, so
    only the winners are sorted.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"), text_bytes().alias("_bytes"))
    gains = bucket_gains(bucket_counts(texts.select("_bytes"), longest, buckets),
                         bucket_counts(target.select(text_bytes().alias("_bytes")), longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = saved(
        texts.mapInArrow(_weigh(gains, longest), "doc_id bigint, text_key bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .withColumn("id_order", F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63))))
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = draw_highest(able, able.count() * percent // 100, ["score", "id_order", "text_key", "row"])
    order = [F.col(c).desc() for c in ("score", "id_order", "text_key", "row")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = saved(drawn.select("score", "id_order", "text_key", "row").repartitionByRange(parts, *order)
                   .withColumn("range", F.spark_partition_id()), "winners")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    begin = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    ranks = ranges.join(F.broadcast(begin), "range").select(
        "row", (F.col("begin") + F.row_number().over(Window.partitionBy("range").orderBy(*order))).alias("rank"))
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
