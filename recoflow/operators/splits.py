"""Deterministic splits of rating and example rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.functions.hashing import uniform_hash

SPLIT_NAMES = ("training", "validation", "test")


def timestamp_bucket(ts: Column | None = None, buckets: int = 10) -> Column:
    """Last digit of the timestamp (default ``rated_at``), with its sign (``%``, not ``pmod``)."""
    ts = F.col("rated_at") if ts is None else ts
    return (ts % buckets).cast("int")


def timestamp_split(df: DataFrame, ts_col: str = "rated_at") -> DataFrame:
    """Add ``bucket`` and ``split``: below 4 training, 4 to 6 validation, above 6 test.

    Not chronological: the parts interleave over the whole time range.
    """
    bucket = timestamp_bucket(F.col(ts_col))
    return (df.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < 4, F.lit("training"))
                        .when(F.col("bucket") <= 6, F.lit("validation"))
                        .otherwise(F.lit("test"))))


def id_product(user: Column, item: Column, wrap32: bool = False) -> Column:
    """``user * item`` in 64 bits, or wrapped to 32-bit signed like Java ``Int``."""
    p = user.cast("bigint") * item.cast("bigint")
    if wrap32:
        p = F.pmod(p + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)
    return p


def id_product_split(df: DataFrame, user_col: str = "user_id", item_col: str = "movie_id",
                     wrap32: bool = False) -> DataFrame:
    """Add ``split``: 'training' when (user * item) mod 10 is at most 3, else 'test'.

    Every repeat of a (user, item) pair lands in the same part.
    """
    p = id_product(F.col(user_col), F.col(item_col), wrap32)
    return df.withColumn("split", F.when(p % 10 <= 3, F.lit("training")).otherwise(F.lit("test")))


def random_parts(df: DataFrame, key_cols: Sequence[str], weights: Sequence[float] = (0.4, 0.6),
                 names: Sequence[str] = ("a", "b"), seed: int = 11,
                 part_col: str = "part") -> DataFrame:
    """Assign each row to a named part with the given probabilities.

    The choice depends only on ``seed`` and the key columns, so reruns and other
    partitionings give the same parts.  Weights are normalised to sum 1.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = uniform_hash(seed, *[F.col(c) for c in key_cols])
    expr = None
    acc = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        acc += weight / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None
                else expr.when(u < acc, F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn(part_col, last if expr is None else expr.otherwise(last))
