"""Counting, totals and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per key; repeated rows each count.  Partial counts are combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, key: str, value: str, name: str, rows_name: str | None = None
                ) -> DataFrame:
    """64-bit total of ``value`` per key, optionally with the row count."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias(name)]
    if rows_name:
        aggs.append(F.count(F.lit(1)).alias(rows_name))
    return df.groupBy(key).agg(*aggs)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The ordering must break every tie.  ``orderBy().limit()`` plans as a bounded
    top-k per partition and a merge of at most ``k`` rows per partition, so no
    full sort runs.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group with a 1-based rank (planned as a window group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def rmse(df: DataFrame, actual: str = "rating", predicted: str = "prediction",
         n: int | None = None) -> DataFrame:
    """One row: root of the summed squared error over ``n`` (default: the rows scored),
    with the sum and the row count; null when the divisor is 0."""
    sq = F.pow(F.col(actual) - F.col(predicted), 2)
    out = df.agg(F.sum(sq).alias("sse"), F.count(F.lit(1)).alias("rows"))
    divisor = F.col("rows") if n is None else F.lit(n)
    return out.withColumn("rmse", F.sqrt(F.try_divide(F.col("sse"), divisor)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str], versions_col: str | None = None) -> DataFrame:
    """Per key, the row that is largest in ``order`` (lexicographic), plus a row count.

    Implemented as ``max(struct(order..., payload...))``: an associative
    aggregate that Spark combines map-side, so a hot key does not pile its rows
    into one task the way a window sort would.
    """
    cols = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_best")
    aggs = [best]
    if versions_col:
        aggs.append(F.count(F.lit(1)).alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    sel = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in cols]
    if versions_col:
        sel.append(F.col(versions_col))
    return out.select(*sel)
