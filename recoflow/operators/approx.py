"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 2% keeps 99% of estimates within
# about 5% and needs about 3 KB of registers per group.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` with HyperLogLog++ sketches merged map-side."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_quantiles_per_key(df: DataFrame, key: str, value: str,
                             quantiles=(0.5, 0.9), names=("median", "p90"),
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: row count and approximate quantiles, each an observed value."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(key, "n", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the total weight, with totals and shares.

    One scan: per-key totals are combined map-side (so a hot key costs one row
    per partition in the shuffle), the grand total is a scalar subquery over those totals,
    and only keys over the threshold are kept.  If all weights are 0, shares are null.
    """
    totals = df.groupBy(key).agg(F.sum(F.col(weight).cast("bigint")).alias(weight))
    grand = totals.agg(F.sum(weight)).scalar()
    return (totals.where(F.col(weight) >= F.lit(min_share) * grand)
            .select(key, weight, F.try_divide(F.col(weight), grand).alias("share")))
