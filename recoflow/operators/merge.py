"""Current-ratings tables: reduce to the latest rating per pair and merge new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.operators.aggregates import latest_per_key

KEYS = ("user_id", "movie_id")
# Order that decides which rating of a pair is current: later rated_at wins,
# then later ingested_at, then the larger rating.
ORDER = ("rated_at", "ingested_at", "rating")


def latest_ratings(valid: DataFrame, versions: bool = True) -> DataFrame:
    """One row per (user, movie): the winning rating, with the number of versions."""
    out = latest_per_key(valid, KEYS, ORDER, ORDER, "versions" if versions else None)
    cols = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
    return out.select(*cols, *(["versions"] if versions else []))


def merge_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid ratings into a current-ratings table.

    A batch row inserts when its pair is absent, replaces the target row only
    when it wins under ``ORDER``, and is ignored otherwise.  Returns the merged
    rows with ``action``: 'kept', 'inserted', 'replaced' or 'ignored' (ignored
    rows carry the target's values).  Merging the same batch again changes
    nothing.
    """
    best = latest_per_key(batch, KEYS, ORDER, ORDER)
    t = target.select(*KEYS, F.struct(*ORDER).alias("_t"))
    b = best.select(*KEYS, F.struct(*ORDER).alias("_b"))
    j = t.join(b, list(KEYS), "full_outer")
    action = (F.when(F.col("_b").isNull(), F.lit("kept"))
              .when(F.col("_t").isNull(), F.lit("inserted"))
              .when(F.col("_b") > F.col("_t"), F.lit("replaced"))
              .otherwise(F.lit("ignored")))
    win = F.when(F.col("_b").isNull(), F.col("_t")).when(F.col("_t").isNull(), F.col("_b")) \
        .otherwise(F.greatest(F.col("_t"), F.col("_b")))
    return j.select(*KEYS, win.alias("_w"), action.alias("action")).select(
        *KEYS, "_w.rating", "_w.rated_at", "_w.ingested_at", "action")
