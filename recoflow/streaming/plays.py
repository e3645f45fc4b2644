"""Streaming play totals per canonical artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.aliases import resolve_one_hop
from recoflow.session import new_run_dir
from recoflow.sources.artists import alias_targets
from recoflow.sources.tables import read_table
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.streaming.common import for_each_batch, stream_table

STREAMING_PLAY_TOTALS_SQL = """WITH t AS (SELECT alias_id, min(canonical_id) AS canonical_id FROM artist_aliases
                                WHERE alias_id IS NOT NULL GROUP BY alias_id)
SELECT coalesce(t.canonical_id, p.artist_id) AS artist_id, CAST(sum(p.plays) AS BIGINT) AS plays,
       count(DISTINCT p.user_id) AS listeners
FROM artist_plays p LEFT JOIN t ON p.artist_id = t.alias_id GROUP BY 1"""


def streaming_play_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          stream: DataFrame | None = None) -> DataFrame:
    """Alias-resolved play totals and distinct listeners per artist, kept current.

    Arriving rows are resolved against the static alias table (a stream-static
    join), and Spark's state store keeps the running total per (artist, user).
    Changed pairs are merged into ``out_dir/pairs`` (replace by key, so a
    replayed batch changes nothing); totals and listeners are sums and counts
    over that table.
    """
    out = out_dir or new_run_dir(spark, "play-totals")
    source = stream if stream is not None else stream_table(spark, data_dir, "artist_plays")
    targets = alias_targets(read_table(spark, data_dir, "artist_aliases"))
    pairs = resolve_one_hop(source, targets).groupBy("artist_id", "user_id").agg(
        F.sum(F.col("plays").cast("bigint")).alias("plays"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch.sparkSession, f"{out}/pairs", batch, ["artist_id", "user_id"])

    for_each_batch(pairs, handle, f"{out}/_checkpoint", output_mode="update")
    table = read_keyed(spark, f"{out}/pairs", "artist_id bigint, user_id bigint, plays bigint")
    return table.groupBy("artist_id").agg(F.sum("plays").alias("plays"),
                                          F.count(F.lit(1)).alias("listeners"))
