"""Streaming yes/no counts per weather attribute value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.plans.weather import class_counts_of
from recoflow.session import new_run_dir
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.streaming.common import for_each_batch, stream_table


def streaming_class_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           stream: DataFrame | None = None) -> DataFrame:
    """The ten (feature, value) yes/no counts, kept current as observations arrive.

    One global streaming aggregation (twenty counters in the state store);
    each micro-batch replaces the ten rows of ``out_dir/counts``.
    """
    out = out_dir or new_run_dir(spark, "class-counts")
    source = stream if stream is not None else stream_table(spark, data_dir, "weather_observations")
    counts = class_counts_of(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch.sparkSession, f"{out}/counts", batch, ["feature", "value"])

    for_each_batch(counts, handle, f"{out}/_checkpoint", output_mode="update")
    return read_keyed(spark, f"{out}/counts",
                               "feature string, value string, yes_count bigint, no_count bigint")
