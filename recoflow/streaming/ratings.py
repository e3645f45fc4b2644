"""Streaming rating jobs: exactly-once ingest, per-movie counts, current ratings, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.aggregates import latest_per_key
from recoflow.operators.merge import KEYS, ORDER
from recoflow.session import new_run_dir
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.sources.ratings import rating_reason, valid_ratings
from recoflow.streaming.common import file_sink, for_each_batch, read_output, stream_table

RATING_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at bigint, "
                 "ingested_at timestamp")
COUNTS_SCHEMA = "movie_id bigint, ratings bigint, last_ingested_at timestamp"

STREAMING_RATINGS_INGEST_SQL = """SELECT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0"""

STREAMING_RATING_COUNTS_SQL = """SELECT movie_id, count(*) AS ratings, max(ingested_at) AS last_ingested_at
FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
GROUP BY movie_id"""


def _source(spark, data_dir, stream):
    return stream if stream is not None else stream_table(spark, data_dir, "movie_ratings")


def quarantine_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write invalid arriving ratings with their reason, exactly once."""
    bad = stream.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())
    file_sink(bad, out_dir, checkpoint)


def streaming_ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             stream: DataFrame | None = None) -> DataFrame:
    """Land arriving ratings exactly once: valid rows in ``out_dir/target``, invalid rows
    with their reason in ``out_dir/quarantine``; returns the target table.

    Both are Spark file sinks, whose commit log makes every micro-batch land once
    even when it is replayed after a failure; a rerun with the same ``out_dir``
    resumes from its checkpoints.
    """
    out = out_dir or new_run_dir(spark, "ratings-ingest")
    file_sink(valid_ratings(_source(spark, data_dir, stream)), f"{out}/target", f"{out}/_checkpoint_target")
    quarantine_stream(_source(spark, data_dir, stream), f"{out}/quarantine", f"{out}/_checkpoint_quarantine")
    return read_output(spark, f"{out}/target", RATING_SCHEMA)


def streaming_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            stream: DataFrame | None = None) -> DataFrame:
    """Per-movie counts of valid ratings kept current as ratings arrive.

    Spark's state store keeps each movie's running count and newest arrival;
    every micro-batch merges the movies it changed into the keyed table at
    ``out_dir/counts`` (replace by movie_id).  Invalid rows go to
    ``out_dir/quarantine`` by a second query on the same source.
    """
    out = out_dir or new_run_dir(spark, "rating-counts")
    counts = valid_ratings(_source(spark, data_dir, stream)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.max("ingested_at").alias("last_ingested_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch.sparkSession, f"{out}/counts", batch, ["movie_id"])

    for_each_batch(counts, handle, f"{out}/_checkpoint_counts", output_mode="update")
    quarantine_stream(_source(spark, data_dir, stream), f"{out}/quarantine",
                      f"{out}/_checkpoint_quarantine")
    return read_keyed(spark, f"{out}/counts", COUNTS_SCHEMA)


def streaming_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             stream: DataFrame | None = None) -> DataFrame:
    """The current rating per (user, movie), kept as ratings arrive.

    Each micro-batch reduces its valid rows to the winner per pair and merges
    those into the keyed table ``out_dir/current``: a row replaces the stored
    one only when it is later by (rated_at, ingested_at, rating), so late rows
    never overwrite newer ones and a replayed batch changes nothing.  The table
    itself is the state: no executor memory holds every pair.  Invalid rows go
    to ``out_dir/quarantine`` by a second query.
    """
    out = out_dir or new_run_dir(spark, "latest-ratings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = latest_per_key(valid_ratings(batch), KEYS, ORDER, ORDER).select(
            "user_id", "movie_id", "rating", "rated_at", "ingested_at")
        merge_keyed(batch.sparkSession, f"{out}/current", best, list(KEYS), order=list(ORDER))

    for_each_batch(_source(spark, data_dir, stream), handle, f"{out}/_checkpoint")
    quarantine_stream(_source(spark, data_dir, stream), f"{out}/quarantine",
                      f"{out}/_checkpoint_quarantine")
    return read_keyed(spark, f"{out}/current", RATING_SCHEMA)


def windowed_rating_counts_watermark(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None, stream: DataFrame | None = None,
                                     watermark: str = "1 day", window: str = "1 hour") -> DataFrame:
    """Hourly rating counts by rating time, final once the watermark passes the hour.

    Event time is ``rated_at``; the watermark trails the latest event time seen
    by one day.  A window is written once (append mode), at the end of the
    micro-batch that runs with the watermark past its end; rows for it that
    arrive in later micro-batches are dropped, not counted.  Valid rows only.
    Columns: window_start, window_end, ratings.
    """
    out = out_dir or new_run_dir(spark, "windowed-counts")
    source = valid_ratings(_source(spark, data_dir, stream)).withColumn(
        "event_time", F.timestamp_seconds("rated_at"))
    counts = (source.withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("ratings"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ratings"))
    file_sink(counts, f"{out}/windows", f"{out}/_checkpoint")
    return read_output(spark, f"{out}/windows",
                       "window_start timestamp, window_end timestamp, ratings bigint")


def streaming_daily_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  stream: DataFrame | None = None) -> DataFrame:
    """Per UTC day of rated_at: valid ratings, distinct raters and mean rating, kept current.

    Spark's state store keeps a count and a rating sum per (day, user); each
    micro-batch merges the changed pairs into ``out_dir/day_users`` (replace
    by key).  The day table aggregates those pairs, so late rows update their
    day and a replayed batch changes nothing.
    """
    out = out_dir or new_run_dir(spark, "daily-counts")
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    pairs = valid_ratings(_source(spark, data_dir, stream)).groupBy(day.alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch.sparkSession, f"{out}/day_users", batch, ["day", "user_id"])

    for_each_batch(pairs, handle, f"{out}/_checkpoint", output_mode="update")
    table = read_keyed(spark, f"{out}/day_users",
                       "day date, user_id bigint, ratings bigint, rating_sum double")
    return table.groupBy("day").agg(
        F.sum("ratings").alias("ratings"), F.count(F.lit(1)).alias("raters"),
        (F.sum("rating_sum") / F.sum("ratings")).alias("mean_rating"))
