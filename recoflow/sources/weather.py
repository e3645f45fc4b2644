"""Coded weather days: validation into labelled rows, rows to score and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.sources.tables import read_table

FEATURES = ("outlook", "temperature", "humidity", "wind")


def coded_day_reason() -> Column:
    """Why a coded row is unusable, or null: features must be non-null and >= 0,
    the label 0, 1 or null."""
    reason = F.lit(None).cast("string")
    for name in reversed(FEATURES):
        c = F.col(name)
        reason = F.when(c.isNull(), F.lit(f"null_{name}")).when(
            c < 0, F.lit(f"negative_{name}")).otherwise(reason)
    label = F.col("label")
    return F.when(label.isNotNull() & ~label.isin(0.0, 1.0), F.lit("bad_label")).otherwise(reason)


def usable_days(raw: DataFrame) -> DataFrame:
    """Usable rows with ``kind``: 'train' when labelled, 'score' when the label is null."""
    ok = F.lit(True)
    for name in FEATURES:
        ok = ok & F.col(name).isNotNull() & (F.col(name) >= 0)
    ok = ok & (F.col("label").isNull() | F.col("label").isin(0.0, 1.0))
    return (raw.where(ok)
            .withColumn("kind", F.when(F.col("label").isNull(), F.lit("score"))
                        .otherwise(F.lit("train"))))


def quarantined_days(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", coded_day_reason()).where(F.col("reason").isNotNull())


def load_coded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable coded days: day_id, the four features, label, kind."""
    return usable_days(read_table(spark, data_dir, "coded_days")).select(
        "day_id", *FEATURES, "label", "kind")


def labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_coded_days(spark, data_dir).where(F.col("kind") == "train")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw categorical rows: row_id, play, outlook, temperature, humidity, wind."""
    return read_table(spark, data_dir, "weather_observations")
