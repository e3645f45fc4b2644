"""Sets of tables that readers see as a whole or not at all.

A writer puts all tables of a set into one new folder and then publishes that folder with a single small
file.  Readers use the folder published last, so they never meet tables of two sets, and a writer that
stops midway changes nothing for them.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_SCHEMA = "version bigint, folder string"


def _all(spark: SparkSession, place: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMA).parquet(f"{place}/_published")
    except AnalysisException:  # nothing has been published there
        return spark.createDataFrame([], _SCHEMA)


def _latest(spark: SparkSession, place: str) -> tuple[int, str | None]:
    last = _all(spark, place).agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return tuple(last) if last else (0, None)


def published(spark: SparkSession, place: str) -> str | None:
    """The folder that was published last at ``place``, if any."""
    return _latest(spark, place)[1]


def superseded_folders(spark: SparkSession, place: str) -> DataFrame:
    """Folders (column folder) that were published at ``place`` before the one in use, for an operator to remove."""
    return _all(spark, place).select("folder").distinct().where(F.col("folder") != F.lit(published(spark, place)))


def publish(spark: SparkSession, place: str, folder: str) -> None:
    """Make ``folder``, whose tables are complete, the one that readers of ``place`` use."""
    version = max(time.time_ns(), _latest(spark, place)[0] + 1)  # later than all others, even under a slow clock
    spark.createDataFrame([(version, folder)], _SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{place}/_published")
