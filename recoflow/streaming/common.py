"""Stream sources, idempotent sinks and readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recoflow.sources.tables import SCHEMAS, table_path

def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream with its declared schema.

    A table stored as a folder streams its files as they arrive; a table stored
    as one file streams from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``, with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a file sink has committed at ``path`` (empty with ``schema`` when none)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def kept(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written once: what a stream starts with is fixed for its life, restarts included."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        build().write.parquet(path)
        return spark.read.parquet(path)


def file_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to Parquet files at ``path`` exactly once (Spark's file sink log)."""
    run_available(stream.writeStream.outputMode("append").format("parquet").option("path", path),
                  checkpoint)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (progress kept in ``checkpoint``)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` over every available micro-batch."""
    run_available(stream.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint)
