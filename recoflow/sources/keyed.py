"""Keyed tables that are merged in place without deleting files.

A keyed table lives under one folder:
- ``data/bucket=<b>/version=<v>/`` holds the rows, where ``bucket`` is a hash of the key columns;
- ``_commits/version=<v>/`` holds one small file listing the buckets that version wrote.

A merge reads the current rows of the buckets its updates touch, applies a
rule per key, appends the result as a new version of just those buckets, and
then commits the version with its single commit file.  Readers use, per
bucket, the newest committed version, chosen by partition pruning, so a
merge that failed before its commit is invisible and nothing is ever
deleted.  Superseded versions stay until an operator removes them.
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.aggregates import latest_per_key

DEFAULT_BUCKETS = 16
BUCKETS_CONF = "spark.recoflow.merge.buckets"


def _current_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, int]]:
    """(bucket, newest committed version) pairs; at most one per bucket."""
    try:
        commits = spark.read.parquet(f"{table_dir}/_commits")
    except AnalysisException:
        return []
    rows = commits.groupBy("bucket").agg(F.max("version").alias("v")).collect()
    return [(r["bucket"], r["v"]) for r in rows]


def _written_buckets(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The buckets that ``version`` wrote, told by their folders: one row for each file, and none is opened."""
    files = spark.read.format("binaryFile").load(f"{table_dir}/data")
    return files.where(F.col("version") == version).select("bucket").distinct()


def read_keyed(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The current rows of a keyed table (empty with ``schema`` when it has none)."""
    current = _current_versions(spark, table_dir)
    if not current:
        return spark.createDataFrame([], schema)
    cond = None
    for bucket, version in current:
        c = (F.col("bucket") == bucket) & (F.col("version") == version)
        cond = c if cond is None else cond | c
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(f"{table_dir}/data").where(cond).select(*cols)


def merge_keyed(spark: SparkSession, table_dir: str, updates: DataFrame, keys: Sequence[str],
                order: Sequence[str] | None = None, buckets: int | None = None) -> None:
    """Merge ``updates`` into the keyed table at ``table_dir`` (created when absent).

    With ``order`` None an update replaces its key's row; otherwise the row
    larger in ``order`` wins.  Both rules give the same table when a batch is
    merged twice.
    """
    buckets = buckets or int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))
    cols = updates.columns
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    upd = updates.withColumn("bucket", bucket)
    current = _current_versions(spark, table_dir)
    if current:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in updates.schema.fields)
        cur = read_keyed(spark, table_dir, schema).withColumn("bucket", bucket)
        touched = upd.select("bucket").distinct()
        cur = cur.join(F.broadcast(touched), "bucket", "left_semi")
        if order is None:
            merged = cur.join(upd.select(*keys), list(keys), "left_anti").unionByName(upd)
        else:
            payload = [c for c in cols if c not in keys]
            merged = latest_per_key(cur.unionByName(upd), keys, order, payload).withColumn(
                "bucket", bucket)
    else:
        merged = upd
    # Later than every committed version, even if this machine's clock is behind; the random part keeps
    # apart from rows that a failed merge left behind.
    newest = max((v for _, v in current), default=0)
    version = max(time.time_ns(), newest + 1 + secrets.randbelow(1 << 20))
    staged = merged.select(*cols, "bucket").withColumn("version", F.lit(version))
    staged.write.mode("append").partitionBy("bucket", "version").parquet(f"{table_dir}/data")
    (_written_buckets(spark, table_dir, version).coalesce(1).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(f"{table_dir}/_commits"))
