"""Fitted factor models shared by several jobs within one application.

Fitting ALS is the expensive step of the recommender jobs; the factors of a
fit are written under the session's work folder (which also cuts the long
ALS lineage) and reused by later jobs of the same application that ask for
the same data and parameters.  Keys hold the state of the input files, so a
changed table is never answered from an old fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.session import new_run_dir
from recoflow.sources.tables import table_path

_CACHE: dict[tuple, tuple[DataFrame, DataFrame]] = {}
_TABLES: dict[tuple, DataFrame] = {}


def clear_cache() -> None:
    """Forget fitted models and saved inputs (the written folders stay where they are)."""
    _CACHE.clear()
    _TABLES.clear()


def input_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """A fingerprint of the files behind ``tables``: paths, sizes and modification times.

    It takes one row for each file and opens none, and changes whenever a table does.
    """
    files = spark.read.format("binaryFile").load([table_path(data_dir, t) for t in tables])
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def cached_table(spark: SparkSession, key: tuple, build: Callable[[], DataFrame], job: str
                 ) -> DataFrame:
    """Write ``build()`` once under the work folder and reuse it for ``key``.

    Used for small inputs that several steps of a job share (new users'
    profiles, with their id check), so each is computed and checked once.
    """
    full_key = (spark.sparkContext.applicationId,) + key
    if full_key not in _TABLES:
        path = new_run_dir(spark, job)
        build().write.parquet(path)
        _TABLES[full_key] = spark.read.parquet(path)
    return _TABLES[full_key]


def cached_factors(spark: SparkSession, key: tuple,
                   fit: Callable[[], tuple[DataFrame, DataFrame]], job: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Return (user_factors, item_factors) for ``key``, fitting and saving them once.

    Both tables have columns id bigint, features array<float>.
    """
    full_key = (spark.sparkContext.applicationId,) + key
    if full_key not in _CACHE:
        users, items = fit()
        path = new_run_dir(spark, job)
        users.write.parquet(f"{path}/user_factors")
        items.write.parquet(f"{path}/item_factors")
        _CACHE[full_key] = (spark.read.parquet(f"{path}/user_factors"),
                            spark.read.parquet(f"{path}/item_factors"))
    return _CACHE[full_key]
