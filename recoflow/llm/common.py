"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recoflow.session import new_run_dir
from recoflow.sources.tables import table_path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` under the shared work folder and read them back.

    This cuts lineage: later steps survive lost executors without computing ``rows`` again, and
    Spark knows the size of what it reads.
    """
    path = f"{new_run_dir(rows.sparkSession, 'llm')}/{job}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``; a null id counts as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(parts))


def text_bytes(text: str = "text") -> Column:
    """The text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def text_hash(text: str = "text") -> Column:
    """64-bit hash that, with the document id, names a row in joins; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps, with all their columns.

    ``found`` has one row for each row of ``docs``, with doc_id, text_key (``text_hash``) and kept.
    Where rows repeat both id and text and one of them is kept, one stays.
    """
    verdict = found.groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("kept"), (F.count(F.lit(1)) > F.count(F.when(F.col("kept"), 1))).alias("fewer"))
    verdict = saved(verdict.where("fewer").drop("fewer"), "dropped")

    def matching(rows: DataFrame, how: str) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(rows["doc_id"]) & (text_hash() == rows["text_key"])
        return docs.join(rows, same, how)

    rest = matching(verdict, "left_anti")
    repeated = verdict.where("kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that each part holds about ``most_bytes`` of the binary ``column``, or one long value."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def with_texts(rows: DataFrame, prepare: Callable[[], Callable[[list[str]], list]], added: str) -> DataFrame:
    """Replace the column ``text`` (no nulls) of ``rows`` by the columns ``added``, computed from it.

    ``prepare`` runs once in each task and returns the function that turns a list of texts into one
    list or array for each added column.  Other columns pass through as they are, nulls included.
    """
    kept = [c for c in rows.columns if c != "text"]
    before = rows.select(*kept).schema
    after = StructType(before.fields + StructType.fromDDL(added).fields)
    types = to_arrow_schema(StructType.fromDDL(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = compute(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(x, f.type) for x, f in zip(found, types)],
                    names=kept + types.names)

    return rows.mapInArrow(run, after)


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text) of ``docs``, null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text"))
