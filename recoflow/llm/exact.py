"""Exact deduplication with an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import saved, text_bytes, text_hash

_NO_ID = -(1 << 63)  # stands for a null id, so that any real id is larger
_ENTRY = "key bigint, digest binary, doc_id bigint, row bigint, copies bigint"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest()  # bytes.lower() changes A-Z only
                   for t in batch.column("_bytes").to_pylist()]
        keys = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">i8").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), batch.column("text_key"), pa.array(keys),
             pa.array(digests, pa.binary())],
            names=["doc_id", "row", "text_key", "key", "digest"])


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    """One entry for each distinct text of ``rows``: chains equal keys, then compares their bytes."""
    if rows.empty:
        return rows
    rows = rows.sort_values(["key", "digest", "doc_id", "row"], kind="stable", ignore_index=True)
    key, digest = rows["key"].to_numpy(), rows["digest"].to_numpy()
    last = np.append((key[1:] != key[:-1]) | (digest[1:] != digest[:-1]), True)
    copies = np.diff(np.concatenate([[0], np.cumsum(rows["copies"].to_numpy())[last]]))
    return rows[last].assign(copies=copies)


def _fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield _fold(rows)


def split_buckets(cells: dict[int, int], depth: int, capacity: int) -> dict[int, int]:
    """Map each cell (the leading ``depth`` bits of a key) to the bucket that holds it.

    ``cells`` counts entries by cell.  The directory starts with one bucket and doubles, by one more
    bit of the key, for as long as a bucket holds over ``capacity`` entries and has bits left.
    """
    found: dict[int, int] = {}
    overfull = [sorted(cells)]
    for used in range(depth + 1):
        split: dict[int, list[int]] = {}
        for bucket in overfull:
            if used == depth or sum(cells[c] for c in bucket) <= capacity:
                number = len(set(found.values()))
                found.update(dict.fromkeys(bucket, number))
                continue
            for c in bucket:
                split.setdefault(c >> (depth - used - 1), []).append(c)
        overfull = list(split.values())
    return found


def find_copies(docs: DataFrame, depth: int = 14, capacity: int = 20_000) -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z.

    Returns one row for each row of ``docs``: doc_id, keep_id (largest id with this text),
    group_size, kept and text_sha256.  A null text counts as empty.  A null id is smaller than any
    other.  Of rows equal in id and text, one is kept.  Only ``doc_id`` and ``text`` are read, so
    further columns may have any name; no rows give no rows.

    The index lies on shared files.  An entry has a 64-bit key and the SHA-256 digest of the whole
    text, so texts never move.  Each task first folds its own copies into one entry, which leaves a
    text that fills a third of the table with one entry a task and batch.  A directory over the
    leading bits of the keys is doubled until no bucket is overfull; one task owns each bucket's key
    range, chains entries with equal keys and compares their bytes.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"),
                       F.monotonically_increasing_id().alias("row"), text_hash().alias("text_key"),
                       text_bytes().alias("_bytes"))
    rows = saved(rows.mapInArrow(_digests, "doc_id bigint, row bigint, text_key bigint, key bigint, digest binary"), "texts")
    entries = saved(rows.select("key", "digest", "doc_id", "row", F.lit(1).cast("bigint").alias("copies"))
                    .mapInPandas(_fold_batches, _ENTRY), "index")
    cell = F.shiftrightunsigned("key", 64 - depth)
    counts = {r[0]: r[1] for r in entries.groupBy(cell).count().collect()}  # at most 2^depth rows
    directory = docs.sparkSession.createDataFrame(
        list(split_buckets(counts, depth, capacity).items()), "cell bigint, bucket bigint")
    texts = (entries.withColumn("cell", cell).join(F.broadcast(directory), "cell")
             .select("bucket", *entries.columns).groupBy("bucket")
             .applyInPandas(lambda rows: _fold(rows.drop(columns="bucket")), _ENTRY)
             .where("copies > 1")
             .select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "copies"))
    found = rows.join(texts, "digest", "left")
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return found.select(
        real("doc_id").alias("doc_id"),
        F.when(F.col("copies").isNull(), real("doc_id")).otherwise(real("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_key")
