"""Hashing helpers: term buckets and seeded pseudo-random numbers per key."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR = StructType([StructField("v", VectorUDT())])


def term_bucket(term: str, num_buckets: int) -> int:
    """The bucket that ``HashingTF`` gives one term."""
    return HashingTF(numFeatures=num_buckets).indexOf(term)


def vector_counts(vector: Column) -> Column:
    """The entries of a sparse vector as an array of (bucket, count), in order of buckets.

    SQL functions can't look into a vector column, but its JSON form has all parts, so no Python runs.
    """
    parts = F.from_json(F.to_json(F.struct(vector.alias("v"))), "v struct<indices:array<int>,values:array<double>>")["v"]
    return F.arrays_zip(parts["indices"].alias("bucket"), parts["values"].alias("count"))


def counts_vector(counts: Column, num_buckets: int) -> Column:
    """The reverse of ``vector_counts``: a sparse vector from an array of (bucket, count), by way of JSON."""
    ordered = F.array_sort(counts)
    parts = F.struct(F.lit(0).alias("type"), F.lit(num_buckets).alias("size"), ordered["bucket"].alias("indices"),
                     ordered["count"].alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), _VECTOR)["v"]


def legacy_bucket(term: Column, num_buckets: int = 10000) -> Column:
    """The bucket the RDD-based hashing term counter gave a term.

    That older counter hashed with Spark SQL's ``hash`` (MurmurHash3 whose
    last partial word is mixed byte by byte), so its buckets differ from
    ``HashingTF`` for terms whose UTF-8 length is not a multiple of 4.
    JVM-side: no Python involved.
    """
    return F.pmod(F.hash(term), F.lit(num_buckets))


def uniform_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key columns.

    The first 32 bits of the MD5 of ``seed:key1:key2...`` over 2^32, so the same
    rows always get the same value whatever the partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return top / F.lit(4294967296.0)
