"""Delimited text output and input for coded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True) -> None:
    """Write rows as delimited text with a header; an existing folder is never overwritten.

    Blanks at the ends of a value are kept.
    """
    (df.write.mode("errorifexists").option("sep", sep).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t",
                   header: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Read delimited text with a declared schema; by default a bad line fails the read."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", mode).csv(path))
