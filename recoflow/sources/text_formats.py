"""Readers for plain-text inputs: delimited ratings, catalogue, plays, aliases,
weather rows and coded examples.

Each reader declares its schema; strict readers fail the job on a malformed
line (``FAILFAST``), tolerant ones keep going as described.  A header line
can be skipped with ``header=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RATINGS_CSV_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
PLAYS_SCHEMA = "user_id BIGINT, artist_id BIGINT, plays BIGINT"
ALIASES_SCHEMA = "alias_id BIGINT, canonical_id BIGINT"
OBSERVATIONS_SCHEMA = ("row_id STRING, play STRING, outlook STRING, temperature STRING, "
                       "humidity STRING, wind STRING")
FEATURE_COLUMNS = ("outlook", "temperature", "humidity", "wind")


def _csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
         mode: str = "FAILFAST", quote: str | None = None) -> DataFrame:
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .option("mode", mode))
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def _strict(df: DataFrame) -> DataFrame:
    # Selecting every column makes the CSV parser validate each field, so a
    # malformed line fails even when a later step needs only some columns.
    return df.select(*df.columns)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """``user,movie,rating,timestamp`` lines; a malformed line fails the job."""
    return _strict(_csv(spark, path, RATINGS_CSV_SCHEMA, header=header))


def read_movies_csv(spark: SparkSession, path: str, header: bool = False,
                    cut_at_comma: bool = False) -> DataFrame:
    """``id,title,...`` lines into movie_id, title; later fields are ignored.

    Quoted titles keep their commas; ``cut_at_comma`` ignores quotes, so a
    title ends at its first comma.  A missing id fails.
    """
    raw = (spark.read.option("sep", ",").option("header", header).option("mode", "PERMISSIVE")
           .option("quote", "\u0000" if cut_at_comma else '"').csv(path))
    first, second = raw.columns[0], raw.columns[1] if len(raw.columns) > 1 else None
    movie_id = F.col(first).cast("bigint")
    checked = F.when(movie_id.isNull(), F.raise_error(F.concat(F.lit("movies: bad id "),
                                                               F.coalesce(F.col(first), F.lit("null")))))
    title = F.col(second) if second else F.lit(None).cast("string")
    return raw.select(checked.otherwise(movie_id).alias("movie_id"), title.alias("title"))


def read_plays_txt(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated ``user artist count`` lines; a malformed line fails the job."""
    return _strict(_csv(spark, path, PLAYS_SCHEMA, sep=" "))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines as (line_id, line); ids are unique and follow the file order."""
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.col("_metadata.file_path").alias("_file"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "line")


def read_aliases_txt(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``alias canonical`` lines; an empty first field becomes a null alias."""
    return _strict(_csv(spark, path, ALIASES_SCHEMA, sep="\t"))


def read_observations_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Raw categorical rows: row_id, play, outlook, temperature, humidity, wind (strings)."""
    return _csv(spark, path, OBSERVATIONS_SCHEMA, header=header, mode="PERMISSIVE")


def read_examples_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Four numeric features and a trailing label per line; a bad line fails the job."""
    schema = ", ".join(f"{c} DOUBLE" for c in FEATURE_COLUMNS) + ", label DOUBLE"
    return _strict(_csv(spark, path, schema, header=header))


def read_features_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Four numeric features per line, for scoring; a bad line fails the job."""
    schema = ", ".join(f"{c} DOUBLE" for c in FEATURE_COLUMNS)
    return _strict(_csv(spark, path, schema, header=header))


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as (line_key, line), each with a lasting key.

    The key is the line's place in all files, one after the other by name: the bytes before it, with one for
    each line end.  It depends on the files alone, not on how they are split among tasks, and stays when
    files with later names are added.  Lines are placed within their split first, then each split after
    those before it.
    """
    split = ["_file", "_begin"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_begin"),
        F.monotonically_increasing_id().alias("_row"), (F.octet_length("value") + 1).cast("bigint").alias("_bytes"))
    before = lambda window: F.coalesce(F.sum("_bytes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = lines.groupBy(*split).agg(F.sum("_bytes").alias("_bytes")).select(
        *split, before(Window.orderBy(*split)).alias("_before"))  # one row for each split
    placed = lines.withColumn("_within", before(Window.partitionBy(*split).orderBy("_row")))
    return placed.join(splits, split).select((F.col("_before") + F.col("_within")).alias("line_key"), "line")


def read_keyed_examples(spark: SparkSession, path: str) -> DataFrame:
    """Coded examples of text files that carry no row key: day_id, four features and label.

    ``day_id`` is the key of ``read_keyed_lines``.  A line that is not five numbers fails the job.
    """
    lines = read_keyed_lines(spark, path).withColumn("_n", F.transform(F.split("line", ",", -1), lambda v: v.try_cast("double")))
    bad = (F.size("_n") != 5) | F.exists("_n", lambda v: v.isNull())
    numbers = F.when(bad, F.raise_error(F.concat(F.lit("not five numbers: "), "line"))).otherwise(F.col("_n"))
    return lines.select(F.col("line_key").alias("day_id"), numbers.alias("_n")).select(
        "day_id", *[F.col("_n")[i].alias(c) for i, c in enumerate((*FEATURE_COLUMNS, "label"))])
