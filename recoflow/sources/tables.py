"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with its schema declared up front, so a file whose column
types disagree fails the read instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT, "
                     "ingested_at TIMESTAMP",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_answers": "user_id BIGINT, movie_id BIGINT, answer BIGINT, answered_at TIMESTAMP",
    "artist_plays": "user_id BIGINT, artist_id BIGINT, plays BIGINT",
    "artist_lines": "line_id BIGINT, line STRING",
    "artist_aliases": "alias_id BIGINT, canonical_id BIGINT",
    "artist_answers": "user_id BIGINT, artist_id BIGINT, answer BIGINT",
    "weather_observations": "row_id STRING, play STRING, outlook STRING, temperature STRING, "
                            "humidity STRING, wind STRING",
    "coded_days": "day_id BIGINT, outlook DOUBLE, temperature DOUBLE, humidity DOUBLE, "
                  "wind DOUBLE, label DOUBLE",
    "mail_lines": "path STRING, class_name STRING, line_no INT, text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
