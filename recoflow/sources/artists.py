"""Artist catalogue lines and alias pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.text import (collapse_whitespace, field, field_or_default, java_split,
                                     java_trim, parse_int32)
from recoflow.sources.tables import read_table

BAD_ARTIST_ID = 9999


def parse_artist_lines_strict(lines: DataFrame) -> DataFrame:
    """Parse ``<id><TAB><name>`` lines strictly, tagging each with a reject reason.

    Fields are split at tabs (trailing empty fields dropped).  Reasons, first
    match wins: ``no_name`` (no second field), ``bad_id`` (field 0, trimmed, is
    not a 32-bit signed integer), ``zero_id`` (the id is 0).  Kept lines have a
    null reason.
    """
    fields = java_split(F.col("line"), "\t")
    artist_id = parse_int32(java_trim(field(fields, 0)))
    has_name = F.size(fields) >= 2
    reason = (F.when(~has_name, F.lit("no_name"))
              .when(artist_id.isNull(), F.lit("bad_id"))
              .when(artist_id == 0, F.lit("zero_id")))
    return lines.select(
        "line_id", "line",
        artist_id.cast("bigint").alias("artist_id"),
        java_trim(field(fields, 1)).alias("name"),
        reason.alias("reason"))


def artists_drop_bad(lines: DataFrame) -> DataFrame:
    """Lines that parse strictly: line_id, artist_id, name."""
    return (parse_artist_lines_strict(lines).where(F.col("reason").isNull())
            .select("line_id", "artist_id", "name"))


def artist_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines strict parsing drops: line_id, line, reason."""
    return (parse_artist_lines_strict(lines).where(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))


def artists_fill_bad(lines: DataFrame, bad_id: int = BAD_ARTIST_ID,
                     first_word: bool = True) -> DataFrame:
    """Parse lines tolerantly: white-space runs become one space, then split at spaces.

    An unparsable id becomes ``bad_id`` and a missing name the empty string; no
    line is dropped.  With ``first_word`` only the first word of the name is
    kept; otherwise everything after the id.
    """
    fields = java_split(collapse_whitespace(F.col("line")), " ")
    artist_id = field_or_default(fields, 0, "int", bad_id).cast("bigint")
    if first_word:
        name = F.coalesce(field(fields, 1), F.lit(""))
    else:
        name = F.when(F.size(fields) >= 2,
                      F.array_join(F.slice(fields, 2, F.size(fields)), " ")).otherwise(F.lit(""))
    return lines.select("line_id", artist_id.alias("artist_id"), name.alias("name"))


def artist_names(drop_bad: DataFrame) -> DataFrame:
    """One name per artist id from strictly parsed lines: the smallest by code points."""
    return drop_bad.groupBy("artist_id").agg(F.min("name").alias("name"))


def load_artists_drop_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists_drop_bad(read_table(spark, data_dir, "artist_lines"))


def load_artists_fill_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists_fill_bad(read_table(spark, data_dir, "artist_lines"))


def load_artist_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_line_rejects(read_table(spark, data_dir, "artist_lines"))


def alias_targets(aliases: DataFrame) -> DataFrame:
    """One target per alias id (the smallest); rows with an empty alias id drop."""
    return (aliases.where(F.col("alias_id").isNotNull())
            .groupBy("alias_id").agg(F.min("canonical_id").alias("canonical_id")))


def load_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_targets(read_table(spark, data_dir, "artist_aliases"))
