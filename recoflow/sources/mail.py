"""Labelled mail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.sources.tables import read_table

# Numeric label of each class folder: ham is 1, spam is 0.
CLASS_LABELS = {"ham": 1.0, "spam": 0.0}


def class_label(class_col=None, labels: dict | None = None):
    """Numeric label of a class folder name (null for an unknown class)."""
    class_col = F.col("class_name") if class_col is None else class_col
    labels = labels or CLASS_LABELS
    expr = None
    for name, value in labels.items():
        expr = (F.when(class_col == name, F.lit(value)) if expr is None
                else expr.when(class_col == name, F.lit(value)))
    return expr.cast("double")


def read_mail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_lines")


def mail_examples(mail_lines: DataFrame) -> DataFrame:
    """Every mail line with its numeric label: path, line_no, text, label."""
    return mail_lines.select("path", "line_no", "text", class_label().alias("label"))


def read_text_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read folders of text files, one row per line, as path, class_name, line_no, text.

    ``folders`` maps a class name to a folder.  Line numbers follow each file's
    line order.
    """
    frames = []
    for class_name, folder in folders.items():
        files = spark.read.text(folder, wholetext=True).select(
            F.col("_metadata.file_path").alias("path"), F.col("value"))
        lines = files.select(
            "path", F.lit(class_name).alias("class_name"),
            F.posexplode(F.split(F.regexp_replace("value", "\r?\n\\z", ""), "\r?\n")))
        frames.append(lines.select("path", "class_name",
                                   (F.col("pos") + 1).cast("int").alias("line_no"),
                                   F.col("col").alias("text")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
