"""Prepare a training corpus: filter, deduplicate, decontaminate and pack the documents.

Each stage takes the documents that the one before it kept and returns those that it keeps, with all
their columns; the last one returns packed token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.common import keep_rows, read_raw, saved
from recoflow.llm.exact import find_copies
from recoflow.llm.leaks import find_leaks
from recoflow.llm.near import similarity_join
from recoflow.llm.packing import pack
from recoflow.llm.queries import toxicity_lexicon
from recoflow.llm.toxicity import without_toxic

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
DOCUMENTS_AT_ONCE = 1000
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_short_batches(stage: Stage) -> Stage:
    """Let the tasks of ``stage`` hold few documents at once, since their texts may be long.

    The result is computed after the stage returns, so the session keeps the setting; a smaller one stays as it is.
    """
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= DOCUMENTS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, DOCUMENTS_AT_ONCE)
        return stage(spark, docs, sf_dir)
    return run_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score under 0.5 for toxicity."""
    return without_toxic(docs, toxicity_lexicon(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return keep_rows(docs, find_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_rows(docs, similarity_join(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    leaked = find_leaks(docs, read_raw(spark, sf_dir, "benchmark")).select("doc_id", "text_key").distinct()
    return keep_rows(docs, saved(leaked, "leaked").withColumn("kept", F.lit(False)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", in_short_batches(drop_toxic)),
    ("exact copies", in_short_batches(drop_exact_copies)),
    ("near copies", in_short_batches(drop_near_copies)),
    ("benchmark leaks", in_short_batches(drop_leaks)),
    ("packing", in_short_batches(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next one starts."""
    docs = read_raw(spark, sf_dir, "documents")
    before = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
