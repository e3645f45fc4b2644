"""The corpus operators applied to whole tables, one function for each result.

Every function takes a session and the folder of the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.common import id_remainder, read_raw
from recoflow.llm.divergence import audit_sources
from recoflow.llm.exact import find_copies
from recoflow.llm.language import identify_languages, learn_languages
from recoflow.llm.leaks import find_leaks
from recoflow.llm.licenses import scan_licenses
from recoflow.llm.mixing import mix_sources
from recoflow.llm.near import similarity_join
from recoflow.llm.packing import pack
from recoflow.llm.pages import extract_articles
from recoflow.llm.private import find_private
from recoflow.llm.resampling import resample
from recoflow.llm.scoring import learn, score_documents
from recoflow.llm.toxicity import Lexicon, learn_lexicon, score_toxicity


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row with the same text stays, and how many share it."""
    return find_copies(read_raw(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near copies (five-word n-grams, similarity 0.8 or more)."""
    return similarity_join(read_raw(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(read_raw(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return with_checksums(pieces)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by the crc32 of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes())
                    for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64()), *batch.columns[3:6]],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return pieces.mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint")


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the place of the overlap."""
    return find_leaks(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))


def toxicity_lexicon(spark: SparkSession, data_dir: str, fold: int | None = None) -> Lexicon:
    """Learn the toxicity lexicon from the labelled documents whose id hashes outside ``fold``."""
    docs, labels = (read_raw(spark, data_dir, t) for t in ("documents", "labels"))
    return learn_lexicon(docs, labels if fold is None else labels.where(id_remainder(F.col("doc_id"), 5) != fold))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of them is held out from learning."""
    scored = score_toxicity(read_raw(spark, data_dir, "documents"), toxicity_lexicon(spark, data_dir, fold=0))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the four basic kinds."""
    found = find_private(read_raw(spark, data_dir, "documents"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in basic]
    digest = F.sha2(listed(of_kind(*basic)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.col("spans.score").alias("scores"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, and its length in code points."""
    return extract_articles(read_raw(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by the model and by word counts; a seventh is held out."""
    docs, folder = read_raw(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model, words = learn(docs.where(~held_out), folder)
    found = score_documents(docs, model, words, folder)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice of every document, with its family and how near it is to a template."""
    return scan_licenses(read_raw(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives each source its target share."""
    found = mix_sources(read_raw(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to be worded like the benchmark; every document with its score."""
    return resample(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return audit_sources(read_raw(spark, data_dir, "documents"))
