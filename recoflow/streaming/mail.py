"""Sorting mail as it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.text import tokenize
from recoflow.operators.naive_bayes import fit_counts
from recoflow.operators.tree import NUM_FEATURES, term_counts
from recoflow.plans.mail import message_term_counts
from recoflow.session import new_run_dir
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.sources.mail import class_label, read_mail_lines
from recoflow.streaming.common import for_each_batch, kept, stream_table

VERDICTS = "path string, lines bigint, prob_spam double, prediction double"


def _in_mailbox(name: str) -> Column:
    return F.get(F.split("path", "/"), F.lit(1)).eqNullSafe(name)


def fit_word_model(spark: SparkSession, data_dir: str, mailbox: str) -> DataFrame:
    """What each hashed word tells about a message, learned from all mailboxes but ``mailbox``.

    One row for each bucket: bucket, gain (log odds of ham over spam for one such word).  The row without a
    bucket holds the log odds of a message without words.
    """
    others = ~_in_mailbox(mailbox)
    messages = read_mail_lines(spark, data_dir).where(others).select("path", class_label().alias("label")).distinct()
    counts = message_term_counts(spark, data_dir).where(others)
    labelled, paths = messages.agg(F.count(F.lit(1)), F.countDistinct("path")).first()
    if labelled > paths:
        # Some message is in several classes, each of which its words count for, or has no path, so that they count for
        # none.  That takes a join with the messages; otherwise the words' own labels do.
        counts = counts.drop("label")
    gains, unknown, prior = fit_counts(messages, counts, ["path"], NUM_FEATURES)
    buckets = spark.range(NUM_FEATURES).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(gains, "bucket", "left").select("bucket", F.coalesce("gain", F.lit(unknown)).alias("gain")).unionByName(
        spark.createDataFrame([(None, prior)], "bucket int, gain double"))


def streaming_inbox_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None, stream: DataFrame | None = None,
                           mailbox: str = "inbox") -> DataFrame:
    """Sort the messages that arrive in ``mailbox`` into spam (0) and ham (1), by a word model of all other mailboxes.

    The model is fitted and saved under ``out_dir`` before the stream starts; restarts use the saved one.  A
    message's lines may arrive apart and in any order.  Spark's state store keeps the sum of what its words tell,
    in decimals, so that the order of adding doesn't matter, and each change replaces the message's row
    in a table.  Columns: path, lines (arrived so far), prob_spam, prediction (0 on a tie).
    """
    out = out_dir or new_run_dir(spark, "inbox-filter")
    model = kept(spark, f"{out}/model", lambda: fit_word_model(spark, data_dir, mailbox).coalesce(1))
    prior = model.where("bucket is null").first()["gain"]
    gains = F.broadcast(model.where("bucket is not null"))  # one row for each of the 10,000 buckets

    source = stream if stream is not None else stream_table(spark, data_dir, "mail_lines")
    lines = source.where(_in_mailbox(mailbox)).select("path", tokenize(F.col("text")).alias("tokens"))
    words = term_counts(lines, ["path"]).select("path", F.posexplode_outer("term_counts").alias("place", "word"))
    told = (F.col("word.count") * F.col("gain")).cast("decimal(28,14)")
    messages = words.join(gains, F.col("word.bucket") == F.col("bucket"), "left").groupBy("path").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("lines"), F.coalesce(F.sum(told).cast("double"), F.lit(0.0)).alias("told"))
    odds = F.col("told") + prior
    verdicts = messages.select("path", "lines", (1 / (1 + F.exp(odds))).alias("prob_spam"), (odds > 0).cast("double").alias("prediction"))

    for_each_batch(verdicts, lambda batch, _: merge_keyed(batch.sparkSession, f"{out}/verdicts", batch, ["path"]),
                   f"{out}/_checkpoint", output_mode="update")
    return read_keyed(spark, f"{out}/verdicts", VERDICTS)
