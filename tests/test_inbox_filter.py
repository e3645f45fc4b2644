"""The inbox filter, stopped and restarted, against one plain pass over all messages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recoflow.functions.hashing import term_bucket
from recoflow.operators.naive_bayes import fit_counts
from recoflow.plans.mail import message_term_counts
from recoflow.sources.mail import read_mail_lines
from recoflow.streaming.mail import fit_word_model, streaming_inbox_filter
from tests.test_streaming import _run_in_two_goes


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_inbox_filter_equals_one_plain_pass(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    found = {r["path"]: r for r in _run_in_two_goes(spark, data_dir, "mail_lines", scratch, streaming_inbox_filter,
                                                    F.desc("line_no")).collect()}
    lines, labels, counts = Counter(), {}, defaultdict(dict)
    for r in read_mail_lines(spark, data_dir).collect():
        lines[r["path"]] += 1
        labels[r["path"]] = int(r["class_name"] == "ham")
    for r in message_term_counts(spark, data_dir).collect():
        counts[r["path"]][r["bucket"]] = r["count"]
    inbox = {p for p in labels if p.split("/")[1] == "inbox"}
    assert found.keys() == inbox and inbox

    n, sums = [0, 0], [Counter(), Counter()]
    for path in labels.keys() - inbox:
        n[labels[path]] += 1
        sums[labels[path]].update(counts[path])
    totals = [sum(s.values()) for s in sums]
    for path in inbox:
        spam, ham = (math.log((n[c] + 1) / (sum(n) + 2)) + sum(
            k * math.log((sums[c][b] + 1) / (totals[c] + 10000)) for b, k in counts[path].items()) for c in (0, 1))
        row = found[path]
        assert row["lines"] == lines[path]
        assert row["prediction"] == float(ham > spam)
        assert row["prob_spam"] == pytest.approx(1 / (1 + math.exp(min(700, ham - spam))), rel=1e-6, abs=1e-12)


def test_a_message_without_words_gets_the_prior(spark, scratch):
    # Made-up mail: two spam messages and one ham elsewhere, and an empty one in the inbox.
    rows = [("m/old/1", "spam", 1, "buy now"), ("m/old/2", "spam", 1, "buy"), ("m/old/3", "ham", 1, "hello"), ("m/inbox/4", "ham", 1, " ")]
    spark.createDataFrame(rows, "path string, class_name string, line_no int, text string").write.parquet(f"{scratch}/mail_lines.parquet")
    row, = streaming_inbox_filter(spark, scratch, out_dir=f"{scratch}/out").collect()
    assert (row["path"], row["lines"], row["prediction"]) == ("m/inbox/4", 1, 0.0)
    assert row["prob_spam"] == pytest.approx(3 / 5)


# Made-up mail: a message in both classes, one without a class, one without a path, and a repeated text.
ODD_MAIL = [("m/old/1", "spam", 1, "buy now"), ("m/old/1", "ham", 2, "hello"), ("m/old/2", "ham", 1, "hello you"), ("m/old/3", "ham", 1, "hello you"),
            ("m/old/4", None, 1, "now"), (None, "ham", 1, "lost"), ("m/inbox/5", "ham", 1, "buy")]


@pytest.mark.parametrize("left_out, examples, spam, ham", [
    (set(), (1, 4), {"buy": 1, "now": 2, "hello": 1}, {"buy": 1, "now": 1, "hello": 3, "you": 2}),
    ({"m/old/1"}, (0, 3), {"now": 1}, {"hello": 2, "you": 2}),
    ({"m/old/1", None}, (0, 2), {"now": 1}, {"hello": 2, "you": 2}),
    ({r[0] for r in ODD_MAIL} - {"m/inbox/5"}, (0, 0), {}, {})])
def test_words_count_for_each_class_of_their_message(spark, scratch, left_out, examples, spam, ham):
    rows = [r for r in ODD_MAIL if r[0] not in left_out]
    spark.createDataFrame(rows, "path string, class_name string, line_no int, text string").write.parquet(f"{scratch}/mail_lines.parquet")
    found = {r["bucket"]: r["gain"] for r in fit_word_model(spark, scratch, "inbox").collect()}
    assert len(found) == 10001 and found[None] == pytest.approx(math.log((examples[1] + 1) / (examples[0] + 1)))
    for word in ("buy", "now", "hello", "you", "lost", "unseen"):
        assert found[term_bucket(word, 10000)] == pytest.approx(
            math.log((ham.get(word, 0) + 1) / (sum(ham.values()) + 10000)) - math.log((spam.get(word, 0) + 1) / (sum(spam.values()) + 10000)))


def test_counts_are_added_up_once(spark):
    evaluated = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(n):
        evaluated.add(1)
        return n

    examples = spark.createDataFrame([("a", 0.0), ("b", 1.0)], "path string, label double")
    counts = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 1.0), ("b", 7, 3.0)], "path string, bucket int, n double")
    gains, _, _ = fit_counts(examples, counts.select("path", "bucket", counted("n").alias("count")), ["path"], 10)
    assert {r["bucket"] for r in gains.collect()} == {1, 7}
    assert evaluated.value == 3
