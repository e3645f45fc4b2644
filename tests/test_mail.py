"""Mail jobs: SQL checks, hashing against HashingTF, and tree properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from recoflow.functions.hashing import term_bucket
from recoflow.operators import tree
from recoflow.operators.tree import term_count_rows
from recoflow.plans import mail
from tests.compare import assert_same_rows, duck

CASES = [
    (mail.mail_examples, mail.MAIL_EXAMPLES_SQL),
    (mail.tokenize_lines, mail.TOKENIZE_LINES_SQL),
    (mail.mail_corpus_summary, mail.MAIL_CORPUS_SUMMARY_SQL),
    (mail.hashed_term_counts, mail.HASHED_TERM_COUNTS_SQL),
    (mail.message_term_counts, mail.MESSAGE_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mail_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_known_buckets(spark):
    assert term_bucket("a", 10000) == 6467
    assert term_bucket("abcd", 10000) == 7100
    assert term_bucket("daily", 10000) == 6368
    assert term_bucket("", 10000) == 142593372 % 10000


def test_buckets_equal_hashing_tf(spark):
    # Made-up tokens covering empty, non-ASCII and every tail length.
    words = ["", "a", "ab", "abc", "abcd", "abcde", "Subject:", "café", "日本", "x" * 37]
    df = spark.createDataFrame([(w,) for w in words], "w string").select(
        "w", F.array("w").alias("t"))
    tf = HashingTF(inputCol="t", outputCol="v", numFeatures=10000).transform(df)
    for row in tf.collect():
        assert list(row["v"].indices) == [term_bucket(row["w"], 10000)]
    assert [r["bucket"] for r in term_count_rows(df, ["w"], "t").collect()] == [term_bucket(w, 10000) for w in words]


def test_term_counts_run_without_python(spark, small_dir):
    for job in (mail.hashed_term_counts, mail.message_term_counts, mail.message_examples):
        plan = job(spark, small_dir)._jdf.queryExecution().toString()
        assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_tokenize_rules(spark):
    from recoflow.functions.text import tokenize
    texts = ["Subject: ", "a  b", " a", "", "   ", "a\tb c", "x y  "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(tokenize(F.col("t"))).collect()]
    assert got == [["Subject:"], ["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], ["x", "y"]]


def test_hashed_counts_match_hashing_tf(spark, small_dir):
    counts = mail.hashed_term_counts(spark, small_dir)
    lines = mail.tokenize_lines(spark, small_dir)
    tf = HashingTF(inputCol="tokens", outputCol="v", numFeatures=10000).transform(lines)
    want = {}
    for r in tf.collect():
        for i, v in zip(r["v"].indices, r["v"].values):
            want[(r["path"], r["line_no"], int(i))] = float(v)
    got = {(r["path"], r["line_no"], r["bucket"]): r["count"] for r in counts.collect()}
    assert got == want
    sums = counts.groupBy("path", "line_no").agg(F.sum("count").alias("s"))
    bad = sums.join(lines, ["path", "line_no"]).where(F.col("s") != F.col("n_tokens")).count()
    assert bad == 0


def test_message_counts_sum_line_counts(spark, small_dir):
    per_msg = mail.message_term_counts(spark, small_dir)
    per_line = mail.hashed_term_counts(spark, small_dir).groupBy("path", "bucket").agg(
        F.sum("count").alias("c"))
    diff = per_msg.join(per_line, ["path", "bucket"], "full_outer").where(
        F.col("count").isNull() | F.col("c").isNull() | (F.col("count") != F.col("c"))).count()
    assert diff == 0


def test_tree_properties(spark, small_dir):
    nodes = mail.decision_tree_nodes(spark, small_dir).collect()
    by_id = {n["node_id"]: n for n in nodes}
    assert max(n["depth"] for n in nodes) <= 5
    for n in nodes:
        if not n["is_leaf"]:
            left, right = by_id[n["left_child"]], by_id[n["right_child"]]
            for c in ("class_0", "class_1"):
                assert abs(left[c] + right[c] - n[c]) < 1e-9
    # Walking the node table reproduces the model's predictions.
    preds = mail.tree_predictions(spark, small_dir)
    tf = HashingTF(inputCol="tokens", outputCol="v", numFeatures=10000).transform(
        mail.tokenize_lines(spark, small_dir))
    features = {(r["path"], r["line_no"]): r["v"] for r in tf.collect()}
    for r in preds.collect():
        v = features[(r["path"], r["line_no"])]
        node = by_id[0]
        while not node["is_leaf"]:
            node = by_id[node["left_child"] if v[node["feature"]] <= node["threshold"]
                         else node["right_child"]]
        assert node["prediction"] == r["prediction"]


def test_error_rate_laws(spark, small_dir):
    row = mail.decision_tree_error_rate(spark, small_dir).collect()[0]
    assert 0 <= row["error_rate"] <= 1
    paths = mail._examples(spark, small_dir).select("path", "in_test").distinct().collect()
    share = sum(p["in_test"] for p in paths) / len(paths)
    assert abs(share - 0.3) <= 4 * (0.21 / len(paths)) ** 0.5


def test_dropping_constant_buckets_keeps_the_tree(spark, small_dir):
    from recoflow.operators.tree import tree_pipeline
    examples = mail._examples(spark, small_dir)
    full = tree_pipeline().fit(examples.select("tokens", "label"))
    slim = mail._fitted(spark, small_dir)
    nodes = mail.decision_tree_nodes(spark, small_dir).collect()
    full_tree = full.stages[-1]
    assert full_tree.numNodes == slim.stages[-1].numNodes == len(nodes)
    assert full_tree.depth == max(n["depth"] for n in nodes)
    splits_full = sorted((int(line.split("feature ")[1].split(" ")[0]),
                          float(line.split("<= ")[1].rstrip(")")))
                         for line in full_tree.toDebugString.splitlines() if "<=" in line)
    splits_table = sorted((n["feature"], n["threshold"]) for n in nodes if not n["is_leaf"])
    assert splits_full == splits_table
    a = {(r["path"], r["line_no"]): r["prediction"] for r in full.transform(examples).collect()}
    b = {(r["path"], r["line_no"]): r["prediction"] for r in slim.transform(examples).collect()}
    assert a == b


def test_message_classifier_one_row_per_message(spark, small_dir):
    got = mail.message_text_classifier(spark, small_dir)
    paths = mail.mail_examples(spark, small_dir).select("path").distinct().count()
    assert got.count() == paths == got.select("path").distinct().count()
    lines = mail.tokenize_lines(spark, small_dir).groupBy("path").agg(F.sum("n_tokens").alias("t"))
    vectors = {r["path"]: sum(r["term_counts"].values) for r in mail.message_examples(spark, small_dir).collect()}
    assert all(vectors[r["path"]] == r["t"] for r in lines.collect())


def test_tree_is_reproducible(spark, small_dir):
    from recoflow.operators.tree import fit_tree
    examples = mail._examples(spark, small_dir).select("path", "line_no", "tokens", "label")
    a = fit_tree(examples, keys=["path", "line_no"]).stages[-1].toDebugString
    b = fit_tree(examples.repartition(3), keys=["path", "line_no"]).stages[-1].toDebugString
    # The first line names the model instance; the tree itself follows.
    assert a.splitlines()[1:] == b.splitlines()[1:]


def test_text_classifier_saves_tree_and_nodes(spark, small_dir, scratch):
    out = f"{scratch}/tc"
    preds = mail.text_classifier(spark, small_dir, output_dir=out)
    nodes = spark.read.parquet(f"{out}/nodes")
    assert nodes.count() == mail.decision_tree_nodes(spark, small_dir).count()
    err = spark.read.parquet(f"{out}/error_rate").first()
    want = mail.decision_tree_error_rate(spark, small_dir).first()
    assert (err["n_test"], err["n_wrong"]) == (want["n_test"], want["n_wrong"])
    assert preds.count() == mail.mail_examples(spark, small_dir).count()


def test_message_without_tokens_keeps_a_row(spark):
    from recoflow.operators.tree import count_vectors
    # Made-up counts: message "b" has no tokens at all.
    counts = spark.createDataFrame([("a", 1.0, 5, 2.0)], "path string, label double, bucket int, count double")
    paths = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "path string, label double")
    got = {r["path"]: r["term_counts"] for r in count_vectors(counts, ["path", "label"], universe=paths).collect()}
    assert got["a"][5] == 2.0 and got["b"].numNonzeros() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_model_comparison_equals_a_numpy_naive_bayes(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = {r["model"]: r for r in mail.mail_model_comparison(spark, data).collect()}
    content, label, x = {}, {}, {}
    for r in mail.read_mail_lines(spark, data).collect():
        content.setdefault(r["path"], []).append((r["line_no"], r["text"]))
        label[r["path"]] = int(r["class_name"] == "ham")
        x.setdefault(r["path"], np.zeros(10_000))
    for r in mail.message_term_counts(spark, data).collect():
        x[r["path"]][r["bucket"]] = r["count"]
    test = {r["path"] for r in mail._examples(spark, data).where("in_test").select("path").distinct().collect()}
    tested = {tuple(sorted(content[p])) for p in test}
    train = [p for p in content if p not in test and tuple(sorted(content[p])) not in tested]
    joint = []
    for c in (0, 1):
        own = [x[p] for p in train if label[p] == c]
        sums = np.sum(own, axis=0) if own else np.zeros(10_000)
        joint.append((np.log((len(own) + 1) / (len(train) + 2)), np.log((sums + 1) / (sums.sum() + 10_000))))
    predicted = {p: int(joint[1][0] + x[p] @ joint[1][1] > joint[0][0] + x[p] @ joint[0][1]) for p in test}
    wrong = lambda guess: [sum(label[p] == c and guess(p) != c for p in test) for c in (1, 0)]
    assert [rows["naive_bayes"]["ham_as_spam"], rows["naive_bayes"]["spam_as_ham"]] == wrong(predicted.get)
    most = int(sum(label[p] for p in train) * 2 > len(train))
    assert [rows["majority"]["ham_as_spam"], rows["majority"]["spam_as_ham"]] == wrong(lambda p: most)
    assert {r["n_test"] for r in rows.values()} == {len(test)} and set(rows) == {"tree", "naive_bayes", "majority"}


def test_tree_examples_are_spread_by_their_size_in_memory(spark, monkeypatch):
    rows = [(float(i % 2), [f"w{i % 7}", f"v{i % 2 if i % 5 else 2}"]) for i in range(60)]
    counted = HashingTF(inputCol="tokens", outputCol="term_counts", numFeatures=50).transform(
        spark.createDataFrame(rows, "label double, tokens array<string>").coalesce(1))
    fit, partitions = tree.DecisionTreeClassifier.fit, []
    monkeypatch.setattr(tree.DecisionTreeClassifier, "fit",
                        lambda self, data: partitions.append(data.rdd.getNumPartitions()) or fit(self, data))
    small = tree.tree_model(tree.fit_tree_on_counts(counted))
    monkeypatch.setattr(tree, "_TASK_BYTES", 500)
    large = tree.tree_model(tree.fit_tree_on_counts(counted))
    assert partitions[0] == 1 and partitions[1] >= 4
    assert small.toDebugString.split("\n")[1:] == large.toDebugString.split("\n")[1:]
