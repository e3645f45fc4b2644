"""Mail jobs: labelled lines, tokens, hashed term counts and the decision-tree classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.hashing import uniform_hash
from recoflow.functions.text import strip_spaces, tokenize
from recoflow.operators.naive_bayes import predict_counts
from recoflow.operators.tree import (NUM_FEATURES, count_vectors, fit_tree, fit_tree_on_counts,
                                     node_table, saved_node_table, saved_tree_path,
                                     term_count_rows, tree_feature_map, tree_model, written_by_key)
from recoflow.plans.models import input_state
from recoflow.session import new_run_dir
from recoflow.sources.mail import class_label, mail_examples as examples_of, read_mail_lines

TEST_SHARE = 0.3
SPLIT_SEED = 11

# ---------------------------------------------------------------------------
# SQL statements of the same results.

MAIL_TOKENS_SQL = """mail_tokens AS (
  SELECT path, line_no, class_name, text,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
  FROM mail_lines)"""

MAIL_EXAMPLES_SQL = """SELECT path, line_no, text,
       CASE class_name WHEN 'ham' THEN 1.0 WHEN 'spam' THEN 0.0 END AS label
FROM mail_lines"""

TOKENIZE_LINES_SQL = f"""WITH {MAIL_TOKENS_SQL}
SELECT path, line_no, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM mail_tokens"""

MAIL_CORPUS_SUMMARY_SQL = f"""WITH {MAIL_TOKENS_SQL},
messages AS (SELECT path, class_name, list(text ORDER BY line_no) AS content FROM mail_lines
             GROUP BY path, class_name),
per_class AS (SELECT class_name, count(*) AS messages, count(DISTINCT content) AS distinct_messages
              FROM messages GROUP BY class_name)
SELECT t.class_name, p.messages, count(*) AS lines, p.distinct_messages,
       count(*) FILTER (WHERE t.line_no = 1 AND trim(t.text, ' ') = 'Subject:') AS empty_subjects,
       avg(len(t.tokens)) AS mean_tokens
FROM mail_tokens t JOIN per_class p USING (class_name)
GROUP BY t.class_name, p.messages, p.distinct_messages"""

TEST_PATHS_SQL = """test_paths AS (
  SELECT DISTINCT path, ('0x' || substr(md5('11:' || path), 1, 8))::BIGINT / 4294967296.0 < 0.3 AS in_test
  FROM mail_lines)"""

# MurmurHash3 (x86, 32-bit, seed 42) over a token's UTF-8 bytes, in SQL with
# unsigned 64-bit arithmetic masked to 32 bits.
_MASK32 = "4294967295"


def _mul32(a: str, c: str) -> str:
    return f"((({a})::UBIGINT * {c}::UBIGINT) % 4294967296::UBIGINT)"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK32}::UBIGINT)"


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, "3432918353"), 15), "461845907")


TOKEN_HASH_SQL = f"""token_bytes AS (
  SELECT t, list_transform(range(octet_length(encode(t))::BIGINT),
         lambda i: ('0x' || substr(hex(encode(t)), (2 * i + 1)::BIGINT, 2))::UBIGINT) AS b
  FROM (SELECT DISTINCT t FROM mail_token_rows) d),
token_blocks AS (
  SELECT t, len(b) AS n,
         list_transform(range((len(b) // 4)::BIGINT), lambda j: b[4 * j + 1] | (b[4 * j + 2] << 8)
                        | (b[4 * j + 3] << 16) | (b[4 * j + 4] << 24)) AS ks,
         list_reduce(list_transform(range((len(b) % 4)::BIGINT),
                                    lambda j: b[(len(b) // 4) * 4 + j + 1] << (8 * j)),
                     lambda a, x: a | x, 0::UBIGINT) AS tail
  FROM token_bytes),
token_body AS (
  SELECT t, n, tail,
         list_reduce(ks, lambda h, k: (({_mul32(_rotl32(f"xor(h, {_mix_k('k')})", 13), '5')}
                                        + 3864292196::UBIGINT) % 4294967296::UBIGINT), 42::UBIGINT) AS h
  FROM token_blocks),
token_mixed AS (
  SELECT t, xor(CASE WHEN n % 4 > 0 THEN xor(h, {_mix_k('tail')}) ELSE h END, n::UBIGINT) AS h
  FROM token_body),
token_final AS (
  SELECT t, xor(h3, h3 >> 16) AS h FROM (
    SELECT t, {_mul32('xor(h2, h2 >> 13)', '3266489909')} AS h3 FROM (
      SELECT t, {_mul32('xor(h, h >> 16)', '2246822507')} AS h2 FROM token_mixed) x) y),
token_buckets AS (
  SELECT t, CAST((((CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END)
                   % 10000) + 10000) % 10000 AS INTEGER) AS bucket
  FROM token_final)"""

_WITH_TOKEN_BUCKETS = f"""WITH {MAIL_TOKENS_SQL},
mail_token_rows AS (SELECT path, line_no, class_name, unnest(tokens) AS t FROM mail_tokens),
{TOKEN_HASH_SQL}"""

HASHED_TERM_COUNTS_SQL = f"""{_WITH_TOKEN_BUCKETS}
SELECT r.path, r.line_no, b.bucket, CAST(count(*) AS DOUBLE) AS count
FROM mail_token_rows r JOIN token_buckets b USING (t) GROUP BY r.path, r.line_no, b.bucket"""

MESSAGE_TERM_COUNTS_SQL = f"""{_WITH_TOKEN_BUCKETS}
SELECT r.path, CASE r.class_name WHEN 'ham' THEN 1.0 WHEN 'spam' THEN 0.0 END AS label, b.bucket,
       CAST(count(*) AS DOUBLE) AS count
FROM mail_token_rows r JOIN token_buckets b USING (t) GROUP BY r.path, r.class_name, b.bucket"""

# ---------------------------------------------------------------------------


def mail_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mail line with label 1.0 for ham and 0.0 for spam: path, line_no, text, label."""
    return examples_of(read_mail_lines(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail_lines(spark, data_dir).withColumn("tokens", tokenize(F.col("text")))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line split at single spaces: path, line_no, tokens, n_tokens."""
    return _tokens(spark, data_dir).select("path", "line_no", "tokens",
                                           F.size("tokens").alias("n_tokens"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, token counts in 10,000 MurmurHash3 buckets: path, line_no, bucket, count."""
    return term_count_rows(_tokens(spark, data_dir), ["path", "line_no"], num_buckets=NUM_FEATURES)


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed token counts per whole message (all lines of a path): path, label, bucket, count."""
    lines = _tokens(spark, data_dir).withColumn("label", class_label())
    per_line = term_count_rows(lines, ["path", "label"], num_buckets=NUM_FEATURES)
    return per_line.groupBy("path", "label", "bucket").agg(F.sum("count").alias("count"))


def _content() -> list[Column]:
    """Aggregates over a message's lines that are equal for equal contents (see ``mail_corpus_summary``)."""
    sums = [F.sum(F.xxhash64(F.lit(i), "line_no", "text").cast("decimal(20,0)")).alias(f"_h{i}") for i in (1, 2)]
    return [*sums, F.count(F.lit(1)).alias("_n")]


def mail_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: messages, lines, distinct message contents, empty subjects, mean tokens.

    A message's content is compared by a fingerprint built with aggregates
    only: two sums (with different seeds) of 64-bit hashes of (line_no, text)
    over its lines, and its line count.  Equal contents always give equal
    fingerprints; two different contents agree on all 128 hash bits only by
    chance.  No message is ever gathered into one row, however long it is.
    """
    lines = read_mail_lines(spark, data_dir)
    messages = lines.groupBy("class_name", "path").agg(*_content())
    per_class = messages.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("_h1", "_h2", "_n").alias("distinct_messages"))
    empty_subject = (F.col("line_no") == 1) & (strip_spaces(F.col("text")) == "Subject:")
    per_line = lines.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(empty_subject).alias("empty_subjects"),
        F.avg(F.size(tokenize(F.col("text")))).alias("mean_tokens"))
    return per_class.join(per_line, "class_name").select(
        "class_name", "messages", "lines", "distinct_messages", "empty_subjects", "mean_tokens")


# ---------------------------------------------------------------------------
# Decision tree.


def _examples(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    lines = _tokens(spark, data_dir)
    in_test = uniform_hash(seed, F.col("path")) < TEST_SHARE
    return lines.select("path", "line_no", "tokens", class_label().alias("label"),
                        in_test.alias("in_test"))


_TREES: dict[tuple, object] = {}


def _fitted(spark: SparkSession, data_dir: str):
    key = (spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir, ["mail_lines"]))
    if key not in _TREES:
        examples = _examples(spark, data_dir).select("path", "line_no", "tokens", "label")
        _TREES[key] = fit_tree(examples, keys=["path", "line_no"])
    return _TREES[key]


def clear_cache() -> None:
    """Forget fitted trees."""
    _TREES.clear()


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: path, line_no, label, in_test (30% of paths, seeded), prediction."""
    model = _fitted(spark, data_dir)
    scored = model.transform(_examples(spark, data_dir))
    return scored.select("path", "line_no", "label", "in_test", "prediction")


def decision_tree_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test lines whose prediction differs from the label: n_test, n_wrong, error_rate."""
    p = tree_predictions(spark, data_dir).where(F.col("in_test"))
    return p.agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong")).withColumn(
        "error_rate", F.when(F.col("n_test") > 0, F.col("n_wrong") / F.col("n_test")))


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted mail tree as a node table (saved under the work folder)."""
    path = new_run_dir(spark, "decision-tree")
    return node_table(spark, _fitted(spark, data_dir), f"{path}/tree")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-5 gini tree on hashed term counts of all lines; one summary row.

    Columns: lines (training rows), nodes, depth, features (hash buckets),
    used_features (buckets whose count varies), root_feature and root_threshold,
    model_path (where the model is saved).
    """
    fitted = _fitted(spark, data_dir)
    model = tree_model(fitted)
    used = tree_feature_map(fitted)
    path = f"{new_run_dir(spark, 'decision-tree')}/tree"
    nodes = node_table(spark, fitted, path)
    root = nodes.where(F.col("node_id") == 0)
    return root.select(
        (F.col("class_0") + F.col("class_1")).cast("bigint").alias("lines"),
        F.lit(model.numNodes).alias("nodes"), F.lit(model.depth).alias("depth"),
        F.lit(NUM_FEATURES).alias("features"),
        F.lit(model.numFeatures if used is None else len(used)).alias("used_features"),
        F.col("feature").alias("root_feature"),
        F.col("threshold").alias("root_threshold"), F.lit(path).alias("model_path"))


def text_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The text classifier job.

    Labels lines by folder, fits the tree on all lines, saves the tree and its
    node table, writes the per-line predictions and the test error rate under
    ``output_dir`` and returns the predictions.
    """
    out = output_dir or new_run_dir(spark, "text-classifier")
    model = _fitted(spark, data_dir)
    model.write().save(f"{out}/pipeline")
    saved_node_table(spark, saved_tree_path(model, f"{out}/pipeline"),
                     tree_feature_map(model)).write.parquet(f"{out}/nodes")
    tree_predictions(spark, data_dir).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    (predictions.where(F.col("in_test"))
     .agg(F.count(F.lit(1)).alias("n_test"),
          F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"))
     .withColumn("error_rate", F.try_divide("n_wrong", "n_test"))
     .write.parquet(f"{out}/error_rate"))
    return predictions


# ---------------------------------------------------------------------------
# Message-level classifier.


def message_examples(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """One example per message (all lines of a path): path, label, in_test, term_counts.

    The vector is built from the per-(path, bucket) counts, which are summed
    map-side and hold at most 10,000 entries per message.
    """
    paths = read_mail_lines(spark, data_dir).select("path", class_label().alias("label"))
    vectors = count_vectors(message_term_counts(spark, data_dir), ["path", "label"], universe=paths)
    return vectors.select("path", "label",
                          (uniform_hash(seed, F.col("path")) < TEST_SHARE).alias("in_test"),
                          "term_counts")


def message_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth-5 gini tree fitted on whole messages instead of lines.

    Same hashed term counts, labels, test paths and tree settings as the line
    classifier; one row per message: path, label, in_test, prediction.
    """
    examples = written_by_key(message_examples(spark, data_dir), ["path"], "message-classifier")
    model = fit_tree_on_counts(examples.select("term_counts", "label"))
    return model.transform(examples).select("path", "label", "in_test", "prediction")


def message_text_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test messages that the message-level tree gets wrong: n_test, n_wrong, error_rate."""
    tested = message_text_classifier(spark, data_dir).where("in_test")
    return tested.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong")).withColumn(
        "error_rate", F.try_divide("n_wrong", "n_test"))


def mail_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree, Naive Bayes and always guessing the more frequent class, on messages that none has seen.

    Test messages are those of the text classifier's test paths.  Training messages with the same content as
    one of them are left out.  Three rows: model, n_test, ham_as_spam, spam_as_ham, error_rate.
    """
    out = new_run_dir(spark, "mail-comparison")
    contents = read_mail_lines(spark, data_dir).groupBy("path", class_label().alias("label")).agg(*_content()).withColumn(
        "in_test", uniform_hash(SPLIT_SEED, F.col("path")) < TEST_SHARE)
    tested = contents.where("in_test").select("_h1", "_h2", "_n").distinct().withColumn("_known", F.lit(True))
    contents.join(tested, ["_h1", "_h2", "_n"], "left").select(
        "path", "label", "in_test", F.col("_known").isNull().alias("in_training")).write.parquet(f"{out}/messages")
    message_term_counts(spark, data_dir).drop("label").write.parquet(f"{out}/counts")
    messages, counts = spark.read.parquet(f"{out}/messages"), spark.read.parquet(f"{out}/counts")

    n_ham, n_spam = messages.where("in_training").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    majority = messages.withColumn("prediction", F.lit(float(n_ham > n_spam)))
    bayes = predict_counts(messages, counts, ["path"], F.col("in_training"), NUM_FEATURES)
    vectors = count_vectors(counts, ["path"], universe=messages).join(messages, "path")
    vectors = written_by_key(vectors, ["path"], "mail-comparison")
    tree = majority  # without training messages there is no tree to grow
    if n_ham + n_spam:
        tree = fit_tree_on_counts(vectors.where("in_training").select("term_counts", "label")).transform(vectors)

    def errors(name: str, predicted: DataFrame) -> DataFrame:
        wrong = lambda label: F.count_if((F.col("label") == label) & (F.col("prediction") != label))
        return predicted.where("in_test").agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("n_test"), wrong(1).alias("ham_as_spam"), wrong(0).alias("spam_as_ham"))

    return errors("tree", tree).unionByName(errors("naive_bayes", bayes)).unionByName(errors("majority", majority)).withColumn(
        "error_rate", F.try_divide(F.col("ham_as_spam") + F.col("spam_as_ham"), "n_test"))
