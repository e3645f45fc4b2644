"""Weather jobs: categorical coding, yes/no counts and the Naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.codes import category_code
from recoflow.operators.naive_bayes import NaiveBayesModel, fit_table
from recoflow.operators.splits import random_parts
from recoflow.session import new_run_dir
from recoflow.sources.delimited import read_delimited, write_delimited
from recoflow.sources.weather import FEATURES, labelled_days, load_coded_days as usable_coded_days
from recoflow.sources.weather import quarantined_days, read_observations
from recoflow.sources.tables import read_table
from recoflow.sources.text_formats import read_keyed_examples

SPLIT_SEED = 11
SPLIT_WEIGHTS = (0.4, 0.6)
SMOOTHING = 1.0
CODED_FIELDS = ("play",) + FEATURES
# The ten attribute values counted per weather feature.
ATTRIBUTE_VALUES = (("outlook", "sunny"), ("outlook", "overcast"), ("outlook", "rain"),
                    ("temperature", "hot"), ("temperature", "mild"), ("temperature", "cool"),
                    ("humidity", "high"), ("humidity", "normal"),
                    ("wind", "weak"), ("wind", "strong"))

# ---------------------------------------------------------------------------
# SQL statements of the same results.

USABLE_DAYS_SQL = """usable_days AS (
  SELECT day_id, outlook, temperature, humidity, wind, label,
         CASE WHEN label IS NULL THEN 'score' ELSE 'train' END AS kind
  FROM coded_days
  WHERE outlook >= 0 AND temperature >= 0 AND humidity >= 0 AND wind >= 0
    AND (label IS NULL OR label IN (0.0, 1.0)))"""

DAY_PARTS_SQL = """day_parts AS (
  SELECT day_id, CASE WHEN ('0x' || substr(md5('11:' || CAST(day_id AS VARCHAR)), 1, 8))::BIGINT
                            / 4294967296.0 < 0.4 THEN 'a' ELSE 'b' END AS part
  FROM usable_days WHERE kind = 'train')"""

NB_MODEL_SQL = """nb_sums AS (
  SELECT label, count(*) AS n, sum(outlook) AS so, sum(temperature) AS st, sum(humidity) AS sh,
         sum(wind) AS sw FROM usable_days WHERE kind = 'train' GROUP BY label),
nb_model AS (
  SELECT c.label, CAST(coalesce(s.n, 0) AS BIGINT) AS rows,
         (coalesce(s.n, 0) + 1.0) / ((SELECT count(*) FROM usable_days WHERE kind = 'train') + 2.0) AS prior,
         (coalesce(s.so, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS theta_outlook,
         (coalesce(s.st, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS theta_temperature,
         (coalesce(s.sh, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS theta_humidity,
         (coalesce(s.sw, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS theta_wind
  FROM (VALUES (0.0), (1.0)) c(label) LEFT JOIN nb_sums s ON s.label = c.label)"""

NB_SCORES_SQL = """nb_scores AS (
  SELECT d.*, ln(m0.prior) + d.outlook * ln(m0.theta_outlook) + d.temperature * ln(m0.theta_temperature)
              + d.humidity * ln(m0.theta_humidity) + d.wind * ln(m0.theta_wind) AS lj0,
              ln(m1.prior) + d.outlook * ln(m1.theta_outlook) + d.temperature * ln(m1.theta_temperature)
              + d.humidity * ln(m1.theta_humidity) + d.wind * ln(m1.theta_wind) AS lj1
  FROM usable_days d, (SELECT * FROM nb_model WHERE label = 0.0) m0,
       (SELECT * FROM nb_model WHERE label = 1.0) m1)"""

_WITH_NB = f"WITH {USABLE_DAYS_SQL},\n{NB_MODEL_SQL},\n{NB_SCORES_SQL}"

LOAD_CODED_DAYS_SQL = f"WITH {USABLE_DAYS_SQL} SELECT * FROM usable_days"
RANDOM_SPLIT_DAYS_SQL = f"WITH {USABLE_DAYS_SQL},\n{DAY_PARTS_SQL} SELECT day_id, part FROM day_parts"
NAIVE_BAYES_MODEL_SQL = f"WITH {USABLE_DAYS_SQL},\n{NB_MODEL_SQL} SELECT * FROM nb_model"
NAIVE_BAYES_POSTERIORS_SQL = f"""{_WITH_NB}
SELECT day_id, 1.0 / (1.0 + exp(lj1 - lj0)) AS prob_0, 1.0 / (1.0 + exp(lj0 - lj1)) AS prob_1,
       CASE WHEN lj1 > lj0 THEN 1.0 ELSE 0.0 END AS prediction
FROM nb_scores WHERE kind = 'score'"""
NAIVE_BAYES_TEST_ACCURACY_SQL = f"""{_WITH_NB},
{DAY_PARTS_SQL}
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE CASE WHEN lj1 > lj0 THEN 1.0 ELSE 0.0 END = s.label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE CASE WHEN lj1 > lj0 THEN 1.0 ELSE 0.0 END
                                                     = s.label)) / count(*) END AS accuracy
FROM nb_scores s JOIN day_parts p USING (day_id) WHERE p.part = 'b'"""
CATEGORICAL_CLASSIFIER_SQL = f"""{_WITH_NB},
{DAY_PARTS_SQL}
SELECT s.day_id, s.label, CASE WHEN s.kind = 'train' THEN p.part = 'b' END AS in_test,
       CASE WHEN lj1 > lj0 THEN 1.0 ELSE 0.0 END AS prediction,
       1.0 / (1.0 + exp(lj1 - lj0)) AS prob_0, 1.0 / (1.0 + exp(lj0 - lj1)) AS prob_1
FROM nb_scores s LEFT JOIN day_parts p USING (day_id)"""

_CODE_SQL = """CASE WHEN {v} IN ('sunny', 'hot', 'strong', 'no', 'high') THEN 1
     WHEN {v} IN ('overcast', 'mild', 'normal', 'weak') THEN 2
     WHEN contains({v}, 'yes') THEN 0 ELSE 3 END"""


def _code_sql(col: str) -> str:
    return _CODE_SQL.format(v=f"replace(lower(coalesce({col}, '')), '\"', '')")


CODED_OBSERVATIONS_SQL = "coded AS (SELECT row_id, " + ", ".join(
    f"{_code_sql(c)} AS {c}" for c in CODED_FIELDS) + " FROM weather_observations)"

ENCODE_DATASET_SQL = f"WITH {CODED_OBSERVATIONS_SQL} SELECT * FROM coded"

FILTER_CONTAINS_SQL = """SELECT row_id, play FROM weather_observations
WHERE contains(lower(outlook), 'sunny')"""

CLASS_COUNTS_SQL = """WITH pairs(feature, value) AS (VALUES
  ('outlook', 'sunny'), ('outlook', 'overcast'), ('outlook', 'rain'), ('temperature', 'hot'),
  ('temperature', 'mild'), ('temperature', 'cool'), ('humidity', 'high'), ('humidity', 'normal'),
  ('wind', 'weak'), ('wind', 'strong')),
obs AS (
  SELECT contains(lower(coalesce(play, '')), 'yes') AS yes, feature, lower(coalesce(v, '')) AS v
  FROM weather_observations
  UNPIVOT INCLUDE NULLS (v FOR feature IN (outlook, temperature, humidity, wind)))
SELECT p.feature, p.value, count(*) FILTER (WHERE o.yes) AS yes_count,
       count(*) FILTER (WHERE o.v IS NOT NULL AND NOT o.yes) AS no_count
FROM pairs p LEFT JOIN obs o ON o.feature = p.feature AND contains(o.v, p.value)
GROUP BY p.feature, p.value"""

OBSERVATION_NAIVE_BAYES_SQL = f"""WITH {CODED_OBSERVATIONS_SQL},
kept AS (SELECT CAST(play AS DOUBLE) AS label, outlook, temperature, humidity, wind FROM coded
         WHERE play IN (0, 1)),
sums AS (SELECT label, count(*) AS n, sum(outlook) AS so, sum(temperature) AS st, sum(humidity) AS sh,
                sum(wind) AS sw FROM kept GROUP BY label),
model AS (
  SELECT c.label, (coalesce(s.n, 0) + 1.0) / ((SELECT count(*) FROM kept) + 2.0) AS prior,
         (coalesce(s.so, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS t_o,
         (coalesce(s.st, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS t_t,
         (coalesce(s.sh, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS t_h,
         (coalesce(s.sw, 0) + 1.0) / (coalesce(s.so + s.st + s.sh + s.sw, 0) + 4.0) AS t_w
  FROM (VALUES (0.0), (1.0)) c(label) LEFT JOIN sums s ON s.label = c.label),
combos AS (SELECT outlook, temperature, humidity, wind, count(*) AS rows FROM kept GROUP BY ALL),
scored AS (
  SELECT k.*, ln(m0.prior) + outlook * ln(m0.t_o) + temperature * ln(m0.t_t) + humidity * ln(m0.t_h)
              + wind * ln(m0.t_w) AS lj0,
              ln(m1.prior) + outlook * ln(m1.t_o) + temperature * ln(m1.t_t) + humidity * ln(m1.t_h)
              + wind * ln(m1.t_w) AS lj1
  FROM combos k, (SELECT * FROM model WHERE label = 0.0) m0, (SELECT * FROM model WHERE label = 1.0) m1)
SELECT outlook, temperature, humidity, wind, rows, 1.0 / (1.0 + exp(lj1 - lj0)) AS prob_0,
       1.0 / (1.0 + exp(lj0 - lj1)) AS prob_1, CASE WHEN lj1 > lj0 THEN 1.0 ELSE 0.0 END AS prediction
FROM scored"""

# ---------------------------------------------------------------------------
# Coded days and Naive Bayes.


def load_coded_days(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
                    ) -> DataFrame:
    """The coded-days loader: usable days with kind 'train' (labelled) or 'score'.

    Unusable rows are written with their reason to ``quarantine_dir`` (a fresh
    folder under the work folder by default).
    """
    out = quarantine_dir or f"{new_run_dir(spark, 'load-coded-days')}/quarantine"
    quarantine_coded_days(spark, data_dir).write.mode("errorifexists").parquet(out)
    return usable_coded_days(spark, data_dir)


def quarantine_coded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable coded rows with their reason."""
    return quarantined_days(read_table(spark, data_dir, "coded_days"))


def day_parts(days: DataFrame, seed: int = SPLIT_SEED, weights=SPLIT_WEIGHTS) -> DataFrame:
    """Add ``part``: 'a' with probability 0.4, else 'b', decided by seed and day_id."""
    return random_parts(days, ["day_id"], weights, ("a", "b"), seed)


def random_split_days(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled days split reproducibly into part 'a' (40%) and 'b' (60%)."""
    return day_parts(labelled_days(spark, data_dir), seed).select("day_id", "part")


def naive_bayes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_table(labelled_days(spark, data_dir), FEATURES, smoothing=SMOOTHING)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes on all labelled days: label, rows, prior, theta per feature."""
    return naive_bayes_table(spark, data_dir)


def _model(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    return NaiveBayesModel.from_table(naive_bayes_table(spark, data_dir), FEATURES)


def naive_bayes_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posteriors and predicted class of the unlabelled days."""
    days = usable_coded_days(spark, data_dir).where(F.col("kind") == "score")
    return _model(spark, data_dir).transform(days, ["day_id"])


def naive_bayes_test_accuracy(spark: SparkSession, data_dir: str, fit_on: str = "all"
                              ) -> DataFrame:
    """Accuracy on part 'b' of the seeded day split.

    ``fit_on="all"`` (the default) fits on every labelled day, test days
    included; ``fit_on="training"`` fits on part 'a' only.
    """
    parts = day_parts(labelled_days(spark, data_dir))
    test = parts.where(F.col("part") == "b")
    if fit_on == "all":
        model = _model(spark, data_dir)
    elif fit_on == "training":
        model = NaiveBayesModel.from_table(
            fit_table(parts.where(F.col("part") == "a"), FEATURES, smoothing=SMOOTHING), FEATURES)
    else:
        raise ValueError("fit_on is 'all' or 'training'")
    scored = model.transform(test, ["day_id", "label"])
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")
                      ).withColumn("accuracy", F.when(F.col("n_test") > 0,
                                                      F.col("n_correct") / F.col("n_test")))


def classify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable day with label, in_test (part 'b'; null when unlabelled), prediction, posteriors."""
    days = day_parts(usable_coded_days(spark, data_dir))
    in_test = F.when(F.col("kind") == "train", F.col("part") == "b")
    scored = _model(spark, data_dir).transform(days.withColumn("in_test", in_test),
                                               ["day_id", "label", "in_test"])
    return scored.select("day_id", "label", "in_test", "prediction", "prob_0", "prob_1")


def categorical_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None
                           ) -> DataFrame:
    """The categorical classifier job.

    Quarantines unusable rows, fits the model on all labelled days and saves
    its priors and feature probabilities, writes the accuracy over the test
    flag and the per-day predictions under ``output_dir``, and returns them.
    """
    out = output_dir or new_run_dir(spark, "categorical-classifier")
    quarantine_coded_days(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/quarantine")
    naive_bayes_table(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/model")
    classify_days(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    (predictions.where(F.col("in_test"))
     .agg(F.count(F.lit(1)).alias("n_test"),
          F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
     .withColumn("accuracy", F.try_divide("n_correct", "n_test"))
     .write.mode("errorifexists").parquet(f"{out}/accuracy"))
    return predictions


# ---------------------------------------------------------------------------
# Raw observations.


def code_observations(obs: DataFrame) -> DataFrame:
    """row_id and the code of every field (play, outlook, temperature, humidity, wind)."""
    return obs.select("row_id", *[category_code(F.col(c)).alias(c) for c in CODED_FIELDS])


def encode_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Code every observation and write the rows as tab-separated text with a header.

    ``output_dir`` must not exist yet (a fresh folder under the work folder by
    default); the returned rows are read back from the written text.
    """
    out = output_dir or f"{new_run_dir(spark, 'encode-dataset')}/coded"
    write_delimited(code_observations(read_observations(spark, data_dir)), out, sep="\t")
    schema = "row_id string, " + ", ".join(f"{c} int" for c in CODED_FIELDS)
    return read_delimited(spark, out, schema, sep="\t")


def filter_contains(spark: SparkSession, data_dir: str, field: str = "outlook",
                    word: str = "sunny") -> DataFrame:
    """Observations whose ``field`` contains ``word`` ignoring case: row_id, play."""
    if field not in FEATURES:
        raise ValueError(f"field must be one of {FEATURES}")
    obs = read_observations(spark, data_dir)
    return obs.where(F.lower(F.col(field)).contains(word.lower())).select("row_id", "play")


def class_counts_of(obs: DataFrame, pairs=ATTRIBUTE_VALUES) -> DataFrame:
    """Yes and no counts per (feature, value) in one aggregation pass.

    A row matches a pair when its feature, lower-cased, contains the value; it
    is a yes when its play contains "yes".  The single global aggregate is
    combined per partition, then reshaped into one row per pair.
    """
    yes = F.lower(F.coalesce(F.col("play"), F.lit(""))).contains("yes")
    aggs = []
    for i, (feature, value) in enumerate(pairs):
        match = F.lower(F.coalesce(F.col(feature), F.lit(""))).contains(value)
        aggs += [F.count_if(match & yes).alias(f"y{i}"), F.count_if(match & ~yes).alias(f"n{i}")]
    wide = obs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(v).alias("value"),
                              F.col(f"y{i}").alias("yes_count"), F.col(f"n{i}").alias("no_count"))
                     for i, (f, v) in enumerate(pairs)])
    return wide.select(F.inline(rows))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-yes and play-no counts for each of the ten weather attribute values."""
    return class_counts_of(read_observations(spark, data_dir))


def observation_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on coded observations; posteriors per combination of codes."""
    coded = code_observations(read_observations(spark, data_dir))
    kept = coded.where(F.col("play").isin(0, 1)).withColumn("label", F.col("play").cast("double"))
    model = NaiveBayesModel.from_table(fit_table(kept, FEATURES, smoothing=SMOOTHING), FEATURES)
    combos = kept.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("rows"))
    return model.transform(combos, [*FEATURES, "rows"])


def load_text_examples(spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled days by way of text files without a key, keyed by line and split 40/60.

    The examples are written as comma-separated numbers under ``output_dir`` (a fresh folder under the
    work folder by default) and read from there alone.  Columns: day_id, the four features, label, part.
    """
    path = f"{output_dir or new_run_dir(spark, 'text-examples')}/examples"
    write_delimited(labelled_days(spark, data_dir).select(*FEATURES, "label"), path, sep=",", header=False)
    return day_parts(read_keyed_examples(spark, path), seed)
