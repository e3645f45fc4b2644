"""Multinomial Naive Bayes over a few numeric features, fitted with one aggregation.

The fit is a grouped sum per class, so it runs as a partial aggregation on
every partition and a final merge of two rows.  The fitted model is a table of
one row per class (prior and per-feature probabilities); scoring turns those
few numbers into column expressions, so posteriors stay inside whole-stage
code generation.  The numbers equal ``pyspark.ml.classification.NaiveBayes``
with ``modelType="multinomial"``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0.0, 1.0)


def assemble_features(df: DataFrame, features: Sequence[str], out_col: str = "features"
                      ) -> DataFrame:
    """Pack numeric columns into one ``pyspark.ml`` vector column (for ``pyspark.ml`` models)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(features), outputCol=out_col).transform(df)


def fit_table(df: DataFrame, features: Sequence[str], label_col: str = "label",
              smoothing: float = 1.0, classes: Sequence[float] = CLASSES) -> DataFrame:
    """Fit and return the model table: label, rows, prior, theta_<feature>...

    prior(c) = (n(c) + s) / (N + K s); theta(c, j) = (S(c, j) + s) / (sum_j S(c, j) + F s),
    with S(c, j) the sum of feature j over class c.  Every class in ``classes``
    gets a row, including one with no rows.
    """
    spark = df.sparkSession
    sums = df.groupBy(F.col(label_col).cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(f).cast("double")).alias(f"_s_{f}") for f in features])
    classes_df = spark.createDataFrame([(float(c),) for c in classes], "label double")
    k = float(len(classes))
    n_feat = float(len(features))
    full = classes_df.join(sums, "label", "left").na.fill(0, ["rows"] + [f"_s_{f}" for f in features])
    total_rows = F.sum("rows").over(_all_rows())
    feature_total = sum((F.col(f"_s_{f}") for f in features), F.lit(0.0))
    out = full.select(
        "label", F.col("rows").cast("bigint").alias("rows"),
        ((F.col("rows") + smoothing) / (total_rows + k * smoothing)).alias("prior"),
        *[((F.col(f"_s_{f}") + smoothing) / (feature_total + n_feat * smoothing)).alias(f"theta_{f}")
          for f in features])
    return out.orderBy("label")


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy()


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted parameters: per class, the log prior and log feature probabilities."""

    features: tuple[str, ...]
    labels: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_theta: tuple[tuple[float, ...], ...]

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> "NaiveBayesModel":
        """Collect the model table: one row per class, a handful of numbers."""
        rows = sorted(table.collect(), key=lambda r: r["label"])
        return cls(tuple(features), tuple(r["label"] for r in rows),
                   tuple(math.log(r["prior"]) for r in rows),
                   tuple(tuple(math.log(r[f"theta_{f}"]) for f in features) for r in rows))

    def log_joint(self, index: int) -> Column:
        expr = F.lit(self.log_prior[index])
        for f, lt in zip(self.features, self.log_theta[index]):
            expr = expr + F.col(f).cast("double") * F.lit(lt)
        return expr

    def posterior_columns(self) -> list[Column]:
        """prob_<label> for two classes and ``prediction`` (larger posterior, ties to the first)."""
        if len(self.labels) != 2:
            raise ValueError("posterior_columns expects two classes")
        lj0, lj1 = self.log_joint(0), self.log_joint(1)
        diff = lj1 - lj0
        prob0 = F.lit(1.0) / (F.lit(1.0) + F.exp(diff))
        prob1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-diff))
        pred = F.when(diff > 0, F.lit(self.labels[1])).otherwise(F.lit(self.labels[0]))
        return [prob0.alias(f"prob_{int(self.labels[0])}"), prob1.alias(f"prob_{int(self.labels[1])}"),
                pred.alias("prediction")]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score rows: the ``keep`` columns, then prob_0, prob_1, prediction."""
        return df.select(*keep, *self.posterior_columns())


def fit_counts(examples: DataFrame, counts: DataFrame, keys: Sequence[str], num_features: int,
               smoothing: float = 1.0) -> tuple[DataFrame, float, float]:
    """Fit multinomial Naive Bayes on sparse counts, by the formulas of ``fit_table``.

    ``examples`` is (keys..., label) with labels 0 and 1; ``counts`` is (keys..., bucket, count) for the features that an
    example has.  Counts that have a ``label`` count for it, and others for that of their example.  The log odds of label 1 are the prior plus, for each feature, its count times its gain.  Returns the
    gains of features in use (bucket, gain; at most ``num_features`` rows), the gain of all others, and the prior.
    """
    label_1 = F.col("label") == 1.0
    n_0, n_1 = examples.agg(F.count_if(~label_1), F.count_if(label_1)).first()
    if "label" not in counts.columns:
        counts = counts.join(examples.select(*keys, "label"), list(keys))
    learned = counts.groupBy("bucket").agg(
        F.sum(F.when(label_1, 0.0).otherwise(F.col("count"))).alias("_0"), F.sum(F.when(label_1, F.col("count")).otherwise(0.0)).alias("_1"))
    # Totals and gains both need these sums, at most ``num_features`` rows, so all counts are added up once.
    learned = counts.sparkSession.createDataFrame(learned.toArrow())
    total_0, total_1 = (v or 0.0 for v in learned.agg(F.sum("_0"), F.sum("_1")).first())
    scale = math.log((total_0 + num_features * smoothing) / (total_1 + num_features * smoothing))
    gains = learned.select("bucket", (F.log((F.col("_1") + smoothing) / (F.col("_0") + smoothing)) + scale).alias("gain"))
    return gains, scale, math.log((n_1 + smoothing) / (n_0 + smoothing))


def predict_counts(examples: DataFrame, counts: DataFrame, keys: Sequence[str], train: Column, num_features: int,
                   smoothing: float = 1.0) -> DataFrame:
    """Fit Naive Bayes by ``fit_counts`` and predict every example.

    Only examples for which ``train`` holds are learned from.  Adds ``prediction``, ties to 0.  Scoring adds up the
    counts of an example, so no example is gathered in one row.
    """
    gains, unknown, prior = fit_counts(examples.where(train), counts, keys, num_features, smoothing)
    sums = counts.join(gains, "bucket", "left").groupBy(*keys).agg(
        F.sum(F.col("count") * F.coalesce("gain", F.lit(unknown))).alias("_gain"))
    return examples.join(sums, list(keys), "left").withColumn(
        "prediction", (F.coalesce("_gain", F.lit(0.0)) + prior > 0).cast("double")).drop("_gain")
