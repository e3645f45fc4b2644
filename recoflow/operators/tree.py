"""Hashed term counts and a two-class decision tree over them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.hashing import counts_vector, legacy_bucket, vector_counts
from recoflow.session import new_run_dir

NUM_FEATURES = 10000
TREE_SEED = 42
_TASK_BYTES = 128 << 20  # of examples, with a number for each bucket in use, that one task of a fit holds


def term_counts(df: DataFrame, keys: list[str], tokens_col: str = "tokens", num_buckets: int = NUM_FEATURES) -> DataFrame:
    """Each row's keys and ``term_counts``, the array of (bucket, count) of its tokens; streams are fine too."""
    tokens = df.select(*keys, F.coalesce(tokens_col, F.array().cast("array<string>")).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_vector", numFeatures=num_buckets).transform(tokens)
    return hashed.select(*keys, vector_counts(F.col("_vector")).alias("term_counts"))


def term_count_rows(df: DataFrame, keys: list[str], tokens_col: str = "tokens",
                    num_buckets: int = NUM_FEATURES, legacy: bool = False) -> DataFrame:
    """One row per (keys..., bucket) with the number of tokens hashed into it.

    ``HashingTF`` counts them inside each row's task (no shuffle).  With
    ``legacy`` the older RDD-based counter's buckets are used instead, counted
    with a group-by on the exploded tokens.
    """
    if legacy:
        tokens = df.select(*keys, F.explode(F.col(tokens_col)).alias("_t"))
        return tokens.groupBy(*keys, legacy_bucket(F.col("_t"), num_buckets).cast("int").alias("bucket")) \
            .agg(F.count(F.lit(1)).cast("double").alias("count"))
    return term_counts(df, keys, tokens_col, num_buckets).select(*keys, F.inline("term_counts"))


def tree_pipeline(num_features: int = NUM_FEATURES, max_depth: int = 5, max_bins: int = 32,
                  impurity: str = "gini", seed: int = TREE_SEED,
                  tokens_col: str = "tokens", label_col: str = "label") -> Pipeline:
    """HashingTF term counts (no IDF) feeding a decision tree; all features continuous."""
    tf = HashingTF(inputCol=tokens_col, outputCol="features", numFeatures=num_features)
    dt = DecisionTreeClassifier(labelCol=label_col, featuresCol="features", maxDepth=max_depth,
                                maxBins=max_bins, impurity=impurity, seed=seed)
    return Pipeline(stages=[tf, dt])


def written_by_key(df: DataFrame, keys: list[str], job: str) -> DataFrame:
    """Write the examples once, hash-partitioned on ``keys`` and sorted by them, and read them back.

    A fit makes several passes, which then read vectors instead of hashing texts again.  Every rerun sees
    the same rows in the same order, on which the tree's threshold sample depends.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/examples"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(parts, *keys).sortWithinPartitions(*keys).write.parquet(path)
    return spark.read.parquet(path)


def fit_tree(examples: DataFrame, num_features: int = NUM_FEATURES, max_depth: int = 5,
             max_bins: int = 32, impurity: str = "gini", seed: int = TREE_SEED,
             tokens_col: str = "tokens", label_col: str = "label",
             keys: list[str] | None = None) -> PipelineModel:
    """Fit the term-count tree on (tokens, label) rows.

    ``keys`` identify an example; given them, the vectors are written first
    (see ``written_by_key``).  See ``fit_tree_on_counts`` for the tree.
    """
    tf = HashingTF(inputCol=tokens_col, outputCol="term_counts", numFeatures=num_features)
    counted = tf.transform(examples).drop(tokens_col)
    if keys:
        counted = written_by_key(counted, keys, "term-counts")
    fitted = fit_tree_on_counts(counted, max_depth=max_depth, max_bins=max_bins,
                                impurity=impurity, seed=seed, label_col=label_col)
    return PipelineModel(stages=[tf, *fitted.stages])


def spread(examples: DataFrame, n_features: int) -> DataFrame:
    """The ``examples`` in enough partitions for a fit, which holds 4 bytes for each example and feature.

    Vectors are sparse, so their files say little about that size.  Examples already in enough partitions stay there.
    """
    parts = -(-examples.count() * n_features * 4 // _TASK_BYTES)
    return examples.repartition(parts) if parts > 1 and examples.rdd.getNumPartitions() < parts else examples


def fit_tree_on_counts(counted: DataFrame, max_depth: int = 5, max_bins: int = 32,
                       impurity: str = "gini", seed: int = TREE_SEED, label_col: str = "label",
                       counts_col: str = "term_counts") -> PipelineModel:
    """Fit the tree on term-count vectors.

    Buckets whose count never varies (most often: no example uses them) cannot
    give a split, so they are dropped before the tree is grown: the tree then
    scans only the buckets in use.  The kept buckets stay in their original
    order, so the fitted tree is the one grown on all buckets; its feature
    indices refer to the kept buckets (see ``tree_feature_map``).
    """
    selector = VarianceThresholdSelector(featuresCol=counts_col, outputCol="features",
                                         varianceThreshold=0.0).fit(counted)
    dt = DecisionTreeClassifier(labelCol=label_col, featuresCol="features", maxDepth=max_depth,
                                maxBins=max_bins, impurity=impurity, seed=seed)
    if not selector.selectedFeatures:
        dt.setFeaturesCol(counts_col)
        return PipelineModel(stages=[dt.fit(counted)])
    examples = spread(counted, len(selector.selectedFeatures))
    return PipelineModel(stages=[selector, dt.fit(selector.transform(examples))])


def count_vectors(counts: DataFrame, keys: list[str], num_buckets: int = NUM_FEATURES,
                  out_col: str = "term_counts", universe: DataFrame | None = None) -> DataFrame:
    """Sparse term-count vectors from (keys..., bucket, count) rows.

    Each group holds at most ``num_buckets`` entries, whatever the size of the
    text behind it.  Keys in
    ``universe`` without any count get an empty vector.
    """
    grouped = counts.groupBy(*keys).agg(F.collect_list(F.struct("bucket", "count")).alias("_e"))
    if universe is not None:
        grouped = universe.select(*keys).distinct().join(grouped, list(keys), "left")
    entries = F.coalesce(F.col("_e"), F.array().cast("array<struct<bucket:int,count:double>>"))
    return grouped.select(*keys, counts_vector(entries, num_buckets).alias(out_col))


def tree_model(model: PipelineModel) -> DecisionTreeClassificationModel:
    return model.stages[-1]


def tree_feature_map(model: PipelineModel) -> list[int] | None:
    """Original bucket of each tree feature index, or None when no bucket was dropped."""
    for stage in model.stages:
        if hasattr(stage, "selectedFeatures"):
            return list(stage.selectedFeatures)
    return None


def node_table(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """Save the tree of a fitted term-count pipeline under ``path`` and return its nodes.

    Columns: node_id, depth, is_leaf, feature (the term bucket), threshold,
    left_child, right_child, class_0, class_1 (training counts reaching the
    node), prediction, impurity, gain.  A row goes left when its count in the
    bucket is <= threshold.
    """
    tree_model(model).write().save(path)
    return saved_node_table(spark, path, tree_feature_map(model))


def saved_tree_path(model: PipelineModel, pipeline_path: str) -> str:
    """Folder of the tree inside a pipeline saved at ``pipeline_path``."""
    index = len(model.stages) - 1
    return f"{pipeline_path}/stages/{index}_{tree_model(model).uid}"


def saved_node_table(spark: SparkSession, path: str, feature_map: list[int] | None) -> DataFrame:
    """The node table of a tree saved at ``path`` (see ``node_table``)."""
    raw = spark.read.parquet(f"{path}/data")
    index = F.col("split.featureIndex")
    bucket = index if feature_map is None else F.element_at(F.lit(feature_map), index + 1)
    nodes = raw.select(
        F.col("id").alias("node_id"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, bucket).alias("feature"),
        F.when(F.col("leftChild") >= 0, F.get(F.col("split.leftCategoriesOrThreshold"), 0))
        .alias("threshold"),
        F.when(F.col("leftChild") >= 0, F.col("leftChild")).alias("left_child"),
        F.when(F.col("rightChild") >= 0, F.col("rightChild")).alias("right_child"),
        F.coalesce(F.get(F.col("impurityStats"), 0), F.lit(0.0)).alias("class_0"),
        F.coalesce(F.get(F.col("impurityStats"), 1), F.lit(0.0)).alias("class_1"),
        "prediction", "impurity",
        F.when(F.col("leftChild") >= 0, F.col("gain")).alias("gain"))
    # The tree has at most 2^(maxDepth+1) - 1 nodes; depths come from the child links.
    links = nodes.select("node_id", "left_child", "right_child").collect()
    children = {r["node_id"]: (r["left_child"], r["right_child"]) for r in links}
    child_ids = {c for pair in children.values() for c in pair if c is not None}
    depth = {}
    stack = [(n, 0) for n in children if n not in child_ids]
    while stack:
        node, d = stack.pop()
        depth[node] = d
        for c in children.get(node, ()):
            if c is not None:
                stack.append((c, d + 1))
    depths = spark.createDataFrame(list(depth.items()), "node_id int, depth int")
    return nodes.join(depths, "node_id").select(
        "node_id", "depth", "is_leaf", "feature", "threshold", "left_child", "right_child",
        "class_0", "class_1", "prediction", "impurity", "gain").orderBy("node_id")
