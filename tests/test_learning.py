"""Held-out checks for the learners: planted structure must be found on rows not trained on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from recoflow.operators.splits import id_product_split
from recoflow.operators.tree import fit_tree, node_table


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no int, tokens array<string>, label double")


def test_tree_finds_a_separating_token(spark, scratch):
    # Made-up lines: "win" appears only in class 0; the other words are shared noise.
    rng = np.random.default_rng(2)
    words = ["alpha", "beta", "gamma", "delta", "eps"]
    rows = []
    for n in range(400):
        label = float(n % 2)
        toks = list(rng.choice(words, size=4)) + (["win"] if label == 0.0 else [])
        rows.append((f"m{n}", 1, toks, label))
    df = _lines(spark, rows)
    train, held = df.where(F.col("path") < "m3"), df.where(F.col("path") >= "m3")
    model = fit_tree(train.select("path", "line_no", "tokens", "label"), keys=["path", "line_no"])
    pred = model.transform(held)
    assert pred.where(F.col("prediction") != F.col("label")).count() == 0
    nodes = node_table(spark, model, f"{scratch}/tree").collect()
    root = [n for n in nodes if n["node_id"] == 0][0]
    from recoflow.functions.hashing import term_bucket
    assert root["feature"] == term_bucket("win", 10000)


def test_tree_single_class_and_depth_limit(spark, scratch):
    one = _lines(spark, [(f"p{n}", 1, ["a", "b"] if n % 2 else ["c"], 1.0) for n in range(20)])
    m = fit_tree(one, keys=["path", "line_no"])
    assert {r["prediction"] for r in m.transform(one).collect()} == {1.0}
    # Made-up lines whose label is the parity of seven word flags: it needs more than 5 levels.
    rng = np.random.default_rng(4)
    rows = []
    for n in range(600):
        flags = rng.integers(0, 2, size=7)
        toks = [f"w{i}" for i in range(7) if flags[i]] or ["none"]
        rows.append((f"q{n}", 1, toks, float(flags.sum() % 2)))
    deep = fit_tree(_lines(spark, rows), keys=["path", "line_no"])
    nodes = node_table(spark, deep, f"{scratch}/deep").collect()
    assert max(n["depth"] for n in nodes) == 5
