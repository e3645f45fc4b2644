"""Hand-made edge cases for parsers, codes, splits, aliases, merges and Naive Bayes."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from recoflow.functions.codes import category_code
from recoflow.functions.text import java_split, java_trim, normalize_text, parse_int32
from recoflow.operators.merge import latest_ratings, merge_batch
from recoflow.operators.naive_bayes import NaiveBayesModel, fit_table
from recoflow.operators.splits import id_product_split, random_parts, timestamp_split
from recoflow.plans import movies
from recoflow.sources.tables import read_table
from recoflow.sources.artists import artists_fill_bad, parse_artist_lines_strict


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v"))).first()[0]


def test_java_split_rules(spark):
    cases = {"a\tb\t": ["a", "b"], "\ta": ["", "a"], "": [""], "\t\t": [], "a\t\tb": ["a", "", "b"]}
    for text, want in cases.items():
        assert _one(spark, lambda c: java_split(c, "\t"), text) == want


def test_int32_parsing(spark):
    cases = {"0123": 123, "+5": 5, "-7": -7, "2147483647": 2147483647, "2147483648": None,
             "12a": None, "": None, " 1": None, "1.0": None}
    for text, want in cases.items():
        assert _one(spark, parse_int32, text) == want
    assert _one(spark, java_trim, "\t x \x01") == "x"


def test_strict_artist_lines(spark):
    # Made-up catalogue lines covering each reject reason.
    lines = [(1, "10\tTwo Words"), (2, " 0011 \t Padded "), (3, "12"), (4, "12\t"), (5, "x\tName"),
             (6, "0\tZero"), (7, "99999999999\tBig"), (8, "13\tName\textra"), (9, ""), (10, "14\t")]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r["line_id"]: (r["artist_id"], r["name"], r["reason"])
           for r in parse_artist_lines_strict(df).collect()}
    assert got[1] == (10, "Two Words", None)
    assert got[2] == (11, "Padded", None)
    assert got[3][2] == got[4][2] == got[9][2] == got[10][2] == "no_name"
    assert got[5][2] == got[7][2] == "bad_id"
    assert got[6][2] == "zero_id"
    assert got[8] == (13, "Name", None)


def test_tolerant_artist_lines(spark):
    # Made-up lines: spaces instead of tabs, leading blanks, no name, bad id.
    lines = [(1, "10 Two Words"), (2, "  11\tX"), (3, "12"), (4, "abc Name"), (5, "   ")]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r["line_id"]: (r["artist_id"], r["name"]) for r in artists_fill_bad(df).collect()}
    assert got == {1: (10, "Two"), 2: (9999, "11"), 3: (12, ""), 4: (9999, "Name"), 5: (9999, "")}


def test_category_codes(spark):
    cases = {"Sunny": 1, '"Sunny"': 1, " Sunny": 3, "OVERCAST": 2, "Yes": 0, "eyes": 0, "No": 1,
             "rainy": 3, "Rain": 3, "": 3, None: 3, "Fog": 3, "Weak": 2, "HIGH": 1}
    for value, want in cases.items():
        assert _one(spark, category_code, value) == want, value


def test_normalize_is_idempotent(spark):
    text = '  The "Big"\t\tFILM  (1999) '
    once = _one(spark, normalize_text, text)
    assert once == "the big film (1999)"
    assert _one(spark, normalize_text, once) == once


def test_split_rules(spark):
    rows = [(50001, 50005, 3.0, 13), (1, 2, 4.0, 14), (1, 3, 4.0, 16), (1, 4, 4.0, 17), (1, 5, 1.0, -3)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    ts = {r["rated_at"]: (r["bucket"], r["split"]) for r in timestamp_split(df).collect()}
    assert ts == {13: (3, "training"), 14: (4, "validation"), 16: (6, "validation"),
                  17: (7, "test"), -3: (-3, "training")}
    p = {r["movie_id"]: r["split"] for r in id_product_split(df).collect()}
    assert p[50005] == "test"          # 50001 * 50005 mod 10 is 5 in 64 bits
    wrapped = {r["movie_id"]: r["split"] for r in id_product_split(df, wrap32=True).collect()}
    assert wrapped[50005] == "training"  # the 32-bit product is negative


def test_random_parts_stable_under_repartition(spark):
    df = spark.range(5000).withColumnRenamed("id", "day_id")
    a = {r["day_id"]: r["part"] for r in random_parts(df, ["day_id"]).collect()}
    b = {r["day_id"]: r["part"] for r in random_parts(df.repartition(7), ["day_id"]).collect()}
    c = {r["day_id"]: r["part"] for r in random_parts(df, ["day_id"], seed=12).collect()}
    assert a == b and a != c
    share = sum(v == "a" for v in a.values()) / len(a)
    assert abs(share - 0.4) <= 4 * math.sqrt(0.24 / len(a))


def test_merge_rules(spark):
    # Made-up ratings: one replaced, one late row that loses, one new pair.
    cols = "user_id bigint, movie_id bigint, rating double, rated_at bigint, ingested_at timestamp"
    target = spark.createDataFrame(
        [(1, 1, 3.0, 100, None), (1, 2, 4.0, 200, None)], cols).withColumn(
        "ingested_at", F.timestamp_seconds(F.lit(1000)))
    batch = spark.createDataFrame(
        [(1, 1, 5.0, 150, None), (1, 2, 1.0, 150, None), (2, 1, 2.0, 10, None)], cols).withColumn(
        "ingested_at", F.timestamp_seconds(F.lit(2000)))
    merged = {(r["user_id"], r["movie_id"]): (r["rating"], r["action"])
              for r in merge_batch(target, batch).collect()}
    assert merged == {(1, 1): (5.0, "replaced"), (1, 2): (4.0, "ignored"), (2, 1): (2.0, "inserted")}
    again = merge_batch(merge_batch(target, batch).drop("action"), batch)
    assert {r["action"] for r in again.collect()} <= {"ignored", "kept"}


def test_upsert_in_place(spark, small_dir, scratch):
    valid = movies._valid(spark, small_dir)
    cutoff = F.timestamp_seconds(F.lit(1735689600))
    table = f"{scratch}/current"
    movies.write_current_ratings(latest_ratings(valid.where(F.col("ingested_at") < cutoff), False),
                                 table)
    counts = movies.upsert_table(spark, table, valid.where(F.col("ingested_at") >= cutoff)).first()
    assert counts["inserted"] + counts["replaced"] + counts["ignored"] > 0
    after = movies.read_current_ratings(spark, table)
    want = latest_ratings(valid, False)
    assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0
    again = movies.upsert_table(spark, table, valid.where(F.col("ingested_at") >= cutoff)).first()
    assert again["inserted"] == 0 and again["replaced"] == 0


def test_naive_bayes_known_answer(spark):
    # The classic 14-day play-tennis table, coded: outlook, temperature, humidity, wind, label.
    days = [(1, 1, 1, 2, 1), (1, 1, 1, 1, 1), (2, 1, 1, 2, 0), (3, 2, 1, 2, 0), (3, 3, 2, 2, 0),
            (3, 3, 2, 1, 1), (2, 3, 2, 2, 0), (1, 2, 1, 2, 1), (1, 3, 2, 2, 0), (3, 2, 2, 1, 0),
            (1, 2, 2, 1, 0), (2, 2, 1, 1, 0), (2, 1, 2, 2, 0), (3, 2, 1, 1, 1)]
    feats = ["outlook", "temperature", "humidity", "wind"]
    df = spark.createDataFrame([tuple(float(x) for x in d) for d in days],
                               ", ".join(f"{c} double" for c in feats + ["label"]))
    table = fit_table(df, feats)
    rows = {r["label"]: r for r in table.collect()}
    assert rows[0.0]["prior"] == pytest.approx(10 / 16) and rows[1.0]["prior"] == pytest.approx(6 / 16)
    assert rows[0.0]["theta_outlook"] == pytest.approx(20 / 72)
    assert rows[1.0]["theta_wind"] == pytest.approx(8 / 35)
    model = NaiveBayesModel.from_table(table, feats)
    one = spark.createDataFrame([(2.0, 2.0, 1.0, 1.0)], ", ".join(f"{c} double" for c in feats))
    r = model.transform(one, []).first()
    assert r["prob_0"] == pytest.approx(0.616645, abs=1e-6)
    assert r["prob_1"] == pytest.approx(0.383355, abs=1e-6)
    assert r["prediction"] == 0.0


def test_naive_bayes_equals_spark_ml(spark, small_dir):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from recoflow.plans import weather
    train = weather.load_coded_days(spark, small_dir).where(F.col("kind") == "train")
    feats = list(weather.FEATURES)
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(train)
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(vec)
    ml_probs = {r["day_id"]: r["p"][0] for r in ml.transform(vec).select(
        "day_id", vector_to_array("probability").alias("p")).collect()}
    ours = NaiveBayesModel.from_table(fit_table(train, feats), feats).transform(train, ["day_id"])
    for r in ours.collect():
        assert r["prob_0"] == pytest.approx(ml_probs[r["day_id"]], abs=1e-9)


def test_new_user_clash_is_rejected(spark, small_dir):
    existing = movies.read_ratings(spark, small_dir).select("user_id").limit(1)
    with pytest.raises(ValueError):
        movies.assert_new_users(existing, movies.read_ratings(spark, small_dir), "movie_ratings")


def test_null_movie_id_fails_catalogue(spark):
    from recoflow.sources.ratings import catalog_titles
    df = spark.createDataFrame([(None, "x", "g"), (1, "y", "g")], "movie_id bigint, title string, genres string")
    with pytest.raises(Exception):
        catalog_titles(df).collect()


def test_load_ratings_quarantine_law(spark, odd_dir, scratch):
    valid = movies.load_ratings(spark, odd_dir, quarantine_dir=f"{scratch}/q")
    bad = spark.read.parquet(f"{scratch}/q")
    raw = movies.read_ratings(spark, odd_dir)
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    both = movies._valid(spark, odd_dir).unionByName(bad.drop("reason"))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    assert valid.columns == cols
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {
        "null_movie_id", "null_rating", "rating_out_of_range"}


def test_declared_schema_rejects_type_mismatch(spark, scratch):
    from recoflow.sources.tables import read_table
    # Made-up table whose rating column is text instead of a number.
    spark.createDataFrame([(1, 2, "4.5", 100, None)],
                          "user_id bigint, movie_id bigint, rating string, rated_at bigint, "
                          "ingested_at timestamp").write.parquet(f"{scratch}/movie_ratings.parquet")
    with pytest.raises(Exception):
        read_table(spark, scratch, "movie_ratings").collect()


def test_upsert_of_odd_rows(spark, scratch):
    # Made-up ratings with null user ids; the batch has a later, an earlier, a new and a repeated one.
    def rows(*found):
        return spark.createDataFrame([(u, m, r, at, dt.datetime(2024, 1, 1)) for u, m, r, at in found], movies.CURRENT_SCHEMA)

    movies.write_current_ratings(rows((1, 1, 3.0, 5), (2, 1, 3.0, 5), (3, 1, 3.0, 5), (None, 1, 3.0, 5), (None, 2, 3.0, 5)), scratch)
    batch = rows((1, 1, 4.0, 6), (2, 1, 1.0, 4), (9, 1, 3.0, 5), (9, 1, 3.0, 5), (None, 1, 5.0, 9), (None, 3, 5.0, 9))
    merged = {(1, 1, 4.0, 6), (2, 1, 3.0, 5), (3, 1, 3.0, 5), (9, 1, 3.0, 5), (None, 1, 5.0, 9), (None, 2, 3.0, 5), (None, 3, 5.0, 9)}
    for given, counts in ((batch, (3, 1, 1)), (batch, (2, 0, 3)), (batch.limit(0), (0, 0, 0))):
        assert tuple(movies.upsert_table(spark, scratch, given).first()) == counts
        found = [tuple(r)[:4] for r in movies.read_current_ratings(spark, scratch).collect()]
        assert len(found) == len(merged) and set(found) == merged


def test_written_buckets_are_found_without_reading_rows(spark, scratch):
    from recoflow.sources import keyed
    for bucket, version in ((3, 7), (5, 7), (5, 8)):
        folder = f"{scratch}/data/bucket={bucket}/version={version}"
        os.makedirs(folder)
        for part in (0, 1):  # made-up text that no Parquet reader could open
            with open(f"{folder}/part-{part}.parquet", "w") as f:
                f.write("not a table")
    assert sorted(r["bucket"] for r in keyed._written_buckets(spark, scratch, 7).collect()) == [3, 5]


def test_upsert_job_equals_latest(spark, odd_dir, scratch):
    got = movies.upsert_ratings_job(spark, odd_dir, output_dir=f"{scratch}/u")
    want = movies.latest_ratings(spark, odd_dir).drop("versions")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    report = spark.read.parquet(f"{scratch}/u/report").first()
    assert report["inserted"] + report["replaced"] > 0


def test_recommendations_table_by_user(spark, small_dir, scratch):
    out = f"{scratch}/recs"
    got = movies.recommend_all_users_explicit_job(spark, small_dir, output_dir=out)
    want = movies.recommend_all_users_explicit(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert any(name.startswith("user_bucket=") for name in os.listdir(out))


def test_option_switches(spark, small_dir):
    from recoflow.functions.hashing import legacy_bucket
    from recoflow.operators.aggregates import rmse
    from recoflow.plans import music, weather
    words = spark.createDataFrame([("a",), ("abcd",), ("daily",)], "w string")
    got = {r["w"]: r["b"] for r in words.select("w", legacy_bucket(F.col("w")).alias("b")).collect()}
    assert got == {"a": 3170, "abcd": 7100, "daily": 972}
    unmerged = music.resolve_aliases(spark, small_dir, merge=False)
    merged = music.resolve_aliases(spark, small_dir)
    assert unmerged.count() == read_table(spark, small_dir, "artist_plays").count()
    assert unmerged.agg(F.sum("plays")).first()[0] == merged.agg(F.sum("plays")).first()[0]
    acc = weather.naive_bayes_test_accuracy(spark, small_dir, fit_on="training").first()
    assert 0 <= acc["accuracy"] <= 1
    pairs = spark.createDataFrame([(3.0, 1.0), (1.0, 1.0)], "rating double, prediction double")
    assert rmse(pairs).first()["rmse"] == pytest.approx(math.sqrt(2.0))
    assert rmse(pairs, n=4).first()["rmse"] == pytest.approx(1.0)
    assert rmse(pairs, n=0).first()["rmse"] is None
    answers = read_table(spark, small_dir, "movie_answers")
    seeds = movies.onboarding_movie_seeds(spark, small_dir)
    with_zero = movies.movie_profiles(answers, seeds, keep_zero=True)
    zeros = movies.latest_seed_answers(answers, seeds).where(F.col("answer") == 0).count()
    assert with_zero.where(F.col("rating") == 0).count() == zeros
    assert with_zero.count() == movies.movie_profiles(answers, seeds).count() + zeros


def test_field_or_default_and_assembly(spark):
    from recoflow.functions.text import field_or_default
    from recoflow.operators.naive_bayes import assemble_features
    df = spark.createDataFrame([("7 x",), ("y",), ("",), ("99999999999 z",)], "t string")
    parts = java_split(F.col("t"), " ")
    got = [tuple(r) for r in df.select(field_or_default(parts, 0, "int", 9999),
                                       field_or_default(parts, 1, "string", "")).collect()]
    assert got == [(7, "x"), (9999, ""), (9999, ""), (9999, "z")]
    v = assemble_features(spark.createDataFrame([(1.0, 2.0)], "a double, b double"), ["a", "b"])
    assert list(v.first()["features"]) == [1.0, 2.0]


def test_keyed_merges_only_add_files(spark, scratch):
    from recoflow.sources.keyed import merge_keyed, read_keyed

    def files(root):
        return {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}

    table = f"{scratch}/keyed"
    # Made-up keyed rows: a replace merge, then a merge that keeps the larger version.
    merge_keyed(spark, table, spark.createDataFrame([(1, 5), (2, 7)], "k bigint, v bigint"), ["k"])
    before = files(table)
    merge_keyed(spark, table, spark.createDataFrame([(2, 9), (3, 1)], "k bigint, v bigint"), ["k"])
    merge_keyed(spark, table, spark.createDataFrame([(2, 4)], "k bigint, v bigint"), ["k"], order=["v"])
    after = files(table)
    assert before <= after and len(after) > len(before)
    got = sorted(tuple(r) for r in read_keyed(spark, table, "k bigint, v bigint").collect())
    assert got == [(1, 5), (2, 9), (3, 1)]
    # Rows written without a commit file stay invisible, even under the newest version number.
    one = spark.createDataFrame([(1, 99)], "k bigint, v bigint")
    (one.withColumn("bucket", F.pmod(F.xxhash64("k"), F.lit(16)).cast("int"))
     .withColumn("version", F.lit(2 ** 62)).write.mode("append")
     .partitionBy("bucket", "version").parquet(f"{table}/data"))
    assert sorted(tuple(r) for r in read_keyed(spark, table, "k bigint, v bigint").collect()) == got
