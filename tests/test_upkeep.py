"""Refreshing the explicit model, and erasing users from what is stored."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoflow.plans import movies, upkeep
from recoflow.sources.published import publish, published, superseded_folders
from recoflow.sources.ratings import read_ratings, valid_ratings


def test_refresh_publishes_the_better_model(spark, small_dir, scratch):
    rows = {r["model"]: r for r in upkeep.refresh_explicit_model(spark, small_dir, output_dir=scratch).collect()}
    valid = valid_ratings(read_ratings(spark, small_dir)).withColumn("year", F.year("ingested_at")).collect()
    old = [r for r in valid if r["year"] < 2024]
    test = [r for r in valid if r["year"] >= 2025]
    users, items = {r["user_id"] for r in old}, {r["movie_id"] for r in old}
    scored = [r for r in test if r["user_id"] in users and r["movie_id"] in items]
    assert rows["current"]["n_train"] == len(old) and rows["refreshed"]["n_train"] == len(valid) - len(test)
    for name, row in rows.items():
        assert (row["n_test"], row["n_scored"]) == (len(test), len(scored))
        folder, = spark.read.parquet(f"{scratch}/_published").where(F.col("folder").contains(f"/{name}/")).select(
            "folder").distinct().collect() or [[None]]
        if folder[0]:
            u, m = ({r["id"]: np.array(r["features"]) for r in spark.read.parquet(f"{folder[0]}/{side}").collect()}
                    for side in ("users", "movies"))
            errors = [r["rating"] - u[r["user_id"]] @ m[r["movie_id"]] for r in scored]
            assert row["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-4)
    best = "refreshed" if rows["refreshed"]["rmse"] < rows["current"]["rmse"] else "current"
    assert [name for name, row in rows.items() if row["published"]] == [best]
    assert f"/{best}/" in published(spark, scratch)


def test_refresh_without_test_rows_keeps_the_model_in_use(spark, small_dir, scratch):
    rows = upkeep.refresh_explicit_model(spark, small_dir, "2020-01-01", "2090-01-01", scratch).collect()
    assert {(r["model"], r["n_test"], r["n_scored"], r["rmse"], r["published"]) for r in rows} == {
        ("current", 0, 0, None, True), ("refreshed", 0, 0, None, False)}
    with pytest.raises(ValueError, match="learn"):
        upkeep.refresh_explicit_model(spark, small_dir, "2024-01-01", "2020-01-01", scratch)


def test_published_folder_is_the_last_one(spark, scratch):
    assert published(spark, scratch) is None
    for folder in ("a", "b", "c"):
        publish(spark, scratch, folder)
    assert published(spark, scratch) == "c"
    assert sorted(r["folder"] for r in superseded_folders(spark, scratch).collect()) == ["a", "b"]


def test_erased_users_leave_every_table(spark, small_dir, scratch, monkeypatch):
    upkeep.store_ratings(spark, small_dir, scratch)
    before = published(spark, scratch)
    ratings = spark.read.parquet(f"{before}/ratings")
    gone = ratings.select("user_id").distinct().orderBy("user_id").limit(5).unionByName(
        spark.read.parquet(f"{before}/profiles").select("user_id").distinct().orderBy("user_id").limit(1))
    ids = [r["user_id"] for r in gone.collect()]
    requests = spark.createDataFrame([(i,) for i in [*ids, ids[0], -1]], "user_id bigint")

    with monkeypatch.context() as stopped:  # a stop while factors are fitted
        stopped.setattr(upkeep, "fit_factors", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_users(spark, requests, scratch)
    assert published(spark, scratch) == before

    found = {r["stored_table"]: r for r in upkeep.erase_users(spark, requests, scratch).collect()}
    after = published(spark, scratch)
    assert tuple(found) == upkeep.STORED and after != before
    for name, row in found.items():
        old, new = (spark.read.parquet(f"{at}/{name}") for at in (before, after))
        assert (row["rows_before"], row["rows_after"]) == (old.count(), new.count())
        if name != "factors":
            keep = old.where(~F.col("user_id").isin(ids))
            assert new.exceptAll(keep).count() == keep.exceptAll(new).count() == 0
    factors = spark.read.parquet(f"{after}/factors")
    assert factors.where((F.col("side") == "user") & F.col("id").isin(ids)).count() == 0
    train = movies.explicit_training(spark, small_dir).where(~F.col("user_id").isin(ids))
    assert factors.where("side = 'movie'").count() == train.select("movie_id").distinct().count()

    again = upkeep.erase_users(spark, requests, scratch).collect()
    assert all(r["rows_before"] == r["rows_after"] == found[r["stored_table"]]["rows_after"] for r in again)
    assert published(spark, scratch) == after


def test_requests_are_worked_out_once_and_odd_rows_stay(spark, scratch):
    # Made-up ratings: a repeated one, a rejected one without a movie, and no profiles at all.
    rated = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    ratings = spark.createDataFrame([(u, m, float(1 + (u + m) % 5), u * m) for u in range(1, 7) for m in (10, 20, 30)] + [(2, 10, 3.0, 20)] * 2, rated)
    tables = {"ratings": ratings, "quarantine": spark.createDataFrame([(1, None, 3.0, 5), (2, None, None, 5), (2, None, None, 5)], rated),
              "current_ratings": ratings.distinct(), "profiles": ratings.select("user_id", "movie_id", "rating").limit(0),
              "factors": spark.createDataFrame([("user", 1, [1.0]), ("movie", 1, [1.0])], "side string, id bigint, features array<float>")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/first/{name}")
    publish(spark, scratch, f"{scratch}/first")

    evaluated = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def asking(user):
        evaluated.add(1)
        return user

    held = len(spark.sparkContext._jsc.getPersistentRDDs())
    requests = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id bigint").select(asking("id").alias("user_id"))
    found = {r["stored_table"]: (r["rows_before"], r["rows_after"]) for r in upkeep.erase_users(spark, requests, scratch).collect()}
    assert evaluated.value == 4
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == held
    train = ratings.where("user_id != 1 and user_id * movie_id % 10 <= 3")
    factors = sum(train.select(c).distinct().count() for c in ("user_id", "movie_id"))
    assert found == {"ratings": (20, 17), "quarantine": (3, 2), "current_ratings": (18, 15), "profiles": (0, 0), "factors": (2, factors)}


def test_nothing_to_erase_from(spark, scratch):
    with pytest.raises(ValueError, match="published"):
        upkeep.erase_users(spark, spark.createDataFrame([(1,)], "user_id bigint"), scratch)
