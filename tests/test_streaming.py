"""Streaming jobs: rows arrive in several files, the job stops and restarts, and the
final tables equal the batch results."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from recoflow.plans import movies, music, weather
from recoflow.sources.tables import read_table
from recoflow.streaming import answers, plays, ratings
from recoflow.streaming import weather as stream_weather
from recoflow.streaming.common import stream_folder
from tests.compare import rows_of_spark

PARTS = 4


def _arrive(spark, data_dir, name, folder, parts, order_col=None):
    """Append the rows of ``parts`` (arrival quarters) of a table to ``folder``, one file each."""
    df = read_table(spark, data_dir, name)
    order = order_col if isinstance(order_col, Column) else F.col(order_col) if order_col else F.monotonically_increasing_id()
    tagged = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order)))
    for p in parts:
        (tagged.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def _run_in_two_goes(spark, data_dir, name, scratch, job, order_col=None):
    src = f"{scratch}/source"
    out = f"{scratch}/out"
    _arrive(spark, data_dir, name, src, [1, 2], order_col)
    job(spark, data_dir, out_dir=out, stream=stream_folder(spark, src, name, 1))
    _arrive(spark, data_dir, name, src, [3, 4], order_col)
    job(spark, data_dir, out_dir=out, stream=stream_folder(spark, src, name, 1))
    # A restart with nothing new changes nothing.
    return job(spark, data_dir, out_dir=out, stream=stream_folder(spark, src, name, 1))


def test_ingest_exactly_once(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "movie_ratings", scratch, ratings.streaming_ratings_ingest,
                           "ingested_at")
    want = movies._valid(spark, odd_dir)
    _same(got, want)
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").count()
    assert got.count() + quarantined == read_table(spark, odd_dir, "movie_ratings").count()


def test_rating_counts(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "movie_ratings", scratch, ratings.streaming_rating_counts,
                           "ingested_at")
    want = movies._valid(spark, odd_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.max("ingested_at").alias("last_ingested_at"))
    _same(got, want)


def test_latest_ratings(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "movie_ratings", scratch,
                           ratings.streaming_latest_ratings, "ingested_at")
    _same(got, movies.latest_ratings(spark, odd_dir).drop("versions"))


def test_play_totals(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "artist_plays", scratch, plays.streaming_play_totals)
    want = music.resolve_aliases(spark, odd_dir).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    _same(got, want)


def test_class_counts(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "weather_observations", scratch,
                           stream_weather.streaming_class_counts)
    _same(got, weather.class_counts(spark, odd_dir))


def test_new_user_profiles_any_arrival_order(spark, odd_dir, scratch):
    # Latest answers arrive first: order by answered_at descending.
    src, out = f"{scratch}/source", f"{scratch}/out"
    df = read_table(spark, odd_dir, "movie_answers")
    tagged = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(F.col("answered_at").desc())))
    for p in range(1, PARTS + 1):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
        got = answers.streaming_new_user_profiles(
            spark, odd_dir, out_dir=out, stream=stream_folder(spark, src, "movie_answers", 1))
    _same(got, movies.new_user_movie_profiles(spark, odd_dir))


def test_windowed_counts_never_exceed_batch(spark, small_dir, scratch):
    got = _run_in_two_goes(spark, small_dir, "movie_ratings", scratch,
                           ratings.windowed_rating_counts_watermark, "ingested_at")
    hour = F.window(F.timestamp_seconds("rated_at"), "1 hour")
    batch = movies._valid(spark, small_dir).groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("window_start"), "n")
    joined = got.join(batch, "window_start", "left").collect()
    assert joined
    assert all(r["n"] is not None and r["ratings"] <= r["n"] for r in joined)
    assert got.groupBy("window_start").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("name", ["movie_ratings"])
def test_table_stream_reads_single_file_tables(spark, small_dir, scratch, name):
    got = ratings.streaming_ratings_ingest(spark, small_dir, out_dir=f"{scratch}/o")
    assert got.count() == movies._valid(spark, small_dir).count()


def test_daily_counts_stream_equals_batch(spark, odd_dir, scratch):
    got = _run_in_two_goes(spark, odd_dir, "movie_ratings", scratch,
                           ratings.streaming_daily_rating_counts, "ingested_at")
    want = movies.daily_rating_counts(spark, odd_dir)
    assert sorted((r["day"], r["ratings"], r["raters"], round(r["mean_rating"], 9))
                  for r in got.collect()) == \
        sorted((r["day"], r["ratings"], r["raters"], round(r["mean_rating"], 9))
               for r in want.collect())


STREAM_SQL = [
    (ratings.streaming_ratings_ingest, ratings.STREAMING_RATINGS_INGEST_SQL),
    (ratings.streaming_rating_counts, ratings.STREAMING_RATING_COUNTS_SQL),
    (ratings.streaming_latest_ratings, movies.UPSERT_RATINGS_SQL),
    (ratings.streaming_daily_rating_counts, movies.DAILY_RATING_COUNTS_SQL),
    (plays.streaming_play_totals, plays.STREAMING_PLAY_TOTALS_SQL),
    (stream_weather.streaming_class_counts, weather.CLASS_COUNTS_SQL),
    (answers.streaming_new_user_profiles, movies.NEW_USER_MOVIE_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_SQL, ids=[j.__name__ for j, _ in STREAM_SQL])
def test_stream_over_whole_table_matches_sql(spark, odd_dir, job, sql):
    from tests.compare import assert_same_rows, duck
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_watermark_drops_rows_for_closed_hours(spark, scratch):
    # Made-up ratings.  Batch 1: three rows in hour T and one two days later, which moves the
    # watermark past hour T.  Batch 2: a later row; hour T is finalised with 3 rows at its end.
    # Batch 3: one more row for hour T, which arrives after finalisation and is dropped.
    t0 = 1_700_000_000 - 1_700_000_000 % 3600
    cols = "user_id bigint, movie_id bigint, rating double, rated_at bigint, ingested_at timestamp"
    src, out = f"{scratch}/source", f"{scratch}/out"
    batches = [[(1, 1, 4.0, t0 + 10), (2, 1, 3.0, t0 + 20), (3, 2, 5.0, t0 + 30),
                (4, 2, 2.0, t0 + 2 * 86400)],
               [(6, 3, 4.0, t0 + 2 * 86400 + 60)],
               [(5, 1, 1.0, t0 + 40)]]
    for rows in batches:
        spark.createDataFrame([r + (None,) for r in rows], cols).withColumn(
            "ingested_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    got = ratings.windowed_rating_counts_watermark(
        spark, scratch, out_dir=out, stream=stream_folder(spark, src, "movie_ratings", 1))
    counts = {r["window_start"].timestamp(): r["ratings"] for r in got.collect()}
    assert counts.get(float(t0)) == 3


def test_new_user_recommendations_equal_one_plain_pass(spark, small_dir, scratch):
    # Latest answers arrive first.
    found = _run_in_two_goes(spark, small_dir, "movie_answers", scratch, answers.streaming_new_user_recommendations, F.desc("answered_at")).collect()
    out = f"{scratch}/out"
    factors = {r["id"]: np.array(r["features"], dtype=float) for r in spark.read.parquet(f"{out}/movie_factors").collect()}
    titles = {r["movie_id"]: r["title"] for r in movies.load_movies(spark, small_dir).collect()}
    profiles = {}
    for r in movies.new_user_movie_profiles(spark, small_dir).collect():
        profiles.setdefault(r["user_id"], {})[r["movie_id"]] = r["rating"]
    lists = {}
    for r in found:
        lists.setdefault(r["user_id"], []).append(r)
    candidates = np.array(sorted(titles.keys() & factors.keys()))
    matrix = np.stack([factors[m] for m in candidates])
    assert lists.keys() == {u for u, p in profiles.items() if p.keys() & factors.keys()}
    for user, rows in lists.items():
        known = [m for m in profiles[user] if m in factors]
        y, r = np.stack([factors[m] for m in known]), np.array([profiles[user][m] for m in known])
        x = np.linalg.solve(y.T @ y + 0.01 * len(known) * np.eye(8), y.T @ r)
        scores = np.where(np.isin(candidates, list(profiles[user])), -np.inf, matrix @ x)
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert np.allclose([r["score"] for r in rows], np.sort(scores)[::-1][:20], rtol=1e-3, atol=1e-4)
        assert all(r["title"] == titles[r["movie_id"]] and r["movie_id"] not in profiles[user] for r in rows)
    quarantined = spark.read.parquet(f"{out}/quarantine_answers").count()
    assert quarantined == movies.quarantine_movie_answers(spark, small_dir).count()


def test_new_users_may_not_be_raters(spark, small_dir, scratch):
    rater = movies.read_ratings(spark, small_dir).first()["user_id"]
    (read_table(spark, small_dir, "movie_answers").limit(1).withColumn("user_id", F.lit(rater)).write.parquet(f"{scratch}/source"))
    with pytest.raises(Exception, match="already occurs"):
        answers.streaming_new_user_recommendations(spark, small_dir, out_dir=f"{scratch}/out",
                                                   stream=stream_folder(spark, f"{scratch}/source", "movie_answers", 1))
