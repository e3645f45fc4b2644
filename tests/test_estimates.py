"""Sketch-based estimates against exact answers, and the stratified sample's promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from recoflow.plans import movies, music


def test_distinct_raters_within_bounds(spark, mid_dir):
    est = {r["movie_id"]: r["raters"] for r in movies.approx_distinct_raters(spark, mid_dir).collect()}
    exact = {r["movie_id"]: r["d"] for r in movies.load_ratings(spark, mid_dir).groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[m] - d) <= 0.1 * d for m, d in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[m] - d) <= 0.25 * d + 1 for m, d in exact.items())


def test_distinct_listeners_within_bounds(spark, mid_dir):
    est = {r["artist_id"]: r["listeners"] for r in music.approx_distinct_listeners(spark, mid_dir).collect()}
    exact = {r["artist_id"]: r["d"] for r in music.resolve_aliases(spark, mid_dir).groupBy("artist_id")
             .agg(F.countDistinct("user_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[a] - d) <= 0.25 * d + 1 for a, d in exact.items())


def test_quantiles_within_rank_error(spark, mid_dir):
    q = {r["movie_id"]: r for r in movies.approx_rating_quantiles(spark, mid_dir).collect()}
    values = {}
    for r in movies.load_ratings(spark, mid_dir).select("movie_id", "rating").collect():
        values.setdefault(r["movie_id"], []).append(r["rating"])
    for m, vs in values.items():
        n = len(vs)
        assert q[m]["n"] == n
        for frac, col in ((0.5, "median"), (0.9, "p90")):
            v = q[m][col]
            assert v in vs
            assert sum(x < v for x in vs) <= frac * n + 0.01 * n
            assert sum(x <= v for x in vs) >= frac * n - 0.01 * n


def test_heavy_artists_bounds(spark, mid_dir):
    rows = music.resolve_aliases(spark, mid_dir)
    totals = {r["artist_id"]: r["p"] for r in rows.groupBy("artist_id").agg(F.sum("plays").alias("p")).collect()}
    t = sum(totals.values())
    got = {r["artist_id"]: r for r in music.approx_heavy_artists(spark, mid_dir).collect()}
    for a, p in totals.items():
        if p >= 0.011 * t:
            assert a in got
        if p < 0.009 * t:
            assert a not in got
    for a, r in got.items():
        assert abs(r["plays"] - totals[a]) <= 0.001 * t
        assert abs(r["share"] - r["plays"] / t) < 1e-12


def test_sample_promises(spark, mid_dir):
    s1 = movies.sample_ratings_by_movie(spark, mid_dir)
    s2 = movies.sample_ratings_by_movie(spark, mid_dir)
    valid = movies.load_ratings(spark, mid_dir)
    assert s1.exceptAll(valid).count() == 0
    assert s1.select("movie_id").distinct().count() == valid.select("movie_id").distinct().count()
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
