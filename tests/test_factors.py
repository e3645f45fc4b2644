"""Factor-model properties: the normal equations, planted structure, scoring and error laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from recoflow.plans import movies, music


def _factors(df):
    return {r["id"]: np.asarray(r["features"], dtype=np.float64) for r in df.collect()}


def test_explicit_users_solve_normal_equations(spark, small_dir):
    users, items = movies.explicit_factors(spark, small_dir)
    uf, itf = _factors(users), _factors(items)
    train = movies.explicit_training(spark, small_dir).collect()
    by_user = {}
    for r in train:
        by_user.setdefault(r["user_id"], []).append((r["movie_id"], r["rating"]))
    lam = movies.EXPLICIT_REG
    checked = 0
    for uid in sorted(by_user)[:25]:
        rows = by_user[uid]
        y = np.stack([itf[m] for m, _ in rows])
        r = np.asarray([v for _, v in rows])
        a = y.T @ y + lam * len(rows) * np.eye(y.shape[1])
        x = np.linalg.solve(a, y.T @ r)
        assert np.linalg.norm(x - uf[uid]) <= 1e-4 * max(1.0, np.linalg.norm(x))
        checked += 1
    assert checked == 25


def test_implicit_users_solve_normal_equations(spark, small_dir):
    users, items = music.implicit_factors(spark, small_dir)
    uf, itf = _factors(users), _factors(items)
    ids = sorted(itf)
    y_all = np.stack([itf[i] for i in ids])
    yty = y_all.T @ y_all
    train = music.implicit_training(spark, small_dir).collect()
    by_user = {}
    for r in train:
        by_user.setdefault(r["user_id"], []).append((r["artist_id"], float(r["plays"])))
    lam, alpha = music.IMPLICIT_REG, music.IMPLICIT_ALPHA
    for uid in sorted(by_user)[:20]:
        rows = [(a, p) for a, p in by_user[uid] if p > 0]
        y = np.stack([itf[a] for a, _ in rows])
        c = alpha * np.asarray([p for _, p in rows])
        a = yty + y.T @ (c[:, None] * y) + lam * len(rows) * np.eye(y.shape[1])
        x = np.linalg.solve(a, y.T @ (1.0 + c))
        assert np.linalg.norm(x - uf[uid]) <= 1e-4 * max(1.0, np.linalg.norm(x))


def test_scores_equal_saved_factor_dot_products(spark, small_dir):
    users, items = movies.explicit_factors(spark, small_dir)
    uf, itf = _factors(users), _factors(items)
    pairs = movies.score_test_pairs(spark, small_dir).collect()
    assert pairs
    for r in pairs:
        d = float(uf[r["user_id"]] @ itf[r["movie_id"]])
        assert abs(r["prediction"] - d) <= 1e-6 * max(1.0, abs(d))


def test_error_summaries_agree(spark, small_dir):
    e = movies.explicit_test_error(spark, small_dir).first()
    m = movies.mean_squared_error(spark, small_dir).first()
    assert e["n_scored"] == m["n"] == movies.score_test_pairs(spark, small_dir).count()
    assert abs(e["mse"] - m["mse"]) <= 1e-9 * max(1.0, e["mse"])
    assert abs(m["rmse"] ** 2 - m["mse"]) <= 1e-9 * max(1.0, m["mse"])
    cold = movies.unscored_test_pairs(spark, small_dir).agg(F.sum("test_rows")).first()[0]
    assert e["n_test"] == e["n_scored"] + cold


def test_recommendation_laws(spark, small_dir):
    recs = movies.recommend_all_users_explicit(spark, small_dir)
    seen = movies.load_ratings(spark, small_dir).select("user_id", "movie_id").unionByName(
        movies.new_user_movie_profiles(spark, small_dir).select("user_id", "movie_id"))
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for ranks in by_user.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    new = movies.new_user_recommendations(spark, small_dir)
    profiles = movies.new_user_movie_profiles(spark, small_dir)
    assert new.join(profiles, ["user_id", "movie_id"]).count() == 0
    assert new.agg(F.max("rank")).first()[0] <= 20


def test_implicit_recommendation_laws(spark, small_dir):
    recs = music.recommend_all_users_implicit(spark, small_dir)
    n_artists = music.implicit_factors(spark, small_dir)[1].count()
    per_user = recs.groupBy("user_id").count().collect()
    assert all(r["count"] == min(10, n_artists) for r in per_user)
    unheard = music.recommend_new_artists_unheard(spark, small_dir)
    profiles = music.new_user_artist_profiles(spark, small_dir)
    assert unheard.join(profiles, ["user_id", "artist_id"]).count() == 0


def test_rank_selection_picks_one(spark, small_dir):
    grid = movies.als_rank_selection(spark, small_dir, ranks=(8,), regs=(0.01, 1.0)).collect()
    assert sum(r["chosen"] for r in grid) == 1
    assert len({r["n_scored"] for r in grid}) == 1
    best = min(grid, key=lambda r: (r["rmse"], r["rank"], r["reg"]))
    assert best["chosen"]


def test_similar_movies_equal_brute_force(spark, small_dir):
    _, items = movies.explicit_factors(spark, small_dir)
    catalog = {r["movie_id"] for r in movies.load_movies(spark, small_dir).collect()}
    vecs = {i: v / np.linalg.norm(v) for i, v in _factors(items).items() if i in catalog}
    got = {}
    for r in movies.similar_movies(spark, small_dir).collect():
        got.setdefault(r["movie_id"], []).append((r["rank"], r["similar_movie_id"], r["similarity"]))
    assert got.keys() == vecs.keys()
    for m, rows in got.items():
        rows.sort()
        want = sorted(((-float(vecs[m] @ vecs[o]), o) for o in vecs if o != m))[:10]
        assert [o for _, o, _ in rows] == [o for _, o in want]
        assert all(abs(s + w) < 1e-5 for (_, _, s), (w, _) in zip(rows, want))
