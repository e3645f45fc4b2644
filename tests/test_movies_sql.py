"""Movie jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from recoflow.plans import movies
from tests.compare import assert_same_rows, duck

CASES = [
    (movies.load_ratings, movies.LOAD_RATINGS_SQL),
    (movies.load_movies, movies.LOAD_MOVIES_SQL),
    (movies.onboarding_movie_seeds, movies.ONBOARDING_MOVIE_SEEDS_SQL),
    (movies.new_user_movie_profiles, movies.NEW_USER_MOVIE_PROFILES_SQL),
    (movies.timestamp_split, movies.TIMESTAMP_SPLIT_SQL),
    (movies.id_product_split, movies.ID_PRODUCT_SPLIT_SQL),
    (movies.split_sizes, movies.SPLIT_SIZES_SQL),
    (movies.item_rating_counts, movies.ITEM_RATING_COUNTS_SQL),
    (movies.most_rated_movies, movies.MOST_RATED_MOVIES_SQL),
    (movies.normalize_titles, movies.NORMALIZE_TITLES_SQL),
    (movies.ratings_missing_catalog, movies.RATINGS_MISSING_CATALOG_SQL),
    (movies.unscored_test_pairs, movies.UNSCORED_TEST_PAIRS_SQL),
    (movies.latest_ratings, movies.LATEST_RATINGS_SQL),
    (movies.upsert_ratings, movies.UPSERT_RATINGS_SQL),
    (movies.daily_rating_counts, movies.DAILY_RATING_COUNTS_SQL),
    (movies.user_activity, movies.USER_ACTIVITY_SQL),
    (movies.movie_rating_summary, movies.MOVIE_RATING_SUMMARY_SQL),
    (movies.seed_answer_distribution, movies.SEED_ANSWER_DISTRIBUTION_SQL),
    (movies.duplicate_catalog_ids, movies.DUPLICATE_CATALOG_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_movie_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_baseline_error_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(movies.baseline_test_error(spark, data_dir), duck(data_dir),
                     movies.BASELINE_TEST_ERROR_SQL)
