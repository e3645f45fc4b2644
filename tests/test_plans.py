"""Plan properties: no row-at-a-time Python, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from recoflow.plans import mail, movies, music, weather

LAZY_JOBS = [movies.item_rating_counts, movies.latest_ratings, movies.timestamp_split,
             movies.movie_rating_summary, movies.user_activity, movies.daily_rating_counts,
             movies.onboarding_movie_seeds, music.resolve_aliases, music.item_play_totals,
             music.load_artists_drop_bad, music.load_artists_fill_bad, weather.class_counts,
             weather.naive_bayes_posteriors, mail.tokenize_lines, mail.mail_corpus_summary,
             mail.hashed_term_counts]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_row_at_a_time_python(spark, small_dir, job):
    assert "BatchEvalPython" not in _plan(job(spark, small_dir))


def test_rating_filters_reach_the_scan(spark, small_dir):
    plan = _plan(movies.item_rating_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_small_sides_are_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(movies.onboarding_movie_seeds(spark, small_dir))
    assert "BroadcastHashJoin" in _plan(music.resolve_aliases(spark, small_dir))
