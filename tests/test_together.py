"""Artists played together and onboarding movies by coverage, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recoflow.operators.coverage import choose_by_coverage
from recoflow.plans import movies, music
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_played_together_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(music.artists_played_together(spark, data_dir), duck(data_dir), music.PLAYED_TOGETHER_SQL)


def _plain_choice(seen: dict[int, set[int]], count: int, needed: int) -> list[tuple]:
    chosen, steps = [], []
    while len(chosen) < count:
        helped = Counter(m for items in seen.values() if len(items & set(chosen)) < needed for m in items - set(chosen))
        if not helped:
            break
        best = min(helped, key=lambda m: (-helped[m], m))
        chosen.append(best)
        ready = sum(len(items & set(chosen)) >= needed for items in seen.values())
        steps.append((len(chosen), best, helped[best], ready, ready / len(seen)))
    return steps


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_coverage_equals_a_plain_greedy_choice(spark, request, which):
    data_dir = request.getfixturevalue(which)
    titles = {r["movie_id"]: r["title"] for r in movies.load_movies(spark, data_dir).collect()}
    seen = defaultdict(set)
    for r in movies.load_ratings(spark, data_dir).where(F.col("movie_id").isin(list(titles))).collect():
        seen[r["user_id"]].add(r["movie_id"])
    found = movies.onboarding_seeds_by_coverage(spark, data_dir).orderBy("step").collect()
    assert [(r["step"], r["movie_id"], r["helped"], r["ready"], r["share"]) for r in found] == _plain_choice(seen, 10, 3)
    assert all(r["title"] == titles[r["movie_id"]] for r in found)


def test_coverage_ends_when_nobody_is_left_to_help(spark):
    schema = "user_id bigint, movie_id bigint"
    few = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 6)], schema)
    assert [tuple(r) for r in choose_by_coverage(few, "user_id", "movie_id", 10, 3).orderBy("step").collect()] == [
        (1, 6, 2, 0, 0.0), (2, 5, 1, 0, 0.0)]
    assert choose_by_coverage(few.limit(0), "user_id", "movie_id", 10, 3).collect() == []
