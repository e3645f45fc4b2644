"""Jobs follow their tables when these change, and keep their promises on rows at the edges."""

import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recoflow.functions.text import java_split
from recoflow.operators.approx import heavy_hitters
from recoflow.plans import mail, movies, weather
from recoflow.sources import keyed
from recoflow.sources.delimited import read_delimited, write_delimited
from recoflow.sources.tables import SCHEMAS, read_table, table_path


def test_a_clashing_user_fails_on_the_second_call(spark, small_dir, scratch):
    own = shutil.copytree(small_dir, f"{scratch}/tables", copy_function=shutil.copyfile)
    assert movies.new_user_movie_profiles(spark, own).count() > 0
    rater = read_table(spark, own, "movie_ratings").first().user_id
    path = table_path(own, "movie_answers")
    answers = pq.read_table(path)
    clash = answers.slice(0, 1).set_column(0, "user_id", pa.array([rater], pa.int64()))
    pq.write_table(pa.concat_tables([answers, clash]), path)
    with pytest.raises(ValueError, match=str(rater)):
        movies.new_user_movie_profiles(spark, own)


def test_a_merge_with_a_slow_clock_is_not_lost(spark, scratch, monkeypatch):
    rows = lambda v: spark.createDataFrame([(1, v)], "id bigint, v bigint")
    keyed.merge_keyed(spark, f"{scratch}/t", rows(5), ["id"])
    an_hour_ago = time.time_ns() - 3600 * 10 ** 9
    monkeypatch.setattr(keyed.time, "time_ns", lambda: an_hour_ago)
    keyed.merge_keyed(spark, f"{scratch}/t", rows(9), ["id"])
    assert [tuple(r) for r in keyed.read_keyed(spark, f"{scratch}/t", "id bigint, v bigint").collect()] == [(1, 9)]


def test_delimited_text_keeps_outer_blanks(spark, scratch):
    write_delimited(spark.createDataFrame([(" a ", "b")], "x string, y string"), f"{scratch}/d")
    assert [tuple(r) for r in read_delimited(spark, f"{scratch}/d", "x string, y string").collect()] == [(" a ", "b")]


def test_shares_of_nothing_are_no_error(spark):
    rows = heavy_hitters(spark.createDataFrame([(1, 0), (2, 0)], "id bigint, n bigint"), "id", "n").collect()
    assert {r.share for r in rows} == {None}


def test_classifier_runs_without_test_rows(spark, scratch):
    for last in range(6):  # with two labelled days each, some runs have none in the test part
        days = [(i, 1.0, 1.0, 1.0, 1.0, float(i % 2)) for i in (2 * last, 2 * last + 1)]
        spark.createDataFrame(days, SCHEMAS["coded_days"]).write.parquet(f"{scratch}/{last}/coded_days.parquet")
        assert weather.categorical_classifier(spark, f"{scratch}/{last}").count() == 2


def test_splitting_many_inner_spaces_is_quick(spark):
    line = "a" + " " * 40_000 + "b  "
    start = time.time()
    (tokens,), = spark.createDataFrame([(line,)], "t string").select(java_split(F.col("t"), " ")).collect()
    assert len(tokens) == 40_001 and time.time() - start < 5


def test_text_classifier_writes_its_tables(spark, small_dir, scratch):
    found = mail.text_classifier(spark, small_dir, f"{scratch}/out")
    n, wrong, rate = spark.read.parquet(f"{scratch}/out/error_rate").first()
    assert n == found.where("in_test").count() and rate == wrong / n
