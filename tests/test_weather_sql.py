"""Weather jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from recoflow.plans import weather
from tests.compare import assert_same_rows, duck


def _encode(spark, data_dir):
    return weather.code_observations(weather.read_observations(spark, data_dir))


CASES = [
    (weather.load_coded_days, weather.LOAD_CODED_DAYS_SQL),
    (weather.random_split_days, weather.RANDOM_SPLIT_DAYS_SQL),
    (weather.naive_bayes_model, weather.NAIVE_BAYES_MODEL_SQL),
    (weather.naive_bayes_posteriors, weather.NAIVE_BAYES_POSTERIORS_SQL),
    (weather.naive_bayes_test_accuracy, weather.NAIVE_BAYES_TEST_ACCURACY_SQL),
    (weather.classify_days, weather.CATEGORICAL_CLASSIFIER_SQL),
    (_encode, weather.ENCODE_DATASET_SQL),
    (weather.filter_contains, weather.FILTER_CONTAINS_SQL),
    (weather.class_counts, weather.CLASS_COUNTS_SQL),
    (weather.observation_naive_bayes, weather.OBSERVATION_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weather_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_encode_dataset_round_trips_and_never_overwrites(spark, small_dir, scratch):
    out = f"{scratch}/coded"
    written = weather.encode_dataset(spark, small_dir, out)
    assert_same_rows(written, duck(small_dir), weather.ENCODE_DATASET_SQL)
    with pytest.raises(Exception):
        weather.encode_dataset(spark, small_dir, out)
    header = open(next(p for p in __import__("glob").glob(f"{out}/part-*") if
                       __import__("os").path.getsize(p) > 0)).readline().rstrip("\n")
    assert header == "row_id\tplay\toutlook\ttemperature\thumidity\twind"
