"""Upkeep of the explicit model and of what is stored about users: refreshing and erasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.als_frames import fit_factors
from recoflow.operators.factors import with_scores
from recoflow.operators.splits import id_product_split
from recoflow.plans import movies
from recoflow.session import new_run_dir
from recoflow.sources.published import publish, published
from recoflow.sources.ratings import read_ratings, valid_ratings


def _fit(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    return fit_factors(train, "user_id", "movie_id", "rating", rank=movies.EXPLICIT_RANK, max_iter=movies.EXPLICIT_ITERATIONS,
                       reg=movies.EXPLICIT_REG)


def _new_folder(spark: SparkSession, place: str, kind: str) -> str:
    return f"{place}/{kind}/{new_run_dir(spark, kind).rsplit('/', 1)[1]}"


def refresh_explicit_model(spark: SparkSession, data_dir: str, current_until: str = "2024-01-01 00:00:00",
                           refreshed_until: str = "2025-01-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Fit the explicit model again on newer ratings, and publish it only if it predicts the latest ratings better.

    The current model learns from the valid ratings that arrived before ``current_until``, the refreshed one
    from those before ``refreshed_until``, and later ones test both.  Both are scored on the test rows whose
    user and movie the current model knows.  The factors of both are saved under ``output_dir`` (a fresh
    folder under the work folder by default); ``published(spark, output_dir)`` names the folder in use.
    It changes in one step after all else is done, so a job that stops midway leaves the model in use.
    Times are in UTC.

    Two rows: model ('current', 'refreshed'), n_train, n_test, n_scored, rmse (null without scored rows),
    published (true for one of them).
    """
    first, second = (movies.utc_seconds(t) for t in (current_until, refreshed_until))
    if first > second:
        raise ValueError("the refreshed model has to learn from all that the current one learned from")
    out = output_dir or new_run_dir(spark, "refresh-model")
    valid = valid_ratings(read_ratings(spark, data_dir))
    before = {name: F.col("ingested_at") < F.timestamp_seconds(F.lit(at)) for name, at in (("current", first), ("refreshed", second))}
    folders, factors = {}, {}
    for name, rows in before.items():
        folders[name] = _new_folder(spark, out, name)
        for side, table in zip(("users", "movies"), _fit(valid.where(rows))):
            table.write.parquet(f"{folders[name]}/{side}")
            factors[name, side] = spark.read.parquet(f"{folders[name]}/{side}")
        if name == "current" and published(spark, out) is None:
            publish(spark, out, folders[name])

    rated = valid.where(~before["refreshed"]).select("user_id", "movie_id", "rating")
    for name in before:  # whom the current model knows, the refreshed one does too
        rated = with_scores(rated, factors[name, "users"], factors[name, "movies"], "user_id", "movie_id", name)
    scored = F.col("current").isNotNull() & F.col("refreshed").isNotNull()
    errors = {name: F.sqrt(F.avg(F.when(scored, F.pow(F.col("rating") - F.col(name), 2)))) for name in before}
    found = rated.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(scored).alias("n_scored"),
                      *[e.alias(name) for name, e in errors.items()]).first()
    sizes = valid.agg(*[F.count_if(rows).alias(name) for name, rows in before.items()]).first()

    better = found["n_scored"] > 0 and found["refreshed"] < found["current"]
    chosen = "refreshed" if better else "current"
    result = spark.createDataFrame(
        [(name, sizes[name], found["n_test"], found["n_scored"], found[name], name == chosen) for name in before],
        "model string, n_train bigint, n_test bigint, n_scored bigint, rmse double, published boolean")
    publish(spark, out, folders[chosen])
    return result


STORED = ("ratings", "quarantine", "current_ratings", "profiles", "factors")


def _stored_factors(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    train = id_product_split(ratings).where("split = 'training'").select("user_id", "movie_id", "rating")
    users, items = _fit(train.unionByName(profiles))
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("movie").alias("side"), "id", "features"))


def store_ratings(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write and publish all that is stored about raters: the tables named in ``STORED``."""
    folder = _new_folder(spark, output_dir, "stored")
    tables = {"ratings": movies.load_ratings(spark, data_dir), "quarantine": movies.quarantine_ratings(spark, data_dir),
              "current_ratings": movies.latest_ratings(spark, data_dir), "profiles": movies.new_user_movie_profiles(spark, data_dir)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    _stored_factors(*(spark.read.parquet(f"{folder}/{name}") for name in ("ratings", "profiles"))).write.parquet(f"{folder}/factors")
    publish(spark, output_dir, folder)


def _joined(table: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """``table`` joined to the ``users`` that its rows belong to; movie factors belong to nobody."""
    if "side" not in table.columns:
        return table.join(users, "user_id", how)
    return table.join(users.withColumnRenamed("user_id", "id").withColumn("side", F.lit("user")), ["side", "id"], how)


def _sizes(spark: SparkSession, folder: str, users: DataFrame) -> dict[str, tuple[int, int]]:
    """For each stored table, its rows and how many of them belong to ``users``."""
    marked = users.withColumn("asked", F.lit(True))
    return {name: tuple(_joined(spark.read.parquet(f"{folder}/{name}"), marked, "left").agg(F.count(F.lit(1)), F.count("asked")).first())
            for name in STORED}


def erase_users(spark: SparkSession, requests: DataFrame, output_dir: str) -> DataFrame:
    """Erase the users of ``requests`` (user_id) from the tables that ``store_ratings`` published at ``output_dir``.

    Their rows leave every table and all others stay as they are.  Movie factors carry what erased users rated as
    well, so all factors are fitted again on the rows that remain.  The job fails if a row of an erased
    user is left.  The new tables replace the old ones in one step at the end: after a stop, run the job again.
    Users without stored rows change nothing.  The tables from before stay in the folders that
    ``superseded_folders`` lists, until an operator removes them.

    One row for each table: stored_table, rows_before, rows_after.
    """
    before = published(spark, output_dir)
    if before is None:
        raise ValueError(f"no stored ratings are published at {output_dir}")
    # Every table is joined to the requests, so they are worked out once.  Counting them first lets Spark see whether
    # they are few enough to go to the tables, which then stay where they are.
    users = requests.select("user_id").distinct().persist()
    try:
        users.count()
        old = new = _sizes(spark, before, users)
        if any(asked for _, asked in old.values()):
            folder = _new_folder(spark, output_dir, "stored")
            for name in STORED[:-1]:
                _joined(spark.read.parquet(f"{before}/{name}"), users, "left_anti").write.parquet(f"{folder}/{name}")
            _stored_factors(*(spark.read.parquet(f"{folder}/{name}") for name in ("ratings", "profiles"))).write.parquet(
                f"{folder}/factors")
            new = _sizes(spark, folder, users)
            if any(asked for _, asked in new.values()):
                raise RuntimeError(f"rows of erased users are left in {folder}; nothing was published")
            publish(spark, output_dir, folder)
    finally:
        users.unpersist()
    return spark.createDataFrame([(name, old[name][0], new[name][0]) for name in STORED],
                                 "stored_table string, rows_before bigint, rows_after bigint")
