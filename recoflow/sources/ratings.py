"""Explicit ratings, the movie catalogue and new users' answers: validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.sources.tables import read_table

RATING_MIN = 0.5
RATING_MAX = 5.0
ANSWER_MIN = 0
ANSWER_MAX = 5
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def rating_reason(movie_id: Column | None = None, rating: Column | None = None) -> Column:
    """Why a rating row is invalid, or null when it is valid."""
    movie_id = F.col("movie_id") if movie_id is None else movie_id
    rating = F.col("rating") if rating is None else rating
    return (F.when(movie_id.isNull(), F.lit("null_movie_id"))
            .when(rating.isNull(), F.lit("null_rating"))
            .when((rating < RATING_MIN) | (rating > RATING_MAX), F.lit("rating_out_of_range")))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows with a movie id and a rating from 0.5 to 5.0; all input columns kept.

    The predicate is a plain conjunction so it reaches the Parquet scan.
    """
    return raw.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                     & (F.col("rating") >= RATING_MIN) & (F.col("rating") <= RATING_MAX))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rating rows, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``movie_ratings`` table with its declared schema."""
    return read_table(spark, data_dir, "movie_ratings")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings: user_id, movie_id, rating, rated_at; repeats kept as they are."""
    return valid_ratings(read_ratings(spark, data_dir)).select(*RATING_COLUMNS)


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the smallest non-null title by code points.

    Fails the job when a movie id is null.  UTF-8 byte order equals code-point
    order, so ``min`` on strings gives exactly that title.
    """
    checked = F.when(F.col("movie_id").isNull(),
                     F.raise_error(F.lit("movies: null movie_id"))).otherwise(F.col("movie_id"))
    return (movies.select(checked.alias("movie_id"), "title")
            .groupBy("movie_id").agg(F.min("title").alias("title")))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as movie_id, title."""
    return catalog_titles(read_table(spark, data_dir, "movies"))


def answer_reason(answer: Column | None = None) -> Column:
    """Why an answer row is unusable, or null (0, meaning "not seen", is usable)."""
    answer = F.col("answer") if answer is None else answer
    return (F.when(answer.isNull(), F.lit("null_answer"))
            .when((answer < ANSWER_MIN) | (answer > ANSWER_MAX), F.lit("answer_out_of_range")))


def quarantined_answers(answers: DataFrame) -> DataFrame:
    """Answer rows that are null or out of range, with a ``reason`` column."""
    return answers.withColumn("reason", answer_reason()).where(F.col("reason").isNotNull())


def write_with_quarantine(valid: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write valid rows to ``out_dir/valid`` and rejected rows to ``out_dir/quarantine``."""
    valid.write.mode("errorifexists").parquet(f"{out_dir}/valid")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
