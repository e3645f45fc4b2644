"""Movie jobs: explicit ratings, the catalogue, onboarding, splits and the explicit recommender.

Every job reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame, except where a step (a fit, a check, a write) must run first.
SQL constants beside the jobs state the same results over tables registered
under their own names, for checking the jobs on small data.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.hashing import uniform_hash
from recoflow.functions.text import normalize_text
from recoflow.operators.aggregates import count_per_key, latest_per_key, top_k
from recoflow.operators.approx import approx_distinct_per_key, approx_quantiles_per_key
from recoflow.operators.als_frames import fit_factors, fit_grouped, group_ratings
from recoflow.operators.coverage import choose_by_coverage
from recoflow.operators.factors import score_pairs, with_scores
from recoflow.operators.merge import KEYS, ORDER, latest_ratings as latest_of, merge_batch
from recoflow.operators.splits import SPLIT_NAMES, id_product_split as id_split, timestamp_split as ts_split
from recoflow.operators.popular import popular_unseen
from recoflow.operators.topk import top_k_by_dot
from recoflow.plans.models import cached_factors, cached_table, input_state
from recoflow.session import new_run_dir
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.sources.ratings import (load_movies as read_catalog, quarantined_answers,
                                      quarantined_ratings, read_ratings, valid_ratings)
from recoflow.sources.tables import read_table

# Default parameters of the explicit recommender.
SEED_POOL = 50          # most-rated movies considered for onboarding
SEED_COUNT = 10         # movies a new user is asked about
EXPLICIT_RANK = 8
EXPLICIT_ITERATIONS = 10
EXPLICIT_REG = 0.01
NEW_USER_RECS = 20
ALL_USER_RECS = 10

# ---------------------------------------------------------------------------
# SQL statements of the same results (CTE pieces reused by later statements).

VALID_RATINGS_SQL = """valid_ratings AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0)"""

CATALOG_SQL = """catalog AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)"""

MOVIE_SEEDS_SQL = """movie_seeds AS (
  SELECT c.movie_id, m.title, c.ratings
  FROM (SELECT movie_id, count(*) AS ratings FROM valid_ratings GROUP BY movie_id
        ORDER BY ratings DESC, movie_id LIMIT 50) c
  JOIN catalog m USING (movie_id) ORDER BY c.movie_id LIMIT 10)"""

LATEST_SEED_ANSWERS_SQL = """seed_answers AS (
  SELECT user_id, movie_id, answer FROM (
    SELECT user_id, movie_id, answer, row_number() OVER (
      PARTITION BY user_id, movie_id ORDER BY answered_at DESC, answer DESC) AS rn
    FROM movie_answers
    WHERE answer IS NOT NULL AND movie_id IN (SELECT movie_id FROM movie_seeds)) t
  WHERE rn = 1)"""

MOVIE_PROFILES_SQL = """movie_profiles AS (
  SELECT user_id, movie_id, CAST(answer AS DOUBLE) AS rating FROM seed_answers
  WHERE answer BETWEEN 1 AND 5)"""

_WITH_SEEDS = f"WITH {VALID_RATINGS_SQL},\n{CATALOG_SQL},\n{MOVIE_SEEDS_SQL}"
_WITH_PROFILES = f"{_WITH_SEEDS},\n{LATEST_SEED_ANSWERS_SQL},\n{MOVIE_PROFILES_SQL}"

LOAD_RATINGS_SQL = f"WITH {VALID_RATINGS_SQL} SELECT user_id, movie_id, rating, rated_at FROM valid_ratings"
LOAD_MOVIES_SQL = f"WITH {CATALOG_SQL} SELECT movie_id, title FROM catalog"
ONBOARDING_MOVIE_SEEDS_SQL = f"{_WITH_SEEDS} SELECT movie_id, title, ratings FROM movie_seeds"
NEW_USER_MOVIE_PROFILES_SQL = f"{_WITH_PROFILES} SELECT user_id, movie_id, rating FROM movie_profiles"
TIMESTAMP_SPLIT_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, movie_id, rating, rated_at, CAST(rated_at % 10 AS INTEGER) AS bucket,
       CASE WHEN rated_at % 10 < 4 THEN 'training' WHEN rated_at % 10 <= 6 THEN 'validation'
            ELSE 'test' END AS split
FROM valid_ratings"""
ID_PRODUCT_SPLIT_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN (user_id * movie_id) % 10 <= 3 THEN 'training' ELSE 'test' END AS split
FROM valid_ratings"""
SPLIT_SIZES_SQL = f"""{_WITH_PROFILES},
parts AS (SELECT * FROM (VALUES ('training'), ('validation'), ('test')) v(split)),
counted AS (SELECT CASE WHEN rated_at % 10 < 4 THEN 'training' WHEN rated_at % 10 <= 6
                        THEN 'validation' ELSE 'test' END AS split, count(*) AS n
            FROM valid_ratings GROUP BY 1)
SELECT p.split, CAST(coalesce(c.n, 0) AS BIGINT) AS ratings,
       (SELECT count(*) FROM movie_profiles) AS profile_rows,
       CAST(coalesce(c.n, 0) + (SELECT count(*) FROM movie_profiles) AS BIGINT) AS total
FROM parts p LEFT JOIN counted c USING (split)"""
ITEM_RATING_COUNTS_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT movie_id, count(*) AS ratings FROM valid_ratings GROUP BY movie_id"""
MOST_RATED_MOVIES_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, ratings
FROM (SELECT movie_id, count(*) AS ratings FROM valid_ratings GROUP BY movie_id
      ORDER BY ratings DESC, movie_id LIMIT 50) t"""
NORMALIZE_TITLES_SQL = f"""WITH {CATALOG_SQL}
SELECT movie_id, title,
       regexp_replace(regexp_replace(replace(lower(title), '"', ''), '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'),
                      '^ +| +$', '', 'g') AS normalized
FROM catalog"""
RATINGS_MISSING_CATALOG_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters FROM valid_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY movie_id"""
UNSCORED_TEST_PAIRS_SQL = f"""{_WITH_PROFILES},
training AS (SELECT user_id, movie_id FROM valid_ratings WHERE (user_id * movie_id) % 10 <= 3
             UNION ALL SELECT user_id, movie_id FROM movie_profiles),
test AS (SELECT user_id, movie_id FROM valid_ratings WHERE (user_id * movie_id) % 10 > 3),
cold AS (
  SELECT t.user_id, t.movie_id,
         CASE WHEN u.user_id IS NULL AND m.movie_id IS NULL THEN 'both'
              WHEN u.user_id IS NULL THEN 'user' WHEN m.movie_id IS NULL THEN 'movie' END AS reason
  FROM test t LEFT JOIN (SELECT DISTINCT user_id FROM training) u ON t.user_id = u.user_id
  LEFT JOIN (SELECT DISTINCT movie_id FROM training) m ON t.movie_id = m.movie_id),
reasons AS (SELECT * FROM (VALUES ('user'), ('movie'), ('both')) v(reason))
SELECT r.reason, CAST(count(c.reason) AS BIGINT) AS test_rows,
       CAST(count(DISTINCT CASE WHEN c.reason IS NOT NULL THEN (c.user_id, c.movie_id) END) AS BIGINT) AS pairs
FROM reasons r LEFT JOIN cold c ON c.reason = r.reason GROUP BY r.reason"""
LATEST_RATINGS_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, movie_id, rating, rated_at, ingested_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM valid_ratings) t WHERE rn = 1"""
UPSERT_RATINGS_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM valid_ratings) t WHERE rn = 1"""
DAILY_RATING_COUNTS_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT CAST(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM valid_ratings GROUP BY 1"""
USER_ACTIVITY_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, avg(rating) AS mean_rating
FROM valid_ratings GROUP BY user_id"""
MOVIE_RATING_SUMMARY_SQL = f"""WITH {VALID_RATINGS_SQL},
{CATALOG_SQL},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM valid_ratings) t WHERE rn = 1)
SELECT c.movie_id, c.title, count(l.user_id) AS raters, avg(l.rating) AS mean_rating,
       CAST(count(*) FILTER (WHERE l.rating = 5.0) AS BIGINT) AS ratings_5
FROM catalog c LEFT JOIN latest l USING (movie_id) GROUP BY c.movie_id, c.title"""
SEED_ANSWER_DISTRIBUTION_SQL = f"""{_WITH_SEEDS},
{LATEST_SEED_ANSWERS_SQL}
SELECT movie_id, answer, count(*) AS users FROM seed_answers GROUP BY movie_id, answer"""
DUPLICATE_CATALOG_IDS_SQL = """SELECT movie_id, count(*) AS rows, count(DISTINCT title) AS titles,
       min(title) AS kept_title
FROM movies GROUP BY movie_id HAVING count(*) >= 2"""

# ---------------------------------------------------------------------------
# Readers shared by the jobs.

# Tables that the explicit model and the new users' profiles depend on.
MODEL_TABLES = ("movie_ratings", "movie_answers", "movies")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with every input column (ingested_at included)."""
    return valid_ratings(read_ratings(spark, data_dir))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at")


def load_ratings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
                 ) -> DataFrame:
    """The ratings loader: valid ratings (user_id, movie_id, rating, rated_at).

    Reads with the declared schema (a type mismatch fails the read) and writes
    the invalid rows with their reason to ``quarantine_dir`` (a fresh folder
    under the work folder by default).  Valid rows and quarantined rows
    together are the input, as a multiset.
    """
    out = quarantine_dir or f"{new_run_dir(spark, 'load-ratings')}/quarantine"
    quarantine_ratings(spark, data_dir).write.mode("errorifexists").parquet(out)
    return _ratings(spark, data_dir)


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rating rows with their reason."""
    return quarantined_ratings(read_ratings(spark, data_dir))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one title per movie id; a null id fails the job."""
    return read_catalog(spark, data_dir)


# ---------------------------------------------------------------------------
# Onboarding.


def movie_seeds(valid: DataFrame, catalog: DataFrame, pool: int = SEED_POOL,
                count: int = SEED_COUNT) -> DataFrame:
    """Lowest ids among the ``pool`` most-rated movies that the catalogue has."""
    counts = count_per_key(valid, "movie_id", "ratings")
    top = counts.orderBy(F.col("ratings").desc(), F.col("movie_id")).limit(pool)
    # ``top`` holds at most ``pool`` rows, so it is the side to broadcast.
    named = catalog.join(F.broadcast(top), "movie_id")
    return named.orderBy("movie_id").limit(count).select("movie_id", "title", "ratings")


def onboarding_movie_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies to ask a new user about, with title and rating count."""
    return movie_seeds(_valid(spark, data_dir), read_catalog(spark, data_dir))


def onboarding_seeds_by_coverage(spark: SparkSession, data_dir: str, count: int = SEED_COUNT, needed: int = 3) -> DataFrame:
    """Up to ``count`` movies to ask new users about, so that many people have seen at least ``needed`` of them.

    Raters stand for new users.  Movies are chosen one after another, each for the raters who haven't rated
    enough chosen ones yet.  Columns: step, movie_id, title, helped, ready, share.
    """
    catalog = read_catalog(spark, data_dir)
    rated = _ratings(spark, data_dir).select("user_id", "movie_id").join(catalog.select("movie_id"), "movie_id", "left_semi")
    steps = choose_by_coverage(rated, "user_id", "movie_id", count, needed)  # at most ``count`` rows
    return catalog.join(F.broadcast(steps), "movie_id").select("step", "movie_id", "title", "helped", "ready", "share")


def latest_seed_answers(answers: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per (user, seed movie): the non-null answer with the latest answered_at, ties by larger answer."""
    about_seeds = answers.where(F.col("answer").isNotNull()).join(
        F.broadcast(seeds.select("movie_id")), "movie_id", "left_semi")
    return latest_per_key(about_seeds, ["user_id", "movie_id"], ["answered_at", "answer"],
                          ["answered_at", "answer"])


def movie_profiles(answers: DataFrame, seeds: DataFrame, keep_zero: bool = False) -> DataFrame:
    """New users' rating rows: latest answer per seed, kept when it is 1 to 5.

    ``keep_zero`` also keeps 0 ("not seen") as a rating of 0, for training on
    the raw answers.
    """
    latest = latest_seed_answers(answers, seeds)
    low = 0 if keep_zero else 1
    return latest.where(F.col("answer").between(low, 5)).select(
        "user_id", "movie_id", F.col("answer").cast("double").alias("rating"))


def assert_new_users(new_users: DataFrame, existing_users: DataFrame, what: str) -> None:
    """Fail when a new user id already occurs among existing users.

    The existing side (all raters) is the streamed side of a left-semi join, so
    the distinct new ids are the build side, which adaptive execution
    broadcasts once its measured size is under the broadcast threshold.
    """
    ids = new_users.select("user_id").distinct()
    clash = existing_users.select("user_id").join(ids, "user_id", "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"new user id {clash[0]['user_id']} already occurs in {what}")


def new_user_movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users' answers about the seed movies as rating rows (user_id, movie_id, rating).

    Fails when a new user id already occurs in ``movie_ratings``; null and
    out-of-range answers are written to a quarantine table.  Built and checked
    once for each state of the input tables, then shared by the jobs.
    """

    def build():
        answers = read_table(spark, data_dir, "movie_answers")
        assert_new_users(answers, read_ratings(spark, data_dir), "movie_ratings")
        quarantined_answers(answers).write.parquet(
            f"{new_run_dir(spark, 'movie-profiles')}/quarantine_answers")
        return movie_profiles(answers, onboarding_movie_seeds(spark, data_dir))

    return cached_table(spark, ("movie_profiles", data_dir, input_state(spark, data_dir, MODEL_TABLES)), build, "movie-profiles")


def quarantine_movie_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows that are null or out of range, with their reason."""
    return quarantined_answers(read_table(spark, data_dir, "movie_answers"))


def seed_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How new users answered each seed movie: users per answer value (zeros included)."""
    answers = read_table(spark, data_dir, "movie_answers")
    latest = latest_seed_answers(answers, onboarding_movie_seeds(spark, data_dir))
    return latest.groupBy("movie_id", "answer").agg(F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------------------
# Splits and counts.


def timestamp_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with bucket (rated_at mod 10) and split (training/validation/test)."""
    return ts_split(_ratings(spark, data_dir))


def id_product_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with split: training when user_id * movie_id mod 10 is at most 3."""
    return id_split(_ratings(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per timestamp part, each part also counting every new-user profile row."""
    counts = ts_split(_ratings(spark, data_dir)).groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"))
    profile_rows = new_user_movie_profiles(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    parts = spark.createDataFrame([(n,) for n in SPLIT_NAMES], "split string")
    out = parts.join(counts, "split", "left").select(
        "split", F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"))
    return out.select("split", "ratings", profile_rows.cast("bigint").alias("profile_rows"),
                      (F.col("ratings") + profile_rows).cast("bigint").alias("total"))


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating rows per movie (catalogue not consulted)."""
    return count_per_key(_ratings(spark, data_dir), "movie_id", "ratings")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = SEED_POOL) -> DataFrame:
    """The ``k`` movies with most valid ratings: rank, movie_id, ratings."""
    counts = count_per_key(_ratings(spark, data_dir), "movie_id", "ratings")
    return top_k(counts, [F.col("ratings").desc(), F.col("movie_id")], k).select(
        "rank", "movie_id", "ratings")


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles normalised for matching: movie_id, title, normalized."""
    return read_catalog(spark, data_dir).select(
        "movie_id", "title", normalize_text(F.col("title")).alias("normalized"))


def ratings_missing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids with no catalogue row, with rating and distinct-rater counts."""
    ids = read_table(spark, data_dir, "movies").select("movie_id")
    missing = _ratings(spark, data_dir).join(ids, "movie_id", "left_anti")
    return missing.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                           F.countDistinct("user_id").alias("raters"))


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids with several catalogue rows, and the title loading keeps."""
    movies = read_table(spark, data_dir, "movies")
    return (movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"),
                                           F.countDistinct("title").alias("titles"),
                                           F.min("title").alias("kept_title"))
            .where(F.col("rows") >= 2))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: rows, distinct movies, first and last rated_at, mean rating."""
    return _ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
        F.avg("rating").alias("mean_rating"))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of rated_at: ratings, distinct raters, mean rating."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    return _ratings(spark, data_dir).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie), with the number of versions."""
    return latest_of(_valid(spark, data_dir))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: current raters, their mean rating, ratings of 5.0, title."""
    latest = latest_of(_valid(spark, data_dir), versions=False)
    per_movie = latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") == 5.0).alias("ratings_5"))
    return read_catalog(spark, data_dir).join(per_movie, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"),
        "mean_rating", F.coalesce("ratings_5", F.lit(0)).cast("bigint").alias("ratings_5"))


# ---------------------------------------------------------------------------
# Estimates and samples.


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++)."""
    return approx_distinct_per_key(_ratings(spark, data_dir), "movie_id", "user_id", "raters")


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each movie's ratings."""
    return approx_quantiles_per_key(_ratings(spark, data_dir), "movie_id", "rating")


def sample_ratings_by_movie(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 11) -> DataFrame:
    """A reproducible stratified sample: each row kept with probability ``fraction``
    (decided by a hash of the seed and the row), plus one row of every movie left
    without a kept row."""
    valid = _valid(spark, data_dir)
    u = uniform_hash(seed, F.col("user_id"), F.col("movie_id"), F.col("rating"),
                     F.col("rated_at"), F.unix_micros("ingested_at"))
    kept = valid.where(u < fraction)
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    # One pass per movie finds both its first row and whether any row was kept.
    firsts = valid.groupBy("movie_id").agg(
        F.min(F.struct("user_id", "rated_at", "rating", "ingested_at")).alias("_f"),
        F.max(u < fraction).alias("_any_kept"))
    filled = firsts.where(~F.col("_any_kept")).select(
        F.col("_f.user_id").alias("user_id"), "movie_id", F.col("_f.rating").alias("rating"),
        F.col("_f.rated_at").alias("rated_at"))
    return kept.select(*cols).unionByName(filled)


# ---------------------------------------------------------------------------
# Upserts.


def utc_seconds(instant: str) -> float:
    """Epoch seconds of an ISO date-time read in UTC unless it names its own offset."""
    t = dt.datetime.fromisoformat(instant)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.timestamp()


def upsert_ratings(spark: SparkSession, data_dir: str,
                   cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Current ratings after merging rows that arrived at or after ``cutoff`` into
    the current-ratings table of the rows that arrived before it."""
    valid = _valid(spark, data_dir)
    at = F.timestamp_seconds(F.lit(utc_seconds(cutoff)))
    target = latest_of(valid.where(F.col("ingested_at") < at), versions=False)
    batch = valid.where(F.col("ingested_at") >= at)
    return merge_batch(target, batch).drop("action")


def upsert_ratings_job(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00",
                       output_dir: str | None = None) -> DataFrame:
    """The upsert job: write the current-ratings table of rows that arrived before
    ``cutoff``, merge the rows that arrived at or after it into that table in
    place, write the inserted / replaced / ignored counts, and return the table.
    """
    out = output_dir or new_run_dir(spark, "upsert-ratings")
    valid = _valid(spark, data_dir)
    at = F.timestamp_seconds(F.lit(utc_seconds(cutoff)))
    write_current_ratings(latest_of(valid.where(F.col("ingested_at") < at), versions=False),
                          f"{out}/current")
    report = upsert_table(spark, f"{out}/current", valid.where(F.col("ingested_at") >= at))
    report.write.parquet(f"{out}/report")
    return read_current_ratings(spark, f"{out}/current")


CURRENT_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at bigint, "
                  "ingested_at timestamp")


def upsert_table(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid ratings into the current-ratings table at ``table_dir``.

    The table is a keyed table (``recoflow.sources.keyed``): the merge appends
    a new version of only the hash buckets the batch touches, and a batch row
    wins only when it is later by (rated_at, ingested_at, rating).  Returns one
    row of counts: inserted, replaced, ignored (batch pairs that lost).
    """
    target = read_keyed(spark, table_dir, CURRENT_SCHEMA)
    counts = merge_batch(target, batch).agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "replaced", "ignored")]
    ).collect()[0]
    best = latest_per_key(batch, KEYS, ORDER, ORDER).select(*CURRENT_SCHEMA_COLUMNS)
    merge_keyed(spark, table_dir, best, list(KEYS), order=list(ORDER))
    return spark.createDataFrame([(counts["inserted"], counts["replaced"], counts["ignored"])],
                                 "inserted bigint, replaced bigint, ignored bigint")


CURRENT_SCHEMA_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def write_current_ratings(current: DataFrame, table_dir: str) -> None:
    """Create the keyed current-ratings table that ``upsert_table`` merges into."""
    merge_keyed(current.sparkSession, table_dir, current.select(*CURRENT_SCHEMA_COLUMNS), list(KEYS))


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of a current-ratings table."""
    return read_keyed(spark, table_dir, CURRENT_SCHEMA)


# ---------------------------------------------------------------------------
# Explicit factor model.


def explicit_training(spark: SparkSession, data_dir: str, split: str = "id_product") -> DataFrame:
    """Training rows: the training part of a split plus every new-user profile row."""
    ratings = _ratings(spark, data_dir)
    parts = id_split(ratings) if split == "id_product" else ts_split(ratings)
    train = parts.where(F.col("split") == "training").select("user_id", "movie_id", "rating")
    return train.unionByName(new_user_movie_profiles(spark, data_dir))


def explicit_factors(spark: SparkSession, data_dir: str, split: str = "id_product",
                     rank: int = EXPLICIT_RANK, reg: float = EXPLICIT_REG,
                     max_iter: int = EXPLICIT_ITERATIONS) -> tuple[DataFrame, DataFrame]:
    """(user_factors, movie_factors) of the explicit model, fitted once for each state of its tables."""

    def fit():
        return tuple(fit_factors(explicit_training(spark, data_dir, split), "user_id", "movie_id",
                                 "rating", rank=rank, max_iter=max_iter, reg=reg))

    return cached_factors(spark, ("explicit", data_dir, split, rank, reg, max_iter,
                                  input_state(spark, data_dir, MODEL_TABLES)), fit, "explicit-factors")


def fit_explicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-8 explicit factors of the id-product training part: side, id, features."""
    users, movies = explicit_factors(spark, data_dir)
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        movies.select(F.lit("movie").alias("side"), "id", "features"))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_split(_ratings(spark, data_dir)).where(F.col("split") == "test").select(
        "user_id", "movie_id", "rating")


def score_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows the explicit model can score, with prediction (factor dot product)."""
    users, movies = explicit_factors(spark, data_dir)
    return score_pairs(_test_rows(spark, data_dir), users, movies, "user_id", "movie_id").select(
        "user_id", "movie_id", "rating", "prediction")


def squared_error_summary(rows: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row over (user_id, movie_id, rating): mse, rmse, scored rows and all rows.

    Cold rows stay counted in ``n_all`` while the error covers rows with both factors; one scan, one aggregation.
    """
    j = with_scores(rows, users, movies, "user_id", "movie_id")
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    out = j.agg(F.avg(err).alias("mse"), F.count(err).alias("n_scored"),
                F.count(F.lit(1)).alias("n_all"))
    return out.withColumn("rmse", F.sqrt("mse"))


def explicit_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error on the id-product test part: mse, n_scored, n_test."""
    users, movies = explicit_factors(spark, data_dir)
    s = squared_error_summary(_test_rows(spark, data_dir), users, movies)
    return s.select("mse", "n_scored", F.col("n_all").alias("n_test"))


BASELINE_TEST_ERROR_SQL = f"""{_WITH_PROFILES},
training AS (SELECT user_id, movie_id, rating FROM valid_ratings WHERE (user_id * movie_id) % 10 <= 3
             UNION ALL SELECT user_id, movie_id, rating FROM movie_profiles),
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM training GROUP BY movie_id),
test AS (SELECT movie_id, rating FROM valid_ratings WHERE (user_id * movie_id) % 10 > 3)
SELECT avg(power(t.rating - coalesce(m.mean_rating, (SELECT avg(rating) FROM training)), 2)) AS mse,
       count(*) AS n_test, count(m.mean_rating) AS n_known_movie
FROM test t LEFT JOIN means m USING (movie_id)"""


def baseline_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of a movie-mean baseline, the yardstick for the factor model's test error.

    Each id-product test row is predicted by its movie's mean training rating
    (training as for the explicit model), or by the overall training mean for
    a movie without training rows.  Columns: mse, n_test, n_known_movie.
    """
    train = explicit_training(spark, data_dir)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    overall = train.agg(F.avg("rating")).scalar()
    test = _test_rows(spark, data_dir).join(means, "movie_id", "left")
    err = F.pow(F.col("rating") - F.coalesce(F.col("mean_rating"), overall), 2)
    return test.agg(F.avg(err).alias("mse"), F.count(F.lit(1)).alias("n_test"),
                    F.count("mean_rating").alias("n_known_movie"))


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mse and rmse over the scored test pairs."""
    pairs = score_test_pairs(spark, data_dir)
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def unscored_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold test rows per reason ('user', 'movie', 'both'): rows and distinct pairs."""
    train = explicit_training(spark, data_dir)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    t = _test_rows(spark, data_dir).join(users, "user_id", "left").join(movies, "movie_id", "left")
    reason = (F.when(F.col("_u").isNull() & F.col("_m").isNull(), F.lit("both"))
              .when(F.col("_u").isNull(), F.lit("user"))
              .when(F.col("_m").isNull(), F.lit("movie")))
    cold = t.select(reason.alias("reason"), "user_id", "movie_id").where(F.col("reason").isNotNull())
    per = cold.groupBy("reason").agg(F.count(F.lit(1)).alias("test_rows"),
                                     F.countDistinct("user_id", "movie_id").alias("pairs"))
    reasons = spark.createDataFrame([("user",), ("movie",), ("both",)], "reason string")
    return reasons.join(per, "reason", "left").select(
        "reason", F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def validation_rmse(spark: SparkSession, data_dir: str, rank: int = EXPLICIT_RANK,
                    reg: float = EXPLICIT_REG) -> DataFrame:
    """RMSE on the timestamp validation part of a model fit on the timestamp training part."""
    users, movies = explicit_factors(spark, data_dir, split="timestamp", rank=rank, reg=reg)
    val = ts_split(_ratings(spark, data_dir)).where(F.col("split") == "validation")
    s = squared_error_summary(val.select("user_id", "movie_id", "rating"), users, movies)
    return s.select(F.when(F.col("n_scored") > 0, F.col("rmse")).alias("rmse"), "n_scored",
                    F.col("n_all").alias("n_validation"))


def als_rank_selection(spark: SparkSession, data_dir: str, ranks=(8, 12),
                       regs=(0.01, 0.1, 1.0), parallelism: int | None = None) -> DataFrame:
    """Validation RMSE over a grid of rank and regularisation; the best row is chosen.

    Training rows are grouped once and validation rows written once, and every grid
    point shares them; the fits run as concurrent Spark jobs from ``parallelism`` threads
    (by default one per grid point, at most eight).
    """
    from concurrent.futures import ThreadPoolExecutor

    base = new_run_dir(spark, "rank-selection")
    rated = group_ratings(explicit_training(spark, data_dir, "timestamp"), "user_id", "movie_id", "rating")
    val = ts_split(_ratings(spark, data_dir)).where(F.col("split") == "validation")
    val.select("user_id", "movie_id", "rating").write.parquet(f"{base}/validation")
    validation = spark.read.parquet(f"{base}/validation")

    def point(grid):
        rank, reg = grid
        users, items = fit_grouped(rated, rank, EXPLICIT_ITERATIONS, reg)
        r = squared_error_summary(validation, users, items).collect()[0]
        rmse = r["rmse"] if r["n_scored"] else None
        return rank, float(reg), rmse, r["n_scored"]

    grid = [(rank, reg) for rank in ranks for reg in regs]
    workers = parallelism or min(len(grid), 8)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        rows = list(pool.map(point, grid))
    finite = [r for r in rows if r[2] is not None and not math.isnan(r[2])]
    best = min(finite, key=lambda r: (r[2], r[0], r[1])) if finite else None
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], best is not None and r[:2] == best[:2]) for r in rows],
        "rank int, reg double, rmse double, n_scored bigint, chosen boolean")


def recommend_all_users_explicit(spark: SparkSession, data_dir: str,
                                 k: int = ALL_USER_RECS) -> DataFrame:
    """For every user with factors, the ``k`` best catalogue movies they have not rated."""
    users, movies = explicit_factors(spark, data_dir)
    catalog_ids = read_table(spark, data_dir, "movies").select("movie_id").distinct()
    candidates = movies.join(catalog_ids, movies["id"] == catalog_ids["movie_id"], "left_semi") \
        .select(F.col("id").alias("movie_id"), "features")
    seen = _ratings(spark, data_dir).select("user_id", "movie_id").unionByName(
        new_user_movie_profiles(spark, data_dir).select("user_id", "movie_id"))
    return top_k_by_dot(users.select(F.col("id").alias("user_id"), "features"), candidates, k,
                        exclude=seen, user_col="user_id", item_col="movie_id")


def recommend_all_users_explicit_job(spark: SparkSession, data_dir: str,
                                     output_dir: str | None = None) -> DataFrame:
    """Recommend for every rater and write the table clustered for lookup by user.

    The table (under ``output_dir``, by default a fresh folder under the work
    folder) is partitioned by a hash bucket of user_id and sorted by user
    within each file, so a lookup reads one bucket and skips row groups by the
    user_id statistics.  Returns the table's rows.
    """
    out = output_dir or f"{new_run_dir(spark, 'recommend-all-explicit')}/recommendations"
    write_recommendations_by_user(recommend_all_users_explicit(spark, data_dir), out)
    return spark.read.parquet(out).select("user_id", "rank", "movie_id", "score")


def similar_movies(spark: SparkSession, data_dir: str, k: int = ALL_USER_RECS) -> DataFrame:
    """For each catalogue movie with factors, the ``k`` most similar other catalogue movies.

    Similarity is the cosine of the explicit model's movie factors: factors
    are scaled to unit length, then ranked with the exact blocked top-k scorer,
    each movie excluded from its own list.  Columns: movie_id, rank,
    similar_movie_id, similarity.
    """
    _, movies = explicit_factors(spark, data_dir)
    catalog_ids = read_table(spark, data_dir, "movies").select(F.col("movie_id").alias("id")).distinct()
    norm = F.sqrt(F.aggregate(F.col("features"), F.lit(0.0), lambda acc, v: acc + v * v))
    unit = movies.join(catalog_ids, "id", "left_semi").where(norm > 0).select(
        "id", F.transform("features", lambda v: (v / norm).cast("float")).alias("features"))
    selves = unit.select(F.col("id").alias("movie_id"), F.col("id").alias("similar_movie_id"))
    recs = top_k_by_dot(unit.select(F.col("id").alias("movie_id"), "features"),
                        unit.select(F.col("id").alias("similar_movie_id"), "features"), k,
                        exclude=selves, user_col="movie_id", item_col="similar_movie_id")
    return recs.select("movie_id", "rank", "similar_movie_id", F.col("score").alias("similarity"))


def write_recommendations_by_user(recs: DataFrame, path: str, buckets: int = 64, tasks_per_bucket: int = 16) -> None:
    """Write recommendations clustered for lookup by user: bucketed folders, sorted by user.

    A bucket's users are spread over up to ``tasks_per_bucket`` tasks, each of which writes one file.
    """
    (recs.withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
     .repartition("user_bucket", F.pmod(F.hash("user_id"), F.lit(tasks_per_bucket))).sortWithinPartitions("user_bucket", "user_id", "rank")
     .write.mode("errorifexists").partitionBy("user_bucket").parquet(path))


def new_user_recommendations(spark: SparkSession, data_dir: str,
                             k: int = NEW_USER_RECS) -> DataFrame:
    """For each new user with a profile, the ``k`` best catalogue movies outside the profile."""
    profiles = new_user_movie_profiles(spark, data_dir)
    users, movies = explicit_factors(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    new_users = users.join(profiles.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    candidates = movies.join(catalog.select(F.col("movie_id").alias("id")), "id", "left_semi")
    recs = top_k_by_dot(new_users.select(F.col("id").alias("user_id"), "features"),
                        candidates.select(F.col("id").alias("movie_id"), "features"), k,
                        exclude=profiles.select("user_id", "movie_id"),
                        user_col="user_id", item_col="movie_id")
    return recs.join(catalog, "movie_id").select("user_id", "rank", "movie_id", "title", "score")


def explicit_recommender(spark: SparkSession, data_dir: str, output_dir: str | None = None
                         ) -> DataFrame:
    """The explicit recommender job.

    Reads ratings, catalogue and answers with declared schemas; writes invalid
    ratings and answers to quarantine tables; rejects new-user ids already in
    ``movie_ratings``; fits the rank-8 model; writes the test error and the
    recommendations (user_id, rank, movie_id, title, score) as tables under
    ``output_dir`` (a fresh folder under the work folder by default) and
    returns the recommendations table.
    """
    out = output_dir or new_run_dir(spark, "explicit-recommender")
    quarantine_ratings(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/quarantine_ratings")
    quarantine_movie_answers(spark, data_dir).write.mode("errorifexists").parquet(
        f"{out}/quarantine_answers")
    recs = new_user_recommendations(spark, data_dir)
    explicit_test_error(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/test_error")
    recs.write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def cold_start_recommendations(spark: SparkSession, data_dir: str, k: int = NEW_USER_RECS) -> DataFrame:
    """The ``k`` most-rated catalogue movies not yet seen, for every user whom the explicit model lacks.

    These are the raters and new users without a training row.  A user has seen what they validly rated, and
    the movies that their latest answer scores 1 to 5.  Columns: user_id, rank, movie_id, title, ratings.
    """
    answers = read_table(spark, data_dir, "movie_answers")
    everyone = read_ratings(spark, data_dir).select("user_id").unionByName(answers.select("user_id")).distinct()
    cold = everyone.join(explicit_training(spark, data_dir).select("user_id"), "user_id", "left_anti")
    path = f"{new_run_dir(spark, 'cold-start')}/users"
    cold.write.parquet(path)
    cold = spark.read.parquet(path)
    latest = latest_per_key(answers.where(F.col("answer").isNotNull()), ["user_id", "movie_id"], ["answered_at", "answer"], ["answer"])
    ratings = _ratings(spark, data_dir)
    seen = ratings.select("user_id", "movie_id").unionByName(
        latest.where(F.col("answer").between(1, 5)).select("user_id", "movie_id"))
    movies = read_catalog(spark, data_dir).join(count_per_key(ratings, "movie_id", "ratings"), "movie_id", "left").select(
        "movie_id", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"))
    return popular_unseen(cold, seen, movies, [F.col("ratings").desc(), F.col("movie_id")], k, "user_id", "movie_id").select(
        "user_id", "rank", "movie_id", "title", "ratings")
