"""New-user profiles and recommendations, kept current as answers arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.aggregates import latest_per_key
from recoflow.operators.als_frames import fit_factors, grouped, half_step, sent
from recoflow.operators.topk import top_k_by_dot
from recoflow.plans import movies
from recoflow.session import new_run_dir
from recoflow.sources.keyed import merge_keyed, read_keyed
from recoflow.sources.ratings import quarantined_answers
from recoflow.streaming.common import file_sink, for_each_batch, kept, stream_table

ANSWERS = "user_id bigint, movie_id bigint, answered_at timestamp, answer bigint"
LISTS = "user_id bigint, rank int, movie_id bigint, title string, score double"


def _about_seeds(spark: SparkSession, data_dir: str, out: str, source: DataFrame) -> DataFrame:
    seeds = kept(spark, f"{out}/seeds", lambda: movies.onboarding_movie_seeds(spark, data_dir).select("movie_id"))
    return source.where(F.col("answer").isNotNull()).join(F.broadcast(seeds), "movie_id", "left_semi")


def _merge_answers(batch: DataFrame, out: str) -> None:
    best = latest_per_key(batch, ["user_id", "movie_id"], ["answered_at", "answer"], ["answered_at", "answer"])
    merge_keyed(batch.sparkSession, f"{out}/answers", best, ["user_id", "movie_id"], order=["answered_at", "answer"])


def _profiles(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, f"{out}/answers", ANSWERS).where(F.col("answer").between(1, 5)).select(
        "user_id", "movie_id", F.col("answer").cast("double").alias("rating"))


def streaming_new_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                stream: DataFrame | None = None) -> DataFrame:
    """New users' seed-movie profiles, kept current as answers arrive.

    Seeds are computed once from the static tables and saved with the job.  Each micro-batch keeps
    answers about seeds, reduces them to the latest per (user, movie) by
    (answered_at, answer), and merges them into ``out_dir/answers`` keeping the
    later one, whatever order rows arrive in.  The profile is the merged
    answers of 1 to 5.
    """
    out = out_dir or new_run_dir(spark, "new-user-profiles")
    source = stream if stream is not None else stream_table(spark, data_dir, "movie_answers")
    for_each_batch(_about_seeds(spark, data_dir, out, source), lambda batch, _: _merge_answers(batch, out), f"{out}/_checkpoint")
    return _profiles(spark, out)


def solve_profiles(profiles: DataFrame, movie_factors: DataFrame, rank: int = movies.EXPLICIT_RANK,
                   reg: float = movies.EXPLICIT_REG) -> DataFrame:
    """Factors (user_id, features) of users from their ratings of movies with known factors.

    x solves (Y'Y + reg * n * I) x = Y'r over the n movies of the profile that have factors.  Users without
    one get no row.
    """
    rated = profiles.select(F.col("user_id").alias("_u"), F.col("movie_id").alias("_i"), F.col("rating").alias("_r"))
    return half_step(grouped(rated, "_u", "_i"), sent(movie_factors, rank), rank, reg).withColumnRenamed("id", "user_id")


def streaming_new_user_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                       stream: DataFrame | None = None, k: int = movies.NEW_USER_RECS) -> DataFrame:
    """The ``k`` best unseen catalogue movies of each new user, renewed as soon as answers arrive.

    Before the stream starts, movie factors are fitted on the training ratings alone and saved under
    ``out_dir``, as are the seeds, the catalogue and the ids of all raters.  Each micro-batch merges its
    answers into the answer table, solves the factors of the users it names from their whole
    profiles, and replaces their lists.  The lists therefore depend on the answers alone, not on batches,
    arrival order, restarts or other users.  A new user id that is a rater's fails the job; null and
    out-of-range answers go to ``out_dir/quarantine_answers`` by a second query.
    """
    out = out_dir or new_run_dir(spark, "new-user-recommendations")

    def fit() -> DataFrame:
        train = movies.id_product_split(spark, data_dir).where("split = 'training'")
        return fit_factors(train, "user_id", "movie_id", "rating", rank=movies.EXPLICIT_RANK,
                           max_iter=movies.EXPLICIT_ITERATIONS, reg=movies.EXPLICIT_REG).items

    factors = kept(spark, f"{out}/movie_factors", fit)
    catalog = kept(spark, f"{out}/catalog", lambda: movies.load_movies(spark, data_dir).select("movie_id", "title"))
    raters = kept(spark, f"{out}/raters", lambda: movies.read_ratings(spark, data_dir).select("user_id").distinct())
    candidates = factors.withColumnRenamed("id", "movie_id").join(catalog, "movie_id", "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        movies.assert_new_users(batch, raters, "movie_ratings")
        about_seeds = _about_seeds(spark, data_dir, out, batch)
        _merge_answers(about_seeds, out)
        asked = about_seeds.select("user_id").distinct()
        profiles = _profiles(spark, out).join(asked, "user_id", "left_semi")
        lists = top_k_by_dot(solve_profiles(profiles, factors), candidates, k, exclude=profiles, item_col="movie_id")
        named = lists.join(catalog, "movie_id").select("user_id", "rank", "movie_id", "title", "score")
        # A row of rank 0 stands for the whole list, so that a list which got shorter or empty is replaced too.
        marks = asked.select("user_id", F.lit(0).alias("rank"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("movie_id", "bigint"), ("title", "string"), ("score", "double"))])
        merge_keyed(spark, f"{out}/lists", named.unionByName(marks), ["user_id"])

    source = stream if stream is not None else stream_table(spark, data_dir, "movie_answers")
    for_each_batch(source, handle, f"{out}/_checkpoint")
    file_sink(quarantined_answers(source), f"{out}/quarantine_answers", f"{out}/_checkpoint_quarantine")
    return read_keyed(spark, f"{out}/lists", LISTS).where("rank > 0")
