"""Music jobs: play counts, the artist catalogue, aliases and the implicit recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.hashing import uniform_hash
from recoflow.functions.text import normalize_text
from recoflow.operators.aggregates import sum_per_key, top_k
from recoflow.operators.aliases import (alias_anomalies as anomalies_of, merge_plays,
                                        resolve_chains, resolve_one_hop, resolve_transitive)
from recoflow.operators.approx import approx_distinct_per_key, heavy_hitters
from recoflow.operators.als_frames import fit_factors
from recoflow.operators.popular import popular_unseen
from recoflow.operators.spelling import best_within_one_edit
from recoflow.operators.together import chosen_together
from recoflow.operators.topk import top_k_by_dot
from recoflow.plans.models import cached_factors, cached_table, input_state
from recoflow.plans.movies import assert_new_users
from recoflow.session import new_run_dir
from recoflow.sources.artists import (alias_targets, artist_line_rejects as rejects_of, artist_names,
                                      artists_drop_bad, artists_fill_bad)
from recoflow.sources.ratings import quarantined_answers
from recoflow.sources.tables import read_table

# Default parameters of the implicit recommender.
SEED_ARTISTS = 10
IMPLICIT_RANK = 10
IMPLICIT_ITERATIONS = 5
IMPLICIT_REG = 0.01
IMPLICIT_ALPHA = 1.0
RECS = 10
HEAVY_SHARE = 0.01

# ---------------------------------------------------------------------------
# SQL statements of the same results.

_TAB_FIELDS = """CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, chr(9)), chr(9)) END"""
_JAVA_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT32 = ("CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') "
          "THEN TRY_CAST({0} AS INTEGER) END")

STRICT_ARTIST_LINES_SQL = f"""strict_lines AS (
  SELECT line_id, line, {_INT32.format(_JAVA_TRIM.format('f[1]'))} AS artist_id,
         {_JAVA_TRIM.format('f[2]')} AS name, len(f) AS n_fields
  FROM (SELECT line_id, line, {_TAB_FIELDS} AS f FROM artist_lines) s)"""

LOAD_ARTISTS_DROP_BAD_SQL = f"""WITH {STRICT_ARTIST_LINES_SQL}
SELECT line_id, CAST(artist_id AS BIGINT) AS artist_id, name FROM strict_lines
WHERE n_fields >= 2 AND artist_id IS NOT NULL AND artist_id <> 0"""

ARTIST_LINE_REJECTS_SQL = f"""WITH {STRICT_ARTIST_LINES_SQL}
SELECT line_id, line, CASE WHEN n_fields < 2 THEN 'no_name' WHEN artist_id IS NULL THEN 'bad_id'
                          ELSE 'zero_id' END AS reason
FROM strict_lines WHERE n_fields < 2 OR artist_id IS NULL OR artist_id = 0"""

FILL_BAD_ARTISTS_SQL = f"""fill_bad AS (
  SELECT line_id, CAST(coalesce({_INT32.format('f[1]')}, 9999) AS BIGINT) AS artist_id,
         coalesce(f[2], '') AS name
  FROM (SELECT line_id,
               CASE WHEN c = '' THEN [''] WHEN rtrim(c, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(c, ' '), ' ') END AS f
        FROM (SELECT line_id, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS c
              FROM artist_lines) x) y)"""

LOAD_ARTISTS_FILL_BAD_SQL = f"WITH {FILL_BAD_ARTISTS_SQL} SELECT line_id, artist_id, name FROM fill_bad"

ALIAS_TARGETS_SQL = """alias_targets AS (
  SELECT alias_id, min(canonical_id) AS canonical_id FROM artist_aliases
  WHERE alias_id IS NOT NULL GROUP BY alias_id)"""

LOAD_ALIASES_SQL = f"WITH {ALIAS_TARGETS_SQL} SELECT alias_id, canonical_id FROM alias_targets"

ITEM_PLAY_TOTALS_SQL = """SELECT artist_id, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS rows
FROM artist_plays GROUP BY artist_id"""

MOST_PLAYED_ARTISTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank,
       artist_id, plays
FROM (SELECT artist_id, CAST(sum(plays) AS BIGINT) AS plays FROM artist_plays GROUP BY artist_id
      ORDER BY plays DESC, artist_id LIMIT 10) t"""

ARTIST_SEEDS_SQL = f"""{FILL_BAD_ARTISTS_SQL},
artist_seeds AS (
  SELECT DISTINCT t.artist_id, n.name, t.plays
  FROM (SELECT artist_id, CAST(sum(plays) AS BIGINT) AS plays FROM artist_plays GROUP BY artist_id
        ORDER BY plays DESC, artist_id LIMIT 10) t
  JOIN fill_bad n USING (artist_id))"""

ONBOARDING_ARTIST_SEEDS_SQL = f"WITH {ARTIST_SEEDS_SQL} SELECT artist_id, name, plays FROM artist_seeds"

NEW_USER_ARTIST_PROFILES_SQL = f"""WITH {ARTIST_SEEDS_SQL}
SELECT user_id, artist_id, max(answer) AS plays FROM artist_answers
WHERE answer BETWEEN 1 AND 5 AND artist_id IN (SELECT artist_id FROM artist_seeds)
GROUP BY user_id, artist_id"""

RESOLVE_ALIASES_SQL = f"""WITH {ALIAS_TARGETS_SQL}
SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, CAST(sum(p.plays) AS BIGINT) AS plays
FROM artist_plays p LEFT JOIN alias_targets a ON p.artist_id = a.alias_id GROUP BY 1, 2"""

ALIAS_CHAINS_SQL = f"""{ALIAS_TARGETS_SQL},
walk AS (
  WITH RECURSIVE w(alias_id, path, nxt) AS (
    SELECT alias_id, [alias_id], canonical_id FROM alias_targets
    UNION ALL
    SELECT w.alias_id, list_append(w.path, w.nxt), t.canonical_id
    FROM w JOIN alias_targets t ON t.alias_id = w.nxt WHERE NOT list_contains(w.path, w.nxt))
  SELECT * FROM w),
last_step AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY alias_id ORDER BY len(path) DESC) AS rn FROM walk) x
  WHERE rn = 1),
chains AS (
  SELECT alias_id,
         CASE WHEN list_contains(path, nxt)
              THEN list_min(list_slice(path, list_position(path, nxt), len(path))) ELSE nxt END AS final_id,
         path, nxt
  FROM last_step),
alias_chains AS (
  SELECT alias_id, final_id,
         CAST(CASE WHEN list_contains(path, nxt) THEN list_position(path, final_id) - 1
                   ELSE len(path) END AS INTEGER) AS hops
  FROM chains)"""

RESOLVE_ALIAS_CHAINS_SQL = f"WITH {ALIAS_CHAINS_SQL} SELECT alias_id, final_id, hops FROM alias_chains"

RESOLVE_ALIASES_TRANSITIVE_SQL = f"""WITH {ALIAS_CHAINS_SQL}
SELECT p.user_id, coalesce(c.final_id, p.artist_id) AS artist_id, CAST(sum(p.plays) AS BIGINT) AS plays
FROM artist_plays p LEFT JOIN alias_chains c ON p.artist_id = c.alias_id GROUP BY 1, 2"""

ALIAS_ANOMALIES_SQL = f"""WITH {ALIAS_TARGETS_SQL},
per_alias AS (SELECT alias_id, count(*) AS rows, count(DISTINCT canonical_id) AS targets
              FROM artist_aliases WHERE alias_id IS NOT NULL GROUP BY alias_id)
SELECT 'null_alias' AS kind, CAST(NULL AS BIGINT) AS alias_id, count(*) AS rows
FROM artist_aliases WHERE alias_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'several_targets', alias_id, rows FROM per_alias WHERE targets > 1
UNION ALL SELECT 'self', t.alias_id, p.rows FROM alias_targets t JOIN per_alias p USING (alias_id)
          WHERE t.canonical_id = t.alias_id
UNION ALL SELECT 'chain', t.alias_id, p.rows FROM alias_targets t JOIN per_alias p USING (alias_id)
          WHERE t.canonical_id <> t.alias_id
            AND t.canonical_id IN (SELECT alias_id FROM alias_targets)"""

# ---------------------------------------------------------------------------
# Catalogue and aliases.

# Tables that the implicit model and the new users' profiles depend on.
MODEL_TABLES = ("artist_plays", "artist_answers", "artist_aliases", "artist_lines")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_lines")


def load_artists_drop_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed artist lines: line_id, artist_id, name."""
    return artists_drop_bad(_lines(spark, data_dir))


def load_artists_fill_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerantly parsed artist lines: bad ids become 9999, missing names empty."""
    return artists_fill_bad(_lines(spark, data_dir))


def artist_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist lines strict parsing drops, with the reason (the catalogue quarantine)."""
    return rejects_of(_lines(spark, data_dir))


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_targets(read_table(spark, data_dir, "artist_aliases"))


def load_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical target per alias id (the smallest)."""
    return _targets(spark, data_dir)


def alias_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias rows treated specially: empty ids, several targets, self-aliases, chains."""
    raw = read_table(spark, data_dir, "artist_aliases")
    return anomalies_of(raw, alias_targets(raw))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alias resolved to its final artist, following chains; cycles settle on their smallest id."""
    return resolve_chains(_targets(spark, data_dir))


# ---------------------------------------------------------------------------
# Plays.


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_plays")


def item_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays (64-bit) and rows per artist id as recorded, aliases not resolved."""
    return sum_per_key(_plays(spark, data_dir), "artist_id", "plays", "plays", rows_name="rows")


def _most_played(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    totals = sum_per_key(_plays(spark, data_dir), "artist_id", "plays", "plays")
    return top_k(totals, [F.col("plays").desc(), F.col("artist_id")], k)


def most_played_artists(spark: SparkSession, data_dir: str, k: int = SEED_ARTISTS) -> DataFrame:
    """The ``k`` artist ids with most plays: rank, artist_id, plays."""
    return _most_played(spark, data_dir, k).select("rank", "artist_id", "plays")


def resolve_aliases(spark: SparkSession, data_dir: str, merge: bool = True) -> DataFrame:
    """Plays with alias ids replaced by their target (one hop), summed per (user, artist).

    With ``merge=False`` the resolved rows are returned one per input row, for
    training on unmerged rows.
    """
    resolved = resolve_one_hop(_plays(spark, data_dir), _targets(spark, data_dir))
    return merge_plays(resolved) if merge else resolved.select("user_id", "artist_id", "plays")


def resolve_aliases_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays merged onto fully resolved final artists, summed per (user, artist)."""
    chains = resolve_chains(_targets(spark, data_dir))
    return merge_plays(resolve_transitive(_plays(spark, data_dir), chains))


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist after one-hop alias resolution."""
    rows = resolve_one_hop(_plays(spark, data_dir), _targets(spark, data_dir))
    return approx_distinct_per_key(rows, "artist_id", "user_id", "listeners")


def approx_heavy_artists(spark: SparkSession, data_dir: str, min_share: float = HEAVY_SHARE
                         ) -> DataFrame:
    """Artists holding at least ``min_share`` of all alias-resolved plays."""
    rows = resolve_one_hop(_plays(spark, data_dir), _targets(spark, data_dir))
    return heavy_hitters(rows, "artist_id", "plays", min_share)


# ---------------------------------------------------------------------------
# Onboarding.


def artist_seeds(spark: SparkSession, data_dir: str, k: int = SEED_ARTISTS) -> DataFrame:
    """The ``k`` most-played artists (aliases not resolved) with their tolerant-parse names.

    An artist without a name row drops out; one with several names gives a row
    per distinct name.
    """
    top = _most_played(spark, data_dir, k).select("artist_id", "plays")
    names = artists_fill_bad(_lines(spark, data_dir)).select("artist_id", "name")
    # ``top`` has at most k rows: broadcast it and stream the catalogue past it.
    return names.join(F.broadcast(top), "artist_id").select("artist_id", "name", "plays").distinct()


def onboarding_artist_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-played artists to ask a new user about: artist_id, name, plays."""
    return artist_seeds(spark, data_dir)


def artist_profiles(answers: DataFrame, seeds: DataFrame) -> DataFrame:
    """New users' play rows: answers 1 to 5 about seed artists, the largest per pair."""
    seed_ids = seeds.select("artist_id").distinct()
    kept = answers.where(F.col("answer").between(1, 5)).join(F.broadcast(seed_ids), "artist_id",
                                                             "left_semi")
    return kept.groupBy("user_id", "artist_id").agg(F.max("answer").alias("plays"))


def new_user_artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users' answers about seed artists as play rows; fails on a user id already in plays.

    Null and out-of-range answers are written to a quarantine table.  Built and
    checked once for each state of the input tables, then shared.
    """

    def build():
        answers = read_table(spark, data_dir, "artist_answers")
        assert_new_users(answers, _plays(spark, data_dir), "artist_plays")
        quarantined_answers(answers).write.parquet(
            f"{new_run_dir(spark, 'artist-profiles')}/quarantine_answers")
        return artist_profiles(answers, artist_seeds(spark, data_dir))

    return cached_table(spark, ("artist_profiles", data_dir, input_state(spark, data_dir, MODEL_TABLES)), build, "artist-profiles")


def quarantine_artist_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist answer rows that are null or out of range, with their reason."""
    return quarantined_answers(read_table(spark, data_dir, "artist_answers"))


# ---------------------------------------------------------------------------
# Implicit factor model.


def implicit_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias-resolved, merged plays plus new users' profile rows (answer as plays)."""
    plays = merge_plays(resolve_one_hop(_plays(spark, data_dir), _targets(spark, data_dir)))
    return plays.unionByName(new_user_artist_profiles(spark, data_dir))


def implicit_factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(user_factors, artist_factors) of the implicit model, fitted once for each state of its tables."""

    def fit():
        return tuple(fit_factors(implicit_training(spark, data_dir), "user_id", "artist_id", "plays",
                                 rank=IMPLICIT_RANK, max_iter=IMPLICIT_ITERATIONS, reg=IMPLICIT_REG,
                                 implicit=True, alpha=IMPLICIT_ALPHA))

    return cached_factors(spark, ("implicit", data_dir, input_state(spark, data_dir, MODEL_TABLES)), fit,
                          "implicit-factors")


def fit_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 implicit-feedback factors: side ('user' or 'artist'), id, features."""
    users, artists = implicit_factors(spark, data_dir)
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        artists.select(F.lit("artist").alias("side"), "id", "features"))


def recommend_all_users_implicit(spark: SparkSession, data_dir: str, k: int = RECS) -> DataFrame:
    """For every user with factors, the ``k`` artists with the highest preference, played ones included."""
    users, artists = implicit_factors(spark, data_dir)
    return top_k_by_dot(users.select(F.col("id").alias("user_id"), "features"),
                        artists.select(F.col("id").alias("artist_id"), "features"), k,
                        user_col="user_id", item_col="artist_id")


def _new_user_factors(spark: SparkSession, data_dir: str, profiles: DataFrame) -> DataFrame:
    users, _ = implicit_factors(spark, data_dir)
    ids = profiles.select(F.col("user_id").alias("id")).distinct()
    return users.join(ids, "id", "left_semi").select(F.col("id").alias("user_id"), "features")


def new_user_artist_recommendations(spark: SparkSession, data_dir: str, k: int = RECS) -> DataFrame:
    """Each new user's ``k`` best artists (answered ones included), named by strict parsing;
    unnamed artists drop out, keeping the ranks of the others."""
    profiles = new_user_artist_profiles(spark, data_dir)
    _, artists = implicit_factors(spark, data_dir)
    recs = top_k_by_dot(_new_user_factors(spark, data_dir, profiles),
                        artists.select(F.col("id").alias("artist_id"), "features"), k,
                        user_col="user_id", item_col="artist_id")
    names = artist_names(artists_drop_bad(_lines(spark, data_dir)))
    return recs.join(names, "artist_id").select("user_id", "rank", "artist_id", "name", "score")


def implicit_recommender(spark: SparkSession, data_dir: str, output_dir: str | None = None
                         ) -> DataFrame:
    """The implicit recommender job.

    Parses the raw artist lines (rejects to a quarantine table), resolves
    aliases before training, rejects new-user ids already in ``artist_plays``,
    fits the rank-10 implicit model and writes each new user's named top 10
    (user_id, rank, artist_id, name, score) as a table, which it returns.
    """
    out = output_dir or new_run_dir(spark, "implicit-recommender")
    artist_line_rejects(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/rejected_lines")
    quarantine_artist_answers(spark, data_dir).write.mode("errorifexists").parquet(
        f"{out}/quarantine_answers")
    new_user_artist_recommendations(spark, data_dir).write.mode("errorifexists").parquet(
        f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def recommend_new_artists_unheard(spark: SparkSession, data_dir: str, k: int = RECS) -> DataFrame:
    """Each new user's ``k`` best named artists outside the artists they answered about."""
    profiles = new_user_artist_profiles(spark, data_dir)
    _, artists = implicit_factors(spark, data_dir)
    names = artist_names(artists_drop_bad(_lines(spark, data_dir)))
    candidates = artists.join(names.select(F.col("artist_id").alias("id")), "id", "left_semi")
    recs = top_k_by_dot(_new_user_factors(spark, data_dir, profiles),
                        candidates.select(F.col("id").alias("artist_id"), "features"), k,
                        exclude=profiles.select("user_id", "artist_id"),
                        user_col="user_id", item_col="artist_id")
    return recs.join(names, "artist_id").select("user_id", "rank", "artist_id", "name", "score")


# ---------------------------------------------------------------------------
# Catalogue upkeep and model quality.


def suggest_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists that look like misspellings of a more played one, as suggested alias rows.

    Names are normalised and match when they are equal or one character apart.  Each artist outside the
    alias table is linked to the most played matching one (ties: smaller id), if that has more plays, or as
    many and a smaller id; links therefore form no cycle.  Columns: alias_id, alias_name, canonical_id,
    canonical_name, edits.
    """
    names = artist_names(artists_drop_bad(_lines(spark, data_dir))).join(
        _targets(spark, data_dir).select(F.col("alias_id").alias("artist_id")), "artist_id", "left_anti")
    artists = names.select("artist_id", normalize_text(F.col("name")).alias("name")).where("name <> ''").join(
        item_play_totals(spark, data_dir).select("artist_id", "plays"), "artist_id", "left")
    own = F.struct(F.coalesce("plays", F.lit(0)).alias("plays"), (-F.col("artist_id")).alias("place"))
    # Written once: the matches and both sides of the links read it.
    path = f"{new_run_dir(spark, 'suggest-aliases')}/artists"
    artists.select("artist_id", "name", own.alias("own")).write.parquet(path)
    artists = spark.read.parquet(path)
    best = best_within_one_edit(artists.groupBy("name").agg(F.max("own").alias("best")))
    linked = artists.join(best, "name").where("best > own").select(
        F.col("artist_id").alias("alias_id"), F.col("name").alias("alias_name"), (-F.col("best.place")).alias("canonical_id"))
    targets = artists.select(F.col("artist_id").alias("canonical_id"), F.col("name").alias("canonical_name"))
    return linked.join(targets, "canonical_id").select(
        "alias_id", "alias_name", "canonical_id", "canonical_name",
        (F.col("alias_name") != F.col("canonical_name")).cast("int").alias("edits"))


def implicit_ranking_quality(spark: SparkSession, data_dir: str, k: int = RECS, held_out: float = 0.1,
                             seed: int = 11) -> DataFrame:
    """How many held-out plays the implicit model finds, next to a plain popularity list.

    A seeded tenth of the (user, artist) pairs is held out from the fit.  Every user with a testable pair
    gets ``k`` artists they have no training row for, once by the model and once by total plays.  Two rows:
    ranking ('model', 'popular'), users, test_pairs, hits, recall.
    """
    out = new_run_dir(spark, "ranking-quality")
    pairs = resolve_aliases(spark, data_dir).where("plays > 0").withColumn(
        "held_out", uniform_hash(seed, F.col("user_id"), F.col("artist_id")) < held_out)
    pairs.write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    train = pairs.where("not held_out").drop("held_out")
    users, artists = fit_factors(train, "user_id", "artist_id", "plays", rank=IMPLICIT_RANK, max_iter=IMPLICIT_ITERATIONS,
                                 reg=IMPLICIT_REG, implicit=True, alpha=IMPLICIT_ALPHA)
    users = users.withColumnRenamed("id", "user_id")
    artists = artists.withColumnRenamed("id", "artist_id")
    test = pairs.where("held_out").select("user_id", "artist_id").join(users, "user_id", "left_semi").join(
        artists, "artist_id", "left_semi")
    test.write.parquet(f"{out}/test")
    test = spark.read.parquet(f"{out}/test")
    asked = test.select("user_id").distinct()
    plays = sum_per_key(train, "artist_id", "plays", "plays")
    lists = {
        "model": top_k_by_dot(users.join(asked, "user_id", "left_semi"), artists, k, exclude=train, item_col="artist_id"),
        "popular": popular_unseen(asked, train, plays, [F.col("plays").desc(), F.col("artist_id")], k, "user_id", "artist_id"),
    }
    listed = [rows.select("user_id", "artist_id", F.lit(name).alias("ranking")) for name, rows in lists.items()]
    hits = listed[0].unionByName(listed[1]).join(test, ["user_id", "artist_id"], "left_semi").groupBy("ranking").agg(
        F.count(F.lit(1)).alias("hits"))
    sizes = test.agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("test_pairs")).first()
    rankings = spark.createDataFrame([(name, *sizes) for name in lists], "ranking string, users bigint, test_pairs bigint")
    found = F.coalesce("hits", F.lit(0))
    return rankings.join(hits, "ranking", "left").select(
        "ranking", "users", "test_pairs", found.alias("hits"), F.try_divide(found, "test_pairs").alias("recall"))


PLAYED_TOGETHER_SQL = f"""WITH {ALIAS_TARGETS_SQL},
heard AS (SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id
          FROM artist_plays p LEFT JOIN alias_targets a ON p.artist_id = a.alias_id GROUP BY 1, 2 HAVING sum(p.plays) > 0),
sizes AS (SELECT artist_id, count(*)::DOUBLE AS n FROM heard GROUP BY 1),
cells AS (
  SELECT s.*, a.n AS a, b.n AS b, (SELECT count(DISTINCT user_id) FROM heard)::DOUBLE AS n
  FROM (SELECT x.artist_id, y.artist_id AS other_id, count(*) AS k FROM heard x JOIN heard y USING (user_id)
        WHERE x.artist_id <> y.artist_id GROUP BY 1, 2) s
  JOIN sizes a ON a.artist_id = s.artist_id JOIN sizes b ON b.artist_id = s.other_id),
scored AS (
  SELECT artist_id, other_id, k AS shared, CAST(b AS BIGINT) AS other_listeners,
         2 * (k * ln(k * n / (a * b))
              + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
              + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
              + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
  FROM cells WHERE k * n > a * b)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, other_id) AS INTEGER) AS rank,
       other_id, shared, other_listeners, score
FROM scored QUALIFY rank <= 10"""


def artists_played_together(spark: SparkSession, data_dir: str, k: int = RECS) -> DataFrame:
    """For each artist, the ``k`` artists whose listeners overlap with theirs most significantly.

    Aliases are resolved first, and how often someone played an artist doesn't matter.  Columns: artist_id,
    rank, other_id, shared and other_listeners (numbers of listeners), score (log-likelihood ratio).
    """
    path = f"{new_run_dir(spark, 'played-together')}/heard"
    resolve_aliases(spark, data_dir).where("plays > 0").select("user_id", "artist_id").write.parquet(path)
    return chosen_together(spark.read.parquet(path), "user_id", "artist_id", k).select(
        F.col("item").alias("artist_id"), "rank", F.col("other").alias("other_id"), "shared",
        F.col("other_users").alias("other_listeners"), "score")
