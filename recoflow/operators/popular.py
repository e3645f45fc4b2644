"""Popularity lists that skip what a user has seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.operators.aggregates import top_k


def popular_unseen(users: DataFrame, seen: DataFrame, items: DataFrame, order: list[Column], k: int,
                   user_col: str, item_col: str) -> DataFrame:
    """For each user, the first ``k`` of ``items`` in ``order`` that they have not seen.

    ``users`` and ``seen`` (user, item) may repeat rows; ``items`` has one row for each item, and
    ``order`` has to break every tie.  Returns the user, rank and the columns of ``items``; a user with
    fewer candidates gets fewer rows.

    Whoever has seen n items finds the list within the first n + k, so only as many items are ranked as
    the most active user needs, and a user's open places are counted off without pairing them with items.
    """
    users = users.select(user_col).distinct()
    seen = seen.select(user_col, item_col).distinct().join(users, user_col, "left_semi")
    most = seen.groupBy(user_col).count().agg(F.max("count")).first()[0] or 0
    ranked = top_k(items, order, most + k, "_place")
    taken = seen.join(ranked.select(item_col, "_place"), item_col).groupBy(user_col).agg(F.collect_list("_place").alias("_taken"))
    places = F.sequence(F.lit(1), k + F.coalesce(F.size("_taken"), F.lit(0)))
    free = F.slice(F.array_except(places, F.coalesce("_taken", F.array().cast("array<int>"))), 1, k)
    lists = users.join(taken, user_col, "left").select(user_col, F.posexplode(free).alias("rank", "_place"))
    return lists.join(ranked, "_place").drop("_place").withColumn("rank", F.col("rank") + 1)
