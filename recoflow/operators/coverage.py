"""Choose a few items that many users know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.session import new_run_dir


def choose_by_coverage(pairs: DataFrame, user_col: str, item_col: str, count: int, needed: int) -> DataFrame:
    """Choose up to ``count`` items, one after another, so that many users know at least ``needed`` of them.

    Each step takes the item that most users who don't know enough of the chosen ones yet know (ties: smaller
    id), and choosing ends early when no such user knows another item.  Columns: step, the item, helped
    (those users), ready (users who know enough after the step) and share (of all users).  Repeated pairs
    count once.

    Users are written once with the list of what they know, which the number of items bounds.  Every step
    then reads these lists and shuffles no more than one count for each item and task.
    """
    spark = pairs.sparkSession
    path = f"{new_run_dir(spark, 'coverage')}/users"
    pairs.groupBy(user_col).agg(F.collect_set(item_col).alias("_items")).select("_items").write.parquet(path)
    users = spark.read.parquet(path)

    def known(items: list[int]):
        return F.size(F.array_intersect("_items", F.array(*map(F.lit, items)).cast("array<bigint>")))

    chosen, helped = [], []
    while len(chosen) < count:
        left = users.where(known(chosen) < needed).select(F.explode("_items").alias("item"))
        best = left.where(~F.col("item").isin(chosen)).groupBy("item").count().orderBy(F.desc("count"), "item").first()
        if best is None:
            break
        chosen.append(best["item"])
        helped.append(best["count"])
    ready = [F.count_if(known(chosen[:step]) >= needed) for step in range(1, len(chosen) + 1)]
    total, *ready = users.agg(F.count(F.lit(1)), *ready).first()
    return spark.createDataFrame(
        [(step + 1, chosen[step], helped[step], ready[step], ready[step] / total) for step in range(len(chosen))],
        f"step int, {item_col} bigint, helped bigint, ready bigint, share double")
