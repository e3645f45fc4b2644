"""Mix the sources of a corpus to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoflow.llm.common import saved, text_hash


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix should take from each source.

    Sources in code-point order, null last, have the ``weights`` in turn and divide ``share`` times
    all words by them.  No target exceeds ``most`` times its source's size; the excess goes to the
    other sources by weight.  A source of low size for its weight fills up first, so the level of the
    others follows from running sums.  The windows see one row for each source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    by_reach = Window.orderBy("reach", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(by_reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("cap", most * F.col("source_size")).withColumn("reach", F.col("cap") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - full_before) / open_weight)
            .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "cap", "reach", "level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2,
                preference: Column | None = None, seed: int = 2024, range_rows: int = 10_000) -> DataFrame:
    """Decide how often each document enters a mix in which each source has a target number of words.

    Returns one row for each row of ``docs``: doc_id, source, size (words of the text, which end at ASCII
    white space), source_size, target (of its source, see ``source_targets``), copies (0 to ``most``) and taken
    (copies times size).  Null and empty texts have size 0 and no copies.  Null sources are one source.
    Rows that repeat id and text are documents of their own.  No rows give no rows; further columns are
    not read, except by ``preference``.

    Every document is due as many copies as its source's target asks for, in proportion to
    ``preference`` (default: all alike; null counts as 0).  The whole copies are certain.  For one more
    copy, documents of a source are ranked by random odds divided by the odds of the remaining
    fraction, and the first ones are taken until the target is met as nearly as whole documents allow.
    High preferences may reach ``most`` copies; others then fill their place.  Random numbers are hashes
    of seed, id and text, so a rerun gives the same mix.

    Ranks are never sorted as a whole: sums over ranges of rank find the range in which a source meets
    its target, and only that range of about ``range_rows`` documents is put in order.
    """
    luck = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    wish = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = saved(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        wish.alias("wish"), luck.alias("luck")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("wish")).alias("wished"),
                                       F.ceil(F.count(F.lit(1)) / range_rows).alias("ranges"))
    targets = saved(source_targets(sizes, weights, share, most), "targets")

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        same = right.withColumnRenamed("source", "_source")
        return left.join(same, left["source"].eqNullSafe(same["_source"]), "left").drop("_source")

    due = F.when(F.col("size") > 0, F.least(F.coalesce(F.try_divide(F.col("target") * F.col("wish"), F.col("wished")), F.lit(0.0)),
                                            F.lit(float(most)))).otherwise(0.0)
    chance = F.col("due") - F.col("certain")
    late, early = F.col("luck") * (1 - chance), (1 - F.col("luck")) * chance
    ranked = (with_source(rows, targets).withColumn("due", due).withColumn("certain", F.floor("due"))
              .withColumn("rank", late / (late + early))  # the quotient q of the odds, as q / (1 + q)
              .withColumn("open", (F.col("size") > 0) & (F.col("certain") < most))
              .withColumn("range", F.least(F.floor(F.col("rank") * F.col("ranges")), F.col("ranges") - 1)))

    by_source = Window.partitionBy("source")
    before = by_source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("source", "target", "range").agg(
        F.sum(F.col("certain") * F.col("size")).alias("certain"), F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).alias("more"))
    last = (sums.withColumn("left", F.col("target") - F.sum("certain").over(by_source)
                            - F.coalesce(F.sum("more").over(before), F.lit(0)))
            .where("left > 0").groupBy("source").agg(F.max(F.struct("range", "left")).alias("last")))
    placed = with_source(ranked, saved(last, "cuts"))
    outside = placed.where(~F.col("open") | F.col("last").isNull() | (F.col("range") != F.col("last.range"))).withColumn(
        "more", F.coalesce(F.col("open") & (F.col("range") < F.col("last.range")), F.lit(False)))
    in_order = by_source.orderBy("rank", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.where(F.col("open") & (F.col("range") == F.col("last.range"))).withColumn(
        "more", F.sum("size").over(in_order) - F.col("size") / 2 < F.col("last.left"))
    copies = F.col("certain") + F.col("more").cast("bigint")
    return outside.unionByName(inside).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
