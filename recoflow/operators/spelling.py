"""Match names that differ by at most one character, without comparing names with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_within_one_edit(names: DataFrame, best: str = "best") -> DataFrame:
    """For every distinct ``name``, the largest ``best`` among the names at most one edit away, itself included.

    An edit inserts, deletes or replaces one code point.  ``names`` has one row for each name.  Every
    name is keyed by itself and by what remains when one of its characters is deleted.  Two names
    that leave the same rest at the same place differ by a replacement there; a name that equals the rest
    of another one differs from it by an insertion.  All members of such a group match, so its maximum
    is all they need: the work grows with the length of the names, not with the pairs in a group.
    Keys are 128-bit digests, so long names are never copied.
    """
    rest = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda i: F.md5(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.char_length("name")))))
    keys = F.concat(F.array(F.md5("name")), F.when(F.char_length("name") > 0, rest).otherwise(F.array().cast("array<string>")))
    keyed = names.select(F.md5("name").alias("_name"), best, F.posexplode(keys).alias("_place", "_key"))
    group, place = Window.partitionBy("_key"), Window.partitionBy("_key", "_place")
    whole = F.col("_place") == 0
    longer = F.max(F.when(~whole, F.col(best))).over(group)
    shorter = F.max(F.when(whole, F.col(best))).over(group)
    found = keyed.select("_name", F.greatest(F.max(best).over(place), F.when(whole, longer).otherwise(shorter)).alias(best))
    found = found.groupBy("_name").agg(F.max(best).alias(best))
    return names.select("name", F.md5("name").alias("_name")).join(found, "_name").select("name", best)
