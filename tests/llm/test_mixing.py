"""The source mix: targets against step-by-step resharing, and what the draw promises."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recoflow.llm.common import read_raw
from recoflow.llm.mixing import mix_sources
from tests.llm.samples import odd_rows, table, text


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by source: hand out the words by weight, cap, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def check(docs, found):
    texts = {r.doc_id: (r.source, len((r.text or "").replace("\v", " ").split())) for r in docs.collect()}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for source, n in texts.values():
        sizes[source] += n
        longest[source] = max(longest[source], n)
    targets = reshared(sizes)
    assert len(found) == len(texts)
    for r in found:
        source, n = texts[r.doc_id]
        assert (r.size, r.source_size, r.taken) == (n, sizes[source], r.copies * n) and 0 <= r.copies <= 2
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1e-6


def sources(spark, counts):
    rows = [(1000 * i + j, text(1000 * i + j, 1 + (j * 37) % 90), s) for i, (s, n) in enumerate(counts.items()) for j in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


@pytest.mark.parametrize("range_rows", [7, 10_000])
def test_words_taken_meet_the_targets(spark, range_rows):
    docs = sources(spark, {"a": 10, "b": 300, "é": 40, "Z": 5, None: 60, "": 8})
    check(docs, mix_sources(docs, range_rows=range_rows).collect())


def test_a_real_table_and_reruns(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents")
    found = sorted(mix_sources(docs).collect())
    check(docs, found)
    assert found == sorted(mix_sources(docs.repartition(5, "text"), range_rows=20).collect())


def test_preferred_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "one two three", "s", 3.0 if i % 2 else 1.0) for i in range(4000)],
                                 "doc_id bigint, text string, source string, quality double")
    rows = mix_sources(docs, share=0.5, preference=F.col("quality")).groupBy((F.col("doc_id") % 2).alias("odd")).agg(
        F.sum("copies").alias("n")).collect()
    drawn = {r.odd: r.n for r in rows}
    assert drawn[0] + drawn[1] == 2000 and 1420 < drawn[1] < 1580  # 1500 of 2000 expected


def test_odd_rows_and_no_rows(spark):
    docs = table(spark, odd_rows())
    found = mix_sources(docs).collect()
    assert len(found) == len(odd_rows())
    assert all(r.copies == 0 for r in found if r.size == 0)
    assert mix_sources(docs.limit(0)).collect() == []
    empty = mix_sources(table(spark, [(1, None), (2, "")])).collect()
    assert [(r.size, r.target, r.taken) for r in empty] == [(0, 0.0, 0)] * 2
