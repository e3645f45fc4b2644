"""The corpus pipeline, stage by stage, on invented documents."""

import pytest

import corpus_pipeline
from recoflow.llm.common import read_raw, saved
from tests.llm.samples import odd_rows, table, text


def test_stages_keep_clean_documents(spark, small_dir):
    leak = read_raw(spark, small_dir, "benchmark").first().text
    base = text(50, 200)
    rows = [(i, text(i, 100)) for i in range(100, 130)] + [
        (1, base), (2, base.upper()), (3, base + " one more word"), (4, text(51, 50) + " " + leak)]
    docs = table(spark, rows)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, small_dir), "stage")
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns == table(spark, []).columns
    clean = set(range(100, 130))
    assert kept == [clean | {1, 2, 3, 4}, clean | {2, 3, 4}, clean | {2, 4}, clean | {2}]


def test_odd_documents_pass_through_all_stages(spark, small_dir):
    for rows in (odd_rows(), []):
        docs = table(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            docs = saved(stage(spark, docs, small_dir), name.replace(" ", "_"))
        assert (docs.count() > 0) == bool(rows)


@pytest.mark.parametrize("given, used", [("10000", 1000), ("0", 1000), ("300", 300)])
def test_tasks_hold_few_documents_at_once(spark, monkeypatch, small_dir, given, used):
    def sizes(spark, docs, sf_dir):
        rows = spark.range(0, 2500, 1, 1).mapInPandas(lambda batches: (b.agg(["size"]) for b in batches), "id bigint")
        largest.append(rows.agg({"id": "max"}).first()[0])
        return docs

    largest, before = [], spark.conf.get(corpus_pipeline.BATCH_ROWS)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", corpus_pipeline.in_short_batches(sizes))])
    spark.conf.set(corpus_pipeline.BATCH_ROWS, given)
    try:
        corpus_pipeline.run(spark, small_dir)
        assert largest == [used]
        assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == given
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
