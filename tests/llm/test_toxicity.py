"""The learned lexicon, on held-out documents and on disguised words."""

from pyspark.sql import functions as F

from recoflow.llm.common import read_raw
from recoflow.llm.queries import toxicity_scores
from recoflow.llm.toxicity import fold, learn_lexicon, score_toxicity, without_toxic
from tests.llm.samples import odd_rows, table, text


def labelled(spark, n=400):
    # "grubwort" and "snarkel" are made-up insults.
    rows = [(text(i, 60) + (" grubwort " + text(-i, 5) + " snarkels" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(n)]
    rows = [(i, *r) for i, r in enumerate([*rows, (None, 1), ("x", None), ("", 0)])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_folds_disguises():
    assert fold("Grуbw0rt, $N4RKEL!") == " grybwort snarkel "
    assert fold("") == "  "


def test_finds_disguised_words_and_leaves_clean_texts(spark):
    lexicon = learn_lexicon(*labelled(spark))
    docs = [(i, text(5000 + i, 80)) for i in range(50)] + [
        (100, text(1, 40) + " Grubw0rt! " + text(2, 20)), (101, text(1, 40) + " snаrkel " + text(2, 20)), *odd_rows()]
    found = {r.doc_id: r.score for r in score_toxicity(table(spark, docs), lexicon).collect()}
    assert {i for i, s in found.items() if s >= 0.5} == {100, 101}
    assert score_toxicity(table(spark, []), lexicon).collect() == []
    kept = without_toxic(table(spark, docs), lexicon)
    assert sorted(map(str, kept.collect())) == sorted(
        str(r) for r in table(spark, docs).collect() if r.doc_id not in (100, 101))
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_scores_do_not_depend_on_how_many_rows_are_sampled(spark):
    # "snarkel" is a made-up insult, which some clean texts hold too.
    rows = [(i, text(i, 40) + (" snarkel" if i // 8 % 100 < (60 if i % 8 == 0 else 8) else ""), int(i % 8 == 0))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    whole, sampled = (learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), most_rows=n)
                      for n in (4000, 300))
    a, b = (score_toxicity(table(spark, [(1, text(9999, 40) + " snarkel")]), x).first().score for x in (whole, sampled))
    assert abs(a - b) < 0.15


def test_without_labels_all_texts_score_alike(spark):
    docs, labels = labelled(spark)
    lexicon = learn_lexicon(docs, labels.limit(0))
    assert len({r.score for r in score_toxicity(table(spark, odd_rows()), lexicon).collect()}) == 1


def test_held_out_accuracy(spark, mid_dir):
    labels = read_raw(spark, mid_dir, "labels")
    found = toxicity_scores(spark, mid_dir).where("held_out").join(labels, "doc_id")
    right, clean_wrong = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
                                   F.sum(F.when((F.col("toxic") == 0) & (F.col("predicted") == 1), 1).otherwise(0))).first()
    assert right > 0.9 and clean_wrong <= 1
