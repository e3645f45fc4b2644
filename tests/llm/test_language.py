"""Language identification on held-out documents and on odd texts."""

from pyspark.sql import functions as F

from recoflow.llm.common import read_raw
from recoflow.llm.language import identify_languages, learn_languages
from recoflow.llm.queries import document_languages
from tests.llm.samples import odd_rows, table, words


def test_held_out_accuracy(spark, mid_dir):
    found = document_languages(spark, mid_dir).join(read_raw(spark, mid_dir, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_more_languages_than_bits_in_a_word(spark):
    alphabets = [chr(97 + i % 26) + chr(97 + i // 26) + "xyz" for i in range(70)]
    rows = [(" ".join(words(100 * i + j, 60, a)), f"l{i:02}") for i, a in enumerate(alphabets) for j in range(4)]
    bloom = learn_languages(spark.createDataFrame([*rows, (None, "l01"), ("x", None)], "text string, lang string"))
    tests = [(i, " ".join(words(7000 + i, 80, a))) for i, a in enumerate(alphabets)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(table(spark, tests), bloom).collect()}
    assert sum(found[i] == f"l{i:02}" for i in range(70)) >= 65


def test_odd_rows(spark):
    bloom = learn_languages(spark.createDataFrame([("some english words here", "en")] * 3, "text string, lang string"))
    rows = [*odd_rows(), (20, "12 34 !"), (21, "words")]
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(table(spark, rows), bloom).collect()]
    assert len(found) == len(rows) and {(20, "und"), (21, "en"), (1, "und"), (2, "und")} <= set(found)
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(table(spark, rows), none).collect()} == {"und"}
    assert identify_languages(table(spark, []), bloom).collect() == []
