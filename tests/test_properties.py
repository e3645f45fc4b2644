"""Generated strings: column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from recoflow.functions.codes import category_code
from recoflow.functions.hashing import term_bucket
from recoflow.functions.text import java_split, java_trim, normalize_text, parse_int32

ALPHABET = st.sampled_from(list("ab yz\t\"'-+0123456789,|éÉ日") + ["\n", "\r", "\x0b", "\x01"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_rule(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32_rule(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def trim_rule(s: str) -> str:
    return s.strip("".join(chr(i) for i in range(33)))


def normalize_rule(s: str) -> str:
    s = s.lower().replace('"', "")
    s = re.sub(r"[ \t\n\r\x0b\f]+", " ", s)
    return s.strip(" ")


def code_rule(s):
    v = (s or "").lower().replace('"', "")
    if v in ("sunny", "hot", "strong", "no", "high"):
        return 1
    if v in ("overcast", "mild", "normal", "weak"):
        return 2
    return 0 if "yes" in v else 3


def _apply(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


@SETTINGS
@given(texts=TEXTS)
def test_split_matches_java_rule(spark, texts):
    for sep in ("\t", " "):
        assert _apply(spark, texts, lambda c: java_split(c, sep)) == [split_rule(t, sep) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_trim_and_int32(spark, texts):
    assert _apply(spark, texts, java_trim) == [trim_rule(t) for t in texts]
    assert _apply(spark, texts, parse_int32) == [int32_rule(t) for t in texts]


@SETTINGS
@given(texts=st.lists(st.integers(min_value=-2 ** 40, max_value=2 ** 40).map(str), min_size=1,
                      max_size=30))
def test_int32_bounds(spark, texts):
    assert _apply(spark, texts, parse_int32) == [int32_rule(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_normalize_rule_and_idempotence(spark, texts):
    once = _apply(spark, texts, normalize_text)
    assert once == [normalize_rule(t) for t in texts]
    assert _apply(spark, once, normalize_text) == once


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.sampled_from(
    ["Sunny", '"Sunny"', " Sunny", "YES", "eyes", "no", "NO ", "Overcast", "rainy", "", "Weak",
     'HI"GH', "Calm", "n/a"])), min_size=1, max_size=30))
def test_category_codes(spark, texts):
    assert _apply(spark, texts, category_code) == [code_rule(t) for t in texts]


@SETTINGS
@given(words=st.lists(st.text(max_size=9), min_size=1, max_size=30))
def test_hash_buckets_match_hashing_tf(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.array("w").alias("t"))
    tf = HashingTF(inputCol="t", outputCol="v", numFeatures=10000).transform(df)
    for row in tf.collect():
        assert list(row["v"].indices) == [term_bucket(row["w"], 10000)]
