"""Identify languages with a bit-sliced Bloom filter over character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.llm.common import texts_of, with_texts
from recoflow.llm.words import mix

WIDTHS = (3, 4)
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """Hashes of the lower-case letter n-grams of ``text``, word ends included; none without a letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    keep[0] = True
    codes = np.where(letter, points, 0)[keep].astype(np.uint64) + np.uint64(1)
    found = []
    for width in WIDTHS:
        total = np.zeros(max(0, len(codes) - width + 1), dtype=np.uint64)
        for k in range(width):
            total = total * _STEP + codes[k:k + len(total)]
        found.append(total + np.uint64(width))
    return mix(np.concatenate(found))


@dataclass
class Bloom:
    """One Bloom filter for each language, sliced so that a slot holds the bits of all languages."""

    languages: list[str]
    slots: np.ndarray  # one row of 64-bit words for each slot
    hashes: int = 3

    def places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        bits = len(self.slots).bit_length() - 1
        for k in range(self.hashes):
            yield (grams * np.uint64(2 * k + 1) + np.uint64(k)) >> np.uint64(64 - bits)

    def add(self, grams: np.ndarray, language: int) -> None:
        for at in self.places(grams):
            self.slots[at, language // 64] |= np.uint64(1 << language % 64)

    def false_positives(self) -> np.ndarray:
        """The share of foreign n-grams that each language's filter seems to hold."""
        full = [np.mean(self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(full) ** self.hashes

    def counts(self, grams: np.ndarray, wrong: np.ndarray) -> np.ndarray:
        """About how many of ``grams`` each language has, without the expected false positives."""
        held = None
        for at in self.places(grams):
            held = self.slots[at] if held is None else held & self.slots[at]
        seen = np.array([np.count_nonzero(held[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])
        return np.maximum(0, seen - len(grams) * wrong) / (1 - wrong)


def learn_languages(labelled: DataFrame, most_rows: int = 3_000, most_grams: int = 30_000,
                    least_share: float = 0.4) -> Bloom:
    """Learn a filter for each language of (text, lang); rows with a null in either are left out.

    Of each language, about ``most_rows`` rows are used, chosen by a hash of the text.  A language holds its
    ``most_grams`` most frequent n-grams, but for those that are under ``least_share`` times as frequent as in
    the language that has them most.  Ties go to the smaller hash.  No rows give a filter without languages.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Bloom([], np.zeros((1, 1), dtype=np.uint64))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, most_rows / sizes[n]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch.column("text").filter(pa.array(langs == lang))
                grams, n = np.unique(np.concatenate([ngrams(t) for t in texts.to_pylist()]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n, pa.int64())],
                    names=["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).where("n > 1")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= most_grams).select("lang", "gram", "n").toPandas()
    rate = top["n"] / top.groupby("lang")["n"].transform("sum")
    top = top[rate >= least_share * rate.groupby(top["gram"]).transform("max")]
    slots = 1 << max(10, (16 * int(top.groupby("lang").size().max() if len(top) else 1)).bit_length())
    bloom = Bloom(names, np.zeros((slots, -(-len(names) // 64)), dtype=np.uint64))
    for i, name in enumerate(names):
        bloom.add(top["gram"][top["lang"] == name].to_numpy(dtype=np.int64).view(np.uint64), i)
    return bloom


def identify_languages(docs: DataFrame, bloom: Bloom) -> DataFrame:
    """Name the language of every whole text: doc_id, text_key, lang_pred and score.

    The filter returns the languages that hold each n-gram; the language with the highest count, corrected
    for false positives, is predicted.  The score is its part in the sum of the two highest counts.  Texts that
    are null or have no letter get ``und`` and 0, as all do if no language was learned; letters unknown to
    every language give the first language and 0.  Null ids are returned as such, repeated rows are scored
    alike, further columns are not read, and no rows give no rows.
    """
    known = docs.sparkSession.sparkContext.broadcast(bloom)

    def prepare() -> Callable:
        bloom = known.value
        wrong = bloom.false_positives()

        def one(text: str) -> tuple[str, float]:
            grams = ngrams(text)
            if not len(grams) or not bloom.languages:
                return UNKNOWN, 0.0
            counts = bloom.counts(grams, wrong)
            best = int(np.argmax(counts))
            rest = np.delete(counts, best).max(initial=0.0)
            return bloom.languages[best], float(counts[best] / (counts[best] + rest)) if counts[best] else 0.0

        return lambda texts: list(zip(*map(one, texts))) if texts else [[], []]

    return with_texts(texts_of(docs), prepare, "lang_pred string, score double")
