"""Score toxicity with a weighted lexicon learned from labels and matched by Aho-Corasick."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import saved, texts_of, with_texts

#: Letters of other scripts that look like Latin ones, and the Latin ones.
HOMOGLYPHS = str.maketrans("авекмнорстухіјѕԁɡοαεικνρτυ", "abekmhopctyxijsdgoaeikvptu")
#: Digits and signs that stand for letters, with those letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOREIGN = re.compile(r"[\u0250-\u052f\u1d00-\u1fff\u2100-\u214f\uff00-\uffef\U0001d400-\U0001d7ff]")
_GAPS = re.compile(r"[\W_]+")
LONGEST = 8  # letters of a word's beginning that an entry may have


def fold(text: str) -> str:
    """Lower-case words with look-alikes and substitutes folded, each between single blanks."""
    text = text.lower()
    if not text.isascii() and _FOREIGN.search(text):
        text = unicodedata.normalize("NFKC", text).lower().translate(HOMOGLYPHS)
    for sign, letter in SUBSTITUTES.items():
        text = text.replace(sign, letter)
    return f" {_GAPS.sub(' ', text).strip()} "


def entries(folded: str) -> set[str]:
    """What the lexicon may hold of a text: its words and their beginnings, after a blank."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in range(3, min(len(w), LONGEST) + 1)}


@dataclass
class Lexicon:
    """Weighted entries, phrases that excuse an entry, and the calibration of a text's score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float] = (-4.0, 6.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        if self.weights:
            found.make_automaton()
        return found

    def features(self, automaton: ahocorasick.Automaton, folded: str) -> tuple[float, float]:
        """The weight of matched words, and that weight normalised by the length of the text."""
        best: dict[int, float] = {}
        for end, (length, weight) in automaton.iter(folded) if self.weights else ():
            start = end - length + 1
            best[start] = max(weight, best.get(start, 0.0))
        if best and self.exceptions:
            best = {s: w for s, w in best.items() if phrase_at(folded, s) not in self.exceptions}
        total = sum(best.values())
        return math.log1p(total), math.log1p(100 * total / (20 + folded.count(" ")))

    def score(self, features: tuple[float, float]) -> float:
        bias, of_total, of_density = self.scale
        return 1 / (1 + math.exp(-(bias + of_total * features[0] + of_density * features[1])))


def phrase_at(folded: str, start: int) -> str:
    """The word that begins after the blank at ``start``, with the word before it."""
    end = folded.index(" ", start + 1)
    return folded[folded.rfind(" ", 0, start) + 1:end] if start else folded[1:end]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(entries(fold(text)))
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield from _counted(counts)
            counts = Counter(), Counter()
    yield from _counted(counts)


def _counted(counts: tuple[Counter, Counter]) -> Iterator[pd.DataFrame]:
    for toxic in (0, 1):
        if counts[toxic]:
            yield pd.DataFrame({"entry": list(counts[toxic]), "toxic": toxic, "n": list(counts[toxic].values())})


def _fit_scale(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two features, by Newton's method with a small penalty.

    ``weight`` says how many labelled texts each row stands for.
    """
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3),
                               x.T @ (weight * (toxic - p)) - 0.05 * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1]), float(w[2])


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_entries: int = 5_000,
                  least_evidence: float = 24.0) -> Lexicon:
    """Learn a lexicon from the texts of ``docs`` whose ids ``labels`` marks as toxic (1) or clean (0).

    Of each label, about ``most_rows`` rows are used, chosen by a hash of the id; this bounds what is broadcast
    and what is read again.  Scores are calibrated to the shares of the labels among all labelled rows.  Rows with a null in id, text or label are left out.  An entry is a word or its
    beginning.  It needs a log-likelihood ratio of ``least_evidence`` against chance, and its weight is its log odds
    in toxic texts.  Phrases of two words that hold an entry but occur in clean texts only become exceptions.
    Without toxic or clean rows the lexicon is empty, and every text scores alike.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon({}, scale=(-2.0 if totals.get(0) else 2.0 if totals else -2.0, 0.0, 0.0))
    shares = {label: min(1.0, most_rows / total) for label, total in totals.items()}
    share = F.when(F.col("toxic") == 1, F.lit(shares[1])).otherwise(F.lit(shares[0]))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = saved(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                   .select("text", "toxic"), "labelled")
    n = {0: 0, 1: 0} | {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    if not n[0] or not n[1]:
        return Lexicon({}, scale=(-2.0, 0.0, 0.0))

    toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")
    clean = F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean")
    weight = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    expected = (F.col("toxic") + F.col("clean")) / (n[0] + n[1])

    def part(count: Column, total: int) -> Column:
        return F.when(count > 0, count * F.log(count / (expected * total))).otherwise(0.0)

    found = (chosen.mapInPandas(_count, "entry string, toxic int, n long").groupBy("entry").agg(toxic, clean)
             .withColumn("weight", weight).where("weight > 1.5")
             .withColumn("evidence", 2 * (part(F.col("toxic"), n[1]) + part(F.col("clean"), n[0])))
             .where(F.col("evidence") >= least_evidence)
             .orderBy(F.desc("evidence"), "entry").limit(most_entries).select("entry", "weight").collect())
    lexicon = Lexicon({r[0]: r[1] for r in found})
    if not found:
        return Lexicon({}, scale=(math.log(n[1] / shares[1] / (n[0] / shares[0])), 0.0, 0.0))

    seen = chosen.mapInPandas(_phrases(lexicon), "phrase string, toxic int, n long").groupBy("phrase").agg(toxic, clean)
    excused = seen.where("phrase like '% %' and toxic = 0 and clean >= 5").orderBy(F.desc("clean"), "phrase")
    lexicon.exceptions = {r[0] for r in excused.limit(most_entries).collect()}
    sample = chosen.mapInPandas(_measure(lexicon), "total double, density double, toxic int").toPandas()
    toxic = sample["toxic"].to_numpy()
    lexicon.scale = _fit_scale(sample[["total", "density"]].to_numpy(), toxic, 1 / np.where(toxic == 1, shares[1], shares[0]))
    return lexicon


def _phrases(lexicon: Lexicon) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                text = fold(text)
                starts = {end - length + 1 for end, (length, _) in automaton.iter(text)}
                counts.update({(phrase_at(text, s), int(toxic)) for s in starts})
            yield pd.DataFrame([(p, t, n) for (p, t), n in counts.items()], columns=["phrase", "toxic", "n"])
    return run


def _measure(lexicon: Lexicon) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [lexicon.features(automaton, fold(t)) for t in batch["text"]]
            yield pd.DataFrame(found, columns=["total", "density"]).assign(toxic=batch["toxic"].to_numpy())
    return run


def _scorer(lexicon: Lexicon) -> Callable[[str], float]:
    automaton = lexicon.automaton()
    return lambda text: lexicon.score(lexicon.features(automaton, fold(text)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every text of ``docs``: doc_id, text_key and score (0 to 1).

    Null and empty texts have no match and get the lowest score.  Null ids are returned as such, repeated rows
    score alike, further columns are not read, and no rows give no rows.
    """
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    def prepare() -> Callable:
        score = _scorer(known.value)
        return lambda texts: [[score(t) for t in texts]]

    return with_texts(texts_of(docs), prepare, "score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with all their columns.

    Each row is decided in the task that reads it, so no text is shuffled however many rows are toxic.  Scores are
    those of ``score_toxicity``, null and empty texts included; further columns may have any name.
    """
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(known.value)
        for batch in batches:
            texts = batch.column("text")
            yield batch.filter(pa.array([score(t.as_py() or "") < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
