"""Score texts with a self-attention model and with word counts of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.llm.attention import (
    BLOCK, CLASSES, FITTED, Model, Trainer, blocks, count_pairs, make_classes, score_texts, seen_blocks, train)
from recoflow.llm.common import saved, text_bytes, texts_of
from recoflow.llm.tokens import VOCABULARY, encoding
from recoflow.llm.words import LOWER, hash_words

END = VOCABULARY - 1  # the id of the end of a text
_END_WORD = 0  # stands for it among word hashes
_LOWER = bytes(LOWER)
_PARTS = 64  # in which weights are averaged


def subwords(text: bytes, folder: str) -> np.ndarray:
    """Ids of a text with A-Z in lower case and white space as single blanks."""
    words = text.translate(_LOWER).split()
    return np.array(encoding(folder).encode_ordinary(b" ".join([b"", *words]).decode()), dtype=np.int64)


def _gather(folder: str) -> Callable:
    """Per batch: counts of words (kind 0) and of subwords (1), and the subwords of each text (2), numbered by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, keys: np.ndarray, n: np.ndarray, ids: list[bytes] | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), kind, np.int32)), pa.array(keys, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(ids or [None] * len(n), pa.binary())], names=["kind", "key", "n", "ids"])

        counts = np.zeros(VOCABULARY, dtype=np.int64)
        texts_before = 0
        for whole in batches:
            for at in range(0, len(whole), 1000):
                texts = whole.slice(at, 1000).column("_bytes")
                keys, n = np.unique(hash_words(texts).hashes, return_counts=True)
                yield rows(0, np.append(keys.view(np.int64), _END_WORD), np.append(n, len(texts)))
                ids = [subwords(t, folder) for t in texts.to_pylist()]
                counts += np.bincount(np.concatenate(ids), minlength=VOCABULARY)
                counts[END] += len(texts)
                yield rows(2, texts_before + np.arange(len(ids)), np.array([len(i) for i in ids]),
                           [i.astype("<u2").tobytes() for i in ids])
                texts_before += len(ids)
        keys = np.flatnonzero(counts)
        yield rows(1, keys, counts[keys])
    return run


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(i, "<u2").astype(np.int64) for i in batch.column("ids").to_pylist()]


def _count_pairs(class_of: np.ndarray, share: float) -> Callable:
    """Per task: how often classes follow each other (key and n), and a ``share`` of all blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())  # goes on from text to text, so copies differ
        pairs = np.zeros((CLASSES, CLASSES), dtype=np.int64)
        for batch in batches:
            texts = _ids(batch)
            pairs += count_pairs(class_of, np.concatenate([[END], *(x for ids in texts for x in (ids, [END]))]).astype(np.int64))
            sample = []
            for ids in texts:
                chosen = np.flatnonzero(draw.random(-(-(len(ids) + 1) // BLOCK)) < share)
                if len(chosen):
                    inputs, targets = blocks(ids, END)
                    sample += list(np.concatenate([inputs[chosen], inputs[chosen + 1], targets[chosen + 1]], axis=1))
            none = pa.nulls(len(sample), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array([b.astype("<u2").tobytes() for b in sample], pa.binary())], names=["key", "n", "block"])
        keys = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(pairs.reshape(-1)[keys], pa.int64()),
                                          pa.nulls(len(keys), pa.binary())], names=["key", "n", "block"])
    return run


def _fit(known: Callable[[], Model], rate: float, batch_blocks: int = 96) -> Callable:
    """Per task: train on every block of its texts; returns the weights in parts, and how many blocks they saw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known()
        weights = model.weights | {n: model.weights[n].copy() for n in FITTED}
        trainer, total = Trainer(weights), 0
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for whole in batches:
            for at in range(0, len(whole), 500):
                parts = [blocks(ids, END) for ids in _ids(whole.slice(at, 500))]
                seen = np.concatenate([seen_blocks(model, i) for i, _ in parts])
                targets = np.concatenate([t[1:] for _, t in parts])
                want = np.where(targets >= 0, model.class_of[targets], -1)
                order = draw.permutation(len(seen))
                for chosen in np.array_split(order, -(-len(order) // batch_blocks)):
                    trainer.step(seen[chosen], want[chosen], rate)
                total += len(seen)
        if total:
            flat = np.array_split(np.concatenate([weights[n].reshape(-1) for n in FITTED]), _PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_PARTS), pa.int32()), pa.array([total] * _PARTS, pa.int64()),
                 pa.array([x.tobytes() for x in flat], pa.binary())], names=["part", "n", "weights"])
    return run


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean of one part of the weights over all tasks, each counted by its blocks."""
    total = sum(np.frombuffer(w, np.float32).astype(float) * n for n, w in zip(rows["n"], rows["weights"]))
    mean = (total / rows["n"].sum()).astype(np.float32)
    return pd.DataFrame({"part": rows["part"][:1], "n": [rows["n"].sum()], "weights": [mean.tobytes()]})


def learn(docs: DataFrame, tokenizer_dir: str, most_blocks: int = 60_000, rounds: int = 4,
          rate: float = 0.004) -> tuple[Model, DataFrame]:
    """Train the model on ``docs`` and count their words: (model, table of key bigint and n bigint).

    Words, subwords and pairs of subword classes are counted in all texts.  The weights begin with a fit to about
    ``most_blocks`` blocks drawn from all texts.  Then every block of every text trains them once: in each of
    ``rounds`` rounds, tasks train on their share of the texts, and their weights are averaged.  Key 0 counts the
    ends of texts.  No rows give a model without knowledge.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("_bytes"))
    found = saved(texts.mapInArrow(_gather(tokenizer_dir), "kind int, key bigint, n bigint, ids binary"), "counts")
    counts = np.zeros(VOCABULARY, dtype=np.int64)
    for key, n in found.where("kind = 1").groupBy("key").agg(F.sum("n")).collect():  # one for each subword
        counts[key] = n
    words = saved(found.where("kind = 0").groupBy("key").agg(F.sum("n").alias("n")), "words")

    texts = found.where("kind = 2").select("key", "ids")
    share = min(1.0, most_blocks * BLOCK / max(1, counts.sum()))
    seen = saved(texts.mapInArrow(_count_pairs(make_classes(counts)[0], share), "key bigint, n bigint, block binary"), "pairs")
    pairs = np.zeros(CLASSES * CLASSES)
    summed = seen.where("key is not null").groupBy("key").agg(F.sum("n").alias("n")).toPandas()  # one for each pair
    pairs[summed["key"].to_numpy(np.int64)] = summed["n"].to_numpy(np.int64)
    sample = sorted(bytes(r[0]) for r in seen.where("block is not null").select("block").collect())
    sample = np.frombuffer(b"".join(sample), "<u2").astype(np.int64).reshape(-1, 3 * BLOCK)
    sample[sample == 0xFFFF] = -1
    model = train(counts, sample[:, :2 * BLOCK], sample[:, 2 * BLOCK:], pairs=pairs.reshape(CLASSES, CLASSES))

    cores = spark.sparkContext.defaultParallelism
    for turn in range(rounds):
        own = texts.where(F.pmod("key", F.lit(rounds)) == turn)
        if own.rdd.getNumPartitions() < cores:  # a small table in few files
            own = own.repartition(cores)
        known = spark.sparkContext.broadcast(model)
        fitted = own.mapInArrow(_fit(lambda known=known: known.value, rate * (1 - turn / rounds)),
                                "part int, n bigint, weights binary")
        mean = sorted(fitted.groupBy("part").applyInPandas(_average, fitted.schema).collect())
        if mean:
            flat, at = np.frombuffer(b"".join(bytes(r.weights) for r in mean), np.float32), 0
            weights = dict(model.weights)
            for n in FITTED:
                weights[n] = flat[at:at + weights[n].size].reshape(weights[n].shape)
                at += weights[n].size
            model = Model(model.class_of, model.within, weights)
    return model, words


def _frequent(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (sorted) and counts of at most ``most`` words that are more frequent than all others."""
    level = F.floor(F.log2(F.col("n")))
    sizes = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 64
    total, least = 0, None
    for at, n in sizes:
        total += n
        if total > most:
            break
        least = at
    top = words.where(F.lit(False) if least is None else level >= least).toPandas()
    keys = top["key"].to_numpy(np.int64)
    order = np.argsort(keys)
    return keys[order], top["n"].to_numpy(np.int64)[order]


def score_documents(docs: DataFrame, model: Model, words: DataFrame, tokenizer_dir: str,
                    most_frequent: int = 1 << 18) -> DataFrame:
    """Score every whole text of ``docs`` by the model and by the counted words.

    Returns one row for each row: doc_id, n_tokens (words and one end), n_known (tokens that were counted),
    train_tokens, base_score (log10 probability by counts, with one added to each) and score (the model's log10
    probability of the text).  A null text counts as empty and has one token, its end.  Null ids are returned as
    such, repeated rows are scored alike, further columns are not read, and no rows give no rows.

    Tasks look up at most ``most_frequent`` words by themselves; each text's other words are joined with the
    whole table of counts.
    """
    spark = docs.sparkSession
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = spark.sparkContext.broadcast((model, *_frequent(words, most_frequent)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = known.value
        logs = np.log10(counts + 1.0)
        for whole in batches:
            for start in range(0, len(whole), 200):
                batch = whole.slice(start, 200)
                texts = batch.column("_bytes")
                hashes, first = hash_words(texts)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                text = np.repeat(np.arange(len(texts)), np.diff(first))
                rare = [hashes[a:b][~hit[a:b]] for a, b in zip(first, first[1:])]
                sums = np.bincount(text[hit], logs[at[hit]], len(texts))
                ids = [subwords(t, tokenizer_dir) for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(first) + 1, pa.int64()),
                     pa.array(np.bincount(text[hit], minlength=len(texts)), pa.int64()), pa.array(sums, pa.float64()),
                     pa.array(score_texts(model, ids, END)), pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "row", "n_tokens", "known", "logs", "score", "rare"])

    rows = texts_of(docs).select("doc_id", F.monotonically_increasing_id().alias("row"), text_bytes().alias("_bytes"))
    scored = saved(rows.mapInArrow(run, "doc_id bigint, row bigint, n_tokens bigint, known bigint, logs double, "
                                        "score double, rare array<bigint>"), "scored")
    end = words.where(F.col("key") == _END_WORD).select("n").first()
    ends = end[0] if end else 0
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    norm = float(np.log10(total + distinct + 1)) if total or distinct else 0.0
    zero = F.lit(0)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * norm)
        .alias("base_score"), "score")
