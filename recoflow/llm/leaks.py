"""Find benchmark passages in documents with spaced seeds that tolerate changed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import slices, text_hash
from recoflow.llm.words import PUNCTUATION, Words, hash_words, mix

#: Words of a seed that must agree (1); those that may differ (0).
MASKS = ("11011011", "11100111", "10111101", "11111100")
_FILTER_BITS = 22
_STEP = 1 << 20  # hits or words compared at once, which bounds memory


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the kept words of ``mask`` at every place where it fits in a text, with those places."""
    hashes, first = words
    span = len(mask)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + span <= first[text + 1])
    total = np.zeros(max(0, len(hashes) - span + 1), dtype=np.uint64)
    for k in (i for i, kept in enumerate(mask) if kept == "1"):
        total += hashes[k:k + len(total)] * np.uint64(2 * k + 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return mix(total[at]), at


def best_runs(same: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run with the highest score in each part of ``same``: start in the part, length, matches.

    A match scores +1, a changed word -2.  Part ``i`` is ``same[first[i]:first[i + 1]]``.  All parts
    are searched at once: running sums of later parts lie so much lower that each part starts a new
    minimum.
    """
    parts, lengths = np.arange(len(first) - 1), np.diff(first)
    part, begin = np.repeat(parts, lengths + 1), first[:-1] + parts  # each part has a sum before its first word
    inner = np.ones(len(part), dtype=bool)
    inner[begin] = False
    gains, equal = np.zeros((2, len(part)), dtype=np.int64)
    gains[inner], equal[inner] = np.where(same, 1, -2), same
    sums, equal = np.cumsum(gains), np.cumsum(equal)
    sums -= sums[begin][part] + part * (4 * int(lengths.max(initial=0)) + 4)
    low = np.minimum.accumulate(sums)
    lower = np.append(True, sums[1:] < low[:-1])
    lowest = np.maximum.accumulate(np.where(lower, np.arange(len(part)), 0))
    rise = sums - low
    at = np.flatnonzero(rise == np.maximum.reduceat(rise, begin)[part]) if len(part) else lowest
    end = at[np.searchsorted(part[at], parts)]
    start = lowest[end]
    return start - begin, end - start, equal[end] - equal[start]


def _ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (n[0] numbers), then those from begin[1] on, and so on."""
    return np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive slices of ``sizes`` that add up to about ``_STEP`` each."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // _STEP, prepend=0, append=-1))
    for at, to in zip([0, *edges], edges):
        if to > at:
            yield slice(at, to)


class Passages:
    """Seeds of a bounded block of benchmark items, sorted for look-up."""

    def __init__(self, ids: list[int | None], texts: list[bytes], least_words: int):
        self.ids, self.least = ids, least_words
        self.words = hash_words(pa.array(texts, pa.binary()), PUNCTUATION)
        self.sizes = np.diff(self.words.first)
        item = np.repeat(np.arange(len(ids)), self.sizes)
        short = sorted({int(n) for n in self.sizes if 0 < n < len(MASKS[0])})
        self.seeds = []
        for mask in (*MASKS, *("1" * n for n in short)):
            found, at = seeds(self.words, mask)
            if mask not in MASKS:  # a short item has to be there as a whole
                whole = self.sizes[item[at]] == len(mask)
                found, at = found[whole], at[whole]
            order = np.argsort(found, kind="stable")
            table = np.zeros(1 << _FILTER_BITS, dtype=bool)
            table[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, found[order], at[order], item[at[order]], table))

    def hits(self, docs: Words) -> Iterator[np.ndarray]:
        """Distinct (text, item, place of the item's first word relative to the text's first), some texts at a time."""
        text = np.repeat(np.arange(len(docs.first) - 1), np.diff(docs.first))
        looked = []
        load = np.zeros(len(docs.first) - 1, dtype=np.int64)
        for mask, known, _, _, table in self.seeds:
            hashed, place = seeds(docs, mask)
            maybe = np.flatnonzero(table[hashed >> np.uint64(64 - _FILTER_BITS)])
            hashed, place = hashed[maybe], place[maybe]
            low, high = np.searchsorted(known, hashed), np.searchsorted(known, hashed, side="right")
            real = high > low
            looked.append((place[real], low[real], (high - low)[real]))
            np.add.at(load, text[place[real]], (high - low)[real])
        span = int(np.diff(docs.first).max(initial=0) + self.sizes.max(initial=0)) + 1
        most = int(self.sizes.max(initial=0))
        for some in _steps(load):
            keys = []
            for (place, low, n), (_, _, at, item, _) in zip(looked, self.seeds):
                own = slice(*np.searchsorted(place, docs.first[[some.start, some.stop]]))
                row, where = _ranges(low[own], n[own]), np.repeat(place[own], n[own])
                doc = text[where]
                shift = where - docs.first[doc] - (at[row] - self.words.first[item[row]])
                keys.append(np.unique((doc * len(self.ids) + item[row]) * span + shift + most))
            keys = np.unique(np.concatenate(keys))
            pair, shift = keys // span, keys % span - most
            if len(keys):
                yield np.column_stack([pair // len(self.ids), pair % len(self.ids), shift])

    def overlaps(self, docs: Words) -> np.ndarray:
        """Verified (text, item, first word in the text, words, equal words), the best for each pair."""
        found = [np.zeros((0, 5), dtype=np.int64)]
        for hits in self.hits(docs):
            checked = []
            doc, item, shift = hits.T
            low, high = np.maximum(0, -shift), np.minimum(self.sizes[item], np.diff(docs.first)[doc] - shift)
            for some in _steps(high - low):
                n = (high - low)[some]
                same = (docs.hashes[_ranges((docs.first[doc] + low + shift)[some], n)]
                        == self.words.hashes[_ranges((self.words.first[item] + low)[some], n)])
                start, length, equal = best_runs(same, np.append(0, np.cumsum(n)))
                rows = np.column_stack([doc[some], item[some], (low + shift)[some] + start, length, equal])
                checked.append(rows[equal >= np.minimum(self.least, self.sizes[item[some]])])
            rows = np.concatenate(checked)
            rows = rows[np.lexsort((-rows[:, 4], rows[:, 1], rows[:, 0]))]
            new = np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1)
            found.append(rows[new])
        return np.concatenate(found)


def _lowered() -> Column:
    """The text in lower case, letters of all scripts included, as UTF-8 bytes; null as empty."""
    return F.lower(F.coalesce("text", F.lit(""))).cast("binary")


def _scan(passages: Callable[[], Passages]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_bytes")):
            doc, item, *rest = passages().overlaps(hash_words(batch.column("_bytes"), PUNCTUATION)).T
            rows = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), pa.array([passages().ids[i] for i in item], pa.int64()),
                 *map(pa.array, rest), batch.column("text_key").take(rows)],
                names=["doc_id", "item_id", "start_word", "n_words", "n_equal", "text_key"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13,
               block_words: int = 1_000_000) -> DataFrame:
    """Find documents that hold a passage of a benchmark item, even with some words changed.

    Returns one row for each document and item: doc_id, item_id, start_word, n_words (length of the
    overlap), n_equal (words that agree) and text_key.  Clean documents have no row.  An overlap
    scores 1 for an equal word and -2 for a changed one, and needs ``least_words`` equal words, or the
    whole item if that is shorter; an item of fewer words than a seed (8) allows no change.  Words are
    runs of letters, digits and non-ASCII characters, in lower case.  Null and empty texts match
    nothing; null ids are returned as such; repeated rows each give their rows.  Further columns are
    not read, and an empty table on either side gives no rows.

    Each seed hashes the words that a fixed mask keeps, at every place of every text.  The benchmark is
    looked up in blocks of about ``block_words`` words, so what a task holds is bounded; a benchmark of
    one block needs one pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), _lowered().alias("_bytes"))
    size = items.agg(F.coalesce(F.sum(F.length("_bytes")), F.lit(0))).first()[0]
    blocks = 1 + size // (6 * block_words)  # a word and its gap take six bytes or so
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_key"),
                       _lowered().alias("_bytes"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "_bytes"), F.lit(blocks)) == block).distinct().collect()
        passages = spark.sparkContext.broadcast(
            Passages([r[0] for r in own], [bytes(r[1]) for r in own], least_words))
        part = rows.mapInArrow(_scan(lambda passages=passages: passages.value),
                               "doc_id bigint, item_id bigint, start_word bigint, n_words bigint, "
                               "n_equal bigint, text_key bigint")
        found = part if found is None else found.unionByName(part)
    return found
