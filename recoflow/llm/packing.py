"""Pack documents into fixed-length token sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Callable
from math import erf

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.llm.common import saved, texts_of, with_texts
from recoflow.llm.tokens import token_ids

END = 1  # id that ends each document
SLOTS = 1024  # entries of a hashed document vector
DIMENSIONS, BITS = 4, 8
_PLANES = np.random.default_rng(7).standard_normal((SLOTS, DIMENSIONS))
_SHARE = np.array([(1 + erf(x / 2 ** 0.5)) / 2 for x in np.linspace(-4, 4, 4097)])


def grid_cells(ids: list[np.ndarray]) -> np.ndarray:
    """Project each document's hashed token counts to a cell of a grid with equal shares on each axis."""
    counts = np.stack([np.bincount(x & (SLOTS - 1), minlength=SLOTS) for x in ids]).astype(float)
    counts = np.sqrt(counts)  # so that a few frequent tokens don't decide alone
    place = counts @ _PLANES / np.linalg.norm(counts, axis=1, keepdims=True)  # normal on each axis
    share = _SHARE[np.clip((place + 4) * 512, 0, 4096).astype(int)]
    return np.minimum((share * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell on the Hilbert curve through a grid of ``2 ** bits`` cells a side.

    Neighbours on the curve are neighbours in the grid.  From the highest bit down, each quadrant's
    lower bits are mirrored or swapped into the orientation of its part of the curve; a Gray code
    of the resulting bits, read across the axes, gives the place.
    """
    x = cells.T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(n):
            high = (x[axis] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= carry
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def tokenize(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(doc_id, text_key, place, n_tokens, ids) of every row; ids are little-endian 16-bit integers."""
    def prepare() -> Callable:
        def compute(texts: list[str]) -> list:
            ids = [np.append(token_ids(t, tokenizer_dir), np.uint16(END)) for t in texts]
            return [hilbert_key(grid_cells(ids)), [len(x) for x in ids], [x.astype("<u2").tobytes() for x in ids]]
        return compute
    return with_texts(texts_of(docs), prepare, "place long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Pack the tokens of all rows of ``docs`` into sequences of at most ``length`` (a power of two) tokens.

    Returns one row for each piece of a document: doc_id, start (its first token in the document), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian 16-bit token ids).  A document's
    ids end with the id 1, so null and empty texts have one token.  Null ids and repeated rows are packed like
    any others, further columns are not read, and no rows give no rows.

    Documents are ordered along a Hilbert curve through a projection of their hashed token counts, so that a
    sequence holds similar ones, and cut wherever a sequence is full.  The rest, shorter than a sequence, is
    cut into powers of two, so that no sequence needs padding.  The range sort moves only keys and token
    counts; ties on the curve are spread by row.  One total for each range places it in the whole.
    """
    spark = docs.sparkSession
    tokens = saved(tokenize(docs, tokenizer_dir).withColumn("row", F.monotonically_increasing_id()), "tokens")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = saved(tokens.select("place", "row", "n_tokens").repartitionByRange(parts, "place", "row")
                   .withColumn("range", F.spark_partition_id()), "order")
    totals = sorted(tuple(r) for r in ranges.groupBy("range").agg(F.sum("n_tokens")).collect())  # one for each range
    begins, total = [], 0
    for number, size in totals:
        begins.append((number, total))
        total += size
    begin = spark.createDataFrame(begins, "range int, begin bigint")
    before = Window.partitionBy("range").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).join(
        F.broadcast(begin), "range").select("row", (F.col("begin") + F.col("within")).alias("begin"))

    # Where each sequence of the rest begins: whole sequences first, then falling powers of two.
    whole = total // length
    tail, at = [], whole * length
    while at < total:
        tail.append(at)
        at += 1 << ((total - at).bit_length() - 1)

    def cut(begin: int, n: int) -> list[tuple[int, int, int]]:
        """(start, sequence_id, offset) of each piece of a document."""
        inner = range(-(-(begin + 1) // length) * length, min(begin + n, whole * length + 1), length)
        edges = sorted({begin, *(e for e in inner if begin < e < begin + n), *(t for t in tail if begin < t < begin + n)})
        pieces = []
        for e in edges:
            late = sum(t <= e for t in tail)
            first = tail[late - 1] if late else e // length * length
            pieces.append((e - begin, whole + late - 1 if late else e // length, e - first))
        return pieces

    def split(batches):
        import pyarrow as pa
        for batch in batches:
            found = [(i, *p, q - p[0], ids[2 * p[0]:2 * q])
                     for i, (begin, n, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("begin", "n_tokens", "ids"))))
                     for pieces in [cut(begin, n)]
                     for p, q in zip(pieces, [p[0] for p in pieces[1:]] + [n])]
            row, start, sequence, offset, size, ids = zip(*found) if found else [()] * 6
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                 batch.column("n_tokens").take(row), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.join(placed, "row").select("doc_id", "n_tokens", "ids", "begin").mapInArrow(
        split, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
               "offset bigint, ids binary")
