"""Invented documents for the corpus tests: random words, with nulls, repeats and clashing columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, node string, score double"


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=draw.randint(2, 6))) for _ in range(n)]


def text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def table(spark, rows):
    """(doc_id, text) rows as a table of documents whose other columns clash with names used inside."""
    return spark.createDataFrame([(i, t, None, "s", None, None, None, None) for i, t in rows], SCHEMA)


def odd_rows():
    """Rows with null ids and texts, empty, blank, short and long texts, and repeats."""
    return [(1, None), (2, ""), (3, "  \n "), (None, "a b"), (None, None), (4, text(1, 30)), (4, text(1, 30)),
            (5, text(1, 30).upper()), (6, text(2, 9000)), (7, "one"), (8, "É é \U0001f600 x"), (4, text(3, 40))]
