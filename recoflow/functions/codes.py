"""Numeric codes for the categorical weather words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that code to 1 and to 2, compared after lower-casing and removing double
# quotes (no trimming).  Anything containing "yes" codes to 0, everything else 3.
CODE_ONE_WORDS = ("sunny", "hot", "strong", "no", "high")
CODE_TWO_WORDS = ("overcast", "mild", "normal", "weak")
YES_WORD = "yes"
OTHER_CODE = 3


def category_code(col: Column, one_words=CODE_ONE_WORDS, two_words=CODE_TWO_WORDS,
                  yes_word: str = YES_WORD) -> Column:
    """Code one categorical field; null counts as the empty string."""
    v = F.replace(F.lower(F.coalesce(col, F.lit(""))), F.lit('"'), F.lit(""))
    return (F.when(v.isin(*one_words), F.lit(1))
            .when(v.isin(*two_words), F.lit(2))
            .when(v.contains(yes_word), F.lit(0))
            .otherwise(F.lit(OTHER_CODE)))
