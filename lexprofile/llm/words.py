"""What counts as a word for the training-data operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  In UTF-8 those are exactly the bytes at which
``bytes.split()`` splits, so Python code works on the encoded text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(text: Column | str) -> Column:
    """The text in UTF-8; null text gives no bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 for null text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
