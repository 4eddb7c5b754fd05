"""Word and letter frequency profiling of text collections on Spark.

The library turns text lines into ranked word and letter frequency tables,
cuts the popular (top 5 %), common (middle 5 %) and rare (bottom 5 %) bands
of each ranking and renders them as a plain-text report, for a whole corpus
or for every group of it (version, object, bucket, collection, day) in one
distributed run.  Every step is a DataFrame transformation built from
Spark's own expressions.
"""

from lexprofile.functions.text import (
    DELIMITER_CLASS,
    letters_of,
    lower_text,
    strip_bom,
    tokens_of,
    words_of,
)

__all__ = [
    "DELIMITER_CLASS",
    "letters_of",
    "lower_text",
    "strip_bom",
    "tokens_of",
    "words_of",
]
