"""Column expressions for the profiler's tokenizer.

Words: the text is lower-cased (Unicode default mapping), split at every run
of the delimiter characters below, and a token counts as a word only when it
consists solely of the characters a-z.  Any other token (``don't``, ``r2d2``,
``café``) is dropped whole, never cleaned.

Letters: every character a-z of the lower-cased raw text, so tokens that are
not words still contribute letters.

All functions return Spark ``Column`` expressions, so they run inside the JVM
under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter characters: space, tab, CR, LF and the marks
# ! " ( ) , - . : ; ? [ ] _ { }
DELIMITER_CHARS = " \t\r\n!\"(),-.:;?[]_{}"

# The same set as a Java regex character class ('-' last, brackets escaped).
DELIMITER_CLASS = '[ \\t\\r\\n!"(),.:;?\\[\\]_{}-]'
NON_DELIMITER_CLASS = '[^ \\t\\r\\n!"(),.:;?\\[\\]_{}-]'

# A token that is a word: only a-z from start to end of the token.
WORD_PATTERN = "\\A[a-z]+\\z"

# A word found directly in the text: a run of a-z bounded on both sides by a
# delimiter or the edge of the text.  Equivalent to splitting at the
# delimiters and keeping tokens of only a-z, in one regex pass.
WORD_IN_TEXT_PATTERN = (
    "(?<!" + NON_DELIMITER_CLASS + ")[a-z]++(?!" + NON_DELIMITER_CLASS + ")"
)

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(text), "^\ufeff", "")


def lower_text(text: Column | str) -> Column:
    """Lower-case with the default Unicode mapping (Spark's ``lower``)."""
    return F.lower(_col(text))


def tokens_of(text: Column | str) -> Column:
    """Array of the non-empty tokens of already lower-cased text."""
    parts = F.split(_col(text), DELIMITER_CLASS + "+")
    return F.filter(parts, lambda t: t != F.lit(""))


def is_word(token: Column | str) -> Column:
    """True when a token consists only of a-z."""
    return _col(token).rlike(WORD_PATTERN)


def words_of(text: Column | str) -> Column:
    """Array of the words of raw text: BOM removed, lower-cased, split, filtered."""
    return F.regexp_extract_all(
        lower_text(strip_bom(text)), F.lit(WORD_IN_TEXT_PATTERN), 0
    )


def letters_of(text: Column | str) -> Column:
    """Array of every a-z character of the lower-cased raw text."""
    return F.regexp_extract_all(lower_text(text), F.lit("[a-z]"), 0)


def letter_runs_of(text: Column | str) -> Column:
    """Array of the maximal runs of a-z in the lower-cased raw text."""
    return F.regexp_extract_all(lower_text(text), F.lit("[a-z]+"), 0)


def word_count_of(text: Column | str) -> Column:
    """Number of words in a text; 0 for null text."""
    return F.coalesce(F.array_size(words_of(text)), F.lit(0)).cast("long")


def letter_count_of(text: Column | str) -> Column:
    """Number of a-z characters in the lower-cased text; 0 for null text."""
    lowered = lower_text(text)
    return F.coalesce(
        F.length(lowered) - F.length(F.regexp_replace(lowered, "[a-z]", "")),
        F.lit(0),
    ).cast("long")


def tidy_label(label: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case a label.

    A null label, or one that is empty after trimming, becomes null.
    """
    tidy = F.lower(F.trim(F.regexp_replace(_col(label), "\\s+", " ")))
    return F.when(tidy == F.lit(""), F.lit(None).cast("string")).otherwise(tidy)


def split_line_breaks(text: Column | str) -> Column:
    """Split text into pieces at CR LF, lone CR and LF.

    A trailing break yields no extra empty piece; text without a break gives
    one piece (the empty string gives one empty piece).
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, "(\\r\\n|\\r|\\n)\\z", "")
    return F.split(trimmed, "\\r\\n|\\r|\\n", -1)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
