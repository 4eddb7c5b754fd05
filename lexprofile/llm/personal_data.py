"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (number ranges, digit counts, check digits) find
most of it, and what they find always counts.  Looser patterns propose further
spans: masked e-mail addresses, IPv6 addresses, mistyped card numbers and
phone numbers without a country code.

Three labelers vote on every span: the pattern it came from, a gazetteer
(known top-level domains, card issuers, reserved address ranges, area codes)
and the words before it.  Expectation maximisation estimates from all
documents how reliable each labeler is.  The resulting probabilities train a
naive Bayes classifier on a span's pattern and the word before it, and loose
spans are added when it finds them more likely personal than not.

Everything runs as Spark expressions; only a table of counts of bounded size
comes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.arrays import let, running, text_between, text_chunks
from lexprofile.llm.weak_labels import estimate
from lexprofile.session import stage_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# Each pattern begins where a run of its characters begins, or where the last match ended, and
# never gives back characters, so a search takes time in proportion to the text.
STRICT = {
    "email": rf"{LOCAL}(?:(?<!{LOCAL}{{2}})|(?<=\G.)){LOCAL}*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++ ?[(\[{{](?i:at)[)\]}}] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[{{](?i:dot)[)\]}}]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9][ -]?)[0-9]{4}(?:[ -][0-9]{4}){3}(?![ -]?[0-9])",
    "phone": r"(?<![0-9+][ ().-]{0,2})\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[.-][0-9]{4}(?![ .-]?[0-9])",
}
# What every match of a kind's patterns has in it, strict or loose, to pass over most texts quickly.
NEEDED = {
    "email": r"[@(\[{]",
    "ip": r"[0-9]\.|[0-9A-Fa-f]:",
    "card": "[0-9][ -]?[0-9]",
    "phone": r"\+[0-9]|[0-9]{3}",
}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"
GAZETTEER = {
    "email": (r"(?i)[.\])} ](?:com|org|net|edu|gov|info|io|[a-z]{2})\z", r"(?i)\.(?:png|jpe?g|gif|local|invalid)\z"),
    "ip": (r"\A[1-9]", r"\A(?:0|127|255)\."),
    "card": (r"\A(?:4|5[1-5]|2[2-7]|3[47]|6)", r"\A[0179]"),
    "phone": (r"\A(?:\+[1-9]|\(?[2-9])", r"\A(?:\+0|\(?[01])"),
}
CUES = (
    r"(?i)(?:mail|contact|write|reach|call|phone|tel|mobile|fax|card|visa|credit|pay|server|host|address|from)\W*\z",
    r"(?i)(?:version|isbn|issn|order|invoice|item|section|chapter|page|figure)\W*\z",
)
BEFORE = 24
WORD_BUCKETS = 64


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """Whether the digits, of which there must be at least one, have a valid check digit."""
    digits = F.reverse(_digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"\A{PART}(?:\.{PART}){{3}}\z")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(14, 19), _passes_luhn(match)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


SPAN = "struct<start:int,kind_no:int,end:int,kind:string,strict:boolean,match:string,before:string>"


def _spans(text: Column, kind: str, strict: bool) -> Column:
    """All valid matches of a pattern as ``SPAN`` structs; positions in code points.

    Splitting at the pattern gives the text between matches, and with the
    matches' own lengths each one's position.
    """
    pattern = F.lit(pattern_of(kind, strict))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))

        def at_ends(ends: Column) -> Column:
            return F.transform(
                pairs,
                lambda p, i: F.struct(
                    (F.get(ends, i) - F.length(p["match"])).alias("start"),
                    F.lit(KINDS.index(kind)).alias("kind_no"), F.get(ends, i).alias("end"),
                    F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), p["match"].alias("match"),
                    F.right(p["gap"], F.lit(BEFORE)).alias("before"),
                ).cast(SPAN),
            )

        return let(running(lengths, lambda x, y: x + y), at_ends)

    spans = let(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), placed)
    valid = F.filter(
        spans, lambda s: s["match"].isNotNull() & (_is_valid(kind, s["match"]) if strict else F.lit(True))
    )
    return F.when(text.rlike(NEEDED[kind]) & text.rlike(pattern_of(kind, strict)), valid).otherwise(none)


def pattern_of(kind: str, strict: bool) -> str:
    return (STRICT if strict else LOOSE)[kind]


def _votes(span: Column) -> list[Column]:
    """Votes of pattern, gazetteer and context on whether a span is personal data."""
    known = F.lit(0)
    for kind, (good, bad) in GAZETTEER.items():
        vote = F.when(span["match"].rlike(bad), -1).when(span["match"].rlike(good), 1).otherwise(0)
        known = F.when(span["kind"] == kind, vote).otherwise(known)
    context = F.when(span["before"].rlike(CUES[1]), -1).when(span["before"].rlike(CUES[0]), 1).otherwise(0)
    return [span["strict"].cast("int"), known, context]


def _word_bucket(span: Column) -> Column:
    word = F.regexp_extract(F.lower(span["before"]), r"(\w+)\W*\z", 1)
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def _pattern_no(span: Column) -> Column:
    return 2 * span["kind_no"] + span["strict"].cast("int")


@dataclass
class SpanClassifier:
    """Log-odds that a span is personal data: ``patterns`` by its pattern plus ``words`` by the word before."""

    patterns: list[float]
    words: list[float]

    def is_personal(self, span: Column) -> Column:
        by_pattern = F.get(F.array(*map(F.lit, self.patterns)), _pattern_no(span))
        return by_pattern + F.get(F.array(*map(F.lit, self.words)), _word_bucket(span)) > 0


def _without_overlaps(loose: Column, strict: Column) -> Column:
    """The loose spans that overlap no strict one.

    Strict spans by start and loose ones by end, in one order: a loose span is
    free when none of the strict ones before it reaches beyond its start.
    """
    ends = F.transform(
        loose, lambda x: F.struct(x["end"].alias("at"), F.lit(-1).alias("reach"), x.alias("loose"))
    )
    starts = F.transform(
        strict,
        lambda y: F.struct(y["start"].alias("at"), y["end"].alias("reach"), F.lit(None).cast(SPAN).alias("loose")),
    )

    def free(events: Column) -> Column:
        reached = running(F.transform(events, lambda e: e["reach"]), F.greatest)
        kept = let(
            reached,
            lambda reached: F.transform(
                events, lambda e, i: F.when(F.get(reached, i) <= e["loose"]["start"], e["loose"])
            ),
        )
        return F.filter(kept, lambda x: x.isNotNull())

    return F.when(F.size(loose) == 0, loose).otherwise(let(F.array_sort(F.concat(ends, starts)), free))


def candidate_spans(text: Column) -> Column:
    """Strict spans of every kind, and loose ones that overlap none of them, by start and kind."""
    strict = F.concat(*(_spans(text, kind, True) for kind in KINDS))
    loose = F.concat(*(_spans(text, kind, False) for kind in KINDS))
    return let(
        F.struct(strict.alias("strict"), loose.alias("loose")),
        lambda found: F.array_sort(
            F.concat(found["strict"], _without_overlaps(found["loose"], found["strict"]))
        ),
    )


def fit_classifier(docs: DataFrame, spans: str) -> SpanClassifier:
    """Train on the candidate spans of all documents; without any, patterns decide alone."""
    span = F.col("span")
    counted = (
        docs.select(F.explode(spans).alias("span"))
        .groupBy(F.array(*_votes(span), _pattern_no(span), _word_bucket(span)).alias("key"))
        .count()
        .collect()
    )
    keys = np.array([r["key"] for r in counted], dtype=int).reshape(len(counted), 5)
    rows = np.array([r["count"] for r in counted], dtype=float)
    truth = estimate(keys[:, :3], rows, prior_yes=0.5)[1]

    def log_odds(column: np.ndarray, size: int) -> np.ndarray:
        yes, no = (np.bincount(column, rows * p, size) + 1 for p in (truth, 1 - truth))
        return np.log(yes / no)

    overall = np.log(((rows * truth).sum() + 1) / ((rows * (1 - truth)).sum() + 1))
    patterns = log_odds(keys[:, 3], 2 * len(KINDS))
    words = log_odds(keys[:, 4], WORD_BUCKETS)
    seen = np.bincount(keys[:, 4], rows, WORD_BUCKETS) > 0
    return SpanClassifier(patterns.tolist(), np.where(seen, words - overall, 0.0).tolist())


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of (start, end, kind, strict) by start and kind.

    Positions count code points, ends are exclusive.  Null and empty texts
    have an empty array.  The documents are stored once with what the patterns
    find, as both the training and the result need it.
    """
    spans = candidate_spans(F.coalesce(F.col(text), F.lit("")))
    found = stage_table(docs.drop("personal_data").withColumn("_spans", spans), "personal-data")
    classifier = fit_classifier(found, "_spans")
    kept = F.filter("_spans", lambda s: s["strict"] | classifier.is_personal(s))
    return found.withColumn(
        "personal_data",
        F.transform(kept, lambda s: F.struct(s["start"], s["end"], s["kind"], s["strict"])),
    ).drop("_spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one.

    ``spans`` are in order of their start, as ``with_personal_data`` gives them.
    """

    def joined(chunks: Column, reached: Column) -> Column:
        def before(i: Column) -> Column:
            return F.coalesce(F.get(reached, i - 1), F.lit(0))

        pieces = F.transform(
            spans,
            lambda s, i: F.when(
                s["start"] >= before(i),
                F.concat(text_between(chunks, before(i), s["start"]), F.lit("<"), s["kind"], F.lit(">")),
            ),
        )
        rest = text_between(chunks, before(F.size(spans)), F.length(text))
        return F.array_join(F.concat(pieces, F.array(rest)), "")

    both = F.struct(
        text_chunks(text).alias("chunks"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reached")
    )
    return F.when(F.size(spans) > 0, let(both, lambda b: joined(b["chunks"], b["reached"]))).otherwise(text)
