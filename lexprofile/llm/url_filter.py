"""Allow or block URLs by written rules, and by rules mined from the URLs that those decide.

A written rule names a host and the beginning of a path.  The URLs it fits are
labelled examples, and Spark's FP-growth finds the combinations of host and path
tokens that occur often enough and nearly always with the same verdict.  A
combination is dropped when a part of it is as reliable.  What is left is
indexed by each combination's rarest token and decides the URLs that no written
rule fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexprofile.llm.columns import carried, restored
from lexprofile.session import stage_table

VERDICTS = ("allow", "block")


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the path, in small letters; empty without one."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule.host}")) & F.startswith(path, F.lit(rule.path))
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted different tokens of a URL: parts of its host and path; numbers are all alike."""

    def parts(text: Column, mark: str) -> Column:
        words = F.regexp_extract_all(F.regexp_replace(text, "[0-9]+", "0"), F.lit("[^/._-]+"), 0)
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))

    return F.array_sort(F.array_distinct(F.concat(parts(host, "@"), parts(path, "/"))))


def fitting_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``tokens`` with the mined rules that fit: it has a token for each of their needs."""
    rarest = F.element_at("tokens_for", F.array_position("needs", F.col("rarest")).cast("int"))
    return (
        tokens.withColumn("_token", F.explode("tokens"))
        .join(rules.withColumn("_token", F.explode(rarest)).drop("rarest"), "_token")
        .where(F.forall("tokens_for", lambda same: F.arrays_overlap(same, "tokens")))
        .drop("_token")
    )


def merged_tokens(labelled: DataFrame, least: int) -> DataFrame:
    """(item, tokens): the tokens with ``least`` URLs of one verdict, those of the very same URLs as one item.

    Tokens that always come together would multiply the combinations without
    telling more.  An item has the name of its first token.  How many there are
    depends on the length of URLs, not on their number.
    """
    urls = labelled.groupBy("tokens").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS))
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "tokens")).alias(f"mark_{seed}") for seed in (1, 2)]
    return (
        urls.select("*", F.explode("tokens").alias("token"))
        .groupBy("token").agg(*(F.sum(v).alias(v) for v in VERDICTS), *marks)
        .where(F.greatest(*VERDICTS) >= least)
        .groupBy(*VERDICTS, "mark_1", "mark_2")
        .agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
        .select("item", "tokens")
    )


def mined_rules(labelled: DataFrame, least_support: float, least_confidence: float) -> DataFrame:
    """(rarest, needs, mined, confidence, support, tokens_for) from (``tokens``, ``verdict``) rows, one for each URL.

    ``needs`` are items of ``merged_tokens``, and ``tokens_for`` has the tokens
    that stand for each.  URLs with equal tokens all count, so a host weighs as
    much as it has pages.
    """
    total = labelled.count()
    least = max(1, math.ceil(least_support * total))
    items = stage_table(merged_tokens(labelled, least), "url-items")
    names = [r["item"] for r in items.select("item").collect()]
    # No token begins like a verdict's item.
    baskets = labelled.select(
        F.concat(F.filter("tokens", lambda t: t.isin(names)), F.array(F.concat(F.lit("="), "verdict"))).alias("items")
    )
    growth = FPGrowth(minSupport=(least - 0.5) / max(1, total), minConfidence=least_confidence)
    model = growth.fit(stage_table(baskets, "url-baskets"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("rarest"), "freq")
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("="))).select(
        F.array_sort("antecedent").alias("needs"),
        F.substring(F.col("consequent")[0], 2, 9).alias("mined"),
        "confidence",
        "support",
    )
    rule = ["needs", "mined", "confidence", "support"]
    rarest = (
        rules.select("*", F.posexplode("needs").alias("_no", "rarest"))
        .join(single, "rarest")
        .join(items.withColumnRenamed("item", "rarest"), "rarest")
        .groupBy(*rule)
        .agg(
            F.min_by("rarest", F.struct("freq", "rarest")).alias("rarest"),
            F.transform(F.array_sort(F.collect_list(F.struct("_no", "tokens"))), lambda x: x["tokens"]).alias("tokens_for"),
        )
    )
    rarest = stage_table(rarest, "url-rules")
    parts = rarest.select(
        "rarest", "needs", F.transform("needs", lambda t: F.array(t)).alias("tokens_for"),
        F.col("confidence").alias("_as_sure"), F.col("mined").alias("_mined"),
    )
    implied = (
        fitting_rules(rarest.select(F.col("needs").alias("tokens"), "mined", "confidence"), parts)
        .where((F.size("needs") < F.size("tokens")) & F.expr("_mined = mined and _as_sure >= confidence"))
        .select(F.col("tokens").alias("needs"), "mined")
    )
    return rarest.join(implied, ["needs", "mined"], "left_anti")


def judged(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    least_support: float = 0.01,
    least_confidence: float = 0.9,
    otherwise: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to every page.

    ``rule`` is the written rule that fits, the longest of several; else it is
    null and the most confident mined rule gives the verdict, or ``otherwise``
    where none fits.  ``confidence`` is that of the mined rule, else null.  Null
    URLs and URLs without ``://`` have an empty host and path.  URLs with the
    same tokens are judged once.
    """
    split = (
        pages.select(carried(pages), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
        .withColumn("_written", written_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_tokens", url_tokens(F.col("host"), F.col("path")))
    )
    labelled = split.where("_written is not null").select(F.col("_tokens").alias("tokens"), "_written.verdict")
    mined = mined_rules(labelled, least_support, least_confidence)
    open_urls = split.where("_written is null").select(F.col("_tokens").alias("tokens")).distinct()
    best = Window.partitionBy("tokens").orderBy(F.desc("confidence"), F.desc("support"), "needs", "mined")
    decided = stage_table(
        fitting_rules(open_urls, mined)
        .withColumn("_n", F.row_number().over(best))
        .where("_n = 1")
        .select(F.col("tokens").alias("_tokens"), "mined", "confidence"),
        "url-verdicts",
    )
    return restored(
        split.join(decided, "_tokens", "left")
        .withColumn("rule", F.col("_written.rule"))
        .withColumn("verdict", F.coalesce("_written.verdict", "mined", F.lit(otherwise)))
        .withColumn("confidence", F.when(F.col("_written").isNull(), F.col("confidence"))),
        ["host", "path", "rule", "verdict", "confidence"],
    )
