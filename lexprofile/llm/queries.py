"""The operators applied to stored tables, with digests of their outputs that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.llm.language_model import fit_language_model, with_probability
from lexprofile.llm.mixing import mixed
from lexprofile.llm.neighbours import nearest_neighbours
from lexprofile.llm.personal_data import KINDS, with_personal_data
from lexprofile.llm.pieces import encoded_and_decoded, read_model
from lexprofile.llm.quality import with_quality
from lexprofile.llm.repeats import repeated_passages
from lexprofile.llm.sharding import shuffled_shards
from lexprofile.llm.simhash import near_duplicates
from lexprofile.llm.toxicity import fit_toxicity, with_toxicity
from lexprofile.llm.url_filter import UrlRule, judged
from lexprofile.llm.whitening import finite, identity_error, whitened
from lexprofile.llm.words import word_count
from lexprofile.session import stage_table
from lexprofile.sources.tables import read_table

SHARDS = 40
WHITENED = 8
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def tokenizer_model() -> bytes:
    """The BPE model in the folder that the environment variable TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the labels is held out for measuring."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    return with_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of each document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the strict spans."""
    found = with_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    strict = F.filter("personal_data", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because they lie in a passage found elsewhere too."""
    cut = repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    kept = F.when(F.col("n_removed") == 0, F.col("words_sha256")).otherwise(F.sha2("kept_text", 256))
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count and digests of each document's ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return docs.select("doc_id", encoded_and_decoded(spark, "text", tokenizer_model()).alias("pieces")).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mixed(sized, F.col("size"), ["doc_id"], SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document after a reproducible global shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = shuffled_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which written rule."""
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "confidence")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return with_quality(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id",
        *(f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "quality",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding, in steps of 1/1024, with figures on the whole table.

    ``deviation`` is exact, or null where it does not fit into a long.
    """
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    found, learned = whitened(vectors.select("vec_id", steps.alias("steps")), "steps", WHITENED)
    found = stage_table(found, "whitened-vectors")
    sums = [round(learned.rows * mean) for mean in learned.mean]
    apart = F.zip_with("steps", F.lit(sums).cast("array<long>"), lambda x, s: learned.rows * x - s)
    return found.select(
        "vec_id",
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x))).alias("deviation"),
        F.posexplode("whitened").alias("_no", "whitened"),
    ).select(
        "vec_id",
        (F.col("_no") + 1).alias("component"),
        F.lit(learned.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(learned.explained).cast("array<double>"), F.col("_no")).alias("explained"),
        F.lit(identity_error(found, "whitened", learned.axes.shape[1])).alias("identity_error"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out of training."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_language_model(docs.where(~held_out))
    return with_probability(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
