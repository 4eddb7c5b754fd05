"""From raw documents to token ids: filter, remove near duplicates, mask personal data, mix, encode.

Every stage takes the session, the documents that the stage before it kept
and the folder of the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexprofile.llm.mixing import mixed
from lexprofile.llm.personal_data import masked, with_personal_data
from lexprofile.llm.pieces import encoded_and_decoded
from lexprofile.llm.quality import with_quality
from lexprofile.llm.queries import SOURCE_WEIGHTS, tokenizer_model
from lexprofile.llm.simhash import near_duplicates
from lexprofile.llm.words import word_count
from lexprofile.session import run_folder, temporary_tables
from lexprofile.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality rules say that they are more likely poor than good."""
    return with_quality(docs).where("kept").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates(docs).where("is_first").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    text = masked(F.col("text"), F.col("personal_data"))
    return (
        with_personal_data(docs)
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    taken = mixed(docs, word_count("text"), ["doc_id"], SOURCE_WEIGHTS).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text, and whether they decode to the very same text."""
    pieces = encoded_and_decoded(spark, "text", tokenizer_model()).alias("_pieces")
    return docs.select("*", pieces).select(
        *docs.columns,
        F.col("_pieces.ids").alias("piece_ids"),
        (F.col("_pieces.decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again.

    A stage's result is removed once the next one is stored, and so are the
    tables that a stage needs on its way, so only the last result stays.
    """
    docs, earlier = read_table(spark, folder, "documents"), []
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        with temporary_tables(spark) as tables:
            tables += earlier
            stage(spark, docs, folder).write.parquet(path)
        docs, earlier = spark.read.parquet(path), [path]
    return docs
