"""Ingestion timeline: volumes and vocabulary by UTC day or hour of ``ingested_at``.

Late rows belong to the period of their own ``ingested_at``.  Cumulative
figures are running sums over the per-day table, which has one row per day
(a few hundred rows a year), so that window is tiny whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexprofile.functions.text import letter_count_of, utc_day, utc_hour_start, word_count_of
from lexprofile.operators.frequency import word_occurrences
from lexprofile.plans import sql
from lexprofile.sources.tables import read_lines, read_table


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """(day, words_to_date, vocabulary_to_date, new_words) per day with lines."""
    lines = read_lines(spark, folder, ("line_id", "ingested_at", "text")).withColumn("day", utc_day("ingested_at"))
    occ = word_occurrences(lines, ["day"])
    per_day_word = occ.groupBy("day", "word").agg(F.count(F.lit(1)).alias("_n"))
    words_per_day = per_day_word.groupBy("day").agg(F.sum("_n").alias("_words"))
    first_days = per_day_word.groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    days = lines.select("day").distinct()
    table = days.join(words_per_day, "day", "left").join(new_per_day, "day", "left")
    to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.select(
        "day",
        F.sum(F.coalesce("_words", F.lit(0))).over(to_date).cast("long").alias("words_to_date"),
        F.sum(F.coalesce("new_words", F.lit(0))).over(to_date).cast("long").alias("vocabulary_to_date"),
        F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"),
    )


def hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, word, frequency): words per UTC hour of ingestion."""
    lines = read_lines(spark, folder, ("line_id", "ingested_at", "text")).withColumn(
        "window_start", utc_hour_start("ingested_at")
    )
    return word_occurrences(lines, ["window_start"]).groupBy("window_start", "word").agg(
        F.count(F.lit(1)).alias("frequency")
    )


def daily_ingest_volume(spark: SparkSession, folder: str) -> DataFrame:
    """(day, rows, repeat_rows, lines, words, letters) per UTC day of ingestion."""
    raw = read_table(spark, folder, "text_lines", ("line_id", "ingested_at")).withColumn("day", utc_day("ingested_at"))
    rows = raw.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    lines = read_lines(spark, folder, ("line_id", "ingested_at", "text")).withColumn("day", utc_day("ingested_at"))
    per_day = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(word_count_of("text")).cast("long").alias("words"),
        F.sum(letter_count_of("text")).cast("long").alias("letters"),
    )
    out = rows.join(per_day, "day", "left")
    return out.select(
        "day",
        "rows",
        (F.col("rows") - F.coalesce("lines", F.lit(0))).alias("repeat_rows"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce("letters", F.lit(0)).cast("long").alias("letters"),
    )


_DAY = "CAST(timezone('UTC', ingested_at) AS DATE)"

VOCABULARY_GROWTH_SQL = sql.with_corpus() + f""",
d AS (SELECT DISTINCT {_DAY} AS day FROM lines),
wd AS (SELECT {_DAY} AS day, word FROM words),
fd AS (SELECT word, min(day) AS day FROM wd GROUP BY word),
per AS (SELECT d.day, (SELECT count(*) FROM wd WHERE wd.day = d.day) AS w,
               (SELECT count(*) FROM fd WHERE fd.day = d.day) AS nw FROM d)
SELECT day, sum(w) OVER (ORDER BY day)::BIGINT AS words_to_date,
       sum(nw) OVER (ORDER BY day)::BIGINT AS vocabulary_to_date, nw AS new_words
FROM per"""

HOURLY_WORD_COUNTS_SQL = sql.with_corpus() + """
SELECT date_trunc('hour', timezone('UTC', ingested_at)) AS window_start, word, count(*) AS frequency
FROM words GROUP BY 1, 2"""

DAILY_INGEST_VOLUME_SQL = sql.with_corpus() + f""",
r AS (SELECT {_DAY} AS day, count(*) AS rows, count(DISTINCT line_id) AS lines FROM text_lines GROUP BY 1),
w AS (SELECT {_DAY} AS day, count(*) AS words FROM words GROUP BY 1),
x AS (SELECT {_DAY} AS day, count(*) AS letters FROM letters GROUP BY 1)
SELECT r.day, r.rows, r.rows - r.lines AS repeat_rows, r.lines,
       coalesce(w.words, 0) AS words, coalesce(x.letters, 0) AS letters
FROM r LEFT JOIN w USING (day) LEFT JOIN x USING (day)"""
