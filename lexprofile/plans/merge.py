"""Merge newly ingested lines into a stored word table.

The store keeps each word's frequency and first and last sighting, and the ids
of the lines that every merge applied.  A merge skips lines applied before, so
merging a day again, or days in any order, gives the same table.

A merge only writes what is new: one addition with its line ids and its changes
to words.  After every ``FOLD_EVERY`` merges the changes are folded into a new
word table; in between, readers add the few open changes to the last one.
Copies of a line are equal in every column, so they fall on one UTC day, and a
merge looks for applied lines only among earlier merges of its own days.  It
costs about the same however many merges came before.

Batches of different days therefore don't depend on each other, and several are
worked on at the same time.

A merge that stops half-way loses nothing.  It counts only once its number is
published, the last thing it writes.  A rerun takes the same number and
replaces what the stopped merge left.  One program merges at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lexprofile.functions.text import utc_day
from lexprofile.operators.frequency import word_occurrences
from lexprofile.session import run_folder
from lexprofile.sources.tables import read_lines

WORD_TABLE = "word string, frequency long, first_seen_at timestamp, last_seen_at timestamp"
PUBLISHED = "merge_no long, days array<date>, folds long, folded long"
FOLD_EVERY = 30
AT_ONCE = 8

Days = Sequence[date | None]


class WordStore:
    """The stored word table under ``store_dir``; its state is read once and then kept in memory."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark = spark
        self.root = store_dir.rstrip("/")
        self.last_merge = 0
        self.folds = 0
        self.unfolded: list[int] = []
        self.merges_of_day: dict[date | None, list[int]] = {}
        rows = self._published()
        for row in rows:
            self._count(row["merge_no"], row["days"])
        if rows:
            self.folds = rows[-1]["folds"]
            self.unfolded = [n for n in self.unfolded if n > rows[-1]["folded"]]

    def _published(self) -> list:
        try:
            return self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published").orderBy("merge_no").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _count(self, merge_no: int, days: Days) -> None:
        self.last_merge = merge_no
        self.unfolded.append(merge_no)
        for day in days:
            self.merges_of_day.setdefault(day, []).append(merge_no)

    def _addition(self, merge_no: int) -> str:
        return f"{self.root}/merges/merge-{merge_no}"

    def _word_table(self, folds: int) -> str:
        """The current word table and the next one take turns in two folders."""
        return f"{self.root}/words-{folds % 2}"

    def applied_lines(self, merges: Sequence[int]) -> DataFrame:
        """(line_id) of the lines that these merges applied."""
        additions = self.spark.read.schema("line_id long").parquet(*map(self._addition, merges))
        return additions.where("line_id is not null")

    def _add(self, merge_no: int, lines: DataFrame, days: Days) -> int:
        """Write the addition of one merge: its line ids and its changes to words; returns the number of new lines."""
        new = lines.select("line_id", "text", "ingested_at").where("line_id is not null").distinct()
        earlier = sorted({n for day in days for n in self.merges_of_day.get(day, ())})
        if earlier:
            new = new.join(self.applied_lines(earlier), "line_id", "left_anti")
        seen = Observation()
        ids = new.select("line_id").observe(seen, F.count(F.lit(1)).alias("lines"))
        addition = ids.unionByName(_word_changes(new), allowMissingColumns=True)
        addition.write.mode("overwrite").parquet(self._addition(merge_no))
        return seen.get.get("lines", 0)

    def merge(self, lines: DataFrame) -> None:
        """Merge ``lines`` (line_id, text, ingested_at) into the store.

        Lines without an id of their own cannot be told apart and are passed over.
        """
        days = lines.select(utc_day("ingested_at").alias("day")).distinct().collect()
        self.merge_each([(lines, [r["day"] for r in days])])

    def merge_each(self, batches: Iterable[tuple[DataFrame, Days]]) -> None:
        """Merge batches one after another, each with the UTC days of its lines; no two may share a day."""
        for group in batched(batches, AT_ONCE):
            numbers = range(self.last_merge + 1, self.last_merge + 1 + len(group))
            with ThreadPoolExecutor(len(group)) as pool:
                new_lines = list(pool.map(lambda n, batch: self._add(n, *batch), numbers, group))
            merged = [(n, days) for n, (_, days), new in zip(numbers, group, new_lines, strict=True) if new]
            if merged:
                self._publish(merged)

    def _publish(self, merged: Sequence[tuple[int, Days]]) -> None:
        """Make merges count, after folding the open ones when there are enough of them."""
        numbers = [*self.unfolded, *(n for n, _ in merged)]
        fold = len(numbers) >= FOLD_EVERY
        if fold:
            self._words(numbers).write.mode("overwrite").parquet(self._word_table(self.folds + 1))
        folds, folded = self.folds + fold, numbers[-1] if fold else numbers[0] - 1
        rows = F.array(
            *(F.struct(F.lit(n).alias("merge_no"), F.array(*map(F.lit, days)).alias("days")) for n, days in merged)
        )
        table = self.spark.range(1, numPartitions=1).select(F.inline(rows)).select(
            F.col("merge_no").cast("long"), F.col("days").cast("array<date>"),
            F.lit(folds).cast("long").alias("folds"), F.lit(folded).cast("long").alias("folded"),
        )
        table.write.mode("append").parquet(f"{self.root}/published")
        for n, days in merged:
            self._count(n, days)
        if fold:
            self.folds, self.unfolded = folds, []

    def _words(self, merges: Sequence[int]) -> DataFrame:
        """The last word table with the changes of ``merges`` added."""
        paths = [self._addition(n) for n in merges]
        if self.folds:
            paths.append(self._word_table(self.folds))
        if not paths:
            return self.spark.createDataFrame([], WORD_TABLE)
        return _summed(self.spark.read.schema(WORD_TABLE).parquet(*paths).where("word is not null"))

    def words(self) -> DataFrame:
        """(word, frequency, first_seen_at, last_seen_at) of everything merged so far."""
        return self._words(self.unfolded)


def _summed(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(
        F.sum("frequency").alias("frequency"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def _word_changes(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines, ["ingested_at"]).groupBy("word").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )


def last_merge(spark: SparkSession, store_dir: str) -> int:
    """Number of the last complete merge; 0 when the store does not exist yet."""
    return WordStore(spark, store_dir).last_merge


def merge_lines(spark: SparkSession, lines: DataFrame, store_dir: str) -> None:
    """Merge ``lines`` (line_id, text, ingested_at) into the store under ``store_dir``."""
    WordStore(spark, store_dir).merge(lines)


def read_word_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """(word, frequency, first_seen_at, last_seen_at) of everything merged so far."""
    return WordStore(spark, store_dir).words()


def incremental_frequency_merge(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Merge ``text_lines`` into a stored table, one UTC day after another, and return the word table.

    The store is a fresh one unless ``store_dir`` names it.  Lines are first
    stored by day, so that each merge reads only its own.
    """
    store = WordStore(spark, store_dir or run_folder(spark, "word-merge"))
    lines = read_lines(spark, folder, ("line_id", "text", "ingested_at"), dedupe=False)
    lines = lines.withColumn("day", utc_day("ingested_at"))
    days_dir = run_folder(spark, "lines-by-day")
    lines.repartitionByRange("ingested_at", "line_id").write.partitionBy("day").parquet(days_dir)
    by_day = spark.read.schema(lines.schema).parquet(days_dir)
    days = [r["day"] for r in by_day.select("day").distinct().orderBy("day").collect()]
    store.merge_each((by_day.where(F.col("day").eqNullSafe(F.lit(day))), [day]) for day in days)
    return store.words()


# Reference SQL (DuckDB): the word table after every day is merged.
INCREMENTAL_FREQUENCY_MERGE_SQL = """
WITH lines AS (SELECT line_id, any_value(text) AS text, any_value(ingested_at) AS ingested_at
               FROM text_lines GROUP BY line_id),
tokens AS (SELECT ingested_at, unnest(regexp_split_to_array(lower(replace(regexp_replace(text, '^\\x{FEFF}', ''),
                  chr(304), 'i' || chr(775))), '[ \\t\\r\\n!"(),.:;?\\[\\]_{}-]+')) AS token FROM lines)
SELECT token AS word, count(*) AS frequency, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM tokens WHERE regexp_full_match(token, '[a-z]+') GROUP BY token"""
