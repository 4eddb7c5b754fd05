"""Streaming jobs: batch boundaries, restarts and repeated lines do not change the result."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from lexprofile import words_of
from lexprofile.plans import merge
from lexprofile.plans.merge import merge_lines, read_word_table
from lexprofile.plans.timeline import hourly_word_counts
from lexprofile.sources.tables import distinct_lines, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_lines(spark):
    """The odd line table cut into 6 files; copies of a line land in different files."""
    lines = read_table(spark, data_dir("odd"), "text_lines")
    root = tempfile.mkdtemp(prefix="stream-src-")
    parts = lines.withColumn("_part", F.pmod(F.xxhash64("line_id", F.rand(7)), F.lit(6)))
    paths = []
    for i in range(6):
        p = os.path.join(root, f"part-{i}")
        parts.where(F.col("_part") == i).drop("_part").write.parquet(p)
        paths.append(p)
    return lines, paths


def _feed(paths, upto, target):
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_merge_is_idempotent_and_order_free(spark):
    lines = read_table(spark, data_dir("odd"), "text_lines", ("line_id", "text", "ingested_at"))
    store = tempfile.mkdtemp(prefix="merge-")
    cut = lines.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = lines.where(F.unix_micros("ingested_at") < cut)
    late = lines.where(F.unix_micros("ingested_at") >= cut)
    for part in (late, early, early):
        merge_lines(spark, part, store)
    assert merge.last_merge(spark, store) == 2
    assert _rows(read_word_table(spark, store)) == _rows(_word_table(lines))


def test_each_day_is_merged_on_its_own_in_day_order(spark):
    folder = tempfile.mkdtemp(prefix="days-")
    rows = [(3, "c a", "2024-01-03 00:00:00"), (1, "a b", "2024-01-01 23:59:59"), (2, "a", "2024-01-02 00:00:00")]
    rows += [(4, "b", "2024-01-01 05:00:00"), (1, "a b", "2024-01-01 23:59:59"), (5, "a", None)]
    lines = spark.createDataFrame(rows, "line_id long, text string, ingested_at string")
    lines = lines.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    lines.write.parquet(f"{folder}/text_lines.parquet")
    found = merge.incremental_frequency_merge(spark, folder, f"{folder}/store")
    assert _rows(found) == _rows(_word_table(lines))
    store = merge.WordStore(spark, f"{folder}/store")
    applied = [store.applied_lines([n]).collect() for n in range(1, 5)]
    assert [sorted(r["line_id"] for r in ids) for ids in applied] == [[5], [1, 4], [2], [3]]
    merge.incremental_frequency_merge(spark, folder, f"{folder}/store")
    assert merge.last_merge(spark, f"{folder}/store") == 4


@pytest.mark.parametrize("merged_before", [False, True])
def test_merge_stopped_before_it_is_published_loses_nothing(spark, monkeypatch, merged_before):
    lines = read_table(spark, data_dir("odd"), "text_lines", ("line_id", "text", "ingested_at"))
    first = lines.where("line_id % 3 = 0")
    store = tempfile.mkdtemp(prefix="merge-")
    if merged_before:
        merge_lines(spark, first, store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(merge.WordStore, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_lines(spark, lines, store)
    assert _rows(read_word_table(spark, store)) == (_rows(_word_table(first)) if merged_before else [])
    merge_lines(spark, lines, store)
    assert _rows(read_word_table(spark, store)) == _rows(_word_table(lines))


@pytest.mark.parametrize("fold_every", [1, 2, 3])
def test_folding_the_changes_leaves_the_word_table_as_it_is(spark, monkeypatch, fold_every):
    monkeypatch.setattr(merge, "FOLD_EVERY", fold_every)
    monkeypatch.setattr(merge, "AT_ONCE", 2)
    rows = [(i, f"w{'abc'[i % 3]} all a", f"2024-01-0{1 + i // 2} 0{i}:00:00") for i in range(10)]
    lines = spark.createDataFrame(rows, "line_id long, text string, ingested_at string")
    lines = lines.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    store_dir = tempfile.mkdtemp(prefix="merge-")
    for days in ((1, 2), (3,), (2, 4, 5), (1, 5)):
        store = merge.WordStore(spark, store_dir)
        store.merge_each(
            (lines.where(F.dayofmonth("ingested_at") == day), [date(2024, 1, day)]) for day in days
        )
        assert len(store.unfolded) < fold_every
        merged = lines.where(F.dayofmonth("ingested_at").isin(*(d for d in range(1, 6) if date(2024, 1, d) in store.merges_of_day)))
        assert _rows(store.words()) == _rows(_word_table(merged))
        assert _rows(read_word_table(spark, store_dir)) == _rows(_word_table(merged))
    assert merge.last_merge(spark, store_dir) == 6


def test_merge_fails_when_its_store_cannot_be_read(spark):
    store = tempfile.mkdtemp(prefix="merge-")
    os.mkdir(f"{store}/published")
    with open(f"{store}/published/part-0.parquet", "w") as file:
        file.write("not a table")
    lines = spark.createDataFrame([(1, "a", None)], "line_id long, text string, ingested_at timestamp")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge_lines(spark, lines, store)


def _word_table(lines):
    occ = distinct_lines(lines).select("ingested_at", F.explode(words_of("text")).alias("word"))
    return occ.groupBy("word").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )
