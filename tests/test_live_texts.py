"""Studies of live texts, wording and runs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from lexprofile.plans import live_texts, report, vocabulary, wording
from lexprofile.sources import tables
from tests.conftest import data_dir


def test_the_written_index_is_looked_up_by_word(spark, tmp_path):
    live_texts.word_index(spark, data_dir("odd"), f"{tmp_path}/index")
    index = live_texts.word_index(spark, data_dir("odd"), f"{tmp_path}/index")
    row = index.orderBy("frequency", ascending=False).first()
    found = live_texts.look_up(spark, f"{tmp_path}/index", row["word"].upper()).collect()
    assert row in found and {r["word"] for r in found} == {row["word"]}


def test_changed_missing_and_extra_report_rows_do_not_match(spark):
    schema = "report string, unit string, band string, rank long, term string, frequency long"
    same = ("a", "word", "popular", 1, "the", 9)
    found = [same, ("a", "word", "rare", 7, "odd", 2), ("a", "word", "rare", 8, "more", 1)]
    expected = [same, ("a", "word", "rare", 7, "old", 2), ("b", "letter", "common", 3, "e", 4)]
    rows = report.compare_band_rows(
        spark.createDataFrame(found, schema), spark.createDataFrame(expected, schema), ["report"]
    )
    assert {(r["report"], r["rank"], r["term"], r["matches"]) for r in rows.collect()} == {
        ("a", 1, "the", True), ("a", 7, "odd", False), ("a", 8, "more", False), ("b", 3, "e", False)
    }


def _lines_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(tables, "BLOCK_LINES", 2)
    rows = [(1, 7, 1, "So so"), (2, 7, 2, None), (3, 7, 3, "..."), (4, 7, 5, "so it's on"), (5, 7, 6, "and"), (6, 7, 9, "on"), (7, 8, 1, "on")]
    return spark.createDataFrame([*rows, rows[0], rows[4]], "line_id long, version_id long, line_no long, text string")


def test_pairs_cross_lines_and_blocks(spark, monkeypatch):
    pairs = wording.word_pairs(_lines_in_small_blocks(spark, monkeypatch))
    assert sorted(map(tuple, pairs.collect())) == [("and", "on"), ("on", "and"), ("so", "so"), ("so", "so")]


def test_the_text_is_shuffled_once_for_pairs(spark, monkeypatch, capsys):
    wording.word_pairs(_lines_in_small_blocks(spark, monkeypatch)).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan and plan.count("Exchange hashpartitioning") <= 3


def test_the_index_joins_the_blocks_of_an_object(spark, monkeypatch, tmp_path):
    _lines_in_small_blocks(spark, monkeypatch).write.parquet(f"{tmp_path}/text_lines.parquet")
    objects = "SELECT 1L AS bucket_id, 'k' AS object_key, 7L AS version_id, 1 AS version_no, false AS is_delete_marker, now() AS uploaded_at"
    spark.sql(objects).write.parquet(f"{tmp_path}/text_objects.parquet")
    index = live_texts.index_words(spark, str(tmp_path))
    found = {r["word"]: (r["frequency"], r["line_nos"]) for r in index.collect()}
    assert found == {"so": (3, [1, 5]), "on": (2, [5, 9]), "and": (1, [6])}
