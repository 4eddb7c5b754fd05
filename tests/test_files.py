"""Text files read as lines: line endings, byte-order mark, bad bytes and file names."""

from __future__ import annotations

import os
import tempfile

import pytest

from lexprofile.plans.report import corpus_report, write_report, write_reports


def test_report_round_trip_keeps_line_order(spark):
    folder = tempfile.mkdtemp(prefix="rep-")
    lines = spark.createDataFrame([(1, "the cat and the hat"), (2, "a cat")], "line_id long, text string")
    rep = corpus_report(lines, "notes.txt")
    out = os.path.join(folder, "output-notes.txt")
    write_report(rep, out)
    write_report(rep, out)
    want = [r.line for r in rep.orderBy("line_no").collect()]
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    on_disk = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            on_disk += fh.read().split("\n")[:-1]
    assert on_disk == want


def test_text_groups_are_whole_files_that_spark_reads_back_and_replaces(spark, tmp_path):
    schema = "bucket string, report string, line_no long, line string"
    keys = ["bucket", "report"]

    def read(root):
        rows = spark.read.schema("line string, bucket string, report string").text(root).collect()
        return sorted((r["bucket"], r["report"], r["line"]) for r in rows)

    first = [("a", "output-x/y: 1%.txt", 2, "two"), ("a", "output-x/y: 1%.txt", 1, "one"), ("b", "other=[é]", 1, "")]
    second = [("a", "output-x/y: 1%.txt", 1, "new")]
    for name, written_by_spark in (("own", False), ("spark", True)):
        root = f"{tmp_path}/{name}"
        if written_by_spark:
            spark.createDataFrame(first, schema).drop("line_no").write.partitionBy(*keys).text(root)
        else:
            write_reports(spark.createDataFrame(first, schema), root, keys)
            folders = {os.path.relpath(folder, root) for folder, _, files in os.walk(root) if files}
            assert len(folders) == 2 and "bucket=a/report=output-x%2Fy%3A 1%25.txt" in folders
            with open(f"{root}/bucket=a/report=output-x%2Fy%3A 1%25.txt/part-00000.txt", "rb") as file:
                assert file.read() == b"one\ntwo\n"
        before = read(root)
        assert len(before) == 3
        write_reports(spark.createDataFrame(second, schema), root, keys)
        assert read(root) == sorted([("a", "output-x/y: 1%.txt", "new"), *(r for r in before if r[0] == "b")])
