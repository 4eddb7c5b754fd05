"""The text report: layout, table widths, empty bands and long cells."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Row

from lexprofile.plans import report

# Four made-up lines whose counts give the report below: 17 words (7
# distinct) and 11 distinct letters.
SAMPLE_LINES = [
    "AB ab, ab. ab-ab (ab) ab!",
    "bee;bee:bee abcd_abcd",
    '[qqq] {qqq} "q" qq? bcd',
    "cd5 fgh'ij",
]

# The report the original job printed for such a file, rare letters cut at
# the distinct word count.
EXPECTED_CAPPED = """---------------------------------------------------------------------------------------------
Output for sample-e.txt
---------------------------------------------------------------------------------------------
('total number of words=', 17)
('total number of distinct words=', 7)
('popular_threshold_word=', 1.0)
('common_threshold_l_word=', 3.0)
('common_threshold_u_word=', 4.0)
('rare_threshold_word=', 6.0)
---------------------------------------------------------------------------------------------

Popular Words
+----+----+---------+
|Rank|Word|Frequency|
+----+----+---------+
|   1|  ab|        7|
+----+----+---------+

Common Words
+----+----+---------+
|Rank|Word|Frequency|
+----+----+---------+
|   3|abcd|        2|
|   4| qqq|        2|
+----+----+---------+

Rare Words
+----+----+---------+
|Rank|Word|Frequency|
+----+----+---------+
|   6|   q|        1|
|   7|  qq|        1|
+----+----+---------+


---------------------------------------------------------------------------------------------
('total number of distinct letters=', 11)
('popular_threshold_letter=', 1.0)
('common_threshold_l_letter=', 5.0)
('common_threshold_u_letter=', 6.0)
('rare_threshold_letter=', 10.0)
---------------------------------------------------------------------------------------------

Popular Letters
+----+------+---------+
|Rank|Letter|Frequency|
+----+------+---------+
|   1|     b|       13|
+----+------+---------+

Common Letters
+----+------+---------+
|Rank|Letter|Frequency|
+----+------+---------+
|   5|     c|        4|
|   6|     d|        4|
+----+------+---------+

Rare Letters
+----+------+---------+
|Rank|Letter|Frequency|
+----+------+---------+
+----+------+---------+

---------------------------------------------------------------------------------------------"""


def _lines_df(spark, texts):
    return spark.createDataFrame([Row(line_id=i, text=t) for i, t in enumerate(texts)], "line_id long, text string")


def _render(spark, texts, cap, title="sample-e.txt"):
    rep = report.corpus_report(_lines_df(spark, texts), title, cap_rare_letters_at_vocabulary=cap)
    rows = rep.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


def test_sample_report_with_vocabulary_cap(spark):
    assert _render(spark, SAMPLE_LINES, cap=True) == EXPECTED_CAPPED.split("\n")


def test_sample_report_uncapped_adds_rare_letters(spark):
    got = _render(spark, SAMPLE_LINES, cap=False)
    assert len(got) == 67
    assert got[-5:-2] == ["|  10|     i|        1|", "|  11|     j|        1|", "+----+------+---------+"]


def test_empty_corpus_report_has_57_lines(spark):
    got = _render(spark, [], cap=False, title="empty")
    assert len(got) == 57
    assert "('total number of words=', 0)" in got
    assert got.count("+----+----+---------+") == 9


def test_long_word_cell_is_cut_in_report(spark):
    word = "x" * 101
    got = _render(spark, [word], cap=False)
    cell = "x" * 97 + "..."
    assert any(cell in line for line in got)
    assert not any(word in line for line in got)


def test_band_table_widths_per_table(spark):
    lines = _lines_df(spark, ["aaaaaaaaaaaa b b b c"])
    bands, bounds, _ = report.profile_for_report(lines)
    tables = report.table_lines(bands, bounds).where("unit = 'word' AND band = 'popular'").orderBy("pos").collect()
    assert [r.line for r in tables] == [
        "+----+----+---------+",
        "|Rank|Word|Frequency|",
        "+----+----+---------+",
        "|   1|   b|        3|",
        "+----+----+---------+",
    ]


def _write_store(spark, root, objects, lines):
    """A tiny store of two buckets as Parquet tables under ``root``."""
    from datetime import datetime

    t0 = datetime(2026, 1, 1)
    spark.createDataFrame(
        [(1, "notes-a", "z1", "Enabled", t0), (2, "notes-b", "z2", None, t0)],
        "bucket_id long, bucket_name string, zone string, versioning string, created_at timestamp",
    ).write.mode("overwrite").parquet(f"{root}/store_buckets.parquet")
    spark.createDataFrame(
        [(vid, b, key, no, t0, dm) for vid, b, key, no, dm in objects],
        "version_id long, bucket_id long, object_key string, version_no int, uploaded_at timestamp,"
        " is_delete_marker boolean",
    ).write.mode("overwrite").parquet(f"{root}/text_objects.parquet")
    spark.createDataFrame(
        [(lid, vid, no, text, t0) for lid, vid, no, text in lines],
        "line_id long, version_id long, line_no long, text string, ingested_at timestamp",
    ).write.mode("overwrite").parquet(f"{root}/text_lines.parquet")


def test_all_object_reports_match_single_reports(spark, scratch_dir):
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    # Made-up objects: 'a.txt' has two versions, 'gone.txt' ends in a delete
    # marker, 'dir/with space' is live without lines; line 3 is delivered twice.
    objects = [
        (10, 1, "a.txt", 1, False),
        (11, 1, "a.txt", 2, False),
        (20, 1, "gone.txt", 1, False),
        (21, 1, "gone.txt", 2, True),
        (30, 2, "dir/with space", 1, False),
        (40, 2, "b.TXT", 1, False),
    ]
    lines = [
        (1, 10, 1, "old words only"),
        (2, 11, 1, "the cat and the hat"),
        (3, 11, 2, "\ufeffthe end"),
        (3, 11, 2, "\ufeffthe end"),
        (4, 20, 1, "deleted text"),
        (5, 40, 1, "zebra zebra yak"),
        (6, 40, 2, None),
    ]
    _write_store(spark, root, objects, lines)
    out = os.path.join(root, "reports")
    got = report.all_object_reports(spark, root, out)
    names = {(r.bucket_name, r.report) for r in got.select("bucket_name", "report").distinct().collect()}
    assert names == {
        ("notes-a", "output-a.txt"),
        ("notes-b", "output-dir/with space"),
        ("notes-b", "output-b.TXT"),
    }
    expected_texts = {
        ("notes-a", "a.txt"): ["the cat and the hat", "\ufeffthe end"],
        ("notes-b", "dir/with space"): [],
        ("notes-b", "b.TXT"): ["zebra zebra yak", None],
    }
    for (bucket, key), texts in expected_texts.items():
        want = [r.line for r in report.corpus_report(_lines_df(spark, texts), f"s3a://{bucket}/{key}")
                .orderBy("line_no").collect()]
        written = got.where((got.bucket_name == bucket) & (got.report == f"output-{key}"))
        assert [r.line for r in written.collect()] == want


def _part_files(folder):
    """The lines of a written report: its part files in the order of their names."""
    lines = []
    for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            lines += file.read().splitlines()
    return lines


def test_text_file_to_report(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    with open(f"{folder}/sample-e.txt", "w") as file:
        file.write("\n".join(SAMPLE_LINES))
    report.text_file_report(spark, f"{folder}/sample-e.txt", f"{folder}/out", "sample-e.txt", True)
    assert _part_files(f"{folder}/out/output-sample-e.txt") == EXPECTED_CAPPED.split("\n")


def test_text_folder_to_reports(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    texts = {"a b.txt": "one two two", "deep/a b.txt": "three", "c+d.txt": "r2d2"}
    os.mkdir(f"{folder}/deep")
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    out = tempfile.mkdtemp(dir=scratch_dir)
    found = report.text_folder_reports(spark, folder, out).orderBy("line_no").collect()
    for name, text in texts.items():
        sub, _, last = f"{folder}/{name}".rpartition("/")
        got = [r.line for r in found if r.folder.endswith(sub) and r.file_name == last]
        assert got == _render(spark, [text], False, last)
        (single,) = {r.folder for r in found if r.folder.endswith(sub)}
        written = spark.read.text(out).where((F.col("folder") == single) & (F.col("report") == f"output-{last}"))
        assert [r.value for r in written.collect()] == got
    again = report.text_folder_reports(spark, f"{folder}/c+d.txt", out).orderBy("line_no").collect()
    assert [r.line for r in again] == _render(spark, ["r2d2"], False, "c+d.txt")
    assert spark.read.text(out).count() == len(found)


def test_text_folder_is_read_once(spark, scratch_dir, monkeypatch):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    for i in range(5):
        with open(f"{folder}/{i}.txt", "w") as file:
            file.write("one two\nthree\n")
    lines_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        lines_read.add(1)
        return text

    scan = report.text_line_scan_with_path
    monkeypatch.setattr(report, "text_line_scan_with_path", lambda *a: scan(*a).withColumn("text", counted("text")))
    found = report.text_folder_reports(spark, folder, tempfile.mkdtemp(dir=scratch_dir))
    assert found.select("file_name").distinct().count() == 5
    assert lines_read.value == 10


def test_rendering_starts_from_stored_bands(spark):
    lines = spark.createDataFrame([(1, "a b b"), (2, "c")], "version_id long, text string")
    for stored in report.profile_for_report(lines, ["version_id"])[::2]:
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "Scan parquet" in plan and "Exchange" not in plan and "Window" not in plan


def test_object_profile_of_live_missing_and_deleted_objects(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    objects = [(10, 1, "a.txt", 1, False), (11, 1, "a.txt", 2, False), (20, 1, "gone.txt", 1, True)]
    lines = [(1, 10, 1, "old old old"), (2, 11, 1, "the cat and the hat"), (2, 11, 1, "the cat and the hat")]
    _write_store(spark, root, objects, lines)
    want = {("word", "popular", 1, "the", 2), ("word", "common", 2, "and", 1), ("word", "rare", 4, "hat", 1)}
    bands = report.object_band_profile(spark, root, "notes-a", "a.txt").where("unit = 'word'").collect()
    assert want <= {(r.unit, r.band, r["rank"], r.term, r.frequency) for r in bands}
    assert not any(r.term == "old" for r in bands)
    written = report.object_frequency_report(spark, root, "notes-a", "a.txt", f"{root}/out")
    lines_of_report = [r.line for r in written.orderBy("line_no").collect()]
    assert lines_of_report == _render(spark, ["the cat and the hat"], False, "s3a://notes-a/a.txt")
    assert _part_files(f"{root}/out/notes-a/output-a.txt") == lines_of_report
    for key in ("gone.txt", "never.txt"):
        with pytest.raises(LookupError):
            report.object_band_profile(spark, root, "notes-a", key)
