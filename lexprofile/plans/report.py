"""The plain-text frequency report, rendered and written by Spark.

A report has a title, six word statistics, the popular, common and rare word
tables, five letter statistics and the three letter tables: 57 fixed lines
plus one line per band row.  A table is border, header, border, rows,
border; each column is right-aligned and as wide as its longest cell or
header within that table; cells over 100 characters print as their first 97
characters and ``...``; an empty band keeps its four frame lines.
Thresholds print as doubles (``3.0``), counts as integers.

Rendering is a DataFrame job: table widths are per-band aggregates, every
line gets its ``line_no`` from the band sizes of its group, and the lines of
many groups (one report per object) are produced in the same plan.  Reports
are written with one folder per group, lines sorted within the task that
writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexprofile.operators.bands import (
    band_bounds,
    band_labels,
    common_max,
    common_min,
    popular_max,
    rare_min,
)
from lexprofile.operators.frequency import term_frequency
from lexprofile.operators.ranking import null_safe_join, rank_terms
from lexprofile.plans import sql
from lexprofile.session import run_folder, stage_table
from lexprofile.sources.files import read_text_groups, text_line_scan, text_line_scan_with_path, write_text_groups
from lexprofile.sources.tables import current_versions, read_buckets, read_lines, read_objects

RULE = "-" * 93
CELL_LIMIT = 100
UNITS = ("word", "letter")
BANDS = ("popular", "common", "rare")
HEADS = {"word": "Word", "letter": "Letter"}


def _cell(c: Column) -> Column:
    """A cell as printed: longer than 100 characters shows 97 and '...'."""
    s = c.cast("string")
    return F.when(F.length(s) > CELL_LIMIT, F.concat(F.substring(s, 1, CELL_LIMIT - 3), F.lit("..."))).otherwise(s)


def _double_text(c: Column) -> Column:
    """A whole number printed as a double, as the report shows thresholds."""
    return c.cast("double").cast("string")


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on the grouping keys; without any, ``right`` is a single row."""
    return null_safe_join(left, right, keys) if keys else left.crossJoin(F.broadcast(right))


def profile_for_report(
    lines: DataFrame,
    keys: Sequence[str] = (),
    cap_rare_letters_at_vocabulary: bool = False,
    groups: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Band rows, band bounds and statistics of every group, ready for rendering.

    Returns (bands, bounds, sizes):
    bands  (keys..., unit, band, rank, term, frequency)
    bounds (keys..., unit, band, lo, hi, n_terms, lo_eff)
    sizes  (keys..., total_words, distinct_words, total_letters, distinct_letters)

    The term counts are stored before the ranking, which reads them more than
    once, and so are the band rows and the statistics: rendering reads those
    many times, and they are far fewer than the terms.  ``groups`` lists the
    groups to report (by default those present in ``lines``); groups without
    terms get zero counts and empty bands.

    With ``cap_rare_letters_at_vocabulary`` the rare letter band is also cut
    at the distinct word count, as the original job printed it.
    """
    keys = list(keys)
    counts = stage_table(term_frequency(lines, keys), "term-counts")
    per_group = counts.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("unit") == u, value).otherwise(0)).cast("long").alias(name)
            for u in UNITS
            for value, name in ((F.col("frequency"), f"total_{u}s"), (F.lit(1), f"distinct_{u}s"))
        ]
    )
    if keys:
        if groups is None:
            groups = lines.select(*keys).distinct()
        sizes = null_safe_join(groups.select(*keys), per_group, keys, "left")
    else:
        sizes = per_group
    sizes = sizes.select(
        *keys,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("total_words", "distinct_words", "total_letters", "distinct_letters")
        ],
    )
    sizes = stage_table(sizes, "report-sizes")
    per_unit = sizes.select(
        *keys,
        "distinct_words",
        F.inline(
            F.array(
                F.struct(F.lit("word").alias("unit"), F.col("distinct_words").alias("n")),
                F.struct(F.lit("letter").alias("unit"), F.col("distinct_letters").alias("n")),
            )
        ),
    )
    bounds = band_bounds(per_unit, [*keys, "unit", "distinct_words"], "n")
    bands = rank_terms(counts, [*keys, "unit"]).withColumn("band", F.explode(band_labels("rank", "n_terms")))
    if cap_rare_letters_at_vocabulary:
        capped = (F.col("unit") == "letter") & (F.col("band") == "rare")
        bounds = bounds.withColumn(
            "hi", F.when(capped, F.least(F.col("hi"), F.col("distinct_words"))).otherwise(F.col("hi"))
        ).withColumn(
            "n_terms", F.greatest(F.col("hi") - F.greatest(F.col("lo"), F.lit(1)) + 1, F.lit(0)).cast("long")
        )
        bands = _join(bands, sizes.select(*keys, "distinct_words"), keys).where(
            ~capped | (F.col("rank") <= F.col("distinct_words"))
        )
    bounds = bounds.drop("distinct_words").withColumn("lo_eff", F.greatest(F.col("lo"), F.lit(1)))
    bands = bands.select(*keys, "unit", "band", "rank", "term", "frequency")
    return stage_table(bands, "report-bands"), bounds, sizes


def table_lines(
    bands: DataFrame, bounds: DataFrame, keys: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """(keys..., unit, band, carried..., pos, line): each band rendered as a text table.

    ``carried`` names further columns of ``bounds`` that each line of the table gets.
    """
    keys = list(keys)
    cells = bands.select(
        *keys,
        "unit",
        "band",
        "rank",
        _cell(F.col("rank")).alias("c_rank"),
        _cell(F.col("term")).alias("c_term"),
        _cell(F.col("frequency")).alias("c_freq"),
    )
    widths = cells.groupBy(*keys, "unit", "band").agg(
        F.max(F.length("c_rank")).alias("_wa"),
        F.max(F.length("c_term")).alias("_wb"),
        F.max(F.length("c_freq")).alias("_wc"),
    )
    frame = null_safe_join(bounds, widths, [*keys, "unit", "band"], "left").select(
        *keys,
        "unit",
        "band",
        *carried,
        "n_terms",
        "lo_eff",
        F.greatest(F.lit(4), F.coalesce("_wa", F.lit(0))).alias("a"),
        F.greatest(
            F.when(F.col("unit") == "word", F.lit(4)).otherwise(F.lit(6)), F.coalesce("_wb", F.lit(0))
        ).alias("b"),
        F.greatest(F.lit(9), F.coalesce("_wc", F.lit(0))).alias("c"),
        F.when(F.col("unit") == "word", F.lit("Word")).otherwise(F.lit("Letter")).alias("head"),
    )
    border = F.concat(
        F.lit("+"), F.repeat(F.lit("-"), F.col("a")), F.lit("+"), F.repeat(F.lit("-"), F.col("b")),
        F.lit("+"), F.repeat(F.lit("-"), F.col("c")), F.lit("+"),
    )
    header = F.concat(
        F.lit("|"), F.lpad(F.lit("Rank"), F.col("a"), " "), F.lit("|"), F.lpad(F.col("head"), F.col("b"), " "),
        F.lit("|"), F.lpad(F.lit("Frequency"), F.col("c"), " "), F.lit("|"),
    )
    fixed = frame.select(
        *keys,
        "unit",
        "band",
        *carried,
        F.inline(
            F.array(
                F.struct(F.lit(1).cast("long").alias("pos"), border.alias("line")),
                F.struct(F.lit(2).cast("long").alias("pos"), header.alias("line")),
                F.struct(F.lit(3).cast("long").alias("pos"), border.alias("line")),
                F.struct((F.col("n_terms") + 4).cast("long").alias("pos"), border.alias("line")),
            )
        ),
    )
    rows = null_safe_join(cells, frame.drop("n_terms", "head"), [*keys, "unit", "band"]).select(
        *keys,
        "unit",
        "band",
        *carried,
        (F.col("rank") - F.col("lo_eff") + 4).cast("long").alias("pos"),
        F.concat(
            F.lit("|"), F.lpad("c_rank", F.col("a"), " "), F.lit("|"), F.lpad("c_term", F.col("b"), " "),
            F.lit("|"), F.lpad("c_freq", F.col("c"), " "), F.lit("|"),
        ).alias("line"),
    )
    return fixed.unionByName(rows)


def _section_starts(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and (unit, band): the line number where the band's section starts."""
    keys = list(keys)
    k = {
        (u, b): F.sum(F.when((F.col("unit") == u) & (F.col("band") == b), F.col("n_terms")).otherwise(0))
        for u in UNITS
        for b in BANDS
    }
    agg = bounds.groupBy(*keys).agg(*[v.alias(f"k_{u}_{b}") for (u, b), v in k.items()]) if keys else bounds.agg(
        *[v.alias(f"k_{u}_{b}") for (u, b), v in k.items()]
    )
    s_wp = F.lit(11)
    s_wc = s_wp + 6 + F.col("k_word_popular")
    s_wr = s_wc + 6 + F.col("k_word_common")
    s_lh = s_wr + 6 + F.col("k_word_rare")
    s_lp = s_lh + 9
    s_lc = s_lp + 6 + F.col("k_letter_popular")
    s_lr = s_lc + 6 + F.col("k_letter_common")
    s_end = s_lr + 6 + F.col("k_letter_rare")
    return agg.select(
        *keys,
        s_wp.cast("long").alias("s_word_popular"),
        s_wc.cast("long").alias("s_word_common"),
        s_wr.cast("long").alias("s_word_rare"),
        s_lh.cast("long").alias("s_letter_head"),
        s_lp.cast("long").alias("s_letter_popular"),
        s_lc.cast("long").alias("s_letter_common"),
        s_lr.cast("long").alias("s_letter_rare"),
        s_end.cast("long").alias("s_end"),
    )


def _stat(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"('{label}=', "), value, F.lit(")"))


def render_report(
    bands: DataFrame, bounds: DataFrame, sizes: DataFrame, titles: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """(keys..., line_no, line): the whole report of every group.

    ``titles`` holds (keys..., title); the report's second line is
    ``Output for <title>``.
    """
    keys = list(keys)
    starts = _section_starts(bounds, keys)
    head = _join(_join(sizes, starts, keys), titles, keys)

    nw, nl = "distinct_words", "distinct_letters"

    def ln(no: Column, text: Column) -> Column:
        return F.struct(no.cast("long").alias("line_no"), text.alias("line"))

    entries = [
        ln(F.lit(1), F.lit(RULE)),
        ln(F.lit(2), F.concat(F.lit("Output for "), F.col("title"))),
        ln(F.lit(3), F.lit(RULE)),
        ln(F.lit(4), _stat("total number of words", F.col("total_words").cast("string"))),
        ln(F.lit(5), _stat("total number of distinct words", F.col(nw).cast("string"))),
        ln(F.lit(6), _stat("popular_threshold_word", _double_text(popular_max(nw)))),
        ln(F.lit(7), _stat("common_threshold_l_word", _double_text(common_min(nw)))),
        ln(F.lit(8), _stat("common_threshold_u_word", _double_text(common_max(nw)))),
        ln(F.lit(9), _stat("rare_threshold_word", _double_text(rare_min(nw)))),
        ln(F.lit(10), F.lit(RULE)),
    ]
    for u in UNITS:
        for b in BANDS:
            s = F.col(f"s_{u}_{b}")
            entries.append(ln(s, F.lit("")))
            entries.append(ln(s + 1, F.lit(f"{b.capitalize()} {HEADS[u]}s")))
    lh = F.col("s_letter_head")
    entries += [
        ln(lh, F.lit("")),
        ln(lh + 1, F.lit("")),
        ln(lh + 2, F.lit(RULE)),
        ln(lh + 3, _stat("total number of distinct letters", F.col(nl).cast("string"))),
        ln(lh + 4, _stat("popular_threshold_letter", _double_text(popular_max(nl)))),
        ln(lh + 5, _stat("common_threshold_l_letter", _double_text(common_min(nl)))),
        ln(lh + 6, _stat("common_threshold_u_letter", _double_text(common_max(nl)))),
        ln(lh + 7, _stat("rare_threshold_letter", _double_text(rare_min(nl)))),
        ln(lh + 8, F.lit(RULE)),
        ln(F.col("s_end"), F.lit("")),
        ln(F.col("s_end") + 1, F.lit(RULE)),
    ]
    fixed = head.select(*keys, F.inline(F.array(*entries)))

    section_start = F.coalesce(
        *[
            F.when((F.col("unit") == u) & (F.col("band") == b), F.col(f"s_{u}_{b}"))
            for u in UNITS
            for b in BANDS
        ]
    )
    placed = _join(bounds, starts, keys).withColumn("start", section_start)
    tables = table_lines(bands, placed, keys, ["start"])
    placed = tables.select(*keys, (F.col("start") + 1 + F.col("pos")).cast("long").alias("line_no"), "line")
    return fixed.unionByName(placed)


def corpus_report(
    lines: DataFrame, title: str, cap_rare_letters_at_vocabulary: bool = False
) -> DataFrame:
    """(line_no, line): the report of one corpus of text lines."""
    bands, bounds, sizes = profile_for_report(lines, (), cap_rare_letters_at_vocabulary)
    titles = lines.sparkSession.range(1).select(F.lit(title).alias("title"))
    return render_report(bands, bounds, sizes, titles)


def write_report(report: DataFrame, path: str) -> None:
    """Write one report as text to the folder ``path``, replacing an earlier one.

    The part files, taken in the order of their names, form the report.
    """
    report.orderBy("line_no").select("line").write.mode("overwrite").text(path)


def write_reports(report: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write one report per group under ``root``, one folder per group.

    Exactly the reports being written are replaced; others are left alone.
    """
    write_text_groups(report, root, keys, ["line_no"], "line", replace=True)


def text_file_report(
    spark: SparkSession,
    path: str,
    out_dir: str,
    title: str | None = None,
    cap_rare_letters_at_vocabulary: bool = False,
) -> DataFrame:
    """Profile the text file ``path``, write the report as ``<out_dir>/output-<name>`` and return its lines.

    The title is the path unless another is given.
    """
    report = corpus_report(text_line_scan(spark, path), title or path, cap_rare_letters_at_vocabulary)
    name = path.rstrip("/").rpartition("/")[2]
    write_report(report, f"{out_dir.rstrip('/')}/output-{name}")
    return report


def numbered_files(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files and the lines of a stored scan, (file_id, file_path, file_name) and (file_id, text).

    A number in place of two long names keeps the shuffles of the profile
    small.  It is a hash of the path, salted so that no two files share one.
    """
    names = stage_table(scanned.select("file_path", "file_name").distinct(), "folder-files")

    def number(salt: int) -> Column:
        return F.xxhash64(F.lit(salt), "file_path").alias("file_id")

    salt = next(n for n in count() if names.groupBy(number(n)).count().where("count > 1").isEmpty())
    return names.select(number(salt), "file_path", "file_name"), scanned.select(number(salt), "text")


def text_folder_reports(
    spark: SparkSession, path: str, out_dir: str, cap_rare_letters_at_vocabulary: bool = False
) -> DataFrame:
    """Profile every text file under ``path``, a folder or a single file, in one run with one report for each.

    A report is titled with the file's name and written as
    ``<out_dir>/folder=<folder>/report=output-<name>``, replacing an earlier
    one.  Files without any line get none.  Returns (folder, file_name, line_no,
    line) of all reports.
    """
    # Opening many short files takes longer than reading them, so it is done once.
    files, lines = numbered_files(stage_table(text_line_scan_with_path(spark, path), "folder-lines"))
    keys = ["file_id"]
    bands, bounds, sizes = profile_for_report(lines, keys, cap_rare_letters_at_vocabulary, groups=files)
    titles = files.select(*keys, F.col("file_name").alias("title"))
    named = files.select(*keys, F.regexp_extract("file_path", "(?s)(.*)/", 1).alias("folder"), "file_name")
    rendered = render_report(bands, bounds, sizes, titles, keys).join(named, keys)
    report = stage_table(rendered.select("folder", "file_name", "line_no", "line"), "folder-reports")
    named = report.select("folder", F.concat(F.lit("output-"), "file_name").alias("report"), "line_no", "line")
    write_reports(named, out_dir, ["folder", "report"])
    return report


# Queries.


def band_table_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(unit, band, pos, line): the six corpus bands as text tables."""
    lines = read_lines(spark, folder, ("line_id", "text"))
    bands, bounds, _ = profile_for_report(lines)
    return table_lines(bands, bounds)


def frequency_report(spark: SparkSession, folder: str, title: str = "text_lines") -> DataFrame:
    """(line_no, line): the whole corpus report."""
    return corpus_report(read_lines(spark, folder, ("line_id", "text")), title)


def report_write_read(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus report to a folder, replacing an earlier one, and read it back: (line)."""
    out = out_dir or run_folder(spark, "report")
    write_report(frequency_report(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def resolve_object(spark: SparkSession, folder: str, bucket_name: str, object_key: str) -> tuple[int, int]:
    """(bucket_id, version_id) of an object's current version; fails when missing or deleted.

    One bounded lookup: at most one row comes back to the driver.
    """
    buckets = read_buckets(spark, folder, ("bucket_id", "bucket_name")).where(F.col("bucket_name") == bucket_name)
    objects = read_objects(spark, folder).where(F.col("object_key") == object_key)
    cur = current_versions(objects).join(buckets, "bucket_id")
    found = cur.select("bucket_id", "version_id", "is_delete_marker").limit(2).collect()
    if not found:
        raise LookupError(f"no object {object_key!r} in bucket {bucket_name!r}")
    row = found[0]
    if row["is_delete_marker"]:
        raise LookupError(f"object {object_key!r} in bucket {bucket_name!r} is deleted")
    return row["bucket_id"], row["version_id"]


def largest_live_object(spark: SparkSession, folder: str) -> tuple[str, str]:
    """(bucket_name, object_key) of the live object whose current version has the most lines."""
    live = current_versions(read_objects(spark, folder)).where(~F.col("is_delete_marker"))
    counts = read_lines(spark, folder, ("line_id", "version_id")).groupBy("version_id").agg(F.count(F.lit(1)).alias("n"))
    names = read_buckets(spark, folder, ("bucket_id", "bucket_name"))
    best = (
        live.join(counts, "version_id").join(names, "bucket_id")
        .orderBy(F.desc("n"), "bucket_name", "object_key")
        .select("bucket_name", "object_key")
        .first()
    )
    if best is None:
        raise LookupError("no live object with lines")
    return best["bucket_name"], best["object_key"]


def object_lines(spark: SparkSession, folder: str, version_id: int) -> DataFrame:
    return read_lines(spark, folder, ("line_id", "version_id", "text")).where(F.col("version_id") == version_id)


def object_band_profile(spark: SparkSession, folder: str, bucket_name: str, object_key: str) -> DataFrame:
    """(unit, band, rank, term, frequency) of one object's current version."""
    _, vid = resolve_object(spark, folder, bucket_name, object_key)
    bands, _, _ = profile_for_report(object_lines(spark, folder, vid))
    return bands


def largest_object_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The band profile of the largest live object."""
    return object_band_profile(spark, folder, *largest_live_object(spark, folder))


def object_frequency_report(
    spark: SparkSession, folder: str, bucket_name: str, object_key: str, store_root: str
) -> DataFrame:
    """Build one object's report, write it as ``<store_root>/<bucket>/output-<key>`` and return its lines."""
    _, vid = resolve_object(spark, folder, bucket_name, object_key)
    report = corpus_report(object_lines(spark, folder, vid), f"s3a://{bucket_name}/{object_key}")
    write_report(report, f"{store_root.rstrip('/')}/{bucket_name}/output-{object_key}")
    return report


def largest_object_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the largest live object, written under the session's checkpoint folder."""
    bucket, key = largest_live_object(spark, folder)
    return object_frequency_report(spark, folder, bucket, key, run_folder(spark, "objects"))


def write_object_reports(
    spark: SparkSession, folder: str, root: str, cap_rare_letters_at_vocabulary: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the report of every live object, per bucket as ``output-<key>``, in one run.

    The profile and the rendering are keyed by the current ``version_id`` of
    each live object, a single integer, so every shuffle and join of the
    ranking works on one narrow key; the bucket and report names are
    attached to the finished lines just before they are written.

    Returns the band rows (version_id, unit, band, rank, term, frequency) and
    the reported objects (version_id, bucket_id, object_key, bucket_name, report, title).
    """
    live = current_versions(read_objects(spark, folder)).where(~F.col("is_delete_marker"))
    names = read_buckets(spark, folder, ("bucket_id", "bucket_name"))
    targets = live.join(names, "bucket_id").select(
        "version_id",
        "bucket_id",
        "object_key",
        "bucket_name",
        F.concat(F.lit("output-"), F.col("object_key")).alias("report"),
        F.concat(F.lit("s3a://"), F.col("bucket_name"), F.lit("/"), F.col("object_key")).alias("title"),
    )
    targets = stage_table(targets, "report-targets")
    lines = read_lines(spark, folder, ("line_id", "version_id", "text")).join(
        targets.select("version_id"), "version_id", "left_semi"
    )
    bands, bounds, sizes = profile_for_report(
        lines, ["version_id"], cap_rare_letters_at_vocabulary, groups=targets.select("version_id")
    )
    report = render_report(bands, bounds, sizes, targets.select("version_id", "title"), ["version_id"])
    named = report.join(targets.select("version_id", "bucket_name", "report"), "version_id").drop("version_id")
    write_reports(named, root, ["bucket_name", "report"])
    return bands, targets


def all_object_reports(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the reports of all live objects and return (bucket_name, report, line) as read back."""
    root = store_root or run_folder(spark, "objects")
    write_object_reports(spark, folder, root)
    return read_text_groups(spark, root, ["bucket_name", "report"]).select(
        "bucket_name", "report", F.col("value").alias("line")
    )


def read_band_rows(spark: SparkSession, root: str) -> DataFrame:
    """(bucket_name, report, unit, band, rank, term, frequency): the table rows printed in written object reports.

    A row belongs to the last heading above it, such as ``Popular Words``.
    """
    keys = ["bucket_name", "report"]
    printed = read_text_groups(spark, root, keys)
    # Parts of one file may be read by different tasks, each in the order of its lines.
    place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    heading = F.regexp_extract("value", r"\A(Popular|Common|Rare) (Word|Letter)s\z", 0)
    cells = r"\A\| *([0-9]+)\| *([a-z]+(?:\.\.\.)?)\| *([0-9]+)\|\z"
    rows = stage_table(
        printed.select(*keys, F.struct(*place).alias("place"), "value", F.when(heading != "", heading).alias("heading"))
        .where(F.col("heading").isNotNull() | F.col("value").rlike(cells)),
        "report-rows",
    )
    above = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    title = F.split(F.lower(F.last("heading", ignorenulls=True).over(above)), " ")
    return rows.withColumn("title", title).where("heading is null").select(
        *keys,
        F.regexp_replace(F.col("title")[1], "s$", "").alias("unit"),
        F.col("title")[0].alias("band"),
        F.regexp_extract("value", cells, 1).cast("long").alias("rank"),
        F.regexp_extract("value", cells, 2).alias("term"),
        F.regexp_extract("value", cells, 3).cast("long").alias("frequency"),
    )


def compare_band_rows(found: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of either table as printed, with ``matches``: whether both have the row with equal cells.

    Where only ``expected`` has a row, the row is missing in the report.
    """
    on = [*keys, "unit", "band", "rank"]
    sides = [df.select(*on, F.struct("term", "frequency").alias(side)) for df, side in ((found, "f"), (expected, "e"))]
    both = sides[0].join(sides[1], on, "full")
    row = F.coalesce("f", "e")
    return both.select(*on, row["term"].alias("term"), row["frequency"].alias("frequency"), F.col("f").eqNullSafe(F.col("e")).alias("matches"))


def report_round_trip_by_object(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write every live object's report, read it back and check each table row against the bands it came from.

    Returns (bucket_id, object_key, unit, band, rank, term, frequency, matches);
    a row that is missing, extra or changed does not match.  Rare letters also
    end at the number of distinct words, as the original job printed them.
    """
    root = store_root or run_folder(spark, "objects")
    bands, targets = write_object_reports(spark, folder, root, cap_rare_letters_at_vocabulary=True)
    keys = ["bucket_name", "report"]
    expected = bands.join(targets.select("version_id", *keys), "version_id").withColumn("term", _cell(F.col("term")))
    checked = compare_band_rows(read_band_rows(spark, root), expected, keys)
    return checked.join(targets.select("bucket_id", "object_key", *keys), keys).select(
        "bucket_id", "object_key", "unit", "band", "rank", "term", "frequency", "matches"
    )


# Reference SQL (DuckDB).

REPORT_ROUND_TRIP_BY_OBJECT_SQL = sql.with_corpus(
    """live AS (SELECT bucket_id, object_key, version_id FROM text_objects
  QUALIFY row_number() OVER (PARTITION BY bucket_id, object_key ORDER BY version_no DESC, version_id DESC) = 1
      AND NOT is_delete_marker)""",
    """terms AS (SELECT version_id, 'word' AS unit, word AS term FROM words JOIN live USING (version_id)
  UNION ALL SELECT version_id, 'letter', letter FROM letters JOIN live USING (version_id))""",
    sql.ranked_cte("r", "terms", "version_id, unit"),
    "vocabulary AS (SELECT version_id, max(n) FILTER (WHERE unit = 'word') AS n_words FROM r GROUP BY ALL)",
    "bands AS (" + sql.bands_union("r", "version_id, unit, {band} AS band, rank, term, frequency") + ")",
) + """
SELECT bucket_id, object_key, unit, band, rank, CASE WHEN length(term) > 100 THEN term[:97] || '...' ELSE term END AS term,
       frequency, true AS matches
FROM bands JOIN live USING (version_id) JOIN vocabulary USING (version_id)
WHERE unit = 'word' OR band <> 'rare' OR rank <= coalesce(n_words, 0)"""
