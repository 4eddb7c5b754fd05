"""Line-level and grouped queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from lexprofile.plans import groups, lines
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (lines.line_tokens, lines.LINE_TOKENS_SQL),
    (lines.line_words, lines.LINE_WORDS_SQL),
    (lines.letter_runs, lines.LETTER_RUNS_SQL),
    (lines.line_letter_counts, lines.LINE_LETTER_COUNTS_SQL),
    (groups.version_band_profile, groups.VERSION_BAND_PROFILE_SQL),
    (groups.bucket_band_profile, groups.BUCKET_BAND_PROFILE_SQL),
    (groups.collection_band_profile, groups.COLLECTION_BAND_PROFILE_SQL),
    (groups.ingest_day_band_profile, groups.INGEST_DAY_BAND_PROFILE_SQL),
    (groups.live_object_band_profile, groups.LIVE_OBJECT_BAND_PROFILE_SQL),
    (groups.word_rank_by_version, groups.WORD_RANK_BY_VERSION_SQL),
    (groups.letter_rank_by_bucket, groups.LETTER_RANK_BY_BUCKET_SQL),
    (groups.top_words_by_bucket, groups.TOP_WORDS_BY_BUCKET_SQL),
    (groups.version_summary, groups.VERSION_SUMMARY_SQL),
    (groups.version_band_sizes, groups.VERSION_BAND_SIZES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(query(spark, folder), sql, folder)
