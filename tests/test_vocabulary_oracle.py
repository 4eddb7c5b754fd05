"""Vocabulary and timeline queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from lexprofile.plans import timeline, vocabulary
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (vocabulary.word_version_spread, vocabulary.WORD_VERSION_SPREAD_SQL),
    (vocabulary.long_words, vocabulary.LONG_WORDS_SQL),
    (vocabulary.dropped_token_reasons, vocabulary.DROPPED_TOKEN_REASONS_SQL),
    (vocabulary.top_dropped_tokens, vocabulary.TOP_DROPPED_TOKENS_SQL),
    (vocabulary.letter_share_by_bucket, vocabulary.LETTER_SHARE_BY_BUCKET_SQL),
    (vocabulary.bucket_rank_shift, vocabulary.BUCKET_RANK_SHIFT_SQL),
    (vocabulary.version_vocabulary_diff, vocabulary.VERSION_VOCABULARY_DIFF_SQL),
    (vocabulary.popular_word_churn, vocabulary.POPULAR_WORD_CHURN_SQL),
    (timeline.vocabulary_growth, timeline.VOCABULARY_GROWTH_SQL),
    (timeline.hourly_word_counts, timeline.HOURLY_WORD_COUNTS_SQL),
    (timeline.daily_ingest_volume, timeline.DAILY_INGEST_VOLUME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(query(spark, folder), sql, folder)
