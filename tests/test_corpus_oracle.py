"""Corpus queries against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from lexprofile.plans import corpus
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (corpus.word_frequency_table, corpus.WORD_FREQUENCY_SQL),
    (corpus.letter_frequency_table, corpus.LETTER_FREQUENCY_SQL),
    (corpus.word_ranking, corpus.WORD_RANK_SQL),
    (corpus.letter_ranking, corpus.LETTER_RANK_SQL),
    (corpus.popular_words, corpus.POPULAR_WORDS_SQL),
    (corpus.common_words, corpus.COMMON_WORDS_SQL),
    (corpus.rare_words, corpus.RARE_WORDS_SQL),
    (corpus.popular_letters, corpus.POPULAR_LETTERS_SQL),
    (corpus.common_letters, corpus.COMMON_LETTERS_SQL),
    (corpus.rare_letters, corpus.RARE_LETTERS_SQL),
    (corpus.rare_letters_capped, corpus.RARE_LETTERS_CAPPED_SQL),
    (corpus.corpus_summary, corpus.CORPUS_SUMMARY_SQL),
    (corpus.corpus_band_profile, corpus.CORPUS_BAND_PROFILE_SQL),
    (corpus.band_sizes, corpus.BAND_SIZES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(query(spark, folder), sql, folder)
