"""The corpus pipeline on rows with nulls, empty and repeated texts, and what it leaves stored."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from lexprofile.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, folder: str, texts: list[str | None]) -> None:
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_only_the_result_stays(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    # The address is made up for the test.
    texts[5] += " Write to someone@mail.example today."
    write_documents(spark, str(tmp_path), [*texts, texts[5], texts[6], None, "", " \n", "short text"])
    root = checkpoint_root(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    found = corpus_pipeline.run(spark, str(tmp_path))
    new = {name for name in set(os.listdir(root)) - before if name.count("-") < 4}
    assert len(new) == 1 and new.pop().startswith("token-ids-")
    rows = found.collect()
    # Texts without enough words and second copies are gone; the mix may repeat or leave out others.
    assert rows and {r["doc_id"] for r in rows} <= set(range(60))
    assert all(r["decodes_to_text"] and r["piece_ids"] and r["n_chars"] == len(r["text"]) for r in rows)
    assert not any("@" in r["text"] for r in rows)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    write_documents(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
