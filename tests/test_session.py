"""Tables that jobs write on their way are removed when their block ends."""

from __future__ import annotations

import os

from lexprofile.session import checkpoint_root, stage_table, temporary_tables


def _stored(spark) -> set[str]:
    root = checkpoint_root(spark)
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_staged_tables_go_when_their_block_ends(spark):
    kept = stage_table(spark.range(3), "kept")
    before = _stored(spark)
    with temporary_tables(spark):
        outer = stage_table(spark.range(4), "outer")
        with temporary_tables(spark):
            assert stage_table(outer.where("id > 1"), "inner").count() == 2
            assert len(_stored(spark)) == len(before) + 2
        assert outer.count() == 4 and len(_stored(spark)) == len(before) + 1
    assert _stored(spark) == before and kept.count() == 3
