"""Carry a table's own columns through an operator without clashes of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARRIED = "_input"


def carried(df: DataFrame, without: str | None = None) -> Column:
    """All columns of ``df``, but for one, as a struct column for ``restored``."""
    return F.struct(*(df[c] for c in df.columns if c != without)).alias(CARRIED)


def restored(df: DataFrame, added: list[str]) -> DataFrame:
    """The carried columns as they were, then the ``added`` ones, which replace any of the same name."""
    names = [f.name for f in df.schema[CARRIED].dataType if f.name not in added]
    return df.select(*(df[CARRIED][name].alias(name) for name in names), *added)
