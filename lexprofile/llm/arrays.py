"""Array expressions that take time in proportion to the array, or a logarithm more, and no Python code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, as in a running sum or maximum.

    Every pass combines a value with the one twice as far back as in the pass
    before, so few passes reach the whole array.
    """

    def passes(values: Column) -> Column:
        doublings = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1))))
        far = F.transform(F.sequence(F.lit(0), doublings.cast("int")), lambda n: F.pow(F.lit(2), n).cast("int"))
        return F.aggregate(
            far,
            values,
            lambda done, d: F.transform(
                done, lambda x, i: F.when(i >= d, combine(F.get(done, i - d), x)).otherwise(x)
            ),
        )

    return let(values, passes)


def text_chunks(text: Column) -> Column:
    """A text in chunks of ``CHUNK`` code points, for ``text_between``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{CHUNK}}}"), F.lit(0))


def text_between(chunks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to before ``end``; reads only the chunks that hold them."""
    first = F.floor(start / CHUNK).cast("int")
    last = F.floor((end - 1) / CHUNK).cast("int")
    part = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.when(end > start, F.substring(part, start % CHUNK + 1, end - start)).otherwise("")
