"""Near-duplicate documents by SimHash fingerprints and a Gray-order index of them.

A fingerprint takes a document's word shingles, hashes each to 64 bits and
sets every bit that is set in over half of the hashes.  Documents are near
duplicates when their fingerprints differ in few bits, directly or through
others.

The index first keeps each different fingerprint once.  Its upper nodes are
shared bit patterns: with the 64 bits cut into ``max_bits + 4`` blocks, two
fingerprints within ``max_bits`` agree in at least four whole blocks, so each
choice of four blocks with their values is a node, and fingerprints only meet
under a node that they share.  Below a node, fingerprints are sorted by their
rank in the Gray code, in which neighbours share most bits.  Runs of that
order form further nodes that keep the bits on which all of a run agree; a
search adds up the differences from node to node and leaves out a whole run
as soon as they exceed the limit.  The bits outside four blocks bound how many
fingerprints one node can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexprofile.llm.components import connected_components
from lexprofile.llm.words import text_bytes
from lexprofile.session import stage_table

SHARED_BLOCKS = 4
RUN = 8
SEARCHES = 4096


def fingerprint_of(data: bytes, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of a text in UTF-8 as a signed number."""
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
    if len(words) <= words_per_shingle:
        shingles = iter([b" ".join(words)])
    n = max(1, len(words) - words_per_shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=">u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def simhash(text: Column | str, words_per_shingle: int) -> Column:
    """Fingerprint of a text; 0 for null text and text without words."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda data: fingerprint_of(data, words_per_shingle)).astype("int64")

    return fingerprints(text_bytes(text))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def links_within(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each pattern the least position in ``values`` that it is linked with through others.

    ``values`` are different patterns in Gray order; a link is a difference of
    at most ``max_bits`` bits.  Nodes are built bottom-up over runs of the
    level below and keep the bits on which all patterns under them agree.
    Searches go down level by level, add only bits that the node above did not
    share, and leave nodes whose sum is over the limit.
    """
    every, some = values, values
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(every) > RUN:
        starts = np.arange(0, len(every), RUN)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((every, ~(every ^ some)))
    label = np.arange(len(values))
    links = [
        _search(values, np.arange(start, min(start + SEARCHES, len(values))), levels, max_bits)
        for start in range(0, len(values), SEARCHES)
    ]
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _search(
    values: np.ndarray, query: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, later position) of patterns within ``max_bits``."""
    top = len(levels[-1][0])
    query, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
    spent, known = np.zeros(len(query), dtype=np.uint8), np.zeros(len(query), dtype=np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        pattern, shared = levels[depth]
        new = shared[node] & ~known
        spent = spent + np.bitwise_count((values[query] ^ pattern[node]) & new)
        near = spent <= max_bits
        query, node, spent = query[near], node[near], spent[near]
        known = shared[node]
        if depth:
            query, spent, known = (np.repeat(x, RUN) for x in (query, spent, known))
            node = (node[:, None] * RUN + np.arange(RUN)).ravel()
            there = node < len(levels[depth - 1][0])
            query, node, spent, known = query[there], node[there], spent[there], known[there]
    later = node > query
    return query[later], node[later]


def _block_masks(max_bits: int) -> list[int]:
    """Masks of all choices of four of the blocks that the 64 bits are cut into, as signed numbers."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per different ``fingerprint``.  Under a node, a
    group of linked fingerprints gives links to its first one only.
    """
    nodes = F.array(
        *(
            F.struct(F.lit(i).alias("no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(_block_masks(max_bits))
        )
    )
    groups = (
        prints.select("fingerprint", F.explode(nodes).alias("node"))
        .groupBy("node")
        .agg(F.collect_list("fingerprint").alias("values"))
        .where(F.size("values") > 1)
        .select("values")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group in batch["values"]:
                values = np.asarray(group, dtype=np.int64).view(np.uint64)
                values = values[np.argsort(gray_rank(values))]
                label = links_within(values, max_bits)
                own = label != np.arange(len(values))
                found.append((values[own].view(np.int64), values[label[own]].view(np.int64)))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [])
            yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return groups.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    words_per_shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``is_first`` to every document.

    ``component_id`` is the least id among the documents that a document is
    linked with, itself included; ``is_first`` marks one row of each such
    group, one with that id, also where ids or rows repeat.  Texts without
    words, null ones included, share fingerprint 0 and are linked like others.
    An empty table stays empty.
    """
    rows = stage_table(
        docs.drop("fingerprint", "component_id", "is_first")
        .withColumn("fingerprint", simhash(text, words_per_shingle))
        .withColumn("_row", F.monotonically_increasing_id()),
        "simhash",
    )
    least = F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), "_row"))
    prints = stage_table(rows.groupBy("fingerprint").agg(least.alias("first")), "simhash-prints")
    members = connected_components(fingerprint_links(prints, max_bits)).join(
        prints, F.col("node") == F.col("fingerprint")
    )
    firsts = members.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = members.join(firsts, "component").select("node", "group_first")
    labels = prints.join(linked, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("_first")
    )
    # Stored first, so that Spark can split the join's partition of a fingerprint that very many rows share.
    labels = stage_table(labels, "simhash-groups")
    return (
        rows.join(labels, "fingerprint")
        .withColumn("component_id", F.col("_first.id"))
        .withColumn("is_first", F.col("_first._row") == F.col("_row"))
        .select(*docs.drop("fingerprint", "component_id", "is_first").columns, "fingerprint", "component_id", "is_first")
    )
