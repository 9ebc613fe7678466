"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves.  Each distinct fingerprint is therefore filed under both of its halves and under
every half one bit away from them.  Fingerprints that meet under a half are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored, text_blocks
from quarry.llm.components import connected_components

# Fingerprints that share a half are compared in cells of about this many.
CELL_ROWS = 8192


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash over the text's word shingles, repeats included; A-Z count as a-z.

    A bit is set if it is set in more than half of the shingles' hashes.  A text shorter than one
    shingle is a single shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def add_fingerprints(documents: DataFrame, key: str, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint``, a signed 64-bit number, of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(prints)], names=["key", "fingerprint"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def links_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable from each other in steps of ``max_bits``.

    They form a forest: one link fewer than members for every group, however many pairs are close.
    """
    links, rest = [], prints.view(np.uint64)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue[-1]) <= max_bits
            at = queue.pop()
            found = rest[near]
            links += [(at, x) for x in found]
            queue += list(found)
            rest = rest[~near]
    return links


def _link_cells(max_bits: int):
    """Compare the fingerprints of each cell; rows arrive sorted by cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            done = len(cells)
            if batch is not None and batch.num_rows:
                cells = np.concatenate([cells, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy()])
                done = int(np.searchsorted(cells == cells[-1], True))  # the last cell may go on
            starts = np.flatnonzero(cells[:done] != np.r_[~cells[:1], cells[: done - 1]]) if done else cells[:0]
            links = []
            for start, stop in zip(starts, np.r_[starts[1:], done]):
                if stop - start > 1:
                    links += links_within(prints[start:stop], max_bits)
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            cells, prints = cells[done:], prints[done:]

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join everything within ``max_bits`` bits.

    A half shared by very many fingerprints is split into a grid of cells, in which each part of
    them meets every other part, so a cell stays small and no link is lost.
    """
    if max_bits > 3:
        raise ValueError("halves one bit apart find differences of at most three bits")
    # a half as a number whose lowest bit says which half it is
    high = F.shiftrightunsigned("fingerprint", 32) * 2
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 + 1
    ball = F.array(*[F.lit(x).cast("long") for x in [0, *(2 << i for i in range(32))]])
    near = F.concat(F.transform(ball, lambda x: high.bitwiseXOR(x)), F.transform(ball, lambda x: low.bitwiseXOR(x)))

    crowded = prints.select(F.explode(F.array(high, low)).alias("half")).groupBy("half").count()
    crowded = crowded.where(F.col("count") > CELL_ROWS // 33)
    parts = crowded.select(F.explode(F.transform(ball, lambda x: F.col("half").bitwiseXOR(x))).alias("half"), "count")
    parts = parts.groupBy("half").agg(F.ceil(F.sum("count") / CELL_ROWS).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    grid = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.xxhash64("half", F.least(x, part), F.greatest(x, part))
    )
    cells = (
        prints.select("fingerprint", F.explode(near).alias("half"))
        .join(stored(parts, "crowded-halves"), "half", "left")
        .select(F.explode(F.when(F.col("parts").isNull(), F.array("half")).otherwise(grid)).alias("cell"), "fingerprint")
    )
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(max_bits), "a long, b long")
    return links.distinct()


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and ``component_id`` is
    the smallest key that links lead to, the row's own included.  Null and blank texts share the
    fingerprint zero.  A component without any key has a null ``component_id``.  An empty table
    gives an empty result.
    """
    rows = stored(add_fingerprints(documents, key, text, shingle_words), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(first.select("fingerprint"), max_bits))
    grouped = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    lowest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    components = grouped.join(lowest, "group").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without near duplicates: of each component, the row with the smallest key stays.

    Of rows that repeat a key, one stays.  Rows without a key all stay, as nothing tells them apart.
    """
    found = near_duplicates(documents, key, **options)
    kept = found.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return documents.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(documents.where(F.col(key).isNull()))
