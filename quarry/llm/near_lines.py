"""Near-duplicate lines by a segment-partition edit distance join.

A line is split into one segment more than the edits allowed.  Of two lines within that distance, at
least one segment of the one stands unchanged in the other, near its old place.  Lines are filed
under their own segments and look up the substrings at those places, for every length that a partner
can have.  Lines that meet are compared by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored, text_blocks
from quarry.llm.components import connected_components

MAX_EDITS = 2
# Shorter lines are duplicates only if they are equal.
LEAST_CHARS = 20


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line of this length, the longer ones last."""
    parts = edits + 1
    size, longer = divmod(length, parts)
    sizes = [size + (i >= parts - longer) for i in range(parts)]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def _key(part: str, length: int, i: int) -> int:
    return xxhash.xxh64_intdigest(part, length * 64 + i)


def own_keys(line: str, edits: int = MAX_EDITS) -> set[int]:
    """Keys under which a line is found."""
    return {_key(line[start : start + size], len(line), i) for i, (start, size) in enumerate(_segments(len(line), edits))}


def probe_keys(line: str, edits: int = MAX_EDITS) -> set[int]:
    """Keys of all lines, no longer than this one, that can be within ``edits`` of it.

    With ``i`` edits at most before a segment and the rest after it, the segment cannot have moved
    further than either side allows.
    """
    keys = set()
    for length in range(max(LEAST_CHARS, len(line) - edits), len(line) + 1):
        shift = len(line) - length
        for i, (start, size) in enumerate(_segments(length, edits)):
            first = max(0, start - i, start + shift - (edits - i))
            last = min(len(line) - size, start + i, start + shift + (edits - i))
            keys |= {_key(line[at : at + size], length, i) for at in range(first, last + 1)}
    return keys


def edit_distance(a: str, b: str, limit: int) -> int:
    """Edit distance of two lines, or ``limit + 1`` if it is larger.

    Rows of the distance table are bits of one number.  Matches outside the band that ``limit``
    edits can reach are masked, as no alignment within the limit uses them.
    """
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start : start + 64] == b[start : start + 64]:
        start = min(start + 64, shorter)
    while start < shorter and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, top, band = (1 << len(a)) - 1, 1 << len(a) - 1, (1 << 2 * limit + 1) - 1
    up, down, distance = every, 0, len(a)
    for j, c in enumerate(b):
        reach = band << j - limit if j >= limit else band >> limit - j
        same = places.get(c, 0) & reach
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(right & top) - bool(left & top)
        if distance - (len(b) - j - 1) > limit:
            return limit + 1
        right, left = (right << 1 | 1) & every, left << 1 & every
        up, down = left | ~(diagonal | right) & every, right & diagonal
    return min(distance, limit + 1)


def _file_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every distinct line of a block; the lowest bit of ``line`` marks the line's own keys."""
    for _, texts in text_blocks(batches):
        keys, lines = [], []
        for line in {line for t in texts for line in t.decode().split("\n")}:
            if len(line) >= LEAST_CHARS and not line.isspace():
                name = xxhash.xxh64_intdigest(line, 42) & ~1
                own = own_keys(line)
                probes = probe_keys(line) - own
                keys += [*own, *probes]
                lines += [name | 1] * len(own) + [name] * len(probes)
        columns = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (keys, lines)]
        yield pa.RecordBatch.from_arrays(columns, names=["cell", "line"])


def _meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by cell and line, those whose cell holds different lines and one of them as its own."""
    cells = lines = np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        done = len(cells)
        if batch is not None and batch.num_rows:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            lines = np.concatenate([lines, batch.column(1).to_numpy()])
            done = int(np.searchsorted(cells == cells[-1], True))  # the last cell may go on
        if done:
            cell, line = cells[:done], lines[:done]
            edge = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            names = line & ~1
            meet = np.minimum.reduceat(names, edge) != np.maximum.reduceat(names, edge)
            meet &= np.bitwise_or.reduceat(line & 1, edge) == 1
            keep = np.repeat(meet, np.diff(np.r_[edge, done]))
            keep &= np.r_[True, (names[1:] != names[:-1]) | (cell[1:] != cell[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(cell[keep]), pa.array(names[keep])], names=["cell", "line"])
        cells, lines = cells[done:], lines[done:]


def _compare_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cell, the number of links that each line has there, and links that join what is linked.

    A pair that meets in several cells is counted in the one with the smallest key.
    """

    def compare(cell: int, members: list[tuple[int, str]]) -> Iterator[tuple[int, int, int]]:
        members = sorted(set(members), key=lambda m: len(m[1]))
        keys = [own_keys(text) | probe_keys(text) for _, text in members]
        parent, counts = list(range(len(members))), [0] * len(members)

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for i, (_, a) in enumerate(members):
            for j in range(i + 1, len(members)):
                b = members[j][1]
                if len(b) - len(a) > MAX_EDITS:
                    break
                if edit_distance(a, b, MAX_EDITS) <= MAX_EDITS:
                    if min((own_keys(a) | own_keys(b)) & keys[i] & keys[j]) == cell:
                        counts[i] += 1
                        counts[j] += 1
                    parent[root(j)] = root(i)
        for i, (name, _) in enumerate(members):
            if root(i) != i or counts[i]:
                yield name, members[root(i)][0], counts[i]

    members: list[tuple[int, str]] = []
    current, found = None, []
    for row in chain((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), [(None, 0, "")]):
        if row[0] != current:
            if members:
                found += compare(current % (1 << 64), members)
            current, members = row[0], []
            if len(found) > 10_000 or row[0] is None:
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "links"])
                found = []
        members.append(row[1:])


def _line_id(line: Column) -> Column:
    return F.xxhash64(line).bitwiseAND(F.lit(-2).cast("long"))


def near_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``line_id``, ``group_id`` and ``n_links`` of every distinct line that is near another one.

    ``n_links`` counts the different lines within ``MAX_EDITS`` edits, and lines connected by links
    share a ``group_id``, the smallest ``line_id`` among them.
    """
    filed = documents.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).mapInArrow(_file_lines, "cell long, line long")
    met = filed.repartition("cell").sortWithinPartitions("cell", "line").mapInArrow(_meeting, "cell long, line long")
    met = stored(met, "meeting-lines")
    lines = documents.select(F.explode(F.split(text, "\n")).alias("value")).withColumn("line", _line_id(F.col("value")))
    lines = lines.join(met.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.first("value").alias("value"))
    cells = met.join(lines, "line").select("cell", "line", "value")
    linked = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_cells, "a long, b long, links long")
    linked = stored(linked, "line-links")
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select("a", "b"))
    return groups.join(counts, "node", "left").select(
        F.col("node").alias("line_id"), F.col("component").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def label_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that is not blank, with its group of near duplicates and whether it is the group's first.

    ``line_no`` counts the text's lines from 0.  The first line of a group is that of the smallest
    key, then line number; rows that repeat a key may share it.  Null texts have no lines.
    """
    lines = documents.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select("key", "line_no", _line_id(F.col("line")).alias("line_id"))
    labelled = lines.join(near_lines(documents, text), "line_id", "left").withColumn("group_id", F.coalesce("group_id", "line_id"))
    place = F.struct(F.col("key").isNull(), "key", "line_no")
    first = labelled.groupBy("group_id").agg(F.min(place).alias("first"))
    return labelled.join(first, "group_id").select(
        F.col("key").alias(key), "line_no", "line_id", "group_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), (place == F.col("first")).alias("kept")
    )
