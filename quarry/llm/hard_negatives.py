"""Hard negatives for training embeddings: rows of other labels that score almost like a positive.

Vectors are rounded to integers, so scores are exact.  All anchors are compared with all rows, block by
block, and most pairs are settled by codes of a few bits for each component.  A rotation shared by all
rows spreads every vector over its components.  The signs of the rotated vector are its first code; the
alignment with that code, stored beside it, leaves a remainder, whose signs are the next code.  The
anchor is cut into bit planes, so that counting common bits estimates its product with a row.  By the
Cauchy-Schwarz inequality the estimate is off by no more than the product of what the codes leave of
both vectors.  Pairs whose interval can't reach a wanted score are dropped, and the others are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import open_folder, stored
from quarry.session import run_dir

CODES = 4  # one-bit codes of a row
PLANES = 6  # bit planes of an anchor
# Rows and anchors that are held at a time, and rows that are compared with them in one step.
BLOCK_ROWS, BLOCK_ANCHORS, STEP_ROWS = 32768, 2048, 2048
# Larger components, after scaling, could overflow a score.
LARGEST = 2**25

_FIELDS = "id long, label string, numbers binary, codes binary, alignments binary, norm double, rest double"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words."""
    pad = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.packbits(np.pad(bits, pad), axis=-1, bitorder="little").view(np.uint64)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _encode(rotation: np.ndarray, scale: int) -> Callable:
    """Turn vectors into integers, with the codes, alignments and remainder of each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            values = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            numbers = np.floor(values * scale).astype(np.int64)
            rest = numbers @ rotation
            norm, codes, alignments = np.linalg.norm(rest, axis=1), [], []
            for _ in range(CODES):
                signs = rest > 0
                alignment = np.abs(rest).sum(axis=1) / np.sqrt(rest.shape[1])
                rest = rest - (2.0 * signs - 1) * (alignment / np.sqrt(rest.shape[1]))[:, None]
                codes.append(_pack_bits(signs))
                alignments.append(alignment)
            columns = [
                *batch.columns[:2],
                _binary(numbers),
                _binary(np.hstack(codes)),
                _binary(np.stack(alignments, axis=1)),
                pa.array(norm),
                pa.array(np.linalg.norm(rest, axis=1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "numbers", "codes", "alignments", "norm", "rest"])

    return run


def encode_vectors(vectors: DataFrame, id: str, label: str, vector: str, scale: int) -> tuple[DataFrame, np.ndarray]:
    """The usable rows with their codes, one for each id, and the rotation that the codes are made with."""
    values = F.col(vector).cast("array<double>")
    unusable = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale >= LARGEST))
    rows = (
        vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), values.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
        .where(~unusable)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.label", "row.vector")
    )
    size = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    rotation = _rotation(max(size, 1))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    return rows.select("id", "label", padded.alias("vector")).mapInArrow(_encode(rotation, scale), _FIELDS), rotation


def _intervals(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray, norm: np.ndarray, rest: np.ndarray):
    """Estimated products of all rows with rotated anchors, and how far they can be off."""
    size = anchors.shape[1]
    lowest = anchors.min(axis=1, keepdims=True)
    step = np.maximum((anchors.max(axis=1, keepdims=True) - lowest) / (2**PLANES - 1), 1e-9)
    levels = np.rint((anchors - lowest) / step).astype(np.int64)
    planes = [_pack_bits((levels >> p & 1).astype(np.uint8)) for p in range(PLANES)]
    missed = np.linalg.norm(anchors - lowest - levels * step, axis=1)
    words, estimate = planes[0].shape[1], 0
    for at in range(CODES):
        own = codes[:, at * words : (at + 1) * words]
        common = np.zeros((len(codes), len(anchors)), np.int32)
        for p, plane in enumerate(planes):
            for word in range(words):
                common += np.bitwise_count(own[:, word, None] & plane[:, word]).astype(np.int32) << p
        ones = np.bitwise_count(own).sum(axis=1, dtype=np.int64)[:, None]
        signed = lowest.T * (2 * ones - size) + step.T * (2 * common - levels.sum(axis=1))
        estimate = estimate + signed * (alignments[:, at] / np.sqrt(size))[:, None]
    length = np.linalg.norm(anchors, axis=1)
    off = rest[:, None] * length + (norm + rest)[:, None] * missed + 1e-6 * norm[:, None] * length + 1e-6
    return estimate, off


def _best(group: np.ndarray, score: np.ndarray, id: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are among the ``count`` first of their group, in order, and their places there."""
    order = np.lexsort([id, -score, group])
    ordered = group[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < count], place[place < count]


def best_in_block(rows: pa.Table, anchors: pa.RecordBatch, rotation: np.ndarray, count: int, same_label: bool) -> pa.RecordBatch:
    """For each anchor and each of its score ranges, the ``count`` best rows with scores in that range."""
    labels = pa.chunked_array([*rows["label"].chunks, anchors["label"]]).combine_chunks().dictionary_encode().indices.to_numpy()
    row_labels, anchor_labels = labels[: len(rows)], labels[len(rows) :]
    row_ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
    numbers, codes = _matrix(rows["numbers"], np.int64), _matrix(rows["codes"], np.uint64)
    alignments, norm, rest = _matrix(rows["alignments"], np.float64), rows["norm"].to_numpy(), rows["rest"].to_numpy()
    own = _matrix(anchors["numbers"], np.int64)
    low, high = (anchors[name].flatten().to_numpy().reshape(len(anchor_ids), -1) for name in ("low", "high"))
    ranges = low.shape[1]
    floor = low.copy()  # rises as soon as a range has enough rows
    best = np.zeros((3, 0), np.int64)
    for start in range(0, len(rows), STEP_ROWS):
        part = slice(start, start + STEP_ROWS)
        estimate, off = _intervals(own @ rotation, codes[part], alignments[part], norm[part], rest[part])
        least, most = estimate - off, estimate + off
        open_pairs = np.zeros(estimate.shape, bool)
        for at in range(ranges):
            open_pairs |= (most >= floor[:, at]) & (least <= high[:, at])
        open_pairs &= (row_labels[part, None] == anchor_labels) == same_label
        open_pairs &= row_ids[part, None] != anchor_ids
        row, anchor = np.nonzero(open_pairs)
        row += start
        scores = np.concatenate(
            [np.zeros(0, np.int64)]
            + [np.einsum("ij,ij->i", numbers[row[i : i + 65536]], own[anchor[i : i + 65536]]) for i in range(0, len(row), 65536)]
        )
        for at in range(ranges):
            fits = (scores >= floor[anchor, at]) & (scores <= high[anchor, at])
            best = np.hstack([best, [anchor[fits] * ranges + at, scores[fits], row_ids[row[fits]]]])
        chosen, place = _best(*best, count)
        best = best[:, chosen]
        full = best[:, place == count - 1]
        floor.reshape(-1)[full[0]] = full[1]
    columns = [anchor_ids[best[0] // ranges], best[0] % ranges, best[2], best[1]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "range", "id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, rotation: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``range``, ``rank`` from 1, ``id`` and ``score`` of the best rows for all anchors.

    ``low`` and ``high`` of an anchor hold the bounds of its score ranges.  The anchors are written once;
    every task reads them block by block, and keeps at most ``BLOCK_ROWS`` rows in memory.
    """
    folder = run_dir(rows.sparkSession, "anchors")
    anchors.write.parquet(folder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        held, held_rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                held_rows += batch.num_rows
            if held_rows and (batch is None or held_rows >= BLOCK_ROWS):
                block = pa.Table.from_batches(held)
                for part in dataset.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=BLOCK_ANCHORS):
                    if part.num_rows:
                        yield best_in_block(block, part, rotation, count, same_label)
                held, held_rows = [], 0

    found = rows.mapInArrow(run, "anchor_id long, range long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """For every anchor and each of its positives, the rows of other labels with the highest fitting scores.

    Components are multiplied by ``scale`` and rounded down; a score is the product of two such vectors.
    The positives of an anchor are the first ``positives`` other rows of its label, by falling score and
    then by id.  The ``negatives`` first rows of other labels follow whose score is ``low_percent`` to
    ``high_percent`` of the positive's.  The result has ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or empty or have a component that is null, not
    finite or above ``LARGEST`` after scaling, take no part.  Shorter vectors are filled up with zeros.  Of
    rows that share an id, the one with the smallest label and vector counts.  An empty table gives an
    empty result.
    """
    encoded, rotation = encode_vectors(vectors, id, label, vector, scale)
    encoded = stored(encoded, "vector-codes")
    rows = encoded.repartition(max(1, -(-encoded.count() // BLOCK_ROWS)), "id")
    chosen = vectors.where(is_anchor).select(F.col(id).cast("long").alias("id")).distinct()
    anchors = encoded.select("id", "label", "numbers").join(chosen, "id", "left_semi")

    everything = anchors.withColumn("low", F.array(F.lit(-(2**62)))).withColumn("high", F.array(F.lit(2**62)))
    near = stored(_search(rows, everything, rotation, positives, True), "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    scores = F.transform(F.array_sort(F.collect_list(F.struct("range", "positive_score"))), lambda x: x.positive_score)
    bounds = near.groupBy("anchor_id").agg(scores.alias("scores"))
    none = F.array_repeat(F.lit(-1).cast("long"), positives - F.size("scores"))  # no score is from 0 to -1
    low = F.transform("scores", lambda x: F.ceil(x * low_percent / F.lit(100)))
    high = F.transform("scores", lambda x: F.floor(x * high_percent / F.lit(100)))
    ranges = bounds.select(
        F.col("anchor_id").alias("id"), F.concat(low, F.transform(none, lambda x: x + 1)).alias("low"), F.concat(high, none).alias("high")
    )
    found = _search(rows, anchors.join(ranges, "id"), rotation, negatives, False)
    return found.join(near, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
