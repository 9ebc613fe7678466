"""Remove passages that already stand in an earlier document.

Windows of words are matched level by level.  A window of full length is filed under the smallest
hash among the windows of half its length inside it.  Only where such a half window repeats across
documents is it extended to twice the length and compared.  Longer repeats consist of full windows,
so the doubling ends there.

Neighbouring windows mostly share their smallest half window.  They travel as one run, packed in
arrays, which keeps the shuffle near the size of the text.  Windows that repeat inside one block of
documents are settled there, so a passage found everywhere is sent once per block, not per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import spread, text_blocks, window_hashes, word_hashes

# Low bytes of a window's hash that are compared besides four bytes of its half window's hash.
WINDOW_BYTES = 5
BLOCK_BYTES = 8 << 20

_SCHEMA = "part int, settled boolean, doc binary, mark binary, start binary, count binary, half binary, window binary"
_DTYPES = {"doc": np.int64, "mark": np.int32, "start": np.int32, "count": np.uint16, "half": np.uint32}


def _windows(words: list[list[bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, half-window hash and full hash of every window."""
    half = (length + 1) // 2
    lengths = np.array([len(w) for w in words])
    hashes = word_hashes([w for doc in words for w in doc])
    starts = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = np.flatnonzero(starts + length <= np.repeat(lengths, lengths))
    if not len(inside):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    halves = spread(window_hashes(hashes, half))
    lowest = np.lib.stride_tricks.sliding_window_view(halves, length - half + 1).min(axis=1)[inside]
    docs = np.repeat(np.arange(len(words)), lengths)[inside]
    return docs, starts[inside], spread(lowest), spread(window_hashes(hashes, length)[inside])


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a key that also belongs to a smaller document."""
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    first = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    later = np.empty(len(keys), bool)
    later[order] = docs[order] > first[np.cumsum(new) - 1]
    return later


def _pack(length: int, parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for block, texts in text_blocks(batches, max_bytes=BLOCK_BYTES):
            docs, starts, half, window = _windows([t.split() for t in texts], length)
            if not len(docs):
                continue
            ids, marks = (block.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "mark"))
            settled = _later(window, ids[docs])
            part = np.where(settled, ids[docs] % parts, (half >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32))
            part = part.astype(np.int64) * 2 + settled
            same = (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1] + 1) & (part[1:] == part[:-1])
            same &= settled[1:] | (half[1:] == half[:-1])
            first = np.flatnonzero(np.r_[True, ~same])
            count = np.diff(np.r_[first, len(docs)])
            pieces = -(-count // 65535)  # a count has two bytes
            if pieces.max() > 1:
                first = np.repeat(first, pieces) + 65535 * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                count = np.diff(np.r_[first, len(docs)])
            order = np.argsort(part[first], kind="stable")
            runs = first[order]
            values = {
                "doc": ids[docs[runs]],
                "mark": marks[docs[runs]],
                "start": starts[runs],
                "count": count[order],
                "half": half[runs] & np.uint64(0xFFFFFFFF),
            }
            values = {k: v.astype(_DTYPES[k]) for k, v in values.items()}
            full = window[np.argsort(part, kind="stable")].view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES]
            edges = np.r_[0, np.flatnonzero(np.diff(part[runs])) + 1, len(runs)]
            ends = np.r_[0, np.cumsum(count[order])]
            rows = []
            for a, b in zip(edges, edges[1:]):
                done = bool(part[runs[a]] % 2)
                packed = {k: v[a:b].tobytes() for k, v in values.items() if not (done and k == "half")}
                if not done:
                    packed["window"] = full[ends[a] : ends[b]].tobytes()
                rows.append({"part": int(part[runs[a]] // 2), "settled": done} | packed)
            schema = schema or pa.schema(
                [("part", pa.int32()), ("settled", pa.bool_()), *[(k, pa.binary()) for k in (*_DTYPES, "window")]]
            )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _compare(rows: pa.Table) -> pa.Table:
    """Runs of windows of one part that also stand in a smaller document."""
    found = []
    for settled in (True, False):
        mine = rows.filter(pa.compute.equal(rows["settled"], settled))
        if not mine.num_rows:
            continue
        read = {k: np.frombuffer(b"".join(mine[k].to_pylist()), t) for k, t in _DTYPES.items() if not (settled and k == "half")}
        count = read["count"].astype(np.int64)
        if settled:
            found.append((read["doc"], read["mark"], read["start"], count))
            continue
        packed = np.frombuffer(b"".join(mine["window"].to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES)
        # first level: half windows that stand in more than one document
        order = np.argsort(read["half"], kind="stable")
        edge = np.flatnonzero(np.r_[True, np.diff(read["half"][order]) != 0])
        docs = read["doc"][order]
        shared = np.minimum.reduceat(docs, edge) < np.maximum.reduceat(docs, edge)
        keep = np.zeros(len(order), bool)
        keep[order] = np.repeat(shared, np.diff(np.r_[edge, len(order)]))
        if not keep.any():
            continue
        # second level: the full windows around them
        window = np.zeros((int(count[keep].sum()), 8), np.uint8)
        window[:, :WINDOW_BYTES] = packed[np.repeat(keep, count)]
        run = np.repeat(np.flatnonzero(keep), count[keep])
        inner = np.arange(len(run)) - np.repeat(np.cumsum(count[keep]) - count[keep], count[keep])
        keys = spread(window.view(np.uint64).ravel()) + read["half"][run].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hit = _later(spread(keys), read["doc"][run])
        run, start = run[hit], read["start"][run[hit]] + inner[hit]
        found.append((read["doc"][run], read["mark"][run], start, np.ones(len(run), np.int64)))
    if not found:
        found = [(np.empty(0, np.int64),) * 4]
    doc, mark, start, count = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, mark, doc))
    doc, mark, start, count = (x[order].astype(np.int64) for x in (doc, mark, start, count))
    ends = start + count
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] != ends[:-1])][: len(doc)])
    last = np.r_[first[1:], len(doc)][: len(first)] - 1
    columns = (doc[first], mark[first].astype(np.int32), start[first].astype(np.int32), ends[last].astype(np.int32))
    return pa.table(dict(zip(("doc", "mark", "start", "end"), columns)))


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """``doc``, ``mark`` and ``spans`` of the documents that hold windows of an earlier document.

    A document is earlier if its key is smaller; rows with equal keys are not compared with each
    other, and rows without a key neither lose passages nor make others lose them.  ``mark`` is a
    hash of the text that tells rows with equal keys apart.  ``spans`` lists the first window of each
    run and the first one after it, in no order.
    """
    spark = documents.sparkSession
    # more parts only make each of them smaller; the result is the same
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.hash(text).alias("mark"), F.col(text).alias("text")
    )
    packed = rows.mapInArrow(_pack(window, parts), _SCHEMA)
    found = packed.groupBy("part").applyInArrow(_compare, "doc long, mark int, start int, end int")
    return found.groupBy("doc", "mark").agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("spans"))


def remove_repeats(
    documents: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text", window: int = 13
) -> DataFrame:
    """The given columns of every document with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the words outside all repeated windows, joined by single spaces.  Every window
    is judged on the whole texts, not on what is left of them.  Null and blank texts keep no words.
    """
    found = find_repeats(documents, key, text, window).select(
        F.col("doc").alias("__doc"), F.col("mark").alias("__mark"), F.col("spans").alias("__spans")
    )
    rows = documents.select(
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)],
        F.col(key).cast("long").alias("__key"),
        F.hash(text).alias("__hash"),
        F.col(text).alias("text"),
    )
    joined = rows.join(found, (F.col("__key") == F.col("__doc")) & (F.col("__hash") == F.col("__mark")), "left").select(
        *[f"c{i}" for i in range(len(columns))], "text", "__spans"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            spans = block.column("__spans")
            n_words, n_removed, kept = [], [], []
            for i, t in enumerate(texts):
                words = t.split()
                n_words.append(len(words))
                if spans[i].is_valid:
                    start, end = np.array(spans[i].values).reshape(-1, 2).T.astype(np.int64)
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, end + window - 1, -1)
                    words = [w for w, gone in zip(words, np.cumsum(steps) > 0) if not gone]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    *[block.column(i) for i in range(len(columns))],
                    *[pa.array(x, pa.int64()) for x in (n_words, n_removed)],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=[*[f"c{i}" for i in range(len(columns))], "n_words", "n_removed", "kept_text"],
            )

    made = [F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")]
    schema = joined.drop("text", "__spans").select("*", *made).schema
    result = joined.mapInArrow(run, schema)
    return result.withColumnsRenamed({f"c{i}": c for i, c in enumerate(columns)})
