"""Texts as bytes, in bounded blocks, for operators that need Python inside tasks.

Words are the maximal runs of characters other than space and U+0009 to U+000D.
Those separators are single UTF-8 bytes, so ``bytes.split()`` finds exactly these words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame

from quarry.session import run_dir

BLOCK_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that nothing upstream runs again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for tasks that read or write its files themselves."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches holding about ``max_bytes`` of text, each with its texts as bytes.

    A null text counts as empty.  A single longer text makes a block of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def split_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and the words of all texts in one Arrow array."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    owner, words = pc.list_parent_indices(split), split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return np.bincount(owner.filter(filled).to_numpy(), minlength=len(texts)), words.filter(filled)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, by joining windows of doubling length."""
    factor = 0x9E3779B97F4A7C15
    result, done, level, size = None, 0, hashes, 1
    while True:
        if length & size:
            if result is None:
                result = level
            else:
                n = max(0, len(hashes) - done - size + 1)
                result = result[:n] * np.uint64(pow(factor, size, 1 << 64)) + level[done : done + n]
            done += size
        if done == length:
            return result
        n = max(0, len(level) - size)
        level = level[:n] * np.uint64(pow(factor, size, 1 << 64)) + level[size : size + n]
        size *= 2


def spread(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:n]) > 0
