"""Find stretches of a text that repeat with one period, and keep only their first repetition.

Texts are searched scale by scale: periods from 1, then 2, 4, 8 words and so on up to twice as
many.  The words are cut into blocks so short that every run of such a period holds a whole block
and its next repetition.  The sum of squared differences between a block and each place in the
window that follows it is computed exactly, for all places at once, by a number theoretic
transform; where it is zero, the block occurs again and the distance is a candidate period.  Each
candidate is then extended word by word, which settles whether it is a run and where it ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import split_words, text_blocks

LEAST_WORDS = 12
# A prime with roots of unity for every power of two up to 2**30, and a number that generates them.
# Products of two remainders fit in 64 bits.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
# Numbers that one transform holds at a time, unless a single block needs more.
TRANSFORM_SIZE = 1 << 19
_P = np.uint64(PRIME)

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row; the result is in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        low, high = np.moveaxis(rows.reshape(shape[0], -1, 2, half), 2, 0)
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P * _roots(2 * half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(shape)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        low, high = np.moveaxis(rows.reshape(shape[0], -1, 2, half), 2, 0)
        high = high * _roots(2 * half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % _P


def repeated_blocks(words: np.ndarray, starts: np.ndarray, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and distances, from ``scale`` to below twice that, at which they occur again.

    ``words`` are positive numbers below ``PRIME``.  A distance at which the squared differences add
    up to a multiple of ``PRIME`` other than zero may be reported too.
    """
    window = scale + length - 1
    size = 1 << (window - 1).bit_length()
    padded = np.concatenate([words, np.zeros(2 * scale + length, np.uint64)])
    squares = np.concatenate([[np.uint64(0)], np.cumsum(padded * padded % _P)])
    found = [(starts[:0], starts[:0])]
    for part in np.array_split(starts, -(-len(starts) * size // TRANSFORM_SIZE)) if len(starts) else []:
        blocks, windows = np.zeros((2, len(part), size), np.uint64)
        blocks[:, :length] = padded[part[:, None] + np.arange(length - 1, -1, -1)]
        windows[:, :window] = padded[part[:, None] + scale + np.arange(window)]
        products = transform_back(transform(blocks) * transform(windows) % _P)[:, length - 1 : window]
        places = part[:, None] + scale + np.arange(scale)
        own = (squares[part + length] - squares[part])[:, None]
        differences = (own + squares[places + length] - squares[places]) % _P + 2 * (_P - products)
        at, distance = np.nonzero(differences % _P == 0)
        found.append((part[at], distance + scale))
    return tuple(map(np.concatenate, zip(*found)))


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays of one length are equal."""
    done, step = 0, 32
    while done < len(a):
        differs = a[done : done + step] != b[done : done + step]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done, step = done + step, step * 2
    return len(a)


def _recurs(words: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence, or the length of the array if there is none."""
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return gaps


def find_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``words``, sorted.

    A run is a stretch of at least ``least_words`` words, and at least two periods, that no
    neighbouring word continues with the same smallest period.  The last word must not occur
    elsewhere; a word that occurs once ends every run, so several texts of at most ``longest`` words
    can be searched together if such words stand between them.
    """
    gaps, runs, scale = _recurs(words), [], 1
    while 2 * scale <= longest:
        # A run of period q >= scale has q + 2 * length - 1 words or more, so it holds a whole
        # block, counted from the array's start, and its repetition.
        length = max(least_words // 4, scale // 2, 1)
        whole = len(words) // length
        # A block with a word that doesn't recur soon enough can't occur again within the window.
        soon = (gaps[: whole * length] < 2 * scale).reshape(whole, length).all(axis=1)
        for start, size, period in runs:
            # Inside a run with a period no longer than the block, it occurs again at the run's own
            # periods only.
            if period <= length:
                soon[-(-start // length) : max(0, start + size - 2 * scale) // length] = False
        starts, periods = repeated_blocks(words.astype(np.uint64), np.flatnonzero(soon) * length, length, scale)
        order = np.argsort(starts, kind="stable")
        starts, periods = starts[order], periods[order]
        new = np.ones(len(starts), bool)
        for start, size, period in runs:  # multiples of a run's period tell nothing new
            if size >= scale + length:
                inside = slice(*np.searchsorted(starts, [start, start + size]))
                within = starts[inside] + periods[inside] + length <= start + size
                new[inside] &= ~(within & (periods[inside] % period == 0))
        order = np.lexsort([starts[new], periods[new]])
        last, reached = 0, 0
        for start, period in zip(starts[new][order].tolist(), periods[new][order].tolist()):
            if period == last and start < reached:
                continue
            ahead = _equal_ahead(words[start:-period], words[start + period :])
            behind = _equal_ahead(words[:start][::-1], words[period : start + period][::-1])
            last, reached = period, start + ahead
            if behind + ahead + period >= max(least_words, 2 * period):
                runs.append((start - behind, behind + ahead + period, period))
        scale *= 2
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _runs_of_texts(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and remaining text of each text."""
    counts, words = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    # every text is followed by a word of its own
    before = np.concatenate([[0], np.cumsum(counts)])
    joined = np.insert(numbers, before[1:], len(numbers) + 1 + np.arange(len(texts)))
    first = before[:-1] + np.arange(len(texts))
    runs = find_runs(joined, int(counts.max(initial=0)))
    text_of = np.searchsorted(first, runs[:, 0], side="right") - 1

    steps = np.zeros(len(joined) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.delete(np.cumsum(steps[:-1]) == 0, before[1:] + np.arange(len(texts)))
    left = np.concatenate([[0], np.cumsum(kept)])[before]
    remaining = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))

    fields = [pa.array(runs[:, 0] - first[text_of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    ends = np.searchsorted(text_of, np.arange(len(texts) + 1))
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUN_TYPE.value_type)))
    return counts, found, pc.binary_join(remaining, " ")


def collapse_runs(documents: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keys`` of every row, ``n_words``, its ``runs`` and its ``collapsed_text``.

    ``runs`` lists start, length and period in words, by start and period.  ``collapsed_text`` has
    the words, joined by single spaces, that no run holds after its first period.  Words are
    separated by spaces and U+0009 to U+000D.  A null or blank text has no words and no runs, and its
    collapsed text is empty.  Repeated rows are treated alike, and an empty table stays empty.  Keys keep
    their names, also where a result column has the same.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "__text"):
            counts, runs, remaining = _runs_of_texts(texts)
            columns = [*block.columns[:-1], pa.array(counts, pa.int64()), runs, remaining]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = documents.select(*[F.col(key).alias(f"key{i}") for i, key in enumerate(keys)], F.col(text).alias("__text"))
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    names = [*rows.columns[:-1], "n_words", "runs", "collapsed_text"]
    found = rows.mapInArrow(run, f"{kinds}n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    return found.toDF(*keys, *names[-3:])
