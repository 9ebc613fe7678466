"""Find and remove benchmark passages in training documents.

The benchmark's word windows go to every task as a set of sorted hashes, some 30 bytes a word; a larger
benchmark is taken in several parts.  Documents are scanned window by window, and every hit is compared word by
word.  A-Z count as a-z, and ASCII characters other than letters and digits separate words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import covered, spread, stored, text_blocks, window_hashes, word_hashes

# Words of benchmark text that one broadcast part holds at most, unless a single item is longer.
PART_WORDS = 1_000_000
_FILTER_BITS = 22

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowSet:
    """The windows of some items as sorted hashes, each with the place in the items' text that confirms it."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        items = [(name, words) for name, words in items if words]
        self.names = [name for name, _ in items]
        words = [w for _, words in items for w in words]
        self.text = b" ".join(words)
        self.places = np.cumsum([0, *(len(w) + 1 for w in words)])
        sizes = np.array([len(words) for _, words in items], np.int64)
        self.first_words = np.cumsum(sizes) - sizes
        item = np.repeat(np.arange(len(sizes)), sizes)
        length = np.minimum(sizes, window)[item]
        whole = np.arange(len(words)) + length <= (self.first_words + sizes)[item]
        hashes = word_hashes(words)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.windows = {}
        for n in np.unique(length).tolist():
            starts = np.flatnonzero(whole & (length == n))
            keys = spread(window_hashes(hashes, n)[starts])
            order = np.argsort(keys)
            self.windows[n] = keys[order], starts[order].astype(np.uint32)
            self.filter[self._slots(keys)] = True

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, words: list[bytes]) -> tuple[dict[int, list[int]], dict[int, set]]:
        """Start positions of windows by length, and the items of the window at each start."""
        hashes, starts, items = word_hashes(words), defaultdict(list), defaultdict(set)
        for length, (known, places) in self.windows.items():
            if len(words) < length:
                continue
            keys = spread(window_hashes(hashes, length))
            likely = np.flatnonzero(self.filter[self._slots(keys)])
            first, last = (np.searchsorted(known, keys[likely], side) for side in ("left", "right"))
            for i, a, b in zip(*(x[first < last].tolist() for x in (likely, first, last))):
                passage = b" ".join(words[i : i + length])
                at = places[a:b].astype(np.int64)
                begins, ends = self.places[at].tolist(), self.places[at + length].tolist()
                same = [self.text[begin : end - 1] == passage for begin, end in zip(begins, ends)]
                if any(same):
                    starts[length].append(i)
                    items[i].update(self.names[n] for n in np.searchsorted(self.first_words, at[same], "right") - 1)
        return starts, items


def _scan(windows, columns: list[str], schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "__text"):
            words = [normal_words(t) for t in texts]
            # all texts in a row, with a word that no item has between them
            ends = np.cumsum([len(w) + 1 for w in words])
            starts, items = windows.value.find([w for doc in words for w in (*doc, b"")])
            hit = np.zeros(ends[-1], bool)
            for length, at in starts.items():
                hit |= covered(len(hit), np.array(at), length)
            hits: list[list[int]] = [[] for _ in texts]
            found: list[set] = [set(x or ()) for x in block.column("__items").to_pylist()]
            for i in np.flatnonzero(hit):
                doc = int(np.searchsorted(ends, i, side="right"))
                hits[doc].append(int(i - (ends[doc - 1] if doc else 0)))
            for i, ids in items.items():
                found[int(np.searchsorted(ends, i, side="right"))] |= ids
            hits = [sorted({*new, *(old or ())}) for new, old in zip(hits, block.column("__hits").to_pylist())]
            made = {
                "__words": [len(w) for w in words],
                "__hits": hits,
                "__items": [sorted(x, key=lambda s: s or "") for x in found],
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else block.column(f.name).cast(f.type) for f in schema],
                schema=schema,
            )

    return run


def _parts(benchmark: DataFrame, item: str, text: str) -> Iterator[list]:
    """The benchmark's items in lists of at most ``PART_WORDS`` words."""
    part, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), text)
    for name, value in rows.toLocalIterator():
        words = normal_words(value.encode())
        if part and size + len(words) > PART_WORDS:
            yield part
            part, size = [], 0
        part.append((name, words))
        size += len(words)
    yield part


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    columns: list[str],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """The given columns of every document with ``n_words``, ``hits`` and ``items``.

    ``hits`` has the positions of all words inside a window of ``window`` words that also stands in
    a benchmark item, and ``items`` the ids of those items as strings.  An item shorter than the
    window counts as one window of its own length.  Null and blank texts have no words and no hits;
    so has everything if the benchmark is empty.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    kept = [F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]
    rows = documents.select(
        *kept,
        F.col(text).alias("__text"),
        F.lit(0).alias("__words"),
        F.lit(None).cast("array<int>").alias("__hits"),
        F.lit(None).cast("array<string>").alias("__items"),
    )
    parts = _parts(benchmark, item, item_text)
    part = next(parts)
    while part is not None:
        after = next(parts, None)
        wanted = rows.schema if after else rows.drop("__text").schema
        windows = spark.sparkContext.broadcast(WindowSet(part, window))
        rows = rows.mapInArrow(_scan(windows, columns, to_arrow_schema(wanted)), wanted)
        if after:
            rows = stored(rows, "contamination")
        part = after
    return rows.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)],
        F.col("__words").cast("long").alias("n_words"),
        F.col("__hits").alias("hits"),
        F.array_compact("__items").alias("items"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any word in a benchmark window; all others stay as they are."""
    found = find_contamination(documents, benchmark, documents.columns, **options)
    return found.where(F.size("hits") == 0).select(*documents.columns)


def remove_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with the benchmark passages cut from their texts.

    A cut goes from the first to the last letter or digit of each run of hit words; what separates
    it from the words around it stays.
    """

    @F.udf("string")
    def cut(value: str | None, hits: list[int]) -> str | None:
        if not hits:
            return value
        data = value.encode()
        marks = np.frombuffer(data.translate(_WORD_BYTES), np.uint8) != 0x20
        edges = np.flatnonzero(np.diff(np.r_[False, marks, False]))
        starts, ends = edges[::2], edges[1::2]
        runs = np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1)
        kept, at = [], 0
        for run in runs:
            kept.append(data[at : starts[run[0]]])
            at = ends[run[-1]]
        return b"".join([*kept, data[at:]]).decode()

    found = find_contamination(documents, benchmark, documents.columns, text=text, **options)
    return found.withColumn(text, cut(text, "hits")).select(*documents.columns)
