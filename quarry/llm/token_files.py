"""Write a corpus as files of token ids that a trainer can map into memory, and read them back.

A part of the corpus has two files.  ``.ids`` is the ids of its documents, one after another, as
little-endian numbers of two bytes, or four for large vocabularies.  ``.index`` says where each
document ends and which key it has.  Both are ascending numbers, held in Elias-Fano form: the low
bits of each number as they are, the high bits as the places of ones in a string of bits.  That takes
about two bits more for each document than its low bits do, and any entry can be read by itself.

A task writes its files under names of its own and reports them when they are complete.  What a lost
or repeated task leaves behind is never listed, so it is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import open_folder, split_words, text_blocks
from quarry.session import run_dir

# Bits in a block of the high part; a directory says how many ones stand before each block.
BLOCK_BITS = 512
# Text that one pair of files holds, and the least that is worth a task of its own.
PART_BYTES, LEAST_BYTES = 256 << 20, 4 << 20
# Ids that are read at a time, unless a single document has more.
READ_IDS = 1 << 20
# Distinct words whose ids a task remembers.
KNOWN_WORDS = 1_000_000
# Texts or words that the library encodes in one call; its results take far more room than the ids.
ENCODED_AT_ONCE = 4096


def pack_ascending(values: np.ndarray) -> bytes:
    """Elias-Fano form of ascending numbers from 0 to below 2**64."""
    count, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(1, count)).bit_length() - 1)
    values = values.astype(np.uint64)
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros((int(places[-1]) // BLOCK_BITS + 1 if count else 0, BLOCK_BITS), np.uint8)
    high.reshape(-1)[places] = 1
    before = np.cumsum(high.sum(axis=1, dtype=np.uint32), dtype=np.uint32)
    parts = [np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"), before]
    return b"".join([struct.pack("<QQQ", count, width, len(high)), *(p.tobytes() for p in parts)])


class AscendingNumbers:
    """Reads single entries of numbers packed by ``pack_ascending``."""

    def __init__(self, data: memoryview | bytes):
        self.count, self.width, blocks = struct.unpack_from("<QQQ", data)
        sizes = [-(-self.count * self.width // 8), blocks * BLOCK_BITS // 8, blocks * 4]
        ends = np.cumsum([24, *sizes]).tolist()
        self.size = ends[-1]
        self.low = np.frombuffer(data, np.uint8, sizes[0], 24)
        self.high = np.frombuffer(data, np.uint8, sizes[1], ends[1]).reshape(blocks, BLOCK_BITS // 8)
        self.up_to = np.frombuffer(data[ends[2] : ends[3]], np.uint32)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the places ``at``, as unsigned 64-bit numbers."""
        block = np.searchsorted(self.up_to, at, side="right")
        inside = at - np.where(block > 0, self.up_to[block - 1], 0)
        ones = np.cumsum(np.unpackbits(self.high[block], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        place = block * BLOCK_BITS + (ones > inside[:, None]).argmax(axis=1)
        bits = at[:, None] * self.width + np.arange(self.width)
        low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(np.uint64) << np.arange(self.width, dtype=np.uint64)
        return ((place - at).astype(np.uint64) << np.uint64(self.width)) | low.sum(axis=1, dtype=np.uint64)


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    return Tokenizer.from_str(definition)


def _encode(tokenizer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and the ids of all texts."""
    sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(texts), ENCODED_AT_ONCE):
        part = [t.decode("utf-8", "replace") for t in texts[start : start + ENCODED_AT_ONCE]]
        found = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
    return np.concatenate(sizes), np.concatenate(ids)


class WordEncoder:
    """Encodes texts by their distinct words, and remembers the ids of up to ``KNOWN_WORDS`` of them."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.words, self.ends, self.ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts."""
        counts, words = split_words(texts)
        words = words.dictionary_encode()
        known = pc.index_in(words.dictionary, self.words)
        if len(self.words) + known.null_count > KNOWN_WORDS:
            self.forget()
            known = pa.nulls(len(words.dictionary), pa.int32())
        new = words.dictionary.filter(known.is_null())
        sizes, ids = _encode(self.tokenizer, new.view(pa.binary()).to_pylist())
        place = known.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

        at = place[words.indices.to_numpy()]
        lengths = self.ends[at + 1] - self.ends[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.ends[at] - before[:-1], lengths) + np.arange(before[-1])
        return np.diff(before[np.concatenate([[0], np.cumsum(counts)])]), self.ids[places]


def _writer(folder: str, definition: str, end_id: int, words_apart: bool) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, lengths, keys, first = _load_tokenizer(definition), None, [], [], None
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4")
        name = f"part-{uuid.uuid4().hex}"
        encode = WordEncoder(tokenizer).encode if words_apart else partial(_encode, tokenizer)
        for block, texts in text_blocks(batches):
            if out is None:
                store, path = open_folder(folder)
                store.create_dir(path, recursive=True)
                out, first = store.open_output_stream(f"{path}/{name}.ids"), block.slice(0, 1)
            sizes, ids = encode(texts)
            out.write(np.insert(ids, np.cumsum(sizes), end_id).astype(kind).tobytes())
            lengths.append(sizes + 1)
            keys.append(block.column(0))
        if out is None:
            return
        out.close()
        ends, keys = np.cumsum(np.concatenate(lengths)), pa.chunked_array(keys)
        known = keys.drop_null().to_numpy()  # rows without a key come first
        lowest = int(known[0]) if len(known) else 0
        above = known.astype(np.int64).view(np.uint64) - np.uint64(lowest % (1 << 64))
        with store.open_output_stream(f"{path}/{name}.index") as index:
            index.write(struct.pack("<qQ", lowest, keys.null_count) + pack_ascending(ends) + pack_ascending(above))
        columns = [first.column(0), first.column(1), *map(pa.array, [[name], [kind.itemsize], [len(ends)], [int(ends[-1])]])]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "tie", "name", "id_bytes", "documents", "ids"])

    return run


def write_token_files(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1, words_apart: bool = False
) -> DataFrame:
    """Write the token ids of all texts, in ascending order of an integer key, and return the list of files.

    ``tokenizer`` is the path of a definition for the tokenizers library, read once.  ``end_id`` follows
    every document.  Set ``words_apart`` for tokenizers that drop white space and so encode each word by
    itself: a task then encodes every distinct word once, with the same result.

    A null text is empty and has the end id alone.  Rows without a key come first.  Rows that repeat a key
    are ordered by a hash of their text.  An empty table gives no files.  The list has one row for each
    pair of files: ``folder``, ``name``, ``id_bytes``, ``documents``, ``ids`` and ``start``, the number of
    ids in the files before it.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "token-files")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(-(-size // PART_BYTES), min(2 * spark.sparkContext.defaultParallelism, -(-size // LEAST_BYTES)), 1)
    ordered = rows.repartitionByRange(parts, "key", "tie").sortWithinPartitions("key", "tie")
    written = ordered.mapInArrow(
        _writer(f"{folder}/data", definition, end_id, words_apart),
        "key long, tie long, name string, id_bytes long, documents long, ids long",
    )
    written.write.parquet(f"{folder}/written")
    before = Window.orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, -1)  # one row for each pair of files
    files = spark.read.schema(written.schema).parquet(f"{folder}/written").select(
        F.lit(f"{folder}/data").alias("folder"), "name", "id_bytes", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")
    )
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        store, path = open_folder(part["folder"])
        with store.open_input_stream(f"{path}/{part['name']}.index") as file:
            index = memoryview(file.read())
        lowest, nulls = struct.unpack_from("<qQ", index)
        ends = AscendingNumbers(index[16:])
        keys = AscendingNumbers(index[16 + ends.size :])
        kind = np.dtype(f"<u{part['id_bytes']}")
        with store.open_input_file(f"{path}/{part['name']}.ids") as ids:
            done, begin = 0, 0
            while done < ends.count:
                bounds = ends[np.arange(done, min(done + 4096, ends.count))].astype(np.int64)
                bounds = bounds[: max(1, int(np.searchsorted(bounds, begin + READ_IDS, side="right")))]
                at = np.arange(done, done + len(bounds)) - nulls
                own = np.zeros(len(at), np.int64)
                own[at >= 0] = (keys[at[at >= 0]] + np.uint64(lowest % (1 << 64))).view(np.int64)
                found = ids.read_at(int(bounds[-1] - begin) * kind.itemsize, begin * kind.itemsize)
                wide = np.frombuffer(found, kind).astype("<u4")
                starts = np.concatenate([[begin], bounds[:-1]])
                offsets = pa.py_buffer(np.concatenate([starts - begin, [bounds[-1] - begin]]).astype(np.int32) * np.int32(4))
                columns = [
                    pa.array(own, mask=at < 0),
                    pa.array(starts + part["start"]),
                    pa.array(bounds - starts),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(wide)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", "ids"])
                done, begin = done + len(at), int(bounds[-1])


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids`` of every document in the listed files.

    ``start`` is the number of ids before the document in the whole corpus.  ``ids`` are its ids with
    the end id, as little-endian numbers of four bytes.
    """
    parts = max(1, files.count())
    found = files.repartitionByRange(parts, "start").mapInArrow(_read, "key long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("key", key)
