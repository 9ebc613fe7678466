import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.token_files import AscendingNumbers, pack_ascending, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 5, 3000, 2**40, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 2, 1000, 5000])
def test_ascending_numbers_in_any_order(count, top):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, top, count, np.uint64, endpoint=True))
    packed = AscendingNumbers(pack_ascending(values))
    at = rng.permutation(count)
    assert (packed[at] == values[at]).all()


def test_document_ends_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 600, 100_000))
    assert len(pack_ascending(ends)) * 8 / len(ends) < 12  # of which 8 are low bits


def expected(rows, tokenizer):
    encode, start = Tokenizer.from_file(tokenizer).encode, 0
    for key, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        yield key, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def written_and_read(spark, rows, tokenizer, **options):
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    files = write_token_files(table, tokenizer, **options)
    return files, sorted(read_token_files(files).collect(), key=lambda r: r.start)


@pytest.mark.parametrize(("tokenizer", "options"), [(WORDS, {"words_apart": True}), (WORDS, {}), (BYTES, {})])
def test_read_back_what_was_encoded(spark, tokenizer, options):
    texts = [None, "", " \n", "It's 12 o'clock", "É́ ́a b c <|endoftext|>x", "中文 Ünï", "word " * 200_000]
    rows = [(i * 7 - 9, text) for i, text in enumerate(texts)]
    _, found = written_and_read(spark, [(*row, "x", None) for row in rows], tokenizer, **options)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found] == list(expected(rows, tokenizer))


def test_missing_and_repeated_keys_and_many_files(spark):
    rows = [(None, "no key")] * 3 + [(5, "twice")] * 2 + [(i, f"text {i} " * 2500) for i in range(-300, 300)]
    files, found = written_and_read(spark, [(*row, "x", 1) for row in rows], WORDS, words_apart=True)
    assert files.count() > 1
    assert [r.doc_id for r in found] == [None] * 3 + sorted(key for key, _ in rows if key is not None)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]


def test_empty_table(spark):
    files, found = written_and_read(spark, [], WORDS)
    assert files.count() == 0 and found == []
