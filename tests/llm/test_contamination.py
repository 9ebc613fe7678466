import hashlib
import pickle
import re

import pytest

from quarry.llm import contamination, jobs


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hits, found = plain_words(text), set(), set()
    for item, item_text in items:
        wanted = plain_words(item_text)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hits |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hits), sorted(found)


def test_stored_documents(spark, sf0001):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    leaks = 0
    for r in jobs.benchmark_leaks(spark, sf0001).collect():
        words, hits, found = plain_hits(documents[r.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (words, hits, len(found), digest, hits > 0)
        leaks += hits > 0
    assert leaks


LONG = " ".join(f"w{i}" for i in range(25))
DOCUMENTS = [
    (1, "Start! " + LONG.upper().replace(" ", " - ") + ", end."),
    (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8 other w9 w10"),
    (3, "a Short, item? and Short item"),
    (4, None),
    (5, ""),
    (6, " ".join(f"w{i}" for i in range(15, 25)) + " w0"),
    (7, "short"),
    (7, "item"),
    (8, "é1 ß " * 30_000 + LONG),
]
ITEMS = [(10, LONG), (9, "short ITEM"), (8, None), (7, "..."), (None, "zz"), (10, LONG)]


@pytest.mark.parametrize("part_words", [1_000_000, 1])
def test_odd_rows_and_benchmark_in_parts(spark, documents, monkeypatch, part_words):
    monkeypatch.setattr(contamination, "PART_WORDS", part_words)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.find_contamination(documents(DOCUMENTS), benchmark, ["doc_id", "text"]).collect()
    assert len(found) == len(DOCUMENTS)
    for r in found:
        assert (r.n_words, len(r.hits), sorted(r["items"])) == plain_hits(r.text, ITEMS)
    clean = contamination.remove_contaminated(documents(DOCUMENTS), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 7, 7]
    assert clean.columns == documents(DOCUMENTS).columns
    texts = {r.doc_id: r.text for r in contamination.remove_passages(documents(DOCUMENTS[:6]), benchmark).collect()}
    assert texts == {1: "Start! , end.", 2: DOCUMENTS[1][1], 3: "a ? and ", 4: None, 5: "", 6: " w0"}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.remove_contaminated(documents(DOCUMENTS), benchmark).count() == len(DOCUMENTS)
    assert contamination.remove_contaminated(documents([]), benchmark).count() == 0


def test_a_large_part_stays_small():
    words = [b"word%d" % (i * 7919 % 1_000_003) for i in range(1_000_000)]
    windows = contamination.WindowSet([(str(i), words[i : i + 200]) for i in range(0, len(words), 200)], 10)
    assert len(pickle.dumps(windows)) < 50e6
    starts, found = windows.find([b"", *words[395:415], b"other"])
    assert starts == {10: [*range(6, 12)]} and set().union(*found.values()) == {"400"}
