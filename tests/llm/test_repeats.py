import hashlib
import re

import pytest

from quarry.llm import jobs
from quarry.llm.repeats import remove_repeats


def plain_repeats(rows, size=13):
    """Kept words of each (doc_id, text) row."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - size + 1) if i is not None else ():
            key = tuple(w[k : k + size])
            first[key] = min(i, first.get(key, i))
    result = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - size + 1) if i is not None else ():
            if first[tuple(w[k : k + size])] < i:
                gone |= set(range(k, k + size))
        result.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return result


def test_stored_documents(spark, sf001, stored_documents):
    expected = {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_repeats(stored_documents)}
    found = {tuple(r) for r in jobs.passages_seen_before(spark, sf001).collect()}
    assert found == expected
    assert sum(r[2] for r in found) > 0


def words(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


ODD = [
    (5, words(0, 40)),
    (9, "x " + words(10, 23) + " y " + words(0, 12)),  # 13 words repeat, 12 do not
    (3, words(30, 60) + "\n\n" + words(30, 60)),
    (7, None),
    (8, ""),
    (None, words(0, 40)),
    (5, words(0, 40)),
    (5, words(30, 50)),
    (6, "same " * 70_000),
    (2, "same " * 14),
    (4, words(0, 5)),
]


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("window", [13, 4, 50])
def test_odd_rows(spark, documents, partitions, window):
    found = remove_repeats(documents(ODD).repartition(partitions), ["doc_id"], window=window).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_repeats(ODD, window)))


def test_empty_table_and_clashing_names(spark, documents):
    assert remove_repeats(documents([]), ["doc_id"]).count() == 0
    rows = spark.createDataFrame([(1, words(0, 20), 7), (2, words(0, 20), 8)], "doc_id long, text string, doc int")
    assert sorted(tuple(r)[:4] for r in remove_repeats(rows, ["doc_id", "doc"]).collect()) == [(1, 7, 20, 0), (2, 8, 20, 20)]
