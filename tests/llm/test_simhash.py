import re
from collections import Counter

import numpy as np
import xxhash

from quarry.llm import jobs, simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most three bits, by comparing everything."""
    ids, values = zip(*sorted(prints.items()))
    values, label = np.array(values, np.uint64), {}
    for i, start in enumerate(ids):
        todo = [] if start in label else [i]
        label.setdefault(start, start)
        while todo:
            for j in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= 3):
                if ids[j] not in label:
                    label[ids[j]] = start
                    todo.append(j)
    return label


def test_stored_documents(spark, sf001, stored_documents):
    prints = {i: plain_fingerprint(t) for i, t in stored_documents}
    labels = plain_components(prints)
    assert max(Counter(labels.values()).values()) > 1
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, sf001).collect()}
    assert found == {i: (f"{prints[i]:016x}", labels[i]) for i in prints}


def test_links_at_every_distance_and_in_crowded_halves(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    random = np.random.default_rng(3)
    values = {0, 2**64 - 1}
    for base in random.integers(0, 2**64, 40, np.uint64).tolist():
        values.add(base)
        for bits in (1, 2, 3, 4, 5):
            values.add(base ^ sum(1 << int(b) for b in random.choice(64, bits, replace=False)))
    shared = int(random.integers(0, 2**32)) << 32  # many fingerprints with an equal upper half
    values |= {shared | int(x) for x in random.integers(0, 2**12, 300)}
    prints = {v: v for v in values}
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(rows).collect()
    pairs = [(r.a % 2**64, r.b % 2**64) for r in links]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    assert {v: root(v) for v in values} == plain_components(prints)


def test_odd_rows(spark, documents):
    same = "one two three four five six seven"
    rows = [(5, same), (3, same.upper()), (9, None), (8, " \n\t"), (7, ""), (1, "two words"), (None, same), (5, same)]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (9, 7), (8, 7), (7, 7), (1, 1)}
    kept = simhash.keep_one_each(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_clashing_names_and_long_text(spark):
    rows = [(1, "word " * 200_000, 4, "x"), (2, "word " * 199_999, 5, "y")]
    wide = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component_id string")
    assert [r.component_id for r in simhash.near_duplicates(wide).collect()] == [1, 1]
    assert simhash.keep_one_each(wide).collect()[0].fingerprint == 4
