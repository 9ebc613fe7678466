import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import words
from tests.oracle import assert_same


def java_split(s, sep=" "):
    parts = s.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def lines(root):
    return pq.read_table(os.path.join(root, "word_lines.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_top_words_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(words.top_words(spark, root), root, words.TOP_WORDS_SQL)


def test_split_rule(spark):
    from pyspark.sql import functions as F
    from quarry.functions.text import split_words

    # made-up lines covering the edge cases of the split rule
    cases = ["", "   ", "u  v ", " a", "a\tb c", "x　y  ", "a\n "]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = [r.w for r in df.select(split_words("value").alias("w")).collect()]
    assert got == [java_split(c) for c in cases]


def test_top_words_brute_force(spark, odd):
    counts = Counter(w for r in lines(odd) for w in java_split(r["value"]))
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]
    got = [(r.word, r["count"]) for r in words.top_words(spark, odd).orderBy("rank").collect()]
    assert got == exp


def test_sampled_hot_words_bounds(spark, sf001):
    counts = Counter(w for r in lines(sf001) for w in java_split(r["value"]))
    rows = words.sampled_hot_words(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    for r in rows:
        c = counts[r.word]
        assert abs(r.sample_count - 0.4 * c) <= 5 * math.sqrt(0.4 * c) + 1
    c3 = counts[rows[-1].word]
    reported = {r.word for r in rows}
    assert all(v <= c3 + 10 * math.sqrt(c3) + 2 for w, v in counts.items() if w not in reported)


def test_tokenize(spark, odd):
    import re

    exp = {}
    for r in lines(odd):
        v = r["value"].lower()
        ws = re.split("[ \t\n\x0b\x0c\r]", v)
        while len(ws) > 1 and ws[-1] == "":
            ws.pop()
        if ws == [""] and v != "":
            ws = []
        exp[r["line_id"]] = (ws, re.findall("[A-Za-z0-9_]+", v))
    got = {r.line_id: (r.ws_tokens, r.word_tokens) for r in words.tokenize_lines(spark, odd).collect()}
    assert got == exp


def test_lines_by_day(spark, odd):
    assert_same(words.lines_by_day(spark, odd), odd, words.LINES_BY_DAY_SQL)


def test_hashed_term_features(spark, odd):
    rows = words.hashed_term_features(spark, odd).collect()
    assert len(rows) == len(lines(odd))
    assert all(len(r.tfidf) == 20 and all(x >= 0 for x in r.tfidf) for r in rows)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_features_brute_force(spark, odd):
    import re

    rows = lines(odd)
    m = len(rows)
    tfs = {}
    for r in rows:
        v = r["value"].lower()
        toks = re.split("[ \t\n\x0b\x0c\r]", v)
        while len(toks) > 1 and toks[-1] == "":
            toks.pop()
        if toks == [""] and v != "":
            toks = []
        tf = [0] * 20
        for t in toks:
            tf[murmur3_32(t.encode("utf-8")) % 20] += 1
        tfs[r["line_id"]] = tf
    df = [sum(1 for tf in tfs.values() if tf[b] > 0) for b in range(20)]
    idf = [math.log((m + 1) / (df[b] + 1)) for b in range(20)]
    got = {r.line_id: r.tfidf for r in words.hashed_term_features(spark, odd).collect()}
    for k, tf in tfs.items():
        assert all(math.isclose(got[k][b], tf[b] * idf[b], rel_tol=1e-9, abs_tol=1e-12) for b in range(20))
