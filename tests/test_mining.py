"""Mining jobs against a brute-force enumeration of the same baskets."""

import itertools
import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import mining


def brute_force(root):
    rows = pq.read_table(os.path.join(root, "question_methods.parquet"), columns=["topic_id", "method_ids"]).to_pylist()
    baskets = []
    for r in rows:
        s = r["method_ids"]
        if s is None:
            continue
        s = s.rstrip(",")
        if s == "":
            continue
        toks = [t.strip() for t in s.split(",")]
        try:
            items = [int(t) for t in toks]
        except ValueError:
            continue
        if len(set(items)) != len(items):
            continue
        baskets.append((r["topic_id"], sorted(items)))
    n = len(baskets)
    counts = Counter()
    for _, b in baskets:
        for k in range(1, len(b) + 1):
            for c in itertools.combinations(b, k):
                counts[c] += 1
    need = math.ceil(0.0001 * n)
    freq = {k: v for k, v in counts.items() if v >= need}
    rules = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = f / freq[x]
            if conf >= 0.7:
                rules[(x, y)] = (conf, conf / (freq[(y,)] / n))
    return baskets, n, freq, rules


@pytest.fixture(scope="module")
def truth(sf0001):
    return brute_force(sf0001)


def test_itemsets(spark, sf0001, truth):
    _, _, freq, _ = truth
    got = {tuple(r.items): (r.freq, r.n_items) for r in mining.clean_basket_itemsets(spark, sf0001).collect()}
    assert got == {k: (v, len(k)) for k, v in freq.items()}


def test_frequencies(spark, sf0001, truth):
    _, _, freq, _ = truth
    got = {r.method_id: r.freq for r in mining.method_frequencies(spark, sf0001).collect()}
    assert got == {k[0]: v for k, v in freq.items() if len(k) == 1}


def test_rules(spark, sf0001, truth):
    _, _, _, rules = truth
    got = {(r.antecedent, r.consequent): (r.confidence, r.lift) for r in mining.method_rules_report(spark, sf0001).collect()}
    exp = {(",".join(map(str, x)), str(y)): v for (x, y), v in rules.items()}
    assert got.keys() == exp.keys()
    for k, (c, l) in exp.items():
        assert abs(got[k][0] - c) <= 0.0005 + 1e-12 and abs(got[k][1] - l) <= 0.0005 + 1e-9


def test_members_numbering(spark, sf0001, truth):
    _, _, freq, _ = truth
    sets = sorted(k for k in freq if len(k) > 1)
    rows = mining.method_itemset_members(spark, sf0001).collect()
    got = {}
    for r in rows:
        got.setdefault(r.association_id, []).append((r.method_id, r.association_num))
    assert sorted(got) == list(range(len(sets)))
    for i, s in enumerate(sets):
        assert sorted(m for m, _ in got[i]) == list(s)
        assert {f for _, f in got[i]} == {freq[s]}


def test_related_json(spark, sf0001, truth):
    _, _, freq, _ = truth
    got = {r.method_id: r.related_json for r in mining.related_methods_json(spark, sf0001).collect()}
    singles = [k[0] for k in freq if len(k) == 1]
    assert sorted(got) == sorted(singles)
    for m in singles:
        exp = sorted((p, f) for s, f in freq.items() if len(s) > 1 and m in s for p in s if p != m)
        assert got[m] == json.dumps([{"associationNum": f, "methodId": p} for p, f in exp], separators=(",", ":"))


def test_predictions(spark, sf0001, truth):
    baskets, _, _, rules = truth
    exp = Counter()
    for tid, b in baskets:
        pred = sorted({y for (x, y) in rules if set(x) <= set(b)} - set(b))
        exp[(tid, tuple(b), tuple(pred))] += 1
    got = Counter((r.topic_id, tuple(r.items), tuple(r.prediction)) for r in mining.predict_basket_methods(spark, sf0001).collect())
    assert got == exp
