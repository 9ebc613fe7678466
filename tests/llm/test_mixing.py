import re

import pytest

from quarry.llm import jobs
from quarry.llm.mixing import mix_sources, repeat_rows, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight again and again until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 30, "d": 5, None: 200, "B": 7, "é": 900},
        {"a": 1, "b": 1, "c": 10000},
        {"a": 0, "b": 50},
        {"only": 9},
        {"a": 0, "b": 0},
    ],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(rows, "source", "size").collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_stored_documents(spark, sf001, stored_documents):
    rows = jobs.source_mix(spark, sf001).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in stored_documents}
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
    targets = plain_targets(sizes)
    for r in rows:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.1)
    assert sorted(jobs.source_mix(spark, sf001).collect()) == sorted(rows)


def test_source_takes_come_near_targets(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', string(id % 7)) as source", "10L as size")
    mixed = mix_sources(rows).selectExpr("source", "target", "copies * size as taken")
    for r in mixed.groupBy("source", "target").sum("taken").collect():
        assert r["sum(taken)"] == pytest.approx(r.target, rel=0.05)


def test_odd_rows(spark):
    schema = "doc_id long, source string, size long, target string, copies string"
    rows = spark.createDataFrame([(1, None, 5, "x", "y"), (None, None, None, "x", "y"), (2, "a", 0, "x", "y"), (2, "a", 0, "x", "y")], schema)
    mixed = mix_sources(rows)
    assert {(r.doc_id, r.source_size) for r in mixed.collect()} == {(1, 5), (None, 5), (2, 0)}
    assert mixed.where("doc_id = 2").count() == 2
    assert mix_sources(rows.limit(0)).count() == 0
    copies = spark.createDataFrame([(1, 0), (2, 3), (3, 1)], "doc_id long, copies long")
    assert sorted(r.doc_id for r in repeat_rows(copies).collect()) == [2, 2, 2, 3]
