import zlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import jobs, sharding


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_inverse(n):
    numbers = np.arange(n)
    moved = sharding.permute(numbers, n, 5)
    assert sorted(moved) == list(numbers)
    assert (sharding.permute(moved, n, 5, inverse=True) == numbers).all()


def test_permutation_scatters():
    moved = sharding.permute(np.arange(40_000), 40_000, 11)
    assert abs(np.corrcoef(np.arange(40_000), moved)[0, 1]) < 0.02
    cells = np.histogram2d(np.arange(40_000) % 40, moved % 40, bins=40)[0]
    assert ((cells - 25) ** 2 / 25).sum() < 1600 + 5 * (2 * 1600) ** 0.5  # chi-squared
    assert (sharding.permute(np.arange(40_000), 40_000, 12) != moved).mean() > 0.99


def test_stored_documents(spark, sf001, stored_documents):
    rows = jobs.shard_layout(spark, sf001).collect()
    texts = {i: (t or "").encode() for i, t in stored_documents}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_same_result_for_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    rows = spark.range(1234).selectExpr("if(id = 7, null, id) as doc_id", "string(id) as shard")
    one = sharding.assign_shards(rows.coalesce(1), ["doc_id"], 8).collect()
    many = sharding.assign_shards(rows.repartition(13), ["doc_id"], 8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in one} == {(r.doc_id, r.shard, r.slot) for r in many}
    assert len({(r.shard, r.slot) for r in one}) == 1234


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 4, "doc_id long, text string")
    placed = sharding.assign_shards(rows, ["doc_id", "text"], 4).collect()
    assert sorted((r.shard, r.slot) for r in placed) == sorted((i % 4, i // 4) for i in range(9))
    assert sharding.assign_shards(rows.limit(0), ["doc_id"], 4).count() == 0
