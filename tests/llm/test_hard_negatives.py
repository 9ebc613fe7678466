import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows, is_anchor, positives=5, negatives=10):
    """Sort all rows for every anchor."""
    usable = {}
    for id, vector, label, _ in rows:
        if None not in (id, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            value = (label, [float(np.float32(x)) for x in vector])
            usable[id] = min(usable.get(id, value), value)
    numbers = {id: [math.floor(256 * x) for x in vector] for id, (_, vector) in usable.items()}
    for anchor in filter(is_anchor, usable):
        scores = {id: sum(a * b for a, b in zip(numbers[anchor], v)) for id, v in numbers.items() if id != anchor}
        order = sorted(scores, key=lambda id: (-scores[id], id))
        same = [id for id in order if usable[id][0] == usable[anchor][0]]
        for positive in same[:positives]:
            fits = [x for x in order if x not in same and 30 * scores[positive] <= 100 * scores[x] <= 90 * scores[positive]]
            for rank, negative in enumerate(fits[:negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[negative]


def vectors(count, size, seed, copies=0):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(size)], rng.randrange(3), "x") for i in range(count)]
    return rows + [(count + i, rows[1][1], i % 3, "x") for i in range(copies)]


@pytest.mark.parametrize(("size", "copies"), [(3, 0), (64, 40), (100, 0)])
def test_same_rows_as_plain_search(spark, monkeypatch, size, copies):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)  # several blocks
    rows = vectors(400, size, size, copies)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, lambda id: id % 20 == 0))


def test_odd_rows(spark):
    rows = vectors(60, 4, 1)
    rows += [(None, [0.1] * 4, 1, "x"), (100, None, 1, "x"), (101, [0.1] * 4, None, None), (102, [], 1, "x")]
    rows += [(103, [0.1, None, 0.1, 0.1], 1, "x"), (104, [0.1, float("nan"), 0.1, 0.1], 1, "x"), (105, [float("inf")] * 4, 1, "x")]
    rows += [(106, [0.5, 0.5], 1, "shorter"), (107, [0.0] * 4, 1, "zeros"), (0, rows[3][1], 2, "same id"), rows[7], rows[7]]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, lambda id: id % 10 == 0))


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_intervals_hold_every_score_and_settle_most_pairs(spark):
    rows = spark.createDataFrame(vectors(1000, 64, 2), SCHEMA).withColumn("embedding", F.transform("embedding", lambda x: x - 0.1))
    encoded, rotation = hard_negatives.encode_vectors(rows, "vec_id", "label", "embedding", 256)
    table = encoded.toArrow()
    numbers = hard_negatives._matrix(table["numbers"], np.int64)
    codes, alignments = (hard_negatives._matrix(table[name], kind) for name, kind in (("codes", np.uint64), ("alignments", np.float64)))
    norm, rest = table["norm"].to_numpy(), table["rest"].to_numpy()
    estimate, off = hard_negatives._intervals(numbers[:50] @ rotation, codes, alignments, norm, rest)
    scores = numbers @ numbers[:50].T
    assert (np.abs(scores - estimate) <= off).all()
    tenth = np.sort(scores, axis=0)[-10]
    assert (estimate + off >= tenth).mean() < 0.25
