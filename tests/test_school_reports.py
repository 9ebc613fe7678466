import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.operators.graph import reachable_pairs
from quarry.plans import results, sessions, tutoring
from tests.oracle import assert_same


def test_session_limits(spark):
    times = {"a": [0, 1800, 3601], "b": [86_000, 86_500, 88_300]}  # b studies past midnight
    rows = [(s, t, t, 1, [t], 1) for s, ts in times.items() for t in ts]
    parts = spark.createDataFrame(rows, "student_id string, s long, e long, n_answers int, questions array<long>, score int")
    parts = parts.select("*", F.timestamp_seconds("s").alias("started_at"), F.timestamp_seconds("e").alias("ended_at"), F.expr("s div 86400").alias("day"))
    joined = sessions.join_sessions(sessions.join_sessions(parts, ["student_id", "day"]), ["student_id"])
    found = {(r.student_id, r.s, r.n_answers) for r in joined.select("student_id", F.unix_seconds("started_at").alias("s"), "n_answers").collect()}
    assert found == {("a", 0, 2), ("a", 3601, 1), ("b", 86_000, 3)}


def test_tutors_of_a_school_in_many_buckets(spark, sf0001, monkeypatch):
    monkeypatch.setattr(tutoring, "STUDENTS_PER_BUCKET", 7)
    assert_same(tutoring.peer_tutor_matches(spark, sf0001), sf0001, tutoring.PEER_TUTOR_MATCHES_SQL)


def test_tutors_with_more_points_than_are_compared_at_once(monkeypatch):
    monkeypatch.setattr(tutoring, "POINTS_AT_ONCE", 2)
    rows = [(1, False, "s", [1, 2, 3, 5, 8]), (1, True, "z", [5, 8, 9]), (1, True, "y", [1, 8]), (1, True, "x", [9]), (1, True, "w", [1, 2, 3]), (1, True, "v", [3])]
    columns = ["school_id", "is_tutor", "student_id", "points"]
    found = tutoring.best_matches(pa.table({c: pa.array(v) for c, v in zip(columns, zip(*rows))})).to_pylist()
    assert [(r["student_id"], r["n_weak"], r["tutor_id"], r["n_points"]) for r in found] == [("s", 5, "w", 3), ("s", 5, "y", 2), ("s", 5, "z", 2)]


def test_reachable_pairs(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (32, 33), (5, 5), (None, 1)]
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    expected = set()
    for a in after.keys() - {None}:
        todo = list(after[a])
        while todo:
            b = todo.pop()
            if (a, b) not in expected:
                expected.add((a, b))
                todo += after.get(b, ())
    found = [tuple(r) for r in reachable_pairs(spark.createDataFrame(edges, "src int, dst int").where("src is not null")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_cards_of_one_school_are_read_alone(spark, sf0001):
    cards = results.student_report_cards(spark, sf0001, "report_cards_trial").collect()
    part = results.cards_of_school(spark, 1001, "report_cards_trial")
    assert part.count() == sum(r.school_id == 1001 for r in cards) > 0
    assert all("school_id=1001" in r[0] for r in part.select(F.input_file_name()).distinct().collect())
