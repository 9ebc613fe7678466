import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import exams, questions, semesters
from quarry.sources.catalog import replace_partitions
from quarry.sources.tables import scan_partition


def readable_points(text):
    tokens = [t.strip(" ") for t in (text or "").rstrip(",").split(",")]
    return {int(t) for t in tokens} if all(t.lstrip("+-").isdigit() for t in tokens) else set()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_difficulty_equals_the_solved_equations(spark, request, which):
    root = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(root, "question_methods.parquet")).to_pylist()
    points = {r["topic_id"]: p for r in rows if (p := readable_points(r["method_ids"]))}
    answers = defaultdict(list)
    for row in {tuple(r.values()) for r in pq.read_table(os.path.join(root, "topic_scores.parquet")).to_pylist()}:
        if row[4] == 0:
            answers[row[0]].append(float(row[7]))
    train = [t for t in points if t in answers]
    known = {p: i for i, p in enumerate(sorted({p for t in train for p in points[t]}))}
    x = np.zeros((len(train), len(known) + 1))
    x[:, -1] = 1
    for i, t in enumerate(train):
        x[i, [known[p] for p in points[t]]] = 1
    y = np.array([np.mean(answers[t]) for t in train])
    solved = np.linalg.solve(x.T @ x + np.diag([1.0] * len(known) + [0.0]), x.T @ y)
    expected = {t: (len(p), len(p & known.keys()), solved[-1] + sum(solved[known[q]] for q in p if q in known)) for t, p in points.items() if t not in answers}
    found = {r.topic_id: (r.n_points, r.n_known_points, r.predicted_score) for r in questions.new_question_difficulty(spark, root).collect()}
    assert found.keys() == expected.keys()
    for topic, row in found.items():
        assert row[:2] == expected[topic][:2] and row[2] == pytest.approx(expected[topic][2], rel=1e-3)


def test_one_semester_is_read_and_replaced_alone(spark, sf0001):
    whole = semesters.semester_rates_rebuild(spark, sf0001, "semester_rates_trial")
    before = {tuple(r) for r in whole.collect()}
    part = semesters.rebuild_semester(spark, sf0001, "semester_rates_trial", exams.CURRENT_SEMESTER, semesters.TERM)
    assert {tuple(r) for r in spark.table("semester_rates_trial").select(*semesters.COLUMNS).collect()} == before
    files = {r[0] for r in part.select(F.input_file_name()).distinct().collect()}
    assert files and all(f"semester_id={exams.CURRENT_SEMESTER}" in f for f in files)
    assert "PartitionFilters: [isnotnull(semester_id" in part._jdf.queryExecution().toString()

    broken = spark.table("semester_rates_trial").where(F.col("semester_id") == exams.PREVIOUS_SEMESTER).withColumn("rate", F.raise_error(F.lit("made to fail")).cast("decimal(6,4)"))
    with pytest.raises(Exception, match="made to fail"):
        replace_partitions(broken.withColumn("semester_id", F.lit(exams.CURRENT_SEMESTER)), "semester_rates_trial", ["semester_id"])
    left = scan_partition(spark.table("semester_rates_trial"), semester_id=exams.CURRENT_SEMESTER)
    assert left.count() == sum(r[1] == exams.CURRENT_SEMESTER for r in before)


def test_tables_dealt_by_question_join_and_add_up_in_place(spark, sf0001):
    sheet = questions.question_score_sheet(spark, sf0001, buckets=4)
    sheet.collect()
    assert "Exchange" not in sheet._jdf.queryExecution().executedPlan().toString()
