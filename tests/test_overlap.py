import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, overlap
from quarry.operators.graph import simple_directed, suggest_follows
from quarry.plans import questions, tutoring
from quarry.session import materialize, partitioning_kept


@pytest.mark.parametrize("one_in", [1, 8, 10_000])
@pytest.mark.parametrize("at_once", [1, 4096])
def test_best_partners_equal_counting_all(monkeypatch, one_in, at_once):
    """With terms kept as lists, as bits, or some as either."""
    monkeypatch.setattr(overlap, "COMMON_ONE_IN", one_in)
    rng = random.Random(7)
    having = sorted({(int(40 * rng.random() ** 3), rng.randrange(300)) for _ in range(2500)})
    terms, partners = np.array(having).T
    everyone = overlap.Partners(terms, partners, 300, at_once)
    for _ in range(200):
        wanted, barred = rng.sample(range(45), rng.randrange(12)), rng.sample(range(300), rng.choice([0, 3, 200]))
        counts = {p: sum((t, p) in having for t in wanted) for p in set(range(300)) - set(barred)}
        expected = sorted(((p, n) for p, n in counts.items() if n), key=lambda x: (-x[1], x[0]))[:5]
        assert everyone.best(np.array(wanted, np.int64), np.array(barred, np.int64), 5) == expected


def _rows_met(df, metric="numOutputRows"):
    """The most rows that a step of the finished query passed on."""
    seen, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        plan = todo.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plan = plan.executedPlan()
        if plan.getClass().getSimpleName().endswith("QueryStageExec"):
            plan = plan.plan()
        if plan.metrics().contains(metric):
            seen.append(plan.metrics().apply(metric).value())
        todo += [plan.children().apply(i) for i in range(plan.children().size())]
    return max(seen)


def test_a_hub_does_not_list_its_followers_times_those_it_follows(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SEEKERS_PER_BUCKET", 600)
    monkeypatch.setattr(overlap, "PARTNERS_PER_BUCKET", 600)
    followers = spark.range(1, 1001).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    followed = spark.range(1, 1001).select(F.lit(0).cast("long").alias("src"), (F.col("id") + 500).alias("dst"))
    found = suggest_follows(simple_directed(followers.union(followed)))
    rows = {r.src: [tuple(s) for s in r.suggestions] for r in found.collect()}
    assert _rows_met(found) < 100_000
    assert rows == {a: [(c, 1) for c in range(501, 512) if c != a][:10] for a in range(1, 1001)}


def test_common_weak_points_do_not_list_every_question(spark, tmp_path):
    """Every student is weak on the point that every question tests; one answered the first questions."""
    rates = spark.range(1000).select(
        F.lit(1).alias("school_id"), F.lit(questions.CURRENT_SEMESTER).alias("semester_id"), F.col("id").cast("string").alias("student_id"),
        F.lit(1).alias("method_id"), F.lit(0.1).cast("decimal(6,4)").alias("rate"), F.timestamp_seconds(F.lit(0)).alias("computed_at"),
    )
    rates.write.parquet(f"{tmp_path}/method_rates.parquet")
    spark.range(1000).select(F.col("id").alias("topic_id"), F.when(F.col("id") == 900, "1,2").otherwise("1").alias("method_ids")).write.parquet(f"{tmp_path}/question_methods.parquet")
    spark.range(3).select(F.col("id").alias("topic_id"), F.lit("7").alias("student_id")).write.parquet(f"{tmp_path}/topic_scores.parquet")
    plan = questions.practice_question_plan(spark, str(tmp_path))
    rows = {tuple(r) for r in plan.collect()}
    assert _rows_met(plan) < 100_000
    assert rows == {(str(s), i + 1, i + 3 * (s == 7), 1) for s in range(1000) for i in range(5)}


def test_a_large_school_meets_in_few_tasks(spark):
    """Half of the students are weak on the point on which the others are strong."""
    rates = spark.range(20_000).select(
        F.lit(1).alias("school_id"), F.format_string("%05d", "id").alias("student_id"), F.lit(1).alias("method_id"), F.when(F.col("id") % 2 == 0, 0.1).otherwise(0.9).alias("rate")
    )
    found = tutoring.match_tutors(rates)
    assert found.agg(F.count("*"), F.count_distinct("tutors"), F.min("tutors.tutor_id")).first()[:] == (10_000, 1, ["00001", "00003", "00005"])
    assert _rows_met(found) < 100_000


def test_pairs_with_common_friends_are_not_shuffled(spark, monkeypatch):
    """One person with 1,000 friends gives half a million pairs, made in several cells."""
    monkeypatch.setattr(graph, "PAIRS_PER_CELL", 50_000, raising=False)
    hub = spark.range(1, 1001).select(F.lit(0).cast("long").alias("person"), F.col("id").alias("friend"))
    second = spark.range(1, 4).select(F.lit(5000).cast("long").alias("person"), F.col("id").alias("friend"))
    found = graph.common_friends(hub.union(second))
    rows = found.collect()
    assert {(r.person_a, r.person_b) for r in rows} == {(a, b) for a in range(1, 1001) for b in range(a + 1, 1001)}
    assert len(rows) == 499_500
    assert {(r.person_a, r.person_b): r.common_friends for r in rows if r.n_common > 1} == {p: [0, 5000] for p in [(1, 2), (1, 3), (2, 3)]}
    assert _rows_met(found, "shuffleRecordsWritten") < 10_000


def test_ranks_shuffle_only_what_accounts_gain(spark):
    with partitioning_kept(spark):
        links = materialize(spark.range(1, 200).groupBy(F.col("id").alias("src")).agg(F.collect_list(F.col("id") - 1).alias("follows")))
        told = F.when(F.col("id") < 100, 0.0).otherwise(1.0).alias("passed")
        ranks = materialize(spark.range(200).distinct().select("id", F.lit(1.0).alias("rank"), told))
        found = ranks.join(graph.gains(links, ranks.where("rank > passed")), "id")
        assert {r.id: r.gained for r in found.collect()} == {a: 1.0 for a in range(99)}
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
