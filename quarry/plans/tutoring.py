"""Match weak students with schoolmates who can help them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.overlap import Partners
from quarry.operators.relational import filter_not_null
from quarry.plans.exams import CURRENT_SEMESTER, RATE_KEY, time_then_rate
from quarry.plans.questions import WEAK_BELOW
from quarry.sources.tables import read_table

STRONG_FROM = 0.8
TUTORS = 3
# Students of a school that are compared with as many others at a time, and points of a student whose tutors are merged at a time.
STUDENTS_PER_BUCKET = 50_000
POINTS_AT_ONCE = 4096


def best_matches(rows: pa.Table) -> pa.Table:
    """For each weak student of two buckets that meet, the tutors there who are strong on most weak points."""
    students, tutors = (rows.filter(pc.equal(rows["is_tutor"], side)).sort_by("student_id").combine_chunks() for side in (False, True))
    columns = ["school_id", "student_id", "n_weak", "tutor_id", "n_points"]
    if not students.num_rows or not tutors.num_rows:
        return pa.table([students["school_id"][:0], students["student_id"][:0], *(pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64()))], columns)
    weak, strong = (pa.concat_arrays(side["points"].chunks) for side in (students, tutors))
    # tutors are numbered in the order of their ids
    everyone = Partners(strong.flatten().to_numpy(), pc.list_parent_indices(strong).to_numpy(), len(strong), POINTS_AT_ONCE)
    points, ends, nobody = weak.flatten().to_numpy(), np.cumsum(pc.list_value_length(weak).to_numpy()), np.zeros(0, np.int64)
    found = [(i, *match) for i, wanted in enumerate(np.split(points, ends[:-1])) for match in everyone.best(wanted, nobody, TUTORS)]
    student, tutor, n_points = np.array(found, np.int64).reshape(-1, 3).T
    mine = students.select(["school_id", "student_id"]).take(student)
    n_weak = pc.list_value_length(weak).cast(pa.int64()).take(pa.array(student))
    return pa.table([*mine.columns, n_weak, tutors["student_id"].take(pa.array(tutor)), pa.array(n_points)], columns)


def match_tutors(rates: DataFrame) -> DataFrame:
    """``n_weak`` and the best ``tutors`` of every student, from one rate per school, student and point.

    A school's students are dealt to buckets, and every two buckets meet in a task of their own, which
    passes on no more than ``TUTORS`` matches for each student.
    """
    points = rates.groupBy("school_id", "student_id").agg(
        F.collect_list(F.when(F.col("rate") < WEAK_BELOW, F.col("method_id"))).alias("weak"),
        F.collect_list(F.when(F.col("rate") >= STRONG_FROM, F.col("method_id"))).alias("strong"),
    )
    buckets = rates.groupBy("school_id").agg(F.ceil(F.count_distinct("student_id") / STUDENTS_PER_BUCKET).cast("int").alias("buckets"))
    dealt = points.join(buckets, "school_id").withColumn("mine", F.pmod(F.xxhash64("student_id"), "buckets").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))

    def side(is_tutor: bool) -> DataFrame:
        row, column = ("other", "mine") if is_tutor else ("mine", "other")
        listed = dealt.withColumn("points", F.col("strong" if is_tutor else "weak")).where(F.size("points") > 0)
        return listed.withColumn("other", every).select(
            "school_id", F.col(row).alias("row"), F.col(column).alias("column"), F.lit(is_tutor).alias("is_tutor"), "student_id", "points"
        )

    # the cells are few, small and slow, so their tasks must not be merged
    tasks = 4 * int(rates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = side(False).unionByName(side(True)).repartition(tasks, "school_id", "row", "column").groupBy("school_id", "row", "column").applyInArrow(
        best_matches, "school_id int, student_id string, n_weak bigint, tutor_id string, n_points bigint"
    )
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n_points")).alias("order"), "tutor_id", "n_points")))
    return met.groupBy("school_id", "student_id", "n_weak").agg(F.slice(ranked, 1, TUTORS).alias("best")).select(
        "school_id",
        "student_id",
        "n_weak",
        F.transform("best", lambda t: F.struct(t.tutor_id.alias("tutor_id"), t.n_points.alias("n_points"))).alias("tutors"),
    )


def peer_tutor_matches(spark: SparkSession, root: str) -> DataFrame:
    """The three schoolmates who master most of the points that a student is weak on this semester."""
    rates = filter_not_null(read_table(spark, root, "method_rates"), [*RATE_KEY, "rate"]).where(F.col("semester_id") == CURRENT_SEMESTER)
    return match_tutors(rates.groupBy("school_id", "student_id", "method_id").agg(F.max_by("rate", time_then_rate()).alias("rate")))


PEER_TUTOR_MATCHES_SQL = """
WITH last AS (SELECT school_id, student_id, method_id, rate FROM method_rates
              WHERE school_id IS NOT NULL AND semester_id = '2024-2025-1' AND student_id IS NOT NULL AND method_id IS NOT NULL AND rate IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY school_id, student_id, method_id ORDER BY computed_at DESC, rate DESC) = 1),
weak AS (SELECT *, count(*) OVER (PARTITION BY school_id, student_id) AS n_weak FROM last WHERE rate < 0.6),
shared AS (SELECT w.school_id, w.student_id, w.n_weak, s.student_id AS tutor_id, count(*) AS n_points
           FROM weak w JOIN last s ON s.school_id = w.school_id AND s.method_id = w.method_id AND s.rate >= 0.8
           GROUP BY w.school_id, w.student_id, w.n_weak, s.student_id
           QUALIFY row_number() OVER (PARTITION BY w.school_id, w.student_id ORDER BY count(*) DESC, s.student_id) <= 3)
SELECT school_id, student_id, n_weak, list({'tutor_id': tutor_id, 'n_points': n_points} ORDER BY n_points DESC, tutor_id) AS tutors
FROM shared GROUP BY ALL
"""
