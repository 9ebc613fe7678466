"""A standing table of mastery rates with one part for each semester, rebuilt part by part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import filter_not_null
from quarry.plans.exams import CURRENT_SEMESTER, RATE_KEY, time_then_rate
from quarry.sources.catalog import replace_partitions, replace_rows
from quarry.sources.tables import read_table, scan_partition

TERM = ("2024-09-01", "2025-02-01")
COLUMNS = [*RATE_KEY, "rate"]


def rates_from_answers(scores: DataFrame, start: str, end: str) -> DataFrame:
    """Rate of every school, student and knowledge point: the share of the full marks that the answers got.

    The best answer to a question sets its full mark; questions that nobody scored on don't count.
    """
    instants = [F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in (start, end)]
    answers = filter_not_null(scores, ["student_id", "method_id"]).where(F.col("score") >= 0)
    answers = answers.where((F.col("answered_at") >= instants[0]) & (F.col("answered_at") < instants[1])).distinct()
    full = answers.groupBy("topic_id").agg(F.max("score").alias("full_mark")).where("full_mark > 0")
    sums = answers.join(full, "topic_id").groupBy("school_id", "student_id", "method_id").agg(F.sum("score").alias("got"), F.sum("full_mark").alias("full"))
    return sums.select("school_id", "student_id", "method_id", F.round(F.col("got") / F.col("full"), 4).cast("decimal(6,4)").alias("rate"))


def rebuild_semester(spark: SparkSession, root: str, table: str, semester: str, term: tuple[str, str]) -> DataFrame:
    """Replace one semester's part of the rate table by rates from the answers, and return that part alone."""
    rates = rates_from_answers(read_table(spark, root, "topic_scores"), *term)
    replace_partitions(rates.withColumn("semester_id", F.lit(semester)), table, ["semester_id"])
    return scan_partition(spark.table(table), semester_id=semester)


def semester_rates_rebuild(spark: SparkSession, root: str, table: str = "semester_rates") -> DataFrame:
    """Publish the stored rates by semester, rebuild the current semester and return the whole table."""
    rates = filter_not_null(read_table(spark, root, "method_rates"), COLUMNS)
    latest = rates.groupBy(*RATE_KEY).agg(F.max_by("rate", time_then_rate()).alias("rate"))
    replace_rows(latest.select(*[c for c in COLUMNS if c != "semester_id"], "semester_id"), table, partitions=["semester_id"])
    rebuild_semester(spark, root, table, CURRENT_SEMESTER, TERM)
    return spark.table(table).select(*COLUMNS)


SEMESTER_RATES_REBUILD_SQL = """
WITH kept AS (
  SELECT school_id, semester_id, student_id, method_id, rate FROM method_rates
  WHERE school_id IS NOT NULL AND semester_id <> '2024-2025-1' AND student_id IS NOT NULL AND method_id IS NOT NULL AND rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY school_id, semester_id, student_id, method_id ORDER BY computed_at DESC, rate DESC) = 1),
answers AS (
  SELECT DISTINCT * FROM topic_scores WHERE student_id IS NOT NULL AND method_id IS NOT NULL AND score >= 0
    AND answered_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND answered_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
marked AS (SELECT *, max(score) OVER (PARTITION BY topic_id) AS full_mark FROM answers)
SELECT * FROM kept UNION ALL
SELECT school_id, '2024-2025-1', student_id, method_id,
       CAST(((20000 * CAST(sum(score) * 10 AS BIGINT) + CAST(sum(full_mark) * 10 AS BIGINT)) // (2 * CAST(sum(full_mark) * 10 AS BIGINT)))
            / 10000 AS DECIMAL(6,4)) AS rate
FROM marked WHERE full_mark > 0 GROUP BY ALL
"""
