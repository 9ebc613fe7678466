"""Study sessions: answers of a student that follow each other without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.tables import table_path
from quarry.streaming import io

PAUSE_MINUTES = 30


def answers_by_day(answers: DataFrame) -> DataFrame:
    """The distinct answers of every student and UTC day; answers delivered again change nothing."""
    day = F.floor(F.unix_micros("answered_at") / F.lit(86_400_000_000)).alias("day")
    known = answers.where(F.col("student_id").isNotNull())
    return known.groupBy("student_id", day).agg(F.collect_set(F.struct(*[c for c in answers.columns if c != "student_id"])).alias("answers"))


def join_sessions(parts: DataFrame, keys: Sequence[str], pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Join parts of sessions with the same ``keys`` that are at most ``pause_minutes`` apart.

    A part has ``started_at``, ``ended_at``, ``n_answers``, its distinct ``questions`` and the ``score``
    sum.  Parts may touch but not overlap; a single answer is a part.
    """
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    starts = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("int")
    # parts that start together are peers of this sum, so they get the same number
    numbered = parts.withColumn("starts", starts).withColumn("number", F.sum("starts").over(in_time))
    return numbered.groupBy(*keys, "number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_answers").alias("n_answers"),
        F.array_distinct(F.flatten(F.collect_set("questions"))).alias("questions"),
        F.sum("score").alias("score"),
    ).drop("number")


def stream_study_sessions(
    spark: SparkSession, root: str, pause_minutes: int = PAUSE_MINUTES, *, source: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Every student's study sessions: when they began and ended, and what was answered.

    The stream keeps the answers of each student and day, in any order of arrival, and writes the days
    that a micro-batch changed.  Sessions are joined within days first and then across them, so a student
    with very many answers is not sorted in one place.
    """
    out = out or run_dir(spark, "study-sessions")
    days = answers_by_day(source if source is not None else io.table_stream(spark, table_path(spark, root, "topic_scores")))
    io.update_to_batches(days, f"{out}/sink", f"{out}/checkpoint")
    last = io.read_latest(spark, f"{out}/sink", days.schema, ["student_id", "day"])
    parts = last.select("student_id", "day", F.explode("answers").alias("a")).select(
        "student_id",
        "day",
        F.col("a.answered_at").alias("started_at"),
        F.col("a.answered_at").alias("ended_at"),
        F.lit(1).alias("n_answers"),
        F.array("a.topic_id").alias("questions"),
        "a.score",
    )
    within_days = join_sessions(parts, ["student_id", "day"], pause_minutes)
    return join_sessions(within_days.drop("day"), ["student_id"], pause_minutes).select(
        "student_id",
        "started_at",
        "ended_at",
        "n_answers",
        F.size("questions").cast("bigint").alias("n_questions"),
        (F.col("score").cast("double") / F.col("n_answers")).alias("avg_score"),
    )


STREAM_STUDY_SESSIONS_SQL = """
WITH answers AS (SELECT DISTINCT * FROM topic_scores WHERE student_id IS NOT NULL),
marked AS (SELECT *, coalesce(answered_at - lag(answered_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
           FROM answers WINDOW w AS (PARTITION BY student_id ORDER BY answered_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY student_id ORDER BY answered_at) AS number FROM marked)
SELECT student_id, min(answered_at) AS started_at, max(answered_at) AS ended_at, count(*) AS n_answers,
       count(DISTINCT topic_id) AS n_questions, avg(score)::DOUBLE AS avg_score
FROM numbered GROUP BY student_id, number
"""
