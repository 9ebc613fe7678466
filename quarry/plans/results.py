"""Exam results rolled up for readers: by chapter, and as a report card for every student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.graph import reachable_pairs
from quarry.sources.catalog import replace_rows
from quarry.sources.tables import read_table, scan_partition

CARDS = "student_report_cards"
CARD_COLUMNS = ["school_id", "student_id", "subject", "username", "n_answers", "avg_score", "school_rank", "n_ranked", "weakest_method_id"]


def exam_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers given in exams; one that was delivered again counts once."""
    return read_table(spark, root, "topic_scores").where(F.col("mode") == 0).distinct()


def chapter_exam_results(spark: SparkSession, root: str) -> DataFrame:
    """Exam results of every knowledge point together with all points below it.

    Points whose parents form a loop are below each other.  Answers are added up by point and student
    before they are passed upwards.
    """
    points = read_table(spark, root, "knowledge_points").select("ssm_id", "ssm_content", "parent_id")
    ids = points.select(F.col("ssm_id").alias("above"))
    parents = points.select(F.col("parent_id").alias("above"), F.col("ssm_id").alias("below")).where("above <> 0").join(ids, "above", "left_semi")
    covered = reachable_pairs(parents, "above", "below").unionByName(ids.withColumn("below", F.col("above"))).distinct()

    answers = exam_answers(spark, root).groupBy(F.col("method_id").alias("below"), "student_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    by_student = covered.join(answers, "below").groupBy("above", "student_id").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
    results = by_student.groupBy("above").agg(F.sum("n").alias("n"), F.count("student_id").alias("n_students"), F.sum("score").alias("score"))
    sizes = covered.groupBy("above").agg(F.count(F.lit(1)).alias("n_points"))
    return points.withColumnRenamed("ssm_id", "above").join(sizes, "above").join(results, "above", "left").select(
        F.col("above").alias("method_id"),
        F.col("ssm_content").alias("method_name"),
        "n_points",
        F.coalesce("n", F.lit(0)).alias("n_answers"),
        F.coalesce("n_students", F.lit(0)).alias("n_students"),
        (F.col("score").cast("double") / F.col("n")).alias("avg_score"),
    )


CHAPTER_EXAM_RESULTS_SQL = """
WITH RECURSIVE covered(above, below) AS (
  SELECT ssm_id, ssm_id FROM knowledge_points UNION
  SELECT k.parent_id, c.below FROM covered c JOIN knowledge_points k ON k.ssm_id = c.above
  WHERE k.parent_id <> 0 AND k.parent_id IN (SELECT ssm_id FROM knowledge_points)),
sizes AS (SELECT above, count(*) AS n_points FROM covered GROUP BY above),
answers AS (SELECT DISTINCT * FROM topic_scores WHERE mode = 0),
results AS (SELECT above, count(*) AS n, count(DISTINCT student_id) AS n_students, avg(score)::DOUBLE AS avg_score
            FROM covered JOIN answers ON method_id = below GROUP BY above)
SELECT ssm_id AS method_id, ssm_content AS method_name, n_points, coalesce(n, 0) AS n_answers, coalesce(n_students, 0) AS n_students, avg_score
FROM knowledge_points JOIN sizes ON ssm_id = sizes.above LEFT JOIN results ON ssm_id = results.above
"""


def exact_mean(total: str, n: str) -> Column:
    """Mean with 23 decimals: different means stay apart as long as they are over fewer than 10**11 answers."""
    return F.col(total).cast("decimal(22,12)") / F.col(n).cast("decimal(10,0)")


def report_cards(answers: DataFrame, questions: DataFrame, students: DataFrame) -> DataFrame:
    """A row for every school, student and subject: mean score, rank in the school and weakest point.

    Students are ranked through the distinct means of a school and subject, of which there are far fewer.
    """
    subjects = questions.select("topic_id", "subject").dropDuplicates(["topic_id"])
    card = ["school_id", "subject", "student_id"]
    sums = answers.where(F.col("student_id").isNotNull()).join(subjects, "topic_id")
    by_point = sums.groupBy(*card, "method_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    weakest = F.min(F.when(F.col("method_id").isNotNull(), F.struct(exact_mean("score", "n").alias("mean"), "method_id")))
    cards = by_point.groupBy(*card).agg(F.sum("n").alias("n_answers"), F.sum("score").alias("total"), weakest.alias("weakest"))
    cards = cards.withColumn("mean", exact_mean("total", "n_answers"))

    means = cards.groupBy("school_id", "subject", "mean").agg(F.count(F.lit(1)).alias("n"))
    better = Window.partitionBy("school_id", "subject").orderBy(F.desc("mean")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = means.withColumn("school_rank", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int")).drop("n")
    ranked = means.groupBy("school_id", "subject").agg(F.sum("n").alias("n_ranked"))
    names = students.select(F.col("student_id").cast("string").alias("student_id"), "username")
    return cards.join(ranks, ["school_id", "subject", "mean"]).join(ranked, ["school_id", "subject"]).join(names, "student_id", "left").select(
        "student_id",
        "subject",
        "username",
        "n_answers",
        (F.col("total").cast("double") / F.col("n_answers")).alias("avg_score"),
        "school_rank",
        "n_ranked",
        F.col("weakest.method_id").alias("weakest_method_id"),
        "school_id",
    )


def student_report_cards(spark: SparkSession, root: str, table: str = CARDS) -> DataFrame:
    """Publish every student's report card in a standing table with one part for each school."""
    cards = report_cards(exam_answers(spark, root), read_table(spark, root, "question_methods"), read_table(spark, root, "students"))
    return replace_rows(cards.hint("rebalance", "school_id"), table, partitions=["school_id"]).select(*CARD_COLUMNS)


def cards_of_school(spark: SparkSession, school: int, table: str = CARDS) -> DataFrame:
    """The published report cards of one school; no other school's files are read."""
    return scan_partition(spark.table(table), school_id=school)


STUDENT_REPORT_CARDS_SQL = """
WITH subjects AS (SELECT DISTINCT topic_id, subject FROM question_methods),
answers AS (SELECT t.*, q.subject FROM (SELECT DISTINCT * FROM topic_scores WHERE mode = 0 AND student_id IS NOT NULL) t JOIN subjects q USING (topic_id)),
cards AS (SELECT school_id, student_id, subject, count(*) AS n_answers, CAST(sum(score) * 10 AS HUGEINT) AS total FROM answers GROUP BY ALL),
points AS (SELECT school_id, student_id, subject, method_id, CAST(sum(score) * 10 AS HUGEINT) * 1000000000000 // count(*) AS mean
           FROM answers WHERE method_id IS NOT NULL GROUP BY ALL),
weakest AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY school_id, student_id, subject ORDER BY mean, method_id) = 1)
SELECT c.school_id, c.student_id, c.subject, s.username, c.n_answers, c.total / 10.0 / c.n_answers AS avg_score,
       CAST(rank() OVER (PARTITION BY c.school_id, c.subject ORDER BY c.total * 1000000000000 // c.n_answers DESC) AS INTEGER) AS school_rank,
       count(*) OVER (PARTITION BY c.school_id, c.subject) AS n_ranked, p.method_id AS weakest_method_id
FROM cards c LEFT JOIN students s ON CAST(s.student_id AS VARCHAR) = c.student_id
LEFT JOIN weakest p ON (p.school_id, p.student_id, p.subject) = (c.school_id, c.student_id, c.subject)
"""
