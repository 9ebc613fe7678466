"""Jobs that plan and rate questions by the knowledge points they test."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.mining import parse_baskets
from quarry.operators.overlap import best_overlaps
from quarry.operators.relational import assign_row_ids, filter_not_null, join_sort_merge
from quarry.plans.exams import CURRENT_SEMESTER, time_then_rate
from quarry.session import run_dir
from quarry.sources.catalog import replace_buckets
from quarry.sources.tables import read_table, scan_libsvm

WEAK_BELOW = 0.6
PLANNED_QUESTIONS = 5


def question_points(spark: SparkSession, root: str) -> DataFrame:
    """``topic_id`` and ``items``, the distinct knowledge points of every question with a readable list."""
    questions = read_table(spark, root, "question_methods").select("topic_id", "method_ids").dropDuplicates(["topic_id"])
    return parse_baskets(questions, "method_ids", on_duplicate="dedupe").select("topic_id", "items")


def practice_question_plan(spark: SparkSession, root: str) -> DataFrame:
    """For every student, the five unanswered questions that test most of the student's weak points.

    A point is weak if the student's last rate of the current semester is below ``WEAK_BELOW``.
    """
    rates = filter_not_null(read_table(spark, root, "method_rates"), ["student_id", "method_id", "rate"])
    last = rates.where(F.col("semester_id") == CURRENT_SEMESTER).groupBy("student_id", "method_id").agg(F.max_by("rate", time_then_rate()).alias("rate"))
    here = F.lit(0).alias("place")
    weak = last.where(F.col("rate") < WEAK_BELOW).select(here, F.col("student_id").alias("seeker"), F.col("method_id").alias("term"))
    points = question_points(spark, root).select(here, F.col("topic_id").alias("partner"), F.explode("items").alias("term"))
    answers = filter_not_null(read_table(spark, root, "topic_scores"), ["student_id", "topic_id"])
    answered = answers.select(here, F.col("student_id").alias("seeker"), F.col("topic_id").alias("partner")).distinct()
    planned = best_overlaps(weak, points, PLANNED_QUESTIONS, answered).select(F.col("seeker").alias("student_id"), F.posexplode("best"))
    return planned.select(
        "student_id", (F.col("pos") + 1).alias("position"), F.col("col.partner").alias("topic_id"), F.col("col.n_common").cast("int").alias("n_weak")
    )


PRACTICE_QUESTION_PLAN_SQL = """
WITH last AS (SELECT student_id, method_id, rate FROM method_rates
              WHERE semester_id = '2024-2025-1' AND student_id IS NOT NULL AND method_id IS NOT NULL AND rate IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY student_id, method_id ORDER BY computed_at DESC, rate DESC) = 1),
raw AS (SELECT DISTINCT topic_id, regexp_replace(method_ids, ',+$', '') AS s FROM question_methods WHERE method_ids IS NOT NULL),
tok AS (SELECT topic_id, trim(t) AS t FROM raw, unnest(string_split(s, ',')) AS u(t) WHERE s <> ''),
ok AS (SELECT topic_id FROM tok GROUP BY topic_id
       HAVING bool_and(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)),
points AS (SELECT DISTINCT topic_id, CAST(t AS INTEGER) AS method_id FROM tok JOIN ok USING (topic_id)),
tested AS (SELECT student_id, topic_id, CAST(count(*) AS INTEGER) AS n_weak FROM last JOIN points USING (method_id)
           WHERE rate < 0.6 GROUP BY ALL)
SELECT student_id, CAST(row_number() OVER (PARTITION BY student_id ORDER BY n_weak DESC, topic_id) AS INTEGER) AS position,
       topic_id, n_weak
FROM tested ANTI JOIN topic_scores USING (student_id, topic_id) QUALIFY position <= 5
"""


def question_score_sheet(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Every question with exam answers: its subject, how many points it tests, and what students scored.

    Answers and questions are kept in standing tables dealt by question, which join and add up in place.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exam = read_table(spark, root, "topic_scores").where(F.col("mode") == 0).select("topic_id", "student_id", "score")
    subjects = read_table(spark, root, "question_methods").select("topic_id", "subject").dropDuplicates(["topic_id"])
    questions = question_points(spark, root).select("topic_id", F.size("items").alias("n_points")).join(subjects, "topic_id")
    answers = replace_buckets(exam, "answers_by_question", ["topic_id"], buckets)
    questions = replace_buckets(questions, "questions_by_id", ["topic_id"], buckets)
    return join_sort_merge(answers, questions, "topic_id").groupBy("topic_id", "subject", "n_points").agg(
        F.count(F.lit(1)).alias("n_answers"), (F.sum("score") / F.count("score")).cast("double").alias("avg_score"), F.max("score").alias("best_score")
    )


QUESTION_SCORE_SHEET_SQL = """
WITH raw AS (SELECT DISTINCT topic_id, subject, regexp_replace(method_ids, ',+$', '') AS s FROM question_methods WHERE method_ids IS NOT NULL),
tok AS (SELECT topic_id, subject, trim(t) AS t FROM raw, unnest(string_split(s, ',')) AS u(t) WHERE s <> ''),
points AS (SELECT topic_id, subject, CAST(count(DISTINCT TRY_CAST(t AS INTEGER)) AS INTEGER) AS n_points FROM tok GROUP BY ALL
           HAVING bool_and(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL))
SELECT topic_id, subject, n_points, count(*) AS n_answers, avg(score)::DOUBLE AS avg_score, max(score) AS best_score
FROM topic_scores JOIN points USING (topic_id) WHERE mode = 0 GROUP BY ALL
"""


def new_question_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Predicted mean score of questions without exam answers, from the knowledge points they test.

    Questions with exam answers train a ridge regression with one weight for each point.  They are written
    as sparse ``label index:value`` lines, and the model is trained on those and saved beside them.
    """
    out = run_dir(spark, "question-difficulty")
    questions = question_points(spark, root)
    exam = read_table(spark, root, "topic_scores").where(F.col("mode") == 0).distinct()
    means = exam.groupBy("topic_id").agg((F.sum("score") / F.count("score")).cast("double").alias("mean_score"))
    points = questions.select("topic_id", F.explode("items").alias("item"))
    training = points.join(means, "topic_id")
    features = assign_row_ids(training.select("item").distinct(), "item", "feature").withColumn("feature", (F.col("feature") + 1).cast("int"))
    features.write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    n_features = features.count()

    entries = F.transform(F.array_sort(F.collect_list("feature")), lambda i: F.concat(i.cast("string"), F.lit(":1")))
    lines = training.join(features, "item").groupBy("topic_id", "mean_score").agg(F.array_join(entries, " ").alias("entries"))
    lines.select(F.concat_ws(" ", "mean_score", "entries").alias("value")).write.text(f"{out}/training")
    if not n_features:
        return spark.createDataFrame([], "topic_id bigint, n_points int, n_known_points int, predicted_score double")
    examples = scan_libsvm(spark, f"{out}/training", n_features).persist()
    # Spark minimises the mean squared error and divides the penalty by the labels' deviation
    n, deviation = examples.agg(F.count("label"), F.stddev("label")).first()
    ridge = LinearRegression(regParam=(deviation or 1.0) / n, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12)
    model = ridge.fit(examples)
    examples.unpersist()
    model.write().save(f"{out}/model")

    weights = spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(model.coefficients)], "feature int, weight double")
    known = points.join(means, "topic_id", "left_anti").join(features.join(weights, "feature"), "item", "left")
    return known.groupBy("topic_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.count("weight").cast("int").alias("n_known_points"),
        (F.lit(float(model.intercept)) + F.coalesce(F.sum("weight"), F.lit(0.0))).alias("predicted_score"),
    )
