"""Exam analytics: mastery summaries, score joins and the published cell tables.

The rate cell table keys each (school, semester, student, knowledge point)
as ``school_semester_student_method`` with five text cells in family
``info``; the usage cell table keys (question, school, teacher).  Serving
systems look cells up by row key, so these jobs publish, look up, scan,
conditionally seed and erase cells with set-based joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import composite_key
from quarry.operators import cells as C
from quarry.operators.relational import except_distinct, filter_not_null
from quarry.sources.tables import read_table

CURRENT_SEMESTER = "2024-2025-1"
PREVIOUS_SEMESTER = "2023-2024-2"
RATE_TABLE = "rate_cells"
RATE_KEY = ["school_id", "semester_id", "student_id", "method_id"]


# ---------------------------------------------------------------- summaries

def time_then_rate(time: str = "computed_at", rate: str = "rate") -> Column:
    """(time, rate) packed exactly into one decimal(38,0) that orders like the pair.

    A rate of type decimal(6,4) spans -99.9999..99.9999, so after shifting it
    fits in seven digits below the microsecond timestamp.  With a numeric
    ordering ``max_by`` runs as a hash aggregation instead of sorting every row.
    """
    micros = F.unix_micros(F.col(time)).cast("decimal(38,0)")
    shifted = (F.col(rate) * 10_000 + 1_000_000).cast("decimal(38,0)")
    return micros * F.lit(10_000_000).cast("decimal(38,0)") + shifted


def school_method_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Students rated and mean current rate per school, semester and knowledge point.

    Each student's rate is the one computed last (ties: the larger rate);
    the knowledge point's name comes from the dictionary, null if missing.
    """
    rates = filter_not_null(read_table(spark, root, "method_rates"), RATE_KEY + ["rate"])
    current = rates.groupBy(*RATE_KEY).agg(F.max_by("rate", time_then_rate()).alias("rate"))
    summary = current.groupBy("school_id", "semester_id", "method_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        (F.sum("rate").cast("double") / F.count("rate")).alias("avg_rate"),
    )
    names = read_table(spark, root, "knowledge_points").select(
        F.col("ssm_id").alias("method_id"), F.col("ssm_content").alias("method_name")
    )
    return summary.join(names, "method_id", "left").select(
        "school_id", "semester_id", "method_id", "n_students", "avg_rate", "method_name"
    )


SCHOOL_METHOD_MASTERY_SQL = """
WITH r AS (
  SELECT school_id, semester_id, student_id, method_id, rate,
         row_number() OVER (PARTITION BY school_id, semester_id, student_id, method_id
                            ORDER BY computed_at DESC, rate DESC) AS rn
  FROM method_rates
  WHERE school_id IS NOT NULL AND semester_id IS NOT NULL AND student_id IS NOT NULL
    AND method_id IS NOT NULL AND rate IS NOT NULL)
SELECT r.school_id, r.semester_id, r.method_id, count(DISTINCT r.student_id) AS n_students,
       avg(r.rate)::DOUBLE AS avg_rate, k.ssm_content AS method_name
FROM r LEFT JOIN knowledge_points k ON k.ssm_id = r.method_id
WHERE rn = 1
GROUP BY r.school_id, r.semester_id, r.method_id, k.ssm_content
"""


def score_by_school_grade(spark: SparkSession, root: str) -> DataFrame:
    """Answer count and mean score per (school of the answer, grade of the student).

    Answers are reduced to one row per (school, student text) before the
    join, so a student with millions of answers moves one row through the
    shuffle; students join on the exact decimal text of their id.
    """
    scores = read_table(spark, root, "topic_scores").where(F.col("student_id").isNotNull())
    per_student = scores.groupBy("school_id", "student_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    students = read_table(spark, root, "students").select(
        F.col("student_id").cast("string").alias("student_id"), "grade"
    )
    joined = per_student.join(students, "student_id")
    return joined.groupBy("school_id", "grade").agg(
        F.sum("n").alias("n_answers"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_score"),
    )


SCORE_BY_SCHOOL_GRADE_SQL = """
SELECT t.school_id, s.grade, count(*) AS n_answers, avg(t.score)::DOUBLE AS avg_score
FROM topic_scores t JOIN students s ON t.student_id = CAST(s.student_id AS VARCHAR)
GROUP BY t.school_id, s.grade
"""


def new_method_students(spark: SparkSession, root: str) -> DataFrame:
    """(school, student, knowledge point) rated this semester but not in the previous one."""
    rates = read_table(spark, root, "method_rates")
    cols = ["school_id", "student_id", "method_id"]
    now = rates.where(F.col("semester_id") == CURRENT_SEMESTER).select(*cols)
    before = rates.where(F.col("semester_id") == PREVIOUS_SEMESTER).select(*cols)
    return except_distinct(now, before)


NEW_METHOD_STUDENTS_SQL = """
SELECT school_id, student_id, method_id FROM method_rates WHERE semester_id = '2024-2025-1'
EXCEPT
SELECT school_id, student_id, method_id FROM method_rates WHERE semester_id = '2023-2024-2'
"""


def rate_history_by_student(spark: SparkSession, root: str) -> DataFrame:
    """Each (student, knowledge point)'s rates as a list ordered by time.

    A time with several rates keeps the largest.  The per-time reduction is
    an aggregation (combined map-side), and only the reduced entries are
    gathered per key.
    """
    rates = filter_not_null(read_table(spark, root, "method_rates"), ["student_id", "method_id", "rate", "computed_at"])
    per_time = rates.groupBy("student_id", "method_id", "computed_at").agg(F.max("rate").alias("rate"))
    return per_time.groupBy("student_id", "method_id").agg(
        F.sort_array(F.collect_list(F.struct("computed_at", "rate"))).alias("history")
    )


def answers_with_question_methods(spark: SparkSession, root: str) -> DataFrame:
    """Every exam answer with its question's knowledge-point list and subject (inner join).

    A shuffled join on topic_id; adaptive execution splits partitions of hot
    topics so one popular question does not land in one task.
    """
    scores = read_table(spark, root, "topic_scores")
    questions = read_table(spark, root, "question_methods").select("topic_id", "method_ids", "subject")
    return scores.join(questions, "topic_id").select(
        "topic_id", "school_id", "teacher_id", "exam_group_id", "mode", "student_id",
        "method_id", "score", "answered_at", "method_ids", "subject",
    )


ANSWERS_WITH_QUESTION_METHODS_SQL = """
SELECT t.topic_id, t.school_id, t.teacher_id, t.exam_group_id, t.mode, t.student_id, t.method_id,
       t.score, t.answered_at, q.method_ids, q.subject
FROM topic_scores t JOIN question_methods q ON t.topic_id = q.topic_id
"""


def topic_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each exam question in exam mode: distinct sittings, schools and teachers,
    answers and mean score.

    Only exam-mode answers count; teachers count when present and not ``'0'``
    (ids compare exactly).  The distinct counts are planned with partial
    aggregation per distinct key, so a popular question never moves its raw
    answers through one task.
    """
    exam = read_table(spark, root, "topic_scores").where(F.col("mode") == 0)
    teacher = F.when(F.col("teacher_id") != "0", F.col("teacher_id"))
    return exam.groupBy("topic_id").agg(
        F.count_distinct("exam_group_id").alias("n_sittings"),
        F.count_distinct("school_id").alias("n_schools"),
        F.count_distinct(teacher).alias("n_teachers"),
        F.count(F.lit(1)).alias("n_answers"),
        (F.sum("score").cast("double") / F.count("score")).alias("avg_score"),
    )


TOPIC_USAGE_SUMMARY_SQL = """
SELECT topic_id, count(DISTINCT exam_group_id) AS n_sittings, count(DISTINCT school_id) AS n_schools,
       count(DISTINCT CASE WHEN teacher_id <> '0' THEN teacher_id END) AS n_teachers,
       count(*) AS n_answers, avg(score)::DOUBLE AS avg_score
FROM topic_scores WHERE mode = 0 GROUP BY topic_id
"""


# ---------------------------------------------------------------- cell tables

def usage_cells(scores: DataFrame) -> DataFrame:
    """Distinct exam sittings per (question, school, teacher) as ``info:teacher_count`` cells.

    Only exam-mode answers by a real teacher count; teacher ids compare
    exactly.  ``count_distinct`` is planned as two aggregations, so a hot
    group first shrinks to its distinct sittings map-side.
    """
    kept = scores.where(
        (F.col("mode") == 0) & F.col("teacher_id").isNotNull() & (F.col("teacher_id") != "0")
    )
    counts = kept.groupBy("topic_id", "school_id", "teacher_id").agg(
        F.count_distinct("exam_group_id").alias("n"), F.max("answered_at").alias("seen")
    )
    return counts.select(
        composite_key("topic_id", "school_id", "teacher_id").alias("row_key"),
        F.lit("info").alias("family"),
        F.lit("teacher_count").alias("qualifier"),
        F.col("n").cast("string").alias("value"),
        F.unix_micros("seen").alias("seq"),
    )


def topic_teacher_usage_cells(spark: SparkSession, root: str, table: str = "usage_cells") -> DataFrame:
    """Publish distinct exam sittings per question, school and teacher as keyed text cells.

    The cells replace those of the standing cell table, and the result is read
    back from it; the key parts are recovered from the row key (question and
    school are digits, so the third part is the teacher id as stored).
    """
    cells = C.publish_cells(usage_cells(read_table(spark, root, "topic_scores")), table)
    parts = F.split(F.col("row_key"), "_", 3)
    return cells.select(
        parts.getItem(0).cast("bigint").alias("topic_id"),
        parts.getItem(1).cast("int").alias("school_id"),
        parts.getItem(2).alias("teacher_id"),
        "row_key", "family", "qualifier", "value",
    )


TOPIC_TEACHER_USAGE_CELLS_SQL = """
SELECT topic_id, school_id, teacher_id,
       concat_ws('_', CAST(topic_id AS VARCHAR), CAST(school_id AS VARCHAR), teacher_id) AS row_key,
       'info' AS family, 'teacher_count' AS qualifier,
       CAST(count(DISTINCT exam_group_id) AS VARCHAR) AS value
FROM topic_scores
WHERE mode = 0 AND teacher_id IS NOT NULL AND teacher_id <> '0'
GROUP BY topic_id, school_id, teacher_id
"""


def rate_cells(rates: DataFrame) -> DataFrame:
    """Five ``info`` cells per rate row key: the four key parts and the rate.

    Rows with a null key part are dropped.  Each cell takes its value from
    the latest ``computed_at`` among the key's rows where it is not null (ties:
    the larger value); the rate is written with four decimals.
    """
    kept = filter_not_null(rates, RATE_KEY)
    return C.cells_from_rows(
        kept,
        composite_key(*RATE_KEY),
        "info",
        {q: q for q in RATE_KEY + ["rate"]},
        seq=F.unix_micros("computed_at"),
        rank={"rate": F.col("rate"), "school_id": F.col("school_id"), "method_id": F.col("method_id")},
    )


def publish_rate_cells(spark: SparkSession, root: str, table: str = RATE_TABLE) -> DataFrame:
    """Replace the cells of the standing rate table by those of the stored rates."""
    return C.publish_cells(rate_cells(read_table(spark, root, "method_rates")), table)


def method_rate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Publish each mastery rate as five text cells under its composite row key."""
    return publish_rate_cells(spark, root).select("row_key", "family", "qualifier", "value")


METHOD_RATE_CELLS_SQL = """
WITH k AS (
  SELECT concat_ws('_', CAST(school_id AS VARCHAR), semester_id, student_id, CAST(method_id AS VARCHAR)) AS row_key,
         school_id, semester_id, student_id, method_id, rate, computed_at
  FROM method_rates
  WHERE school_id IS NOT NULL AND semester_id IS NOT NULL AND student_id IS NOT NULL AND method_id IS NOT NULL),
c AS (
  SELECT row_key, 'school_id' AS qualifier, CAST(school_id AS VARCHAR) AS value, computed_at, CAST(school_id AS DOUBLE) AS rk FROM k
  UNION ALL SELECT row_key, 'semester_id', semester_id, computed_at, NULL FROM k
  UNION ALL SELECT row_key, 'student_id', student_id, computed_at, NULL FROM k
  UNION ALL SELECT row_key, 'method_id', CAST(method_id AS VARCHAR), computed_at, CAST(method_id AS DOUBLE) FROM k
  UNION ALL SELECT row_key, 'rate', CAST(rate AS VARCHAR), computed_at, CAST(rate AS DOUBLE) FROM k WHERE rate IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY computed_at DESC, rk DESC NULLS LAST, value DESC) AS rn
  FROM c)
SELECT row_key, 'info' AS family, qualifier, value FROM r WHERE rn = 1
"""


def _rate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current-semester rate cell keys for every answered (school, student, point)."""
    answered = filter_not_null(
        read_table(spark, root, "topic_scores").select("school_id", "student_id", "method_id"),
        ["school_id", "student_id", "method_id"],
    ).distinct()
    return answered.select(
        composite_key("school_id", F.lit(CURRENT_SEMESTER), "student_id", "method_id").alias("row_key")
    ).distinct().select("row_key", F.lit("info").alias("family"), F.lit("rate").alias("qualifier"))


def answer_rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each answered (school, student, point), whether its current rate cell exists and its text."""
    return C.cells_exist(publish_rate_cells(spark, root), _rate_requests(spark, root)).select("row_key", "exists", "value")


ANSWER_RATE_LOOKUP_SQL = """
WITH req AS (
  SELECT DISTINCT concat_ws('_', CAST(school_id AS VARCHAR), '2024-2025-1', student_id, CAST(method_id AS VARCHAR)) AS row_key
  FROM topic_scores WHERE school_id IS NOT NULL AND student_id IS NOT NULL AND method_id IS NOT NULL),
k AS (
  SELECT concat_ws('_', CAST(school_id AS VARCHAR), semester_id, student_id, CAST(method_id AS VARCHAR)) AS row_key,
         rate, computed_at
  FROM method_rates
  WHERE school_id IS NOT NULL AND semester_id IS NOT NULL AND student_id IS NOT NULL AND method_id IS NOT NULL
    AND rate IS NOT NULL),
cell AS (
  SELECT row_key, CAST(rate AS VARCHAR) AS value FROM (
    SELECT row_key, rate, row_number() OVER (PARTITION BY row_key ORDER BY computed_at DESC, rate DESC) AS rn FROM k)
  WHERE rn = 1)
SELECT req.row_key, cell.row_key IS NOT NULL AS "exists", cell.value
FROM req LEFT JOIN cell ON req.row_key = cell.row_key
"""


def rate_cells_scan_range(
    spark: SparkSession, root: str, start: str = "1001_2024-2025-1_", stop: str = "1001_2024-2025-1`"
) -> DataFrame:
    """The rate cells of one school and semester: row keys in ``[start, stop)`` as bytes."""
    return C.cells_scan_range(publish_rate_cells(spark, root), start, stop).select("row_key", "family", "qualifier", "value").orderBy(
        "row_key", "qualifier"
    )


def rate_cells_delete_students(spark: SparkSession, root: str) -> DataFrame:
    """Erase every rate cell row that belongs to a student the change feed deletes.

    The table is written again without them, and the remaining cells are read back.
    """
    rates = filter_not_null(read_table(spark, root, "method_rates"), RATE_KEY)
    owners = rates.select(composite_key(*RATE_KEY).alias("row_key"), "student_id").distinct()
    deleted = (
        read_table(spark, root, "student_updates")
        .where(F.col("op") == "delete")
        .select(F.col("student_id").cast("string").alias("student_id"))
        .distinct()
    )
    doomed = owners.join(deleted, "student_id", "left_semi").select("row_key")
    cells = publish_rate_cells(spark, root)
    return C.publish_cells(C.cells_delete_rows(cells, doomed), RATE_TABLE).select("row_key", "family", "qualifier", "value")


def seed_missing_rate_cells(spark: SparkSession, root: str, default: str = "0.0000") -> DataFrame:
    """Conditionally put a default rate for every answered point whose rate cell is absent.

    All puts are checked against the published cells as they were before; the
    table then holds the applied puts beside its other cells.
    """
    requests = _rate_requests(spark, root).select(
        "row_key",
        F.lit("info").alias("check_family"),
        F.lit("rate").alias("check_qualifier"),
        F.lit(None).cast("string").alias("expected"),
        "family",
        "qualifier",
        F.lit(default).alias("value"),
        F.lit(0).cast("bigint").alias("seq"),
    )
    cells, checked = C.cells_check_and_put(publish_rate_cells(spark, root), requests)
    C.publish_cells(cells, RATE_TABLE)
    return checked.select("row_key", "applied")


RATE_HISTORY_BY_STUDENT_SQL = """
WITH t AS (
  SELECT student_id, method_id, computed_at, max(rate) AS rate FROM method_rates
  WHERE student_id IS NOT NULL AND method_id IS NOT NULL AND rate IS NOT NULL AND computed_at IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT student_id, method_id, list({'computed_at': computed_at, 'rate': rate} ORDER BY computed_at) AS history
FROM t GROUP BY 1, 2
"""

RATE_CELLS_SCAN_RANGE_SQL = (
    "SELECT * FROM (" + METHOD_RATE_CELLS_SQL + ") "
    "WHERE row_key >= '1001_2024-2025-1_' AND row_key < '1001_2024-2025-1`'"
)

RATE_CELLS_DELETE_STUDENTS_SQL = (
    "WITH cells AS (" + METHOD_RATE_CELLS_SQL + "), "
    "owners AS (SELECT DISTINCT concat_ws('_', CAST(school_id AS VARCHAR), semester_id, student_id, "
    "CAST(method_id AS VARCHAR)) AS row_key, student_id FROM method_rates WHERE school_id IS NOT NULL "
    "AND semester_id IS NOT NULL AND student_id IS NOT NULL AND method_id IS NOT NULL), "
    "gone AS (SELECT DISTINCT CAST(student_id AS VARCHAR) AS student_id FROM student_updates WHERE op = 'delete') "
    "SELECT * FROM cells WHERE row_key NOT IN (SELECT row_key FROM owners JOIN gone USING (student_id))"
)

SEED_MISSING_RATE_CELLS_SQL = (
    "WITH l AS (" + ANSWER_RATE_LOOKUP_SQL + ") SELECT row_key, NOT \"exists\" AS applied FROM l"
)


# ---------------------------------------------------------------- exam results

def _exam_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers given in exams by known students, each exported row once."""
    answers = read_table(spark, root, "topic_scores")
    return answers.where((F.col("mode") == 0) & F.col("student_id").isNotNull()).distinct()


def question_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """How hard every exam question is and how well it separates strong from weak students.

    An answer's rest score is the student's mean score over all other answers; a question's
    discrimination is the correlation of score and rest score.  It is null if either doesn't vary.
    """
    answers = _exam_answers(spark, root).select("topic_id", "student_id", "score")
    totals = answers.groupBy("student_id").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
    # in tenths, sums are whole numbers, so equal fractions give equal doubles
    tenths = ((F.col("total") - F.col("score")) * 10).cast("bigint")
    rested = answers.join(totals.where(F.col("n") > 1), "student_id").select(
        "topic_id", F.col("score").cast("double").alias("score"), (tenths / (F.col("n") - 1) / 10).alias("rest")
    )
    varies = (F.min("score") < F.max("score")) & (F.min("rest") < F.max("rest"))
    correlation = F.try_divide(F.covar_pop("score", "rest"), F.stddev_pop("score") * F.stddev_pop("rest"))
    return rested.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.avg("score").alias("avg_score"),
        F.avg("rest").alias("avg_rest_score"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("discrimination"),
    )


def student_exam_progress(spark: SparkSession, root: str) -> DataFrame:
    """Every student's mean score from exam sitting to sitting, in order of time."""
    sittings = (
        _exam_answers(spark, root)
        .where(F.col("exam_group_id").isNotNull())
        .groupBy("student_id", "exam_group_id")
        .agg(
            F.min("answered_at").alias("sat_at"),
            F.count(F.lit(1)).alias("n_answers"),
            (F.sum("score").cast("double") / F.count(F.lit(1))).alias("avg_score"),
        )
    )
    in_time = Window.partitionBy("student_id").orderBy("sat_at", "exam_group_id")
    return sittings.select(
        "student_id", "exam_group_id", "sat_at", F.row_number().over(in_time).alias("sitting_no"),
        "n_answers", "avg_score", F.lag("avg_score").over(in_time).alias("previous_avg_score"),
    )


STUDENT_EXAM_PROGRESS_SQL = """
WITH a AS (SELECT DISTINCT * FROM topic_scores
           WHERE mode = 0 AND student_id IS NOT NULL AND exam_group_id IS NOT NULL),
s AS (SELECT student_id, exam_group_id, min(answered_at) AS sat_at, count(*) AS n_answers,
             CAST(sum(score) AS DOUBLE) / count(*) AS avg_score FROM a GROUP BY ALL)
SELECT student_id, exam_group_id, sat_at, row_number() OVER w AS sitting_no, n_answers, avg_score,
       lag(avg_score) OVER w AS previous_avg_score
FROM s WINDOW w AS (PARTITION BY student_id ORDER BY sat_at, exam_group_id)
"""
