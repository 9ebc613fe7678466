"""The student table as a versioned snapshot: change-feed merges, time travel and a
school-year update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import snapshots as S
from quarry.session import run_dir
from quarry.sources.tables import read_table

STUDENT_COLUMNS = ["student_id", "username", "full_name", "school_id", "grade", "updated_at"]
AS_OF = dt.datetime(2024, 11, 15, tzinfo=dt.timezone.utc)


def apply_student_changes(students: DataFrame, updates: DataFrame) -> DataFrame:
    """The student table after applying the change feed in ascending ``change_seq``.

    Replaying the feed is equivalent to taking each student's last change:
    a final delete removes the student; a final upsert sets username,
    full_name, school_id (nulls included) and updated_at.  Grade survives only
    for a student already in the table with no delete among the changes, since
    a delete followed by an upsert re-inserts the row with a null grade.  The
    per-student reduction is one aggregation, merged with a full outer join.
    """
    changes = updates.dropDuplicates(["change_seq"])
    last = changes.groupBy("student_id").agg(
        F.max_by(
            F.struct("op", "username", "full_name", "school_id", F.col("changed_at").alias("updated_at")),
            F.col("change_seq"),
        ).alias("c"),
        F.max(F.col("op") == "delete").alias("had_delete"),
    ).select(
        "student_id", F.col("c.op").alias("op"), F.col("c.username").alias("username"),
        F.col("c.full_name").alias("full_name"), F.col("c.school_id").alias("school_id"),
        F.col("c.updated_at").alias("updated_at"), "had_delete",
    )
    merged = S.merge_upsert(
        students.select(*STUDENT_COLUMNS),
        last,
        ["student_id"],
        update={
            "username": F.col("src.username"),
            "full_name": F.col("src.full_name"),
            "school_id": F.col("src.school_id"),
            "grade": F.when(F.col("src.had_delete"), F.lit(None)).otherwise(F.col("tgt.grade")),
            "updated_at": F.col("src.updated_at"),
        },
        insert={
            "username": F.col("src.username"),
            "full_name": F.col("src.full_name"),
            "school_id": F.col("src.school_id"),
            "updated_at": F.col("src.updated_at"),
        },
    )
    removed = last.where(F.col("op") == "delete").select("student_id")
    return merged.join(removed, "student_id", "left_anti").select(*STUDENT_COLUMNS)


def students_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the student table and save the result as version 1."""
    path = run_dir(spark, "students")
    students = read_table(spark, root, "students")
    S.snapshot_create(students.select(*STUDENT_COLUMNS), path)
    merged = apply_student_changes(S.snapshot_read(spark, path), read_table(spark, root, "student_updates"))
    S.snapshot_overwrite(merged, path)
    return S.snapshot_read(spark, path)


STUDENTS_MERGE_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM student_updates),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_seq DESC) AS rn FROM c) WHERE rn = 1),
d AS (SELECT DISTINCT student_id FROM c WHERE op = 'delete'),
up AS (
  SELECT l.student_id, l.username, l.full_name, l.school_id,
         CASE WHEN d.student_id IS NULL THEN s.grade END AS grade, l.changed_at AS updated_at
  FROM l LEFT JOIN students s ON s.student_id = l.student_id LEFT JOIN d ON d.student_id = l.student_id
  WHERE l.op = 'upsert')
SELECT * FROM up
UNION ALL
SELECT s.student_id, s.username, s.full_name, s.school_id, s.grade, s.updated_at
FROM students s WHERE s.student_id NOT IN (SELECT student_id FROM l)
"""


def students_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The student table as it stood at ``as_of``, from the versions recorded by time.

    Version 0 is the base table, version 1 applies the changes made before
    ``as_of`` and version 2 all changes; the table is then read back by time.
    """
    path = run_dir(spark, "students-history")
    students = read_table(spark, root, "students").select(*STUDENT_COLUMNS)
    updates = read_table(spark, root, "student_updates")
    S.snapshot_create(students, path, as_of=dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    before = updates.where(F.col("changed_at") < F.lit(as_of))
    S.snapshot_overwrite(apply_student_changes(students, before), path, as_of=as_of)
    S.snapshot_overwrite(apply_student_changes(students, updates), path)
    return S.snapshot_as_of(spark, path, timestamp=as_of)


STUDENTS_AS_OF_SQL = STUDENTS_MERGE_UPSERT_SQL.replace(
    "WITH c AS (SELECT DISTINCT * FROM student_updates),",
    "WITH c AS (SELECT DISTINCT * FROM student_updates WHERE changed_at < TIMESTAMPTZ '2024-11-15 00:00:00+00'),",
)


def grade_update_delete(spark: SparkSession, root: str) -> DataFrame:
    """New school year: delete grade-12 students, move the others up a grade; saved as version 1.

    Both conditions look at the original rows; a null grade matches neither.
    """
    path = run_dir(spark, "students-year")
    S.snapshot_create(read_table(spark, root, "students").select(*STUDENT_COLUMNS), path)
    current = S.snapshot_read(spark, path)
    kept = S.delete_where(current, F.col("grade") == 12)
    moved = S.update_where(kept, F.col("grade") < 12, {"grade": F.col("grade") + 1})
    S.snapshot_overwrite(moved, path)
    return S.snapshot_read(spark, path)


GRADE_UPDATE_DELETE_SQL = """
SELECT student_id, username, full_name, school_id, CASE WHEN grade < 12 THEN grade + 1 ELSE grade END AS grade, updated_at
FROM students WHERE grade IS NULL OR grade <> 12
"""


def student_versions(spark: SparkSession, root: str) -> DataFrame:
    """Which details of each student held from when to when, from the change feed.

    A change has no effect if a later one of the same student is dated no later.  A deletion ends a version
    without starting one, and an upsert that repeats the details it would replace continues their version.
    """
    details = F.struct("username", "full_name", "school_id")
    changes = read_table(spark, root, "student_updates").dropDuplicates(["change_seq"])
    by_number = Window.partitionBy("student_id").orderBy("change_seq")
    later = F.min("changed_at").over(by_number.rowsBetween(1, Window.unboundedFollowing))
    effective = changes.withColumn("later", later).where(F.col("later").isNull() | (F.col("changed_at") < F.col("later")))
    held = F.when(F.col("op") == "upsert", details)
    ordered = effective.select("student_id", "change_seq", "changed_at", held.alias("held")).withColumns(
        {"before": F.lag("held").over(by_number), "valid_to": F.lead("changed_at").over(by_number)}
    )
    starts = F.col("held").isNotNull() & ~F.coalesce(F.col("held").eqNullSafe(F.col("before")), F.lit(False))
    numbered = ordered.withColumn("version_no", F.sum(starts.cast("int")).over(by_number).cast("int")).where("held IS NOT NULL")
    versions = numbered.groupBy("student_id", "version_no").agg(
        F.min("changed_at").alias("valid_from"), F.max_by("valid_to", "change_seq").alias("valid_to"), F.first("held").alias("held")
    )
    return versions.select("student_id", "version_no", "valid_from", "valid_to", "held.*")


STUDENT_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM student_updates),
e AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM c AS l WHERE l.student_id = c.student_id AND l.change_seq > c.change_seq
                                        AND l.changed_at <= c.changed_at)),
w AS (SELECT *, lead(changed_at) OVER s AS next_at, lag(op) OVER s AS last_op, lag(username) OVER s AS last_username,
             lag(full_name) OVER s AS last_full_name, lag(school_id) OVER s AS last_school
      FROM e WINDOW s AS (PARTITION BY student_id ORDER BY change_seq)),
v AS (SELECT *, CAST(sum(CASE WHEN op = 'upsert' AND NOT (last_op IS NOT DISTINCT FROM 'upsert' AND username IS NOT DISTINCT FROM last_username
                              AND full_name IS NOT DISTINCT FROM last_full_name AND school_id IS NOT DISTINCT FROM last_school) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY student_id ORDER BY change_seq) AS INTEGER) AS version_no FROM w)
SELECT student_id, version_no, min(changed_at) AS valid_from, arg_max_null(next_at, change_seq) AS valid_to,
       any_value(username) AS username, any_value(full_name) AS full_name, any_value(school_id) AS school_id
FROM v WHERE op = 'upsert' GROUP BY student_id, version_no
"""
