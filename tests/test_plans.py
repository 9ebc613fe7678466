"""Physical plans: pushdown and pruning reach the scans; no Python evaluation, no cartesian joins."""

import pytest

from quarry.plans import exams, intent, mining, models, social, students, words
from quarry.sources.tables import read_table


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


BATCH_JOBS = [
    exams.school_method_mastery, exams.score_by_school_grade, exams.new_method_students,
    exams.rate_history_by_student, exams.answers_with_question_methods, exams.answer_rate_lookup,
    exams.rate_cells_scan_range, exams.rate_cells_delete_students,
    social.follow_triangle_counts, social.triangles_by_username, social.common_friends,
    social.follow_graph_vertices, social.follow_edges_with_profiles, social.graph_filtered_counts,
    words.top_words, words.sampled_hot_words, words.tokenize_lines, words.hashed_term_features,
    intent.tag_question_entities, intent.abstract_questions, intent.question_vocabulary_vectors,
    mining.predict_basket_methods, models.subject_index_one_hot,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_score_join_prunes_and_pushes(spark, sf0001):
    plan = plan_of(exams.score_by_school_grade(spark, sf0001))
    scan = [l for l in plan.splitlines() if "topic_scores" in l and "FileScan" in l][0]
    assert "ReadSchema: struct<school_id:int,student_id:string,score:decimal(5,1)>" in scan
    assert "IsNotNull(student_id)" in scan


def test_usage_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(exams.usage_cells(read_table(spark, sf0001, "topic_scores")))
    scan = [l for l in plan.splitlines() if "FileScan" in l][0]
    assert "EqualTo(mode,0)" in scan and "IsNotNull(teacher_id)" in scan
    assert "student_id" not in scan.split("ReadSchema")[1]


def test_range_scan_pushes_key_bounds(spark, sf0001):
    plan = plan_of(exams.rate_cells_scan_range(spark, sf0001))
    assert "GreaterThanOrEqual(row_key," in plan and "LessThan(row_key," in plan


def test_snapshot_read_pushes_filters(spark, sf0001):
    df = students.grade_update_delete(spark, sf0001).where("school_id = 1001").select("student_id")
    plan = plan_of(df)
    assert "EqualTo(school_id,1001)" in plan and "ReadSchema: struct<student_id:bigint,school_id:int>" in plan
