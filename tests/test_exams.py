import pytest

from quarry.plans import exams
from tests.oracle import assert_same

CASES = [
    (exams.school_method_mastery, exams.SCHOOL_METHOD_MASTERY_SQL),
    (exams.score_by_school_grade, exams.SCORE_BY_SCHOOL_GRADE_SQL),
    (exams.new_method_students, exams.NEW_METHOD_STUDENTS_SQL),
    (exams.answers_with_question_methods, exams.ANSWERS_WITH_QUESTION_METHODS_SQL),
    (exams.topic_teacher_usage_cells, exams.TOPIC_TEACHER_USAGE_CELLS_SQL),
    (exams.method_rate_cells, exams.METHOD_RATE_CELLS_SQL),
    (exams.answer_rate_lookup, exams.ANSWER_RATE_LOOKUP_SQL),
    (exams.topic_usage_summary, exams.TOPIC_USAGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_rate_history_is_ordered_and_unique(spark, odd):
    df = exams.rate_history_by_student(spark, odd)
    rows = df.collect()
    keys = [(r.student_id, r.method_id) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        times = [e.computed_at for e in r.history]
        assert times == sorted(times) and len(times) == len(set(times))


def test_seed_is_negation_of_lookup(spark, odd):
    seeded = {r.row_key: r.applied for r in exams.seed_missing_rate_cells(spark, odd).collect()}
    looked = {r.row_key: r.exists for r in exams.answer_rate_lookup(spark, odd).collect()}
    assert seeded.keys() == looked.keys()
    assert all(seeded[k] == (not looked[k]) for k in seeded)


def test_scan_range_is_sorted_and_bounded(spark, odd):
    rows = exams.rate_cells_scan_range(spark, odd).collect()
    keys = [(r.row_key, r.qualifier) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert all("1001_2024-2025-1_" <= r.row_key < "1001_2024-2025-1`" for r in rows)
