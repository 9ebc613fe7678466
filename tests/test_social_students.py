import pytest

from quarry.plans import social, students
from tests.oracle import assert_same

CASES = [
    (social.follow_triangle_counts, social.FOLLOW_TRIANGLE_COUNTS_SQL),
    (social.triangles_by_username, social.TRIANGLES_BY_USERNAME_SQL),
    (social.common_friends, social.COMMON_FRIENDS_SQL),
    (social.follow_graph_vertices, social.FOLLOW_GRAPH_VERTICES_SQL),
    (social.follow_edges_with_profiles, social.FOLLOW_EDGES_WITH_PROFILES_SQL),
    (social.graph_filtered_counts, social.GRAPH_FILTERED_COUNTS_SQL),
    (social.student_school_graph, social.STUDENT_SCHOOL_GRAPH_SQL),
    (students.students_merge_upsert, students.STUDENTS_MERGE_UPSERT_SQL),
    (students.students_as_of, students.STUDENTS_AS_OF_SQL),
    (students.grade_update_delete, students.GRADE_UPDATE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_triangle_law(spark, odd):
    rows = social.follow_triangle_counts(spark, odd).collect()
    assert sum(r.triangles for r in rows) % 3 == 0
