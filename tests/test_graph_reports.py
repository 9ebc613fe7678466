import pytest

from quarry.operators.graph import influence_ranks
from quarry.plans import social
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_graph_reports(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(social.enrolment_graph_nodes(spark, root), root, social.ENROLMENT_GRAPH_NODES_SQL)
    assert_same(social.follow_graph_degree_skew(spark, root), root, social.FOLLOW_GRAPH_DEGREE_SKEW_SQL)


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (4, 3)], "src long, dst long")
    people = spark.range(1, 5)
    assert influence_ranks(edges, people).count() == 4
    with pytest.raises(RuntimeError, match="still move"):
        influence_ranks(edges, people, max_rounds=2)
