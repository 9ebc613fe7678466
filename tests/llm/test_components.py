import random

from quarry.llm.components import connected_components


def components(spark, edges):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_chain_star_and_loops(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(100, i) for i in range(101, 150)]
    edges = [*chain, *star, *star, (200, 200), (301, 300), (300, 301), (None, 5)]
    expected = {i: 0 for i in range(60)} | {i: 100 for i in range(100, 150)} | {300: 300, 301: 300}
    assert components(spark, edges) == expected
    assert components(spark, []) == {}
