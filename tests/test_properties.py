"""Properties on random small inputs: graph operators equal brute force, ids and merges do
not depend on partitioning."""

import itertools
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import graph as G
from quarry.operators import relational as R
from quarry.operators import snapshots as S

EDGES = st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _edges_df(spark, edges, parts):
    return spark.createDataFrame(edges or [(0, 0)], "src long, dst long").where(
        "true" if edges else "false"
    ).repartition(parts)


@SETTINGS
@given(edges=EDGES, parts=st.integers(1, 5))
def test_triangles_equal_brute_force(spark, edges, parts):
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    verts = {v for e in edges for v in e}
    exp = {v: 0 for v in verts}
    for a, b, c in itertools.combinations(sorted(verts), 3):
        if (a, b) in und and (a, c) in und and (b, c) in und:
            for v in (a, b, c):
                exp[v] += 1
    got = {r.vertex_id: r.triangles for r in G.triangle_count(_edges_df(spark, edges, parts)).collect()}
    assert got == exp


@SETTINGS
@given(edges=EDGES, parts=st.integers(1, 5))
def test_common_friends_equal_brute_force(spark, edges, parts):
    e = {(a, b) for a, b in edges if a != b}
    friends = defaultdict(set)
    for a, b in e:
        if (b, a) in e:
            friends[a].add(b)
    exp = {}
    people = sorted(friends)
    for x, y in itertools.combinations(people, 2):
        common = sorted(friends[x] & friends[y])
        if common:
            exp[(x, y)] = common
    got = {
        (r.person_a, r.person_b): list(r.common_friends)
        for r in G.common_friends(G.mutual_friends(_edges_df(spark, edges, parts))).collect()
    }
    # pairs are generated from the friend's list, so only people with friends can pair up
    assert got == {k: v for k, v in exp.items()}


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), unique=True, max_size=60), parts=st.integers(1, 6))
def test_row_ids_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values] or [(0,)], "v long").where("true" if values else "false")
    got = sorted((r.v, r.rid) for r in R.assign_row_ids(df.repartition(parts), "v", "rid", num_partitions=parts).collect())
    assert got == [(v, i) for i, v in enumerate(sorted(values))]


@SETTINGS
@given(
    target=st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.text(max_size=3)), max_size=15),
    source=st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.text(max_size=3)), max_size=15),
)
def test_merge_matches_dict_update_and_is_idempotent(spark, target, source):
    t = spark.createDataFrame(list(target.items()) or [(0, None)], "k int, v string").where("true" if target else "false")
    s = spark.createDataFrame(list(source.items()) or [(0, None)], "k int, v string").where("true" if source else "false")
    once = S.merge_upsert(t, s, ["k"])
    exp = dict(target)
    exp.update(source)
    assert dict((r.k, r.v) for r in once.collect()) == exp
    twice = S.merge_upsert(once, s, ["k"])
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == sorted((tuple(r) for r in once.collect()), key=repr)
