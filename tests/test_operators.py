"""Operators on small rows built by the tests, including nulls, ties and repeated keys."""

import itertools
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import composite_key, java_trim, split_whitespace, utc_yyyymmdd
from quarry.operators import cells as C
from quarry.operators import graph as G
from quarry.operators import relational as R
from quarry.operators import snapshots as S
from quarry.operators.intent import load_intent_tables


def test_assign_row_ids_is_consecutive_over_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = R.assign_row_ids(df, "v", "rid", num_partitions=7).collect()
    assert sorted((r.v, r.rid) for r in got) == [(i, i) for i in range(5000)]


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_pairs_within_groups_matches_brute_force(spark, hot_rows):
    rows = [("g1", m) for m in range(12)] + [("g2", 1), ("g2", 1), ("g2", 5), ("g3", None), ("g3", 4)]
    df = spark.createDataFrame(rows, "g string, m int")
    got = sorted(tuple(r) for r in R.pairs_within_groups(df, "g", "m", hot_rows=hot_rows).collect())
    exp = sorted(
        (g, a, b)
        for g, members in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])
        for (_, a), (_, b) in itertools.product(list(members), repeat=2)
        if a is not None and b is not None and a < b
    )
    assert got == exp


def test_latest_by_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "z"), (2, None, "q")], "k int, t int, v string")
    got = {r.k: r.v for r in R.latest_by(df, ["k"], ["t"], ["v"]).collect()}
    assert got == {1: "b", 2: "q"}


def test_secondary_sort_keeps_last_of_repeated_time(spark):
    df = spark.createDataFrame([("x", 2, 10, 1), ("x", 1, 20, 2), ("x", 2, 30, 3)], "k string, t int, v int, s int")
    r = R.secondary_sort(df, "k", "t", "v", "s").first()
    assert [(e.t, e.v) for e in r.series] == [(1, 20), (2, 30)]


def test_sql_over_views_and_sort_merge(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(1, "p"), (1, "q")], "k int, b string")
    got = R.sql_over_views(spark, "SELECT a.k, b FROM a JOIN b USING (k)", a=a, b=b)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "p"), (1, "q")]
    plan = R.join_sort_merge(a, b, "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_except_distinct_nulls_equal(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "a")], "x int, y string")
    right = spark.createDataFrame([(1, None)], "x int, y string")
    assert [tuple(r) for r in R.except_distinct(left, right).collect()] == [(2, "a")]


def test_text_helpers(spark):
    # made-up values covering control characters and the ideographic space
    df = spark.createDataFrame([("\t a b\x01 ", "2024-11-11 23:59:59"), ("　x　", "2024-11-12 00:00:00")], "v string, ts string")
    df = df.withColumn("ts", F.to_timestamp("ts"))
    got = df.select(java_trim("v").alias("t"), split_whitespace("v").alias("w"), utc_yyyymmdd("ts").alias("d")).collect()
    assert [r.t for r in got] == ["a b", "　x　"]
    assert got[0].w == ["", "", "a", "b\x01"] and got[1].w == ["　x　"]
    assert [r.d for r in got] == [20241111, 20241112]
    keys = spark.createDataFrame([(1, "s", None), (1, "s", 3)], "a int, b string, c int").select(composite_key("a", "b", "c").alias("k"))
    assert [r.k for r in keys.collect()] == [None, "1_s_3"]


def test_cells_put_get_delete(spark):
    cells = spark.createDataFrame(
        [("r1", "f", "a", "1", 1), ("r1", "f", "b", "2", 1), ("r2", "f", "a", "3", 1)],
        "row_key string, family string, qualifier string, value string, seq long",
    )
    puts = spark.createDataFrame([("r1", "f", "a", "9", 2), ("r1", "f", "a", "old", 0), ("r3", "g", "z", "5", 1)], cells.schema)
    merged = {(r.row_key, r.qualifier): r.value for r in C.cells_put(cells, puts).collect()}
    assert merged == {("r1", "a"): "9", ("r1", "b"): "2", ("r2", "a"): "3", ("r3", "z"): "5"}
    req = spark.createDataFrame([("r1", "f", "a"), ("r9", "f", "a")], "row_key string, family string, qualifier string")
    ex = {r.row_key: (r.exists, r.value) for r in C.cells_exist(cells, req).collect()}
    assert ex == {"r1": (True, "1"), "r9": (False, None)}
    first = {r.row_key: r.value for r in C.cells_first_value(cells, req.select("row_key")).collect()}
    assert first == {"r1": "1"}
    assert C.cells_delete_rows(cells, req.select("row_key")).count() == 1
    assert C.cells_delete_columns(cells, req).count() == 2
    assert [r.row_key for r in C.cells_scan(cells, limit=1).collect()] == ["r1", "r1"]


def test_check_and_put_sees_one_snapshot(spark):
    cells = spark.createDataFrame([("r1", "f", "a", "1", 1)], "row_key string, family string, qualifier string, value string, seq long")
    req = spark.createDataFrame(
        [("r1", "f", "a", "1", "f", "b", "x", 2), ("r2", "f", "a", None, "f", "a", "y", 2), ("r1", "f", "a", "7", "f", "c", "z", 2)],
        "row_key string, check_family string, check_qualifier string, expected string, family string, qualifier string, value string, seq long",
    )
    new, out = C.cells_check_and_put(cells, req)
    assert sorted((r.row_key, r.qualifier, r.applied) for r in out.collect()) == [("r1", "b", True), ("r1", "c", False), ("r2", "a", True)]
    assert new.count() == 3


def test_snapshots_versions_and_merge(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k int, v string, g int")
    assert S.snapshot_create(base, path) == 0
    with pytest.raises(FileExistsError):
        S.snapshot_create(base, path)
    src = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k int, v string")
    merged = S.merge_upsert(S.snapshot_read(spark, path), src, ["k"])
    assert S.snapshot_overwrite(merged, path) == 1
    got = sorted((r.k or -1, r.v, r.g) for r in S.snapshot_read(spark, path).collect())
    assert got == [(-1, "m", None), (-1, "n", 0), (1, "a", 10), (2, None, 20), (3, "c", None)]
    assert S.snapshot_as_of(spark, path, version=0).count() == 3
    upd = S.update_where(S.snapshot_read(spark, path), F.col("g") > 5, {"g": F.col("g") + 1, "v": F.lit("u")})
    assert sorted((r.k or -1, r.v, r.g) for r in S.delete_where(upd, F.col("k") == 1).collect()) == [
        (-1, "m", None), (-1, "n", 0), (2, "u", 21), (3, "c", None)
    ]


def test_keyed_upsert_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    S.sink_keyed_upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    S.sink_keyed_upsert(spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string"), path, ["k"])
    assert sorted(tuple(r) for r in S.scan_keyed_table(spark, path).collect()) == [(1, "a"), (2, "y"), (3, "z")]


def test_triangles_small_graph(spark):
    # a 4-clique plus a pendant edge, a loop and a repeated, reversed edge
    edges = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 5), (5, 5), (2, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex_id: r.triangles for r in G.triangle_count(df).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 3, 5: 0}


def test_edge_list_scan(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="edges-"), "e.txt")
    with open(path, "w") as f:
        f.write("# comment\n3 1\n2\t5\n\n")
    assert sorted(tuple(r) for r in G.scan_edge_list(spark, path).collect()) == [(1, 3), (2, 5)]


def test_map_records(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")

    def double(batch):
        return pa.RecordBatch.from_arrays([pa.compute.multiply(batch.column(0), 2)], names=["y"])

    assert sorted(r.y for r in R.map_records(df, double, "y long").collect()) == [2, 4]


def test_load_intent_tables(spark):
    root = tempfile.mkdtemp(prefix="intent-")
    os.makedirs(os.path.join(root, "examples"))
    # made-up vocabulary, templates and example questions
    with open(os.path.join(root, "vocabulary.txt"), "w") as f:
        f.write("0:nm\n1:评分\n")
    with open(os.path.join(root, "templates.txt"), "w") as f:
        f.write("0:nm 评分\n11:nnt nnr 合作\n")
    with open(os.path.join(root, "examples", "0.txt"), "w") as f:
        f.write("nm评分\nnm的评分\n")
    vocab, templates, examples = load_intent_tables(spark, root)
    assert sorted(tuple(r) for r in vocab.collect()) == [("nm", 0), ("评分", 1)]
    assert sorted((r.label, r.template) for r in templates.collect()) == [(0.0, ["nm", "评分"]), (11.0, ["nnt", "nnr", "合作"])]
    assert sorted(tuple(r) for r in examples.collect()) == [("nm的评分", 0.0), ("nm评分", 0.0)]


def test_cluster_settings_scale_with_input():
    from quarry.session import cluster_settings

    small = cluster_settings(10 * 2**30, executors=10, cores_per_executor=4)
    big = cluster_settings(100 * 2**40, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)


def test_command_line_runs_a_job(spark, sf0001):
    from quarry.__main__ import jobs, main

    assert "exams.school_method_mastery" in jobs() and "payments.payment_daily_summary" in jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["social.graph_filtered_counts", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_few_rows_are_numbered_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        ranged = R.assign_row_ids(spark.range(1000).withColumnRenamed("id", "v"), "v", "rid")
        assert ranged.rdd.getNumPartitions() <= 16
        assert all(r.v == r.rid for r in ranged.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
