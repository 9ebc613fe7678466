"""The student follow graph: triangles, common friends, vertex and edge tables, and the
enrolment graph built from the student change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.session import run_dir
from quarry.sources.tables import read_table


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follow_edges")


def follow_triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through every account of the follow graph, ignoring direction."""
    return G.triangle_count(_edges(spark, root), "src_id", "dst_id", "vertex_id")


FOLLOW_TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT least(src_id, dst_id) AS u, greatest(src_id, dst_id) AS v
           FROM follow_edges WHERE src_id <> dst_id),
t AS (SELECT e1.u AS a, e1.v AS b, e2.v AS c FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.v < e2.v
      JOIN e e3 ON e3.u = e1.v AND e3.v = e2.v),
c AS (SELECT x, count(*) AS n FROM (SELECT a AS x FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY x),
vtx AS (SELECT src_id AS x FROM follow_edges UNION SELECT dst_id FROM follow_edges)
SELECT vtx.x AS vertex_id, coalesce(c.n, 0) AS triangles FROM vtx LEFT JOIN c ON vtx.x = c.x
"""


def triangles_by_username(spark: SparkSession, root: str) -> DataFrame:
    """Each student's triangle count next to the username, for students in the graph."""
    counts = follow_triangle_counts(spark, root)
    users = read_table(spark, root, "students").select("student_id", "username")
    return G.triangles_by_name(counts, users, "vertex_id", "student_id").select("student_id", "username", "triangles")


TRIANGLES_BY_USERNAME_SQL = (
    "WITH tc AS (" + FOLLOW_TRIANGLE_COUNTS_SQL + ") "
    "SELECT s.student_id, s.username, tc.triangles FROM tc JOIN students s ON tc.vertex_id = s.student_id"
)


def common_friends(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students with at least one mutual-follow friend in common, and those friends."""
    friends = G.mutual_friends(_edges(spark, root), "src_id", "dst_id")
    return G.common_friends(friends).select("person_a", "person_b", "common_friends", "n_common")


COMMON_FRIENDS_SQL = """
WITH e AS (SELECT DISTINCT src_id AS p, dst_id AS f FROM follow_edges WHERE src_id <> dst_id),
m AS (SELECT e.p, e.f FROM e JOIN e r ON e.p = r.f AND e.f = r.p)
SELECT m1.f AS person_a, m2.f AS person_b, list(m1.p ORDER BY m1.p) AS common_friends,
       CAST(count(*) AS INTEGER) AS n_common
FROM m m1 JOIN m m2 ON m1.p = m2.p AND m1.f < m2.f
GROUP BY m1.f, m2.f
"""


def follow_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every student and edge endpoint, with profile attributes (null when unknown) and degrees."""
    edges = _edges(spark, root)
    students = read_table(spark, root, "students").select(
        F.col("student_id").alias("vertex_id"), "username", "full_name", "school_id"
    )
    verts = G.build_graph(students, edges, "vertex_id", "src_id", "dst_id")
    deg = G.degrees(edges, "vertex_id", "src_id", "dst_id")
    return verts.join(deg, "vertex_id", "left").select(
        "vertex_id", "username", "full_name", "school_id",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
    )


FOLLOW_GRAPH_VERTICES_SQL = """
WITH v AS (SELECT student_id AS x FROM students UNION SELECT src_id FROM follow_edges UNION SELECT dst_id FROM follow_edges),
o AS (SELECT src_id AS x, count(*) AS n FROM follow_edges GROUP BY 1),
i AS (SELECT dst_id AS x, count(*) AS n FROM follow_edges GROUP BY 1)
SELECT v.x AS vertex_id, s.username, s.full_name, s.school_id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
FROM v LEFT JOIN students s ON s.student_id = v.x LEFT JOIN o ON o.x = v.x LEFT JOIN i ON i.x = v.x
"""


def follow_edges_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every follow edge between two known students, with both endpoints' properties."""
    students = read_table(spark, root, "students").select("student_id", "username", "school_id")
    nodes = students.select(F.col("student_id").alias("id"), F.array(F.lit("Student")).alias("labels"), "username", "school_id")
    edges = _edges(spark, root).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "created_at", F.lit("FOLLOWS").alias("rel_type")
    )
    rel = G.relationships_by_type(nodes, edges, "FOLLOWS", "Student", "Student")
    return rel.select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "created_at",
        "src_username", "src_school_id", "dst_username", "dst_school_id",
    )


FOLLOW_EDGES_WITH_PROFILES_SQL = """
SELECT e.src_id, e.dst_id, e.created_at, s.username AS src_username, s.school_id AS src_school_id,
       d.username AS dst_username, d.school_id AS dst_school_id
FROM follow_edges e JOIN students s ON s.student_id = e.src_id JOIN students d ON d.student_id = e.dst_id
"""


def graph_filtered_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students of school 1001 and edges pointing from a larger to a smaller id, counted in one row."""
    n_v = read_table(spark, root, "students").agg(
        F.count_if(F.col("school_id") == 1001).alias("n_vertices"), F.lit(0).cast("bigint").alias("n_edges")
    )
    n_e = _edges(spark, root).agg(
        F.lit(0).cast("bigint").alias("n_vertices"), F.count_if(F.col("src_id") > F.col("dst_id")).alias("n_edges")
    )
    return n_v.unionByName(n_e).agg(F.sum("n_vertices").alias("n_vertices"), F.sum("n_edges").alias("n_edges"))


GRAPH_FILTERED_COUNTS_SQL = """
SELECT (SELECT count(*) FROM students WHERE school_id = 1001) AS n_vertices,
       (SELECT count(*) FROM follow_edges WHERE src_id > dst_id) AS n_edges
"""


def student_school_graph(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment graph from the change feed: student nodes upserted by key, ENROLLED_IN edges to schools.

    Node and edge tables are written, then the edges are returned with the
    student's latest username and full name.
    """
    ups = read_table(spark, root, "student_updates").where(F.col("op") == "upsert").dropDuplicates(["change_seq"])
    nodes = G.upsert_nodes(ups, "student_id", {"username": "username", "full_name": "full_name"}, "change_seq", ["Student"])
    edges = G.typed_edges(ups, "ENROLLED_IN", "student_id", "school_id")
    out = run_dir(spark, "student-school-graph")
    nodes.write.parquet(os.path.join(out, "nodes"))
    edges.write.parquet(os.path.join(out, "edges"))
    n = spark.read.parquet(os.path.join(out, "nodes"))
    e = spark.read.parquet(os.path.join(out, "edges"))
    return e.join(n.select(F.col("id").alias("src"), "username", "full_name"), "src").select(
        F.col("src").alias("student_id"), "username", "full_name", "rel_type", F.col("dst").alias("school_id")
    )


STUDENT_SCHOOL_GRAPH_SQL = """
WITH u AS (SELECT DISTINCT * FROM student_updates WHERE op = 'upsert'),
l AS (SELECT student_id, username, full_name FROM (
        SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY change_seq DESC) AS rn FROM u) WHERE rn = 1),
e AS (SELECT DISTINCT student_id, school_id FROM u WHERE school_id IS NOT NULL)
SELECT e.student_id, l.username, l.full_name, 'ENROLLED_IN' AS rel_type, e.school_id
FROM e JOIN l ON e.student_id = l.student_id
"""


ENROLMENT_GRAPH_NODES_SQL = """
WITH ups AS (SELECT DISTINCT * FROM student_updates WHERE op = 'upsert'),
edges AS (SELECT DISTINCT student_id, school_id FROM ups WHERE school_id IS NOT NULL),
students AS (
  SELECT student_id, arg_max_null(username, change_seq) AS username, arg_max_null(full_name, change_seq) AS full_name,
         arg_max_null(changed_at, change_seq) AS changed_at FROM ups GROUP BY student_id),
schools AS (
  SELECT school_id, arg_max_null(changed_at, change_seq) AS changed_at FROM ups WHERE school_id IS NOT NULL GROUP BY school_id)
SELECT 'Student' AS label, student_id::BIGINT AS node_key, username, full_name, changed_at,
       (SELECT count(*) FROM edges e WHERE e.student_id = s.student_id) AS degree FROM students s
UNION ALL
SELECT 'School', school_id::BIGINT, NULL, NULL, changed_at,
       (SELECT count(*) FROM edges e WHERE e.school_id = s.school_id) FROM schools s
"""


def enrolment_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Student and school nodes of the enrolment graph, with their latest properties and number of edges."""
    ups = read_table(spark, root, "student_updates").where("op = 'upsert'")
    latest = F.max_by(F.struct("username", "full_name", "changed_at"), "change_seq")
    edges = ups.where("school_id IS NOT NULL").select("student_id", "school_id").distinct()
    nodes = []
    for label, key in (("Student", "student_id"), ("School", "school_id")):
        found = ups.where(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("last"))
        own = [F.col(f"last.{c}") if label == "Student" else F.lit(None).cast("string").alias(c) for c in ("username", "full_name")]
        nodes.append(
            found.join(edges.groupBy(key).agg(F.count(F.lit(1)).alias("degree")), key, "left").select(
                F.lit(label).alias("label"),
                F.col(key).cast("long").alias("node_key"),
                *own,
                "last.changed_at",
                F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
            )
        )
    return nodes[0].unionByName(nodes[1])


FOLLOW_GRAPH_DEGREE_SKEW_SQL = """
WITH accounts AS (SELECT src_id AS id FROM follow_edges UNION SELECT dst_id FROM follow_edges),
counts AS (
  SELECT id AS account_id, count(DISTINCT src_id) AS followers
  FROM accounts LEFT JOIN follow_edges ON dst_id = id AND src_id <> id GROUP BY id),
middle AS (SELECT median(followers)::DOUBLE AS median_followers FROM counts)
SELECT * FROM counts, middle WHERE followers > 5 * median_followers
"""


def follow_graph_degree_skew(spark: SparkSession, root: str, multiple: float = 5) -> DataFrame:
    """Accounts with more followers than ``multiple`` times the median of all accounts."""
    edges = read_table(spark, root, "follow_edges").select("src_id", "dst_id").distinct()
    # every endpoint counts as an account; only followers other than the account itself add to it
    ends = F.explode(F.array(F.struct(F.col("dst_id").alias("id"), (F.col("src_id") != F.col("dst_id")).cast("long").alias("n")),
                             F.struct(F.col("src_id").alias("id"), F.lit(0).cast("long").alias("n"))))
    counts = edges.select(ends.alias("e")).groupBy(F.col("e.id").alias("account_id")).agg(F.sum("e.n").alias("followers"))
    median = counts.agg(F.percentile("followers", 0.5).alias("median_followers"))
    return counts.join(F.broadcast(median), F.col("followers") > multiple * F.col("median_followers"))


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten accounts that each account might follow, by how many accounts it follows do."""
    return G.suggest_follows(G.simple_directed(_edges(spark, root), "src_id", "dst_id")).withColumnRenamed("src", "account_id")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src_id AS a, dst_id AS b FROM follow_edges WHERE src_id <> dst_id),
c AS (SELECT x.a, y.b AS c, count(*) AS n FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS pos FROM c ANTI JOIN e ON c.a = e.a AND c.c = e.b)
SELECT a AS account_id, list({'candidate_id': c, 'n_via': n} ORDER BY pos) AS suggestions FROM r WHERE pos <= 10 GROUP BY a
"""


def follow_influence_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every account: followers count more if they are influential themselves."""
    edges = _edges(spark, root)
    ends = edges.select(F.col("src_id").alias("id")).union(edges.select("dst_id"))
    return G.influence_ranks(G.simple_directed(edges, "src_id", "dst_id"), ends).withColumnRenamed("id", "vertex_id")
