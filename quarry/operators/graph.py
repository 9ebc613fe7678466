"""Property-graph analytics on vertex and edge DataFrames.

Vertices are ``(id, ...)`` and edges ``(src, dst, ...)``.  All algorithms
are joins and aggregations: triangle counting orients each edge from its
lower- to its higher-degree endpoint so every vertex's wedge list stays
below sqrt(2m); pairs of people with common friends are made in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.overlap import best_overlaps
from quarry.session import materialize, partitioning_kept

# Pairs of people that are made and grouped at once when common friends are listed.
PAIRS_PER_CELL = 1_000_000


def scan_edge_list(spark: SparkSession, path: str, canonical: bool = True) -> DataFrame:
    """Read white-space separated id pairs, skipping ``#`` comment lines.

    With ``canonical`` each edge is oriented from the smaller to the larger id.
    """
    lines = spark.read.text(path).where(~F.col("value").startswith("#") & (F.trim("value") != ""))
    parts = F.split(F.trim("value"), "\\s+")
    edges = lines.select(parts[0].cast("bigint").alias("src"), parts[1].cast("bigint").alias("dst"))
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """All vertices of a graph: the vertex rows plus every edge endpoint, an endpoint without a
    vertex row getting null attributes."""
    ends = edges.select(F.col(src).alias(id_col)).union(edges.select(F.col(dst).alias(id_col))).distinct()
    return vertices.join(ends, id_col, "full_outer")


def degrees(edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Out- and in-degree of every endpoint, counting edge rows as given."""
    out_d = edges.groupBy(F.col(src).alias(id_col)).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col(dst).alias(id_col)).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_d.join(in_d, id_col, "full_outer")


def simple_undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected simple edges ``(u, v)`` with ``u < v``: no loops, each pair once."""
    return (
        edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def triangle_count(edges: DataFrame, src: str = "src", dst: str = "dst", id_col: str = "vertex_id") -> DataFrame:
    """Triangles through each vertex, ignoring direction, loops and repeated edges.

    Every endpoint appears, with 0 when it closes no triangle.  Edges point
    from the lower to the higher ``(degree, id)`` endpoint; wedges are pairs
    of out-edges of one vertex, closed by a semi-join with the oriented
    edges, so each triangle is found once, at its lowest-ranked corner.  The
    oriented edges are checkpointed once and read by all three joins.
    """
    und = simple_undirected(edges, src, dst)
    deg = und.select(F.col("u").alias("x")).union(und.select(F.col("v").alias("x"))).groupBy("x").agg(
        F.count(F.lit(1)).alias("d")
    )
    du = deg.select(F.col("x").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("x").alias("v"), F.col("d").alias("dv"))
    ranked = und.join(du, "u").join(dv, "v")
    u_first = F.struct("du", "u") < F.struct("dv", "v")
    oriented = ranked.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"),
        F.when(u_first, F.col("dv")).otherwise(F.col("du")).alias("db"),
    )
    oriented = materialize(oriented)
    e1 = oriented.select("a", F.col("b").alias("b1"), F.col("db").alias("d1"))
    e2 = oriented.select("a", F.col("b").alias("b2"), F.col("db").alias("d2"))
    wedges = e1.join(e2, "a").where(F.struct("d1", "b1") < F.struct("d2", "b2"))
    closing = oriented.select(F.col("a").alias("b1"), F.col("b").alias("b2"))
    triangles = wedges.join(closing, ["b1", "b2"], "left_semi")
    corners = triangles.select(F.explode(F.array("a", "b1", "b2")).alias(id_col))
    counts = corners.groupBy(id_col).agg(F.count(F.lit(1)).alias("triangles"))
    every = edges.select(F.col(src).alias(id_col)).union(edges.select(F.col(dst).alias(id_col))).distinct()
    return every.join(counts, id_col, "left").select(
        id_col, F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def triangles_by_name(counts: DataFrame, users: DataFrame, id_col: str = "vertex_id", user_id: str = "id") -> DataFrame:
    """Triangle counts with user attributes; users with no edge and ids without a user drop out."""
    return counts.join(users, counts[id_col] == users[user_id]).drop(id_col)


def mutual_friends(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(person, friend)`` for every pair following each other, both directions, once each."""
    e = edges.select(F.col(src).alias("person"), F.col(dst).alias("friend")).where(
        F.col("person") != F.col("friend")
    ).distinct()
    back = e.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    return e.join(back, ["person", "friend"], "left_semi")


def common_friends(friends: DataFrame, person: str = "person", friend: str = "friend") -> DataFrame:
    """Shared friends of every pair of people with at least one.

    ``friends`` lists each friendship in both directions.  People are dealt to buckets, and every two
    buckets meet in a cell of about ``PAIRS_PER_CELL`` pairs, which gets each person's friends in these buckets as two
    lists.  All that a pair shares meets in one cell, so the pairs are made and grouped there and
    never shuffled, and a person with very many friends is spread over all cells.
    """
    lists = materialize(friends.select(F.col(person).alias("x"), F.col(friend).alias("m")).dropna())
    size = F.col("count").cast("double")
    pairs = lists.groupBy("x").count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    buckets = 1 + int((2 * pairs / PAIRS_PER_CELL) ** 0.5)
    parts = lists.groupBy("x", F.pmod(F.xxhash64("m"), F.lit(buckets)).cast("int").alias("bucket")).agg(F.collect_list("m").alias("ms"))
    one = parts.select("x", F.col("bucket").alias("row"), F.col("ms").alias("ones"))
    other = parts.select("x", F.col("bucket").alias("column"), F.col("ms").alias("others"))
    met = one.join(other, "x").where((F.col("row") < F.col("column")) | ((F.col("row") == F.col("column")) & (F.size("ones") > 1)))
    x, m = (lists.schema[c].dataType.simpleString() for c in ("x", "m"))
    return (
        met.repartition(buckets * (buckets + 1) // 2, "row", "column")
        .groupBy("row", "column")
        .applyInArrow(_shared_in_cell, f"person_a {m}, person_b {m}, common_friends array<{x}>, n_common int")
    )


def _shared_in_cell(cell: pa.Table) -> pa.Table:
    """Pairs of ``ones`` and ``others`` of the same ``x``, each pair once with all its ``x`` in ascending order."""
    cell = cell.sort_by("x").combine_chunks()
    ones, others = (cell[c].combine_chunks() for c in ("ones", "others"))
    people = pa.concat_arrays([ones.flatten(), others.flatten()]).dictionary_encode()
    order = pc.sort_indices(people.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    places = place[people.indices.to_numpy()]
    n_ones, n_others = (pc.list_value_length(c).to_numpy().astype(np.int64) for c in (ones, others))
    made = n_ones * n_others
    row = np.repeat(np.arange(len(made)), made)
    at = np.arange(len(row)) - (np.cumsum(made) - made)[row]
    a = places[(np.cumsum(n_ones) - n_ones)[row] + at // n_others[row]]
    b = places[n_ones.sum() + (np.cumsum(n_others) - n_others)[row] + at % n_others[row]]
    if cell["row"][0] == cell["column"][0]:  # both lists are the same, so each pair comes in both orders
        a, b, row = a[a < b], b[a < b], row[a < b]
    pair = np.minimum(a, b) * len(order) + np.maximum(a, b)
    by_pair = np.argsort(pair, kind="stable")
    pair, row = pair[by_pair], row[by_pair]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    ends = np.append(starts, len(pair)).astype(np.int32)
    names = people.dictionary.take(pa.array(order))
    return pa.table({
        "person_a": names.take(pa.array(pair[starts] // len(order))),
        "person_b": names.take(pa.array(pair[starts] % len(order))),
        "common_friends": pa.ListArray.from_arrays(pa.array(ends), cell["x"].combine_chunks().take(pa.array(row))),
        "n_common": pa.array(np.diff(ends)),
    })


def nodes_by_label(nodes: DataFrame, label: str) -> DataFrame:
    """Nodes carrying ``label`` in their ``labels`` array."""
    return nodes.where(F.array_contains("labels", label))


def relationships_by_type(
    nodes: DataFrame, edges: DataFrame, rel_type: str, src_label: str, dst_label: str, id_col: str = "id"
) -> DataFrame:
    """Edges of one type between nodes with the given labels, with both endpoints' properties."""
    props = [c for c in nodes.columns if c not in (id_col,)]
    s = nodes_by_label(nodes, src_label).select(F.col(id_col).alias("src"), *[F.col(c).alias(f"src_{c}") for c in props])
    d = nodes_by_label(nodes, dst_label).select(F.col(id_col).alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in props])
    return edges.where(F.col("rel_type") == rel_type).join(s, "src").join(d, "dst")


def append_nodes(nodes: DataFrame | None, df: DataFrame, labels: Sequence[str], id_col: str) -> DataFrame:
    """One new node per row with the given labels; columns not in ``nodes`` are added."""
    new = df.withColumnRenamed(id_col, "id").withColumn("labels", F.array(*[F.lit(x) for x in labels]))
    return new if nodes is None else nodes.unionByName(new, allowMissingColumns=True)


def upsert_nodes(
    rows: DataFrame, key: str, props: Mapping[str, str | Column], seq: str, labels: Sequence[str]
) -> DataFrame:
    """Nodes keyed by ``key``: one per key, properties from its row with the highest ``seq``."""
    latest = rows.groupBy(F.col(key).alias("id")).agg(
        F.max_by(F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in props.items()]), F.col(seq)).alias("__p")
    )
    return latest.select("id", F.array(*[F.lit(x) for x in labels]).alias("labels"), *[F.col(f"__p.{k}").alias(k) for k in props])


def typed_edges(rows: DataFrame, rel_type: str, source: str, target: str, props: Sequence[str] = ()) -> DataFrame:
    """Distinct typed edges ``(src, dst, rel_type)`` from rows, skipping null endpoints."""
    return (
        rows.where(F.col(source).isNotNull() & F.col(target).isNotNull())
        .select(F.col(source).alias("src"), F.col(target).alias("dst"), *props)
        .distinct()
        .withColumn("rel_type", F.lit(rel_type))
    )


def simple_directed(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Directed simple edges ``(src, dst)``: no loops, each pair once."""
    return edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def suggest_follows(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per account ``src`` the ``k`` accounts it doesn't follow that most accounts it follows do.

    ``edges`` are simple and directed.  Paths through accounts that many follow and that follow many are
    never listed: see ``best_overlaps``.
    """
    here = F.lit(0).alias("place")
    wanted = edges.select(here, F.col("src").alias("seeker"), F.col("dst").alias("term"))
    listed = edges.select(here, F.col("dst").alias("partner"), F.col("src").alias("term"))
    itself = edges.select(here, F.col("src").alias("seeker"), F.col("src").alias("partner")).distinct()
    barred = edges.select(here, F.col("src").alias("seeker"), F.col("dst").alias("partner")).unionByName(itself)
    return best_overlaps(wanted, listed, k, barred).select(
        F.col("seeker").alias("src"),
        F.transform("best", lambda c: F.struct(c.partner.alias("candidate_id"), c.n_common.alias("n_via"))).alias("suggestions"),
    )


def reachable_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every pair ``(src, dst)`` in which ``dst`` can be reached from ``src`` by one edge or more.

    Each round doubles the length of the paths that are covered, so their number grows with the logarithm
    of the longest path.  Loops end by themselves; their vertices reach each other and themselves.
    """
    pairs = materialize(edges.select(src, dst).distinct())
    size, before = pairs.count(), 0
    while size > before:
        longer = pairs.withColumnRenamed(dst, "__via").join(pairs.withColumnRenamed(src, "__via"), "__via").select(src, dst)
        pairs = materialize(pairs.unionByName(longer).distinct())
        size, before = pairs.count(), size
    return pairs


def influence_ranks(
    edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, max_rounds: int = 100
) -> DataFrame:
    """PageRank of every vertex ``id``, scaled so that the ranks add up to the number of vertices.

    ``edges`` are simple and directed.  Vertices without outgoing edges share their rank among all.
    A vertex passes on only what its rank gained or lost since it last did, and waits while that is under a
    quarter of ``tolerance``.  Rounds end once no rank would move by more than ``tolerance`` of itself, and it is
    an error if that takes more than ``max_rounds``; each round is written to
    the checkpoint folder, so plans stay short and a lost executor costs one round.
    """
    waits = tolerance / 4
    with partitioning_kept(edges.sparkSession):
        links = materialize(edges.groupBy("src").agg(F.collect_list("dst").alias("follows")))
        # passed: the rank that the followed accounts have been told of; null if there are none
        ranks = materialize(
            vertices.select("id").distinct().join(links.select(F.col("src").alias("id"), F.lit(0.0).alias("passed")), "id", "left")
            .select("id", F.lit(1.0).alias("rank"), "passed")
        )
        idle_rank = F.coalesce(F.sum(F.when(F.col("passed").isNull(), F.col("rank"))), F.lit(0.0))
        n, idle = ranks.agg(F.count(F.lit(1)), idle_rank).first()
        idle_before = n  # ranks of 1 are those of vertices that receive nothing but an equal share of all ranks
        for _ in range(max_rounds if n else 0):
            moves = F.abs(F.col("rank") - F.col("passed")) > waits * F.col("rank")
            gained = F.coalesce("gained", F.lit(0.0)) + (idle - idle_before) / n
            moved = materialize(
                ranks.join(gains(links, ranks.where(moves)), "id", "left").select(
                    "id", F.col("rank").alias("before"), (F.col("rank") + damping * gained).alias("rank"),
                    F.when(moves, F.col("rank")).otherwise(F.col("passed")).alias("passed"),
                )
            )
            idle_before = idle
            change, idle = moved.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), idle_rank).first()
            ranks = moved.drop("before")
            if change <= tolerance - waits:
                break
        else:
            if n:
                raise RuntimeError(f"ranks still move by {change:.1e} after {max_rounds} rounds")
        return ranks.select("id", "rank")


def gains(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every ``id`` gains when ``ranks`` pass on what they have not yet ``passed``, in equal parts.

    ``links`` has a row for each ``src`` with all that it ``follows``.  Where both frames are partitioned by
    account, only the gains are shuffled.
    """
    part = ((F.col("rank") - F.col("passed")) / F.size("follows")).alias("part")
    told = links.join(ranks.withColumnRenamed("id", "src"), "src").select(F.explode("follows").alias("id"), part)
    return told.groupBy("id").agg(F.sum("part").alias("gained"))
