"""General relational operators used by the jobs.

They are compositions of built-in DataFrame operations.  Where a naive form
would put a whole key group, or the whole table, into one task (consecutive
ids, pairs inside a group), the operator spreads the work explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# Members per bucket in pairs_within_groups: one task pairs two buckets at a time.
HOT_GROUP_ROWS = 2_000


def _cols(cols: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_row_ids(
    df: DataFrame,
    order_by: Sequence[str | Column] | str | Column,
    name: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append consecutive ids from 0 in the order of ``order_by``.

    The rows are range-partitioned and sorted inside each partition, then
    checkpointed once so the sampled range bounds cannot change between jobs.
    Each row's id is the number of rows in earlier partitions plus its position
    in its own partition; only one row per partition reaches the driver.
    ``order_by`` must be a total order for the ids to be deterministic.  Without
    ``num_partitions`` adaptive execution merges small neighbouring ranges.
    """
    keys = _cols(order_by)
    ranged = (
        df.repartitionByRange(*([num_partitions] if num_partitions else []), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__off", "__first")
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + F.col("__mid") - F.col("__first")).cast("bigint"))
        .drop("__pid", "__mid", "__off", "__first")
    )


def pairs_within_groups(
    df: DataFrame,
    group: str,
    member: str,
    payload: Sequence[str] = (),
    ordered: bool = True,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Pairs of distinct members sharing a group.

    Returns ``group, a, b`` plus ``a_<col>``/``b_<col>`` for each payload
    column.  With ``ordered`` only pairs with ``a < b`` are returned, else both
    orders.  A group's members are dealt to buckets of about ``hot_rows``, and every
    two buckets meet in a cell of their own, so a cell's pairs are bounded however
    large the group is.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    hot = sizes.where(F.col("__size") > hot_rows).select(
        group, F.ceil(F.col("__size") / F.lit(hot_rows)).cast("int").alias("__buckets")
    )
    tagged = df.join(hot, group, "left").withColumn("__buckets", F.coalesce(F.col("__buckets"), F.lit(1)))
    bucket = F.pmod(F.xxhash64(F.col(member)), F.col("__buckets")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("__buckets") - 1))
    left = tagged.select(
        F.col(group),
        bucket.alias("__row"),
        others.alias("__column"),
        F.col(member).alias("a"),
        *[F.col(c).alias(f"a_{c}") for c in payload],
    )
    right = tagged.select(
        F.col(group),
        others.alias("__row"),
        bucket.alias("__column"),
        F.col(member).alias("b"),
        *[F.col(c).alias(f"b_{c}") for c in payload],
    )
    cond = F.col("a") < F.col("b") if ordered else F.col("a") != F.col("b")
    return left.join(right, [group, "__row", "__column"]).where(cond).drop("__row", "__column")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """Per key, the ``cols`` of the row that is greatest in ``order`` (ties by the values).

    Implemented as one aggregation with ``max_by``, so partial aggregation
    runs before the shuffle and a hot key never moves all of its rows.
    """
    ordering = F.struct(*_cols(order), *[F.col(c) for c in cols])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering)
    return df.groupBy(*keys).agg(picked.alias("__p")).select(*keys, *[F.col(f"__p.{c}").alias(c) for c in cols])


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose given columns are all present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows absent from the right, nulls comparing equal (SQL ``EXCEPT``)."""
    return left.subtract(right)


def top_k_keys(df: DataFrame, key: str, k: int = 3, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts and 1-based rank.

    Counts are combined map-side; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)


def detect_skewed_keys(
    df: DataFrame, key: str, fraction: float = 0.4, k: int = 3, seed: int = 7, count_name: str = "sample_count"
) -> DataFrame:
    """Sample with replacement and report the hottest keys, counts not scaled up."""
    sampled = df.select(key).sample(withReplacement=True, fraction=fraction, seed=seed)
    return top_k_keys(sampled, key, k, count_name)


def secondary_sort(df: DataFrame, key: str, time: str, value: str, seq: str, name: str = "series") -> DataFrame:
    """Per key, ``(time, value)`` pairs in time order; a repeated time keeps the value of
    its highest ``seq``."""
    last = df.groupBy(key, time).agg(F.max_by(F.col(value), F.col(seq)).alias(value))
    return last.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(time, value))).alias(name))


def count_cached(df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER) -> int:
    """Persist ``df`` and materialise it with a count."""
    return df.persist(storage_level).count()


def sample_rows(df: DataFrame, fraction: float = 0.4, replace: bool = True, seed: int = 7) -> DataFrame:
    """Random sample, with replacement by default."""
    return df.sample(withReplacement=replace, fraction=fraction, seed=seed)


def sql_over_views(spark, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names.

    A view may be redefined from itself: the new DataFrame is planned from
    the old view before the name is replaced.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def join_sort_merge(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join planned as a sort-merge join, for inputs too large to broadcast."""
    return left.hint("merge").join(right, on, how)


def filter_array_size(df: DataFrame, col: str, min_size: int | None = None, max_size: int | None = None) -> DataFrame:
    """Keep rows whose array ``col`` has a size within the given bounds."""
    cond = F.lit(True)
    if min_size is not None:
        cond = cond & (F.size(col) >= min_size)
    if max_size is not None:
        cond = cond & (F.size(col) <= max_size)
    return df.where(cond)


def map_records(df: DataFrame, fn, schema) -> DataFrame:
    """Apply an opaque per-record function in Arrow batches.

    ``fn`` takes and returns a ``pyarrow.RecordBatch``; prefer a ``select`` of
    built-in expressions whenever the mapping can be written with them.
    """

    def run(batches):
        for b in batches:
            yield fn(b)

    return df.mapInArrow(run, schema)


def write_partitions(df: DataFrame, open_writer) -> None:
    """Write each partition through a user writer opened once per partition.

    ``open_writer()`` returns an object with ``write(row)`` and ``close()``;
    one connection serves a whole partition instead of one per row.
    """

    def run(rows):
        w = open_writer()
        try:
            for r in rows:
                w.write(r)
        finally:
            w.close()

    df.foreachPartition(run)
