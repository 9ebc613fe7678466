"""Keyed cell tables: ``(row_key, family, qualifier, value, seq)``.

A cell is addressed by ``(row_key, family, qualifier)``; the version with the
highest ``seq`` wins and only that version is kept.  Values are text.  Gets,
puts and deletes arrive as DataFrames of requests, so a million point
operations are one join rather than a million round trips.  A cell table is an
ordinary catalog table that ``publish_cells`` keeps sorted by row key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.catalog import replace_rows

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "seq"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cells_from_lines(df: DataFrame, col: str = "value", seq: str | Column | int = 0) -> DataFrame:
    """Cells from ``row,family,qualifier,value`` text lines; the value may hold commas."""
    parts = F.split(F.col(col), ",", 4)
    return df.select(
        F.get(parts, 0).alias("row_key"),
        F.get(parts, 1).alias("family"),
        F.get(parts, 2).alias("qualifier"),
        F.get(parts, 3).alias("value"),
        (F.lit(seq) if isinstance(seq, int) else _col(seq)).cast("bigint").alias("seq"),
    )


def cells_from_rows(
    df: DataFrame,
    row_key: str | Column,
    family: str,
    cols: Mapping[str, str | Column] | Sequence[str],
    seq: str | Column,
    rank: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One text cell per column of each keyed row; a null value writes no cell.

    ``cols`` maps qualifiers to value columns (a list uses column names).
    Rows giving the same cell are reduced to the one with the highest
    ``seq`` among those where the column is not null; on a tie, the higher
    ``rank`` value (default: the value itself).  The rows of a key are
    reduced in one aggregation, one ``max_by`` per column, so the shuffle
    carries one partial row per key rather than one row per cell.
    """
    if not isinstance(cols, Mapping):
        cols = {c: c for c in cols}
    rank = rank or {}
    s = _col(seq).cast("bigint")
    picks = []
    for q, c in cols.items():
        v = _col(c)
        text = v.cast("string")
        r = rank.get(q)
        order = F.struct(s.alias("seq"), (r.cast("double") if r is not None else F.lit(None).cast("double")).alias("rank"), text.alias("v"))
        picks.append(
            F.max_by(F.struct(text.alias("value"), s.alias("seq")), F.when(v.isNotNull(), order)).alias(f"__{q}")
        )
    reduced = df.where(_col(row_key).isNotNull()).groupBy(_col(row_key).alias("row_key")).agg(*picks)
    entries = [
        F.struct(F.lit(q).alias("qualifier"), F.col(f"__{q}.value").alias("value"), F.col(f"__{q}.seq").alias("seq"))
        for q in cols
    ]
    return reduced.select("row_key", F.explode(F.array(*entries)).alias("__c")).where(
        F.col("__c.value").isNotNull()
    ).select("row_key", F.lit(family).alias("family"), "__c.qualifier", "__c.value", "__c.seq")


def cells_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Insert or replace cells: per cell key the highest ``seq`` wins, a put winning ties."""
    both = cells.select(*CELL_COLUMNS, F.lit(0).alias("__p")).unionByName(
        puts.select(*CELL_COLUMNS, F.lit(1).alias("__p"))
    )
    return both.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "seq"), F.struct("seq", "__p")).alias("__w")
    ).select(*CELL_KEY, F.col("__w.value").alias("value"), F.col("__w.seq").alias("seq"))


def cells_scan(cells: DataFrame, limit: int | None = None) -> DataFrame:
    """Cells in row-key order; ``limit`` counts rows, not cells."""
    if limit is not None:
        keys = cells.select("row_key").distinct().orderBy("row_key").limit(limit)
        cells = cells.join(keys, "row_key", "left_semi")
    return cells.orderBy("row_key", "family", "qualifier")


def cells_scan_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Cells of rows with ``start <= row_key < stop``, compared as UTF-8 bytes,
    which is Spark's default string order; the filter is pushed into the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def cells_get(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Fetch the requested cells: requests ``(row_key, family, qualifier)`` left-joined to the
    table, giving ``value`` null when absent."""
    return requests.join(cells.select(*CELL_KEY, "value"), CELL_KEY, "left")


def cells_exist(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether each requested cell exists, with its value."""
    present = cells.select(*CELL_KEY, "value", F.lit(True).alias("__hit"))
    return requests.join(present, CELL_KEY, "left").withColumn(
        "exists", F.coalesce(F.col("__hit"), F.lit(False))
    ).drop("__hit")


def cells_first_value(cells: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Per requested row, the value of its first cell in (family, qualifier) order."""
    wanted = cells.join(row_keys.select("row_key"), "row_key", "left_semi")
    return wanted.groupBy("row_key").agg(F.min_by("value", F.struct("family", "qualifier")).alias("value"))


def cells_check_and_put(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conditional puts.

    ``requests`` has ``row_key``, guard ``check_family``/``check_qualifier``,
    ``expected`` (null meaning "the guard cell is absent") and the put
    ``family``/``qualifier``/``value``/``seq``.  Every request is checked
    against the same snapshot of ``cells``.  Returns ``(new_cells, outcomes)``
    where ``outcomes`` holds each request with ``applied``.
    """
    guard = cells.select(
        F.col("row_key"),
        F.col("family").alias("check_family"),
        F.col("qualifier").alias("check_qualifier"),
        F.col("value").alias("__current"),
    )
    checked = requests.join(guard, ["row_key", "check_family", "check_qualifier"], "left").withColumn(
        "applied", F.col("__current").eqNullSafe(F.col("expected"))
    ).drop("__current")
    puts = checked.where("applied").select(*CELL_COLUMNS)
    return cells_put(cells, puts), checked


def cells_delete_rows(cells: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Remove every cell of the given rows."""
    return cells.join(row_keys.select("row_key").distinct(), "row_key", "left_anti")


def cells_delete_columns(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove the requested ``(row_key, family, qualifier)`` cells."""
    return cells.join(requests.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")


def publish_cells(cells: DataFrame, table: str) -> DataFrame:
    """Make ``cells`` the rows of catalog table ``table``, sorted by row key across its files.

    Each file then holds a range of row keys, so a range scan skips the files whose statistics lie
    outside it.  ``cells`` may derive from the table: puts and deletes are joins with what it holds.
    """
    ordered = cells.select(*CELL_COLUMNS).repartitionByRange("row_key").sortWithinPartitions(*CELL_KEY)
    return replace_rows(ordered, table)


def first_rows(cells: DataFrame, rows: int) -> DataFrame:
    """All cells of the first ``rows`` row keys of a published table, in order, read from its first files."""
    files, read = sorted(cells.inputFiles()), 1
    while True:
        part = cells.sparkSession.read.schema(cells.schema).parquet(*files[:read]) if files else cells
        if read >= len(files) or part.select("row_key").distinct().limit(rows).count() == rows:
            return cells_scan(part, rows)
        read *= 2
