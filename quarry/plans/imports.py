"""Text exports of other systems, loaded into standing catalog tables.

Serving systems read these tables by name, so a load replaces rows and never the definition.
Lines that cannot be read go to ``<table>_rejected`` with their line id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators.cells import CELL_KEY
from quarry.session import materialize
from quarry.sources.catalog import replace_rows
from quarry.sources.tables import read_table

WHOLE_NUMBER = "^[+-]?[0-9]+\\z"
DECIMAL_NUMBER = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def _number(text: Column, pattern: str, kind: str) -> Column:
    """``text`` as a number, null unless the whole text matches and fits the type."""
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _good_lines(lines: DataFrame, good: Column, table: str) -> DataFrame:
    """The readable lines; the others replace those set aside by the load before."""
    good = F.coalesce(good, F.lit(False))
    replace_rows(lines.where(~good).select("line_id", "value"), f"{table}_rejected")
    return lines.where(good)


def _upsert(lines: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Insert or replace rows of ``table`` by key; the last line of a key wins."""
    current = lines.sparkSession.table(table)
    values = [c for c in current.columns if c not in keys]
    both = current.withColumn("line_id", F.lit(-(1 << 63))).unionByName(lines)
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "line_id").alias("last"))
    return replace_rows(materialize(merged.select(*keys, "last.*")), table)


def refresh_catalog(lines: DataFrame, table: str) -> DataFrame:
    """Replace all rows of ``table(key int, value string)`` by a Ctrl-A delimited export and report
    per key what became of it.

    ``\\N`` stands for null, and the last line of a key counts.
    """
    parts = F.split("value", "\x01", -1)
    lines = lines.withColumn("key", _number(F.get(parts, 0), WHOLE_NUMBER, "int")).withColumn("text", F.get(parts, 1))
    good = _good_lines(lines, F.col("key").isNotNull() & F.col("text").isNotNull(), table)
    latest = good.groupBy("key").agg(F.max_by("text", "line_id").alias("text"))
    new = latest.select("key", F.when(F.col("text") != "\\N", F.col("text")).alias("new_value"), F.lit(True).alias("in_new"))
    old = lines.sparkSession.table(table).select("key", F.col("value").alias("old_value"), F.lit(True).alias("in_old"))
    status = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), "unchanged")
        .otherwise("changed")
    )
    report = materialize(old.join(new, "key", "full_outer").withColumn("status", status))
    replace_rows(report.where("in_new").select("key", F.col("new_value").alias("value")), table)
    return report.select("key", "old_value", "new_value", "status")


def knowledge_catalog_refresh(spark: SparkSession, root: str, table: str = "knowledge_catalog") -> DataFrame:
    """Publish the stored knowledge points, refresh them from the new text export, and report the changes."""
    points = read_table(spark, root, "knowledge_points")
    replace_rows(points.select(F.col("ssm_id").alias("key"), F.col("ssm_content").alias("value")), table)
    return refresh_catalog(read_table(spark, root, "knowledge_lines"), table)


KNOWLEDGE_CATALOG_REFRESH_SQL = r"""
WITH parts AS (SELECT line_id, string_split(value, chr(1)) AS p FROM knowledge_lines),
good AS (SELECT line_id, TRY_CAST(p[1] AS INTEGER) AS key, p[2] AS text FROM parts
         WHERE len(p) > 1 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL),
new AS (SELECT key, nullif(arg_max(text, line_id), '\N') AS new_value FROM good GROUP BY key)
SELECT coalesce(o.ssm_id, n.key) AS key, o.ssm_content AS old_value, n.new_value,
       CASE WHEN o.ssm_id IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed'
            WHEN o.ssm_content IS NOT DISTINCT FROM n.new_value THEN 'unchanged' ELSE 'changed' END AS status
FROM knowledge_points o FULL JOIN new n ON o.ssm_id = n.key
"""


def import_ratings(lines: DataFrame, table: str) -> DataFrame:
    """Upsert ``user::movie::rating::epoch seconds`` lines into the rating table ``table``.

    The last line of a pair replaces its rating, even by an older one, so importing a file again
    changes nothing.
    """
    fields = split_words("value", "::")
    kinds = {"user_id": (WHOLE_NUMBER, "int"), "movie_id": (WHOLE_NUMBER, "int"),
             "rating": (DECIMAL_NUMBER, "float"), "rated_at": (WHOLE_NUMBER, "bigint")}
    parsed = lines.select(
        "line_id", "value", F.size(fields).alias("n"),
        *[_number(F.get(fields, i), *kind).alias(name) for i, (name, kind) in enumerate(kinds.items())],
    )
    complete = F.col("n") == 4
    for name in kinds:
        complete = complete & F.col(name).isNotNull()
    incoming = _good_lines(parsed, complete, table).select(*kinds, "line_id")
    return _upsert(incoming, table, ["user_id", "movie_id"])


def ratings_import_upsert(spark: SparkSession, root: str, table: str = "film_ratings") -> DataFrame:
    """Publish each user's latest rating of each film, then upsert the ratings export into that table."""
    latest = read_table(spark, root, "movie_ratings").groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("last")
    )
    replace_rows(latest.select("user_id", "movie_id", "last.rating", "last.rated_at"), table)
    exports = read_table(spark, root, "export_lines")
    return import_ratings(exports.where(F.col("export") == "ratings"), table)


RATINGS_IMPORT_UPSERT_SQL = r"""
WITH parts AS (SELECT line_id, string_split(regexp_replace(value, '(::)+$', ''), '::') AS p
               FROM export_lines WHERE export = 'ratings'),
good AS (SELECT line_id, TRY_CAST(p[1] AS INTEGER) AS user_id, TRY_CAST(p[2] AS INTEGER) AS movie_id,
                TRY_CAST(p[3] AS FLOAT) AS rating, TRY_CAST(p[4] AS BIGINT) AS rated_at
         FROM parts WHERE len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
           AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[4], '[+-]?[0-9]+')),
every AS (SELECT user_id, movie_id, rating, rated_at, 1 AS imported, line_id FROM good
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
          UNION ALL SELECT user_id, movie_id, rating, rated_at, 0, rated_at FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at FROM every
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY imported DESC, line_id DESC, rating DESC NULLS LAST) = 1
"""


def load_cells(lines: DataFrame, table: str) -> DataFrame:
    """Put ``row key,family,qualifier,value`` lines into the cell table ``table``, replacing older values.

    Fields after the fourth are ignored; the last line of a cell gives its value.
    """
    fields = split_words("value", ",")
    parsed = lines.select("line_id", "value", *[F.get(fields, i).alias(c) for i, c in enumerate([*CELL_KEY, "cell"])])
    readable = F.col("cell").isNotNull() & (F.col("row_key") != "") & (F.col("family") != "")
    cells = _good_lines(parsed, readable, table).select("line_id", *CELL_KEY, F.col("cell").alias("value"))
    return _upsert(cells, table, CELL_KEY)


def text_cells_bulk_load(spark: SparkSession, root: str, table: str = "paper_cells") -> DataFrame:
    """Load the text export of exam paper cells into an emptied cell table."""
    replace_rows(spark.createDataFrame([], "row_key string, family string, qualifier string, value string"), table)
    exports = read_table(spark, root, "export_lines")
    return load_cells(exports.where(F.col("export") == "cells"), table)


TEXT_CELLS_BULK_LOAD_SQL = """
WITH parts AS (SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS p
               FROM export_lines WHERE export = 'cells')
SELECT p[1] AS row_key, p[2] AS family, p[3] AS qualifier, arg_max(p[4], line_id) AS value
FROM parts WHERE len(p) >= 4 AND p[1] <> '' AND p[2] <> '' GROUP BY ALL
"""
