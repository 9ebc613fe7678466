"""Catalog tables loaded from delimited text exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir


def load_delimited_into_catalog(
    spark: SparkSession, table: str, path: str, location: str, sep: str = "\x01", null_text: str = "\\N"
) -> DataFrame:
    """Create catalog table ``table (key int, value string)`` if absent, append a text export, read it back.

    Each line is ``key<sep>value``; ``null_text`` stands for a null value and a
    key that is not an integer becomes null, as does the value of a line without the separator.  Values keep spaces and Unicode.
    Loading the same file twice appends its rows twice.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (key INT, value STRING) USING parquet LOCATION '{location}'")
    parts = F.split(F.col("value"), sep, 2)
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.trim(parts.getItem(0)).try_cast("int").alias("key"),
        F.when(F.get(parts, 1) != null_text, F.get(parts, 1)).alias("value"),
    )
    rows.write.insertInto(table)
    return spark.table(table)


def place_table(
    spark: SparkSession, table: str, columns: str, folder: str, partitions: Sequence[str] = (), kind: str = "parquet"
) -> DataFrame:
    """Let catalog table ``table`` show the files of ``folder``, creating it if absent, and return it.

    The catalog remembers where each partition lies, so a partitioned table is declared anew; its files stay.
    """
    if partitions:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        parted = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {kind} {parted} LOCATION '{folder}'")
    if partitions:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def replace_rows(rows: DataFrame, table: str, kind: str = "parquet", partitions: Sequence[str] = ()) -> DataFrame:
    """Replace the rows of catalog table ``table``, keep its definition, and return the table.

    An absent table is created with the columns of ``rows``, in files of the given ``kind``.  Columns named as
    ``partitions`` come last and have a folder for each value.  The rows go to a
    new folder, and the table moves there once all are written: a failed write leaves the old rows in
    place, whoever reads the table meanwhile sees the old rows, and ``rows`` may derive from the table
    itself.  The old folder stays until you remove it.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, table)
    exists = spark.catalog.tableExists(table)
    fields = spark.table(table).schema if exists else rows.schema
    typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in fields])
    typed.write.format(kind).partitionBy(*partitions).save(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return place_table(spark, table, columns, folder, partitions, kind)


def replace_buckets(rows: DataFrame, table: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Replace a table whose rows are dealt to files by a hash of ``keys`` and sorted by them.

    Tables with the same keys and number of buckets join, and group by the keys, without a shuffle.  The
    rows are written under a new name first, so a failed write leaves the old table.
    """
    spark, new = rows.sparkSession, f"{table}_{uuid.uuid4().hex[:8]}"
    dealt = rows.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", run_dir(spark, table)).saveAsTable(new)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    return spark.table(table)


def replace_partitions(rows: DataFrame, table: str, partitions: Sequence[str]) -> DataFrame:
    """Replace the parts of a partitioned Parquet table that ``rows`` have rows for, and leave all others.

    The rows are written aside and take the place of the old parts at the end, so a failed write changes
    nothing.  ``rows`` must not read the parts that they replace.
    """
    spark = rows.sparkSession
    folder = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type
    typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in spark.table(table).schema])
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(folder)
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    return spark.table(table)


def record_figures(spark: SparkSession, table: str, figures: dict[str, float]) -> DataFrame:
    """Replace the rows of a small table of figures about a job's last run: ``name`` and ``value``."""
    rows = [(name, None if value is None else float(value)) for name, value in figures.items()]
    return replace_rows(spark.createDataFrame(rows, "name string, value double"), table)
