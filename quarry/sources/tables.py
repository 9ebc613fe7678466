"""Readers for stored tables and text exports.

Tables are read with their stored schema and addressed by column name, so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.files import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``root/name.parquet`` if present, else ``root/name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    return candidate if path_exists(spark, candidate) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table."""
    return spark.read.parquet(table_path(spark, root, name))


def scan_partition(table: DataFrame, **partition) -> DataFrame:
    """The rows of one ``column=value`` part of a partitioned table, without the partition columns.

    Only the folders of that part are listed and read.
    """
    for column, value in partition.items():
        table = table.where(F.col(column) == F.lit(value))
    return table.drop(*partition)


def scan_delimited(
    spark: SparkSession, path: str, sep: str, schema: StructType | str, strict: bool = False
) -> DataFrame:
    """Split delimited text lines into typed records.

    Quoting is off, so a field is exactly the text between separators.  With
    ``strict`` a line whose arity or types do not match fails the job.
    """
    return (
        spark.read.option("sep", sep)
        .option("quote", "")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read ``label index:value ...`` lines (1-based indices) as sparse vectors."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def parse_labeled_points(df: DataFrame, col: str = "value") -> DataFrame:
    """Turn ``label,f1 f2 ...`` strings into ``label`` and a dense ``features`` vector."""
    from pyspark.ml.functions import array_to_vector

    parts = F.split(F.col(col), ",", 2)
    feats = F.transform(F.split(F.trim(F.get(parts, 1)), " +"), lambda x: x.cast("double"))
    return df.select(
        parts.getItem(0).try_cast("double").alias("label"), array_to_vector(feats).alias("features")
    )


def scan_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a whole JDBC table; pass partitionColumn/lowerBound/upperBound/numPartitions
    in ``options`` to read in parallel."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def sink_jdbc_overwrite(df: DataFrame, url: str, table: str, **options) -> None:
    """Replace a JDBC table's rows while keeping its definition."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**options)
        .mode("overwrite")
        .save()
    )


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet dataset."""
    df.write.mode(mode).parquet(path)


def sink_text_by_key(df: DataFrame, key: str | Column, value: str, path: str, key_name: str = "key") -> None:
    """Replace a folder by one with a folder for each key value; the files hold only the value lines.

    Spark gathers the lines of a small key in one file and deals those of a large one to several.
    """
    k = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else key_name
    df.select(k.alias(name), F.col(value).alias("value")).hint("rebalance", name).write.mode("overwrite").partitionBy(name).text(path)
