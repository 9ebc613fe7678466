"""Versioned tables as immutable Parquet snapshots, and row-level changes.

A versioned table at ``path`` is a set of folders ``path/v=<n>``; version n
is complete once Spark's ``_SUCCESS`` marker exists in it.  Each version also
records the time it stands for in ``path/_as_of/<n>``, so a reader can ask
for the table as of a version number or a moment.  This is a single-writer
convention on shared storage, accessed through Hadoop's FileSystem API.

Changes (merge, update, delete) are DataFrame transforms; writing the result
as a new version keeps every earlier version readable.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file (version times, base pointers) on shared storage."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The first line of a marker file, or None when it does not exist."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version}"


def _stamp(as_of: _dt.datetime | None) -> str:
    t = as_of or _dt.datetime.now(_dt.timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return t.astimezone(_dt.timezone.utc).isoformat()


def snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of the table, ascending."""
    return _versions(spark, path)


def snapshot_create(df: DataFrame, path: str, as_of: _dt.datetime | None = None) -> int:
    """Write version 0; fail if the table already has a version."""
    spark = df.sparkSession
    if _versions(spark, path):
        raise FileExistsError(f"versioned table already exists at {path}")
    return _write_version(df, path, 0, as_of)


def _write_version(df: DataFrame, path: str, version: int, as_of: _dt.datetime | None) -> int:
    """Write to the first free number from ``version`` on; a write that died may have left a folder there."""
    while path_exists(df.sparkSession, _version_path(path, version)):
        version += 1
    # the time is written first, so every complete version has one
    write_marker(df.sparkSession, f"{path.rstrip('/')}/_as_of/{version}", _stamp(as_of))
    df.write.mode("errorifexists").parquet(_version_path(path, version))
    return version


def snapshot_overwrite(df: DataFrame, path: str, as_of: _dt.datetime | None = None) -> int:
    """Replace the contents as a new version n + 1 and return n + 1.

    ``df`` may read the current version: the new version goes to a new folder,
    so the read and the write never touch the same files.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    if not versions:
        return snapshot_create(df, path, as_of)
    return _write_version(df, path, versions[-1] + 1, as_of)


def snapshot_read(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no versioned table at {path}")
    return spark.read.parquet(_version_path(path, versions[-1]))


def snapshot_as_of(
    spark: SparkSession, path: str, version: int | None = None, timestamp: _dt.datetime | None = None
) -> DataFrame:
    """Read an earlier version by number, or the latest version standing at or before
    ``timestamp``."""
    versions = _versions(spark, path)
    if version is None:
        if timestamp is None:
            raise ValueError("give a version or a timestamp")
        limit = _stamp(timestamp)
        times = {v: read_marker(spark, f"{path.rstrip('/')}/_as_of/{v}") for v in versions}
        eligible = [v for v, time in times.items() if time and time <= limit]
        if not eligible:
            raise FileNotFoundError(f"no version of {path} as of {limit}")
        version = eligible[-1]
    if version not in versions:
        raise FileNotFoundError(f"version {version} of {path} does not exist")
    return spark.read.parquet(_version_path(path, version))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign ``assignments`` where ``condition`` is true.

    Every expression sees the old row; a null condition leaves the row alone.
    """
    cond = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            (F.when(cond, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update matched target rows, insert unmatched source rows, keep the rest.

    ``update`` and ``insert`` map target columns to expressions over the
    source columns, referenced as ``src.<name>``; target columns are
    ``tgt.<name>``.  Columns missing from ``update`` keep the target value and
    columns missing from ``insert`` are null.  Presence flags, not
    ``coalesce``, decide which side a row comes from, so a null in the source
    overwrites a value.  Keys compare with ``=``, so a null key never matches.
    Several source rows for one key stop the merge with an error.
    """
    update = dict(update or {c: F.col(f"src.{c}") for c in source.columns if c in target.columns})
    insert = dict(insert or {c: F.col(f"src.{c}") for c in source.columns if c in target.columns})
    t = target.withColumn("__in_t", F.lit(True)).alias("tgt")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # rows without a key match nothing, so they are spread and never gathered in one task
    spread = F.when(~has_key, F.xxhash64(F.to_json(F.struct(*source.columns))))
    same_key = F.count(F.lit(1)).over(Window.partitionBy(*keys, spread))
    repeated = F.raise_error(F.lit(f"several source rows for one key ({', '.join(keys)})")).cast("boolean")
    s = source.withColumn("__in_s", F.when(has_key & (same_key > 1), repeated).otherwise(F.lit(True))).alias("src")
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}") == F.col(f"src.{k}")
        cond = c if cond is None else (cond & c)
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("tgt.__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("src.__in_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            expr = F.when(in_t, F.col(f"tgt.{c}")).otherwise(F.col(f"src.{c}"))
        else:
            upd = update.get(c, F.col(f"tgt.{c}"))
            ins = insert.get(c, F.lit(None).cast(target.schema[c].dataType))
            expr = F.when(in_t & in_s, upd).when(in_t, F.col(f"tgt.{c}")).otherwise(ins)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job if two rows share a key (for merge sources)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"several source rows share a key in {list(keys)}")
    return df


def sink_keyed_upsert(df: DataFrame, path: str, keys: Sequence[str], seq: str | None = None) -> int:
    """Write rows into a primary-key table by key: existing keys are replaced, new keys
    inserted, other rows kept; the result is a new version of the table at ``path``.

    Several input rows for one key are reduced to the one with the highest
    ``seq`` (required when keys repeat).
    """
    spark = df.sparkSession
    if seq is not None:
        cols = [c for c in df.columns if c not in keys]
        df = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("__r")).select(
            *keys, *[F.col(f"__r.{c}").alias(c) for c in cols]
        )
    else:
        assert_unique_keys(df, keys)
    if not _versions(spark, path):
        return snapshot_create(df, path)
    current = snapshot_read(spark, path)
    return snapshot_overwrite(merge_upsert(current, df, keys), path)


def scan_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a primary-key table written by ``sink_keyed_upsert``."""
    return snapshot_read(spark, path)
