"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered from 0 in an order that depends on their keys alone.  A keyed Feistel network
permutes the numbers; a result outside the table's range is permuted again until it falls inside
(cycle walking).  Shard and slot follow from the permuted number, so each can be computed from the
other without looking anything up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000
ROUNDS = 6


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    values = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Position of each row number in a shuffle of ``0 .. n - 1``, or back with ``inverse``."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [(seed * 0x632BE59BD9B4E019 + r * 0x9E3779B97F4A7C15) % (1 << 64) for r in range(ROUNDS)]
    result = numbers.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> shift, result[todo] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        result[todo] = (left << shift) | right
        todo = todo[result[todo] >= n]
    return result.astype(np.int64)


def number_rows(df: DataFrame, keys: Sequence[str], n: int, name: str = "row_number") -> DataFrame:
    """Number ``n`` rows from 0 without gaps, in an order that depends on ``keys`` alone.

    Rows are dealt to buckets of about ``ROWS_PER_BUCKET`` by a hash of the keys, numbered inside
    each bucket and moved on by the rows of the buckets before it.  Nothing is sorted as a whole,
    and the numbers don't depend on partitions.  Rows that are equal in all keys may swap numbers.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(1, n // ROWS_PER_BUCKET)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(bucket.alias("__bucket"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    )
    inside = F.row_number().over(Window.partitionBy("__bucket").orderBy(*keys))
    return (
        df.withColumn("__bucket", bucket)
        .withColumn("__inside", inside)
        .join(offsets, "__bucket")
        .withColumn(name, (F.col("__before") + F.col("__inside") - 1).cast("long"))
        .drop("__bucket", "__inside", "__before")
    )


def assign_shards(df: DataFrame, keys: Sequence[str], shards: int, seed: int = 11) -> DataFrame:
    """Add ``shard`` and ``slot``: a shuffle of all rows dealt to ``shards`` in turn.

    Shards differ by one row at most, and slots count from 0 without gaps.  Nulls in the keys are
    ordinary values.  Columns named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    n = df.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (
        number_rows(df, keys, n, "__number")
        .withColumn("__position", position("__number"))
        .withColumn("shard", (F.col("__position") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__position") / F.lit(shards)).cast("long"))
        .drop("__number", "__position")
    )
