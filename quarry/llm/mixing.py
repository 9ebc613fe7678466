"""Mix sources to target weights by repeating and thinning their documents.

Every source gets a share of the corpus's total size in proportion to its weight.  Its
repetition rate is that target over its own size; each document is taken ``floor(rate)``
times, and once more with the fraction as probability.  The draw hashes a seed and the
document's key, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_SEPARATORS = "[\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null and blank texts have none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_SEPARATORS), "")).cast("long"), F.lit(0).cast("long"))


def source_targets(
    documents: DataFrame, source: str, size: str, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3.0
) -> DataFrame:
    """Per source its summed ``source_size`` and its ``target``.

    Sources in code point order, null last, take the weights in turn.  The targets add up to the
    size of the corpus.  No target exceeds ``max_rate`` times its source's size; what a source
    cannot take goes to the others by weight.  That is a common level: each target is
    ``min(max_rate * source_size, level * weight)``, and sources reach their cap in the order of
    ``max_rate * source_size / weight``.
    """
    sources = documents.groupBy(source).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(max_rate))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col(source).asc_nulls_last())
    until = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    since = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum("cap").over(until), F.lit(0.0))) / F.sum("weight").over(since)
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("level", level)
        # the first source that stays below its cap sets the level; later ones would set it lower
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select(
            source,
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    max_rate: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Rows with a null source form one source of their own.  Rows of size 0 follow their source's
    rate, or are kept once if the whole source has size 0.  Rows with equal keys share their draw.
    An empty table gives an empty result.
    """
    names = {c: f"__{c}" for c in ("source_size", "target")}
    targets = source_targets(documents, source, size, weights, max_rate).select(
        F.col(source).alias("__source"), *[F.col(c).alias(n) for c, n in names.items()]
    )
    rate = F.coalesce(F.try_divide(F.col("__target"), F.col("__source_size")), F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        documents.drop("source_size", "target", "copies")
        .join(targets, F.col(source).eqNullSafe(F.col("__source")), "left")
        .withColumn("copies", copies.cast("long"))
        .drop("__source")
        .withColumnsRenamed({n: c for c, n in names.items()})
    )


def repeat_rows(documents: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its ``copies`` say; the column itself goes."""
    wanted = [c for c in documents.columns if c != copies]
    times = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))).alias("__copy")
    return documents.where(F.col(copies) > 0).select("*", times).select(*wanted)
