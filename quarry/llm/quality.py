"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a short vector of transformed statistics.  For every group a minimum covariance
determinant estimate gives the centre and spread of the tightest half of its texts, so
junk cannot widen the limits that are to reject it.  Texts too far out by Mahalanobis distance go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import covered, stored, text_blocks, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COVERAGE = 0.5
STEPS = 8
# Differences in the transformed statistics below this are never remarkable.
LEAST_SPREAD = 0.02
# A group's estimate is drawn to that of the whole corpus as if it held this many further texts.
PRIOR_ROWS = 50
# Statistics of short texts scatter more: a text of this many words may lie twice as far out, squared.
NOISE_WORDS = 100
# Share of clean, normally distributed texts that the rule may reject.
FALSE_ALARMS = 1e-7

DIMENSIONS = 4

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punctuation"]
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(0x41, 0x5B))
_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
_SPACES = b" \t\n\v\f\r"


def _repeated_words(words: list[list[bytes]]) -> list[int]:
    """Per text, the words inside a window of three words that the text holds more than once."""
    lengths = np.array([len(w) + 3 for w in words])
    ends = np.cumsum(lengths)
    flat = np.zeros(ends[-1], np.uint64)
    inside = np.ones(len(flat), bool)
    for gap in (1, 2, 3):
        inside[ends - gap] = False
    flat[inside] = word_hashes([w for doc in words for w in doc])
    doc = np.repeat(np.arange(len(words), dtype=np.uint64), lengths)
    starts = np.flatnonzero(inside[:-2] & inside[1:-1] & inside[2:])
    keys = window_hashes(flat, 3)[starts] + doc[starts] * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    hit = covered(len(flat), starts[again], 3)
    return np.add.reduceat(hit, ends - lengths, dtype=np.int64).tolist()


def _statistics(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    bare = text.translate(None, _SPACES)
    return (
        len(words),
        len(bare.decode()),
        len(bare) - len(bare.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len(bare) - len(bare.translate(None, _UPPER)),
        len(bare) - len(bare.translate(None, _PUNCTUATION)),
    )


def add_statistics(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """The documents as a struct ``row``, with counts of words, characters and repeats of each text.

    Null and blank texts count zero of everything.
    """
    rows = documents.select(
        F.struct(*[c for c in documents.columns if keep_text or c != text]).alias("row"), F.col(text).alias("text")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            words = [t.split() for t in texts]
            found = [_statistics(t, w) for t, w in zip(texts, words)]
            n_words, chars, symbols, lines, upper, punctuation = zip(*found)
            counts = [n_words, chars, symbols, lines, _repeated_words(words), upper, punctuation]
            yield pa.RecordBatch.from_arrays(
                [block.column(0), *[pa.array(c, pa.int64()) for c in counts]], names=["row", *_COUNTS]
            )

    schema = rows.select("row", *[F.lit(0).cast("long").alias(c) for c in _COUNTS]).schema
    return rows.mapInArrow(run, schema)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _vector() -> list[Column]:
    """Word length as a logarithm, and shares as square roots, whose scatter depends little on the share.

    Repeats are left to the fixed limits: a notice that stands twice in a short text is no fault.
    """
    chars = F.greatest("word_chars", F.lit(1))
    shares = [F.sqrt(F.col(c) / chars) for c in ("n_symbols", "n_upper", "n_punctuation")]
    return [F.log(chars / F.greatest("n_words", F.lit(1))), *shares]


def _chi_squared(share: float, dimensions: int) -> float:
    """Quantile of the chi-squared distribution, by the Wilson-Hilferty approximation."""
    a = 2 / (9 * dimensions)
    return dimensions * (1 - a + NormalDist().inv_cdf(share) * a**0.5) ** 3


def _chi_squared_share(value: float, dimensions: int) -> float:
    a = 2 / (9 * dimensions)
    return NormalDist().cdf(((value / dimensions) ** (1 / 3) - 1 + a) / a**0.5)


def _distance(centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of the vector ``x`` from ``centre``."""
    off = [F.col("x")[i] - centre[i] for i in range(DIMENSIONS)]
    terms = [off[i] * off[j] * precision[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


def _tightest(prior: tuple[np.ndarray, np.ndarray] | None):
    """New centre and precision of a group from sums over its rows by distance from the old ones."""
    cut = _chi_squared(COVERAGE, DIMENSIONS)
    consistency = COVERAGE / _chi_squared_share(cut, DIMENSIONS + 2)

    def run(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("ring")
        within = sums["n"].cumsum().shift(fill_value=0) < COVERAGE * sums["n"].sum()
        n = sums["n"][within].sum()
        total = np.stack(sums["total"][within]).sum(axis=0)
        products = np.stack(sums["products"][within]).sum(axis=0).reshape(DIMENSIONS, DIMENSIONS)
        centre = total / n
        spread = consistency * (products / n - np.outer(centre, centre))
        if prior:
            weight = n / (n + PRIOR_ROWS)
            centre = weight * centre + (1 - weight) * prior[0]
            spread = weight * spread + (1 - weight) * prior[1]
        precision = np.linalg.inv(spread + np.eye(DIMENSIONS) * LEAST_SPREAD**2)
        return pd.DataFrame({"group": sums["group"][:1], "centre": [centre], "precision": [precision.ravel()]})

    return run


def _estimate(rows: DataFrame, centre: np.ndarray, spread: np.ndarray, prior: bool) -> DataFrame:
    """Minimum covariance determinant estimate of every ``group`` of ``rows(group, x)``.

    Each step keeps the rows nearest to the last estimate and estimates anew from them, which never
    enlarges the determinant.  Rows are summed up in rings of about equal distance before they are
    shuffled, so a step moves a few hundred sums per group, however many rows the group has.
    """
    first = np.linalg.inv(spread + np.eye(DIMENSIONS) * LEAST_SPREAD**2)
    estimates = None
    for _ in range(STEPS):
        if estimates is None:
            placed = rows.withColumn("centre", _constant(centre)).withColumn("precision", _constant(first))
        else:
            placed = rows.join(estimates, "group")
        ring = F.round(8 * F.log2(_distance(F.col("centre"), F.col("precision")) + 0.01)).cast("int")
        pairs = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(DIMENSIONS) for j in range(DIMENSIONS)]
        sums = placed.groupBy("group", ring.alias("ring")).agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(DIMENSIONS)]).alias("total"),
            F.array(*pairs).alias("products"),
        )
        step = sums.groupBy("group").applyInPandas(
            _tightest((centre, spread) if prior else None),
            "group string, centre array<double>, precision array<double>",
        )
        estimates = stored(step, "robust-estimates")
    return estimates


def _constant(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values.ravel()])


def _group(by: Sequence[str]) -> Column:
    return F.to_json(F.struct(*[F.col("row")[c].cast("string").alias(c) for c in by]), {"ignoreNullFields": "false"})


def estimate_groups(counted: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """``centre`` and ``precision`` of every ``group`` of texts that pass the fixed limits.

    ``counted`` comes from ``add_statistics``.  The whole corpus is estimated first, from medians and
    quartiles on.  It is where the groups start, and what small groups are drawn to.
    """
    rows = counted.where(~base_failed()).select(_group(by).alias("group"), F.array(*_vector()).alias("x"))
    # rounding bounds the number of distinct values that a percentile has to count
    quartiles = [F.percentile(F.round(F.col("x")[i], 3), [0.25, 0.5, 0.75]) for i in range(DIMENSIONS)]
    found = np.array([q or [0.0, 0.0, 0.0] for q in rows.agg(*quartiles).first()], float)
    spread = np.diag(((found[:, 2] - found[:, 0]) / 1.349) ** 2)
    whole = _estimate(rows.withColumn("group", F.lit("")), found[:, 1], spread, prior=False).first()
    centre, spread = found[:, 1], spread
    if whole:
        centre = np.array(whole.centre)
        spread = np.linalg.inv(np.array(whole.precision).reshape(DIMENSIONS, DIMENSIONS))
    return _estimate(rows, centre, spread, prior=True)


def add_verdicts(counted: DataFrame, estimates: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept``; ``distance`` is 1 at the limit of what is kept."""
    limit = _chi_squared(1 - FALSE_ALARMS, DIMENSIONS) * (1 + NOISE_WORDS / F.greatest("n_words", F.lit(1)))
    judged = (
        counted.withColumn("group", _group(by))
        .withColumn("x", F.array(*_vector()))
        .join(estimates, "group", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("distance", F.sqrt(_distance(F.col("centre"), F.col("precision")) / limit))
    )
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= 1, F.lit(True))
    return judged.withColumn("kept", kept).select("row", *_COUNTS, "base_failed", "distance", "kept")


def judge_documents(documents: DataFrame, text: str = "text", by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """``row`` with all columns but the text, the counts, and the verdict on every document.

    Null and blank texts fail the fixed limits.  Null languages and sources are groups of their own.
    """
    counted = stored(add_statistics(documents, text, keep_text=False), "text-statistics")
    return add_verdicts(counted, estimate_groups(counted, by), by)


def keep_good_documents(documents: DataFrame, text: str = "text", by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The documents that pass the fixed limits and are no outliers, unchanged.

    The texts are read a second time for the verdict instead of being shuffled to it.
    """
    counted = stored(add_statistics(documents, text, keep_text=False), "text-statistics")
    judged = add_verdicts(add_statistics(documents, text), estimate_groups(counted, by), by)
    return judged.where("kept").select("row.*")
