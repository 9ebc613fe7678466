"""The best partners of every row by what they have in common, without listing all pairs.

Rows that want terms meet lists of the rows that have them.  Both are dealt to buckets of bounded size, and
every two buckets meet in a task of their own, which passes on no more than ``k`` partners for each row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEKERS_PER_BUCKET = 50_000
PARTNERS_PER_BUCKET = 1 << 19
# A term that more than one partner in so many has is kept as a bit for each partner, others as lists.
COMMON_ONE_IN = 256
# Lists that are merged at a time, for rows that want very many terms.
LISTS_AT_ONCE = 4096
LISTED, WANTED, BARRED = 0, 1, 2


def first_bits(mask: np.ndarray, n: int) -> np.ndarray:
    """Positions of the first ``n`` bits set in 64-bit words, lowest first."""
    words = np.flatnonzero(mask)[:n]
    bits = np.flatnonzero(np.unpackbits(mask[words].view(np.uint8), bitorder="little"))[:n]
    return words[bits >> 6] * 64 + (bits & 63)


def most_common(masks: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` positions set in most masks, ties by position, and in how many each is set."""
    digits: list[np.ndarray] = []  # the binary digits of every position's count
    for carry in masks:
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        if carry.any():
            digits.append(carry)
    found, counts, missing = [], [], n
    for count in range(min(len(masks), 2 ** len(digits) - 1), 0, -1):
        level = np.bitwise_and.reduce([d if count >> i & 1 else ~d for i, d in enumerate(digits)])
        found.append(first_bits(level, missing))
        counts.append(np.full(len(found[-1]), count))
        missing -= len(found[-1])
        if not missing:
            break
    return (np.concatenate(found), np.concatenate(counts)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def count_values(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of all lists in order, and how often each occurs."""
    every = np.concatenate(lists)
    every.sort()
    ends = np.append(np.flatnonzero(every[1:] != every[:-1]), len(every) - 1)
    counts = ends.copy()
    counts[0] += 1
    counts[1:] -= ends[:-1]
    return every[ends], counts


class Partners:
    """Who has which term, with partners numbered in the order of their ids."""

    def __init__(self, terms: np.ndarray, partners: np.ndarray, n: int, at_once: int = LISTS_AT_ONCE):
        self.at_once = at_once
        order = np.lexsort((partners, terms))
        self.partners = partners[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(starts, len(terms))
        self.masks: dict[int, np.ndarray] = {}
        for at in np.flatnonzero(np.diff(self.ends) * COMMON_ONE_IN > n).tolist():
            bits = np.zeros(-(-n // 64) * 64, np.uint8)
            bits[self.having(at)] = 1
            self.masks[at] = np.packbits(bits, bitorder="little").view(np.uint64)
        self.with_common = lru_cache(4096)(lambda common, n: most_common([self.masks[at] for at in common], n))

    def having(self, at: int) -> np.ndarray:
        return self.partners[self.ends[at] : self.ends[at + 1]]

    def best(self, wanted: np.ndarray, barred: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` partners with most ``wanted`` terms, ties by number, and how many terms each has."""
        at = self.terms.searchsorted(wanted)
        at = at[self.terms.take(at, mode="clip") == wanted].tolist()
        common, rare = tuple(sorted(a for a in at if a in self.masks)), [self.having(a) for a in at if a not in self.masks]
        found = rare[0] if rare else self.partners[:0]
        counts = np.ones(len(found), np.int64)
        if len(rare) > 1:
            found, counts = count_values(rare[: self.at_once])
            for start in range(self.at_once, len(rare), self.at_once):
                more, n = count_values(rare[start : start + self.at_once])
                found, at = np.unique(np.concatenate([found, more]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        # whoever comes before the k-th partner that is not barred is barred
        enough = k + len(barred)
        if common:
            for a in common if len(found) else ():
                counts = counts + (self.masks[a][found >> 6] >> (found & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            others, n_common = self.with_common(common, 1 << (enough - 1).bit_length())
            if len(found):
                new = found.take(found.searchsorted(others), mode="clip") != others
                others, n_common = others[new], n_common[new]
            found, counts = np.concatenate([found, others]), np.concatenate([counts, n_common])
        order = found - (counts << 32)
        if len(order) > enough:
            order = np.partition(order, enough)[:enough]
        order.sort()
        out, best = set(barred.tolist()), []
        for place in order.tolist():
            partner = place & 0xFFFFFFFF
            if partner not in out:
                best.append((partner, -(place >> 32)))
                if len(best) == k:
                    break
        return best


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The sizes of lists, and their values one after the other."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten()


def _numbers(values: pa.Array, among: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set=among), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def _meet(k: int) -> Callable[[pa.Table], pa.Table]:
    def meet(rows: pa.Table) -> pa.Table:
        listed, wanted, barred = (rows.filter(pc.equal(rows["kind"], kind)) for kind in (LISTED, WANTED, BARRED))
        sizes, having = _lists(listed["partners"])
        ids = having.unique()
        ids = ids.take(pc.sort_indices(ids))
        seekers = wanted["seeker"].combine_chunks()
        seekers = pa.concat_arrays(seekers.chunks) if isinstance(seekers, pa.ChunkedArray) else seekers
        chosen, best = [], []
        if len(ids) and len(seekers):
            terms = np.repeat(_lists(listed["terms"])[1].to_numpy(), sizes)
            everyone = Partners(terms, _numbers(having, ids), len(ids))
            n_barred, out = _lists(barred["partners"])
            owner, out = np.repeat(_numbers(barred["seeker"].combine_chunks(), seekers), n_barred), _numbers(out, ids)
            known = (owner >= 0) & (out >= 0)
            order = np.argsort(owner[known], kind="stable")
            owner, out = owner[known][order], out[known][order]
            barred_to = np.searchsorted(owner, np.arange(len(seekers) + 1))
            n_wanted, terms = _lists(wanted["terms"])
            terms, ends = terms.to_numpy(), np.cumsum(n_wanted)
            for i, end in enumerate(ends):
                found = everyone.best(terms[end - n_wanted[i] : end], out[barred_to[i] : barred_to[i + 1]], k)
                chosen += [i] * len(found)
                best += found
        partners, counts = np.array(best, np.int64).reshape(-1, 2).T
        place = pa.array(np.full(len(chosen), rows["place"][0].as_py()), rows["place"].type)
        return pa.table([place, seekers.take(pa.array(chosen, pa.int64())), ids.take(pa.array(partners)), pa.array(counts)], ["place", "seeker", "partner", "n_common"])

    return meet


def best_overlaps(wanted: DataFrame, listed: DataFrame, k: int, barred: DataFrame | None = None) -> DataFrame:
    """For every ``seeker`` the ``k`` partners at the same ``place`` that have most of the terms it wants.

    ``wanted`` has distinct ``(place, seeker, term)``, ``listed`` distinct ``(place, partner, term)`` and ``barred``
    the ``(place, seeker, partner)`` that must not meet; none is null.  Returns ``place``, ``seeker`` and ``best``, an
    array of ``(partner, n_common)`` by descending ``n_common``, ties by smaller partner.
    """
    rows = F.ceil(F.count_distinct("seeker") / SEEKERS_PER_BUCKET).cast("int")
    columns = F.ceil(F.count_distinct("partner") / PARTNERS_PER_BUCKET).cast("int")
    buckets = F.broadcast(wanted.groupBy("place").agg(rows.alias("rows")).join(listed.groupBy("place").agg(columns.alias("columns")), "place"))

    def dealt(name: str, n: str) -> Column:
        return F.pmod(F.xxhash64(name), n).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    types = {"seeker": wanted.schema["seeker"].dataType, "partner": listed.schema["partner"].dataType}
    place, seeker, partner = wanted.schema["place"].dataType.simpleString(), types["seeker"].simpleString(), types["partner"].simpleString()
    nobody, nothing = F.lit(None).cast(seeker).alias("seeker"), F.lit(None).cast("array<bigint>").alias("terms")
    having = listed.join(buckets, "place").groupBy("place", "rows", dealt("partner", "columns").alias("column"), F.col("term").cast("bigint").alias("term"))
    met = having.agg(F.collect_list("partner").alias("partners")).select(
        "place", every("rows").alias("row"), "column", F.lit(LISTED).alias("kind"), nobody, F.array("term").alias("terms"), "partners"
    )
    wants = wanted.groupBy("place", "seeker").agg(F.collect_list(F.col("term").cast("bigint")).alias("terms")).join(buckets, "place")
    met = met.unionByName(
        wants.select(
            "place", dealt("seeker", "rows").alias("row"), every("columns").alias("column"), F.lit(WANTED).alias("kind"), "seeker", "terms",
            F.lit(None).cast(f"array<{partner}>").alias("partners"),
        )
    )
    if barred is not None:
        out = barred.join(buckets, "place").groupBy("place", "seeker", dealt("seeker", "rows").alias("row"), dealt("partner", "columns").alias("column"))
        met = met.unionByName(
            out.agg(F.collect_list("partner").alias("partners")).select("place", "row", "column", F.lit(BARRED).alias("kind"), "seeker", nothing, "partners")
        )
    # the cells are few, small and slow, so their tasks must not be merged
    tasks = 4 * int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = met.repartition(tasks, "place", "row", "column").groupBy("place", "row", "column").applyInArrow(_meet(k), f"place {place}, seeker {seeker}, partner {partner}, n_common bigint")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n_common")).alias("order"), "partner", "n_common"))), 1, k)
    return pairs.groupBy("place", "seeker").agg(ranked.alias("best")).select(
        "place", "seeker", F.transform("best", lambda b: F.struct(b.partner.alias("partner"), b.n_common.alias("n_common"))).alias("best")
    )
