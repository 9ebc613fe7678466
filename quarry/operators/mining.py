"""Association mining over baskets of integer items.

Frequent itemsets come from Spark ML's distributed FP-growth, fitted once
and written to a table; rules, per-item frequencies, numbered itemset
members, partner lists and basket predictions are all derived from that
table with joins and aggregations, so the mining is never recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import join_array
from quarry.operators.relational import assign_row_ids


def parse_baskets(df: DataFrame, col: str, sep: str = ",", on_duplicate: str = "drop") -> DataFrame:
    """Add ``items`` (array<int>) parsed from a delimited id list, keeping usable baskets.

    Trailing empty tokens are dropped and tokens are trimmed; a row that is
    null, empty or holds a token that is not an integer is skipped.  Items
    compare as integers (``'012'`` equals ``'12'``).  A basket with a
    repeated item is dropped (``on_duplicate='drop'``, changing the support
    denominator), de-duplicated (``'dedupe'``) or fails the job (``'error'``).
    """
    raw = F.col(col)
    stripped = F.regexp_replace(raw, f"(?:{sep})+\\z", "")
    tokens = F.transform(F.split(stripped, sep, -1), lambda t: F.trim(t))
    is_int = F.forall(tokens, lambda t: t.rlike("^[+-]?[0-9]+$") & t.try_cast("int").isNotNull())
    usable = raw.isNotNull() & (stripped != "") & is_int
    items = F.transform(tokens, lambda t: t.try_cast("int"))
    parsed = df.where(usable).withColumn("items", items)
    repeated = F.size(F.array_distinct("items")) != F.size("items")
    if on_duplicate == "drop":
        return parsed.where(~repeated)
    if on_duplicate == "dedupe":
        return parsed.withColumn("items", F.array_distinct("items"))
    if on_duplicate == "error":
        return parsed.withColumn(
            "items", F.when(repeated, F.raise_error(F.lit("basket repeats an item"))).otherwise(F.col("items"))
        )
    raise ValueError(f"unknown on_duplicate {on_duplicate!r}")


@dataclass
class Itemsets:
    """Frequent itemsets (``items`` ascending, ``freq``) and the number of baskets mined."""

    itemsets: DataFrame
    n_baskets: int


def frequent_itemsets(baskets: DataFrame, min_support: float, path: str, items: str = "items") -> Itemsets:
    """Itemsets contained in at least ``ceil(min_support * N)`` baskets.

    FP-growth runs once; its itemsets are written to ``path`` and read back,
    cutting the lineage so later uses never repeat the mining.
    """
    data = baskets.select(F.col(items).alias("items"))
    n = data.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(data)
    model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")).write.mode(
        "overwrite"
    ).parquet(path)
    spark = baskets.sparkSession
    return Itemsets(spark.read.parquet(path), n)


def association_rules(mined: Itemsets, min_confidence: float) -> DataFrame:
    """Rules ``X -> y`` with one consequent.

    For each frequent itemset S and each y in S, X = S without y;
    confidence = freq(S) / freq(X) and lift = confidence / (freq({y}) / N).
    Both lookups are equi-joins on the itemset, not a broadcast of all rules.
    """
    sets = mined.itemsets
    larger = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("freq_s"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    by_set = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y")
    )
    rules = larger.join(by_set, "antecedent").join(singles, "consequent")
    conf = F.col("freq_s") / F.col("freq_x")
    return rules.where(conf >= min_confidence).select(
        "antecedent",
        "consequent",
        conf.alias("confidence"),
        (conf / (F.col("freq_y") / F.lit(mined.n_baskets))).alias("lift"),
        (F.col("freq_s") / F.lit(mined.n_baskets)).alias("support"),
    )


def rules_report(rules: DataFrame) -> DataFrame:
    """Flat rules: comma-joined antecedent, consequent text, confidence and lift to three
    places, rounded half up."""
    return rules.select(
        join_array("antecedent").alias("antecedent"),
        F.col("consequent").cast("string").alias("consequent"),
        F.round("confidence", 3).alias("confidence"),
        F.round("lift", 3).alias("lift"),
    )


def item_frequencies(mined: Itemsets, item_name: str = "item") -> DataFrame:
    """Frequent single items and the number of baskets containing each."""
    return mined.itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias(item_name), F.col("freq")
    )


def itemset_members(mined: Itemsets, names: DataFrame | None = None) -> DataFrame:
    """Number the itemsets of two or more items and list their members.

    Ids are consecutive from 0 in ascending item-list order (element by
    element, a list before its extensions).  ``names`` (``item, name``) is
    left-joined, so members without a name keep a null name.
    """
    numbered = assign_row_ids(mined.itemsets.where(F.size("items") > 1), "items", "association_id")
    members = numbered.select(
        "association_id", F.explode("items").alias("item"), F.col("freq").alias("association_num")
    )
    if names is not None:
        members = members.join(names, "item", "left")
    return members


def related_items_json(mined: Itemsets, item_name: str = "item") -> DataFrame:
    """Per frequent item, a JSON array of ``{"associationNum":F,"methodId":m}``.

    One entry per (shared itemset of two or more items, partner); entries
    sorted by partner, then frequency.  Pairs are made inside each itemset
    row, with no self-join; an item in no larger itemset gets ``[]``.
    """
    larger = mined.itemsets.where(F.size("items") > 1)
    pairs = larger.select("items", "freq", F.explode("items").alias(item_name)).select(
        item_name, "freq", F.explode(F.array_remove("items", F.col(item_name))).alias("partner")
    )
    lists = pairs.groupBy(item_name).agg(
        F.array_sort(F.collect_list(F.struct(F.col("partner"), F.col("freq")))).alias("__l")
    )
    as_json = lists.select(
        item_name,
        F.to_json(
            F.transform(
                "__l",
                lambda e: F.struct(
                    e["freq"].cast("bigint").alias("associationNum"), e["partner"].cast("bigint").alias("methodId")
                ),
            )
        ).alias("related_json"),
    )
    return item_frequencies(mined, item_name).select(item_name).join(as_json, item_name, "left").select(
        item_name, F.coalesce(F.col("related_json"), F.lit("[]")).alias("related_json")
    )


def predict_basket_items(rules: DataFrame, baskets: DataFrame, items: str = "items") -> DataFrame:
    """Consequents of every rule whose antecedent is within the basket, less the basket's items.

    Rules are keyed by the antecedent item that the fewest baskets hold and
    joined to the basket's items, so few baskets meet a rule in vain; the
    subset test then runs on the candidates.  Predictions are computed once
    per distinct item list and joined back, so repeated baskets cost nothing.
    """
    distinct = baskets.select(F.col(items).alias("__items")).distinct()
    held = distinct.select("__items", F.explode("__items").alias("__rarest"))
    counts = held.groupBy("__rarest").agg(F.count(F.lit(1)).alias("__n"))
    members = rules.select("antecedent", "consequent", F.explode("antecedent").alias("__rarest")).join(counts, "__rarest")
    keyed_rules = members.groupBy("antecedent", "consequent").agg(F.min(F.struct("__n", "__rarest"))["__rarest"].alias("__rarest"))
    candidates = held.join(keyed_rules, "__rarest")
    applied = candidates.where(F.size(F.array_except("antecedent", "__items")) == 0)
    predicted = applied.groupBy("__items").agg(F.collect_set("consequent").alias("__c"))
    with_pred = distinct.join(predicted, "__items", "left").select(
        "__items",
        F.array_sort(
            F.array_except(F.coalesce(F.col("__c"), F.array().cast("array<int>")), F.col("__items"))
        ).alias("prediction"),
    )
    return baskets.join(with_pred, baskets[items] == with_pred["__items"]).drop("__items")
