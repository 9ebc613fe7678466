"""Knowledge points tested together: association mining over question baskets.

Each ``question_methods`` row is one basket of knowledge-point ids.  The
itemsets are mined once per job with support 0.0001 and rules kept at
confidence 0.7; the report job replaces the rows of the standing member,
frequency and rule tables that serving lookups read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import mining as M
from quarry.session import run_dir
from quarry.sources.catalog import record_figures, replace_rows
from quarry.sources.tables import read_table

MIN_SUPPORT = 0.0001
MIN_CONFIDENCE = 0.7


def question_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Usable baskets: one per question row, repeats included, repeated items dropped."""
    questions = read_table(spark, root, "question_methods").select("topic_id", "method_ids")
    return M.parse_baskets(questions, "method_ids")


def mine_methods(spark: SparkSession, root: str, out: str | None = None) -> M.Itemsets:
    """Frequent knowledge-point sets of the question baskets, written under ``out``."""
    out = out or run_dir(spark, "method-itemsets")
    return M.frequent_itemsets(question_baskets(spark, root), MIN_SUPPORT, os.path.join(out, "itemsets"))


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "knowledge_points").select(
        F.col("ssm_id").alias("item"), F.col("ssm_content").alias("method_name")
    )


def _members(spark: SparkSession, root: str, mined: M.Itemsets) -> DataFrame:
    return M.itemset_members(mined, _names(spark, root)).select(
        "association_id",
        F.col("item").alias("method_id"),
        "association_num",
        "method_name",
    )


def method_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Mine once and write the itemset-member, method-frequency and rule tables.

    Returns the rule table as written: antecedent (ascending ids joined by
    ','), consequent, confidence and lift rounded half up to three places.
    """
    mined = mine_methods(spark, root)
    replace_rows(_members(spark, root, mined), "method_itemset_members")
    replace_rows(M.item_frequencies(mined, "method_id"), "method_frequencies")
    return replace_rows(M.rules_report(M.association_rules(mined, MIN_CONFIDENCE)), "method_rules")


def method_itemset_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of each numbered frequent itemset of two or more points, with names and frequency."""
    return _members(spark, root, mine_methods(spark, root))


def method_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Knowledge points frequent on their own, with the number of baskets containing them."""
    return M.item_frequencies(mine_methods(spark, root), "method_id")


def related_methods_json(spark: SparkSession, root: str) -> DataFrame:
    """Per frequent point, the JSON list of partners it shares frequent itemsets with.

    They replace the rows of the standing lookup table, which is read back.
    """
    return replace_rows(M.related_items_json(mine_methods(spark, root), "method_id"), "related_methods")


def clean_basket_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All frequent itemsets with their size.

    ``clean_basket_itemsets_figures`` tells how many hold several items, and from how many baskets.
    """
    mined = mine_methods(spark, root)
    result = mined.itemsets.select("items", "freq", F.size("items").alias("n_items"))
    n_multi = result.where(F.col("n_items") > 1).count()
    record_figures(spark, "clean_basket_itemsets_figures", {"itemsets of several items": n_multi, "baskets": mined.n_baskets})
    return result


def predict_basket_methods(spark: SparkSession, root: str) -> DataFrame:
    """For each kept question row, the points that the mined rules suggest beyond its own."""
    mined = mine_methods(spark, root)
    rules = M.association_rules(mined, MIN_CONFIDENCE)
    baskets = question_baskets(spark, root).select("topic_id", F.array_sort("items").alias("items"))
    return M.predict_basket_items(rules, baskets).select("topic_id", "items", "prediction")


METHOD_FREQUENCIES_SQL = """
WITH raw AS (
  SELECT row_number() OVER () AS b, regexp_replace(method_ids, ',+$', '') AS s FROM question_methods
  WHERE method_ids IS NOT NULL),
tok AS (SELECT b, trim(t) AS t FROM raw, unnest(string_split(s, ',')) AS u(t) WHERE s <> ''),
ok AS (SELECT b FROM tok GROUP BY b
       HAVING bool_and(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
          AND count(*) = count(DISTINCT TRY_CAST(t AS INTEGER))),
items AS (SELECT DISTINCT tok.b, CAST(t AS INTEGER) AS method_id FROM tok JOIN ok USING (b)),
n AS (SELECT count(*) AS n FROM ok)
SELECT method_id, count(*) AS freq FROM items GROUP BY method_id
HAVING count(*) >= ceil(0.0001 * (SELECT n FROM n))
"""
