import pytest
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.plans import exams, mining, models, ratings
from quarry.sources.catalog import replace_rows

CELLS = "row_key string, family string, qualifier string, value string, seq long"


def keys(df):
    return sorted(r.row_key for r in df.collect())


def test_failed_write_leaves_the_old_rows(spark):
    replace_rows(spark.range(10), "numbers_kept")
    broken = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("made to fail"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_rows(broken, "numbers_kept")
    assert spark.table("numbers_kept").count() == 10


def test_new_rows_may_derive_from_the_old_and_keep_the_definition(spark):
    replace_rows(spark.range(10), "numbers_halved")
    replace_rows(spark.table("numbers_halved").where("id % 2 = 0").select(F.lit("x").alias("extra"), F.col("id").cast("int").alias("id")), "numbers_halved")
    assert spark.table("numbers_halved").dtypes == [("id", "bigint")] and spark.table("numbers_halved").count() == 5


def test_cells_seeded_after_a_delete_are_visible(spark):
    first = spark.createDataFrame([(f"r{i}", "f", "a", str(i), 5) for i in range(4)], CELLS)
    C.publish_cells(first, "cells_seeded")
    left = C.publish_cells(C.cells_delete_rows(spark.table("cells_seeded"), spark.createDataFrame([("r2",)], "row_key string")), "cells_seeded")
    assert keys(left) == ["r0", "r1", "r3"]
    seed = spark.createDataFrame([("r2", "f", "a", "back", 0), ("r1", "f", "a", "stale", 4)], CELLS)
    found = C.publish_cells(C.cells_put(spark.table("cells_seeded"), seed), "cells_seeded")
    assert {r.row_key: r.value for r in found.collect()} == {"r0": "0", "r1": "1", "r2": "back", "r3": "3"}


def test_ranges_and_first_rows_lie_in_few_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(F.format_string("r%05d", "id").alias("row_key"), F.lit("f").alias("family"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("qualifier"), F.lit("1").alias("value"), F.lit(1).alias("seq"))
        cells = C.publish_cells(rows, "cells_ranged")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = cells.select("row_key", F.input_file_name().alias("file")).groupBy("file").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert len(ranges) > 3 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    first = C.first_rows(cells, 3)
    assert [r.row_key for r in first.collect()] == ["r00000"] * 2 + ["r00001"] * 2 + ["r00002"] * 2
    assert len(first.inputFiles()) == 1
    assert C.first_rows(cells, 5000).count() == 8000
    plan = C.cells_scan_range(cells, "r00010", "r00020")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(row_key,r00010)" in plan


def test_published_twice_is_there_once(spark, sf0001):
    jobs = {
        "rate_cells": exams.method_rate_cells,
        "usage_cells": exams.topic_teacher_usage_cells,
        "method_rules": mining.method_rules_report,
        "related_methods": mining.related_methods_json,
        "movie_recommendations": ratings.recommend_movies_for_users,
    }
    for table, job in jobs.items():
        once = job(spark, sf0001).count()
        assert job(spark, sf0001).count() == once == spark.table(table).count()


def test_figures_stand_beside_the_results(spark, sf0001):
    predicted = models.decision_tree_embeddings(spark, sf0001)
    figures = {r.name: r.value for r in spark.table("decision_tree_embeddings_figures").collect()}
    assert figures["accuracy"] == pytest.approx(predicted.where("label = predicted_label").count() / predicted.count())
    assert "If (feature" in spark.table("decision_tree_embeddings_splits").first().description
    mined = mining.clean_basket_itemsets(spark, sf0001)
    figures = {r.name: r.value for r in spark.table("clean_basket_itemsets_figures").collect()}
    assert figures["itemsets of several items"] == mined.where("n_items > 1").count()
