"""Inputs that are stored differently, damaged or unusual."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.payments import parse_payments
from quarry.operators import scoring, snapshots
from quarry.operators.learning import decision_tree
from quarry.sources.catalog import load_delimited_into_catalog


# made-up payment messages
GOOD = '{"fee": 1.5, "orderCode": "A", "sendTime": 1731364200000}'


@pytest.mark.parametrize(
    "value",
    [f"{GOOD} x", f"{GOOD}{GOOD}", f"{GOOD}, {GOOD}", GOOD + "}", GOOD + "]", f"{GOOD},", GOOD.replace("1731364200000", "99999999999999999"), GOOD.replace("1731364200000", "9223372036854775807")],
)
def test_bad_payments_are_set_aside(spark, value):
    rows = spark.createDataFrame([(value,), (f" {GOOD}\n",)], "value string")
    assert [r.status for r in parse_payments(rows).orderBy(F.length("value").desc()).collect()].count("ok") == 1
    assert parse_payments(rows.limit(1)).first().status == "quarantined"


def test_snapshots_survive_a_dead_write(spark, tmp_path):
    path = f"{tmp_path}/table"
    snapshots.snapshot_create(spark.range(1), path, dt.datetime(2024, 1, 1))
    os.makedirs(f"{path}/v=1")  # left by a write that died
    version = snapshots.snapshot_overwrite(spark.range(2), path, dt.datetime(2024, 1, 2))
    assert snapshots.snapshot_read(spark, path).count() == 2
    os.remove(f"{path}/_as_of/{version}")
    assert snapshots.snapshot_as_of(spark, path, timestamp=dt.datetime(2024, 2, 1)).count() == 1


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (None, "x"), (None, "y")], "k int, v string")
    assert snapshots.merge_upsert(target, source, ["k"]).where("k = 1").first().v == "b"
    with pytest.raises(Exception, match="several source rows"):
        snapshots.merge_upsert(target, source.union(source), ["k"]).collect()


def test_lines_without_separator_load_as_null(spark, tmp_path):
    (tmp_path / "export.txt").write_text("1\x01one\nbroken\n2\x01\\N\n")
    table = load_delimited_into_catalog(spark, "short_lines", f"{tmp_path}/export.txt", f"{tmp_path}/short_lines")
    assert {tuple(r) for r in table.collect()} == {(1, "one"), (None, None), (2, None)}


def test_imported_model_for_the_other_class(spark):
    model = """<PMML><RegressionModel normalizationMethod="logit"><RegressionTable intercept="1" targetCategory="{}">
      <NumericPredictor name="x" coefficient="2"/></RegressionTable></RegressionModel></PMML>"""
    rows = spark.createDataFrame([(0.5,)], "x double")
    one, zero = (scoring.score_regression(rows, scoring.parse_pmml_regression(model.format(c))).first() for c in "10")
    assert one.probability_1 == pytest.approx(zero.probability_0) and one.predicted_class == "1" and zero.predicted_class == "0"


@pytest.mark.parametrize("strategy, expected", [("", None), ('noTrueChildStrategy="returnLastPrediction"', "root")])
def test_imported_tree_without_a_branch(spark, strategy, expected):
    tree = f"""<PMML><TreeModel {strategy}><Node score="root"><True/><Node score="low"><SimplePredicate field="x"
      operator="lessThan" value="0"/></Node></Node></TreeModel></PMML>"""
    rows = spark.createDataFrame([(-1.0,), (1.0,)], "x double")
    assert [r.predicted for r in scoring.score_tree(rows, scoring.parse_pmml_tree(tree)).collect()] == ["low", expected]
    with pytest.raises(ValueError):
        scoring.parse_pmml_tree(tree.replace("<TreeModel", '<TreeModel missingValueStrategy="defaultChild"'))


def test_trees_score_unseen_feature_values(spark):
    from pyspark.ml.functions import array_to_vector

    def table(values):
        rows = spark.createDataFrame([(float(v), v % 2) for v in values], "x double, label int")
        return rows.select(array_to_vector(F.array("x")).alias("features"), "label")

    model = decision_tree(table([0, 1, 2, 0, 1, 2]))
    assert model.transform(table([7])).count() == 1
