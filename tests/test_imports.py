import pytest

from quarry.plans import imports, scoring
from quarry.sources.catalog import replace_rows


def lines(spark, *values):
    return spark.createDataFrame(list(enumerate(values, 1)), "line_id bigint, value string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_second_run_leaves_only_its_rows_and_the_definition(spark):
    rows_in = "key int, value string"
    replace_rows(spark.createDataFrame([(1, "a"), (2, "b")], rows_in), "replaced_rows")
    spark.sql("ALTER TABLE replaced_rows SET TBLPROPERTIES ('used_by' = 'serving')")
    table = replace_rows(spark.createDataFrame([("c", 3)], "value string, key int"), "replaced_rows")
    assert rows(table) == [(3, "c")]
    assert "serving" in str(spark.sql("SHOW TBLPROPERTIES replaced_rows").collect())


def test_refresh_reports_changes_and_sets_bad_lines_aside(spark):
    replace_rows(spark.createDataFrame([(1, "a"), (2, None), (3, "x")], "key int, value string"), "catalog_trial")
    export = lines(spark, "1\x01b", "1\x01a \x01more", "02\x01\\N", "4\x01", "no key\x01z", "5", "9999999999\x01z", None)
    report = imports.refresh_catalog(export, "catalog_trial")
    assert rows(report) == [
        (1, "a", "a ", "changed"), (2, None, None, "unchanged"), (3, "x", None, "removed"), (4, None, "", "added"),
    ]
    assert rows(spark.table("catalog_trial")) == [(1, "a "), (2, None), (4, "")]
    assert [r[0] for r in rows(spark.table("catalog_trial_rejected"))] == [5, 6, 7, 8]


def test_ratings_imported_twice_change_nothing(spark):
    columns = "user_id int, movie_id int, rating float, rated_at bigint"
    replace_rows(spark.createDataFrame([(1, 1, 5.0, 900), (2, 1, None, 5)], columns), "ratings_trial")
    export = lines(spark, "1::1::3::100", "1::1::2.5::50::", "03::1::+4::7", "1::1::4", "1::1::x::3", "1::1::4.::3", " 1::1::4::3", "")
    once = rows(imports.import_ratings(export, "ratings_trial"))
    assert once == [(1, 1, 2.5, 50), (2, 1, None, 5), (3, 1, 4.0, 7)]
    assert rows(imports.import_ratings(export, "ratings_trial")) == once
    assert [r[0] for r in rows(spark.table("ratings_trial_rejected"))] == [4, 5, 6, 7, 8]


def test_cells_replace_older_values(spark):
    columns = "row_key string, family string, qualifier string, value string"
    replace_rows(spark.createDataFrame([("r", "f", "q", "old"), ("s", "f", "q", "stays")], columns), "cells_trial")
    export = lines(spark, "r,f,q,1", "r,f,q,2,rest", "r,f,,3", "r,f,Q,,x", "r,f,q,", ",f,q,1", "r,,q,1", "")
    assert rows(imports.load_cells(export, "cells_trial")) == [
        ("r", "f", "", "3"), ("r", "f", "Q", ""), ("r", "f", "q", "2"), ("s", "f", "q", "stays"),
    ]


def test_logistic_models_for_either_class_score_every_row(spark, sf0001):
    whole = {r.vec_id: r for r in scoring.score_imported_logistic(spark, sf0001).collect()}
    assert whole and all(r.probability_1 is None or r.predicted_class == str(int(r.probability_1 > 0.5)) for r in whole.values())
    assert scoring.score_imported_logistic(spark, sf0001, "logistic_class_0").count() == len(whole)


@pytest.mark.parametrize("name", ["logistic_probit", "clusters", "tree", "absent"])
def test_unfit_models_are_rejected(spark, sf0001, name):
    with pytest.raises(ValueError):
        scoring.score_imported_logistic(spark, sf0001, name)


def test_tree_without_a_fitting_leaf_predicts_nothing(spark, sf0001):
    assert None in {r.predicted for r in scoring.score_imported_tree(spark, sf0001, "tree_gaps").collect()}
