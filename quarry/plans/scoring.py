"""Scoring the embedding vectors with imported model files.

The model's input fields ``field_0 ... field_k`` are bound by name to the
elements of the embedding array (0-based).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import scoring as SC
from quarry.sources.tables import read_table


def embedding_fields(spark: SparkSession, root: str, n: int) -> DataFrame:
    """``vec_id`` and ``field_0 .. field_{n-1}`` taken from the embedding elements (null if absent)."""
    emb = read_table(spark, root, "embeddings")
    return emb.select(
        "vec_id", *[F.try_element_at("embedding", F.lit(k + 1)).cast("double").alias(f"field_{k}") for k in range(n)]
    )


def stored_model(spark: SparkSession, root: str, name: str) -> str:
    """Text of the model file stored under ``name``."""
    found = read_table(spark, root, "model_files").where(F.col("model_name") == name).select("content").first()
    if found is None:
        raise ValueError(f"no model file named {name}")
    return found.content


def score_imported_logistic(spark: SparkSession, root: str, model_name: str = "logistic") -> DataFrame:
    """Class probabilities of an imported logistic regression for every embedding row."""
    model = SC.parse_pmml_regression(stored_model(spark, root, model_name))
    n = max(int(k.split("_")[1]) for k in model.coefficients) + 1
    scored = SC.score_regression(embedding_fields(spark, root, n), model)
    return scored.select("vec_id", "probability_0", "probability_1", "predicted_class")


def score_imported_tree(spark: SparkSession, root: str, model_name: str = "tree", n_fields: int = 64) -> DataFrame:
    """Leaf score and confidence of an imported decision tree for every embedding row."""
    node = SC.parse_pmml_tree(stored_model(spark, root, model_name))
    scored = SC.score_tree(embedding_fields(spark, root, n_fields), node)
    return scored.select("vec_id", "predicted", "confidence")
