"""Model jobs over the embedding vectors, labelled documents and question subjects."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import learning as L
from quarry.session import materialize, run_dir
from quarry.sources.catalog import record_figures, replace_rows
from quarry.sources.tables import read_table

DIMS = 64
SEED = 42


def _vectors(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    df = read_table(spark, root, "embeddings")
    if labelled:
        df = df.where(F.col("label").isNotNull())
    return L.complete_vectors(df, "embedding", DIMS)


def kmeans_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Two-cluster k-means of the complete embedding vectors, with each vector's cluster centre.

    ``kmeans_embeddings_figures`` has the silhouette of the clustering.  The two centres are model
    parameters and join back as a two-row broadcast table.
    """
    data = _vectors(spark, root).select("vec_id", "features")
    model, assigned = L.kmeans(data, k=2, max_iter=20, seed=SEED)
    record_figures(spark, "kmeans_embeddings_figures", {"silhouette": L.silhouette(assigned, "cluster")})
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    return assigned.select("vec_id", F.col("cluster").cast("int")).join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", "centre"
    )


def label_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the stored labels as clusters, under squared Euclidean distance."""
    data = _vectors(spark, root, labelled=True).select("label", "features").persist()
    try:
        n = data.count()
        s = L.silhouette(data, "label") if n else None
    finally:
        data.unpersist()
    return spark.createDataFrame([(s, n)], "silhouette double, n_vectors bigint")


def embedding_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 64 embedding dimensions."""
    m = L.correlation_matrix(_vectors(spark, root).select("features"))
    return spark.createDataFrame(
        [(i, j, float(m[i][j])) for i in range(len(m)) for j in range(len(m))], "i int, j int, r double"
    )


def logistic_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and intercepts of a multinomial elastic-net logistic regression of the labels."""
    data = _vectors(spark, root, labelled=True).select(F.col("label").cast("double").alias("label"), "features")
    model = L.logistic_elastic_net(data)
    present = sorted(int(r[0]) for r in data.select("label").distinct().collect())
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    rows = []
    for c in present:
        rows.append((c, -1, float(icpt[c])))
        rows.extend((c, j, float(coef[c][j])) for j in range(coef.shape[1]))
    return spark.createDataFrame(rows, "class int, feature int, coefficient double")


def _tree_job(spark: SparkSession, root: str, fit, name: str) -> tuple[DataFrame, PipelineModel]:
    """Test predictions and model; ``<name>_figures`` has accuracy and error, ``<name>_splits`` the fitted trees."""
    data = _vectors(spark, root, labelled=True).select("vec_id", F.col("label").cast("int").alias("label"), "features")
    train, test = data.randomSplit([0.7, 0.3], seed=SEED)
    model = fit(train.withColumn("label_text", F.col("label").cast("string")))
    scored = model.transform(test.withColumn("label_text", F.col("label").cast("string")))
    result = scored.select("vec_id", "label", F.col("predicted_text").cast("int").alias("predicted_label"))
    acc = L.accuracy(result, "label", "predicted_label")
    record_figures(spark, f"{name}_figures", {"accuracy": acc, "test error": 1 - acc})
    trees = spark.createDataFrame([(model.stages[2].toDebugString,)], "description string")
    replace_rows(trees, f"{name}_splits")
    return result, model


def random_forest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (20 trees, depth 5) of the labels on a seeded 70% split; test predictions."""
    result, _ = _tree_job(spark, root, lambda t: L.random_forest(t, label="label_text", seed=SEED), "random_forest_embeddings")
    return result


def decision_tree_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One decision tree (depth 5) on the same kind of split; test predictions."""
    result, _ = _tree_job(spark, root, lambda t: L.decision_tree(t, label="label_text", seed=SEED), "decision_tree_embeddings")
    return result


def document_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality classifier trained on labelled documents, saved, reloaded and applied to the rest.

    Words are hashed first, so the joins with the labels move short vectors and no texts.
    """
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    docs = L.hashed_terms(docs, "text", num_features=1000)
    labels = read_table(spark, root, "labels").where(F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    train = docs.join(labels, "doc_id")
    model = L.text_classifier(materialize(train), "label", max_iter=100, reg=0.001)
    unlabelled = docs.join(read_table(spark, root, "labels").select("doc_id"), "doc_id", "left_anti")
    scored = L.score_saved_model(model, os.path.join(run_dir(spark, "quality-model"), "model"), unlabelled)
    p = vector_to_array("probability")[1]
    return scored.select("doc_id", p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def subject_index_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Subjects indexed by row count (ties by subject) with one-hot vectors and the reverse mapping."""
    rows = read_table(spark, root, "question_methods").where(F.col("subject").isNotNull()).select("subject")
    counts = rows.groupBy("subject").agg(F.count(F.lit(1)).alias("n_rows"))
    indexer, encoder = L.index_one_hot(rows, "subject")
    encoded = encoder.transform(indexer.transform(counts))
    out = L.index_to_string(encoded, "__index", "__subject_back", indexer.labels)
    return out.select(
        "subject", "n_rows", F.col("__index").cast("int").alias("index"),
        vector_to_array("__one_hot").alias("one_hot"),
    )


SUBJECT_INDEX_ONE_HOT_SQL = """
WITH c AS (SELECT subject, count(*) AS n_rows FROM question_methods WHERE subject IS NOT NULL GROUP BY subject),
i AS (SELECT subject, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, subject) - 1 AS INTEGER) AS idx FROM c)
SELECT subject, n_rows, idx AS index,
       list_transform(range((SELECT count(*) FROM c)), lambda k: CASE WHEN k = idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM i
"""


def logistic_parameter_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One logistic regression of class 0 against the others under three settings, compared on held-out vectors.

    The fitted models are kept under the job's folder, one per setting.
    """
    target = (F.col("label") == 0).cast("double").alias("target")
    data = materialize(_vectors(spark, root, labelled=True).select("vec_id", target, "features"))
    held_out = F.col("vec_id") % 5 == 0
    train = data.where(~held_out)
    plain = LogisticRegression(labelCol="target", family="binomial", regParam=0.0, maxIter=100, threshold=0.5)
    base = LogisticRegression(labelCol="target", family="binomial", regParam=0.01, maxIter=10, threshold=0.5)
    stronger = {base.regParam: 0.1, base.maxIter: 30, base.threshold: 0.55}
    out, rows = run_dir(spark, "logistic-comparison"), None
    for name, estimator, overrides in (("plain", plain, {}), ("base", base, {}), ("override", base, stronger)):
        model = L.fit_with_overrides(estimator, train, overrides)
        model.save(f"{out}/{name}")
        threshold = model.getThreshold()
        p = vector_to_array("probability")
        agrees = (p[1] > threshold) == (F.col("target") == 1)
        loss = -F.log(F.greatest(F.when(F.col("target") == 1, p[1]).otherwise(p[0]), F.lit(1e-300)))
        row = model.transform(data).agg(
            F.lit(name).alias("fit_name"),
            F.lit(model.getMaxIter()).cast("int").alias("max_iter"),
            F.lit(model.getRegParam()).alias("reg_param"),
            F.lit(threshold).alias("threshold"),
            F.count_if(~held_out).alias("n_train"),
            F.count_if(held_out).alias("n_test"),
            F.try_divide(F.count_if(held_out & agrees), F.count_if(held_out)).alias("accuracy"),
            F.avg(F.when(~held_out, loss)).alias("train_log_loss"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
