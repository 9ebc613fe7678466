"""Feature engineering, model training, evaluation and recommendation with ``pyspark.ml``.

Training and scoring are distributed by Spark ML; only model parameters
(centres, coefficients, correlation matrices, vocabularies) reach the driver.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, Tokenizer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def complete_vectors(df: DataFrame, col: str, dims: int, out: str = "features") -> DataFrame:
    """Rows whose array ``col`` has ``dims`` elements, none null or NaN, with a dense vector ``out``."""
    ok = (
        F.col(col).isNotNull()
        & (F.size(col) == dims)
        & F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return df.where(ok).withColumn(out, array_to_vector(F.transform(col, lambda x: x.cast("double"))))


def kmeans(df: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1, features: str = "features"):
    """Fit k-means (squared Euclidean); returns the model and rows with ``cluster``."""
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, predictionCol="cluster").fit(df)
    return model, model.transform(df)


def silhouette(predictions: DataFrame, prediction: str, features: str = "features") -> float:
    """Mean silhouette under squared Euclidean distance."""
    data = predictions.withColumn("__pred", F.col(prediction).cast("double"))
    ev = ClusteringEvaluator(featuresCol=features, predictionCol="__pred", metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return ev.evaluate(data)


def correlation_matrix(df: DataFrame, features: str = "features") -> list[list[float]]:
    """Pearson correlation matrix; a zero-variance feature gives NaN everywhere in its row
    and column, its diagonal included."""
    m = Correlation.corr(df, features, "pearson").first()[0].toArray().tolist()
    var = df.select(Summarizer.metrics("variance").summary(F.col(features)).alias("s")).first()["s"]["variance"]
    for i, v in enumerate(var):
        if v == 0 or math.isnan(v):
            for j in range(len(m)):
                m[i][j] = float("nan")
                m[j][i] = float("nan")
    return m


def logistic_elastic_net(df: DataFrame, max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.8,
                         features: str = "features", label: str = "label"):
    """Multinomial logistic regression with an elastic-net penalty."""
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, family="multinomial",
                            standardization=True, fitIntercept=True, featuresCol=features, labelCol=label)
    return lr.fit(df)


def logistic_lbfgs(df: DataFrame, features: str = "features", label: str = "label"):
    """Binary logistic regression by L-BFGS without intercept or penalty."""
    return LogisticRegression(fitIntercept=False, regParam=0.0, featuresCol=features, labelCol=label).fit(df)


def fit_with_overrides(estimator, df: DataFrame, *overrides: dict):
    """Fit with parameter maps merged left to right, later values winning."""
    merged: dict = {}
    for o in overrides:
        merged.update(o)
    return estimator.fit(df, merged)


def tree_pipeline(train: DataFrame, classifier, label: str = "label", features: str = "features") -> PipelineModel:
    """Index labels (on training rows) and features, fit ``classifier``, decode predictions."""
    labels = StringIndexer(inputCol=label, outputCol="__label_idx", handleInvalid="keep").fit(train)
    feats = VectorIndexer(inputCol=features, outputCol="__feat_idx", maxCategories=4, handleInvalid="keep")
    clf = classifier.setLabelCol("__label_idx").setFeaturesCol("__feat_idx").setPredictionCol("__pred_idx")
    back = IndexToString(inputCol="__pred_idx", outputCol="predicted_text", labels=labels.labels)
    return Pipeline(stages=[labels, feats, clf, back]).fit(train)


def random_forest(train: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 1, **kw) -> PipelineModel:
    return tree_pipeline(train, RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed), **kw)


def decision_tree(train: DataFrame, max_depth: int = 5, seed: int = 1, **kw) -> PipelineModel:
    return tree_pipeline(train, DecisionTreeClassifier(maxDepth=max_depth, seed=seed), **kw)


def accuracy(predictions: DataFrame, label: str, prediction: str) -> float:
    """Share of rows whose prediction equals the label; test error is 1 minus it."""
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="accuracy")
    data = predictions.select(F.col(label).cast("double").alias(label), F.col(prediction).cast("double").alias(prediction))
    return ev.evaluate(data)


def hashed_terms(df: DataFrame, text: str, num_features: int = 1000) -> DataFrame:
    """Replace the text column by ``features``, the counts of its hashed words, which are all a classifier needs."""
    tokens = Tokenizer(inputCol=text, outputCol="__tokens").transform(df)
    return HashingTF(inputCol="__tokens", outputCol="features", numFeatures=num_features).transform(tokens).drop(text, "__tokens")


def text_classifier(df: DataFrame, label: str, max_iter: int = 100, reg: float = 0.001) -> PipelineModel:
    """Logistic regression on hashed terms, as a pipeline that can be saved."""
    return Pipeline(stages=[LogisticRegression(maxIter=max_iter, regParam=reg, labelCol=label)]).fit(df)


def score_saved_model(model: PipelineModel, path: str, df: DataFrame) -> DataFrame:
    """Save a fitted pipeline, reload it and score ``df`` with the reloaded copy."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(df)


def index_one_hot(df: DataFrame, col: str):
    """Index categories by frequency (ties by value) and one-hot encode them, keeping the
    last category; returns the fitted indexer and encoder (outputs ``__index``,
    ``__one_hot``)."""
    indexer = StringIndexer(inputCol=col, outputCol="__index", stringOrderType="frequencyDesc").fit(df)
    enc = OneHotEncoder(inputCol="__index", outputCol="__one_hot", dropLast=False).fit(indexer.transform(df))
    return indexer, enc


def index_to_string(df: DataFrame, col: str, out: str, labels: list[str]) -> DataFrame:
    """Index back to category with the given labels."""
    return IndexToString(inputCol=col, outputCol=out, labels=labels).transform(df)


def als(train: DataFrame, user: str, item: str, rating: str, rank: int = 10, max_iter: int = 5,
        reg: float = 0.01, seed: int = 1) -> ALSModel:
    """Explicit-rating matrix factorisation; unseen users and items are dropped when scoring."""
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol=user, itemCol=item, ratingCol=rating,
               coldStartStrategy="drop", nonnegative=False, implicitPrefs=False, seed=seed).fit(train)


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root-mean-square error."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(predictions)


def split_part(df: DataFrame, test_fraction: float, seed: int, name: str = "part") -> DataFrame:
    """Label each row 'test' with probability ``test_fraction``, else 'train', independently."""
    return df.withColumn(name, F.when(F.rand(seed) < test_fraction, "test").otherwise("train"))
