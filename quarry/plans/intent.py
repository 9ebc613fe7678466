"""Film-question answer routing: entity tagging, abstraction, vocabulary vectors,
intent model accuracy, classification and template filling.

The lexicon, examples, vocabulary and templates are all tables; the model is
trained once per job on the labelled questions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import intent as I
from quarry.session import materialize
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)


def _abstracted(spark: SparkSession, root: str) -> DataFrame:
    questions = read_table(spark, root, "film_questions").select("question_id", "text", "label")
    lexicon = read_table(spark, root, "film_lexicon")
    return I.abstract_terms(I.tag_terms(questions, lexicon))


def _abstracted_once(spark: SparkSession, root: str) -> DataFrame:
    """Abstracted questions written once to the checkpoint folder, for jobs that read them twice."""
    return materialize(_abstracted(spark, root))


def tag_question_entities(spark: SparkSession, root: str) -> DataFrame:
    """Terms of every question with their tag: nm title, nr person, ng genre, x number, or null."""
    questions = read_table(spark, root, "film_questions").select("question_id", "text")
    return I.explode_terms(I.tag_terms(questions, read_table(spark, root, "film_lexicon")))


def abstract_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each question with entities replaced by slot names, and the slot values."""
    return _abstracted(spark, root).select("question_id", "abstract", *I.SLOTS)


def question_vocabulary_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Binary bag of words of each question over the labelled questions' vocabulary."""
    a = _abstracted_once(spark, root)
    return I.vocabulary_indices(a, I.vocabulary(a))


def intent_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of naive Bayes trained on labelled questions with id % 5 != 0, tested on the rest."""
    a = _abstracted_once(spark, root)
    labelled = a.where(F.col("label").isNotNull())
    held_out = F.col("question_id") % 5 == 0
    model = I.train_intent(a, I.vocabulary(a), labelled.where(~held_out))
    scored = I.predict_intent(model, labelled.where(held_out))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def _templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "film_templates").select("label", F.col("tokens").alias("template"))


def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    """Classify each unlabelled question and fill its intent's stored template with its entities."""
    a = _abstracted_once(spark, root)
    labelled = a.where(F.col("label").isNotNull())
    model = I.train_intent(a, I.vocabulary(a), labelled)
    scored = I.predict_intent(model, a.where(F.col("label").isNull()), "predicted")
    filled = I.fill_templates(scored, _templates(spark, root), "predicted")
    return filled.select("question_id", F.col("predicted").alias("label"), "abstract", "filled")


def fill_question_templates(spark: SparkSession, root: str, templates: DataFrame | None = None) -> DataFrame:
    """Fill the template of each labelled question's own intent with its entities.

    ``templates`` (``label`` and ``template``, an array of tokens) stands in for the stored ones.
    """
    templates = _templates(spark, root) if templates is None else templates
    a = _abstracted(spark, root).where(F.col("label").isNotNull())
    return I.fill_templates(a, templates, "label").select("question_id", "label", "filled")
