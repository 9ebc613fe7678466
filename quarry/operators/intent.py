"""Question-intent classification for film questions, as Spark jobs over tables.

1. ``tag_terms``: split each question into terms, greedily taking at each
   position the longest lexicon term, else a number, else one character.
   At each position, the spans as long as the terms that begin with its
   character are looked up whole, so a join finds nothing but matches; the
   left-to-right walk is one ``aggregate`` over the positions of each question.
2. ``abstract_terms``: replace entities by slot names and keep slot values.
3. ``vocabulary`` / ``vocabulary_indices``: binary bag of words over the
   tokens of the labelled questions.
4. ``train_intent`` / ``predict_intent``: multinomial naive Bayes.
5. ``fill_templates``: put slot values into the template of the predicted intent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import assign_row_ids

SLOTS = ["nm", "nnt", "nnr", "x", "ng"]
_TAG_RANK = {"nm": 0, "nr": 1, "ng": 2}
_WHITE = "^\\p{IsWhite_Space}$"
_NUMBER = "^[0-9]+(\\.[0-9]+)?"
_NUM_WINDOW = 1024

TERM_TYPE = "array<struct<word:string,tag:string>>"


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """One row per term: tag ``nm``, ``nr`` (any tag starting with nr) or ``ng``, the first of
    them when a term has several; with the term's first character and length."""
    tag = F.when(F.col("tag").startswith("nr"), "nr").otherwise(F.col("tag"))
    rank = F.when(tag == "nm", 1).when(tag == "nr", 2).when(tag == "ng", 3)
    kept = lexicon.select("term", rank.alias("rank")).where(F.col("rank").isNotNull() & (F.length("term") > 0))
    best = kept.groupBy("term").agg(F.min("rank").alias("rank"))
    return best.select(
        "term",
        "rank",
        _tag_of(F.col("rank")).alias("tag"),
        F.substring("term", 1, 1).alias("first"),
        F.length("term").alias("len"),
    )


def _tag_of(rank: Column) -> Column:
    return F.when(rank == 1, "nm").when(rank == 2, "nr").when(rank == 3, "ng")


def tag_terms(questions: DataFrame, lexicon: DataFrame, id_col: str = "question_id", text: str = "text") -> DataFrame:
    """Add ``terms`` (array of ``(word, tag)``) to each question.

    Matching is exact and case-sensitive, by code point; white space
    (U+3000 included) yields no term; a run of ASCII digits, optionally with
    a decimal part, is tagged ``x``; any other character is a term with a
    null tag.
    """
    terms = lexicon_terms(lexicon)
    chars = questions.select(
        id_col, text, F.posexplode(F.regexp_extract_all(F.col(text), F.lit("(?s)."), 0)).alias("pos", "first")
    )
    lengths = terms.groupBy("first").agg(F.collect_set("len").alias("lengths"))
    spans = chars.join(lengths, "first").select(id_col, "pos", text, F.explode("lengths").alias("length"))
    spans = spans.select(id_col, "pos", F.substring(F.col(text), F.col("pos") + 1, F.col("length")).alias("term"))
    cands = spans.join(terms, "term")
    # longest match per position: length and tag rank packed in one integer, so the
    # reduction is a hash aggregation
    best = cands.groupBy(id_col, "pos").agg(F.max(F.col("len") * 4 + F.col("rank")).alias("__lr"))
    entry = F.struct((F.col("__lr") / 4).cast("int").alias("len"), _tag_of(F.col("__lr") % 4).alias("tag"))
    matches = best.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("pos", entry))).alias("__m"))
    # the characters are split before the join, so the join keeps the split from being
    # inlined into every reference inside the walk below
    q = questions.withColumn("__c", F.regexp_extract_all(F.col(text), F.lit("(?s)."), 0)).join(
        matches, id_col, "left"
    ).withColumn("__m", F.coalesce("__m", F.create_map().cast("map<int,struct<len:int,tag:string>>")))

    def step(acc: Column, p: Column) -> Column:
        c = F.element_at("__c", p + 1)
        hit = F.element_at("__m", p)
        # the number starting here, looked for only at a digit and in a bounded window; a run
        # that fills the window is re-read from the whole rest of the text
        window = F.regexp_extract(F.substring(F.col(text), p + 1, _NUM_WINDOW), _NUMBER, 0)
        whole = F.regexp_extract(F.substring(F.col(text), p + 1, 1 << 30), _NUMBER, 0)
        num = F.when(c.rlike("^[0-9]$"), F.when(F.length(window) < _NUM_WINDOW - 1, window).otherwise(whole)).otherwise(F.lit(""))
        length = (
            F.when(c.rlike(_WHITE), F.lit(1))
            .when(hit.isNotNull(), hit["len"])
            .when(F.length(num) > 0, F.length(num))
            .otherwise(F.lit(1))
        )
        tag = F.when(hit.isNotNull(), hit["tag"]).when(F.length(num) > 0, F.lit("x"))
        term = F.struct(F.substring(F.col(text), p + 1, length).alias("word"), tag.alias("tag"))
        new_terms = F.when(c.rlike(_WHITE), acc["terms"]).otherwise(F.array_append(acc["terms"], term))
        return F.when(p < acc["next"], acc).otherwise(
            F.struct((p + length).alias("next"), new_terms.alias("terms"))
        )

    init = F.struct(F.lit(0).alias("next"), F.array().cast(TERM_TYPE).alias("terms"))
    walk = F.aggregate(F.sequence(F.lit(0), F.size("__c") - 1), init, step)
    walk = F.when(F.size("__c") > 0, walk["terms"]).otherwise(F.array().cast(TERM_TYPE))
    return q.withColumn("terms", walk).drop("__m", "__c")


def explode_terms(tagged: DataFrame, id_col: str = "question_id") -> DataFrame:
    """One row per term: ``id, pos, word, tag``."""
    return tagged.select(id_col, F.posexplode("terms").alias("pos", "t")).select(
        id_col, F.col("pos").cast("int"), "t.word", "t.tag"
    )


def abstract_terms(tagged: DataFrame) -> DataFrame:
    """Add ``abstract`` and the slot values ``nm, nnt, nnr, x, ng``.

    Titles, numbers and genres become ``nm``, ``x`` and ``ng``; the first
    person ``nnt``, the second ``nnr`` and later persons keep their word.  A
    slot set twice keeps its last value.  One pass over the terms per row.
    """
    init = F.struct(
        F.lit(0).alias("persons"),
        F.array().cast("array<string>").alias("tokens"),
        *[F.lit(None).cast("string").alias(s) for s in SLOTS],
    )

    def step(acc: Column, t: Column) -> Column:
        tag, word = t["tag"], t["word"]
        n = acc["persons"]
        is_nr = F.coalesce(tag == "nr", F.lit(False))
        token = (
            F.when(tag == "nm", "nm").when(tag == "x", "x").when(tag == "ng", "ng")
            .when(is_nr & (n == 0), "nnt").when(is_nr & (n == 1), "nnr").otherwise(word)
        )
        slot = {
            "nm": tag == "nm", "x": tag == "x", "ng": tag == "ng",
            "nnt": is_nr & (n == 0), "nnr": is_nr & (n == 1),
        }
        return F.struct(
            (n + F.when(is_nr, 1).otherwise(0)).alias("persons"),
            F.array_append(acc["tokens"], token).alias("tokens"),
            *[F.when(F.coalesce(slot[s], F.lit(False)), word).otherwise(acc[s]).alias(s) for s in SLOTS],
        )

    walked = F.aggregate("terms", init, step)
    return tagged.withColumn("__a", walked).select(
        "*", F.array_join("__a.tokens", " ").alias("abstract"), *[F.col(f"__a.{s}").alias(s) for s in SLOTS]
    ).drop("__a")


def abstract_tokens(abstracted: DataFrame) -> Column:
    return F.split(F.col("abstract"), " ", -1)


def vocabulary(abstracted: DataFrame, label: str = "label") -> DataFrame:
    """Distinct tokens of labelled questions, ascending by code point, numbered from 0 (``token, index``)."""
    tokens = abstracted.where(F.col(label).isNotNull()).select(F.explode(abstract_tokens(abstracted)).alias("token")).distinct()
    return assign_row_ids(tokens, "token", "index").select("token", F.col("index").cast("int"))


def vocabulary_indices(abstracted: DataFrame, vocab: DataFrame, id_col: str = "question_id") -> DataFrame:
    """Per question, the ascending distinct vocabulary indices of its tokens and their number."""
    toks = abstracted.select(id_col, F.explode(abstract_tokens(abstracted)).alias("token"))
    hits = toks.join(vocab, "token").groupBy(id_col).agg(
        F.array_sort(F.collect_set("index")).alias("indices")
    )
    return abstracted.select(id_col).join(hits, id_col, "left").select(
        id_col,
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
    ).withColumn("n_known", F.size("indices"))


@dataclass
class IntentModel:
    """Naive Bayes over the binary vocabulary vector; ``classes`` maps model indices to labels."""

    features: CountVectorizerModel
    model: NaiveBayesModel
    classes: list[float]


def train_intent(abstracted: DataFrame, vocab: DataFrame, train: DataFrame, label: str = "label") -> IntentModel:
    """Fit multinomial naive Bayes with smoothing 1 on ``train`` (abstracted, labelled rows).

    The vocabulary and the class list are model parameters and are brought
    to the driver; classes are indexed in ascending label order so that ties
    go to the smaller label.
    """
    words = [r.token for r in vocab.orderBy("index").collect()]
    features = CountVectorizerModel.from_vocabulary(words, inputCol="__tokens", outputCol="features", binary=True)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    data = features.transform(train.withColumn("__tokens", abstract_tokens(train))).withColumn("__y", idx.cast("double"))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="__y", featuresCol="features").fit(data)
    return IntentModel(features, model, classes)


def predict_intent(m: IntentModel, abstracted: DataFrame, name: str = "predicted") -> DataFrame:
    """Add the predicted label (double) to each abstracted question."""
    feats = m.features.transform(abstracted.withColumn("__tokens", abstract_tokens(abstracted)))
    scored = m.model.setPredictionCol("__p").setRawPredictionCol("__raw").setProbabilityCol("__prob").transform(feats)
    labels = F.array(*[F.lit(float(c)) for c in m.classes])
    return scored.withColumn(name, F.element_at(labels, F.col("__p").cast("int") + 1)).drop(
        "__tokens", "features", "__p", "__raw", "__prob"
    )


def fill_templates(df: DataFrame, templates: DataFrame, label: str, name: str = "filled") -> DataFrame:
    """Put slot values into the template of ``label``.

    ``templates`` has ``label`` (double) and ``template`` (array of tokens).
    A token equal to a set slot's name becomes its value; other tokens and
    unset slots stay.  A label without template gives null.
    """
    slots = F.create_map(*[x for s in SLOTS for x in (F.lit(s), F.col(s))])
    t = templates.select(F.col("label").cast("double").alias("__label"), F.col("template").alias("__template"))
    joined = df.join(t, df[label] == F.col("__label"), "left")
    filled = F.transform("__template", lambda tok: F.coalesce(F.try_element_at(slots, tok), tok))
    return joined.withColumn(name, filled).drop("__label", "__template")


def load_intent_tables(spark, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the vocabulary, templates and examples from text files under ``root``.

    ``vocabulary.txt`` holds ``index:word`` lines, ``templates.txt`` holds
    ``label:template tokens`` lines and ``examples/<label>.txt`` holds one
    example question per line, the label taken from the file name.  Returns
    ``(vocabulary(token, index), templates(label, template), examples(text, label))``.
    """
    def parts(c: str) -> Column:
        return F.split(F.col(c), ":", 2)

    vocab = spark.read.text(f"{root}/vocabulary.txt").select(
        F.get(parts("value"), 1).alias("token"), F.get(parts("value"), 0).try_cast("int").alias("index")
    )
    templates = spark.read.text(f"{root}/templates.txt").select(
        F.get(parts("value"), 0).try_cast("double").alias("label"), F.split(F.trim(F.get(parts("value"), 1)), " +").alias("template")
    )
    examples = spark.read.text(f"{root}/examples").select(
        F.col("value").alias("text"),
        F.regexp_extract(F.col("_metadata.file_name"), "^([0-9]+)", 1).try_cast("double").alias("label"),
    )
    return vocab, templates, examples
