"""Batch jobs over received text lines: word counts, skew sampling, tokenising,
per-day text folders and hashed TF-IDF features.

Words are the pieces of a line split on the single space character, with
trailing empty pieces dropped and leading or inner empty pieces kept as the
word ''.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words, utc_yyyymmdd
from quarry.operators.relational import detect_skewed_keys, top_k_keys
from quarry.session import stable_dir
from quarry.sources.tables import read_table, sink_text_by_key


def words_of(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    return lines.select(F.explode(split_words(value)).alias("word"))


def top_words(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three most frequent words over all lines, ties by word."""
    return top_k_keys(words_of(read_table(spark, root, "word_lines")), "word", k, "count")


TOP_WORDS_SQL = """
WITH w AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 3
"""


def sampled_hot_words(spark: SparkSession, root: str, fraction: float = 0.4, k: int = 3, seed: int = 7) -> DataFrame:
    """Cheap skew detection: sample word occurrences with replacement and rank the sample."""
    return detect_skewed_keys(words_of(read_table(spark, root, "word_lines")), "word", fraction, k, seed)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each lower-cased line, by single white-space characters and by runs of word characters."""
    lines = read_table(spark, root, "word_lines").select("line_id", "value")
    ws = Tokenizer(inputCol="value", outputCol="ws_tokens").transform(lines)
    both = RegexTokenizer(inputCol="value", outputCol="word_tokens", pattern="\\W", gaps=True, minTokenLength=1).transform(ws)
    return both.select(
        "line_id", "ws_tokens", F.size("ws_tokens").alias("ws_count"),
        "word_tokens", F.size("word_tokens").alias("word_count"),
    )


TOKENIZE_LINES_SQL = """
WITH l AS (SELECT line_id, lower(value) AS v FROM word_lines),
s AS (SELECT line_id, v, regexp_replace(v, '[ \\t\\n\\x0B\\f\\r]+$', '') AS r FROM l)
SELECT line_id,
       CASE WHEN v = '' THEN [''] WHEN r = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(r, '[ \\t\\n\\x0B\\f\\r]') END AS ws_tokens,
       CAST(len(CASE WHEN v = '' THEN [''] WHEN r = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(r, '[ \\t\\n\\x0B\\f\\r]') END) AS INTEGER) AS ws_count,
       regexp_extract_all(v, '[A-Za-z0-9_]+') AS word_tokens,
       CAST(len(regexp_extract_all(v, '[A-Za-z0-9_]+')) AS INTEGER) AS word_count
FROM s
"""


def lines_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Write each line's value into the folder of its UTC arrival day, then read the folders back."""
    lines = read_table(spark, root, "word_lines")
    out = stable_dir(spark, "lines-by-day")
    sink_text_by_key(lines, utc_yyyymmdd("arrived_at"), "value", out, key_name="day")
    back = spark.read.option("lineSep", "\n").option("wholetext", "false").text(out)
    return back.select(F.col("day").cast("int").alias("day"), "value")


LINES_BY_DAY_SQL = """
SELECT CAST(strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS day, value FROM word_lines
"""


def hashed_term_features(spark: SparkSession, root: str, num_features: int = 20) -> DataFrame:
    """TF-IDF over 20 hashed buckets of each line's white-space tokens.

    Buckets are MurmurHash3 (x86, 32-bit, seed 42) of the token's UTF-8 bytes
    modulo 20; idf = ln((m + 1) / (df + 1)).  The document frequencies are one
    distributed aggregation; only the 20 weights reach the driver.
    """
    lines = read_table(spark, root, "word_lines").select("line_id", "value")
    tokens = Tokenizer(inputCol="value", outputCol="tokens").transform(lines)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tokens)
    model = IDF(inputCol="tf", outputCol="tfidf_v", minDocFreq=0).fit(tf)
    return model.transform(tf).select("line_id", vector_to_array("tfidf_v").alias("tfidf"))
