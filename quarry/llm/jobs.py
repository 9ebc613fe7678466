"""Each operator of this package applied to the stored tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import stored
from quarry.llm.contamination import find_contamination
from quarry.llm.mixing import mix_sources, word_count
from quarry.llm.near_lines import label_lines
from quarry.llm.quality import judge_documents
from quarry.llm.repeats import remove_repeats
from quarry.llm.sharding import assign_shards
from quarry.llm.simhash import near_duplicates
from quarry.llm.site_style import extract_main_text
from quarry.llm.surrogates import replace_personal_data
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.toxicity import held_out, score_documents, train_on_labels
from quarry.sources.tables import read_table

SHARDS = 40


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat counts of each document, and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.select(
        "row.doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"],
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2 and 1 takes."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(stored(documents, "document-sizes"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document in a shuffle of the corpus into 40 shards of equal row counts."""
    documents = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(documents, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def passages_seen_before(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier document holds."""
    left = remove_repeats(read_table(spark, root, "documents"), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of lines that differ in two characters at most, and which line of each group to keep."""
    return label_lines(read_table(spark, root, "documents"))


def texts_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text with surrogates in place of personal data and secrets.

    The key comes from the setting ``quarry.surrogateKey``.  Set it to a secret of your own to get the same
    surrogates in every run; without it, each run draws a new key, which nobody can find out.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_personal_data(documents, spark.conf.get("quarry.surrogateKey", None) or secrets.token_hex(32))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page, without what surrounds the article."""
    texts = extract_main_text(read_table(spark, root, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, by a model trained on the labelled documents that are not held out."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_documents(documents, train_on_labels(documents, labels), ["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a passage of the benchmark, and the items they come from."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_offsets(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the files written for them.

    ``tokenizer`` is the path of a tokenizer that encodes words apart, by default one in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, root, "documents"), tokenizer, words_apart=True)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
