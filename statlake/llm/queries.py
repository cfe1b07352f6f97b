"""Jobs over whole tables: each takes a session and the folder with ``<table>.parquet``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import bpe, decontamination, divergence, language, lines, mixing, neighbours, simhash, tokens
from statlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def short_batches(spark: SparkSession) -> None:
    """Hand Python workers 1,000 documents at a time: long texts have to fit beside the executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2,048 tokens."""
    short_batches(spark)
    return tokens.token_counts(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def run_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    short_batches(spark)
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(read_table(spark, base, "documents"), file)
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), file))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_source_mixing(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in a mix that raises small sources, by the square root of their size."""
    mixed = mixing.mix_sources(read_table(spark, base, "documents"))
    return mixed.select("document.doc_id", "source", "frame", "slot", "block", "cell", "place")


def run_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without passages of lines that an earlier place holds."""
    return lines.dedup_lines(read_table(spark, base, "documents")).select("document.doc_id", "text", "n_removed")


def run_language_id(spark: SparkSession, base: str) -> DataFrame:
    """Every document's predicted language."""
    short_batches(spark)
    return language.predict_languages(read_table(spark, base, "documents"))


def run_near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash and group of near copies."""
    short_batches(spark)
    return simhash.near_copy_groups(read_table(spark, base, "documents"))


def run_nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest of every fiftieth embedding."""
    return neighbours.nearest_embeddings(read_table(spark, base, "embeddings"))


def run_benchmark_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which items."""
    short_batches(spark)
    found = decontamination.decontaminate(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def run_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms set each of them off."""
    short_batches(spark)
    return divergence.divergence(read_table(spark, base, "documents"))
