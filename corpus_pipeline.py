"""A training corpus from raw documents: five stages, each written as Parquet and read again by the next.

1. Language ID drops documents in no known language.
2. Line dedup removes passages of lines that an earlier document holds.
3. SimHash dedup keeps one document of each group of near copies.
4. Source mixing puts the documents in an order that keeps target weights.
5. BPE encoding turns each text into token ids.

The first four return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import bpe, language, lines, mixing, simhash
from statlake.llm.queries import short_batches, tokenizer_file
from statlake.session import work_dir
from statlake.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose predicted language isn't rejected; trained on a sample of ``docs`` itself."""
    short_batches(spark)
    model = language.train_on(docs)
    found = docs.select(F.struct("*").alias("document"), language.identify(F.col("text"), model).alias("found"))
    return found.filter(~F.col("found.rejected")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without repeated passages of lines; ``n_chars`` follows where it is given."""
    deduped = lines.dedup_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return deduped.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of fingerprints within three bits; rows equal in ``doc_id`` and text count once."""
    short_batches(spark)
    keep = simhash.group_near_copies(docs).filter("stays").select(F.col("doc_id").alias("id"), F.col("version").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("version"))
    kept = rows.join(keep, F.col("document.doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("kept")))
    return kept.groupBy("id", "version").agg(F.first("document").alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: file after file, and row after row within a file."""
    return mixing.mix_sources(docs).orderBy("frame", "slot", "cell", "place").select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and token ``ids`` of every document, in the order given."""
    short_batches(spark)
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of the ``documents`` table under ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
