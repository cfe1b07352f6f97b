"""Source divergence audit: how differently the sources of a language use its terms.

Terms are runs of letters, A-Z in lower case; characters outside ASCII count as
letters. Tasks count them by sorting. A term of up to 8 or 16 bytes is one or two
64-bit numbers, sorted 16 bits at a time; longer ones are sorted as bytes, in
buckets of similar length. Each sort leaves equal terms in the order of their
groups and documents, so one pass over the runs gives occurrences and documents.
Only these counts are shuffled.

A language keeps the terms that at least ``min_docs`` of its documents hold. Each
group of documents with one language and source gives every kept term a smoothed
share of its occurrences, in billionths and rounded down, so all results are exact.

Null language, source and text read as ''. Groups without any term count too.
Repeated rows are documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.words import find_words, folding, text_bytes
from statlake.session import stored

MIN_DOCS = 30
SMOOTHING = 5
BILLION = 1_000_000_000
# Text whose terms a task sorts at once.
SHARD_BYTES = 6_000_000
# Terms times sources of one language that a task compares at once.
CELLS_IN_BLOCK = 200_000

FOLDS = folding(string.ascii_lowercase)
COUNTS = "lang string, source string, term string, n long, docs long"


def packed(data: np.ndarray, offsets: np.ndarray, which: np.ndarray, width: int) -> np.ndarray:
    """The bytes of some terms, each in a row of ``width`` with zeros after shorter ones."""
    sizes = offsets[which + 1] - offsets[which]
    rows = np.zeros((len(which), width), dtype=np.uint8)
    inside = np.arange(width) < sizes[:, None]
    ends = np.cumsum(sizes)
    rows[inside] = data[np.arange(ends[-1], dtype=np.int32) + np.repeat((offsets[which] - ends + sizes).astype(np.int32), sizes)]
    return rows


def radix_order(numbers: np.ndarray) -> np.ndarray:
    """A stable order of rows of unsigned numbers, the last column and its lowest 16 bits first."""
    order = np.arange(len(numbers))
    for column in reversed(range(numbers.shape[1])):
        for digit in range(4):
            part = (numbers[:, column] >> np.uint64(16 * digit)).astype(np.uint16)
            if part.any():  # numpy sorts 16-bit numbers by radix
                order = order[np.argsort(part[order], kind="stable")]
    return order


def sorted_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of terms by length: their numbers with equal terms side by side, and where a new term begins."""
    sizes = np.diff(offsets)
    width, longest = 8, int(sizes.max(initial=0))
    while width < 2 * longest or width == 8:
        which = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 8 else 0)))
        if len(which):
            rows = packed(data, offsets, which, width)
            if width <= 16:
                numbers = rows.view(">u8").astype(np.uint64)
                order = radix_order(numbers)
                new = (numbers[order[1:]] != numbers[order[:-1]]).any(axis=1)
            else:
                texts = rows.view(f"S{width}").reshape(-1)
                order = np.argsort(texts, kind="stable")
                new = texts[order[1:]] != texts[order[:-1]]
            yield which[order], np.append(True, new)
        width *= 2


def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until their texts reach ``SHARD_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source of a shard; the term '' stands for the group itself."""
    for shard in in_shards(batches):
        lang, source = (shard.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        by_group = np.argsort(group, kind="stable")
        group = group[by_group]
        starts, data = text_bytes(shard.column("text").combine_chunks().take(pa.array(by_group)))
        terms, begins, _ = find_words(starts, data, FOLDS)
        of_term = np.repeat(np.arange(len(by_group)), np.diff(np.searchsorted(begins, starts)))
        offsets, letters = text_bytes(terms)
        groups = np.unique(group)
        found = [(np.full(len(groups), -1), groups, np.zeros(len(groups), int), np.zeros(len(groups), int))]
        for which, new_term in sorted_runs(letters, offsets):
            doc = of_term[which]
            new_group = new_term | np.append(True, group[doc[1:]] != group[doc[:-1]])
            new_doc = new_term | np.append(True, doc[1:] != doc[:-1])
            first = np.flatnonzero(new_group)
            found.append((which[first], group[doc[first]], np.diff(np.append(first, len(which))), np.add.reduceat(new_doc, first, dtype=np.int64)))
        term, group, n, docs = (np.concatenate(parts) for parts in zip(*found))
        names = terms.take(pa.array(term, mask=term < 0)).fill_null(b"").cast(pa.large_string()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
             names, pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n) of the terms that each language keeps, and a row with the term '' for every group."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks have added up their terms, so they are dealt by language and term at once, for both steps that follow.
    counts = texts.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return by_source.withColumn("in_lang", in_lang).filter((F.col("in_lang") >= min_docs) | (F.col("term") == "")).drop("docs", "in_lang")


def share(n: str, total: str) -> Column:
    """Smoothed share of ``n`` of ``total`` occurrences, in billionths; ``terms`` is how many the language keeps."""
    part = F.expr(f"({BILLION} * CAST({n} + {SMOOTHING} AS DECIMAL(20, 0))) div ({total} + {SMOOTHING} * terms)")
    return F.when(F.col("terms") > 0, part + 1).otherwise(0)


def compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences between all sources of a language over some of its terms; rows with the term '' hold the share of absent ones."""
    absent = rows[rows["term"] == ""].sort_values("source")
    given = rows[rows["term"] != ""]
    term, terms = pd.factorize(given["term"])
    shares = np.repeat(absent["share"].to_numpy()[:, None], len(terms), axis=1)
    shares[np.searchsorted(absent["source"].to_numpy(), given["source"].to_numpy()), term] = given["share"]
    names = absent["source"].to_numpy()
    return pd.concat([pd.DataFrame({"lang": rows["lang"].iloc[0], "source": name, "item": names, "value": np.abs(shares - own).sum(axis=1)})[names != name]
                      for name, own in zip(names, shares)])


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 50) -> DataFrame:
    """How far each source (of ``docs``: lang, source, text) is from the others of its language, and by which terms.

    Part ``pair`` has each other source with the summed difference of all shares;
    part ``term`` the ``top_terms`` terms that the source uses more than its
    language as a whole, with the difference. ``rank`` runs from the largest
    ``value``, ties by ``item``.
    """
    kept = stored(kept_terms(docs, min_docs), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct(F.nullif("term", F.lit(""))).alias("terms"),
                                     F.count_if(F.col("term") == "").alias("sources"))
    totals = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"), "source-totals")
    shares = kept.join(totals, ["lang", "source"]).withColumn("share", share("n", "total"))

    blocks = F.ceil(F.col("terms") * F.col("sources") / CELLS_IN_BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("term"), F.greatest(blocks, F.lit(1))).cast("int"))
    every = F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)
    dealt = shares.withColumn("block", F.explode(F.when(F.col("term") == "", every).otherwise(own)))
    pairs = (dealt.select("lang", "block", "source", "term", "share").groupBy("lang", "block")
             .applyInPandas(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    terms = (shares.withColumn("in_lang", in_lang).withColumn("value", F.col("share") - share("in_lang", "lang_total"))
             .filter((F.col("term") != "") & (F.col("n") > 0) & (F.col("value") > 0)).withColumnRenamed("term", "item"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(terms, "term").filter(F.col("rank") <= top_terms))
