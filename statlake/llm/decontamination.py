"""Benchmark decontamination: where documents hold ``WINDOW_WORDS`` words in a row of a benchmark item.

Every run of that many consecutive words of an item is searched for; an item with
fewer words is one such window as a whole. Words are runs of letters and digits,
A-Z in lower case; characters outside ASCII count as letters. Each task numbers the
words of its documents, a shard of ``SHARD_BYTES`` at a time, and builds an FM-index
over them. Windows are looked up in it from their last word back, found ones are
located, and places that touch or overlap are merged into spans.

Null and empty texts have no words, and items without words are never found. Items
with the same id, null being '', count as one. Repeated documents each have their
own row; without items or documents nothing is found. A text longer than a shard is
a shard of its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.fmindex import FMIndex
from statlake.llm.words import find_words, folding, text_bytes

WINDOW_WORDS = 10
SHARD_BYTES = 8_000_000
# Benchmark text that is sent to all tasks at once.
PHRASE_CHARS = 20_000_000

FOLDS = folding(string.digits + string.ascii_lowercase)
SPAN = pa.struct([(name, pa.int32()) for name in ("first_word", "end_word", "begin", "end")])
FOUND = "n_words long, spans array<struct<first_word int, end_word int, begin int, end int>>, items array<string>"


@dataclass
class Phrases:
    """Distinct windows of benchmark items: rows of word numbers from 1, with zeros before short ones."""

    words: pa.Array
    windows: np.ndarray
    names: np.ndarray    # sorted item ids
    items: np.ndarray    # numbers of items, window after window
    starts: np.ndarray   # where the items of each window begin in ``items``


def phrases_of(ids: list[str], texts: list[str | None]) -> Phrases:
    starts, data = text_bytes(pa.array(texts, pa.large_string()))
    words, first, _ = find_words(starts, data, FOLDS)
    coded = words.dictionary_encode()
    numbers, n = coded.indices.to_numpy(zero_copy_only=False) + 1, np.diff(np.searchsorted(first, starts))
    names, of_text = np.unique(np.array(ids, dtype=object), return_inverse=True) if ids else (np.empty(0, object), np.empty(0, int))
    per_text = np.where(n > 0, np.maximum(n - WINDOW_WORDS + 1, 1), 0)
    item = np.repeat(of_text, per_text)
    start = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text - (np.cumsum(n) - n), per_text)
    length = np.repeat(np.minimum(n, WINDOW_WORDS), per_text)
    place = np.arange(WINDOW_WORDS) - (WINDOW_WORDS - length[:, None])
    windows = np.where(place >= 0, np.append(numbers, 0)[np.maximum(place, 0) + start[:, None]], 0) if len(start) else np.empty((0, WINDOW_WORDS), int)
    distinct, window = np.unique(windows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([window.reshape(-1), item]), axis=1)
    return Phrases(coded.dictionary, distinct, names, pairs[1], np.searchsorted(pairs[0], np.arange(len(distinct) + 1)))


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range of each."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of] + starts[of], of


def lists(values: pa.Array, of_text: np.ndarray, n_texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(of_text, np.arange(n_texts + 1)).astype(np.int32), values)


def search_shard(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None = None) -> pa.StructArray:
    """Per text its number of words, merged spans and items found; ``earlier`` has what other phrases found in the same texts."""
    starts, data = text_bytes(texts)
    words, begins, ends = find_words(starts, data, FOLDS)
    first_word = np.searchsorted(begins, starts)
    coded = words.dictionary_encode()
    known = pc.index_in(phrases.words, value_set=coded.dictionary).fill_null(-1).to_numpy(zero_copy_only=False) + 1
    numbered = np.append(0, known)[phrases.windows]
    possible = np.flatnonzero(((numbered > 0) | (phrases.windows == 0)).all(axis=1))

    symbols = np.zeros(len(words) + len(texts), dtype=np.int64)  # one more for the end of each text
    of_word = np.repeat(np.arange(len(texts)), np.diff(first_word))
    symbols[np.arange(len(words)) + of_word] = coded.indices.to_numpy(zero_copy_only=False) + 1
    hit_start, hit_end, pairs = np.empty(0, int), np.empty(0, int), np.empty((2, 0), int)
    if len(possible) and len(words):
        index = FMIndex(symbols, len(coded.dictionary) + 1)
        first_row, end_row = index.find(numbered[possible])
        rows, of = spread(first_row, np.maximum(first_row, end_row))
        place, window = index.locate(rows), possible[of]
        text = np.searchsorted(first_word[:-1] + np.arange(len(texts)), place, side="right") - 1
        hit_start = place - text
        hit_end = hit_start + np.count_nonzero(phrases.windows[window], axis=1)
        item, of = spread(phrases.starts[window], phrases.starts[window + 1])
        pairs = np.unique(np.stack([text[of], phrases.items[item]]), axis=1)
    names = pa.array(phrases.names[pairs[1]], pa.string())
    items = lists(names, pairs[0], len(texts))
    if earlier is not None:
        spans, base = earlier.field("spans"), first_word[pc.list_parent_indices(earlier.field("spans")).to_numpy(zero_copy_only=False)]
        hit_start = np.concatenate([hit_start, spans.flatten().field("first_word").to_numpy(zero_copy_only=False) + base])
        hit_end = np.concatenate([hit_end, spans.flatten().field("end_word").to_numpy(zero_copy_only=False) + base])
        items = pa.array([sorted({*a, *b}) for a, b in zip(items.to_pylist(), earlier.field("items").to_pylist())], pa.list_(pa.string()))

    change = np.bincount(hit_start, minlength=len(words) + 1) - np.bincount(hit_end, minlength=len(words) + 1)
    hit = np.cumsum(change)[:-1] > 0
    left, right = np.append(True, ~hit[:-1]) if len(hit) else hit, np.append(~hit[1:], True) if len(hit) else hit
    border = first_word[(first_word > 0) & (first_word < len(words))]
    left[border], right[border - 1] = True, True
    span_first, span_last = np.flatnonzero(hit & left), np.flatnonzero(hit & right)
    text = of_word[span_first]
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)) if len(span_first) else np.zeros(len(data) + 1, np.int32)
    columns = [span_first - first_word[text], span_last + 1 - first_word[text],
               chars[begins[span_first]] - chars[starts[text]], chars[ends[span_last]] - chars[starts[text]]]
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], fields=list(SPAN))
    return pa.StructArray.from_arrays([pa.array(np.diff(first_word), pa.int64()), lists(spans, text, len(texts)), items],
                                      ["n_words", "spans", "items"])


def shards(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about ``SHARD_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SHARD_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield slice(start, end)


def finder(phrases: Broadcast):
    """A column function that searches texts for one block of phrases; its second argument is what earlier blocks found."""
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        none = earlier.type == pa.null()
        return pa.concat_arrays([search_shard(texts[s], phrases.value, None if none else earlier[s]) for s in shards(texts)])

    return find


def find_items(text: Column, benchmark: DataFrame) -> Column:
    """``n_words``, ``spans`` (in words and in characters, from 0, ends left out) and ``items`` of ``benchmark`` (item_id, text) in ``text``.

    The items are collected in blocks of about ``PHRASE_CHARS`` characters, and each
    block is searched for in turn, so that what a task is sent has a bound.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // PHRASE_CHARS + 1
    found = F.lit(None)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = benchmark.sparkSession.sparkContext.broadcast(phrases_of([r.id for r in rows], [r.text for r in rows]))
        found = finder(phrases)(text, found)
    return found


def text_outside(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans``."""
    def piece(i: Column) -> Column:
        begin = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        end = F.coalesce(F.get(spans, i)["begin"], F.char_length(text))
        return F.substring(text, begin + 1, end - begin)

    return F.when(F.size(spans) > 0, F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "")).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` (text and more) as ``document``, with what ``find_items`` returns and the ``text`` that is left."""
    found = docs.select(F.struct("*").alias("document"), find_items(F.col("text"), benchmark).alias("found"))
    return found.select("document", "found.*", text_outside(F.col("document.text"), F.col("found.spans")).alias("text"))
