"""Spelling variants: words of a corpus that are one letter apart, grouped under their most frequent form.

Letters are dealt into ``GROUPS`` groups. How many letters of each group a word has
is its path in a trie: one level a group. A letter that is put in adds one to a
group, a lost one takes one away, and an exchanged one does both. So the words near
a word lie where the counts along the path exceed its own by one at most once, and
fall short by one at most once; branches beyond that budget aren't entered. Words
in the leaves that are reached are compared letter by letter.

The upper levels of the trie are the key by which Spark deals words to tasks: a word
goes to its own node, and as a question to every node within the budget. Nodes with
many words or questions are split.

Null and empty texts have no words. Rows that repeat count each time. An empty
table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"
GROUPS = 16
# Words in a part of the trie that are compared at once instead of going further down.
LEAF_WORDS = 16
# Characters compared at once.
CELLS = 4_000_000
# Words, and questions, that one task handles at once.
NODE_WORDS = 50_000
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


class Words:
    """Words of Latin letters with their bytes, lengths and letter counts by group, one row a group."""

    def __init__(self, words: list[str]):
        encoded = [w.encode("latin-1") for w in words]
        self.length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(encoded), np.uint8)
        cell = (self.letters - ord("a")) % GROUPS * np.int64(len(words)) + np.repeat(np.arange(len(words)), self.length)
        counts = np.bincount(cell, minlength=len(words) * GROUPS).reshape(GROUPS, -1)
        self.counts = np.minimum(counts, 127).astype(np.int8)  # beyond that, only the comparison of letters tells words apart
        # Three letters at each end, of which one end stays where another letter changes.
        self.ends = [np.where(self.length > 6, self._three(at), 0) for at in (self.start, self.start + self.length - 3)]

    def _three(self, at: np.ndarray) -> np.ndarray:
        return sum(self.letters.take(at + k, mode="clip").astype(np.int32) << 8 * k for k in range(3)) if len(at) else at


def common_ends(a: Words, i: np.ndarray, b: Words, j: np.ndarray, width: int) -> np.ndarray:
    """Letters that each pair of words, of at most ``width``, has in common from the left plus from the right."""
    total, column, shorter = 0, np.arange(width), np.minimum(a.length[i], b.length[j])[:, None]
    for left in (True, False):
        at = [w.start[k][:, None] + (column if left else w.length[k][:, None] - 1 - column) for w, k in ((a, i), (b, j))]
        differ = a.letters.take(at[0], mode="clip") != b.letters.take(at[1], mode="clip")
        differ |= column >= shorter
        total += np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return total


def one_apart(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one letter put in, left out or exchanged."""
    longer, result = np.maximum(a.length[i], b.length[j]), np.zeros(len(i), dtype=bool)
    order, at = np.argsort(-longer, kind="stable"), 0
    while at < len(order):
        width = int(longer[order[at]])
        some = order[at:at + max(1, CELLS // max(width, 1))]
        common = common_ends(a, i[some], b, j[some], width)
        result[some] = (common >= longer[some] - 1) & (common < 2 * longer[some])  # a word has twice its length in common with itself
        at += len(some)
    return result


def candidates(asked: Words, known: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an ``asked`` and a ``known`` word whose letter counts are within the budget, leaf by leaf."""
    order = np.lexsort(known.counts[::-1])
    levels = known.counts[:, order]
    everyone, unspent = np.arange(len(asked.length)), np.zeros(len(asked.length), bool)
    # Depth first: words from ``start`` to ``end`` share the counts above ``level``.
    waiting = [(0, len(order), 0, everyone, unspent, unspent)]
    while waiting:
        start, end, level, who, surplus, deficit = waiting.pop()
        if end - start <= LEAF_WORDS or level == GROUPS:
            apart = np.abs(levels[level:, None, start:end] - asked.counts[level:, who, None]).sum(axis=0, dtype=np.int16)
            i, j = np.nonzero(apart + (surplus.astype(np.int8) + deficit)[:, None] <= 2)
            yield who[i], order[start + j]
            continue
        values, own = levels[level, start:end], asked.counts[level, who]
        cuts = np.flatnonzero(np.diff(values)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(values)]):
            count = int(values[first])
            more, less = own == count - 1, own == count + 1
            stay = (own == count) | (more & ~surplus) | (less & ~deficit)
            if stay.any():
                waiting.append((start + first, start + last, level + 1, who[stay], (surplus | more)[stay], (deficit | less)[stay]))


def near_pairs(asked: Words, known: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an ``asked`` and a ``known`` word that are one letter apart."""
    def verified(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        i, j = (np.concatenate(parts) for parts in zip(*pairs))
        near = one_apart(asked, i, known, j)
        return i[near], j[near]

    held, size = [], 0
    for i, j in candidates(asked, known):
        alike = (np.abs(asked.length[i] - known.length[j]) <= 1) & (
            (asked.ends[0][i] == known.ends[0][j]) | (asked.ends[1][i] == known.ends[1][j]) | (np.minimum(asked.length[i], known.length[j]) <= 6))
        held.append((i[alike], j[alike]))
        size += len(held[-1][0])
        if size > CELLS // 16:
            yield verified(held)
            held, size = [], 0
    if held:
        yield verified(held)


def count_words(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word of at least ``min_letters``, added up over many texts."""
    long_words, counts = re.compile(f"{LETTERS}{{{min_letters},}}"), Counter()

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text").drop_null().to_pylist():
            counts.update(long_words.findall(lowered(text)))
            if len(counts) > COUNTED_WORDS:
                yield handed_on()
                counts.clear()
    yield handed_on()


def nodes_of(word: Column, levels: int) -> tuple[Column, Column]:
    """The node of a word in the upper ``levels`` of the trie, and all nodes that words near it may have.

    The counts are digits to base 16, carried over where a word has more: nodes
    that get the same number by that only share their tasks.
    """
    letters = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
    node = F.lit(0).cast("long")
    for level in range(levels):
        group = "".join(chr(c) for c in letters if (c - ord("a")) % GROUPS == level)
        node = node + (F.char_length(word) - F.char_length(F.translate(word, group, ""))) * F.lit(16 ** level)
    one = [0, *[16 ** level for level in range(levels)]]
    steps = sorted({more - less for more in one for less in one})
    return node, F.transform(F.array(*[F.lit(s).cast("long") for s in steps]), lambda step: node + step)


def compare_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Per asked word of a node: how many known words are near, and the most frequent of them."""
    known = rows[~rows["asked"]].sort_values(["n", "word"], ascending=[False, True])
    asked = rows[rows["asked"]]
    near, best = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), len(known))
    for i, j in near_pairs(Words(asked["word"].tolist()), Words(known["word"].tolist())):
        near += np.bincount(i, minlength=len(asked))
        np.minimum.at(best, i, j)
    some = near > 0
    form = known.iloc[best[some]]
    return pd.DataFrame({"word": asked["word"].to_numpy()[some], "n_near": near[some],
                         "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy()})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for every one of ``words`` (word, n; read twice) that has others near it.

    ``form`` is the near word with the largest ``n``, ties to the first in code point order.
    """
    levels = min(8, max(2, math.ceil(math.log(max(words.count(), 1) / NODE_WORDS * 2, 3))))
    own, reached = nodes_of(F.col("word"), levels)
    sent = (words.select("word", "n", F.lit(False).alias("asked"), own.alias("node"))
            .union(words.select("word", "n", F.lit(True), F.explode(reached))))
    parts = F.ceil(F.count_if("asked") / NODE_WORDS).alias("asked_parts"), F.ceil(F.count_if(~F.col("asked")) / NODE_WORDS).alias("known_parts")
    nodes = stored(sent.groupBy("node").agg(*parts).filter("known_parts > 0 AND asked_parts > 0"), "spelling-nodes")
    # Every part of a node's words meets every part of its questions.
    row, column = F.pmod(F.xxhash64("word"), "known_parts"), F.pmod(F.xxhash64("word"), "asked_parts")
    dealt = (sent.join(nodes, "node")
             .withColumn("known_part", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0).cast("long"), F.col("known_parts") - 1)).otherwise(F.array(row))))
             .withColumn("asked_part", F.explode(F.when(F.col("asked"), F.array(column)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("asked_parts") - 1)))))
    found = (dealt.select("node", "known_part", "asked_part", "word", "n", "asked").groupBy("node", "known_part", "asked_part")
             .applyInPandas(compare_words, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", "best.form_n"))


def follow_forms(forms: DataFrame, ratio: int) -> DataFrame:
    """(word, root) from ``forms`` (word, form, form_n), each form being ``ratio`` times as frequent as its word."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    longest = math.log(max(forms.agg(F.max("form_n")).first()[0] or 1, 1), ratio) + 1
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):  # each step doubles how far roots reach
        further = roots.select(F.col("word").alias("between"), F.col("root").alias("further"))
        roots = stored(roots.join(further, F.col("root") == F.col("between"), "left")
                       .select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of ``docs`` (text) with at least ``min_letters`` and ``min_count`` occurrences ``n``, and what it is a variant of.

    ``n_near`` counts the words one letter away. The most frequent of them is the
    word's ``form`` if it occurs at least ``ratio`` times as often, and ``root`` is
    where following forms ends.
    """
    counts = docs.select("text").mapInArrow(partial(count_words, min_letters=min_letters), "word string, n long")
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), "spelling-words")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"))
    found = stored(found, "spelling-forms")
    roots = follow_forms(found.filter(F.col("form").isNotNull()), ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
