"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Copies share a fingerprint, so each distinct one is linked once. Fingerprints
within ``distance`` bits agree on at least one of ``distance + 1`` blocks of
bits; each is sent to its value of every block. What meets there is sorted by
Gray rank, so that neighbours share most bits, and a tree is laid over the
order. A node holds the bits that all below it share and its parent doesn't
have yet. A search adds up differences on the way down and leaves a node as soon
as they exceed the distance; it links to a node as a whole when nothing below
can exceed it.

Texts without words, null and empty ones included, have fingerprint zero and are
linked like any other. Rows equal in ``doc_id`` and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.components import components
from statlake.session import checkpointed

SEED = 42
FANOUT = 8
QUERIES_AT_ONCE = 8_192


def fingerprint_of(text: str, shingle: int) -> int:
    """Majority of each bit over the hashes of all runs of ``shingle`` words, repeats included."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space divides
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of ``text`` as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle) for t in texts], dtype="int64")

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Search tree over fingerprints that are sorted by bucket and Gray rank; each bucket has a root."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        owner = np.unique(buckets, return_inverse=True)[1]
        every, some = codes.copy(), codes.copy()  # bits set in all members, and in any
        self.levels: list[tuple] = []
        first_leaf, last_leaf = np.arange(len(codes)), np.arange(len(codes))
        child_starts = None
        while True:
            shared = ~(every ^ some)
            self.levels.append([every & shared, shared, first_leaf, last_leaf, child_starts])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(starts) == len(owner):
                break
            within = np.arange(len(owner)) - np.repeat(starts, np.diff(starts, append=len(owner)))
            heads = np.flatnonzero(within % FANOUT == 0)
            every, some = np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads)
            first_leaf, last_leaf = first_leaf[heads], np.append(first_leaf[heads[1:]], len(codes)) - 1
            owner, child_starts = owner[heads], np.append(heads, len(within))
        self.root = owner[np.searchsorted(first_leaf, np.arange(len(codes)), side="right") - 1]
        self.codes = codes

    def near(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) of positions that connect each query to all within ``distance`` behind it."""
        at, node, apart = queries, self.root[queries], np.zeros(len(queries), dtype=np.int64)
        known = np.zeros(len(queries), dtype=np.uint64)
        found = []
        for pattern, shared, first, last, children in reversed(self.levels):
            codes = self.codes[at]
            apart = apart + np.bitwise_count((codes ^ pattern[node]) & shared[node] & ~known)
            known = shared[node]
            live = (apart <= distance) & (last[node] > at)
            whole = live & (first[node] > at) & (apart + np.bitwise_count(~known) <= distance)
            found.append((at[whole], first[node[whole]]))
            live &= ~whole
            at, node, apart, known = at[live], node[live], apart[live], known[live]
            if children is None or not len(at):
                break
            counts = children[node + 1] - children[node]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at, apart, known, node = (np.repeat(x, counts) for x in (at, apart, known, children[node]))
            node = node + within
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` (position to smallest known position of its group) after linking ``a`` to ``b``."""
    while len(a):
        x, y = groups[a], groups[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(higher := groups[groups], groups):
            groups = higher
    return groups


def links(codes: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all ``codes`` (code) within ``distance`` bits, at most one per code and block."""
    edges = np.linspace(0, 64, distance + 2).astype(int)
    values = [F.shiftrightunsigned("code", int(low)).bitwiseAND(F.lit((1 << int(high - low)) - 1))
              for low, high in zip(edges[:-1], edges[1:], strict=True)]
    sent = codes.select("code", F.posexplode(F.array(*values)).alias("block", "value")).repartition("block", "value")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["value"].to_numpy() * (distance + 1) + b["block"].to_numpy(), b["code"].to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        buckets, found = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((gray_rank(found), buckets))
        tree = GrayTree(buckets[order], found[order])
        groups = np.arange(len(found))
        for start in range(0, len(found), QUERIES_AT_ONCE):
            groups = join_groups(groups, *tree.near(np.arange(start, min(len(found), start + QUERIES_AT_ONCE)), distance))
        moved = np.flatnonzero(groups != np.arange(len(found)))
        yield pd.DataFrame({"a": tree.codes[moved].view(np.int64), "b": tree.codes[groups[moved]].view(np.int64)})

    return sent.mapInPandas(linked, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints within ``distance`` bits, directly or through others.

    Returns doc_id, version (a hash of the text), code (the fingerprint),
    component_id (the group's smallest ``doc_id``; null if it has none) and stays
    (true for one document of the group, which has that ``doc_id``).
    """
    coded = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("version"), fingerprint(F.col("text"), shingle).alias("code")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    codes = checkpointed(coded.groupBy("code").agg(F.min(order).alias("first")))
    roots = components(links(codes.select("code"), distance))
    linked = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    groups = checkpointed(linked.select("code", "root").join(firsts, "root").select("code", "first"))
    return coded.join(groups, "code").select(
        "doc_id", "version", "code", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))).alias("stays"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id`` of every document."""
    return group_near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
