"""Mixing sources to target weights: an order of all documents in which every source keeps its share.

The documents of a source are dealt into blocks of about ``block_chars``
characters, and each block of the mix takes one slot. The target is a flow in
which all sources that have blocks left run at once, each at its exact weight
among them. A block may take a slot from the one in which the flow begins it, and
is due by the one in which the flow ends it. Of the blocks that may start, the one
due first takes the next slot, which keeps all of them in time: at every slot, each
source has had its target number of blocks to within less than one. A source that
has run out leaves its slots to the others, so no document is dropped or repeated.

Null is a source of its own; null and empty texts weigh one character. Rows that
repeat are placed each on its own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import stored

CELL_ROWS = 4_096
# Part of a slot by which rounding may move a time of the flow.
ROUNDING = 1e-6


def flow_times(weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Source, number, first slot and due slot of every block, source after source."""
    # A source's block j flows while every source's blocks in proportion to its weight are between j and j + 1 of this one's.
    ends = blocks / weights
    by_end = np.argsort(ends, kind="stable")
    finished = np.concatenate([[0], np.cumsum(blocks[by_end])])
    running = np.concatenate([np.cumsum(weights[by_end][::-1])[::-1], [0]])

    def slots_at(level: np.ndarray) -> np.ndarray:
        done = np.searchsorted(ends[by_end], level, side="left")
        return finished[done] + level * running[done]

    source = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (source, number, np.floor(slots_at(number / weights[source]) + ROUNDING).astype(np.int64),
            np.ceil(slots_at((number + 1) / weights[source]) - ROUNDING).astype(np.int64))


def slots_by_deadline(weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source and number of the block in each slot; ties go to the earlier source."""
    source, number, first, due = flow_times(weights, blocks)
    coming, waiting, taken, at = np.argsort(first, kind="stable"), [], np.empty(len(source), dtype=np.int64), 0
    for slot in range(len(source)):
        while at < len(coming) and (first[coming[at]] <= slot or not waiting):
            heapq.heappush(waiting, (due[coming[at]], coming[at]))
            at += 1
        taken[slot] = heapq.heappop(waiting)[1]
    return source[taken], number[taken]


def schedule(sizes: DataFrame, weights: dict[str | None, float] | None, exponent: float) -> DataFrame:
    """(origin, of_number, at): the slot of every block, for ``sizes`` (source, chars, blocks).

    ``weights`` are relative; sources it leaves out weigh 1. Without it, a source
    weighs its characters to the power of ``exponent``: under 1 raises small sources.
    Worked out on the driver, with a row for each block, not for each document.
    """
    sources = sizes.orderBy("source").collect()
    weight = [r.chars ** exponent if weights is None else weights.get(r.source, 1) for r in sources]
    # A source without weight comes after all others.
    weight = np.maximum(np.array(weight, dtype=float), 1e-12 * max(weight, default=1) or 1)
    source, number = slots_by_deadline(weight, np.array([r.blocks for r in sources], dtype=np.int64))
    names = np.array([r.source for r in sources], dtype=object)
    slots = pd.DataFrame({"origin": names[source], "of_number": number, "at": np.arange(len(source))})
    return sizes.sparkSession.createDataFrame(slots, f"origin {dict(sizes.dtypes)['source']}, of_number long, at long")


def blocks_of(docs: DataFrame, block_chars: int) -> DataFrame:
    """Each row as ``document``, with the number of its block within its source, in an order that hashing shuffles.

    A source is first dealt into cells of about ``CELL_ROWS`` documents, so that
    running totals are taken within cells and then over cells; no task sorts a
    whole source.
    """
    chars = F.greatest(F.lit(1), F.coalesce(F.char_length("text"), F.lit(0))).cast("long")
    keyed = docs.select(F.struct("*").alias("document"), "source", chars.alias("chars"),
                        F.xxhash64("doc_id", "text").alias("shuffled"))
    sizes = stored(keyed.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("cells")), "source-cells")
    celled = (keyed.withColumnRenamed("source", "origin").join(sizes, F.col("origin").eqNullSafe(F.col("source")))
              .withColumn("cell", F.pmod("shuffled", "cells")).drop("origin", "cells"))
    totals = celled.groupBy("source", "cell").agg(F.sum("chars").alias("cell_chars"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(totals.select(F.col("source").alias("origin"), F.col("cell").alias("in_cell"),
                                   F.coalesce(F.sum("cell_chars").over(before), F.lit(0)).alias("offset")), "cell-offsets")
    within = Window.partitionBy("source", "cell").orderBy("shuffled", "document.doc_id")
    running = celled.withColumns({
        "start": F.sum("chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"),
        "place": F.row_number().over(within)})
    return (running.join(offsets, F.col("source").eqNullSafe(F.col("origin")) & (F.col("cell") == F.col("in_cell")))
            .withColumn("number", F.floor((F.col("offset") + F.col("start")) / block_chars))
            .drop("origin", "in_cell", "offset", "start", "shuffled"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5,
                shares: int = 200, block_chars: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and more), each as ``document``, with their place in the mix.

    Sorting by (frame, slot, cell, place) gives the mix; a frame is a run of
    ``shares`` slots, and ``block`` counts a source's blocks. A document belongs to
    the block in which it begins; one longer than a block leaves the blocks that it
    fills empty.
    """
    blocks = blocks_of(docs, block_chars)
    sizes = blocks.groupBy("source").agg(F.sum("chars").alias("chars"), (F.max("number") + 1).alias("blocks"))
    slots = stored(schedule(sizes, weights, exponent), "slots")
    return (blocks.join(slots, F.col("source").eqNullSafe(F.col("origin")) & (F.col("number") == F.col("of_number")))
            .withColumns({"frame": F.floor(F.col("at") / shares).cast("int"), "slot": (F.col("at") % shares).cast("int"),
                          "block": F.col("number").cast("int")})
            .drop("origin", "of_number", "at", "number", "chars"))
