"""Line dedup: remove passages that stand in an earlier place already.

Texts are cut after every line end and every sentence. Every three consecutive
pieces form a window, blank ones left aside; a text with fewer has one window as a
whole. Of a window that occurs more than once, the place with the smallest
``doc_id``, and there the first, stays; pieces covered by any other occurrence go,
with blank ones between them. Each removed piece still stands at an earlier place.
Short pieces that many documents share, such as headings, stay where their
neighbours differ.

Null and empty texts stay as they are. Rows equal in ``doc_id`` and text count as
one document and come out alike. Pieces are compared without the white space around
them. A text that loses pieces also loses white space at its end, and NUL characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import stored

WINDOW_PIECES = 3
PIECE_ENDS = [". ", "! ", "? ", "\n", "。", "！", "？"]
SPACES = " \t\r\n"


def pieces_of(text: Column) -> Column:
    """A text cut after each line and sentence; put together again, the pieces are the text."""
    return F.split(reduce(lambda t, end: F.replace(t, F.lit(end), F.lit(end + "\0")), PIECE_ENDS, text), "\0")


def windows_of(written: str) -> Column:
    """An array of (hash, check, start, end) over a column of (at, piece) arrays."""
    def window(first: Column, i: Column) -> Column:
        parts = [F.get(written, i + k)["piece"] for k in range(WINDOW_PIECES)]
        last = F.get(written, F.least(i + WINDOW_PIECES, F.size(written)) - 1)
        return F.struct(F.xxhash64(*parts).alias("hash"), F.hash(*parts).alias("check"), first["at"].alias("start"), last["at"].alias("end"))

    n_windows = F.greatest(F.size(written) - WINDOW_PIECES + 1, F.lit(1))
    return F.transform(F.slice(written, 1, n_windows), window)


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """(of_id, of_version, gone): the numbers of the pieces to remove from each text of ``docs`` that has any."""
    pieces = F.transform(pieces_of(F.col("text")), lambda piece, i: F.struct(i.alias("at"), F.trim(piece, F.lit(SPACES)).alias("piece")))
    found = stored(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.filter(pieces, lambda x: x["piece"] != "").alias("written"))
                   .select("id", "version", F.explode(windows_of("written")).alias("window")).select("id", "version", "window.*"), "text-windows")
    repeated = found.groupBy("hash", "check").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("places")).filter("places > 1").drop("places")
    # Both sides of the join are read from files, so that Spark can broadcast the smaller or split a frequent window.
    places = found.join(stored(repeated, "repeated-windows"), ["hash", "check"]).repartition("id")
    within = Window.partitionBy("id", "hash", "check").orderBy("version", "start")
    later = places.withColumn("nth", F.dense_rank().over(within)).filter((F.col("nth") > 1) | ~F.col("id").eqNullSafe(F.col("first_id")))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end"))))
    return later.groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version")).agg(covered.alias("gone"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text and more) as ``document``, with its ``text`` after removal and the number of pieces that went (``n_removed``)."""
    gone = stored(repeated_pieces(docs), "repeated-pieces")
    texts = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    joined = texts.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    cut = joined.select("document", "gone", F.when(F.col("gone").isNotNull(), pieces_of(F.col("document.text"))).alias("pieces"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("gone"))
    left = F.rtrim(F.array_join(F.transform(stay, lambda i: F.get("pieces", i)), ""), F.lit(SPACES))
    return cut.select("document", F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(left).alias("text"),
                      F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
