"""WARC archives and a fixity audit that finds damaged records in a replica.

Records are hashed, and hash trees laid over them by offset: a leaf covers the
records that begin in one range of ``SPAN`` bytes of an archive, a node above it
``FANOUT`` neighbouring ranges. Two replicas are compared from the roots down; only
below nodes that differ are further hashes compared, and only in leaves that
differ are single records. Ranges keep tasks small however large an archive is.

A record of one replica only is ``missing`` or ``added``, one with other bytes
``changed``. Null records count as empty, null archives as an archive of their own;
records that repeat at one offset are compared as a set. Empty replicas have no roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import checkpointed

SPAN = 1 << 20
FANOUT = 16
PAGES_IN_ARCHIVE = 1_000


def warc_records(pages: DataFrame, crawled: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """(archive, offset, record): WARC 1.1 resource records of ``pages`` (page_id, url, html), about a thousand an archive.

    Null urls and pages count as empty.
    """
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    name = F.regexp_replace(F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), url, html)),
                            "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    fields = {"WARC-Type": F.lit("resource"), "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), name, F.lit(">")),
              "WARC-Date": F.lit(crawled), "WARC-Target-URI": url, "Content-Type": F.lit("text/html; charset=utf-8"),
              "Content-Length": F.octet_length(html).cast("string")}
    header = F.concat(F.lit("WARC/1.1\r\n"), *[part for k, v in fields.items() for part in (F.lit(f"{k}: "), v, F.lit("\r\n"))])
    archives = pages.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / PAGES_IN_ARCHIVE)).alias("archives"))
    records = (pages.join(F.broadcast(archives))  # one row
               .select(F.pmod(F.xxhash64("page_id", "url"), "archives").alias("archive"), "page_id",
                       F.concat(header, F.lit("\r\n"), html, F.lit("\r\n\r\n")).alias("record")))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, 0)
    size = F.octet_length("record").cast("long")
    return records.select("archive", (F.sum(size).over(before) - size).alias("offset"), "record")


def digests(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) of (archive, offset, record)."""
    return records.select("archive", "offset", F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"))


def parents(level: DataFrame, place: Column) -> DataFrame:
    """Nodes (archive, node, digest) over the rows of ``level`` that ``place`` puts under one node, in order."""
    ordered = F.sort_array(F.collect_list(F.struct("node", "digest")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["node"].cast("string"), x["digest"])), ",")
    return level.groupBy("archive", place.alias("parent")).agg(F.sha2(text, 256).alias("digest")).withColumnRenamed("parent", "node")


def hash_trees(records: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the trees over ``records`` (archive, offset, digest), leaves first."""
    trees = [checkpointed(parents(records.withColumnRenamed("offset", "node"), F.floor(F.col("node") / SPAN)))]
    for _ in range(levels - 1):
        trees.append(parents(trees[-1], F.floor(F.col("node") / FANOUT)))
    return trees


def differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(archive, node, ours, theirs) where digests differ or one side has none."""
    left = ours.select(F.col("archive").alias("a"), F.col("node").alias("n"), F.col("digest").alias("ours"))
    right = theirs.select("archive", "node", F.col("digest").alias("theirs"))
    joined = left.join(right, F.col("a").eqNullSafe(F.col("archive")) & (F.col("n") == F.col("node")), "full")
    return joined.filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        F.coalesce("a", "archive").alias("archive"), F.coalesce("n", "node").alias("node"), "ours", "theirs")


def below(level: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The rows of ``level`` under ``nodes``, each of which covers ``width`` places."""
    above = nodes.select(F.col("archive").alias("of_archive"), F.col("node").alias("of_node"))
    return level.join(above, F.col("archive").eqNullSafe(F.col("of_archive")) & (F.floor(F.col("node") / width) == F.col("of_node")), "left_semi")


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, problem, expected, found): every record in which ``replica`` departs from ``original``.

    Both hold (archive, offset, record).
    """
    sides = [checkpointed(digests(side)) for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 1
    while last // SPAN >= FANOUT ** (levels - 1):
        levels += 1
    ours, theirs = (hash_trees(side, levels) for side in sides)
    wrong = differing(ours[-1], theirs[-1])
    for level in range(levels - 2, -1, -1):
        wrong = differing(below(ours[level], wrong, FANOUT), below(theirs[level], wrong, FANOUT))
    wrong = checkpointed(wrong)
    records = [below(side.withColumnRenamed("offset", "node"), wrong, SPAN) for side in sides]
    at_offset = [side.groupBy("archive", "node").agg(F.array_join(F.sort_array(F.collect_set("digest")), ",").alias("digest")) for side in records]
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing(*at_offset).select("archive", F.col("node").alias("offset"), problem.alias("problem"),
                                        F.col("ours").alias("expected"), F.col("theirs").alias("found"))
