"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are scaled to unit length. A table projects them on ``projections``
Gaussian directions, orthogonal to each other, and cuts each projection into
intervals of ``width``; a bucket is one combination of intervals. The projection
of a neighbour at cosine ``c`` is normally distributed around ``c`` times the
query's own, which gives the chance that a bucket holds it. A query visits
buckets in falling order of that chance until the tables together reach the
``success`` wanted. ``c`` is measured on a bounded sample. Candidates of all
tables are scored exactly in double precision.

Buckets are cut into blocks of rows and queries into blocks of their own, so
that no task holds a frequent vector's whole bucket. Queries from one bucket or from buckets
beside each other share a block, as they visit much the same buckets, and a bucket's rows are
sent only to blocks of queries that visit it. The fewer the neighbours stand out
from other vectors, the more buckets are visited.

Vectors that are null, zero or of another length than most, or that hold null or
non-finite values, take no part. Rows equal in id and vector count once; different
vectors of one id are neighbours of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import checkpointed

ROWS_IN_BLOCK = 8_192
QUERIES_IN_BLOCK = 8_192
SAMPLE_ROWS = 2_000
ROUNDING = 1e-12


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal values wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Tables:
    """Hash tables over unit vectors."""

    directions: np.ndarray  # table, dimension, projection
    shifts: np.ndarray  # table, projection
    width: float

    @classmethod
    def draw(cls, dimensions: int, tables: int, projections: int, width: float, seed: int = 0) -> Tables:
        rng = np.random.default_rng(seed)
        planes = np.stack([np.linalg.qr(rng.standard_normal((dimensions, min(projections, dimensions))))[0] for _ in range(tables)])
        return cls(planes * math.sqrt(dimensions), rng.uniform(0, width, (tables, planes.shape[2])), width)

    def base(self) -> int:
        """Intervals that a unit vector's projection can fall into."""
        return 2 * math.ceil(math.sqrt(self.directions.shape[1]) / self.width) + 3

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket number of each vector in each table."""
        projected = np.einsum("nd,tdp->ntp", vectors, self.directions) + self.shifts
        digits = np.floor(projected / self.width).astype(np.int64) + self.base() // 2
        return digits @ self.base() ** np.arange(digits.shape[2])

    def chances(self, vectors: np.ndarray, table: int, buckets: np.ndarray, cosine: float) -> np.ndarray:
        """Chance, for each vector and bucket of a table, that the bucket holds a neighbour at ``cosine``."""
        places = self.directions.shape[2]
        digits = buckets[:, None] // self.base() ** np.arange(places) % self.base()
        edges = (np.arange(self.base() + 1) - self.base() // 2) * self.width
        projected = vectors @ self.directions[table]
        result = np.ones((len(vectors), len(buckets)))
        spread = math.sqrt(max(1e-6, 1 - cosine * cosine) * 2)
        for p in range(places):
            z = (edges[None, :] - self.shifts[table, p] - cosine * projected[:, p, None]) / spread
            below = 0.5 * (1 + np.array([math.erf(x) for x in z.ravel()]).reshape(z.shape))
            result *= np.diff(below, axis=1)[:, digits[:, p]]
        return result


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector): rows that take part, with double values."""
    values = F.col("vector")
    sound = (F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
    kept = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).filter(sound)
    length = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.filter(F.size("vector") == (length["length"] if length else 0))


def sampled_cosine(vectors: DataFrame) -> tuple[int, float]:
    """Dimensions, and the cosine that nine of ten vectors of a sample exceed with their nearest in it."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    if len(sample) < 2:
        return (len(sample["vector"].iloc[0]) if len(sample) else 0), 0.0
    unit = units(np.stack(sample["vector"]))
    near = unit @ unit.T
    np.fill_diagonal(near, -1)
    return unit.shape[1], float(np.clip(np.quantile(near.max(axis=1), 0.1), 0, 0.999))


def in_blocks(queries: DataFrame) -> DataFrame:
    """(id, vector, query_block) of ``queries`` (id, vector, bucket), in blocks of about ``QUERIES_IN_BLOCK`` by bucket."""
    homes = queries.groupBy("bucket").count().toPandas().sort_values("bucket")
    homes["before"] = homes["count"].cumsum() - homes["count"]
    starts = queries.sparkSession.createDataFrame(homes, "bucket long, count long, before long")
    place = F.col("before") + F.pmod(F.xxhash64("id"), "count")
    return queries.join(starts, "bucket").select("id", "vector", F.floor(place / QUERIES_IN_BLOCK).alias("query_block"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, success: float = 0.98, tables: int = 2,
            projections: int = 4, width: float = 1.5) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of each query among all other rows of ``vectors`` (id, vector).

    All others, if there are at most ``k``.
    """
    # Without repeats, which would take the places of other neighbours in a block.
    rows = checkpointed(usable(vectors).distinct())
    dimensions, cosine = sampled_cosine(rows)
    if not dimensions:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    hashing = Tables.draw(dimensions, tables, projections, width)

    @F.pandas_udf("array<long>")
    def buckets(batch: pd.Series) -> pd.Series:
        return pd.Series(list(hashing.buckets(units(np.stack(batch)))) if len(batch) else [], dtype=object)

    placed = checkpointed(rows.select("id", "vector", F.posexplode(buckets("vector")).alias("table", "bucket")))
    # At most base() ** projections rows a table, whatever the input.
    sizes = placed.groupBy("table", "bucket").count().toPandas().sort_values(["table", "bucket"])
    queries = in_blocks(placed.filter(F.col("table") == 0).filter(is_query))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                unit = units(np.stack(part["vector"]))
                for table, own in sizes.groupby("table"):
                    chance = hashing.chances(unit, table, own["bucket"].to_numpy(), cosine)
                    order = np.argsort(-chance, axis=1, kind="stable")
                    reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
                    held = np.cumsum(own["count"].to_numpy()[order], axis=1)
                    wanted = (1 - (1 - success) ** (1 / tables)) * reached[:, -1:]
                    before = (np.pad(reached, ((0, 0), (1, 0)))[:, :-1] < wanted) | (np.pad(held, ((0, 0), (1, 0)))[:, :-1] <= k)
                    visited = [own["bucket"].to_numpy()[places[:n]] for places, n in zip(order, before.sum(axis=1), strict=True)]
                    yield part.assign(table=table, buckets=visited)

    id_type = dict(rows.dtypes)["id"]
    visited = checkpointed(queries.mapInPandas(visits, f"id {id_type}, vector array<double>, query_block long, table int, buckets array<long>"))
    sized = queries.sparkSession.createDataFrame(sizes, "table int, bucket long, count long").select(
        "table", "bucket", F.ceil(F.col("count") / ROWS_IN_BLOCK).alias("blocks"))
    in_bucket = ["table", "bucket"]
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asked = visited.withColumn("bucket", F.explode("buckets")).drop("buckets").join(sized, in_bucket).withColumn("block", every_block)
    pairs = (visited.select("table", F.col("query_block").alias("asking"), F.explode("buckets").alias("bucket")).distinct()
             .join(sized, in_bucket).withColumn("block", every_block).drop("blocks"))
    held = (placed.join(sized, in_bucket).withColumns({"block": F.pmod(F.xxhash64("id", F.lit(1)), "blocks"), "version": F.xxhash64("vector")})
            .drop("blocks").join(pairs, [*in_bucket, "block"]).withColumnRenamed("asking", "query_block"))

    def search(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(ask) and len(have):
            ids, versions, given = have["id"].to_numpy(), have["version"].to_numpy(), np.stack(have["vector"])
            unit = units(given)
            for start in range(0, len(ask), 512):
                part = ask.iloc[start:start + 512]
                wanted = np.stack(part["vector"])
                near = units(wanted) @ unit.T
                near[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                bar = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))] - ROUNDING
                for i, query in enumerate(part["id"]):
                    close = np.flatnonzero((near[i] >= bar[i]) & (near[i] > -np.inf))
                    scores = cosines(np.broadcast_to(wanted[i], (len(close), dimensions)), given[close])
                    found += [(query, ids[close[j]], versions[close[j]], scores[j]) for j in np.lexsort((ids[close], -scores))[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "version", "score"])

    keys = ["table", "bucket", "block", "query_block"]
    candidates = (asked.groupBy(*keys).cogroup(held.groupBy(*keys))
                  .applyInPandas(search, f"query_id {id_type}, id {id_type}, version long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (candidates.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest of every vector whose ``vec_id`` is divisible by ``every``."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % every == 0, k).withColumnRenamed("id", "vec_id")
