"""Generic building blocks: latest row per key, top-k, shares and week buckets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest(date: str, tiebreak: str, nulls: str = "last") -> list[Column]:
    """Sort key, largest first, for "newest ``date``, ties to the larger ``tiebreak``".

    ``nulls='first'`` makes a NULL date the newest; ``'last'`` makes it lose to any date.
    """
    flag = F.col(date).isNull() if nulls == "first" else F.col(date).isNotNull()
    return [flag, F.col(date), F.col(tiebreak)]


def latest_per_key(df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column],
                   columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the row whose ``rank_by`` tuple is largest.

    This is a grouped ``max`` over a struct, so each map task keeps only its best
    row per key before the shuffle; a key holding a large share of the rows
    never has to be sorted in one task.
    """
    packed = F.struct(*[c.alias(f"_rank{i}") for i, c in enumerate(rank_by)],
                      *[F.col(c) for c in columns])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns]))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` runs as a distributed take-ordered, so only k rows
    per partition reach the final step; the rank window then sees k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def counted_shares(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count per group and value, with the group total and the value's share of it.

    The window runs over the aggregated counts only, never over input rows.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*group))
    return (counts.withColumn("total", total)
            .withColumn("share", F.col("count") / F.col("total")))


def week_start(day: Column | str, start) -> Column:
    """First day of the seven-day span, counted from ``start``, that holds ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    s = F.lit(start).cast("date")
    return F.date_sub(d, F.pmod(F.datediff(d, s), F.lit(7)))


def week_spine(spark, start, end, name: str = "week") -> DataFrame:
    """One row per span start ``start + 7k`` before ``end``: a small parameter table."""
    if dt.date.fromisoformat(str(end)) <= dt.date.fromisoformat(str(start)):
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1),
        F.expr("INTERVAL 7 DAYS"))).alias(name))
