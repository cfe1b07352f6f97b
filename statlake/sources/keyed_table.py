"""Keyed Parquet tables with upsert: one row per key.

``upsert`` merges a batch into the partitions that it touches, for batches that
belong to few of them. ``add_load`` and ``read_newest`` are for streams, whose small
batches touch keys everywhere: a load is only added, and its rows win or lose
against others when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.generic import latest_per_key
from statlake.sources.metric_store import balanced_by, load_folder, unless_missing


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None when it was never written."""
    return unless_missing(lambda: spark.read.schema(schema).parquet(path))


def among(column: str, values: Sequence) -> Column:
    """Whether ``column`` holds one of ``values``, of which NULL may be one."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _finish_merge(spark: SparkSession, path: str, schema, partition_by: Sequence[str]) -> None:
    """Move a merge that was written in full into the table at ``path``; does nothing without one.

    Repeating it gives the same table, so it can be taken up again after a crash.
    """
    ready = unless_missing(lambda: spark.read.schema("id long").parquet(f"{path}/_merge_ready"))
    if ready is None or ready.isEmpty():
        return
    (spark.read.schema(schema).parquet(f"{path}/_merge").write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(*partition_by).parquet(path))
    spark.range(0).write.mode("overwrite").parquet(f"{path}/_merge_ready")


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
           partition_by: Sequence[str], precedence: Sequence[Column] = ()) -> None:
    """Merge ``batch`` into the keyed table at ``path``.

    Only partitions the batch touches are read and rewritten (dynamic partition
    overwrite). Their values are looked up first, at most one per partition folder,
    so the scan of the table skips the other folders whatever plan the batch has.
    Per key, the row with the largest ``precedence`` tuple wins, then the batch
    row over the stored one, then the larger row as a whole, so exact repeats
    collapse and replaying a batch changes nothing. ``batch`` must carry the
    partition columns.

    The merged partitions are first written in full beside the table, where readers
    don't look, and then marked as ready. If the job dies while they replace the old
    ones, the next upsert replaces them again before it reads the table.
    """
    columns = batch.columns
    _finish_merge(spark, path, batch.schema, partition_by)
    batch = batch.persist()  # read for its partitions, then merged
    incoming = batch.withColumn("_from_batch", F.lit(True))
    existing = read_keyed(spark, path, batch.schema)
    if existing is not None:
        for column in partition_by:
            existing = existing.where(among(column, [r[0] for r in batch.select(column).distinct().collect()]))
        incoming = existing.select(*columns).withColumn("_from_batch", F.lit(False)).unionByName(incoming)
    rest = [c for c in columns if c not in keys]
    rank = [*precedence, F.col("_from_batch")]
    merged = latest_per_key(incoming, keys, rank, rest).select(*columns)
    balanced_by(merged, *partition_by).write.mode("overwrite").parquet(f"{path}/_merge")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}/_merge_ready")
    batch.unpersist()
    _finish_merge(spark, path, batch.schema, partition_by)


def add_load(path: str, load: str, batch: DataFrame, keys: Sequence[str], precedence: Sequence[Column]) -> None:
    """Add the newest row per key of ``batch`` to the table at ``path`` as the load named ``load``.

    The cost follows the batch, not the table. A load that is repeated replaces itself.
    """
    rest = [c for c in batch.columns if c not in keys]
    latest_per_key(batch, keys, precedence, rest).write.mode("overwrite").parquet(load_folder(path, load))


def read_newest(spark: SparkSession, path: str, schema, keys: Sequence[str], precedence: Sequence[Column]) -> DataFrame:
    """One row per key over all loads: that with the largest ``precedence``.

    To merge many small loads into one, write what this returns to a new table.
    """
    rows = spark.read.schema(schema).parquet(path)
    names = [c for c in rows.columns if c != "load"]
    return latest_per_key(rows, keys, precedence, [c for c in names if c not in keys]).select(*names)
