"""Upserts into keyed tables: what they read and what they keep."""

from __future__ import annotations

from pathlib import Path

from statlake.sources.keyed_table import upsert

SCHEMA = "key long, value string, part int"


def merge(spark, path, rows):
    upsert(spark, path, spark.createDataFrame(rows, SCHEMA), ["key"], ["part"])


def test_upsert_reads_only_the_partitions_it_touches(spark, scratch):
    merge(spark, scratch, [(1, "a", 1), (2, "b", 2)])
    # Made unreadable for the test: a merge that opened this partition would fail.
    unread = Path(scratch) / "part=2" / "part-broken.parquet"
    unread.write_text("not a Parquet file")
    merge(spark, scratch, [(1, "c", 1), (3, "d", 1)])
    rows = spark.read.schema(SCHEMA).parquet(scratch).where("part = 1").collect()
    assert {tuple(r) for r in rows} == {(1, "c", 1), (3, "d", 1)} and unread.exists()


def test_upsert_keeps_stored_rows_without_a_partition_value(spark, scratch):
    merge(spark, scratch, [(1, "a", None), (2, "b", 2)])
    merge(spark, scratch, [(3, "c", None)])
    rows = spark.read.schema(SCHEMA).parquet(scratch).collect()
    assert {tuple(r) for r in rows} == {(1, "a", None), (2, "b", 2), (3, "c", None)}


def test_merge_that_dies_while_replacing_partitions_is_finished_by_the_next(spark, scratch):
    merge(spark, scratch, [(1, "a", 1), (2, "b", 2)])
    merge(spark, scratch, [(1, "c", 1)])
    # Made up for the test: the state after a crash, with the old partition gone and the new one not yet in place.
    spark.range(1).write.mode("overwrite").parquet(f"{scratch}/_merge_ready")
    (Path(scratch) / "part=1").rename(Path(scratch) / "_lost")
    merge(spark, scratch, [(3, "d", 1)])
    rows = spark.read.schema(SCHEMA).parquet(scratch).collect()
    assert {tuple(r) for r in rows} == {(1, "c", 1), (2, "b", 2), (3, "d", 1)}
