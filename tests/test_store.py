"""Metric store loads, exports and the JSON feature store: round trips and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statlake.operators import boxscore as ops
from statlake.plans import metric_store as ms
from statlake.sources.files import json_store_scan
from statlake.sources import metric_store
from statlake.sources.metric_store import read_metric_store
from statlake.sources.tables import BOX_SCORE_SCHEMA, COUNTERS

D = dt.date


def landed(spark, path, days):
    rows = []
    for i, day in enumerate(days):
        counters = [i + 1] * len(COUNTERS)
        rows.append((f"p{i}", day, "Team.A", "Location.AWAY", "Team.B", "Outcome.LOSS", *counters,
                     f"box_scores/{day}.csv", dt.datetime(2024, 2, 1)))
    spark.createDataFrame(rows, BOX_SCORE_SCHEMA).write.mode("append").parquet(path)


def test_daily_ingest_replaces_its_day(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2024, 1, 10), D(2024, 1, 10), D(2024, 1, 11)])
    store = f"{scratch}/store"
    ms.ingest_day(spark, f"{scratch}/landed", store, "2024-01-10")
    out = ms.ingest_day(spark, f"{scratch}/landed", store, "2024-01-10")
    assert out.count() == 38 and read_metric_store(spark, store).count() == 38
    assert ms.ingest_day(spark, f"{scratch}/landed", store, "2024-01-12").count() == 0


def test_incremental_update_runs_once(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2024, 1, d) for d in (8, 10, 11, 12, 13)])
    store = f"{scratch}/store"
    ms.ingest_range(spark, f"{scratch}/landed", store, "2024-01-01", "2024-01-11")
    ms.incremental_update(spark, f"{scratch}/landed", store, "2024-01-13")
    out = ms.incremental_update(spark, f"{scratch}/landed", store, "2024-01-13")
    days = sorted(r.date.day for r in out.select("date").distinct().collect())
    assert days == [8, 10, 11, 12] and out.count() == 4 * 19


def test_range_ingest_exact_bounds(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2024, 1, d) for d in (1, 2, 3, 4)])
    store = f"{scratch}/store"
    ms.ingest_day(spark, f"{scratch}/landed", store, "2024-01-04")
    out = ms.ingest_range(spark, f"{scratch}/landed", store, "2024-01-02", "2024-01-04")
    assert sorted(r.date.day for r in out.select("date").distinct().collect()) == [2, 3]
    assert read_metric_store(spark, store).where(F.col("date") == D(2024, 1, 4)).count() == 19


def test_store_writers_get_few_rows_each(spark, monkeypatch):
    monkeypatch.setattr(metric_store, "ROWS_PER_TASK", 100)
    rows = [(f"p{i}", dt.date(2020, 1, 1), "points", 1.0) for i in range(900)]
    rows += [("p", dt.date(2020, 2, 1) + dt.timedelta(days=i), "points", None) for i in range(100)]
    dealt = metric_store.dealt_by_day(spark.createDataFrame(rows, metric_store.METRIC_SCHEMA))
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 1000
    assert max(t["count"] for t in tasks) <= 200
    one_day = spark.createDataFrame(rows[:90], metric_store.METRIC_SCHEMA)
    assert metric_store.dealt_by_day(one_day).rdd.getNumPartitions() == 1


def failing_from(year, monkeypatch):
    """Let loads of ``year`` and later fail, as an interrupted run would."""
    write = ms.replace_year_days

    def load(metrics, path):
        if metrics.where(F.year("date") >= year).head(1):
            raise OSError("made up for the test")
        write(metrics, path)

    monkeypatch.setattr(ms, "replace_year_days", load)


def test_backfill_loads_what_an_earlier_floor_adds(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2000, 2, 5), D(2000, 9, 5), D(2001, 1, 1)])
    load = lambda floor, as_of: {r.date for r in ms.backfill_history(
        spark, f"{scratch}/landed", f"{scratch}/store", None, as_of, floor).collect()}
    assert load("2000-06-01", "2001-01-01") == {D(2000, 9, 5)}
    assert load("1945-12-31", "2001-01-01") == {D(2000, 2, 5), D(2000, 9, 5)}
    assert load("1945-12-31", "2001-01-02") == {D(2000, 2, 5), D(2000, 9, 5), D(2001, 1, 1)}
    log = spark.read.parquet(f"{scratch}/store/_commits").orderBy("committed_at").collect()
    assert [(r.loaded_from, r.loaded_until) for r in log] == [
        (D(2000, 6, 1), D(2001, 1, 1)), (D(2000, 1, 1), D(2000, 6, 1)), (D(2001, 1, 1), D(2001, 1, 2))]


def test_backfill_restart_matches_one_run(spark, scratch, monkeypatch):
    days = [D(1990, 5, 1), D(1991, 3, 1), D(1991, 12, 31), D(1993, 1, 1), D(1994, 6, 1)]
    landed(spark, f"{scratch}/landed", days)
    whole = ms.backfill_history(spark, f"{scratch}/landed", f"{scratch}/one", None, "1994-06-01")
    with monkeypatch.context() as patch:
        failing_from(1993, patch)
        with pytest.raises(OSError):
            ms.backfill_history(spark, f"{scratch}/landed", f"{scratch}/two", None, "1994-06-01")
    resumed = ms.backfill_history(spark, f"{scratch}/landed", f"{scratch}/two", f"{scratch}/csv", "1994-06-01")
    assert sorted(whole.collect()) == sorted(resumed.collect()) and whole.count() == 4 * 19
    commits = spark.read.parquet(f"{scratch}/two/_commits").groupBy("year").count().collect()
    assert all(r["count"] == 1 for r in commits) and len(commits) == 3
    assert os.path.isdir(f"{scratch}/csv/year=1991")


def test_csv_load_appends_each_file_once(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2024, 1, 1), D(2024, 1, 2)])
    box = spark.read.parquet(f"{scratch}/landed")
    for i, day in enumerate((D(2024, 1, 1), D(2024, 1, 2))):
        (ops.enrich_box_scores(box.where(F.col("date") == day))
         .select(F.lit(i).alias(""), *ms.ENRICHED_SCHEMA.names)
         .write.option("header", True).csv(f"{scratch}/f{i}"))
    ms.load_box_score_csv(spark, f"{scratch}/f0", f"{scratch}/table")
    ms.load_box_score_csv(spark, f"{scratch}/f1", f"{scratch}/table")
    assert read_metric_store(spark, f"{scratch}/table").count() == 38


def test_leaderboard_export_files(spark, scratch):
    landed(spark, f"{scratch}/landed", [D(2024, 1, d) for d in range(1, 13)])
    ms.ingest_range(spark, f"{scratch}/landed", f"{scratch}/store", "2024-01-01", "2024-02-01")
    boards = ms.export_leaderboards(spark, f"{scratch}/store", f"{scratch}/boards")
    assert boards.count() == 45
    header = open([os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/boards/metric=points")
                   for f in fs if f.endswith(".csv")][0]).readline().strip()
    assert header == "slug,date,metric_name,value"


def test_feature_store_reads_both_forms_and_appends(spark, scratch):
    store = f"{scratch}/fs"
    os.makedirs(store)
    with open(f"{store}/legacy.json", "w") as f:
        f.write('[{"slug": "p1", "date": "2020-01-01", "metric_name": "steals", "value": 2.0}, '
                '{"slug": "p1", "date": "2020-01-01", "metric_name": "blocks", "value": null}]')
    assert json_store_scan(spark, f"{scratch}/missing").count() == 0
    new = spark.createDataFrame([("p2", D(2020, 1, 2), "steals", 1.0)] * 2,
                                "slug string, date date, metric_name string, value double")
    assert ms.append_feature_store(spark, store, new).count() == 4


def test_feature_store_refuses_malformed(spark, scratch):
    store = f"{scratch}/fs"
    os.makedirs(store)
    with open(f"{store}/broken.json", "w") as f:
        # Made up for the test: a deliberately truncated record.
        f.write('{"slug": "p1", "date": "2020-01-01", "metric_name"')
    new = spark.createDataFrame([("p2", D(2020, 1, 2), "steals", 1.0)],
                                "slug string, date date, metric_name string, value double")
    with pytest.raises(Exception):
        ms.append_feature_store(spark, store, new)
    assert os.listdir(store) == ["broken.json"]


def test_feature_store_refuses_a_wrong_type(spark, scratch):
    store = f"{scratch}/fs"
    os.makedirs(store)
    with open(f"{store}/typed.json", "w") as f:
        # Made up for the test: text where a number belongs.
        f.write('{"slug": "p1", "date": "2020-01-01", "metric_name": "steals", "value": "abc"}')
    new = spark.createDataFrame([("p2", D(2020, 1, 2), "steals", 1.0)], json_store_scan(spark, f"{scratch}/none").schema)
    with pytest.raises(Exception):
        ms.append_feature_store(spark, store, new)
    assert os.listdir(store) == ["typed.json"]


def test_feature_store_reads_indented_arrays(spark, scratch):
    store = f"{scratch}/fs"
    os.makedirs(store)
    with open(f"{store}/indented.json", "w") as f:
        f.write('[\n  {\n    "slug": "p1",\n    "date": "2020-01-01",\n    "metric_name": "steals",\n    "value": 2.0\n  }\n]\n')
    with open(f"{store}/lines.json", "w") as f:
        f.write('{"slug": "p2", "date": "2020-01-02", "metric_name": "steals", "value": 1}\n')
    with open(f"{store}/arrays.json", "w") as f:
        f.write('[{"slug": "p3", "value": 3}, {"slug": "p4", "value": 4}]\n[]\n[{"slug": "p5", "value": 5}]\n')
    assert {(r.slug, r.date, r.value) for r in json_store_scan(spark, store).collect()} == {
        ("p1", D(2020, 1, 1), 2.0), ("p2", D(2020, 1, 2), 1.0), ("p3", None, 3.0), ("p4", None, 4.0), ("p5", None, 5.0)}
