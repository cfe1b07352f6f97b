"""Streaming jobs: restarts from the checkpoint, late and repeated rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from statlake.operators.boxscore import box_scores_to_metrics, last_loaded_date, stored_by_day
from statlake.plans import metric_store as ms
from statlake.sources import metric_store as store_files
from statlake.sources.metric_store import merge_loads, read_metric_store, replace_days, stored_rows
from statlake.sources.tables import (
    BOX_SCORE_SCHEMA, COUNTERS, DAILY_ACTIVITY_SCHEMA, FEED_EVENT_SCHEMA, SYMPTOM_REPORT_SCHEMA)
from statlake.streaming import jobs

TS = dt.datetime
D = dt.date


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_latest_symptom_stream_keeps_newest(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    first = [(1, "u1", TS(2024, 5, 1), TS(2024, 5, 1), "pain", "Mild"),
             (2, "u1", None, TS(2024, 5, 2), "fatigue", "Severe")]
    land(spark, first, SYMPTOM_REPORT_SCHEMA, landing)
    jobs.run_available(jobs.latest_symptom_stream(spark, landing, table, ckpt))
    # Backfilled older report, a repeat, and a dated report that beats the undated one.
    later = [(3, "u1", TS(2023, 1, 1), TS(2024, 9, 1), "pain", "Severe"),
             (1, "u1", TS(2024, 5, 1), TS(2024, 5, 1), "pain", "Mild"),
             (4, "u1", TS(2022, 1, 1), TS(2024, 9, 2), "fatigue", "None")]
    land(spark, later, SYMPTOM_REPORT_SCHEMA, landing)
    jobs.run_available(jobs.latest_symptom_stream(spark, landing, table, ckpt))
    jobs.run_available(jobs.latest_symptom_stream(spark, landing, table, ckpt))
    out = {(r.symptom_name): r.report_id for r in jobs.read_latest_symptoms(spark, table).collect()}
    assert out == {"pain": 1, "fatigue": 4}


def activity_rows(items):
    base = {f.name: None for f in DAILY_ACTIVITY_SCHEMA.fields}
    return [tuple({**base, "user_id": u, "calendar_date": d, "sessions": s}.values()) for u, d, s in items]


def test_weekly_session_users_stream_counts_late_rows(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    land(spark, activity_rows([("u1", D(2024, 1, 1), 1), ("u2", D(2024, 1, 3), 2),
                               ("u1", D(2024, 1, 2), 1)]), DAILY_ACTIVITY_SCHEMA, landing)
    jobs.run_available(jobs.weekly_session_users_stream(spark, landing, table, ckpt))
    land(spark, activity_rows([("u3", D(2024, 1, 4), 1), ("u1", D(2024, 1, 8), 1),
                               ("u4", D(2024, 1, 8), None), ("u2", D(2024, 1, 3), 2)]),
         DAILY_ACTIVITY_SCHEMA, landing)
    jobs.run_available(jobs.weekly_session_users_stream(spark, landing, table, ckpt))
    out = {r.week: r.users for r in jobs.read_week_users(spark, table).collect()}
    assert out == {D(2024, 1, 1): 3, D(2024, 1, 8): 1}


def test_feed_stream_matches_comments_to_posts(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    tag = "_PostedToCommunity:1"
    land(spark, [(1, "post", 10, TS(2024, 1, 1), None, [tag]),
                 (2, "comment", 11, TS(2024, 1, 1), 1, None)], FEED_EVENT_SCHEMA, landing)
    jobs.run_available(jobs.feed_active_day_stream(spark, landing, tag, table, ckpt))
    land(spark, [(3, "comment", 11, TS(2024, 2, 1), 1, None),
                 (4, "post", 12, TS(2024, 2, 1), None, ["#other"]),
                 (5, "comment", 10, TS(2024, 2, 2), 4, None)], FEED_EVENT_SCHEMA, landing)
    jobs.run_available(jobs.feed_active_day_stream(spark, landing, tag, table, ckpt))
    out = {r.site_user_id: r.feed_days for r in jobs.read_feed_active_days(spark, table).collect()}
    assert out == {10: 1, 11: 2}


def test_metric_stream_shares_a_store_with_batch_loads(spark, scratch):
    landing, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"

    def row(slug, day):
        return (slug, day, "Team.A", "Location.HOME", "Team.B", "Outcome.WIN", *[1] * len(COUNTERS),
                f"box_scores/{day}.csv", TS(2024, 3, 1))

    first = [row("a", D(2024, 2, 1))]
    replace_days(box_scores_to_metrics(spark.createDataFrame(first, BOX_SCORE_SCHEMA)), store)
    land(spark, [row("c", D(2024, 2, 1))], BOX_SCORE_SCHEMA, landing)
    jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    # A late file for an old day, with a row that the store holds already.
    land(spark, [row("b", D(2023, 1, 1)), row("a", D(2024, 2, 1))], BOX_SCORE_SCHEMA, landing)
    for _ in range(2):  # the second start finds nothing new
        jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    stored = read_metric_store(spark, store)
    assert {tuple(r) for r in stored_by_day(stored).collect()} == {
        (D(2024, 2, 1), 57, 2, 38), (D(2023, 1, 1), 19, 1, 19)}
    assert last_loaded_date(stored).first()[0] == D(2024, 2, 1)
    assert stored.where(F.col("slug") == "b").count() == 19


def test_a_repeated_micro_batch_is_stored_once(spark, scratch):
    """A crash after the write but before the checkpoint's commit makes Spark run the batch again."""
    landing, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    land(spark, [("a", D(2024, 2, 1), "Team.A", "Location.HOME", "Team.B", "Outcome.WIN", *[1] * len(COUNTERS),
                  "box_scores/a.csv", TS(2024, 3, 1))], BOX_SCORE_SCHEMA, landing)
    jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    for name in ("0", ".0.crc"):
        (Path(ckpt) / "commits" / name).unlink(missing_ok=True)
    jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    assert read_metric_store(spark, store).count() == 19


def test_batch_loads_streams_and_merges_take_turns(spark, scratch, monkeypatch):
    """One store through a catch-up load, a stream, merges, a replayed day, and a merge that dies."""
    landed, landing, store, ckpt = (f"{scratch}/{name}" for name in ("landed", "in", "store", "ckpt"))

    def row(slug, day, landed_at=TS(2024, 3, 1)):
        return (slug, day, "Team.A", "Location.HOME", "Team.B", "Outcome.WIN", *[1] * len(COUNTERS), "box_scores/x.csv", landed_at)

    def held():
        rows = read_metric_store(spark, store).where(F.col("metric_name") == "points").collect()
        return sorted((r.slug, r.date.day) for r in rows)

    days = [D(2024, 1, d) for d in range(1, 8)]
    land(spark, [row("a", days[0]), row("b", days[1])], BOX_SCORE_SCHEMA, landed)
    ms.incremental_update(spark, landed, store, days[3])
    land(spark, [row("s", days[3]), row("late", days[0])], BOX_SCORE_SCHEMA, landing)
    jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    land(spark, [row("no", days[3]), row("c", days[4])], BOX_SCORE_SCHEMA, landed)
    ms.incremental_update(spark, landed, store, days[6])  # the stream has brought the fourth day already
    everything = [("a", 1), ("b", 2), ("c", 5), ("late", 1), ("s", 4)]
    assert held() == everything

    with monkeypatch.context() as patch:
        patch.setattr(store_files, "MERGE_SCHEMA", "number int, folder string, loads array<int>")  # the last write fails
        try:
            merge_loads(spark, store)
        except Exception:
            pass
    assert held() == everything and store_files.newest_merge(spark, store) is None
    merge_loads(spark, store)
    files = {r.file for r in stored_rows(spark, store).select("file").collect()}
    assert held() == everything and len(files) == 1
    merge_loads(spark, store)  # nothing new
    assert {r.file for r in stored_rows(spark, store).select("file").collect()} == files

    land(spark, [row("d", days[0]), row("e", days[5])], BOX_SCORE_SCHEMA, landed)
    ms.ingest_day(spark, landed, store, days[0])  # replaces what batch jobs had for the day, not what the stream had
    land(spark, [row("t", days[0])], BOX_SCORE_SCHEMA, landing)
    jobs.run_available(jobs.metric_store_stream(spark, landing, store, ckpt))
    ms.incremental_update(spark, landed, store, days[6])
    everything = sorted([*everything, ("d", 1), ("e", 6), ("t", 1)])
    assert held() == everything and store_files.newest_stored_date(spark, store) == days[5]
    merge_loads(spark, store, rows_per_file=40)
    assert held() == everything


def test_weeks_of_symptom_reports_close(spark, scratch):
    landing, weeks, late, ckpt = (f"{scratch}/{name}" for name in ("in", "weeks", "late", "ckpt"))
    monday = TS(2024, 1, 1)
    day = lambda n, hour=0: monday + dt.timedelta(days=n, hours=hour)

    def run():
        jobs.run_available(jobs.late_symptom_stream(spark, landing, late, f"{ckpt}-late"))
        query = jobs.symptom_week_stream(spark, landing, weeks, ckpt)
        jobs.run_available(query)
        return query

    ahead = (9, "u", day(300), day(2), "pain", "Mild")  # dated far ahead, which closes no other week
    land(spark, [(1, "u", day(0), day(1), "pain", "Severe"), (1, "u", day(0), day(1), "pain", "Severe"), ahead], SYMPTOM_REPORT_SCHEMA, landing)
    run()
    land(spark, [(2, "u", day(6, 23), day(34, 23), "pain", "severe"), (3, "u", day(6), day(35), "pain", "Severe"),
                 (4, "u", None, day(35), "pain", "Mild"), (5, "u", day(30), day(35), "pain", None)], SYMPTOM_REPORT_SCHEMA, landing)
    run()
    # Reports long after: the first week is forgotten, and a copy of a late report stays one.
    land(spark, [(i, "u", day(i), day(i), "pain", "Mild") for i in range(100, 103)] + [(3, "u", day(6), day(35), "pain", "Severe")],
         SYMPTOM_REPORT_SCHEMA, landing)
    run()
    land(spark, [(103, "u", day(103), day(103), "pain", "Mild"), (6, "u", day(1), day(103), "pain", "Mild")], SYMPTOM_REPORT_SCHEMA, landing)
    query = run()
    found = {r.week: (r.reports, r.severe, r.late) for r in jobs.read_symptom_weeks(spark, weeks, late).collect()}
    assert found == {D(2024, 1, 1): (2, 1, 2), None: (0, 0, 1), D(2024, 1, 29): (1, 0, 0), D(2024, 4, 8): (4, 0, 0), D(2024, 10, 21): (1, 0, 0)}
    assert sorted(r.report_id for r in jobs.read_late_symptoms(spark, late).collect()) == [3, 4, 6]
    remembered = [operator["numRowsTotal"] for progress in query.recentProgress[-1:] for operator in progress["stateOperators"]]
    assert sorted(remembered) == [1, 4]  # ids and counts of the open week alone
