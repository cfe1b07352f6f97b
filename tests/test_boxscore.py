"""Box-score operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statlake.operators import boxscore as ops
from statlake.sources import metric_store
from statlake.sources.tables import BOX_SCORE_SCHEMA, COUNTERS

D = dt.date
TS = dt.datetime


def box_row(slug="p1", date=D(2020, 1, 10), outcome="Outcome.WIN", landed=None, **counters):
    values = {c: counters.get(c, 1) for c in COUNTERS}
    return (slug, date, "Team.A", "Location.HOME", "Team.B", outcome, *[values[c] for c in COUNTERS],
            f"box_scores/{date}.csv", landed or TS(2020, 1, 11, 6, 0))


def frame(spark, rows):
    return spark.createDataFrame(rows, BOX_SCORE_SCHEMA)


def test_derived_statistics(spark):
    rows = [
        box_row(made_field_goals=10, made_three_point_field_goals=3, made_free_throws=5,
                assists=7, turnovers=2, seconds_played=3254),
        box_row(assists=1, turnovers=4), box_row(assists=3, turnovers=4),
        box_row(assists=9, turnovers=0), box_row(assists=0, turnovers=0),
        box_row(assists=5, turnovers=None, offensive_rebounds=None, seconds_played=None),
    ]
    out = ops.enrich_box_scores(frame(spark, rows)).collect()
    assert out[0].points == 28 and out[0].minutes == 54.23
    assert [r.asst_to for r in out] == [3.5, 0.2, 0.8, 9.0, 0.0, 0.0]
    assert out[5].total_rebounds is None and out[5].minutes is None


def test_ratio_rounds_half_to_even(spark):
    # 1/8 = 0.125 -> 1.25 tenths -> 1 (even); 3/8 = 0.375 -> 3.75 -> 4; 5/2 = 2.5 stays
    rows = [box_row(assists=1, turnovers=8), box_row(assists=3, turnovers=8),
            box_row(assists=1, turnovers=20)]
    out = [r.asst_to for r in ops.enrich_box_scores(frame(spark, rows)).collect()]
    assert out == [0.1, 0.4, 0.0]


def test_missing_inputs_skip_their_columns(spark):
    df = frame(spark, [box_row()]).drop("turnovers")
    cols = ops.enrich_box_scores(df).columns
    assert "asst_to" not in cols and {"points", "total_rebounds", "minutes"} <= set(cols)


@pytest.mark.parametrize("text,expected", [
    ("Outcome.WIN", 1.0), ("Outcome.LOSS", 0.0), ("1", 1.0), ("0", 0.0), ("tie", None),
    ("", None), (None, None), ("Outcome.WIN ", None), ("outcome.win", None), ("2.5", 2.5),
])
def test_outcome_encoding(spark, text, expected):
    out = ops.encode_outcome(frame(spark, [box_row(outcome=text)])).first().outcome_value
    assert out == expected


def test_unpivot_keeps_nulls_and_counts(spark):
    rows = [box_row(), box_row(slug="p2", steals=None)]
    long = ops.box_scores_to_metrics(frame(spark, rows))
    assert long.count() == 38
    assert long.where(F.col("value").isNull()).count() == 1
    assert long.columns == ["slug", "date", "metric_name", "value"]


def test_dedup_keeps_distinct_values(spark):
    df = spark.createDataFrame([("p", D(2020, 1, 1), "points", v) for v in (10.0, 10.0, 12.0)]
                               + [("p", D(2020, 1, 1), "steals", None)] * 2,
                               "slug string, date date, metric_name string, value double")
    assert ops.dedup_metrics(df).count() == 3


def test_landings_of_one_key_never_meet_in_one_row(spark):
    rows = [(None, None, "WIN", i % 50) for i in range(200)]
    box = spark.createDataFrame(rows, "slug string, date date, outcome string, steals int")
    metrics = ops.distinct_box_metrics(box, ["outcome", "steals"])
    assert metrics.count() == 51
    assert "collect_" not in metrics._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_values_are_found_in_tasks_sized_by_rows(spark, monkeypatch):
    monkeypatch.setattr(metric_store, "ROWS_PER_TASK", 19)
    metrics = ops.distinct_box_metrics(frame(spark, [box_row(slug=f"p{i}") for i in range(30)] + [box_row(slug="p0", steals=9)]))
    assert metrics.count() == 30 * 19 + 1
    assert metrics.rdd.getNumPartitions() == 31
    shuffled = metrics._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "metric_name" not in shuffled.split("HashAggregate")[1]  # below the shuffle, only whole box scores are compared


def test_repeated_landings_are_found_in_tasks_sized_by_rows(spark, monkeypatch):
    monkeypatch.setattr(metric_store, "ROWS_PER_TASK", 19)
    metrics = ops.distinct_box_metrics(frame(spark, [box_row(slug=f"p{i % 40}") for i in range(80)]))
    assert metrics.count() == 40 * 19
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]  # a scan task passes its rows on


def test_large_loads_are_reshaped_in_tasks_sized_by_rows(spark, monkeypatch):
    box = frame(spark, [box_row(slug=f"p{i % 300}") for i in range(400)]).coalesce(1)
    assert ops.metrics_to_load(box).rdd.getNumPartitions() == 1
    monkeypatch.setattr(metric_store, "ROWS_PER_TASK", 19)
    metrics = ops.metrics_to_load(box)
    assert metrics.count() == 400 * 19
    assert metrics.rdd.getNumPartitions() == 100
    assert metrics.exceptAll(ops.box_scores_to_metrics(box)).count() == 0


def test_leaderboard_ties_break_by_date_then_slug(spark):
    rows = [(f"p{i % 3}", D(2020, 1, 1 + i // 3), "points", 30.0) for i in range(12)]
    rows += [("p9", D(2020, 2, 1), "points", None), ("p0", D(2020, 1, 1), "points", 30.0)]
    df = spark.createDataFrame(rows, "slug string, date date, metric_name string, value double")
    board = ops.metric_leaderboards(df).orderBy("rank").collect()
    assert [r.rank for r in board] == list(range(1, 10))
    assert [(r.date.day, r.slug) for r in board[:4]] == [(1, "p0"), (1, "p1"), (1, "p2"), (2, "p0")]


def test_leaderboard_short_metric_returns_all(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 1), "minutes", 3.0), ("b", D(2020, 1, 1), "minutes", None)],
                               "slug string, date date, metric_name string, value double")
    board = ops.metric_leaderboards(df).orderBy("rank").collect()
    assert [(r.slug, r.value) for r in board] == [("a", 3.0), ("b", None)]


def test_leaderboard_sorts_only_rows_within_reach(spark):
    best = [(f"p{i}", D(2020, 1, 1), "points", float(i)) for i in range(5000)] + [("p4999", D(2020, 1, 1), "points", 4999.0)] * 20
    rows = best + [("p", D(2020, 1, 1), "points", None)] + [("p", D(2020, 1, d), "minutes", None) for d in range(1, 13)]
    df = spark.createDataFrame(rows, "slug string, date date, metric_name string, value double")
    reached = ops.within_reach(df, 9)
    assert reached.where(F.col("metric_name") == "minutes").count() == 12
    points = [r.value for r in reached.where(F.col("metric_name") == "points").collect()]
    assert set(points) >= {4991.0 + i for i in range(9)} and len(points) < 60
    board = ops.metric_leaderboards(df)
    assert [r.value for r in board.orderBy("metric_name", "rank").collect()] == [None] * 9 + [4999.0 - i for i in range(9)]
    assert ">= 49" in board._jdf.queryExecution().optimizedPlan().toString()


def test_last_game_day_skips_gaps(spark):
    df = frame(spark, [box_row(date=D(2024, 1, 10)), box_row(slug="p2", date=D(2024, 1, 10)),
                       box_row(date=D(2024, 1, 13))])
    out = ops.last_game_day(df, "2024-01-13").collect()
    assert {r.slug for r in out} == {"p1", "p2"} and {r.date for r in out} == {D(2024, 1, 10)}
    assert ops.last_game_day(df, "2024-01-01").count() == 0


def test_trailing_windows(spark):
    df = frame(spark, [box_row(date=D(2024, 1, 24)), box_row(date=D(2024, 1, 10)),
                       box_row(date=D(2024, 1, 1)), box_row(date=D(2023, 12, 31)),
                       box_row(date=D(2024, 1, 31))])
    got = sorted((r.window_days, r.date.isoformat()) for r in ops.trailing_windows(df, "2024-01-31").collect())
    assert got == [(7, "2024-01-24"), (15, "2024-01-24"), (30, "2024-01-01"), (30, "2024-01-10"),
                   (30, "2024-01-24")]


def test_current_box_scores_take_latest_landing(spark):
    rows = [box_row(assists=3, landed=TS(2020, 1, 11)), box_row(assists=4, landed=TS(2020, 3, 1)),
            box_row(assists=4, landed=TS(2020, 3, 1)), box_row(slug="p2")]
    out = {r.slug: r.assists for r in ops.current_box_scores(frame(spark, rows)).collect()}
    assert out == {"p1": 4, "p2": 1}


def test_validation_reasons(spark):
    rows = [box_row(), box_row(outcome="tie"), box_row(outcome=None),
            box_row(made_field_goals=5, attempted_field_goals=4),
            box_row(made_three_point_field_goals=3, attempted_three_point_field_goals=5,
                    made_field_goals=2, attempted_field_goals=9),
            box_row(steals=-1), box_row(made_field_goals=None, attempted_field_goals=None)]
    out = [r.reason for r in ops.validation_reason(frame(spark, rows)).collect()]
    assert out == [None, "bad_outcome", "bad_outcome", "made_exceeds_attempted",
                   "threes_exceed_field_goals", "negative_count", None]


def test_late_landing_report(spark):
    rows = [box_row(landed=TS(2020, 1, 12, 0, 0)), box_row(slug="p2", landed=TS(2020, 1, 12, 0, 0, 1)),
            box_row(slug="p3", landed=TS(2020, 5, 1))]
    out = ops.late_landing_report(frame(spark, rows)).first()
    assert (out.rows, out.late_rows, out.game_date) == (3, 2, D(2020, 1, 10))


def test_combine_fills_missing_columns(spark):
    a = frame(spark, [box_row()]).select(*ops.BOX_COLUMNS)
    b = ops.enrich_box_scores(frame(spark, [box_row(slug="p2"), box_row(slug="p2")]))
    out = ops.combine_box_scores(a, b)
    assert out.count() == 3 and out.where(F.col("points").isNull()).count() == 1


def test_observations_follow_metric_order(spark):
    rows = [box_row(slug="b"), box_row(date=D(2020, 1, 2)), box_row(slug="a")]
    out = ops.observations_by_date(ops.box_scores_to_metrics(frame(spark, rows))).collect()
    assert [(r.date.day, r.slug) for r in out[::19]] == [(2, "p1"), (10, "a"), (10, "b")]
    assert out[0].metric_name == "outcome" and out[18].metric_name == "minutes"
