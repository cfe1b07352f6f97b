"""Plan shape: no Python UDFs or cartesian products, top-k before the shuffle, pruned scans."""

from __future__ import annotations

import re

import pytest

from statlake.plans import box_scores as bx
from statlake.plans import cohorts as ch
from statlake.plans import outcomes as oc


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [
    bx.run_metric_leaderboards, bx.run_daily_league_totals, bx.run_player_season_totals,
    bx.run_team_metric_win_correlation, bx.run_trailing_team_wins, ch.run_cohort_profile,
    ch.run_weekly_active_users, ch.run_engagement_by_range, ch.run_latest_symptoms,
    ch.run_age_histogram, ch.run_symptom_severity_shares, ch.run_comorbidity_counts,
    bx.run_daily_league_counters, bx.run_largest_rescaled_gap, bx.run_game_winning_edge,
    bx.run_trailing_team_best_predictor, ch.run_approx_distinct_symptoms_per_user,
], ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, data_dir, run):
    plan = physical(run(spark, f"{data_dir}/sf0.001"))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_leaderboard_limits_before_shuffle(spark, data_dir):
    plan = physical(bx.run_metric_leaderboards(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange") == 1
    below = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below and "Partial" in below


def test_scans_are_pruned_and_filtered(spark, data_dir):
    df = ch.run_cohort_symptoms(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "symptom_name" in line][0]
    assert "In(symptom_name" in scan and "ReadSchema" in scan
    assert "report_id" not in scan.split("ReadSchema")[1]


def test_trailing_spans_read_only_their_dates(spark, data_dir):
    df = bx.run_trailing_team_best_predictor(spark, f"{data_dir}/sf0.001")
    scan = [line for line in physical(df).splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date," in scan and "LessThan(date," in scan


def test_distinct_symptoms_combine_before_the_shuffle(spark, data_dir):
    plan = physical(ch.run_approx_distinct_symptoms_per_user(spark, f"{data_dir}/sf0.001"))
    # The first shuffle is keyed by (user, symptom) and fed by a partial aggregate.
    first = plan.rsplit("Exchange hashpartitioning(", 1)
    assert "symptom_name" in first[1].split(")", 1)[0]
    assert "HashAggregate" in first[1]


@pytest.mark.parametrize("run", [ch.run_latest_symptoms, ch.run_latest_health_report, ch.run_latest_survey_answers],
                         ids=lambda f: f.__name__)
def test_newest_rows_are_picked_before_the_first_shuffle(spark, data_dir, run):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(run(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    scan = next(part for part in plan.split("Exchange") if "start_date" in part and "FileScan" in part)
    assert "partial_max" in scan


def test_symptom_changes_shuffle_reports_by_user_only(spark, data_dir):
    plan = physical(oc.run_symptom_change_after_treatment(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"hashpartitioning\(user_id#\d+, symptom_name", plan)
