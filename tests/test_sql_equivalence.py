"""Each job against its expected-result SQL, run by DuckDB over the same Parquet tables.

Results are compared as multisets of rows (floats to 9 significant digits).
Store loads run at the smallest scale; everything else at sf0.01 and on the
small tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from statlake.plans import box_scores as bx
from statlake.plans import catalog as ct
from statlake.plans import cohorts as ch
from statlake.plans import members as mb
from statlake.plans import metric_store as ms
from statlake.plans import outcomes as oc
from statlake.plans import standings as st

CASES = {
    "box_score_versions": (st.run_box_score_versions, st.SCORE_VERSIONS_SQL),
    "team_streaks": (st.run_team_streaks, st.TEAM_STREAKS_SQL),
    "member_survival": (mb.run_member_survival, mb.MEMBER_SURVIVAL_SQL),
    "member_headcounts": (mb.run_member_headcounts, mb.MEMBER_HEADCOUNTS_SQL),
    "enrich_box_scores": (bx.run_enrich_box_scores, bx.ENRICHED_BOX_SCORES_SQL),
    "encode_outcome": (bx.run_encode_outcome, bx.OUTCOME_VALUES_SQL),
    "unpivot_metrics": (bx.run_unpivot_metrics, bx.LONG_METRICS_SQL),
    "dedup_metrics": (bx.run_dedup_metrics, bx.DISTINCT_METRICS_SQL),
    "metric_leaderboards": (bx.run_metric_leaderboards, bx.LEADERBOARDS_SQL),
    "observations_by_date": (bx.run_observations_by_date, bx.OBSERVATIONS_BY_DATE_SQL),
    "last_game_day": (bx.run_last_game_day, bx.LAST_GAME_DAY_SQL),
    "trailing_window_extract": (bx.run_trailing_window_extract, bx.TRAILING_WINDOWS_SQL),
    "box_score_validation": (bx.run_box_score_validation, bx.BOX_SCORE_REASONS_SQL),
    "late_landing_report": (bx.run_late_landing_report, bx.LATE_LANDINGS_SQL),
    "box_score_upsert": (bx.run_box_score_upsert, bx.CURRENT_BOX_SCORES_SQL),
    "daily_league_totals": (bx.run_daily_league_totals, bx.DAILY_LEAGUE_TOTALS_SQL),
    "daily_league_counters": (bx.run_daily_league_counters, bx.DAILY_LEAGUE_COUNTERS_SQL),
    "player_season_totals": (bx.run_player_season_totals, bx.PLAYER_SEASON_TOTALS_SQL),
    "game_winning_edge": (bx.run_game_winning_edge, bx.GAME_WINNING_EDGE_SQL),
    "community_cohort": (ch.run_community_cohort, ch.COHORT_SQL),
    "active_condition_users": (ch.run_active_condition_users, ch.ACTIVE_CONDITION_USERS_SQL),
    "condition_cohort": (ch.run_condition_cohort, ch.CONDITION_COHORT_SQL),
    "recency_flags": (ch.run_recency_flags, ch.RECENCY_FLAGS_SQL),
    "latest_health_report": (ch.run_latest_health_report, ch.LATEST_HEALTH_SQL),
    "latest_survey_answers": (ch.run_latest_survey_answers, ch.LATEST_ANSWERS_SQL),
    "cohort_profile": (ch.run_cohort_profile, ch.COHORT_PROFILE_SQL),
    "cohort_symptoms": (ch.run_cohort_symptoms, ch.COHORT_SYMPTOMS_SQL),
    "cohort_treatments": (ch.run_cohort_treatments, ch.COHORT_TREATMENTS_SQL),
    "comorbidity_counts": (ch.run_comorbidity_counts, ch.COMORBIDITY_COUNTS_SQL),
    "treatment_t2d_association": (ch.run_treatment_t2d_association, ch.TREATMENT_ASSOCIATION_SQL),
    "data_freshness": (ch.run_data_freshness, ch.DATA_FRESHNESS_SQL),
    "tagged_post_comments": (ch.run_tagged_post_comments, ch.TAGGED_POST_COMMENTS_SQL),
    "community_feed_events": (ch.run_community_feed_events, ch.COMMUNITY_FEED_EVENTS_SQL),
    "feed_active_days": (ch.run_feed_active_days, ch.FEED_ACTIVE_DAYS_SQL),
    "weekly_active_users": (ch.run_weekly_active_users, ch.WEEKLY_ACTIVE_USERS_SQL),
    "peer_interaction": (ch.run_peer_interaction, ch.PEER_INTERACTION_SQL),
    "weekly_peer_interaction": (ch.run_weekly_peer_interaction, ch.WEEKLY_PEER_INTERACTION_SQL),
    "cohort_overview": (ch.run_cohort_overview, ch.COHORT_OVERVIEW_SQL),
    "age_histogram": (ch.run_age_histogram, ch.AGE_HISTOGRAM_SQL),
    "latest_symptoms": (ch.run_latest_symptoms, ch.LATEST_SYMPTOMS_SQL),
    "symptom_severity_shares": (ch.run_symptom_severity_shares, ch.SYMPTOM_SEVERITY_SHARES_SQL),
    "latest_treatment_evaluations": (ch.run_latest_treatment_evaluations, ch.LATEST_TREATMENT_EVALUATIONS_SQL),
    "treatment_rating_shares": (ch.run_treatment_rating_shares, ch.TREATMENT_RATING_SHARES_SQL),
    "survey_answer_shares": (ch.run_survey_answer_shares, ch.SURVEY_ANSWER_SHARES_SQL),
    "top_comorbidities": (ch.run_top_comorbidities, ch.TOP_COMORBIDITIES_SQL),
    "top_treatments": (ch.run_top_treatments, ch.TOP_TREATMENTS_SQL),
    "top_symptoms": (ch.run_top_symptoms, ch.TOP_SYMPTOMS_SQL),
    "symptom_report_validation": (ch.run_symptom_report_validation, ch.SYMPTOM_REPORT_STATUS_SQL),
    "approx_distinct_symptoms_per_user": (ch.run_approx_distinct_symptoms_per_user,
                                          ch.DISTINCT_SYMPTOMS_PER_USER_SQL),
    "publication_index": (ct.run_publication_index, ct.PUBLICATION_INDEX_SQL),
    "signup_retention": (oc.run_signup_retention, oc.SIGNUP_RETENTION_SQL),
    "symptom_change_after_treatment": (oc.run_symptom_change_after_treatment, oc.SYMPTOM_CHANGE_SQL),
    "engagement_wellbeing_link": (oc.run_engagement_wellbeing_link, oc.ENGAGEMENT_WELLBEING_SQL),
}

STORE_CASES = {
    "box_score_daily_ingest": (ms.run_box_score_daily_ingest, ms.DAILY_INGEST_SQL),
    "box_score_range_ingest": (ms.run_box_score_range_ingest, ms.RANGE_INGEST_SQL),
    "box_score_history_backfill": (ms.run_box_score_history_backfill, ms.RANGE_INGEST_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _compare(spark, folder, run, sql):
    df = run(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = _duck(folder).execute(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert df.columns == [d[0] for d in res.description]
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, name):
    run, sql = CASES[name]
    _compare(spark, f"{data_dir}/sf0.01", run, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    run, sql = CASES[name]
    _compare(spark, f"{data_dir}/odd", run, sql)


@pytest.mark.parametrize("name", sorted(STORE_CASES))
def test_store_loads_match_expected_sql(spark, data_dir, name):
    run, sql = STORE_CASES[name]
    _compare(spark, f"{data_dir}/sf0.001", run, sql)


def test_winning_edge_matches_sql_where_games_exist(spark, data_dir):
    """The smaller scales land no game with both teams, so compare at sf0.1."""
    _compare(spark, f"{data_dir}/sf0.1", bx.run_game_winning_edge, bx.GAME_WINNING_EDGE_SQL)
