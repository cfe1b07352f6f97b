"""Cohort views on a small hand-built warehouse with multi-membership, missing
profiles, NULL dates and boundary timestamps. All people here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statlake.operators import cohorts as co
from statlake.operators import reports as rp

D = dt.date
TS = dt.datetime
AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def wh(spark):
    users = spark.createDataFrame([
        (1, "u1", "g1", TS(2024, 12, 1), TS(2024, 10, 3, 0, 0)),   # exactly 90 days before as_of
        (2, "u2", None, TS(2020, 1, 1), TS(2024, 10, 2, 23, 59)),
        (3, "u3", "g3", None, None),
        (4, "u4", "g4", TS(2024, 11, 1), TS(2024, 12, 30)),
    ], "site_user_id bigint, user_id string, metric_guid string, created_at timestamp, last_activity_time timestamp")
    memberships = spark.createDataFrame([
        (1, 1, "Type 2 Diabetes", None), (1, 12, "Type 2 Diabetes Caregivers", None),
        (1, 1, "Type 2 Diabetes", None), (2, 12, "Type 2 Diabetes Caregivers", None),
        (3, 1, "Type 2 Diabetes", None),
    ], "site_user_id bigint, community_id bigint, community_name string, joined_at timestamp")
    profiles = spark.createDataFrame([
        ("u1", TS(2024, 12, 1), TS(2024, 10, 3), "diabetes type 2", ["diabetes type 2", "pain, chronic"],
         [50, 7], 1960, "female", None, None, "white", "not_hispanic"),
        ("u2", TS(2020, 1, 1), TS(2024, 10, 2), None, [], [], None, "male", None, None, "", None),
        ("u4", TS(2024, 11, 1), None, None, None, None, 2031, "", None, None, None, None),
    ], "user_id string, created_at timestamp, last_activity_time timestamp, primary_condition_name string, "
       "condition_names array<string>, condition_ids array<bigint>, birth_year int, sex string, "
       "preferred_pronouns string, genders array<string>, race_code string, ethnicity_code string")
    health = spark.createDataFrame([
        (1, "u1", D(2024, 5, 1), "Good", "Better"), (2, "u1", None, "Poor", None),
        (3, "u3", D(2024, 1, 1), "Fair", "Worse"),
    ], "report_id bigint, user_id string, start_date date, health_overall_rating_label string, "
       "health_change_rating_label string")
    answers = spark.createDataFrame([
        (1, "u1", D(2024, 1, 1), "feel connected to others", "Some of the time", None),
        (2, "u1", D(2024, 2, 1), "feel connected to others", "All of the time", None),
        (2, "u1", D(2024, 2, 1), "feel connected to others", "All of the time", None),
        (3, "u1", D(2024, 2, 1), "keep your blood glucose within your target range", None, "Very well"),
        (4, "u1", D(2024, 3, 1), "feel hopeful about the future", "Most of the time", None),
    ], "answer_id bigint, user_id string, start_date date, question string, "
       "how_often_rating_label string, how_well_rating_label string")
    return dict(users=users, memberships=memberships, profiles=profiles, health=health, answers=answers)


def test_community_cohort_exact_name(wh):
    cohort = co.community_cohort(wh["users"], wh["memberships"], "Type 2 Diabetes")
    assert sorted(r.user_id for r in cohort.collect()) == ["u1", "u3"]
    anyone = co.community_cohort(wh["users"], wh["memberships"], None)
    assert sorted(r.user_id for r in anyone.collect()) == ["u1", "u2", "u3"]


def test_active_condition_users_inclusive_edge(wh):
    out = co.active_condition_users(wh["users"], wh["profiles"], AS_OF, "diabetes type 2")
    assert [r.user_id for r in out.collect()] == ["u1"]


def test_recency_flags_are_strict(wh):
    out = {r.user_id: r for r in co.recency_flags(wh["profiles"], AS_OF).collect()}
    assert out["u1"].active_90d is False and out["u1"].signed_up_90d is True
    assert out["u4"].active_90d is None and out["u4"].age == -6
    assert out["u2"].condition_count is None and out["u1"].condition_count == 2


def test_condition_cohort_collapses_missing_accounts(spark, wh):
    profiles = wh["profiles"].unionByName(wh["profiles"].where("user_id = 'u1'").withColumn("user_id", F.lit("ghost1"))) \
        .unionByName(wh["profiles"].where("user_id = 'u1'").withColumn("user_id", F.lit("ghost2")))
    out = co.condition_cohort(wh["users"], profiles, "diabetes type 2").collect()
    assert sorted((r.user_id or "-") for r in out) == ["-", "u1"]


def test_latest_health_prefers_undated(wh):
    cohort = co.community_cohort(wh["users"], wh["memberships"], "Type 2 Diabetes")
    out = {r.user_id: r for r in co.latest_health_report(wh["health"], cohort).collect()}
    assert out["u1"].start_date is None and out["u1"].health_overall_rating_label == "Poor"


def test_latest_survey_answers(wh):
    cohort = co.community_cohort(wh["users"], wh["memberships"], "Type 2 Diabetes")
    out = co.latest_survey_answers(wh["answers"], cohort).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.connected_to_others, r.glucose_control, r.take_charge) == ("All of the time", "Very well", None)


def test_profile_view_rows_per_membership(wh):
    view = co.cohort_profile(wh["users"], wh["memberships"], wh["profiles"], wh["health"],
                             wh["answers"], AS_OF, "Type 2 Diabetes")
    rows = view.collect()
    u1 = sorted(r.community_name for r in rows if r.user_id == "u1")
    assert u1 == ["Type 2 Diabetes", "Type 2 Diabetes", "Type 2 Diabetes Caregivers"]
    u3 = [r for r in rows if r.user_id == "u3"]
    assert len(u3) == 1 and all(u3[0][c] is None for c in co.PROFILE_COLUMNS if c != "user_id")
    assert view.columns == co.PROFILE_COLUMNS
    overview = {r.measure: r["count"] for r in rp.cohort_overview(view, "Type 2 Diabetes").collect()}
    assert overview == {"members": 2, "active": 0, "new": 2}
    assert rp.cohort_overview(view, "Lupus").collect()[0]["count"] == 0


def test_comorbidities_null_group(spark, wh):
    cohort = co.community_cohort(wh["users"], wh["memberships"], None)
    out = {r.condition_name: r.members for r in co.comorbidity_counts(wh["profiles"], cohort).collect()}
    assert out == {"diabetes type 2": 1, "pain, chronic": 1, None: 2}


def test_treatment_association(spark):
    t = spark.createDataFrame([(1, "a", [50]), (2, "b", [1, None]), (3, "c", None), (4, "d", [])],
                              "treatment_id bigint, treatment_name string, commonly_prescribed_for_condition_ids array<bigint>")
    out = [r.association for r in co.treatment_association(t).orderBy("treatment_id").collect()]
    assert out == ["t2d", "not_t2d", "not_t2d", "not_t2d"]


def test_cohort_treatments_and_latest_evaluation(spark, wh):
    catalogue = spark.createDataFrame([(10, "metformin", [50]), (11, "walking", None)],
                                      "treatment_id bigint, treatment_name string, commonly_prescribed_for_condition_ids array<bigint>")
    ut = spark.createDataFrame([
        (1, "u1", 10, None, 100, TS(2024, 1, 1), "Always", "A little", "None", ["Major", "Slight"]),
        (2, "u1", 10, None, 101, TS(2024, 6, 1), "Usually", None, None, []),
        (3, "u1", 11, None, None, None, None, None, None, None),
        (4, "u1", 10, None, 102, None, "Never", None, None, ["None"]),
    ], "record_id bigint, user_id string, treatment_id bigint, overall_start_date timestamp, "
       "user_treatment_evaluation_id bigint, evaluation_date timestamp, adherence_label string, "
       "burden_label string, side_effects_label string, efficacy_labels array<string>")
    cohort = co.community_cohort(wh["users"], wh["memberships"], "Type 2 Diabetes")
    rows = co.cohort_treatments(ut, catalogue, cohort)
    got = rows.collect()
    assert len(got) == 6
    u3 = [r for r in got if r.user_id == "u3"]
    assert len(u3) == 1 and u3[0].t2d_association == "not_t2d" and u3[0].treatment_id is None
    latest = rp.latest_treatment_evaluations(rows).collect()
    assert {r.user_treatment_evaluation_id for r in latest} == {101}
    top = rp.top_treatments(rows).collect()
    assert [(r.rank, r.treatment_name, r["count"]) for r in top] == [(1, "metformin", 4), (2, "walking", 1)]


def test_severity_shares(spark):
    latest = spark.createDataFrame([
        ("u1", "sweating", None, 1, "Mild"), ("u2", "sweating", None, 2, "Mild"),
        ("u3", "sweating", None, 3, "Severe"), ("u4", "sweating", None, 4, None),
        ("u1", "nerve pain (neuralgia)", None, 5, "Unknown"),
    ], "user_id string, symptom_name string, report_start_date timestamp, report_id bigint, symptom_severity_label string")
    out = {(r.display_name, r.severity): r for r in rp.symptom_severity_shares(latest).collect()}
    assert out[("sweating", "Mild")].share == pytest.approx(2 / 3)
    assert out[("sweating", "Severe")].total == 3 and out[("sweating", "Severe")].level_order == 4
    assert out[("nerve pain", "Unknown")].level_order is None
    assert out[("sweating", "Mild")].label == "sweating\n(n=3)"


def test_latest_symptom_nulls_lose(spark):
    rows = spark.createDataFrame([
        (1, "u1", None, TS(2024, 1, 5), "pain", "Severe"),
        (2, "u1", TS(2023, 1, 1), TS(2024, 1, 1), "pain", "Mild"),
        (3, "u1", TS(2023, 1, 1), TS(2024, 1, 1), "pain", "None"),
    ], "report_id bigint, user_id string, report_start_date timestamp, created_at timestamp, "
       "symptom_name string, symptom_severity_label string")
    out = rp.latest_symptoms(rows).collect()
    assert [(r.report_id, r.symptom_severity_label) for r in out] == [(3, "None")]


def test_age_histogram_shared_edges(spark):
    profile = spark.createDataFrame(
        [("Type 2 Diabetes", 1975, "female"), ("Type 2 Diabetes", 1925, "male"),
         ("Type 2 Diabetes", 1974, "female"), ("Type 2 Diabetes", None, "male"),
         ("Type 2 Diabetes", 1950, ""), ("Lupus", 1900, "male")],
        "community_name string, birth_year int, sex string")
    out = {(r.group_value, r.bin): (r.bin_center, r["count"])
           for r in rp.age_histogram(profile, "Type 2 Diabetes", AS_OF, "sex").collect()}
    assert out == {("female", 0): (50.0, 1), ("female", 1): pytest.approx((51.02040816, 1)),
                   ("male", 49): (100.0, 1)}


def test_top_comorbidities_excludes_index(spark):
    profile = spark.createDataFrame([(["a", "diabetes type 2", ""],), (["a", None, "b, c"],), (None,)],
                                    "condition_names array<string>")
    out = [(r.rank, r.condition_name, r["count"]) for r in rp.top_comorbidities(profile).collect()]
    assert out == [(1, "a", 2), (2, "b, c", 1)]
