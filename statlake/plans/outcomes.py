"""Jobs on what became of members, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlake.functions import scales
from statlake.operators import outcomes
from statlake.operators.cohorts import SURVEY_QUESTIONS
from statlake.operators.reports import SURVEY_SCALES
from statlake.plans.cohorts import COHORT_SQL, cohort_of, warehouse


def run_signup_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per sign-up month, how many members had a session in each later month."""
    w = warehouse(spark, base)
    return outcomes.signup_retention(w.users, w.daily_activity)


def run_symptom_change_after_treatment(spark: SparkSession, base: str) -> DataFrame:
    """Per treatment and symptom, whether severity changed after users started it."""
    w = warehouse(spark, base)
    return outcomes.symptom_change_after_treatment(w.user_treatments, w.symptom_reports)


def run_engagement_wellbeing_link(spark: SparkSession, base: str) -> DataFrame:
    """Per wellbeing question and month, how answers go with activity in the 90 days before."""
    w = warehouse(spark, base)
    return outcomes.engagement_wellbeing_link(cohort_of(w), w.health_reports, w.survey_answers, w.daily_activity)


SIGNUP_RETENTION_SQL = (
    "WITH m AS (SELECT user_id, site_user_id, CAST(date_trunc('month', created_at) AS DATE) AS signup_month "
    "FROM users WHERE created_at IS NOT NULL), n AS (SELECT signup_month, count(DISTINCT site_user_id) AS members "
    "FROM m GROUP BY 1), a AS (SELECT user_id, CAST(date_trunc('month', calendar_date) AS DATE) AS activity_month "
    "FROM daily_activity WHERE sessions > 0), c AS (SELECT signup_month, activity_month, "
    "count(DISTINCT site_user_id) AS active FROM m JOIN a USING (user_id) WHERE activity_month >= signup_month "
    "GROUP BY 1, 2) SELECT signup_month, activity_month, "
    "CAST(datediff('month', signup_month, activity_month) AS INTEGER) AS months_since, members, active, "
    "active / members AS share FROM c JOIN n USING (signup_month)")


def _levels(column: str, labels: list[str]) -> str:
    quoted = ", ".join("'" + label.replace("'", "''") + "'" for label in labels)
    return f"nullif(list_position([{quoted}], {column}), 0)"


SYMPTOM_CHANGE_SQL = (
    "WITH s AS (SELECT user_id, treatment_id, min(overall_start_date) AS start FROM user_treatments "
    "WHERE overall_start_date IS NOT NULL GROUP BY 1, 2), r AS (SELECT DISTINCT report_id, user_id, symptom_name, "
    f"report_start_date AS reported, {_levels('symptom_severity_label', scales.SEVERITY)} AS level FROM symptom_reports "
    "WHERE report_start_date IS NOT NULL), p AS (SELECT treatment_id, s.user_id, symptom_name, "
    "arg_max(level, row(reported, report_id)) FILTER (WHERE reported >= start) "
    "- arg_max(level, row(reported, report_id)) FILTER (WHERE reported < start) AS change "
    "FROM s JOIN r USING (user_id) WHERE level IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT treatment_id, symptom_name, count(*) AS users, count(*) FILTER (WHERE change < 0) AS improved, "
    "count(*) FILTER (WHERE change = 0) AS unchanged, count(*) FILTER (WHERE change > 0) AS worsened, "
    "avg(change) AS mean_change FROM p WHERE change IS NOT NULL GROUP BY 1, 2")

_RATINGS_SQL = " UNION ALL ".join(
    [f"SELECT user_id, start_date, '{q}' AS question, {_levels(q, SURVEY_SCALES[q])} AS level FROM health_reports"
     for q in outcomes.HEALTH_QUESTIONS]
    + [f"SELECT user_id, start_date, '{q}', {_levels(column, SURVEY_SCALES[q])} FROM answers "
       f"WHERE question = '{text}'" for q, (text, column) in SURVEY_QUESTIONS.items()])

ENGAGEMENT_WELLBEING_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), answers AS (SELECT DISTINCT ON (answer_id) * FROM survey_answers), "
    f"r AS (SELECT row_number() OVER () AS id, * FROM ({_RATINGS_SQL}) WHERE start_date IS NOT NULL "
    "AND level IS NOT NULL AND user_id IN (SELECT user_id FROM cohort)), "
    "x AS (SELECT r.id, any_value(question) AS question, any_value(start_date) AS start_date, any_value(level) AS level, "
    "count(DISTINCT calendar_date) AS days FROM r LEFT JOIN daily_activity a ON a.user_id = r.user_id AND sessions > 0 "
    "AND calendar_date < start_date AND calendar_date >= start_date - 90 GROUP BY r.id) "
    "SELECT question, CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS ratings, "
    "avg(level) AS mean_level, avg(days) AS mean_active_days, CASE WHEN min(level) < max(level) "
    "AND min(days) < max(days) THEN round(corr(level, days), 4) END AS correlation FROM x GROUP BY 1, 2")
