"""Community-warehouse jobs: cohorts, per-user views, engagement and report tables.

Defaults describe one report run: the type 2 diabetes community and its feed
tag, reported as of 2025-01-01 over the two years of activity before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import cohorts as co
from statlake.operators import engagement as en
from statlake.operators import reports as rp
from statlake.session import prepare, work_dir
from statlake.sources.tables import Warehouse

AS_OF = "2025-01-01"
COMMUNITY = "Type 2 Diabetes"
CONDITION = "diabetes type 2"
FEED_TAG = "_PostedToCommunity:1"
RANGE_START = "2023-01-01"
RANGE_END = "2025-01-01"


def warehouse(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(prepare(spark), base)


def cohort_of(w: Warehouse, community: str | None = COMMUNITY) -> DataFrame:
    return co.community_cohort(w.users, w.memberships, community)


def profile_view(w: Warehouse, community: str | None = COMMUNITY, as_of: str = AS_OF) -> DataFrame:
    return co.cohort_profile(w.users, w.memberships, w.profiles, w.health_reports,
                             w.survey_answers, as_of, community)


def treatment_rows(w: Warehouse, community: str | None = COMMUNITY) -> DataFrame:
    return co.cohort_treatments(w.user_treatments, w.treatments, cohort_of(w, community))


def latest_symptom_rows(w: Warehouse, community: str | None = COMMUNITY) -> DataFrame:
    return rp.latest_cohort_symptoms(w.symptom_reports, cohort_of(w, community))


def latest_evaluation_rows(w: Warehouse, community: str | None = COMMUNITY) -> DataFrame:
    return rp.latest_treatment_evaluations(treatment_rows(w, community))


def run_community_cohort(spark: SparkSession, base: str) -> DataFrame:
    return cohort_of(warehouse(spark, base))


def run_active_condition_users(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.active_condition_users(w.users, w.profiles, AS_OF, CONDITION)


def run_condition_cohort(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.condition_cohort(w.users, w.profiles, CONDITION)


def run_recency_flags(spark: SparkSession, base: str) -> DataFrame:
    return co.recency_flags(warehouse(spark, base).profiles, AS_OF).select(
        "user_id", "signed_up_90d", "active_90d", "last_activity_date", "condition_count", "age")


def run_latest_health_report(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.latest_health_report(w.health_reports, cohort_of(w))


def run_latest_survey_answers(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.latest_survey_answers(w.survey_answers, cohort_of(w))


def run_cohort_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile_view(warehouse(spark, base))


def run_cohort_symptoms(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.cohort_symptom_extract(w.symptom_reports, cohort_of(w))


def run_cohort_treatments(spark: SparkSession, base: str) -> DataFrame:
    return treatment_rows(warehouse(spark, base))


def run_comorbidity_counts(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return co.comorbidity_counts(w.profiles, cohort_of(w))


def run_treatment_t2d_association(spark: SparkSession, base: str) -> DataFrame:
    return co.treatment_association(warehouse(spark, base).treatments).select(
        "treatment_id", "treatment_name", "association")


def run_data_freshness(spark: SparkSession, base: str) -> DataFrame:
    return co.data_freshness(warehouse(spark, base).users)


def run_tagged_post_comments(spark: SparkSession, base: str) -> DataFrame:
    return en.tagged_post_comments(warehouse(spark, base).feed_events, FEED_TAG)


def run_community_feed_events(spark: SparkSession, base: str) -> DataFrame:
    return en.community_feed_events(warehouse(spark, base).feed_events, FEED_TAG)


def run_feed_active_days(spark: SparkSession, base: str) -> DataFrame:
    return en.feed_active_days(warehouse(spark, base).feed_events, FEED_TAG, RANGE_START, RANGE_END)


def run_engagement_by_range(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return en.engagement_by_range(w.users, w.profiles, w.memberships, w.daily_activity,
                                  w.feed_events, RANGE_START, RANGE_END, FEED_TAG, CONDITION)


def run_weekly_engagement(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return en.weekly_engagement(w.users, w.profiles, w.memberships, w.daily_activity,
                                w.feed_events, RANGE_START, RANGE_END, FEED_TAG, CONDITION)


def run_weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return en.weekly_active_users(w.daily_activity, w.users, w.feed_events,
                                  RANGE_START, RANGE_END, FEED_TAG)


def run_peer_interaction(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return en.peer_interaction(w.daily_activity, cohort_of(w), RANGE_START, RANGE_END)


def run_weekly_peer_interaction(spark: SparkSession, base: str) -> DataFrame:
    w = warehouse(spark, base)
    return en.weekly_peer_interaction(w.daily_activity, cohort_of(w), RANGE_START, RANGE_END)


def run_approx_weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return en.approx_weekly_active_users(warehouse(spark, base).daily_activity)


def run_approx_session_minute_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return en.approx_session_minute_quantiles(warehouse(spark, base).daily_activity)


def run_approx_distinct_symptoms_per_user(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_distinct_symptoms_per_user(warehouse(spark, base).symptom_reports)


def run_cohort_overview(spark: SparkSession, base: str) -> DataFrame:
    return rp.cohort_overview(profile_view(warehouse(spark, base)), COMMUNITY)


def run_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rp.age_histogram(profile_view(warehouse(spark, base)), COMMUNITY, AS_OF, "sex")


def run_latest_symptoms(spark: SparkSession, base: str) -> DataFrame:
    return latest_symptom_rows(warehouse(spark, base)).select(
        "user_id", "symptom_name", F.to_date("report_start_date").alias("report_start_date"),
        "symptom_severity_label")


def run_symptom_severity_shares(spark: SparkSession, base: str) -> DataFrame:
    return rp.symptom_severity_shares(latest_symptom_rows(warehouse(spark, base)))


def run_latest_treatment_evaluations(spark: SparkSession, base: str) -> DataFrame:
    return latest_evaluation_rows(warehouse(spark, base)).select(
        "user_id", "treatment_id", "treatment_name", "user_treatment_evaluation_id",
        "evaluation_date", "adherence_label", "burden_label", "side_effects_label",
        "efficacy_for_purpose_label")


def run_treatment_rating_shares(spark: SparkSession, base: str) -> DataFrame:
    return rp.treatment_rating_shares(latest_evaluation_rows(warehouse(spark, base)), "efficacy")


def run_survey_answer_shares(spark: SparkSession, base: str) -> DataFrame:
    return rp.survey_answer_shares(profile_view(warehouse(spark, base)))


def run_top_comorbidities(spark: SparkSession, base: str) -> DataFrame:
    return rp.top_comorbidities(profile_view(warehouse(spark, base)), CONDITION)


def run_top_treatments(spark: SparkSession, base: str) -> DataFrame:
    return rp.top_treatments(treatment_rows(warehouse(spark, base)))


def run_top_symptoms(spark: SparkSession, base: str) -> DataFrame:
    return rp.top_symptoms(latest_symptom_rows(warehouse(spark, base)))


def validate_symptom_reports(spark: SparkSession, reports: DataFrame, out: str) -> DataFrame:
    """Write each valid report once to ``out/target=clean`` and the others, with their
    status, to ``out/target=quarantine`` in one pass; return both as read back."""
    checked = rp.symptom_report_status(reports).withColumn(
        "target", F.when(F.col("status") == "ok", "clean").otherwise("quarantine"))
    checked.write.mode("overwrite").partitionBy("target").parquet(out)
    return spark.read.parquet(out).drop("target")


def run_symptom_report_validation(spark: SparkSession, base: str) -> DataFrame:
    out = validate_symptom_reports(spark, warehouse(spark, base).symptom_reports,
                                   work_dir(spark, "symptom-validation"))
    return out.select("report_id", "user_id", "symptom_name", "status", "repeats")


# Expected-result SQL (DuckDB) for the jobs above, over the landed tables as views.

_Q = {q: text for q, (text, _) in co.SURVEY_QUESTIONS.items()}


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


COHORT_SQL = (
    "SELECT user_id, site_user_id FROM users WHERE site_user_id IN "
    f"(SELECT site_user_id FROM memberships WHERE community_name = '{COMMUNITY}')")

ACTIVE_CONDITION_USERS_SQL = (
    f"SELECT user_id FROM profiles WHERE coalesce(list_contains(condition_names, '{CONDITION}'), false) "
    f"AND user_id IN (SELECT user_id FROM users WHERE last_activity_time >= "
    f"CAST(DATE '{AS_OF}' AS TIMESTAMPTZ) - INTERVAL 90 DAY)")

CONDITION_COHORT_SQL = (
    "SELECT DISTINCT u.site_user_id, u.metric_guid, u.user_id FROM profiles p "
    "LEFT JOIN users u ON p.user_id = u.user_id "
    f"WHERE coalesce(list_contains(p.condition_names, '{CONDITION}'), false)")

_FLAGS = (
    f"CAST(p.created_at AS DATE) > DATE '{AS_OF}' - 90 AS signed_up_90d, "
    f"CAST(p.last_activity_time AS DATE) > DATE '{AS_OF}' - 90 AS active_90d, "
    "CAST(p.last_activity_time AS DATE) AS last_activity_date, "
    "CAST(CASE WHEN len(p.condition_ids) > 0 THEN len(p.condition_ids) END AS INTEGER) AS condition_count")

RECENCY_FLAGS_SQL = (
    f"SELECT p.user_id, {_FLAGS}, CAST(year(DATE '{AS_OF}') - p.birth_year AS INTEGER) AS age "
    "FROM profiles p")

# Bodies below refer to a CTE named ``cohort``.
_HEALTH_BODY = (
    "SELECT user_id, start_date, health_overall_rating_label, health_change_rating_label FROM "
    "(SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC NULLS FIRST, "
    "report_id DESC) AS rn FROM health_reports WHERE user_id IN (SELECT user_id FROM cohort)) "
    "WHERE rn = 1")

_ANSWERS_BODY = (
    "WITH a AS (SELECT user_id, question, "
    f"CASE WHEN question = '{_Q['glucose_control']}' THEN how_well_rating_label "
    "ELSE how_often_rating_label END AS answer, row_number() OVER (PARTITION BY user_id, question "
    "ORDER BY start_date DESC NULLS FIRST, answer_id DESC) AS rn FROM survey_answers "
    f"WHERE question IN ({_in_list(_Q.values())}) AND user_id IN (SELECT user_id FROM cohort)) "
    "SELECT user_id, "
    + ", ".join(f"max(answer) FILTER (WHERE question = '{t}') AS {q}" for q, t in _Q.items())
    + " FROM a WHERE rn = 1 GROUP BY user_id")

LATEST_HEALTH_SQL = f"WITH cohort AS ({COHORT_SQL}) {_HEALTH_BODY}"
LATEST_ANSWERS_SQL = f"WITH cohort AS ({COHORT_SQL}) SELECT * FROM ({_ANSWERS_BODY})"

_PROFILE_BODY = (
    "SELECT c.user_id, CASE WHEN p.user_id IS NOT NULL THEN c.site_user_id END AS site_user_id, "
    f"m.community_name, {_FLAGS}, p.birth_year, p.sex, p.race_code, p.ethnicity_code, "
    "p.primary_condition_name, p.condition_names, h.health_overall_rating_label, "
    "h.health_change_rating_label, " + ", ".join(f"s.{q}" for q in _Q)
    + " FROM cohort c LEFT JOIN profiles p ON p.user_id = c.user_id "
    "LEFT JOIN memberships m ON p.user_id IS NOT NULL AND m.site_user_id = c.site_user_id "
    "LEFT JOIN h ON h.user_id = p.user_id LEFT JOIN s ON s.user_id = p.user_id")

_PROFILE_CTES = (f"cohort AS ({COHORT_SQL}), h AS ({_HEALTH_BODY}), s AS ({_ANSWERS_BODY}), "
                 f"profile AS ({_PROFILE_BODY})")

COHORT_PROFILE_SQL = f"WITH {_PROFILE_CTES} SELECT * FROM profile"

_SYMPTOM_ROWS = (
    f"SELECT * FROM symptom_reports WHERE symptom_name IN ({_in_list(co.FETCHED_SYMPTOMS)}) "
    "AND user_id IN (SELECT user_id FROM cohort)")

COHORT_SYMPTOMS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}) SELECT user_id, CAST(report_start_date AS DATE) AS report_start_date, "
    f"symptom_name, symptom_severity_label FROM ({_SYMPTOM_ROWS}) ORDER BY created_at DESC")

_TREATMENT_BODY = (
    "SELECT c.user_id, ut.treatment_id, t.treatment_name, ut.overall_start_date, "
    "ut.user_treatment_evaluation_id, ut.evaluation_date, ut.adherence_label, ut.burden_label, "
    "ut.side_effects_label, unnest(CASE WHEN len(ut.efficacy_labels) > 0 THEN ut.efficacy_labels "
    "ELSE [NULL::VARCHAR] END) AS efficacy_for_purpose_label, "
    f"CASE WHEN coalesce(list_contains(t.commonly_prescribed_for_condition_ids, {co.T2D_CONDITION_ID}), false) "
    "THEN 't2d' ELSE 'not_t2d' END AS t2d_association FROM cohort c "
    "LEFT JOIN user_treatments ut ON ut.user_id = c.user_id "
    "LEFT JOIN treatments t ON t.treatment_id = ut.treatment_id")

COHORT_TREATMENTS_SQL = f"WITH cohort AS ({COHORT_SQL}) {_TREATMENT_BODY}"

COMORBIDITY_COUNTS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), x AS (SELECT c.user_id, unnest(CASE WHEN len(p.condition_names) > 0 "
    "THEN p.condition_names ELSE [NULL::VARCHAR] END) AS condition_name FROM cohort c "
    "LEFT JOIN profiles p ON p.user_id = c.user_id) SELECT condition_name, "
    "count(DISTINCT user_id) AS members FROM x GROUP BY condition_name "
    "ORDER BY members DESC, condition_name NULLS LAST")

TREATMENT_ASSOCIATION_SQL = (
    "SELECT treatment_id, treatment_name, CASE WHEN coalesce(list_contains("
    f"commonly_prescribed_for_condition_ids, {co.T2D_CONDITION_ID}), false) THEN 't2d' "
    "ELSE 'not_t2d' END AS association FROM treatments")

DATA_FRESHNESS_SQL = "SELECT max(CAST(created_at AS DATE)) AS fresh_date FROM users"

_TAGGED_POSTS = (f"SELECT * FROM feed_events WHERE event_kind = 'post' "
                 f"AND coalesce(list_contains(tags, '{FEED_TAG}'), false)")

TAGGED_POST_COMMENTS_SQL = (
    "SELECT site_user_id, stream_event_id, created_at FROM feed_events WHERE event_kind = 'comment' "
    f"AND parent_event_id IN (SELECT stream_event_id FROM ({_TAGGED_POSTS}))")

COMMUNITY_FEED_EVENTS_SQL = (
    f"SELECT site_user_id, stream_event_id, created_at FROM ({_TAGGED_POSTS}) "
    f"UNION SELECT * FROM ({TAGGED_POST_COMMENTS_SQL})")

_RANGE = f"BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}' - 1"

FEED_ACTIVE_DAYS_SQL = (
    "SELECT site_user_id, count(DISTINCT CAST(created_at AS DATE)) AS feed_days "
    f"FROM ({COMMUNITY_FEED_EVENTS_SQL}) WHERE CAST(created_at AS DATE) {_RANGE} GROUP BY site_user_id")

_WEEK = (f"CAST(calendar_date - CAST(datediff('day', DATE '{RANGE_START}', calendar_date) % 7 "
         "AS INTEGER) AS DATE)")
_WEEKS = (f"SELECT CAST(unnest(generate_series(DATE '{RANGE_START}', DATE '{RANGE_END}' - 1, "
          "INTERVAL 7 DAY)) AS DATE) AS week")

_MEASURE_TESTS = {
    "sessions": "sessions > 0", "checkins": "instant_mes_day", "forum_posts": "forum_posts > 0",
    "feed": "feed", "symptom_reports": "symptom_reports > 0",
    "treatment_evaluations": "treatment_evaluations > 0",
}

WEEKLY_ACTIVE_USERS_SQL = (
    f"WITH ev AS ({COMMUNITY_FEED_EVENTS_SQL}), fd AS (SELECT DISTINCT u.user_id, "
    "CAST(e.created_at AS DATE) AS d FROM ev e JOIN users u ON u.site_user_id = e.site_user_id), "
    f"a AS (SELECT da.*, fd.user_id IS NOT NULL AS feed, {_WEEK} AS week FROM daily_activity da "
    "LEFT JOIN fd ON fd.user_id = da.user_id AND fd.d = da.calendar_date "
    f"WHERE calendar_date {_RANGE}), c AS ("
    + " UNION ALL ".join(f"SELECT week, '{m}' AS measure, count(DISTINCT user_id) AS users FROM a "
                         f"WHERE {t} GROUP BY week" for m, t in _MEASURE_TESTS.items())
    + f"), w AS ({_WEEKS}), m AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{m}')" for m in _MEASURE_TESTS) + ") t(measure)) "
    "SELECT w.week, m.measure, coalesce(c.users, 0) AS users FROM w CROSS JOIN m "
    "LEFT JOIN c ON c.week = w.week AND c.measure = m.measure")

_PEER_AGGS = (
    "count(DISTINCT CASE WHEN pms_sent > 0 THEN user_id END) AS message_senders, "
    "CAST(sum(pms_sent) FILTER (WHERE pms_sent > 0) AS BIGINT) AS messages, "
    "count(DISTINCT CASE WHEN feed_follows > 0 THEN user_id END) AS followers, "
    "CAST(sum(feed_follows) FILTER (WHERE feed_follows > 0) AS BIGINT) AS follows")

PEER_INTERACTION_SQL = (
    f"WITH cohort AS ({COHORT_SQL}) SELECT DATE '{RANGE_START}' AS week_of, {_PEER_AGGS} "
    f"FROM daily_activity WHERE user_id IN (SELECT user_id FROM cohort) AND calendar_date {_RANGE}")

WEEKLY_PEER_INTERACTION_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), g AS (SELECT {_WEEK} AS week_of, {_PEER_AGGS} FROM daily_activity "
    f"WHERE user_id IN (SELECT user_id FROM cohort) AND calendar_date {_RANGE} GROUP BY 1), "
    f"w AS ({_WEEKS}) SELECT w.week AS week_of, coalesce(g.message_senders, 0) AS message_senders, "
    "g.messages, coalesce(g.followers, 0) AS followers, g.follows FROM w "
    "LEFT JOIN g ON g.week_of = w.week")

COHORT_OVERVIEW_SQL = (
    f"WITH {_PROFILE_CTES}, r AS (SELECT count(*) AS members, count(*) FILTER (WHERE active_90d) AS active, "
    f"count(*) FILTER (WHERE signed_up_90d) AS new FROM profile WHERE community_name = '{COMMUNITY}') "
    "SELECT 1 AS ordinal, 'members' AS measure, members AS count FROM r UNION ALL "
    "SELECT 2, 'active', active FROM r UNION ALL SELECT 3, 'new', new FROM r")

AGE_HISTOGRAM_SQL = (
    f"WITH {_PROFILE_CTES}, r AS (SELECT sex AS group_value, year(DATE '{AS_OF}') - birth_year AS age "
    f"FROM profile WHERE community_name = '{COMMUNITY}' AND birth_year IS NOT NULL "
    "AND sex IS NOT NULL AND sex <> ''), b AS (SELECT min(age) AS lo, "
    "CAST(max(age) - min(age) AS DOUBLE) / 49 AS w FROM r), x AS (SELECT group_value, "
    "CAST(CASE WHEN w = 0 THEN 0 ELSE ceil((age - lo) / w - 0.5) END AS INTEGER) AS bin, lo, w "
    "FROM r, b) SELECT group_value, bin, lo + bin * w AS bin_center, count(*) AS count "
    "FROM x GROUP BY group_value, bin, lo, w")

_LATEST_SYMPTOMS_BODY = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, symptom_name "
    "ORDER BY report_start_date DESC NULLS LAST, report_id DESC) AS rn "
    f"FROM ({_SYMPTOM_ROWS})) WHERE rn = 1")

LATEST_SYMPTOMS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}) SELECT user_id, symptom_name, "
    "CAST(report_start_date AS DATE) AS report_start_date, symptom_severity_label "
    f"FROM ({_LATEST_SYMPTOMS_BODY})")

SYMPTOM_SEVERITY_SHARES_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), l AS ({_LATEST_SYMPTOMS_BODY}), c AS (SELECT "
    "CASE WHEN symptom_name = 'nerve pain (neuralgia)' THEN 'nerve pain' ELSE symptom_name END "
    "AS display_name, symptom_severity_label AS severity, count(*) AS count FROM l "
    f"WHERE symptom_name IN ({_in_list(rp.CHARTED_SYMPTOMS)}) AND symptom_severity_label IS NOT NULL "
    "GROUP BY 1, 2), t AS (SELECT *, sum(count) OVER (PARTITION BY display_name) AS total FROM c) "
    "SELECT display_name, severity, CAST(CASE severity WHEN 'None' THEN 1 WHEN 'Mild' THEN 2 "
    "WHEN 'Moderate' THEN 3 WHEN 'Severe' THEN 4 END AS INTEGER) AS level_order, count, "
    "count / total AS share, CAST(total AS BIGINT) AS total, "
    "display_name || chr(10) || '(n=' || CAST(total AS BIGINT) || ')' AS label FROM t")

_LATEST_EVAL_BODY = (
    "SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY user_id, treatment_id "
    "ORDER BY evaluation_date DESC NULLS LAST, user_treatment_evaluation_id DESC) AS rk "
    f"FROM ({_TREATMENT_BODY}) WHERE user_treatment_evaluation_id IS NOT NULL) WHERE rk = 1")

LATEST_TREATMENT_EVALUATIONS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}) SELECT user_id, treatment_id, treatment_name, "
    "user_treatment_evaluation_id, evaluation_date, adherence_label, burden_label, "
    f"side_effects_label, efficacy_for_purpose_label FROM ({_LATEST_EVAL_BODY})")


def _level_case(column: str, levels) -> str:
    whens = " ".join(f"WHEN {column} = '{v.replace(chr(39), chr(39) * 2)}' THEN {i + 1}"
                     for i, v in enumerate(levels))
    return f"CAST(CASE {whens} END AS INTEGER)"


TREATMENT_RATING_SHARES_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), l AS ({_LATEST_EVAL_BODY}), c AS (SELECT treatment_name, "
    "efficacy_for_purpose_label AS level, count(*) AS count FROM l "
    "WHERE efficacy_for_purpose_label IS NOT NULL GROUP BY 1, 2), "
    "t AS (SELECT *, sum(count) OVER (PARTITION BY treatment_name) AS total FROM c) "
    f"SELECT treatment_name, level, {_level_case('level', rp.RATINGS['efficacy'][1])} AS level_order, "
    "count, count / total AS share, CAST(total AS BIGINT) AS total FROM t")

SURVEY_ANSWER_SHARES_SQL = (
    f"WITH {_PROFILE_CTES}, u AS (SELECT question, answer FROM profile UNPIVOT (answer FOR question IN ("
    + ", ".join(rp.SURVEY_SCALES) + "))), c AS (SELECT question, answer, count(*) AS count FROM u "
    "WHERE answer IS NOT NULL GROUP BY 1, 2), t AS (SELECT *, sum(count) OVER (PARTITION BY question) "
    "AS total FROM c) SELECT question, answer, CASE "
    + " ".join(f"WHEN question = '{q}' THEN {_level_case('answer', lv)}" for q, lv in rp.SURVEY_SCALES.items())
    + " END AS level_order, count, count / total AS share, CAST(total AS BIGINT) AS total FROM t")

TOP_COMORBIDITIES_SQL = (
    f"WITH {_PROFILE_CTES}, n AS (SELECT unnest(condition_names) AS condition_name FROM profile), "
    "c AS (SELECT condition_name, count(*) AS count FROM n WHERE condition_name IS NOT NULL "
    f"AND condition_name <> '' AND condition_name <> '{CONDITION}' GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, condition_name) AS INTEGER) AS rank, "
    "condition_name, count FROM c ORDER BY count DESC, condition_name LIMIT 10")

TOP_TREATMENTS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), c AS (SELECT treatment_name, count(*) AS count "
    f"FROM ({_TREATMENT_BODY}) WHERE treatment_name IS NOT NULL GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, treatment_name) AS INTEGER) AS rank, "
    "treatment_name, count FROM c ORDER BY count DESC, treatment_name LIMIT 10")

TOP_SYMPTOMS_SQL = (
    f"WITH cohort AS ({COHORT_SQL}), c AS (SELECT symptom_name, count(DISTINCT user_id) AS users "
    f"FROM ({_LATEST_SYMPTOMS_BODY}) GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY users DESC, symptom_name) AS INTEGER) AS rank, "
    "symptom_name, users FROM c ORDER BY users DESC, symptom_name LIMIT 10")

SYMPTOM_REPORT_STATUS_SQL = (
    "SELECT report_id, any_value(user_id) AS user_id, any_value(symptom_name) AS symptom_name, "
    "CASE WHEN any_value(report_start_date) IS NULL THEN 'missing_start' "
    "WHEN any_value(symptom_severity_label) IS NOT NULL AND any_value(symptom_severity_label) "
    "NOT IN ('None', 'Mild', 'Moderate', 'Severe') THEN 'unknown_severity' ELSE 'ok' END AS status, "
    "count(*) AS repeats FROM symptom_reports GROUP BY report_id")

DISTINCT_SYMPTOMS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS reports, "
    "CAST(count(DISTINCT symptom_name) AS DOUBLE) AS symptoms_estimate "
    "FROM symptom_reports GROUP BY user_id")
