"""Cohorts of the community warehouse and the per-user views built on them.

Users carry two ids: ``site_user_id`` keys memberships and the feed, the hashed
``user_id`` keys the medical and activity tables. ``users`` links them.
Cohorts are key-only frames used in semi joins, so a cohort is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.operators.generic import latest_per_key, newest

# Symptoms the cohort symptom extract fetches, as exact names; spelling and
# case variants are separate symptoms and are not matched.
FETCHED_SYMPTOMS = [
    "depressed_mood", "anxious_mood", "stress", "fatigue", "pain", "feet tingling",
    "feet tingling after sitting for a while", "fingers and feet tingling",
    "nerve pain (neuralgia)", "hands tingling", "sweating", "sweating increased",
    "excessive sweating", "shakiness", "shakiness worsened", "blurry vision",
]

# Survey questions of the profile view: output column -> (exact question text, answer column).
SURVEY_QUESTIONS = {
    "connected_to_others": ("feel connected to others", "how_often_rating_label"),
    "take_charge": ("feel able to take charge of your health", "how_often_rating_label"),
    "live_life": ("feel able to live the life you wanted", "how_often_rating_label"),
    "health_goals": ("feel you were able to stick with your health goals", "how_often_rating_label"),
    "glucose_control": ("keep your blood glucose within your target range", "how_well_rating_label"),
}

# Condition id of type 2 diabetes in the treatment catalogue.
T2D_CONDITION_ID = 50

PROFILE_COLUMNS = [
    "user_id", "site_user_id", "community_name", "signed_up_90d", "active_90d",
    "last_activity_date", "condition_count", "birth_year", "sex", "race_code", "ethnicity_code",
    "primary_condition_name", "condition_names", "health_overall_rating_label",
    "health_change_rating_label", *SURVEY_QUESTIONS,
]


def community_cohort(users: DataFrame, memberships: DataFrame,
                     community: str | None = None) -> DataFrame:
    """Users with a membership of the exactly named community (any community for None).

    A semi join, so repeated memberships never repeat a user.
    """
    members = memberships if community is None else memberships.where(
        F.col("community_name") == F.lit(community))
    return (users.select("user_id", "site_user_id")
            .join(members.select("site_user_id"), "site_user_id", "left_semi")
            .select("user_id", "site_user_id"))


def has_condition(condition: str | None) -> Column:
    """The profile lists ``condition`` exactly, or, for None, any non-NULL condition."""
    names = F.col("condition_names")
    if condition is None:
        return F.coalesce(F.exists(names, lambda x: x.isNotNull()), F.lit(False))
    return F.coalesce(F.array_contains(names, F.lit(condition)), F.lit(False))


def active_condition_users(users: DataFrame, profiles: DataFrame, as_of,
                           condition: str | None = None, days: int = 90) -> DataFrame:
    """Users with the condition whose last activity is at or after ``as_of`` minus ``days``."""
    since = F.lit(as_of).cast("date").cast("timestamp") - F.make_dt_interval(F.lit(days))
    active = users.where(F.col("last_activity_time") >= since).select("user_id")
    return (profiles.where(has_condition(condition)).select("user_id")
            .join(active, "user_id", "left_semi"))


def condition_cohort(users: DataFrame, profiles: DataFrame,
                     condition: str | None = None) -> DataFrame:
    """Distinct account ids ``(site_user_id, metric_guid, user_id)`` of patients with the condition.

    Patients without an account row collapse into one all-NULL row.
    """
    patients = profiles.where(has_condition(condition)).select(F.col("user_id").alias("_patient"))
    accounts = users.select("site_user_id", "metric_guid", "user_id")
    return (patients.join(accounts, patients["_patient"] == accounts["user_id"], "left")
            .select("site_user_id", "metric_guid", "user_id").distinct())


def recency_flags(profiles: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Add sign-up and activity flags (strictly after ``as_of - days``), last activity
    date, condition count (NULL for none) and age."""
    edge = F.date_sub(F.lit(as_of).cast("date"), days)
    ids = F.size("condition_ids")
    return profiles.withColumns({
        "signed_up_90d": F.to_date("created_at") > edge,
        "active_90d": F.to_date("last_activity_time") > edge,
        "last_activity_date": F.to_date("last_activity_time"),
        "condition_count": F.when(ids > 0, ids).cast("int"),
        "age": (F.year(F.lit(as_of).cast("date")) - F.col("birth_year")).cast("int"),
    })


def latest_health_report(health_reports: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort user, the newest report (a NULL date counts as newest; ties to the
    larger report id), all columns taken from that one row.

    Reports are reduced to one per user before the join, so a user with very many
    never meets in one task."""
    latest = latest_per_key(health_reports, ["user_id"], newest("start_date", "report_id", nulls="first"),
                            ["start_date", "health_overall_rating_label", "health_change_rating_label"])
    return latest.join(cohort.select("user_id"), "user_id", "left_semi")


def latest_survey_answers(answers: DataFrame, cohort: DataFrame,
                          questions: dict = SURVEY_QUESTIONS) -> DataFrame:
    """Per cohort user, the newest answer to each listed question, one column per question.

    One grouped aggregate pivots and picks the newest answer at once: per
    question, the max of a (newest-first key, answer) struct. The join to the
    cohort comes after it.
    """
    texts = [q for q, _ in questions.values()]
    asked = answers.where(F.col("question").isin(texts))
    rank = newest("start_date", "answer_id", nulls="first")
    picks = []
    for out, (text, column) in questions.items():
        packed = F.struct(*[c.alias(f"_rank{i}") for i, c in enumerate(rank)],
                          F.col(column).alias("answer"))
        picks.append(F.max(F.when(F.col("question") == text, packed)).alias(out))
    return (asked.groupBy("user_id").agg(*picks).join(cohort.select("user_id"), "user_id", "left_semi")
            .select("user_id", *[F.col(f"{q}.answer").alias(q) for q in questions]))


def cohort_profile(users: DataFrame, memberships: DataFrame, profiles: DataFrame,
                   health_reports: DataFrame, answers: DataFrame, as_of,
                   community: str | None = None) -> DataFrame:
    """The cohort's profile view: one row per cohort user with a profile and membership row.

    Every membership of such a user appears, other communities and repeats
    included. A cohort user without a profile gives a single row that is NULL
    apart from ``user_id``. The joins on ``user_id`` come first and the one on
    ``site_user_id`` last, so each key is shuffled once.
    """
    cohort = community_cohort(users, memberships, community)
    prof = recency_flags(profiles, as_of).withColumn("_has_profile", F.lit(True))
    health = latest_health_report(health_reports, cohort).drop("start_date")
    survey = latest_survey_answers(answers, cohort)
    per_user = (cohort.join(prof.drop("created_at", "last_activity_time"), "user_id", "left")
                .join(health, "user_id", "left").join(survey, "user_id", "left"))
    has = F.coalesce(F.col("_has_profile"), F.lit(False))
    m = memberships.select(F.col("site_user_id").alias("_member"), "community_name")
    joined = per_user.join(m, has & (per_user["site_user_id"] == m["_member"]), "left")
    nulled = {c: F.when(has, F.col(c)) for c in PROFILE_COLUMNS
              if c not in ("user_id", "community_name")}
    return joined.withColumns(nulled).select(*PROFILE_COLUMNS)


def cohort_symptoms(symptom_reports: DataFrame, cohort: DataFrame,
                    names: Sequence[str] = FETCHED_SYMPTOMS) -> DataFrame:
    """The cohort's reports of the listed symptoms with full timestamps and ids, unordered."""
    return (symptom_reports.where(F.col("symptom_name").isin(list(names)))
            .join(cohort.select("user_id"), "user_id", "left_semi"))


def cohort_symptom_extract(symptom_reports: DataFrame, cohort: DataFrame,
                           names: Sequence[str] = FETCHED_SYMPTOMS) -> DataFrame:
    """The extract as served: newest entry first, start as a date, entry time not returned."""
    return (cohort_symptoms(symptom_reports, cohort, names)
            .orderBy(F.desc("created_at"))
            .select("user_id", F.to_date("report_start_date").alias("report_start_date"),
                    "symptom_name", "symptom_severity_label"))


def treatment_association(treatments: DataFrame, condition_id: int = T2D_CONDITION_ID,
                          name: str = "association") -> DataFrame:
    """Mark each treatment 't2d' when prescribed for ``condition_id``, else 'not_t2d'."""
    hit = F.coalesce(F.array_contains("commonly_prescribed_for_condition_ids",
                                      F.lit(condition_id)), F.lit(False))
    return treatments.withColumn(name, F.when(hit, "t2d").otherwise("not_t2d"))


TREATMENT_COLUMNS = [
    "user_id", "treatment_id", "treatment_name", "overall_start_date",
    "user_treatment_evaluation_id", "evaluation_date", "adherence_label", "burden_label",
    "side_effects_label", "efficacy_for_purpose_label", "t2d_association",
]


def cohort_treatments(user_treatments: DataFrame, treatments: DataFrame, cohort: DataFrame,
                      condition_id: int = T2D_CONDITION_ID) -> DataFrame:
    """One row per cohort user treatment record and efficacy rating.

    A record without ratings gives one row with NULL efficacy; a user without
    treatments gives one row of NULLs marked 'not_t2d'. The catalogue join is on
    ``treatment_id``; adaptive execution broadcasts the catalogue when it is small.
    """
    # Cut to the cohort first, so that a small cohort is broadcast and the treatments aren't shuffled.
    members = cohort.select("user_id")
    records = (members.join(user_treatments.join(members, "user_id", "left_semi"), "user_id", "left")
               .withColumn("efficacy_for_purpose_label", F.explode_outer("efficacy_labels")))
    catalogue = treatment_association(treatments, condition_id, "t2d_association").select(
        "treatment_id", "treatment_name", "t2d_association")
    return (records.join(catalogue, "treatment_id", "left")
            .withColumn("t2d_association", F.coalesce("t2d_association", F.lit("not_t2d")))
            .select(*TREATMENT_COLUMNS))


def comorbidity_counts(profiles: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct cohort members per condition name, commonest first.

    Members without a profile or with no conditions form the NULL group.
    """
    named = (cohort.select("user_id").join(profiles.select("user_id", "condition_names"),
                                           "user_id", "left")
             .select("user_id", F.explode_outer("condition_names").alias("condition_name")))
    return (named.groupBy("condition_name").agg(F.count_distinct("user_id").alias("members"))
            .orderBy(F.desc("members"), F.asc_nulls_last("condition_name")))


def data_freshness(users: DataFrame) -> DataFrame:
    """The newest account-creation date (UTC), as the report's data date."""
    return users.agg(F.max(F.to_date("created_at")).alias("fresh_date"))
