"""Tables behind the community report's charts: headcounts, histograms, shares and top lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions import scales
from statlake.operators.cohorts import FETCHED_SYMPTOMS, SURVEY_QUESTIONS
from statlake.operators.generic import counted_shares, latest_per_key, newest, top_k

# Symptoms charted by severity, and the shorter display name one of them gets.
CHARTED_SYMPTOMS = ["feet tingling", "nerve pain (neuralgia)", "hands tingling", "sweating",
                    "shakiness", "blurry vision"]
DISPLAY_NAMES = {"nerve pain (neuralgia)": "nerve pain"}

# Each treatment rating: its column and ordered levels.
RATINGS = {
    "efficacy": ("efficacy_for_purpose_label", scales.EFFICACY),
    "side_effects": ("side_effects_label", scales.SIDE_EFFECTS),
    "adherence": ("adherence_label", scales.ADHERENCE),
    "burden": ("burden_label", scales.BURDEN),
}

# Each survey column of the profile view and its ordered answer scale.
SURVEY_SCALES = {
    "health_overall_rating_label": scales.OVERALL_HEALTH,
    "health_change_rating_label": scales.HEALTH_CHANGE,
    **{q: (scales.HOW_WELL if col == "how_well_rating_label" else scales.HOW_OFTEN)
       for q, (_, col) in SURVEY_QUESTIONS.items()},
}

# Age-chart groups: which values each grouping keeps (None keeps any non-empty value).
AGE_GROUPS = {"sex": None, "race_code": scales.RACE, "ethnicity_code": scales.ETHNICITY}


def in_community(profile: DataFrame, community: str) -> DataFrame:
    return profile.where(F.col("community_name") == F.lit(community))


def cohort_overview(profile: DataFrame, community: str) -> DataFrame:
    """Members, 90-day actives and 90-day sign-ups of the community, in that order; zeros kept."""
    counts = in_community(profile, community).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.coalesce("active_90d", F.lit(False))).alias("active"),
        F.count_if(F.coalesce("signed_up_90d", F.lit(False))).alias("new"))
    rows = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(m).alias("measure"),
                                        F.col(m).alias("count"))
                               for i, m in enumerate(["members", "active", "new"])]))
    return counts.select(rows.alias("r")).select("r.*")


def age_histogram(profile: DataFrame, community: str, as_of, by: str = "sex",
                  bins: int = 50) -> DataFrame:
    """Age histogram of the community per group of ``by``, all groups sharing bin edges.

    Bins have width ``(max - min) / (bins - 1)`` and are centred on
    ``min + bin * width``. Rows are first counted per (group, age); the edges
    come from that small table, so the input is scanned once and never
    gathered in one task.
    """
    keep = AGE_GROUPS[by]
    g = F.col(by)
    rows = in_community(profile, community).withColumn(
        "age", F.year(F.lit(as_of).cast("date")) - F.col("birth_year"))
    rows = rows.where(F.col("age").isNotNull() & g.isNotNull() & (g != ""))
    if keep is not None:
        rows = rows.where(g.isin(keep))
    by_age = rows.groupBy(g.alias("group_value"), "age").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    lo, hi = F.min("age").over(everything), F.max("age").over(everything)
    width = (hi - lo).cast("double") / (bins - 1)
    binned = by_age.withColumn("_lo", lo).withColumn("_w", width).withColumn(
        "bin", F.when(F.col("_w") == 0, F.lit(0)).otherwise(
            F.ceil((F.col("age") - F.col("_lo")) / F.col("_w") - 0.5)).cast("int"))
    return (binned.groupBy("group_value", "bin")
            .agg(F.sum("n").alias("count"),
                 F.first(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_center"))
            .select("group_value", "bin", F.col("bin_center").cast("double"), "count"))


def latest_symptoms(cohort_symptom_rows: DataFrame) -> DataFrame:
    """Each user's newest report of each symptom (NULL start dates last, ties to the larger id)."""
    best = latest_per_key(cohort_symptom_rows, ["user_id", "symptom_name"],
                          newest("report_start_date", "report_id", nulls="last"),
                          ["report_start_date", "report_id", "symptom_severity_label"])
    return best


def latest_cohort_symptoms(symptom_reports: DataFrame, cohort: DataFrame,
                           names: Sequence[str] = FETCHED_SYMPTOMS) -> DataFrame:
    """The cohort's newest report of each listed symptom.

    Reports are reduced to one per user and symptom before the join, so an
    account that holds a large share of them never meets in one task.
    """
    latest = latest_symptoms(symptom_reports.where(F.col("symptom_name").isin(list(names))))
    return latest.join(cohort.select("user_id"), "user_id", "left_semi")


def symptom_severity_shares(latest: DataFrame,
                            symptoms: Sequence[str] = CHARTED_SYMPTOMS) -> DataFrame:
    """Per charted symptom and severity: count, share of the symptom's total, and a chart label."""
    display = F.col("symptom_name")
    for name, short in DISPLAY_NAMES.items():
        display = F.when(F.col("symptom_name") == name, F.lit(short)).otherwise(display)
    rows = (latest.where(F.col("symptom_name").isin(list(symptoms))
                         & F.col("symptom_severity_label").isNotNull())
            .select(display.alias("display_name"),
                    F.col("symptom_severity_label").alias("severity")))
    shares = counted_shares(rows, ["display_name"], "severity")
    label = F.concat(F.col("display_name"), F.lit("\n(n="), F.col("total").cast("string"), F.lit(")"))
    return shares.select("display_name", "severity",
                         scales.level_order("severity", scales.SEVERITY).alias("level_order"),
                         "count", "share", "total", label.alias("label"))


def latest_treatment_evaluations(treatment_rows: DataFrame) -> DataFrame:
    """Per user and treatment, all efficacy rows of the newest evaluation.

    Newest by evaluation date (NULL last), ties to the larger evaluation id.
    The newest evaluation is found by a grouped max and joined back, which keeps
    its several efficacy rows.
    """
    evaluated = treatment_rows.where(F.col("user_treatment_evaluation_id").isNotNull())
    best = latest_per_key(evaluated, ["user_id", "treatment_id"],
                          newest("evaluation_date", "user_treatment_evaluation_id", nulls="last"),
                          ["user_treatment_evaluation_id"])
    return evaluated.join(best, ["user_id", "treatment_id", "user_treatment_evaluation_id"],
                          "left_semi")


def treatment_rating_shares(latest: DataFrame, rating: str = "efficacy") -> DataFrame:
    """Per treatment and level of one rating: count, share of the treatment's total, level order."""
    column, levels = RATINGS[rating]
    rows = latest.where(F.col(column).isNotNull()).select(
        "treatment_name", F.col(column).alias("level"))
    shares = counted_shares(rows, ["treatment_name"], "level")
    return shares.select("treatment_name", "level",
                         scales.level_order("level", levels).alias("level_order"),
                         "count", "share", "total")


def survey_answer_shares(profile: DataFrame) -> DataFrame:
    """Per survey question and non-NULL answer over every profile row: count, share, total,
    and the answer's position in its scale."""
    long = profile.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in SURVEY_SCALES
    ])).alias("qa")).select("qa.*").where(F.col("answer").isNotNull())
    shares = counted_shares(long, ["question"], "answer")
    order = None
    for q, levels in SURVEY_SCALES.items():
        pos = scales.level_order("answer", levels)
        order = F.when(F.col("question") == q, pos) if order is None else order.when(
            F.col("question") == q, pos)
    return shares.select("question", "answer", order.alias("level_order"), "count", "share", "total")


def top_comorbidities(profile: DataFrame, exclude: str = "diabetes type 2", k: int = 10) -> DataFrame:
    """The ``k`` commonest condition names over all profile rows, without ``exclude``."""
    names = (profile.select(F.explode("condition_names").alias("condition_name"))
             .where(F.col("condition_name").isNotNull() & (F.col("condition_name") != "")
                    & (F.col("condition_name") != F.lit(exclude))))
    counts = names.groupBy("condition_name").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("condition_name")], k).select(
        "rank", "condition_name", "count")


def top_treatments(treatment_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest non-NULL treatment names, counting rows."""
    counts = (treatment_rows.where(F.col("treatment_name").isNotNull())
              .groupBy("treatment_name").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, [F.desc("count"), F.asc("treatment_name")], k).select(
        "rank", "treatment_name", "count")


def top_micro_interventions(treatment_rows: DataFrame, ids: Sequence[int], k: int = 10) -> DataFrame:
    """``top_treatments`` over rows whose treatment is one of the given ids."""
    return top_treatments(treatment_rows.where(F.col("treatment_id").isin(list(ids))), k)


def top_symptoms(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symptoms held by most users among their latest reports."""
    counts = latest.groupBy("symptom_name").agg(F.count_distinct("user_id").alias("users"))
    return top_k(counts, [F.desc("users"), F.asc("symptom_name")], k).select(
        "rank", "symptom_name", "users")


def approx_distinct_symptoms_per_user(symptom_reports: DataFrame) -> DataFrame:
    """Per user: report count and the number of distinct symptom names.

    The estimate is exact. Spark plans the distinct count in two levels: each
    map task first collapses its rows to distinct (user, symptom) pairs, and the
    pairs are shuffled on both columns, so a user holding a large share of the
    rows is spread over as many reducers as it has symptoms. A second, small
    shuffle by user then counts the pairs. With a vocabulary of a few dozen
    names this costs less than a HyperLogLog++ sketch per user (about 13 KB of
    buffer each at 1% error) and carries no estimation error.
    """
    return symptom_reports.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("symptom_name").cast("double").alias("symptoms_estimate"))


SEVERITY_STATUS_LEVELS = scales.SEVERITY


def symptom_report_status(symptom_reports: DataFrame) -> DataFrame:
    """One row per report id with how many copies arrived and a validation status.

    'missing_start' without a start date, else 'unknown_severity' for a label
    outside the scale, else 'ok' (a NULL label is ok). Copies share a report id
    and are identical, so any copy represents the report.
    """
    reports = symptom_reports.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("repeats"),
        *[F.any_value(c).alias(c) for c in symptom_reports.columns if c != "report_id"])
    sev = F.col("symptom_severity_label")
    status = (F.when(F.col("report_start_date").isNull(), "missing_start")
              .when(sev.isNotNull() & ~sev.isin(SEVERITY_STATUS_LEVELS), "unknown_severity")
              .otherwise("ok"))
    return reports.withColumn("status", status)
