"""What became of members: who came back, how symptoms changed, how wellbeing goes with activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions import scales
from statlake.operators.cohorts import SURVEY_QUESTIONS
from statlake.operators.reports import SURVEY_SCALES

HEALTH_QUESTIONS = [q for q in SURVEY_SCALES if q not in SURVEY_QUESTIONS]
# A user's symptom reports are spread over so many tasks, as one account may hold a large share of them.
# Every user's treatment starts are sent to each of them, so a larger number costs more shuffling.
SPREAD = 8


def month_of(day: str) -> Column:
    return F.trunc(day, "month")


def signup_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per sign-up month and later month, how many of its members had a session, and their share.

    Activity is reduced to one row per user and month before the join.
    """
    members = users.where(F.col("created_at").isNotNull()).select(
        "user_id", "site_user_id", month_of("created_at").alias("signup_month"))
    sizes = members.groupBy("signup_month").agg(F.count_distinct("site_user_id").alias("members"))
    months = (activity.where(F.col("sessions") > 0)
              .select("user_id", month_of("calendar_date").alias("activity_month")).distinct())
    active = (months.join(members, "user_id").where(F.col("activity_month") >= F.col("signup_month"))
              .groupBy("signup_month", "activity_month").agg(F.count_distinct("site_user_id").alias("active")))
    since = F.months_between("activity_month", "signup_month").cast("int")
    return active.join(sizes, "signup_month").select(
        "signup_month", "activity_month", since.alias("months_since"), "members", "active",
        (F.col("active") / F.col("members")).alias("share"))


def symptom_change_after_treatment(treatments: DataFrame, reports: DataFrame) -> DataFrame:
    """Per treatment and symptom: users whose severity fell, stayed or rose after their first start.

    Compared are a user's newest report before the start and the newest from then
    on. A user's starts cut time into spans, and only the newest report of each
    symptom and span is kept, so reports and treatments are never paired.
    """
    starts = (treatments.where(F.col("overall_start_date").isNotNull())
              .groupBy("user_id", "treatment_id").agg(F.min("overall_start_date").alias("start")))
    cuts = (starts.groupBy("user_id").agg(F.collect_set("start").alias("cuts"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    usable = reports.select(
        "user_id", "symptom_name", F.pmod(F.xxhash64("report_id"), F.lit(SPREAD)).cast("int").alias("part"),
        F.struct(F.col("report_start_date").alias("at"), "report_id",
                 scales.level_order("symptom_severity_label", scales.SEVERITY).alias("level")).alias("report")
    ).where(F.col("report.at").isNotNull() & F.col("report.level").isNotNull())
    span = F.size(F.filter("cuts", lambda cut: cut <= F.col("report.at")))
    newest_of_part = (usable.join(cuts, ["user_id", "part"]).groupBy("user_id", "part", "symptom_name", span.alias("span"))
                      .agg(F.max("report").alias("report")))
    newest = (newest_of_part.repartition("user_id").groupBy("user_id", "symptom_name", "span")
              .agg(F.max("report").alias("report"))
              .groupBy("user_id", "symptom_name").agg(F.collect_list("report").alias("newest")))
    before = F.array_max(F.filter("newest", lambda r: r["at"] < F.col("start")))["level"]
    after = F.array_max(F.filter("newest", lambda r: r["at"] >= F.col("start")))["level"]
    change = starts.join(newest, "user_id").select("treatment_id", "symptom_name", (after - before).alias("change"))
    return (change.where(F.col("change").isNotNull()).groupBy("treatment_id", "symptom_name")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("change") < 0).alias("improved"),
                 F.count_if(F.col("change") == 0).alias("unchanged"), F.count_if(F.col("change") > 0).alias("worsened"),
                 F.avg("change").alias("mean_change")))


def wellbeing_ratings(health_reports: DataFrame, answers: DataFrame) -> DataFrame:
    """(user_id, start_date, question, level) of every dated health rating and survey answer on its scale."""
    health = F.array(*[F.struct(F.lit(q).alias("question"), scales.level_order(q, SURVEY_SCALES[q]).alias("level"))
                       for q in HEALTH_QUESTIONS])
    answered = F.array(*[F.struct(F.lit(q).alias("question"), F.when(
        F.col("question") == text, scales.level_order(column, SURVEY_SCALES[q])).alias("level"))
        for q, (text, column) in SURVEY_QUESTIONS.items()])
    rated = health_reports.select("user_id", "start_date", F.inline(health))
    surveyed = answers.dropDuplicates(["answer_id"]).select("user_id", "start_date", F.inline(answered))
    return rated.unionByName(surveyed).where(F.col("start_date").isNotNull() & F.col("level").isNotNull())


def engagement_wellbeing_link(cohort: DataFrame, health_reports: DataFrame, answers: DataFrame,
                              activity: DataFrame, days: int = 90) -> DataFrame:
    """Per question and month: ratings, their mean level, mean active days in the ``days`` before, and correlation.

    Active days are counted once per user and rating day, over a running window
    that holds one row per user and day at most twice.
    """
    members = cohort.select("user_id")
    ratings = wellbeing_ratings(health_reports, answers).join(members, "user_id", "left_semi")
    active = (activity.where(F.col("sessions") > 0).select("user_id", F.col("calendar_date").alias("day")).distinct()
              .join(members, "user_id", "left_semi"))
    rated_days = ratings.select("user_id", F.col("start_date").alias("day")).distinct()
    before = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = (active.withColumn("active", F.lit(1)).unionByName(rated_days.withColumn("active", F.lit(0)))
               .withColumn("active_days", F.coalesce(F.sum("active").over(before), F.lit(0)))
               .where(F.col("active") == 0).select("user_id", F.col("day").alias("start_date"), "active_days"))
    spread = F.stddev_pop("level") * F.stddev_pop("active_days")
    return (ratings.join(counted, ["user_id", "start_date"])
            .groupBy("question", month_of("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("level").alias("mean_level"),
                 F.avg("active_days").alias("mean_active_days"),
                 F.round(F.try_divide(F.covar_pop("level", "active_days"), spread), 4).alias("correlation")))
