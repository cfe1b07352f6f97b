"""Jobs on what members have in common and how long they stay, with SQL that states exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import members
from statlake.plans.cohorts import AS_OF, COHORT_SQL, cohort_of, latest_evaluation_rows, warehouse
from statlake.session import work_dir


def run_member_survival(spark: SparkSession, base: str) -> DataFrame:
    """The share of members still active after each number of days."""
    return members.member_survival(warehouse(spark, base).daily_activity, AS_OF)


def run_member_headcounts(spark: SparkSession, base: str) -> DataFrame:
    """Headcounts of the community for every mix of four traits, with all subtotals."""
    w = warehouse(spark, base)
    return members.member_headcounts(cohort_of(w), w.profiles, AS_OF)


def run_condition_sets(spark: SparkSession, base: str) -> DataFrame:
    """Conditions that members often have together."""
    return members.condition_sets(warehouse(spark, base).profiles)


def run_feed_influence(spark: SparkSession, base: str) -> DataFrame:
    """How influential each member is in the feed."""
    return members.feed_influence(warehouse(spark, base).feed_events)


def run_treatment_rating_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Shares of efficacy ratings with error bars, over all communities."""
    return members.treatment_rating_intervals(latest_evaluation_rows(warehouse(spark, base), None))


def add_active_days(spark: SparkSession, activity: DataFrame, store: str) -> None:
    """Add daily summaries of new ``activity`` to ``store``; older activity isn't read.

    Rows that come late, or again after a crash, are merged with what the store has for their day.
    """
    members.daily_active_summaries(activity).write.mode("append").parquet(store)


def active_members(spark: SparkSession, store: str, first, last) -> float:
    """Approximate distinct active members from ``first`` to ``last``, both included, from the stored summaries."""
    days = spark.read.parquet(store).where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0)


def run_rolling_active_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active members in the 1, 7, 30 and 90 days up to each day, from stored daily summaries."""
    store = work_dir(spark, "active-members")
    add_active_days(spark, warehouse(spark, base).daily_activity, store)
    return members.rolling_active_members(spark.read.parquet(store))


MEMBER_SURVIVAL_SQL = (
    "WITH m AS (SELECT user_id, min(calendar_date) AS a, max(calendar_date) AS b FROM daily_activity "
    f"WHERE sessions > 0 AND calendar_date < DATE '{AS_OF}' GROUP BY 1), "
    f"d AS (SELECT CAST(b - a AS INTEGER) AS days, count(*) AS n, count(*) FILTER (WHERE b <= DATE '{AS_OF}' - 90) AS stopped "
    "FROM m GROUP BY 1), r AS (SELECT days, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, stopped FROM d) "
    "SELECT days, at_risk, stopped, exp(sum(CASE WHEN stopped < at_risk THEN ln(1 - stopped / at_risk) END) OVER (ORDER BY days)) "
    "* min(CASE WHEN stopped = at_risk THEN 0 ELSE 1 END) OVER (ORDER BY days) AS survival FROM r WHERE stopped > 0")

MEMBER_HEADCOUNTS_SQL = (
    f"WITH p AS (SELECT sex, race_code, ethnicity_code, CAST(last_activity_time AS DATE) > DATE '{AS_OF}' - 90 AS active_90d "
    f"FROM profiles WHERE user_id IN (SELECT user_id FROM ({COHORT_SQL}))) "
    "SELECT grouping(sex) = 0 AS by_sex, grouping(race_code) = 0 AS by_race, grouping(ethnicity_code) = 0 AS by_ethnicity, "
    "grouping(active_90d) = 0 AS by_active, sex, race_code, ethnicity_code, active_90d, count(*) AS members "
    "FROM p GROUP BY CUBE (sex, race_code, ethnicity_code, active_90d) HAVING count(*) > 0")

# The exact counts that the estimates approximate.
ROLLING_MEMBERS_SQL = (
    "WITH s AS (SELECT DISTINCT user_id, calendar_date AS day FROM daily_activity WHERE sessions > 0), "
    "d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS \"date\" FROM s) "
    "SELECT \"date\", " + ", ".join(f"count(DISTINCT user_id) FILTER (WHERE day > \"date\" - {n}) AS users_{n}d" for n in (1, 7, 30, 90))
    + " FROM d LEFT JOIN s ON day BETWEEN \"date\" - 89 AND \"date\" GROUP BY 1")
