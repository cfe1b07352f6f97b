"""The community report job: every chart table for one community and date, written as Parquet.

The shared inputs (profile view, treatment rows, latest symptom reports) are
each written once to the shared work folder and read back, so the joins behind
them run once however many tables use them, and later stages start from a
short lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import cohorts as co
from statlake.operators import engagement as en
from statlake.operators import reports as rp
from statlake.plans import cohorts as ch
from statlake.session import work_dir
from statlake.sources.tables import Warehouse


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_cohort_report(spark: SparkSession, w: Warehouse, out: str,
                        community: str = ch.COMMUNITY, as_of: str = ch.AS_OF,
                        start: str = ch.RANGE_START, end: str = ch.RANGE_END,
                        tag: str = ch.FEED_TAG, index_condition: str = ch.CONDITION,
                        micro_ids: Sequence[int] = ()) -> DataFrame:
    """Write every chart table under ``out/<table>`` and return (table, rows) per table.

    ``micro_ids`` are the treatments that count as micro-interventions.
    """
    scratch = work_dir(spark, "cohort-report")
    cohort = co.community_cohort(w.users, w.memberships, community)
    profile = _materialize(ch.profile_view(w, community, as_of), f"{scratch}/profile")
    treated = _materialize(co.cohort_treatments(w.user_treatments, w.treatments, cohort),
                           f"{scratch}/treatments")
    latest_sym = _materialize(rp.latest_cohort_symptoms(w.symptom_reports, cohort),
                              f"{scratch}/latest_symptoms")
    latest_eval = rp.latest_treatment_evaluations(treated)

    tables = {
        "data_freshness": co.data_freshness(w.users),
        "cohort_overview": rp.cohort_overview(profile, community),
        "comorbidity_counts": co.comorbidity_counts(w.profiles, cohort),
        "top_comorbidities": rp.top_comorbidities(profile, index_condition),
        "survey_answer_shares": rp.survey_answer_shares(profile),
        "symptom_severity_shares": rp.symptom_severity_shares(latest_sym),
        "top_symptoms": rp.top_symptoms(latest_sym),
        "top_treatments": rp.top_treatments(treated),
        "weekly_active_users": en.weekly_active_users(w.daily_activity, w.users, w.feed_events,
                                                      start, end, tag),
        "weekly_engagement": en.weekly_engagement(w.users, w.profiles, w.memberships, w.daily_activity,
                                                  w.feed_events, start, end, tag, index_condition),
        "top_micro_interventions": rp.top_micro_interventions(treated, micro_ids),
        "weekly_peer_interaction": en.weekly_peer_interaction(w.daily_activity, cohort, start, end),
    }
    for by in rp.AGE_GROUPS:
        tables[f"age_histogram_{by}"] = rp.age_histogram(profile, community, as_of, by)
    for rating in rp.RATINGS:
        tables[f"treatment_rating_shares_{rating}"] = rp.treatment_rating_shares(latest_eval, rating)

    # No coalesce(1): it would fold into the aggregation before it and run that
    # stage's whole shuffle read in one task. Adaptive execution already merges
    # the small partitions of these chart tables into few files.
    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{out}/{name}")

    # The chart tables are independent small jobs; submitting a few at once keeps
    # the cluster busy instead of waiting on each job's scheduling in turn.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name in tables]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary
