"""Engagement: community feed events, activity sums, weekly active users and peer interaction.

Week spans start on the caller's ``start`` date and run seven days; a span
table is a small parameter-derived frame, never data-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.operators.generic import week_spine, week_start
from statlake.sources.tables import DAILY_ACTIVITY_SCHEMA

EVENT_COLUMNS = ["site_user_id", "stream_event_id", "created_at"]

# Activity counters and day flags summed per user, with their output names: a sum of flags counts days.
ACTIVITY_SUMS = [(c, f"{c}s" if c.endswith("_day") else c) for c in DAILY_ACTIVITY_SCHEMA.names[2:]]

WEEKLY_MEASURES = ["sessions", "checkins", "forum_posts", "feed", "symptom_reports",
                   "treatment_evaluations"]


def tagged_posts(feed: DataFrame, tag: str) -> DataFrame:
    """Posts whose tags hold ``tag`` as a whole element."""
    return feed.where((F.col("event_kind") == "post")
                      & F.coalesce(F.array_contains("tags", F.lit(tag)), F.lit(False)))


def tagged_post_comments(feed: DataFrame, tag: str) -> DataFrame:
    """Comments on tagged posts, whatever the post's date (a semi join on the post id)."""
    posts = tagged_posts(feed, tag).select(F.col("stream_event_id").alias("parent_event_id"))
    return (feed.where(F.col("event_kind") == "comment")
            .join(posts, "parent_event_id", "left_semi").select(*EVENT_COLUMNS))


def community_feed_events(feed: DataFrame, tag: str) -> DataFrame:
    """Tagged posts and the comments on them as one event feed.

    Posts and comments are disjoint rows and event ids are unique, so the union
    already holds each event once; no distinct shuffle is needed.
    """
    return tagged_posts(feed, tag).select(*EVENT_COLUMNS).unionByName(
        tagged_post_comments(feed, tag))


def in_range(day, start, end):
    d = F.col(day) if isinstance(day, str) else day
    return (d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date"))


def feed_days(feed: DataFrame, tag: str, start, end) -> DataFrame:
    """Distinct ``(site_user_id, day)`` pairs of community feed events in ``[start, end)``."""
    events = community_feed_events(feed, tag).select(
        "site_user_id", F.to_date("created_at").alias("day"))
    return events.where(in_range("day", start, end)).distinct()


def feed_active_days(feed: DataFrame, tag: str, start, end) -> DataFrame:
    """Per user, the number of distinct days with a community feed event in ``[start, end)``."""
    return (feed_days(feed, tag, start, end).groupBy("site_user_id")
            .agg(F.count(F.lit(1)).alias("feed_days")))


def _per_membership(rows: DataFrame) -> DataFrame:
    times = F.coalesce(F.col("memberships"), F.lit(1))
    return rows.withColumns({n: F.col(n) * times for _, n in ACTIVITY_SUMS})


def _activity_sums(activity: DataFrame, group: Sequence) -> DataFrame:
    sums = []
    for column, name in ACTIVITY_SUMS:
        value = F.col(column)
        if column == "session_minutes":
            value = F.rint(value)  # whole minutes per day, half to even, before summing
        sums.append(F.sum(value.cast("long")).alias(name))
    return activity.groupBy(*group).agg(*sums)


def membership_names(users: DataFrame, memberships: DataFrame, pattern: str | None) -> DataFrame:
    """Per user, the sorted names of their communities matching the ILIKE ``pattern`` and
    the number of such membership rows."""
    m = memberships if pattern is None else memberships.where(
        F.col("community_name").ilike(pattern))
    names = (m.groupBy("site_user_id")
             .agg(F.array_sort(F.collect_set("community_name")).alias("community_names"),
                  F.count(F.lit(1)).alias("memberships")))
    return users.select("user_id", "site_user_id").join(names, "site_user_id")


def engagement_by_range(users: DataFrame, profiles: DataFrame, memberships: DataFrame,
                        activity: DataFrame, feed: DataFrame, start, end, tag: str,
                        condition: str | None = None, community_pattern: str | None = None,
                        per_membership: bool = False) -> DataFrame:
    """Per condition-cohort user: 26 activity sums over ``[start, end)``, community names
    and feed active days (0 when none); ``week`` is ``start`` as text.

    Activity is summed per user before any join, so no join multiplies it.
    ``per_membership=True`` instead counts the sums once per matching membership
    row (once for a user with none), as a report joining activity to
    memberships row by row would. With a ``community_pattern`` only users in a
    matching community are kept; without one, users outside any community stay
    with NULL names.
    """
    from statlake.operators.cohorts import condition_cohort

    cohort = condition_cohort(users, profiles, condition).where(F.col("user_id").isNotNull())
    sums = _activity_sums(activity.where(in_range("calendar_date", start, end)), ["user_id"])
    names = membership_names(users, memberships, community_pattern).select(
        "user_id", "community_names", "memberships")
    days = feed_active_days(feed, tag, start, end)
    how = "left" if community_pattern is None else "inner"
    out = (cohort.join(sums, "user_id").join(names, "user_id", how)
           .join(days, "site_user_id", "left")
           .withColumn("feed_days", F.coalesce("feed_days", F.lit(0)))
           .withColumn("week", F.lit(str(start))))
    out = _per_membership(out) if per_membership else out
    return out.select("week", "user_id", "site_user_id", "metric_guid", "community_names",
                      *[n for _, n in ACTIVITY_SUMS], "feed_days")


def weekly_engagement(users: DataFrame, profiles: DataFrame, memberships: DataFrame,
                        activity: DataFrame, feed: DataFrame, start, end, tag: str,
                        condition: str | None = None, community_pattern: str | None = None,
                        per_membership: bool = False) -> DataFrame:
    """``engagement_by_range`` per seven-day span from ``start``, in one pass over activity."""
    from statlake.operators.cohorts import condition_cohort

    cohort = condition_cohort(users, profiles, condition).where(F.col("user_id").isNotNull())
    rows = (activity.where(in_range("calendar_date", start, end))
            .withColumn("week_of", week_start("calendar_date", start)))
    sums = _activity_sums(rows, ["user_id", "week_of"])
    names = membership_names(users, memberships, community_pattern).select(
        "user_id", "community_names", "memberships")
    days = (feed_days(feed, tag, start, end).withColumn("week_of", week_start("day", start))
            .groupBy("site_user_id", "week_of").agg(F.count(F.lit(1)).alias("feed_days")))
    how = "left" if community_pattern is None else "inner"
    out = (cohort.join(sums, "user_id").join(names, "user_id", how)
           .join(days, ["site_user_id", "week_of"], "left")
           .withColumn("feed_days", F.coalesce("feed_days", F.lit(0)))
           .withColumn("week", F.col("week_of").cast("string")))
    out = _per_membership(out) if per_membership else out
    return out.select("week", "user_id", "site_user_id", "metric_guid", "community_names",
                      *[n for _, n in ACTIVITY_SUMS], "feed_days")


def weekly_active_users(activity: DataFrame, users: DataFrame, feed: DataFrame,
                        start, end, tag: str) -> DataFrame:
    """Per week and measure, distinct users whose activity rows meet the measure.

    A user counts for ``feed`` on a day with both an activity row and a
    community feed event. Every (week, measure) appears, with 0 when nobody
    qualifies. Qualifying (week, measure, user) triples are deduplicated and
    counted, so no user set is ever held in one task.
    """
    spark = activity.sparkSession
    feed_user_days = (feed_days(feed, tag, start, end)
                      .join(users.select("site_user_id", "user_id"), "site_user_id")
                      .select("user_id", F.col("day").alias("calendar_date")))
    rows = activity.where(in_range("calendar_date", start, end)).withColumn("week", week_start("calendar_date", start))
    tests = {
        "sessions": F.col("sessions") > 0,
        "checkins": F.col("instant_mes_day"),
        "forum_posts": F.col("forum_posts") > 0,
        "symptom_reports": F.col("symptom_reports") > 0,
        "treatment_evaluations": F.col("treatment_evaluations") > 0,
    }
    hits = F.filter(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(m))
                              for m, t in tests.items()]), lambda x: x.isNotNull())
    # Only users and days are joined to the feed; the other measures come straight from the scan.
    in_feed = (rows.select("week", "user_id", "calendar_date").join(feed_user_days, ["user_id", "calendar_date"], "left_semi")
               .select("week", "user_id", F.lit("feed").alias("measure")))
    triples = rows.select("week", "user_id", F.explode(hits).alias("measure")).union(in_feed).distinct()
    counts = triples.groupBy("week", "measure").agg(F.count(F.lit(1)).alias("users"))
    spine = week_spine(spark, start, end).select(
        "week", F.explode(F.array(*[F.lit(m) for m in WEEKLY_MEASURES])).alias("measure"))
    return (spine.join(counts, ["week", "measure"], "left")
            .select("week", "measure", F.coalesce("users", F.lit(0)).alias("users")))


def _peer_aggregates():
    sent, follows = F.col("pms_sent"), F.col("feed_follows")
    return [
        F.count_distinct(F.when(sent > 0, F.col("user_id"))).alias("message_senders"),
        F.sum(F.when(sent > 0, sent)).alias("messages"),
        F.count_distinct(F.when(follows > 0, F.col("user_id"))).alias("followers"),
        F.sum(F.when(follows > 0, follows)).alias("follows"),
    ]


def peer_interaction(activity: DataFrame, cohort: DataFrame, start, end) -> DataFrame:
    """One row for the cohort in ``[start, end)``: message senders, messages, followers, follows.

    With no qualifying rows the user counts are 0 and the sums NULL.
    """
    rows = (activity.where(in_range("calendar_date", start, end))
            .join(cohort.select("user_id"), "user_id", "left_semi"))
    return rows.agg(*_peer_aggregates()).select(
        F.lit(start).cast("date").alias("week_of"), "message_senders", "messages",
        "followers", "follows")


def weekly_peer_interaction(activity: DataFrame, cohort: DataFrame, start, end) -> DataFrame:
    """``peer_interaction`` per seven-day span from ``start``; empty spans kept."""
    spark = activity.sparkSession
    rows = (activity.where(in_range("calendar_date", start, end))
            .join(cohort.select("user_id"), "user_id", "left_semi")
            .withColumn("week_of", week_start("calendar_date", start)))
    per_week = rows.groupBy("week_of").agg(*_peer_aggregates())
    return (week_spine(spark, start, end, "week_of").join(per_week, "week_of", "left")
            .select("week_of", F.coalesce("message_senders", F.lit(0)).alias("message_senders"),
                    "messages", F.coalesce("followers", F.lit(0)).alias("followers"), "follows"))


def approx_weekly_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with sessions per Monday-based week (HyperLogLog++)."""
    return (activity.where(F.col("sessions") > 0)
            .groupBy(F.date_trunc("week", "calendar_date").cast("date").alias("week"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def approx_session_minute_quantiles(activity: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per calendar month, exact row count and approximate session-minute percentiles.

    One mergeable ``percentile_approx`` sketch per month and task; its rank
    error is at most n / accuracy, 0.1% of n by default, inside a 1% tolerance.
    """
    q = F.percentile_approx("session_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = (activity.where((F.col("sessions") > 0) & F.col("session_minutes").isNotNull())
           .groupBy(F.trunc("calendar_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
