"""Feed events, peer interaction and weekly users on hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from statlake.operators import engagement as en
from statlake.sources.tables import DAILY_ACTIVITY_SCHEMA, FEED_EVENT_SCHEMA

D = dt.date
TS = dt.datetime
TAG = "_PostedToCommunity:1"


def feed(spark):
    return spark.createDataFrame([
        (1, "post", 10, TS(2024, 1, 1, 9), None, [TAG, "#newhere"]),
        (2, "comment", 10, TS(2024, 1, 1, 20), 1, None),
        (3, "comment", 11, TS(2024, 1, 8, 0), 1, None),      # on the range end: out of range
        (4, "post", 12, TS(2024, 1, 2), None, ["_PostedToCommunity:10"]),
        (5, "comment", 12, TS(2024, 1, 3), 4, None),          # on an untagged post
        (6, "comment", 13, TS(2024, 1, 3), 99, None),         # on a missing post
        (7, "post", 14, TS(2023, 12, 1), None, None),
    ], FEED_EVENT_SCHEMA)


def activity(spark, rows):
    base = {f.name: None for f in DAILY_ACTIVITY_SCHEMA.fields}
    return spark.createDataFrame([tuple({**base, **r}.values()) for r in rows], DAILY_ACTIVITY_SCHEMA)


def test_tagged_comments_and_feed(spark):
    f = feed(spark)
    assert sorted(r.stream_event_id for r in en.tagged_post_comments(f, TAG).collect()) == [2, 3]
    assert en.community_feed_events(f, TAG).count() == 3
    days = {r.site_user_id: r.feed_days for r in en.feed_active_days(f, TAG, "2024-01-01", "2024-01-08").collect()}
    assert days == {10: 1}


def test_peer_interaction_empty_range(spark):
    act = activity(spark, [{"user_id": "u1", "calendar_date": D(2024, 1, 1), "pms_sent": 2}])
    cohort = spark.createDataFrame([("u1",)], "user_id string")
    r = en.peer_interaction(act, cohort, "2024-02-01", "2024-02-08").collect()
    assert len(r) == 1 and (r[0].message_senders, r[0].messages, r[0].followers, r[0].follows) == (0, None, 0, None)


def test_weekly_peer_interaction_keeps_empty_weeks(spark):
    act = activity(spark, [
        {"user_id": "u1", "calendar_date": D(2024, 1, 2), "pms_sent": 2, "feed_follows": 0},
        {"user_id": "u1", "calendar_date": D(2024, 1, 2), "pms_sent": 2, "feed_follows": 0},
        {"user_id": "u2", "calendar_date": D(2024, 1, 16), "pms_sent": None, "feed_follows": 3},
    ])
    cohort = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    out = [(r.week_of.day, r.message_senders, r.messages, r.followers, r.follows)
           for r in en.weekly_peer_interaction(act, cohort, "2024-01-01", "2024-01-20").orderBy("week_of").collect()]
    assert out == [(1, 1, 4, 0, None), (8, 0, None, 0, None), (15, 0, None, 1, 3)]


def test_weekly_active_users(spark):
    users = spark.createDataFrame([(10, "u1"), (11, "u2")], "site_user_id bigint, user_id string")
    act = activity(spark, [
        {"user_id": "u1", "calendar_date": D(2024, 1, 1), "sessions": 2, "instant_mes_day": True},
        {"user_id": "u1", "calendar_date": D(2024, 1, 1), "sessions": 2, "instant_mes_day": True},
        {"user_id": "u2", "calendar_date": D(2024, 1, 3), "sessions": None, "forum_posts": 1},
    ])
    out = {(r.week.day, r.measure): r.users for r in
           en.weekly_active_users(act, users, feed(spark), "2024-01-01", "2024-01-15", TAG).collect()}
    assert len(out) == 12
    assert out[(1, "sessions")] == 1 and out[(1, "checkins")] == 1 and out[(1, "feed")] == 1
    assert out[(1, "forum_posts")] == 1 and out[(8, "sessions")] == 0


def test_engagement_sums_each_user_once(spark):
    users = spark.createDataFrame([(1, "u1", None, None, None), (2, "u2", None, None, None)],
                                  "site_user_id bigint, user_id string, metric_guid string, created_at timestamp, last_activity_time timestamp")
    profiles = spark.createDataFrame([("u1", ["x"]), ("u2", ["x"])], "user_id string, condition_names array<string>")
    memberships = spark.createDataFrame([(1, "A"), (1, "B")], "site_user_id bigint, community_name string")
    act = activity(spark, [
        {"user_id": "u1", "calendar_date": D(2024, 1, 1), "sessions": 1, "session_minutes": 2.7},
        {"user_id": "u1", "calendar_date": D(2024, 1, 2), "sessions": 2, "session_minutes": 2.7},
        {"user_id": "u2", "calendar_date": D(2024, 1, 2), "sessions": 3},
    ])
    out = {r.user_id: r for r in en.engagement_by_range(users, profiles, memberships, act, feed(spark),
                                                          "2024-01-01", "2024-01-08", TAG, "x").collect()}
    assert out["u1"].sessions == 3 and out["u1"].session_minutes == 6
    assert out["u1"].community_names == ["A", "B"] and out["u2"].community_names is None
    assert out["u1"].feed_days == 0 and out["u1"].week == "2024-01-01"
    inflated = {r.user_id: r.sessions for r in en.engagement_by_range(
        users, profiles, memberships, act, feed(spark), "2024-01-01", "2024-01-08", TAG, "x",
        per_membership=True).collect()}
    assert inflated == {"u1": 6, "u2": 3}


def test_approximations_against_exact(spark, data_dir):
    act = spark.read.parquet(f"{data_dir}/sf0.01/daily_activity.parquet")
    approx = {r.week: r.users_estimate for r in en.approx_weekly_active_users(act).collect()}
    exact = {r.week: r.n for r in act.where(F.col("sessions") > 0).groupBy(
        F.date_trunc("week", "calendar_date").cast("date").alias("week")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)
    q = en.approx_session_minute_quantiles(act).collect()
    rows = act.where((F.col("sessions") > 0) & F.col("session_minutes").isNotNull()).select(
        F.trunc("calendar_date", "month").alias("m"), "session_minutes").collect()
    for r in q:
        values = sorted(x.session_minutes for x in rows if x.m == r.month)
        assert len(values) == r.n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * r.n <= p * r.n <= hi + 0.01 * r.n
def test_weekly_engagement_of_two_weeks_and_an_empty_one(spark):
    users = spark.createDataFrame([("u1", 10, "g1"), ("u2", 11, None), ("u3", 12, "g3")], "user_id string, site_user_id long, metric_guid string")
    profiles = spark.createDataFrame([("u1", ["x"]), ("u2", ["x", "y"]), ("u3", ["y"])], "user_id string, condition_names array<string>")
    memberships = spark.createDataFrame([(10, "B"), (10, "A"), (10, "A")], "site_user_id long, community_name string")
    act = activity(spark, [
        {"user_id": "u1", "calendar_date": D(2024, 1, 1), "sessions": 2, "session_minutes": 1.5, "sessions_day": True},
        {"user_id": "u1", "calendar_date": D(2024, 1, 7), "sessions": 3, "session_minutes": 2.5, "sessions_day": True},
        {"user_id": "u1", "calendar_date": D(2024, 1, 15), "sessions": None, "session_minutes": 4.0, "sessions_day": False},
        {"user_id": "u2", "calendar_date": D(2024, 1, 21), "sessions": 1},
        {"user_id": "u3", "calendar_date": D(2024, 1, 1), "sessions": 9},       # not in the cohort
        {"user_id": "u2", "calendar_date": D(2024, 1, 22), "sessions": 9}])     # after the range

    def found(**options):
        rows = en.weekly_engagement(users, profiles, memberships, act, feed(spark), "2024-01-01", "2024-01-22", TAG, "x", **options).collect()
        return {(r.week, r.user_id): (r.community_names, r.sessions, r.session_minutes, r.sessions_days, r.feed_days) for r in rows}

    # Nobody was active in the second week. Minutes are rounded per day, half to even.
    assert found() == {("2024-01-01", "u1"): (["A", "B"], 5, 4, 2, 1), ("2024-01-15", "u1"): (["A", "B"], None, 4, 0, 0),
                       ("2024-01-15", "u2"): (None, 1, None, None, 0)}
    assert found(community_pattern="b", per_membership=True)["2024-01-01", "u1"] == (["B"], 5, 4, 2, 1)
    assert found(per_membership=True)["2024-01-01", "u1"] == (["A", "B"], 15, 12, 6, 1)
