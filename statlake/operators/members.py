"""What members have in common and how long they stay: survival, headcounts, condition sets, influence, error bars."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.cohorts import recency_flags
from statlake.operators.reports import RATINGS
from statlake.session import checkpointed, stored

# 2 ** 14 counters: one standard error is under 1%.
SKETCH_BITS = 14
HEADCOUNT_COLUMNS = {"sex": "by_sex", "race_code": "by_race", "ethnicity_code": "by_ethnicity", "active_90d": "by_active"}


def member_survival(activity: DataFrame, as_of, active_days: int = 90) -> DataFrame:
    """Share of members still active after each number of days at which some stopped (a Kaplan-Meier curve).

    A member's days run from the first to the last day with a session before
    ``as_of``. Who had one in the last ``active_days`` may go on, and so counts as
    at risk up to that number of days but never as stopped.
    """
    end = F.lit(as_of).cast("date")
    sessions = activity.where((F.col("sessions") > 0) & (F.col("calendar_date") < end))
    members = sessions.groupBy("user_id").agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last"))
    by_days = members.groupBy(F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("last") <= F.date_sub(end, active_days)).alias("stopped"))
    # One row for each number of days: as many as the calendar has, however many members there are.
    longest_first = Window.orderBy(F.desc("days"))
    at_risk = by_days.withColumn("at_risk", F.sum("members").over(longest_first)).where(F.col("stopped") > 0)
    survival = F.product(1 - F.col("stopped") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "stopped", survival.alias("survival"))


def daily_active_summaries(activity: DataFrame) -> DataFrame:
    """(date, users) for each day with sessions: ``users`` is a sketch of who had one, a few kilobytes at most.

    Sketches of several days merge into one of all their users. Merging the same
    day again changes nothing, so a day may be summarized in several parts.
    """
    sessions = activity.where(F.col("sessions") > 0)
    return sessions.groupBy(F.col("calendar_date").alias("date")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def rolling_active_members(summaries: DataFrame, spans: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """Approximate distinct active members in the ``spans`` of days that end on each day, from daily summaries alone.

    Days are dealt into blocks as long as the longest span. Each block gets its own
    days and those of the block before, so blocks are worked on side by side.
    """
    longest = max(spans)
    ends = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    every = ends.select(F.explode(F.sequence("first", "last")).alias("date"), F.lit(None).cast("binary").alias("users"))
    merged = F.when(F.count("users") > 0, F.hll_union_agg("users"))
    days = summaries.select("date", "users").union(every).groupBy("date").agg(merged.alias("users"))
    day = F.unix_date("date")
    own = F.floor(day / longest)
    dealt = days.select("date", "users", day.alias("day"), own.alias("own"), F.explode(F.array(own, own + 1)).alias("block"))
    by_block = Window.partitionBy("block").orderBy("day")
    counts = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users").over(by_block.rangeBetween(1 - span, 0))), F.lit(0))
              .cast("double").alias(f"users_{span}d") for span in spans]
    return dealt.select("date", "own", "block", *counts).where(F.col("own") == F.col("block")).select("date", *[f"users_{s}d" for s in spans])


def member_headcounts(cohort: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Members of ``cohort`` for every mix of sex, race, ethnicity and recent activity, with all subtotals.

    The ``by_`` columns tell a subtotal, whose column is NULL, from members whose value is NULL.
    """
    members = recency_flags(profiles, as_of).join(cohort.select("user_id"), "user_id", "left_semi")
    # Counted once by all columns, so that only these counts are copied for the subtotals.
    counted = members.groupBy(*HEADCOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    split_by = [(F.grouping(column) == 0).alias(flag) for column, flag in HEADCOUNT_COLUMNS.items()]
    return (counted.cube(*HEADCOUNT_COLUMNS).agg(*split_by, F.sum("n").alias("members"))
            .select(*HEADCOUNT_COLUMNS.values(), *HEADCOUNT_COLUMNS, "members"))


def condition_sets(profiles: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more conditions that at least ``min_share`` of all profiles with a condition hold together.

    ``lift`` compares a set's share with the one to expect if its conditions had nothing to do with each other.
    """
    from pyspark.ml.fpm import FPGrowth

    names = F.array_distinct(F.filter("condition_names", lambda name: name.isNotNull() & (name != "")))
    held = checkpointed(profiles.select(names.alias("items")).where(F.size("items") > 0))
    total = held.count()
    # The support is set a little low, as a product of floats may round up, and then checked exactly.
    found = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(held).freqItemsets.where(F.col("freq") >= min_share * total * (1 - 1e-12))
    found = stored(found.select(F.array_sort("items").alias("conditions"), F.col("freq").alias("members")), "condition-sets")
    single = found.where(F.size("conditions") == 1).select(F.col("conditions")[0].alias("condition"), (F.col("members") / total).alias("expected"))
    sets = found.where(F.size("conditions") > 1)
    share = F.col("members") / total
    return (sets.withColumn("condition", F.explode("conditions")).join(single, "condition")
            .groupBy("conditions", "members").agg(F.product("expected").alias("expected"))
            .select("conditions", F.size("conditions").alias("size"), "members", share.alias("share"), (share / F.col("expected")).alias("lift")))


def feed_links(feed: DataFrame) -> DataFrame:
    """(a, b, comments): how often member ``a`` commented on posts of another member ``b``."""
    posts = feed.where(F.col("event_kind") == "post").select("stream_event_id", F.col("site_user_id").alias("b"))
    comments = feed.where(F.col("event_kind") == "comment").select("parent_event_id", F.col("site_user_id").alias("a"))
    return (comments.join(posts, F.col("parent_event_id") == F.col("stream_event_id")).where(F.col("a") != F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("comments")))


def feed_influence(feed: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Each member's influence: high for those whose posts draw comments from influential members (weighted PageRank).

    Scores average 1. A member hands on ``damping`` of the own score, in proportion
    to the comments made on others' posts, or evenly to all if there were none.
    Rounds go on until no score changes by more than ``precision`` of itself, which
    leaves them within a thousandth of the solution. Only links and scores are
    joined, and only totals reach the driver.
    """
    links = checkpointed(feed_links(feed))
    made = links.groupBy("a").agg(F.sum("comments").alias("made"))
    links = stored(links.join(made, "a").select("a", "b", (F.col("comments") / F.col("made")).alias("part"), "comments"), "feed-links")
    received = links.groupBy("b").agg(F.sum("comments").alias("comments_received"), F.count(F.lit(1)).alias("commenters"))
    members = feed.select("site_user_id").distinct()
    scores = checkpointed(members.join(made, F.col("site_user_id") == F.col("a"), "left")
                          .join(received, F.col("site_user_id") == F.col("b"), "left")
                          .select("site_user_id", F.col("made").isNull().alias("silent"), F.lit(1.0).alias("score"),
                                  F.coalesce("comments_received", F.lit(0)).alias("comments_received"),
                                  F.coalesce("commenters", F.lit(0)).alias("commenters")))
    silent, change = F.sum(F.when(F.col("silent"), F.col("score"))).alias("silent"), 1.0
    totals = scores.agg(F.count(F.lit(1)).alias("members"), silent).first()
    while totals["members"] and change > precision:
        given = (links.join(scores.select(F.col("site_user_id").alias("a"), "score"), "a")
                 .groupBy("b").agg(F.sum(F.col("score") * F.col("part")).alias("given")))
        score = 1 - damping + damping * (F.coalesce("given", F.lit(0.0)) + (totals["silent"] or 0.0) / totals["members"])
        scores = checkpointed(scores.withColumnRenamed("score", "before").join(given, F.col("site_user_id") == F.col("b"), "left")
                              .select("site_user_id", "silent", score.alias("score"), "comments_received", "commenters", "before"))
        totals = scores.agg(F.count(F.lit(1)).alias("members"), silent,
                            F.max(F.abs(F.col("score") / F.col("before") - 1)).alias("change")).first()
        change = totals["change"]
        scores = scores.drop("before")
    return scores.select("site_user_id", "score", "comments_received", "commenters")


def share_interval(kinds: pd.DataFrame, draws: int) -> pd.DataFrame:
    """Range of each level's share when the users of one treatment are drawn anew ``draws`` times.

    ``kinds`` has a row for each way in which some ``users`` rated: how often each level.
    """
    treatment, kinds = kinds["treatment_name"].iloc[0], kinds.sort_values("ratings", key=lambda r: r.map(str))
    levels = sorted({level for rated in kinds["ratings"] for level in rated})
    counts = np.array([[rated.get(level, 0) for level in levels] for rated in kinds["ratings"]], dtype=float)
    users = kinds["users"].to_numpy()
    rng = np.random.default_rng(zlib.crc32(treatment.encode()))
    total, shares = users.sum(), []
    for _ in range(draws // 100):
        drawn = rng.multinomial(total, users / total, size=100) @ counts
        shares.append(drawn / drawn.sum(axis=1, keepdims=True))
    low, high = np.quantile(np.concatenate(shares), [0.025, 0.975], axis=0)
    given = users @ counts
    return pd.DataFrame({"treatment_name": treatment, "level": levels, "users": total, "count": given.astype(int),
                         "share": given / given.sum(), "low": low, "high": high})


def treatment_rating_intervals(latest: DataFrame, rating: str = "efficacy", draws: int = 4000) -> DataFrame:
    """Per treatment and level of ``rating``: its count and share, and the range that holds 95% of shares from other users.

    Users are drawn with replacement, each with all own ratings (a bootstrap). As
    users who rated alike are interchangeable, Spark counts them first, and a task
    draws how many there are of each kind. The draws depend on the treatment's name
    only, so results repeat.
    """
    column, _ = RATINGS[rating]
    rated = (latest.where(F.col(column).isNotNull()).groupBy("treatment_name", "user_id", F.col(column).alias("level"))
             .agg(F.count(F.lit(1)).alias("n")))
    by_user = rated.groupBy("treatment_name", "user_id").agg(F.array_sort(F.collect_list(F.struct("level", "n"))).alias("ratings"))
    kinds = (by_user.groupBy("treatment_name", "ratings").agg(F.count(F.lit(1)).alias("users"))
             .withColumn("ratings", F.map_from_entries("ratings")))
    return kinds.groupBy("treatment_name").applyInPandas(
        lambda rows: share_interval(rows, draws),
        "treatment_name string, level string, users long, count long, share double, low double, high double")
