"""Streaming loads into the metric store and into keyed tables.

Each micro-batch is written as a load of its own, named for the stream's checkpoint
and the batch. One that Spark repeats after a failure replaces what it had
written, so no row is lost or counted twice, and no batch rewrites earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from statlake.operators.boxscore import box_scores_to_metrics
from statlake.operators.engagement import tagged_posts
from statlake.operators.generic import newest
from statlake.session import prepare
from statlake.sources.keyed_table import add_load, read_newest
from statlake.sources.metric_store import load_folder, replace_days
from statlake.sources.tables import (
    BOX_SCORE_SCHEMA, DAILY_ACTIVITY_SCHEMA, FEED_EVENT_SCHEMA, SYMPTOM_REPORT_SCHEMA)

LATEST_SYMPTOM_SCHEMA = T.StructType([SYMPTOM_REPORT_SCHEMA[c] for c in (
    "user_id", "symptom_name", "report_start_date", "report_id", "symptom_severity_label")])
WEEK_COUNT_SCHEMA = "week date, users long"
SYMPTOM_WEEK_SCHEMA = "week date, until timestamp, reports long, severe long"
# Days from a week's Monday until it closes, and by how many files may come out of order.
OPEN_DAYS = 35
DISORDER_DAYS = 7
ACTIVE_DAY_SCHEMA = "site_user_id long, day date"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _files(spark: SparkSession, landing: str, schema: T.StructType,
           max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _load_name(checkpoint: str, epoch: int) -> str:
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{epoch}"


def _newest_report():
    return newest("report_start_date", "report_id", nulls="last")


def _disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    The stateful streams here keep state without a watermark (late rows must
    still count), so state grows with history; RocksDB keeps it on executor
    disk rather than in the JVM heap, and snapshots it into the checkpoint.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def metric_store_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Landed box-score files to long metric rows in the store that batch jobs load too.

    Stateless: every landed file is loaded whatever its game date, so late files
    for old days are never missed.
    """
    prepare(spark)
    rows = box_scores_to_metrics(_files(spark, landing, BOX_SCORE_SCHEMA, max_files))

    def load(batch: DataFrame, epoch: int) -> None:
        replace_days(batch, store, _load_name(checkpoint, epoch))

    return (rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_symptom_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          max_files: int | None = None) -> StreamingQuery:
    """Keep one row per (user, symptom): the report with the newest start date.

    Each micro-batch adds its newest row per key; ``read_latest_symptoms`` picks
    among them by (has start date, start date, report id), so a late, older report
    never displaces a newer one and copies change nothing.
    """
    prepare(spark)
    stream = _files(spark, landing, SYMPTOM_REPORT_SCHEMA, max_files)

    def merge(batch: DataFrame, epoch: int) -> None:
        add_load(table, _load_name(checkpoint, epoch), batch.select(*LATEST_SYMPTOM_SCHEMA.names),
                 ["user_id", "symptom_name"], _newest_report())

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def weekly_session_users_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                max_files: int | None = None) -> StreamingQuery:
    """Running distinct users with sessions per Monday week, as activity rows stream in.

    A stateful deduplication of (week, user) feeds a stateful count per week;
    both states live in the checkpoint (RocksDB when the session has no other
    state store), so a restart resumes the counts. Late rows for old weeks still
    count because no watermark drops them. Each micro-batch adds the counts it
    changed; counts only grow, so the largest is the newest.
    """
    prepare(spark)
    _disk_backed_state(spark)
    rows = _files(spark, landing, DAILY_ACTIVITY_SCHEMA, max_files)
    counts = (rows.where(F.col("sessions") > 0)
              .select(F.date_trunc("week", "calendar_date").cast("date").alias("week"), "user_id")
              .dropDuplicates(["week", "user_id"])
              .groupBy("week").agg(F.count(F.lit(1)).alias("users")))

    def merge(batch: DataFrame, epoch: int) -> None:
        add_load(table, _load_name(checkpoint, epoch), batch, ["week"], [F.col("users")])

    return (counts.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def feed_active_day_stream(spark: SparkSession, landing: str, tag: str, table: str,
                           checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Distinct (user, day) pairs of community feed events, as posts and comments stream in.

    Comments are matched to tagged posts with a stream-stream join, so a
    comment counts once its post has been seen. Without a watermark both sides
    stay in state: comments may come long after their post. Each micro-batch adds
    its distinct pairs; ``read_feed_active_days`` counts each pair once.
    """
    prepare(spark)
    _disk_backed_state(spark)
    events = _files(spark, landing, FEED_EVENT_SCHEMA, max_files)
    posts = tagged_posts(events, tag)
    post_ids = posts.select(F.col("stream_event_id").alias("_post_id"))
    comments = events.where(F.col("event_kind") == "comment")
    matched = comments.join(post_ids, comments["parent_event_id"] == post_ids["_post_id"])
    pairs = (posts.select("site_user_id", "created_at")
             .unionByName(matched.select("site_user_id", "created_at"))
             .select("site_user_id", F.to_date("created_at").alias("day")))

    def merge(batch: DataFrame, epoch: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(load_folder(table, _load_name(checkpoint, epoch)))

    return (pairs.writeStream.outputMode("append").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _week_of_report(reports: DataFrame) -> DataFrame:
    """``reports`` with their ``week``, when it ``closes``, and whether they came ``on_time``."""
    week = F.date_trunc("week", "report_start_date")
    closes = week + F.make_dt_interval(F.lit(OPEN_DAYS))
    on_time = F.coalesce(F.col("created_at") < closes, F.lit(False))
    return reports.withColumns({"week": week.cast("date"), "closes": closes, "on_time": on_time})


def symptom_week_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Count the symptom reports of each week until it closes, ``OPEN_DAYS`` after its Monday.

    Whether a report is in time follows from its own dates, not from how the stream
    is cut into batches. Spark drops what it remembers of a week, ids included, once
    reports made ``DISORDER_DAYS`` after its end come in; files may reach the stream
    that much out of order. ``late_symptom_stream`` keeps the reports that come too late.
    """
    prepare(spark)
    _disk_backed_state(spark)
    reports = _week_of_report(_files(spark, landing, SYMPTOM_REPORT_SCHEMA, max_files)).where("on_time")
    # A report dated ahead must not close other weeks, so none counts as later than its own entry allows.
    until = F.least("closes", F.col("created_at") + F.make_dt_interval(F.lit(OPEN_DAYS)))
    counts = (reports.withColumn("until", until).withWatermark("until", f"{OPEN_DAYS + DISORDER_DAYS} days")
              .dropDuplicates(["report_id", "until"]).groupBy("week", "until")
              .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("symptom_severity_label") == "Severe").alias("severe")))

    def merge(batch: DataFrame, epoch: int) -> None:
        add_load(table, _load_name(checkpoint, epoch), batch, ["week", "until"], [F.col("reports")])

    return (counts.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_symptom_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Keep whole reports that came after their week had closed, or that name no date, in a table of their own."""
    prepare(spark)
    reports = _week_of_report(_files(spark, landing, SYMPTOM_REPORT_SCHEMA, max_files)).where("NOT on_time")

    def add(batch: DataFrame, epoch: int) -> None:
        add_load(table, _load_name(checkpoint, epoch), batch.select(*SYMPTOM_REPORT_SCHEMA.names), ["report_id"], [F.col("created_at")])

    return (reports.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_late_symptoms(spark: SparkSession, table: str) -> DataFrame:
    """Every late report once."""
    return read_newest(spark, table, SYMPTOM_REPORT_SCHEMA, ["report_id"], [F.col("created_at")])


def read_symptom_weeks(spark: SparkSession, table: str, late_table: str) -> DataFrame:
    """Per week, NULL for reports without a date: reports in time, severe ones among them, and late ones."""
    counted = read_newest(spark, table, SYMPTOM_WEEK_SCHEMA, ["week", "until"], [F.col("reports")])
    late = _week_of_report(read_late_symptoms(spark, late_table))
    none = F.lit(0).cast("long")
    both = (counted.select("week", "reports", "severe", none.alias("late"))
            .union(late.select("week", none, none, F.lit(1).cast("long"))))
    return both.groupBy("week").agg(*[F.sum(c).alias(c) for c in ("reports", "severe", "late")])


def read_latest_symptoms(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, LATEST_SYMPTOM_SCHEMA, ["user_id", "symptom_name"], _newest_report())


def read_week_users(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, WEEK_COUNT_SCHEMA, ["week"], [F.col("users")])


def read_feed_active_days(spark: SparkSession, table: str) -> DataFrame:
    pairs = spark.read.schema(ACTIVE_DAY_SCHEMA).parquet(table).select("site_user_id", "day").distinct()
    return pairs.groupBy("site_user_id").agg(F.count(F.lit(1)).alias("feed_days"))
