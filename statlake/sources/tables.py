"""Reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTERS = [
    "seconds_played", "made_field_goals", "attempted_field_goals",
    "made_three_point_field_goals", "attempted_three_point_field_goals",
    "made_free_throws", "attempted_free_throws", "offensive_rebounds",
    "defensive_rebounds", "assists", "steals", "blocks", "turnovers", "personal_fouls",
]

# Landed box-score files: one row per player and game, as the loaders receive them.
BOX_SCORE_SCHEMA = T.StructType(
    [T.StructField("slug", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("team", T.StringType()), T.StructField("location", T.StringType()),
     T.StructField("opponent", T.StringType()), T.StructField("outcome", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

SYMPTOM_REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("report_start_date", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("symptom_name", T.StringType()),
    T.StructField("symptom_severity_label", T.StringType()),
])

FEED_EVENT_SCHEMA = T.StructType([
    T.StructField("stream_event_id", T.LongType()), T.StructField("event_kind", T.StringType()),
    T.StructField("site_user_id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("parent_event_id", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

DAILY_ACTIVITY_COUNTERS = [
    "sessions", "pms_sent", "pms_received", "forum_posts", "forum_topic_list_views",
    "feed_comments_given", "feed_comments_received", "feed_follows", "feed_likes_given",
    "feed_likes_received", "symptom_reports", "treatment_evaluations",
]

DAILY_ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("calendar_date", T.DateType()),
     T.StructField("sessions", T.LongType()), T.StructField("session_minutes", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in DAILY_ACTIVITY_COUNTERS[1:]]
    + [T.StructField(f"{c}_day", T.BooleanType()) for c in DAILY_ACTIVITY_COUNTERS]
    + [T.StructField("instant_mes_day", T.BooleanType())]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table, stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_box_scores(spark: SparkSession, path: str) -> DataFrame:
    """Landed box-score files read with the fixed schema, never an inferred one."""
    return spark.read.schema(BOX_SCORE_SCHEMA).parquet(path)


class Warehouse:
    """The community warehouse tables under one folder, read lazily by name."""

    NAMES = ("users", "memberships", "profiles", "health_reports", "survey_answers",
             "symptom_reports", "treatments", "user_treatments", "daily_activity",
             "feed_events", "publications")

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in Warehouse.NAMES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
