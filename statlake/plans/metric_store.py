"""Loading the long metric store from landed box scores.

The store is Parquet partitioned by game date. Every load replaces exactly the
days it loads (dynamic partition overwrite), so running a load again leaves one
copy, and days outside the load are never touched.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.boxscore import FEATURE_STORE_METRICS, METRICS
from statlake.operators import boxscore as ops
from statlake.plans.box_scores import BOX_AS_OF, ENRICHED_COLUMNS, LONG_METRICS_SQL
from statlake.session import prepare, work_dir
from statlake.sources.files import csv_export, csv_scan, json_store_append, json_store_scan
from statlake.sources.metric_store import (
    METRIC_SCHEMA, append_metrics, balanced_by, create_metric_table, newest_stored_date, read_metric_store,
    replace_days, replace_year_days, unless_missing)
from statlake.sources.tables import BOX_SCORE_SCHEMA, read_box_scores, table_path

HISTORY_FLOOR = "1945-12-31"

COMMIT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("loaded_from", T.DateType()),
    T.StructField("loaded_until", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def yesterday() -> dt.date:
    return dt.date.today() - dt.timedelta(days=1)


def ingest_day(spark: SparkSession, landed: str, store: str, day=None) -> DataFrame:
    """Load one game day (yesterday by default) into the store and return its stored rows.

    A day without games writes nothing. The scan filter on ``date`` is pushed
    into the Parquet reader.
    """
    prepare(spark)
    day = _date(day or yesterday())
    create_metric_table(spark, store)
    rows = read_box_scores(spark, landed).where(F.col("date") == F.lit(day))
    replace_days(ops.metrics_to_load(rows), store)
    return read_metric_store(spark, store).where(F.col("date") == F.lit(day))


def ingest_range(spark: SparkSession, landed: str, store: str, start, as_of) -> DataFrame:
    """Load every game day in ``[start, as_of)`` in one partition-pruned scan; return them."""
    prepare(spark)
    lo, hi = F.lit(_date(start)), F.lit(_date(as_of))
    create_metric_table(spark, store)
    rows = read_box_scores(spark, landed).where((F.col("date") >= lo) & (F.col("date") < hi))
    replace_days(ops.metrics_to_load(rows), store)
    return read_metric_store(spark, store).where((F.col("date") >= lo) & (F.col("date") < hi))


def incremental_update(spark: SparkSession, landed: str, store: str, as_of) -> DataFrame:
    """Load the days after the newest stored date, up to the day before ``as_of``.

    An empty store loads everything before ``as_of``. A second run with the same
    ``as_of`` finds nothing newer and adds nothing. Returns the whole store.
    """
    prepare(spark)
    create_metric_table(spark, store)
    newest = newest_stored_date(spark, store)
    rows = read_box_scores(spark, landed).where(F.col("date") < F.lit(_date(as_of)))
    if newest is not None:
        rows = rows.where(F.col("date") > F.lit(newest))
    replace_days(ops.metrics_to_load(rows), store)
    return read_metric_store(spark, store)


def _missing_days(start: dt.date, end: dt.date, loaded: list[tuple[dt.date, dt.date]]) -> list[tuple[dt.date, dt.date]]:
    """The parts of ``[start, end)`` that none of the ``loaded`` intervals covers."""
    missing, at = [], start
    for since, until in sorted(loaded):
        if since > at:
            missing.append((at, min(since, end)))
        at = max(at, until)
        if at >= end:
            break
    return [(a, b) for a, b in [*missing, (at, end)] if a < b]


def _committed(spark: SparkSession, log: str) -> dict[int, list[tuple[dt.date, dt.date]]]:
    """Intervals already loaded, by year (a few rows a year)."""
    rows = unless_missing(lambda: spark.read.schema(COMMIT_SCHEMA).parquet(log))
    done: dict[int, list[tuple[dt.date, dt.date]]] = {}
    for r in rows.collect() if rows is not None else []:
        done.setdefault(r.year, []).append((r.loaded_from, r.loaded_until))
    return done


def backfill_history(spark: SparkSession, landed: str, store: str, export: str | None,
                     as_of=BOX_AS_OF, floor=HISTORY_FLOOR, parallel_years: int = 4) -> DataFrame:
    """Rebuild the history ``[floor, as_of)`` year by year into a store partitioned by
    year and date, committing the interval loaded of each year to ``<store>/_commits``.

    Only days that no committed interval covers are loaded: a restart resumes
    after the last committed year, an earlier ``floor`` or later ``as_of`` loads
    just what it adds. Only years that have games run a load job. With ``export``
    set, the enriched wide rows of the whole range are written there as headed
    CSV, one folder per year. Returns the store's rows in ``[floor, as_of)``.
    """
    prepare(spark)
    lo, hi = _date(floor), _date(as_of)
    log = f"{store.rstrip('/')}/_commits"
    create_metric_table(spark, store, partition_by=("year", "date"))
    box = read_box_scores(spark, landed).where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    # The calendar years that hold games: at most one value per year reaches the driver.
    years = sorted(r[0] for r in box.select(F.year("date")).distinct().collect())
    done = _committed(spark, log)
    wanted = {y: _missing_days(max(lo, dt.date(y, 1, 1)), min(hi, dt.date(y + 1, 1, 1)), done.get(y, [])) for y in years}
    todo = {year: missing for year, missing in wanted.items() if missing}

    def load_year(missing: list[tuple[dt.date, dt.date]]) -> None:
        for start, end in missing:
            rows = box.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            replace_year_days(ops.metrics_to_load(rows), store)

    # Year loads run a few at a time (each stages its own partitions); commits are
    # appended strictly in year order, so a restart resumes after the last
    # committed year and redoes at most the loads that were still in flight.
    with ThreadPoolExecutor(max_workers=max(1, parallel_years)) as pool:
        pending = [(year, missing, pool.submit(load_year, missing)) for year, missing in todo.items()]
        for year, missing, future in pending:
            future.result()
            now = dt.datetime.now(dt.timezone.utc)
            spark.createDataFrame([(year, start, end, now) for start, end in missing], COMMIT_SCHEMA) \
                .write.mode("append").parquet(log)
    if export:
        wide = ops.enrich_box_scores(box).select(*ENRICHED_COLUMNS).withColumn("year", F.year("date"))
        csv_export(balanced_by(wide, "year"), export, partition_by="year")
    stored = T.StructType(METRIC_SCHEMA.fields + [T.StructField("year", T.IntegerType())])
    return (spark.read.schema(stored).parquet(store)
            .where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
            .select("slug", "date", "metric_name", "value"))


ENRICHED_SCHEMA = T.StructType(
    [f for f in BOX_SCORE_SCHEMA.fields if f.name in ops.BOX_COLUMNS]
    + [T.StructField("points", T.LongType()), T.StructField("total_rebounds", T.LongType()),
       T.StructField("asst_to", T.DoubleType()), T.StructField("minutes", T.DoubleType())])


def load_box_score_csv(spark: SparkSession, csv_path: str, table: str) -> None:
    """Append one wide, already enriched box-score CSV export to the long metric table.

    Columns are matched by header name and the unnamed row-index column is
    dropped; each call appends only its own file's rows.
    """
    prepare(spark)
    create_metric_table(spark, table)
    wide = csv_scan(spark, csv_path, ENRICHED_SCHEMA)
    append_metrics(ops.unpivot_metrics(wide, METRICS), table)


def export_leaderboards(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Read the store, drop exact repeats, rank the five leaderboards and overwrite one
    headed CSV per metric (``metric=<name>``); return the boards as read back."""
    boards = ops.metric_leaderboards(read_metric_store(spark, store))
    files = (boards.withColumn("metric", F.col("metric_name")).repartition("metric")
             .sortWithinPartitions("metric", "rank")
             .select("metric", "slug", "date", "metric_name", "value"))
    csv_export(files, out, partition_by="metric")
    back = csv_scan(spark, out, METRIC_SCHEMA)
    return ops.metric_leaderboards(back)


def append_feature_store(spark: SparkSession, store: str, observations: DataFrame) -> DataFrame:
    """Append long observations (the 15 stored metrics) to the JSON feature store as flat
    JSON Lines and return the whole store as read back.

    A store that fails to parse stops the job before anything is written.
    """
    rows = observations.where(F.col("metric_name").isin(FEATURE_STORE_METRICS))
    json_store_append(spark, rows, store)
    return json_store_scan(spark, store)


def run_box_score_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the final game day of the history (the day before ``BOX_AS_OF``)."""
    day = _date(BOX_AS_OF) - dt.timedelta(days=1)
    return ingest_day(spark, table_path(base, "box_scores"), work_dir(spark, "metric-store"), day)


def run_box_score_range_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_range(spark, table_path(base, "box_scores"), work_dir(spark, "metric-store"),
                        HISTORY_FLOOR, BOX_AS_OF)


def run_box_score_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "history-backfill")
    return backfill_history(spark, table_path(base, "box_scores"), f"{root}/store",
                            f"{root}/export", BOX_AS_OF)


# Expected-result SQL (DuckDB): the stored rows each load returns.

_FINAL_DAY = (_date(BOX_AS_OF) - dt.timedelta(days=1)).isoformat()

DAILY_INGEST_SQL = f"SELECT * FROM ({LONG_METRICS_SQL}) WHERE \"date\" = DATE '{_FINAL_DAY}'"

RANGE_INGEST_SQL = (f"SELECT * FROM ({LONG_METRICS_SQL}) WHERE \"date\" >= DATE '{HISTORY_FLOOR}' "
                    f"AND \"date\" < DATE '{BOX_AS_OF}'")
