"""The long metric store: one Parquet folder that batch jobs and streams share.

Every writer has a load folder of its own in it, partitioned by game date: all batch
jobs one, every micro-batch of a stream another. A write replaces the dates it
brings (dynamic partition overwrite) in its own load only, so loads are idempotent
and leave each other alone. ``merge_loads`` puts all loads so far together in a few
large files. Readers see either the loads or the merged files, never both.

A history backfill keeps its own store, partitioned by year and date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.session import stored

METRIC_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("metric_name", T.StringType()), T.StructField("value", T.DoubleType()),
])

MERGE_SCHEMA = "number int, folder string, loads array<string>"

METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]

# Long rows compress so well that a shuffle partition of ordinary size holds gigabytes of them in memory.
ROWS_PER_TASK = 1_000_000


def unless_missing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` sets up, or None when its path doesn't exist. Any other fault is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_folder(store: str, load: str) -> str:
    """Where one of several loads keeps its rows in a store that they share."""
    return f"{store.rstrip('/')}/load={load}"


def newest_merge(spark: SparkSession, store: str) -> Row | None:
    """Number, folder and loads of the last finished merge; what it says is all that readers go by."""
    merges = unless_missing(lambda: spark.read.schema(MERGE_SCHEMA).parquet(f"{store.rstrip('/')}/_merges"))
    return None if merges is None else merges.orderBy(F.desc("number")).first()


def batch_load(spark: SparkSession, store: str) -> str:
    """The load that batch jobs write to; after each merge they begin a new one."""
    merge = newest_merge(spark, store)
    return f"batch-{merge.number if merge else 0}"


def create_metric_table(spark: SparkSession, path: str, partition_by: Sequence[str] = ("load", "date")) -> None:
    """Create the empty store, partitioned by ``partition_by``, unless it exists."""
    if unless_missing(lambda: spark.read.schema(METRIC_SCHEMA).parquet(path)) is not None:
        return
    schema = T.StructType(METRIC_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in partition_by if c != "date"])
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a shared store, with the ``file`` that holds each and whether a batch job loaded it (``from_batch``)."""
    def read(folder: str, extra: str, from_batch: Column) -> DataFrame:
        kind = T.StringType() if extra == "load" else T.BooleanType()
        schema = T.StructType(METRIC_SCHEMA.fields + [T.StructField(extra, kind)])
        return spark.read.schema(schema).parquet(folder).withColumns({"file": F.col("_metadata.file_path"), "from_batch": from_batch})

    columns = [*METRIC_COLUMNS, "file", "from_batch"]
    loads = unless_missing(lambda: read(path, "load", F.col("load").startswith("batch-")))
    if loads is None:
        return spark.createDataFrame([], METRIC_SCHEMA).withColumns({"file": F.lit(""), "from_batch": F.lit(True)})
    merge = newest_merge(spark, path)
    if merge is None:
        return loads.select(*columns)
    loads = loads.where(~F.col("load").isin(merge.loads))
    merged = read(merge.folder, "from_batch", F.col("from_batch"))
    # Dates that a batch job loaded again since the merge replace what batch jobs had loaded before it.
    again = loads.where(F.col("load") == f"batch-{merge.number}").select(F.col("date").alias("again")).distinct()
    merged = merged.join(again, F.col("from_batch") & (F.col("date") == F.col("again")), "left_anti")
    return loads.select(*columns).union(merged.select(*columns))


def read_metric_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored long rows; a store that was never written reads as empty."""
    return stored_rows(spark, path).select(*METRIC_COLUMNS)


def merge_loads(spark: SparkSession, store: str, rows_per_file: int = 10_000_000) -> None:
    """Put all loads together, in at most one file of a year for every ``rows_per_file`` rows begun.

    The merged files are complete before one small write makes readers switch to
    them. If the job dies earlier, nothing has changed and the next run does all of
    it. Streams may go on meanwhile, batch loads should wait. Folders that were merged
    stay on disk, unread; remove them once no query that began before is running.
    """
    merge = newest_merge(spark, store)
    done = set(merge.loads) if merge else set()
    present = unless_missing(lambda: spark.read.schema("load string").parquet(store))
    new = {r.load for r in present.select("load").distinct().collect()} - done if present is not None else set()
    if not new:
        return
    number, folder = (merge.number if merge else 0) + 1, f"{store.rstrip('/')}/_merged/{uuid.uuid4().hex}"
    rows = stored_rows(spark, store).withColumn("year", F.year("date"))
    parts = stored(rows.groupBy(F.col("year").alias("of_year")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("parts")), "year-parts")
    dealt = rows.join(parts, F.col("year").eqNullSafe(F.col("of_year"))).withColumn("part", F.pmod(F.xxhash64(*METRIC_COLUMNS), "parts"))
    (dealt.repartition("year", "part").sortWithinPartitions("date", "slug").select(*METRIC_COLUMNS, "from_batch").write.parquet(folder))
    (spark.createDataFrame([(number, folder, sorted(done | new))], MERGE_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{store.rstrip('/')}/_merges"))


def balanced_by(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by ``cols`` before a partitioned write, with sizes left to Spark.

    The rebalance hint shuffles by the columns, then adaptive execution merges
    small partitions and splits any partition larger than the advisory size, so
    a day holding a large share of the rows is written by several tasks rather
    than one, while small days still land in few files.
    """
    return df.hint("rebalance", *cols)


def tasks_for(spark: SparkSession, rows: int, groups: int | None = None) -> int:
    """Tasks for so many long rows: all cores, but at most one for each of ``groups``, and more where a task would get too many rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, cores if groups is None else min(cores, groups), -(-rows // ROWS_PER_TASK))


def dealt_by_day(metrics: DataFrame) -> DataFrame:
    """Long rows in ranges of dates with about as many rows each, for a write partitioned by date.

    The writer sorts what a task gets, so tasks are sized by rows, not by
    compressed bytes. A day is cut only where a range ends or where it alone has
    more rows than a task should get.
    """
    days = metrics.groupBy("date").count().agg(F.count(F.lit(1)).alias("days"), F.sum("count").alias("rows")).first()
    tasks = tasks_for(metrics.sparkSession, days.rows or 0, days.days)
    return metrics.select(*METRIC_COLUMNS).repartitionByRange(tasks, "date", "slug", "metric_name")


def replace_days(metrics: DataFrame, store: str, load: str | None = None) -> None:
    """Overwrite the dates present in ``metrics`` in one load, that of batch jobs by default; all else stays untouched."""
    (dealt_by_day(metrics).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("date").parquet(load_folder(store, load or batch_load(metrics.sparkSession, store))))


def append_metrics(metrics: DataFrame, store: str) -> None:
    """Append long rows to the load of batch jobs; repeats are kept."""
    (dealt_by_day(metrics).write.mode("append")
     .partitionBy("date").parquet(load_folder(store, batch_load(metrics.sparkSession, store))))


def replace_year_days(metrics: DataFrame, path: str) -> None:
    """Overwrite the (year, date) partitions present in ``metrics``."""
    (dealt_by_day(metrics).withColumn("year", F.year("date")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("year", "date").parquet(path))


def newest_stored_date(spark: SparkSession, path: str):
    """Newest date in the store, or None when it is empty. One value reaches the driver."""
    return read_metric_store(spark, path).agg(F.max("date")).first()[0]
