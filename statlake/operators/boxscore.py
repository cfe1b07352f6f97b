"""Box-score operators: derive, encode, reshape, deduplicate and rank.

All are narrow projections except where noted, so a chain of them runs in one
stage with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.boxscore import (
    DERIVATIONS, LEADERBOARD_METRICS, LOSS, METRICS, WIN, outcome_value)
from statlake.sources.metric_store import tasks_for
from statlake.sources.tables import COUNTERS

BOX_COLUMNS = ["slug", "date", "outcome"] + COUNTERS


def enrich_box_scores(box: DataFrame) -> DataFrame:
    """Add points, total rebounds, assist-to-turnover ratio and minutes.

    A derived column whose inputs are not all in the schema is left out.
    """
    present = set(box.columns)
    new = {name: make() for name, (inputs, make) in DERIVATIONS.items()
           if set(inputs) <= present}
    return box.withColumns(new)


def encode_outcome(box: DataFrame, name: str = "outcome_value") -> DataFrame:
    """Add the numeric outcome: 1.0 win, 0.0 loss, numbers as given, else NULL."""
    return box.withColumn(name, outcome_value("outcome"))


def unpivot_metrics(enriched: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long rows ``(slug, date, metric_name, value)``: one per input row and metric.

    The outcome is encoded first so every value is a double; NULL values stay as rows.
    """
    values = [(outcome_value("outcome") if m == "outcome" else F.col(m)).cast("double").alias(m)
              for m in metrics]
    wide = enriched.select("slug", "date", *values)
    return wide.unpivot(["slug", "date"], list(metrics), "metric_name", "value")


def box_scores_to_metrics(box: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Landed box scores to long metric rows: enrich, encode and unpivot."""
    return unpivot_metrics(enrich_box_scores(box), metrics)


def metrics_to_load(box: DataFrame) -> DataFrame:
    """``box_scores_to_metrics`` for a write that shuffles the long rows.

    Such a shuffle may buffer all long rows that a task makes, so a large table is
    first spread over more tasks, as box scores, which take far less room.
    """
    spark = box.sparkSession
    tasks = tasks_for(spark, box.count() * len(METRICS) // 4)
    if tasks > spark.sparkContext.defaultParallelism:
        box = box.repartition(tasks, *box.columns)
    return box_scores_to_metrics(box)


def dedup_metrics(metrics: DataFrame) -> DataFrame:
    """Each distinct ``(slug, date, metric_name, value)`` once; NULL values count as equal."""
    return metrics.distinct()


def distinct_box_metrics(box: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """``dedup_metrics`` of a box-score table's long rows.

    Repeated landings go before the rows are reshaped, which saves most of the
    long rows that repeat. No two rows have to meet in one, however many landings
    a player and day have. Both times, repeats are looked for after a shuffle, in
    tasks sized by rows: before it, a task would hold all it reads or makes in memory.
    """
    spark, rows = box.sparkSession, box.count() * len(metrics)
    landings = enrich_box_scores(box).select("slug", "date", *metrics)
    # The second shuffle also buffers the long rows that a task makes. Fewer tasks make them than compare them, as
    # that shuffle has a block for each pair of tasks.
    landings = landings.repartition(tasks_for(spark, rows // 4), *landings.columns).distinct()
    long = unpivot_metrics(landings, metrics)
    return dedup_metrics(long.repartition(tasks_for(spark, rows), *long.columns))


def leaderboard_order() -> list:
    return [F.desc_nulls_last("value"), F.asc("date"), F.asc("slug")]


def within_reach(metrics: DataFrame, k: int) -> DataFrame:
    """``metrics`` without most rows that can't be among the ``k`` best distinct ones of their metric.

    Players and days are dealt into buckets. The best values of two buckets belong to
    different rows, so no row below the ``k``-th best of them can be ranked. A task keeps
    one value per bucket in memory, however many rows it reads. A metric with too few
    values for this keeps all its rows, as do rows that share the lowest value in reach.
    """
    bucket = F.pmod(F.xxhash64("date", "slug"), F.lit(max(1, 100 * k)))
    best = metrics.groupBy("metric_name", bucket.alias("bucket")).agg(F.max("value").alias("value"))
    values = F.sort_array(F.collect_list("value"), asc=False)
    lowest = best.groupBy("metric_name").agg(F.get(values, F.lit(k - 1)).alias("value"))
    for metric in lowest.where(F.col("value").isNotNull()).collect():
        metrics = metrics.where((F.col("metric_name") != metric.metric_name) | (F.col("value") >= metric.value))
    return metrics


def metric_leaderboards(metrics: DataFrame, names: Sequence[str] = LEADERBOARD_METRICS,
                        k: int = 9) -> DataFrame:
    """The ``k`` best distinct player-games per metric, ranked 1..k.

    Order: value descending with NULL last, then date, then slug. Exact repeats
    share a dense rank, so a partial ``dense_rank <= k`` filter runs before the
    shuffle; only the few surviving rows are deduplicated and numbered. This
    gives the same rows as deduplicating the whole table first. Ranking sorts all
    rows of a task, so rows out of reach are left out before.
    """
    w = Window.partitionBy("metric_name").orderBy(*leaderboard_order())
    candidates = (within_reach(metrics.where(F.col("metric_name").isin(list(names))), k)
                  .withColumn("_dense", F.dense_rank().over(w))
                  .where(F.col("_dense") <= k).drop("_dense").distinct())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("metric_name", "rank", "slug", "date", "value"))


def current_box_scores(box: DataFrame, keys: Sequence[str] = ("slug", "date")) -> DataFrame:
    """One row per ``keys``: the landing with the largest ``landed_at``.

    Exact repeats collapse. Ties between different rows resolve by comparing the
    whole row, so the choice is the same on every run.
    """
    rest = [c for c in box.columns if c not in (*keys, "landed_at")]
    packed = F.struct(F.col("landed_at"), *[F.col(c) for c in rest])
    return (box.groupBy(*keys).agg(F.max(packed).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest],
                    F.col("_row.landed_at").alias("landed_at"))
            .select(*box.columns))


def combine_box_scores(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping repeats; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def last_game_day(box: DataFrame, as_of) -> DataFrame:
    """Rows of the newest game day strictly before ``as_of`` (days without games skipped).

    The day is a scalar subquery, so the filter stays in the plan and prunes a
    date-partitioned source.
    """
    before = box.where(F.col("date") < F.lit(as_of).cast("date"))
    newest_day = before.select(F.max("date")).scalar()
    return before.where(F.col("date") == newest_day)


def trailing_windows(box: DataFrame, as_of, windows: Sequence[int] = (7, 15, 30)) -> DataFrame:
    """Rows dated in ``[as_of - w, as_of)`` for each window ``w``, tagged ``window_days``.

    One scan of the widest window; a row appears once per window that holds it.
    """
    end = F.lit(as_of).cast("date")
    widest = box.where((F.col("date") >= F.date_sub(end, max(windows))) & (F.col("date") < end))
    tagged = widest.withColumn("window_days", F.explode(F.array(*[F.lit(int(w)) for w in windows])))
    return tagged.where(F.col("date") >= F.date_sub(end, F.col("window_days")))


def observations_by_date(metrics: DataFrame, metrics_order: Sequence[str] = METRICS) -> DataFrame:
    """Long rows sorted by date, slug, then the storage order of metrics.

    Two values for one player, day and metric (a corrected landing) follow in
    value order, NULL first, so the order is fully determined.
    """
    pos = F.array_position(F.array(*[F.lit(m) for m in metrics_order]), F.col("metric_name"))
    return (metrics.withColumn("_metric_pos", pos)
            .orderBy("date", "slug", "_metric_pos", F.asc_nulls_first("value")).drop("_metric_pos"))


def last_loaded_date(metrics: DataFrame) -> DataFrame:
    """Newest stored game date, or NULL for an empty store."""
    return metrics.agg(F.max("date").alias("last_date"))


def stored_by_day(metrics: DataFrame) -> DataFrame:
    """Per game day: stored rows, players, and distinct observations, NULL being a value."""
    distinct = metrics.groupBy("date", "slug", "metric_name", "value").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("date").agg(
        F.sum("copies").alias("rows"), F.count_distinct("slug").alias("players"),
        F.count(F.lit(1)).alias("observations"))


def stored_by_year(rows: DataFrame) -> DataFrame:
    """Per year of the game date: stored rows, distinct observations, the sum of values, and the files that hold them.

    ``rows`` has long metric rows and the ``file`` of each.
    """
    year = F.year("date").alias("year")
    distinct = rows.groupBy("slug", "date", "metric_name", "value").agg(F.count(F.lit(1)).alias("copies"))
    totals = distinct.groupBy(year).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("observations"),
                                        F.sum(F.col("value") * F.col("copies")).alias("value_sum"))
    files = rows.select(year, "file").distinct().groupBy(F.col("year").alias("of_year")).agg(F.count(F.lit(1)).alias("files"))
    return totals.join(files, F.col("year").eqNullSafe(F.col("of_year"))).drop("of_year")


def validation_reason(box: DataFrame) -> DataFrame:
    """Add ``reason``: the first box-score rule the row breaks, NULL for a clean row.

    NULL counters break no rule; an outcome other than exactly a win or a loss does.
    """
    def over(a, b):
        return F.coalesce(F.col(a) > F.col(b), F.lit(False))

    made_over = (over("made_field_goals", "attempted_field_goals")
                 | over("made_three_point_field_goals", "attempted_three_point_field_goals")
                 | over("made_free_throws", "attempted_free_throws"))
    negative = F.lit(False)
    for c in COUNTERS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    reason = (F.when(~F.coalesce(F.col("outcome").isin(WIN, LOSS), F.lit(False)), "bad_outcome")
              .when(made_over, "made_exceeds_attempted")
              .when(over("made_three_point_field_goals", "made_field_goals"),
                    "threes_exceed_field_goals")
              .when(negative, "negative_count"))
    return box.withColumn("reason", reason)


def late_landing_report(box: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per landed file: rows, rows landed over ``late_after_days`` after their game day, range."""
    late = F.col("landed_at") > (F.col("date").cast("timestamp")
                                 + F.make_dt_interval(F.lit(late_after_days)))
    return box.groupBy("source_file").agg(
        F.max("date").alias("game_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
