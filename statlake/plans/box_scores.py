"""Box-score jobs: enrichment, reshaping, leaderboards and league statistics.

``BOX_AS_OF`` is the run date used when none is given: the day after the last
landed season day, so "yesterday" is the final game day of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.boxscore import LEADERBOARD_METRICS, METRICS
from statlake.operators import boxscore as ops
from statlake.operators import league
from statlake.session import prepare, work_dir
from statlake.sources.files import csv_export, csv_scan
from statlake.sources.keyed_table import upsert
from statlake.sources.metric_store import balanced_by
from statlake.sources.tables import BOX_SCORE_SCHEMA, COUNTERS, read_box_scores, table_path

BOX_AS_OF = "2020-09-10"

ENRICHED_COLUMNS = ops.BOX_COLUMNS + ["points", "total_rebounds", "asst_to", "minutes"]


def landed(spark: SparkSession, base: str) -> DataFrame:
    return read_box_scores(prepare(spark), table_path(base, "box_scores"))


def run_enrich_box_scores(spark: SparkSession, base: str) -> DataFrame:
    return ops.enrich_box_scores(landed(spark, base)).select(*ENRICHED_COLUMNS)


def run_encode_outcome(spark: SparkSession, base: str) -> DataFrame:
    return ops.encode_outcome(landed(spark, base)).select("slug", "date", "outcome", "outcome_value")


def run_unpivot_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ops.box_scores_to_metrics(landed(spark, base))


def run_dedup_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_box_metrics(landed(spark, base))


def run_metric_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    # Only the ranked metrics are reshaped; ranking and deduplication are per metric,
    # so the other metrics' rows could never change the result.
    long = ops.box_scores_to_metrics(landed(spark, base), LEADERBOARD_METRICS)
    return ops.metric_leaderboards(long)


def run_observations_by_date(spark: SparkSession, base: str) -> DataFrame:
    return ops.observations_by_date(ops.box_scores_to_metrics(landed(spark, base)))


def run_last_game_day(spark: SparkSession, base: str, as_of: str = BOX_AS_OF) -> DataFrame:
    rows = ops.enrich_box_scores(ops.last_game_day(landed(spark, base), as_of))
    return rows.select("slug", "date", "outcome", "points", "total_rebounds", "asst_to", "minutes")


def export_trailing_windows(spark: SparkSession, box: DataFrame, out: str, as_of: str) -> DataFrame:
    """Write the enriched rows of the last 7, 15 and 30 days as one headed CSV folder per
    window (``window_days=N``), then read them back."""
    rows = ops.enrich_box_scores(ops.trailing_windows(box, as_of))
    csv_export(balanced_by(rows.select("window_days", *ENRICHED_COLUMNS), "window_days"), out,
               partition_by="window_days")
    schema = ops.enrich_box_scores(spark.createDataFrame([], BOX_SCORE_SCHEMA)).select(
        *ENRICHED_COLUMNS).schema.add("window_days", T.IntegerType())
    return csv_scan(spark, out, schema)


def run_trailing_window_extract(spark: SparkSession, base: str, as_of: str = BOX_AS_OF) -> DataFrame:
    out = export_trailing_windows(spark, landed(spark, base), work_dir(spark, "trailing-windows"), as_of)
    return out.select("window_days", "slug", "date", "outcome", "points", "total_rebounds",
                      "asst_to", "minutes")


def validate_box_scores(spark: SparkSession, box: DataFrame, out: str) -> DataFrame:
    """Write clean rows to ``out/target=clean`` and rule-breaking rows, with their reason,
    to ``out/target=quarantine`` in one pass; return both as read back (``reason`` NULL
    for clean rows)."""
    checked = ops.validation_reason(box).withColumn(
        "target", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    # Written straight from the scan tasks: each task adds at most one file per target.
    checked.write.mode("overwrite").partitionBy("target").parquet(out)
    return spark.read.parquet(out).drop("target")


def run_box_score_validation(spark: SparkSession, base: str) -> DataFrame:
    out = validate_box_scores(spark, landed(spark, base), work_dir(spark, "box-score-validation"))
    return out.select("slug", "date", "source_file", "outcome", "reason")


def run_late_landing_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.late_landing_report(landed(spark, base)).select(
        "source_file", "game_date", "rows", "late_rows", "first_landed", "last_landed")


def merge_box_scores(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert landed rows into the current box-score table, keyed by player and game day.

    The latest landing wins; the table is partitioned by season year so a batch
    rewrites only the years it touches.
    """
    upsert(spark, path, batch.withColumn("year", F.year("date")), ["slug", "date"], ["year"],
           precedence=[F.col("landed_at")])


def run_box_score_upsert(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "current-box-scores")
    box = landed(spark, base)
    merge_box_scores(spark, box, path)
    merge_box_scores(spark, box, path)  # a replay of the same files changes nothing
    return spark.read.parquet(path).select(*BOX_SCORE_SCHEMA.names)


def run_daily_league_totals(spark: SparkSession, base: str) -> DataFrame:
    return league.daily_league_totals(league.current_enriched(landed(spark, base)))


def run_daily_league_counters(spark: SparkSession, base: str) -> DataFrame:
    return league.daily_league_counters(league.current_enriched(landed(spark, base)))


def run_player_season_totals(spark: SparkSession, base: str) -> DataFrame:
    return league.player_season_totals(league.current_enriched(landed(spark, base)))


def run_team_metric_win_correlation(spark: SparkSession, base: str) -> DataFrame:
    return league.team_metric_win_correlation(league.current_enriched(landed(spark, base)))


def run_trailing_team_wins(spark: SparkSession, base: str) -> DataFrame:
    return league.trailing_team_wins(league.current_enriched(landed(spark, base)))


def run_largest_rescaled_gap(spark: SparkSession, base: str) -> DataFrame:
    return league.largest_rescaled_gap(league.current_enriched(landed(spark, base)))


def run_game_winning_edge(spark: SparkSession, base: str) -> DataFrame:
    return league.game_winning_edge(league.current_enriched(landed(spark, base)))


def run_trailing_team_best_predictor(spark: SparkSession, base: str) -> DataFrame:
    return league.trailing_team_best_predictor(league.current_enriched(landed(spark, base)),
                                               BOX_AS_OF)


def run_win_predictor_ranking(spark: SparkSession, base: str) -> DataFrame:
    return league.win_predictor_ranking(league.current_enriched(landed(spark, base)))


def run_approx_metric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return league.metric_quantiles(ops.distinct_box_metrics(landed(spark, base)))


# Expected-result SQL (DuckDB) for the jobs above, over the landed tables as views.

_COUNTER_LIST = ", ".join(COUNTERS)

OUTCOME_VALUE_SQL_EXPR = (
    "CASE WHEN outcome = 'Outcome.WIN' THEN 1.0 WHEN outcome = 'Outcome.LOSS' THEN 0.0 "
    "WHEN regexp_full_match(outcome, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(outcome AS DOUBLE) END")

_DERIVED_SQL = (
    "2 * made_field_goals + made_free_throws + made_three_point_field_goals AS points, "
    "offensive_rebounds + defensive_rebounds AS total_rebounds, "
    "COALESCE(CASE WHEN turnovers = 0 THEN CAST(assists AS DOUBLE) "
    "ELSE round_even(assists / turnovers * 10, 0) / 10 END, 0.0) AS asst_to, "
    "round_even(seconds_played / 60 * 100, 0) / 100 AS minutes")

ENRICHED_BOX_SCORES_SQL = (
    f'SELECT slug, "date", outcome, {_COUNTER_LIST}, {_DERIVED_SQL} FROM box_scores')

OUTCOME_VALUES_SQL = (
    f'SELECT slug, "date", outcome, {OUTCOME_VALUE_SQL_EXPR} AS outcome_value FROM box_scores')

_METRIC_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in
                          COUNTERS + ["points", "total_rebounds", "asst_to", "minutes"])

LONG_METRICS_SQL = (
    f"WITH wide AS (SELECT slug, \"date\", CAST({OUTCOME_VALUE_SQL_EXPR} AS DOUBLE) AS outcome, "
    f"{_METRIC_CASTS} FROM (SELECT *, {_DERIVED_SQL} FROM box_scores)) "
    "SELECT slug, \"date\", metric_name, value FROM wide "
    f"UNPIVOT INCLUDE NULLS (value FOR metric_name IN ({', '.join(METRICS)}))")

DISTINCT_METRICS_SQL = f"SELECT DISTINCT * FROM ({LONG_METRICS_SQL})"

LEADERBOARDS_SQL = (
    f"WITH d AS ({DISTINCT_METRICS_SQL}), r AS (SELECT metric_name, slug, \"date\", value, "
    "CAST(row_number() OVER (PARTITION BY metric_name ORDER BY value DESC NULLS LAST, \"date\", slug) AS INTEGER) AS rank "
    "FROM d WHERE metric_name IN ('points', 'total_rebounds', 'offensive_rebounds', 'asst_to', 'minutes')) "
    "SELECT metric_name, rank, slug, \"date\", value FROM r WHERE rank <= 9")

OBSERVATIONS_BY_DATE_SQL = (
    f"SELECT slug, \"date\", metric_name, value FROM ({LONG_METRICS_SQL}) ORDER BY \"date\", slug, "
    f"list_position([{', '.join(repr(m) for m in METRICS)}], metric_name), value NULLS FIRST")

LAST_GAME_DAY_SQL = (
    f"SELECT slug, \"date\", outcome, points, total_rebounds, asst_to, minutes FROM ({ENRICHED_BOX_SCORES_SQL}) "
    f"WHERE \"date\" = (SELECT max(\"date\") FROM box_scores WHERE \"date\" < DATE '{BOX_AS_OF}')")

TRAILING_WINDOWS_SQL = (
    f"SELECT CAST(w AS INTEGER) AS window_days, slug, \"date\", outcome, points, total_rebounds, asst_to, minutes "
    f"FROM ({ENRICHED_BOX_SCORES_SQL}) e, (VALUES (7), (15), (30)) t(w) "
    f"WHERE \"date\" >= DATE '{BOX_AS_OF}' - CAST(w AS INTEGER) AND \"date\" < DATE '{BOX_AS_OF}'")

BOX_SCORE_REASONS_SQL = (
    "SELECT slug, \"date\", source_file, outcome, CASE "
    "WHEN outcome IS NULL OR outcome NOT IN ('Outcome.WIN', 'Outcome.LOSS') THEN 'bad_outcome' "
    "WHEN made_field_goals > attempted_field_goals OR made_three_point_field_goals > attempted_three_point_field_goals "
    "OR made_free_throws > attempted_free_throws THEN 'made_exceeds_attempted' "
    "WHEN made_three_point_field_goals > made_field_goals THEN 'threes_exceed_field_goals' "
    "WHEN " + " OR ".join(f"{c} < 0" for c in COUNTERS) + " THEN 'negative_count' END AS reason "
    "FROM box_scores")

LATE_LANDINGS_SQL = (
    "SELECT source_file, max(\"date\") AS game_date, count(*) AS \"rows\", "
    "count(*) FILTER (WHERE landed_at > CAST(\"date\" AS TIMESTAMPTZ) + INTERVAL 2 DAY) AS late_rows, "
    "min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM box_scores GROUP BY source_file")

# Latest landing per player-game; distinct rows landed at the same instant are
# ordered by their remaining columns, largest first, as the Spark job does.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                       ["team", "location", "opponent", "outcome"] + COUNTERS + ["source_file"])

CURRENT_BOX_SCORES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY slug, \"date\" "
    f"ORDER BY landed_at DESC, {_TIE_ORDER}) AS rn FROM box_scores) WHERE rn = 1")

_CURRENT_ENRICHED_SQL = f"SELECT *, {_DERIVED_SQL} FROM ({CURRENT_BOX_SCORES_SQL})"

DAILY_LEAGUE_TOTALS_SQL = (
    "SELECT \"date\", count(*) AS player_games, count(*) FILTER (WHERE seconds_played > 0) AS players_who_played, "
    "CAST(sum(points) AS BIGINT) AS points, CAST(sum(total_rebounds) AS BIGINT) AS total_rebounds, "
    "CAST(sum(assists) AS BIGINT) AS assists, sum(minutes) AS minutes "
    f"FROM ({_CURRENT_ENRICHED_SQL}) GROUP BY \"date\"")

DAILY_LEAGUE_COUNTERS_SQL = (
    "SELECT \"date\", count(*) AS player_games, count(*) FILTER (WHERE seconds_played > 0) "
    "AS players_who_played, "
    + ", ".join(f"CAST(sum({c}) AS {'DOUBLE' if c == 'minutes' else 'BIGINT'}) AS {c}"
                for c in league.SUMMABLE)
    + f" FROM ({_CURRENT_ENRICHED_SQL}) GROUP BY \"date\"")

PLAYER_SEASON_TOTALS_SQL = (
    "WITH s AS (SELECT *, CAST(CASE WHEN month(\"date\") >= 10 THEN year(\"date\") ELSE year(\"date\") - 1 END AS INTEGER) AS season "
    f"FROM ({_CURRENT_ENRICHED_SQL})), g AS (SELECT slug, season, count(*) FILTER (WHERE seconds_played > 0) AS games, "
    "CAST(sum(points) FILTER (WHERE seconds_played > 0) AS BIGINT) AS points, "
    "CAST(sum(total_rebounds) FILTER (WHERE seconds_played > 0) AS BIGINT) AS total_rebounds, "
    "CAST(sum(assists) FILTER (WHERE seconds_played > 0) AS BIGINT) AS assists, "
    "sum(minutes) FILTER (WHERE seconds_played > 0) AS m FROM s GROUP BY slug, season) "
    "SELECT slug, season, games, points, total_rebounds, assists, "
    "CASE WHEN games > 0 THEN points / games END AS points_per_game, "
    "CASE WHEN games > 0 THEN m / games END AS minutes_per_game FROM g")

_TEAM_RATIO_SQL = ("CASE WHEN sum(turnovers) = 0 THEN CAST(sum(assists) AS DOUBLE) "
                   "ELSE CAST(sum(assists) AS DOUBLE) / sum(turnovers) END AS asst_to")
_EDGE_SUMS_SQL = ", ".join(_TEAM_RATIO_SQL if m == "asst_to" else f"sum(CAST({m} AS DOUBLE)) AS {m}"
                           for m in league.EDGE_METRICS)
_EDGE_SDS_SQL = ", ".join(f"stddev_pop({m}) AS {m}" for m in league.EDGE_METRICS)
_EDGE_GAPS_SQL = ", ".join(f"(w.{m} - l.{m}) / nullif(sd.{m}, 0) AS {m}" for m in league.EDGE_METRICS)
_EDGE_LONG_SQL = " UNION ALL ".join(
    f"SELECT \"date\", winner, loser, {i} AS pos, '{m}' AS metric_name, {m} AS gap FROM g"
    for i, m in enumerate(league.EDGE_METRICS))

GAME_WINNING_EDGE_SQL = (
    f"WITH tg AS (SELECT \"date\", team, opponent, bool_or(({OUTCOME_VALUE_SQL_EXPR}) = 1.0) AS won, "
    f"bool_or(({OUTCOME_VALUE_SQL_EXPR}) = 0.0) AS lost, {_EDGE_SUMS_SQL} "
    f"FROM ({_CURRENT_ENRICHED_SQL}) GROUP BY \"date\", team, opponent), "
    f"sd AS (SELECT {_EDGE_SDS_SQL} FROM tg), "
    f"g AS (SELECT w.\"date\", w.team AS winner, l.team AS loser, {_EDGE_GAPS_SQL} "
    "FROM tg w JOIN tg l ON w.\"date\" = l.\"date\" AND w.opponent = l.team AND w.team = l.opponent, sd "
    "WHERE w.won AND NOT w.lost AND l.lost AND NOT l.won), "
    f"long AS ({_EDGE_LONG_SQL}), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY \"date\", winner, loser "
    "ORDER BY gap DESC NULLS LAST, pos) AS rn FROM long) "
    "SELECT \"date\", winner, loser, CASE WHEN gap IS NOT NULL THEN metric_name END AS metric_name, gap "
    "FROM ranked WHERE rn = 1")
