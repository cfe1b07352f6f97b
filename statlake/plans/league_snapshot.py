"""The daily league job: every table of the league tracker for one date, written as Parquet.

The current box scores are written once and read by all tables built on them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.boxscore import LEADERBOARD_METRICS
from statlake.operators import boxscore as ops
from statlake.operators import league
from statlake.plans.box_scores import BOX_AS_OF, ENRICHED_COLUMNS, landed
from statlake.session import stored, work_dir
from statlake.sources.tables import read_table

# What is summed as a check of each table's content; the other tables are only counted.
TOTALS = {"last_game_day": "points", "trailing_window_extract": "points",
          "metric_leaderboards": "value", "trailing_team_wins": "wins_30d"}


def build_league_snapshot(spark: SparkSession, box: DataFrame, games: DataFrame, out: str, as_of: str) -> DataFrame:
    """Write the nine tables under ``out/<table_name>`` and return their row counts and totals.

    ``box`` has landed player lines, ``games`` lines of whole games with a ``game_id``,
    by which both teams of a game are compared. Only rows before ``as_of`` count.
    Another run for the same folder replaces the tables.
    """
    box, games = (rows.where(F.col("date") < F.lit(as_of).cast("date")) for rows in (box, games))
    current = stored(league.current_enriched(box), "current-box-scores")
    whole_games = league.current_enriched(games, ("game_id", "slug", "date"))
    tables = {
        "last_game_day": ops.enrich_box_scores(ops.last_game_day(box, as_of)).select(*ENRICHED_COLUMNS),
        "trailing_window_extract": ops.enrich_box_scores(ops.trailing_windows(box, as_of)).select(
            "window_days", *ENRICHED_COLUMNS),
        "daily_league_totals": league.daily_league_totals(current),
        "player_season_totals": league.player_season_totals(current),
        "metric_leaderboards": ops.metric_leaderboards(ops.box_scores_to_metrics(box, LEADERBOARD_METRICS)),
        "team_metric_win_correlation": league.team_metric_win_correlation(current),
        "win_predictor_ranking": league.win_predictor_ranking(current),
        "largest_rescaled_gap": league.largest_rescaled_gap(whole_games, game=("date", "game_id")),
        "trailing_team_wins": league.trailing_team_wins(current),
    }

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:  # small independent jobs
        list(pool.map(write, tables))

    def summary(name: str) -> DataFrame:
        total = F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)
        return spark.read.schema(tables[name].schema).parquet(f"{out}/{name}").agg(
            F.count(F.lit(1)).alias("rows"), total.cast("double").alias("total")).select(
            F.lit(name).alias("table_name"), "rows", "total")

    first, *others = map(summary, tables)
    for other in others:
        first = first.unionByName(other)
    return first


def run_league_daily_snapshot(spark: SparkSession, base: str, as_of: str = BOX_AS_OF) -> DataFrame:
    return build_league_snapshot(spark, landed(spark, base), read_table(spark, base, "game_lines"),
                                 work_dir(spark, "league-snapshot"), as_of)
