"""Jobs on team strength, runs of results and the history of box scores, with SQL that states exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statlake.operators import standings
from statlake.operators.boxscore import current_box_scores
from statlake.plans.box_scores import landed
from statlake.session import prepare, work_dir
from statlake.sources.tables import read_table


def current_lines(spark: SparkSession, base: str) -> DataFrame:
    """The newest landed line of every player and whole game."""
    return current_box_scores(read_table(prepare(spark), base, "game_lines"), ("game_id", "slug", "date"))


def run_team_strength(spark: SparkSession, base: str) -> DataFrame:
    """Every team's strength per season, in which wins over strong teams count for more."""
    return standings.team_strength(current_lines(spark, base))


def run_team_streaks(spark: SparkSession, base: str) -> DataFrame:
    """The longest winning and losing run of every team."""
    return standings.team_streaks(current_lines(spark, base))


def write_score_versions(spark: SparkSession, box: DataFrame, table: str) -> DataFrame:
    """Write all versions of ``box`` to ``table`` and return them as read back, for ``standings.known_at``."""
    standings.score_versions(box).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def run_box_score_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every landed version of each box score, with the time in which it was the known one."""
    return write_score_versions(spark, landed(spark, base), work_dir(spark, "box-score-versions"))


SCORE_VERSIONS_SQL = (
    "WITH m AS (SELECT slug, \"date\", landed_at, lead(landed_at) OVER (PARTITION BY slug, \"date\" ORDER BY landed_at) "
    "AS known_until FROM (SELECT DISTINCT slug, \"date\", landed_at FROM box_scores)) "
    "SELECT b.*, known_until FROM (SELECT DISTINCT * FROM box_scores) b JOIN m ON b.slug IS NOT DISTINCT FROM m.slug "
    "AND b.\"date\" IS NOT DISTINCT FROM m.\"date\" AND b.landed_at IS NOT DISTINCT FROM m.landed_at")

TEAM_STREAKS_SQL = (
    "WITH c AS (SELECT * FROM game_lines QUALIFY row_number() OVER (PARTITION BY game_id, slug, \"date\" "
    "ORDER BY landed_at DESC, team DESC NULLS LAST, location DESC NULLS LAST, opponent DESC NULLS LAST, "
    "outcome DESC NULLS LAST) = 1), "
    "v AS (SELECT team, \"date\", game_id, CASE WHEN outcome = 'Outcome.WIN' THEN 1 WHEN outcome = 'Outcome.LOSS' THEN 0 "
    "ELSE TRY_CAST(outcome AS DOUBLE) END AS v FROM c), "
    "g AS (SELECT team, \"date\", game_id, CASE WHEN bool_or(v = 1) THEN 'win' WHEN bool_or(v = 0) THEN 'loss' END AS result "
    "FROM v GROUP BY ALL), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY \"date\", game_id) AS i, row_number() OVER "
    "(PARTITION BY team, result ORDER BY \"date\", game_id) AS j FROM g WHERE result IS NOT NULL), "
    "r AS (SELECT team, result, count(*) AS games, min(\"date\") AS first_date, max(\"date\") AS last_date, min(i) AS began, "
    "max(i) = any_value(total) AS ongoing FROM (SELECT *, count(*) OVER (PARTITION BY team) AS total FROM n) "
    "GROUP BY team, result, i - j) "
    "SELECT team, result, games, first_date, last_date, ongoing FROM r "
    "QUALIFY row_number() OVER (PARTITION BY team, result ORDER BY games DESC, began) = 1")
