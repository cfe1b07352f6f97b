"""How teams stand against each other: strength from who beat whom, and runs of equal results.

Both read current player lines with a ``game_id`` (see ``current_box_scores``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.boxscore import outcome_value, season

GAME = ("date", "game_id")


def team_results(current: DataFrame) -> DataFrame:
    """One row per game and team: ``has_win`` and ``has_loss`` tell whether any of its lines says so."""
    result = outcome_value("outcome")
    return current.groupBy(*GAME, "team", "opponent").agg(
        F.coalesce(F.max(result == 1.0), F.lit(False)).alias("has_win"),
        F.coalesce(F.max(result == 0.0), F.lit(False)).alias("has_loss"))


def decided_results(current: DataFrame) -> DataFrame:
    """(date, game_id, winner, loser) of games in which one team only won and the other only lost.

    Both teams of a game meet under its pair of names, so no join is needed. A game
    of which one team's lines are missing, or whose lines contradict each other, is left out.
    """
    clear = team_results(current).where(F.col("has_win") != F.col("has_loss"))
    pair = [F.least("team", "opponent").alias("first"), F.greatest("team", "opponent").alias("second")]
    games = clear.groupBy(*GAME, *pair).agg(F.max(F.when(F.col("has_win"), F.col("team"))).alias("winner"),
                                            F.max(F.when(F.col("has_loss"), F.col("team"))).alias("loser"))
    return games.where(F.col("winner") != F.col("loser")).select(*GAME, "winner", "loser")


def win_chances(results: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Chance of each team of one season to beat a team of strength 0, from how often each beat each."""
    teams, codes = np.unique(np.concatenate([results["winner"], results["loser"]]).astype(str), return_inverse=True)
    wins = np.zeros((len(teams), len(teams)))
    np.add.at(wins, (codes[:len(results)], codes[len(results):]), results["games"].to_numpy(float))
    games, strength = wins + wins.T, np.zeros(len(teams))

    def loss(s: np.ndarray) -> float:
        return (wins * np.logaddexp(0, s[None, :] - s[:, None])).sum() + penalty * (s ** 2).sum()

    while True:  # Newton's method; the loss is strictly convex
        chance = 1 / (1 + np.exp(strength[None, :] - strength[:, None]))
        slope = (games * chance - wins).sum(axis=1) + 2 * penalty * strength
        curve = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(curve.sum(axis=1) + 2 * penalty) - curve, slope)
        if np.abs(step).max() < 1e-9:
            break
        size = 1.0
        while size > 1e-6 and loss(strength - size * step) > loss(strength):
            size /= 2
        strength = strength - size * step
    return pd.DataFrame({"season": results["season"].iloc[0], "team": teams, "games": games.sum(axis=1).astype(int),
                         "wins": wins.sum(axis=1).astype(int), "win_chance": 1 / (1 + np.exp(-strength))})


def team_strength(current: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Per season and team: decided games, wins, and the chance to beat a team of strength 0.

    Each team has a strength, and the chance that one beats another follows from
    their difference (a Bradley-Terry model). The strengths fit the season's results
    best, less ``penalty`` times their squares, which also keeps teams that won or
    lost everything finite. Spark counts how often each team beat each; a task then
    gets one season's counts, a row for each pair of teams that met.
    """
    pairs = (decided_results(current).groupBy(season("date").cast("int").alias("season"), "winner", "loser")
             .agg(F.count(F.lit(1)).alias("games")))
    return pairs.groupBy("season").applyInPandas(
        lambda results: win_chances(results, penalty), "season int, team string, games long, wins long, win_chance double")


def team_streaks(current: DataFrame) -> DataFrame:
    """Longest run of wins and of losses of every team, ties to the run that began first.

    A run is a series of a team's games in a row with one result, whatever the
    season; games without a result don't end it. Runs are first found within each
    team and year. Of those, only the first and last of the year can go on in
    another, so with the longest of each result they are all that has to meet
    per team.
    """
    result = F.when(F.col("has_win"), "win").when(F.col("has_loss"), "loss")
    at = F.struct(*GAME)
    games = (team_results(current).groupBy("team", *GAME).agg(F.max("has_win").alias("has_win"), F.max("has_loss").alias("has_loss"))
             .select("team", F.year("date").alias("year"), result.alias("result"), at.alias("first"), at.alias("last"),
                     F.lit(1).cast("long").alias("games")).where(F.col("result").isNotNull()))

    def joined(rows: DataFrame, within: list[str], goes_on) -> DataFrame:
        """``rows`` of equal results in a row put together where ``goes_on``."""
        order = Window.partitionBy(*within).orderBy("first")
        new = F.coalesce(~((F.lag("result").over(order) == F.col("result")) & goes_on(order)), F.lit(True))
        numbered = rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
        return numbered.groupBy(*within, "result", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                               F.sum("games").alias("games"))

    in_year = ["team", "year"]
    runs = joined(games, in_year, lambda order: F.lit(True))
    year, longest = Window.partitionBy(*in_year), Window.partitionBy(*in_year, "result").orderBy(F.desc("games"), "first")
    runs = runs.withColumns({"opens": F.col("run") == F.min("run").over(year), "closes": F.col("run") == F.max("run").over(year),
                             "place": F.row_number().over(longest)})
    kept = runs.where(F.col("opens") | F.col("closes") | (F.col("place") == 1))
    whole = joined(kept, ["team"], lambda order: F.lag("closes").over(order) & F.col("opens"))
    last = F.max("last").over(Window.partitionBy("team"))
    best = F.row_number().over(Window.partitionBy("team", "result").orderBy(F.desc("games"), "first"))
    return (whole.withColumns({"ongoing": F.col("last") == last, "place": best}).where(F.col("place") == 1)
            .select("team", "result", "games", F.col("first.date").alias("first_date"), F.col("last.date").alias("last_date"), "ongoing"))


def score_versions(box: DataFrame) -> DataFrame:
    """Every distinct landed row with ``known_until``, when another row of its ``slug`` and ``date`` landed next.

    Rows landed at one moment share it; it is NULL for the newest. The order in
    which files land doesn't matter.
    """
    key = ("slug", "date", "landed_at")
    moments = box.select(*[F.col(c).alias(f"of_{c}") for c in key]).distinct()
    until = F.lead("of_landed_at").over(Window.partitionBy("of_slug", "of_date").orderBy("of_landed_at"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in key]
    return box.distinct().join(moments.withColumn("known_until", until), same).select(*box.columns, "known_until")


def known_at(versions: DataFrame, moment) -> DataFrame:
    """The box scores as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("landed_at") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
