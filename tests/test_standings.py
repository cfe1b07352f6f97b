"""Team strength, runs of results and box-score versions on hand-built games."""

from __future__ import annotations

import datetime as dt
import math
import random

from statlake.operators import standings

LINES = "game_id long, date date, slug string, team string, opponent string, outcome string"


def lines(spark, games):
    """Two player lines a team for games of (date, winner, loser)."""
    rows = [(i, day, f"p{k}", team, other, f"Outcome.{result}") for i, (day, winner, loser) in enumerate(games)
            for team, other, result in ((winner, loser, "WIN"), (loser, winner, "LOSS")) for k in range(2)]
    return spark.createDataFrame(rows, LINES)


def test_strengths_are_the_best_fit_of_each_season(spark):
    rng, day = random.Random(1), dt.date(2018, 11, 1)
    teams = ["a", "b", "c", "d", "never won"]
    games = [(day + dt.timedelta(days=365 * (i % 2)), *sorted(rng.sample(teams, 2), key=lambda t: (t == "never won", rng.random()))) for i in range(120)]
    found = standings.team_strength(lines(spark, games)).collect()
    assert len(found) == 10 and {r.season for r in found} == {2018, 2019}
    for season in {r.season for r in found}:
        strength = {r.team: math.log(r.win_chance / (1 - r.win_chance)) for r in found if r.season == season}
        played = [(w, l) for d, w, l in games if (d.year if d.month >= 10 else d.year - 1) == season]
        for r in (r for r in found if r.season == season):
            # The loss is smallest where its slope is zero for every team.
            slope = 0.02 * strength[r.team]
            for winner, loser in played:
                surprise = 1 / (1 + math.exp(strength[winner] - strength[loser]))
                slope += surprise * ((r.team == loser) - (r.team == winner))
            assert abs(slope) < 1e-6
            assert (r.games, r.wins) == (sum(r.team in g for g in played), sum(r.team == w for w, _ in played))


def test_only_decided_games_of_both_teams_count(spark):
    day = dt.date(2019, 1, 1)
    rows = [(1, day, "x", "a", "b", "Outcome.WIN"), (1, day, "y", "b", "a", "Outcome.LOSS"),
            (2, day, "x", "a", "b", "Outcome.WIN"),                                                 # one team landed
            (3, day, "x", "a", "b", "Outcome.WIN"), (3, day, "y", "b", "a", "Outcome.WIN"),         # both won
            (4, day, "x", "a", "b", "Outcome.WIN"), (4, day, "z", "a", "b", "Outcome.LOSS"), (4, day, "y", "b", "a", "Outcome.LOSS"),
            (5, day, "x", "a", "b", None), (5, day, "y", "b", "a", "Outcome.LOSS")]
    assert [r.game_id for r in standings.decided_results(spark.createDataFrame(rows, LINES)).collect()] == [1]
    assert standings.team_strength(spark.createDataFrame([], LINES)).count() == 0


def test_streaks_go_on_over_years_and_past_games_without_result(spark):
    def played(results, start):
        return [(100 * start.year + i, start + dt.timedelta(days=i), "x", "a", "b", {"w": "Outcome.WIN", "l": "Outcome.LOSS"}.get(r))
                for i, r in enumerate(results)]

    rows = played("wwlww-w", dt.date(2018, 12, 20)) + played("wwlllwl", dt.date(2019, 1, 1))
    found = {r.result: r for r in standings.team_streaks(spark.createDataFrame(rows, LINES)).collect()}
    assert (found["win"].games, found["win"].first_date, found["win"].last_date, found["win"].ongoing) == (5, dt.date(2018, 12, 23), dt.date(2019, 1, 2), False)
    assert (found["loss"].games, found["loss"].first_date, found["loss"].ongoing) == (3, dt.date(2019, 1, 3), False)


def test_box_scores_as_known_at_a_moment(spark):
    day, at = dt.date(2020, 1, 1), lambda hour: dt.datetime(2020, 1, 2, hour)
    rows = [("a", day, 1, at(8)), ("a", day, 2, at(6)), ("a", day, 1, at(8)), ("a", day, 3, at(8)), (None, day, 4, at(7))]
    versions = standings.score_versions(spark.createDataFrame(rows, "slug string, date date, points int, landed_at timestamp"))
    assert {(r.points, r.known_until) for r in versions.collect()} == {(1, None), (3, None), (2, at(8)), (4, None)}
    for hour, points in ((5, []), (6, [2]), (7, [2, 4]), (8, [1, 3, 4])):
        assert sorted(r.points for r in standings.known_at(versions, at(hour)).collect()) == points
