"""Column expressions for box scores: derived statistics and outcome encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlake.sources.tables import COUNTERS

DERIVED = ["points", "total_rebounds", "asst_to", "minutes"]

# The long metric table's metrics, in storage order: the outcome, the 14 landed
# counters, then the four derived statistics.
METRICS = ["outcome"] + COUNTERS + DERIVED

# The older JSON feature store keeps 15 metrics: the outcome and the 14 counters.
FEATURE_STORE_METRICS = ["outcome"] + COUNTERS

# Metrics ranked by the daily leaderboards.
LEADERBOARD_METRICS = ["points", "total_rebounds", "offensive_rebounds", "asst_to", "minutes"]

WIN = "Outcome.WIN"
LOSS = "Outcome.LOSS"

# Text that is a plain decimal number, such as "1", "0.5" or "-2e3".
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def points() -> Column:
    """Two per field goal, one per free throw, one more per three (field goals include threes)."""
    return (2 * F.col("made_field_goals") + F.col("made_free_throws")
            + F.col("made_three_point_field_goals"))


def total_rebounds() -> Column:
    return F.col("offensive_rebounds") + F.col("defensive_rebounds")


def assist_turnover_ratio() -> Column:
    """Assists per turnover to one decimal, half to even.

    No turnovers gives the assists; a missing input or 0/0 gives 0.
    """
    a, t = F.col("assists"), F.col("turnovers")
    ratio = F.when(t == 0, a.cast("double")).otherwise(F.rint(a / t * 10) / 10)
    return F.coalesce(ratio, F.lit(0.0))


def minutes() -> Column:
    """Seconds played as minutes to two decimals, half to even."""
    return F.rint(F.col("seconds_played") / 60 * 100) / 100


def outcome_value(outcome: Column | str = "outcome") -> Column:
    """1.0 for a win, 0.0 for a loss, the number for numeric text, NULL for anything else."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return (F.when(o == WIN, F.lit(1.0)).when(o == LOSS, F.lit(0.0))
            .when(o.rlike(PLAIN_NUMBER), o.cast("double")))


def season(date: Column | str = "date") -> Column:
    """Seasons start in October: late-summer games belong to the previous season."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.month(d) >= 10, F.year(d)).otherwise(F.year(d) - 1)


DERIVATIONS = {
    "points": (("made_field_goals", "made_free_throws", "made_three_point_field_goals"), points),
    "total_rebounds": (("offensive_rebounds", "defensive_rebounds"), total_rebounds),
    "asst_to": (("assists", "turnovers"), assist_turnover_ratio),
    "minutes": (("seconds_played",), minutes),
}
