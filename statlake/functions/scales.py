"""Ordered answer scales and ordinal encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered labels of the rating scales used by the report (lowest first).
SEVERITY = ["None", "Mild", "Moderate", "Severe"]
SIDE_EFFECTS = ["None", "Mild", "Moderate", "Severe"]
EFFICACY = ["Can't tell", "None", "Slight", "Moderate", "Major"]
ADHERENCE = ["Never", "Sometimes", "Usually", "Always"]
BURDEN = ["Not at all", "A little", "Somewhat", "Very"]
OVERALL_HEALTH = ["Poor", "Fair", "Good", "Very Good", "Excellent"]
HEALTH_CHANGE = ["Much worse", "Worse", "A little worse", "About the same",
                 "A little better", "Better", "Much better"]
HOW_OFTEN = ["None of the time", "Some of the time", "Most of the time", "All of the time"]
HOW_WELL = ["Poorly", "Fairly well", "Very well", "Extremely well"]

# Demographic groups the age charts keep.
RACE = ["white", "black", "asian", "mixed_race", "native_american", "hawaiian"]
ETHNICITY = ["not_hispanic", "hispanic"]


def level_order(value: Column | str, levels: list[str]) -> Column:
    """1-based position of the label in ``levels``; NULL when unlisted or NULL."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), v).cast("int")
    return F.when(pos > 0, pos)
