"""Properties on generated rows, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statlake.operators import boxscore as ops
from statlake.operators.generic import counted_shares, latest_per_key, newest

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

days = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 1, 6))
values = st.one_of(st.none(), st.integers(min_value=0, max_value=4).map(float))
long_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), days,
                               st.sampled_from(["points", "minutes", "steals"]), values),
                     min_size=0, max_size=40)
LONG = "slug string, date date, metric_name string, value double"


def brute_leaderboards(rows, names, k):
    out = []
    for name in names:
        distinct = sorted({r for r in rows if r[2] == name},
                          key=lambda r: (r[3] is None, -(r[3] or 0), r[1], r[0]))
        out += [(name, i + 1, r[0], r[1], r[3]) for i, r in enumerate(distinct[:k])]
    return sorted(out, key=repr)


@SETTINGS
@given(rows=long_rows, k=st.integers(min_value=1, max_value=5))
def test_leaderboards_equal_dedup_then_rank(spark, rows, k):
    df = spark.createDataFrame(rows, LONG).repartition(3)
    got = sorted((tuple(r) for r in ops.metric_leaderboards(df, ["points", "minutes"], k).collect()), key=repr)
    assert got == brute_leaderboards(rows, ["points", "minutes"], k)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.one_of(st.none(), days),
                               st.integers(min_value=1, max_value=6), st.sampled_from(["x", "y", None])),
                     min_size=1, max_size=30))
def test_latest_per_key_matches_sorting(spark, rows):
    rows = sorted({(u, d, rid, None) for u, d, rid, _ in rows}, key=repr)  # unique rows: no ambiguous ties
    df = spark.createDataFrame(rows, "user_id string, d date, rid bigint, label string").repartition(4)
    for nulls in ("first", "last"):
        got = {r.user_id: r.rid for r in latest_per_key(df, ["user_id"], newest("d", "rid", nulls), ["rid"]).collect()}
        want = {}
        for u in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == u]
            key = (lambda r: (r[1] is None, r[1] or dt.date.min, r[2])) if nulls == "first" else \
                  (lambda r: (r[1] is not None, r[1] or dt.date.min, r[2]))
            want[u] = max(mine, key=key)[2]
        assert got == want


@SETTINGS
@given(n=st.integers(min_value=0, max_value=12), parts=st.integers(min_value=1, max_value=5))
def test_unpivot_row_count_and_partitioning(spark, n, parts):
    from statlake.sources.tables import BOX_SCORE_SCHEMA, COUNTERS

    rows = [(f"p{i % 3}", dt.date(2020, 1, 1 + i % 4), "Team.A", "Location.HOME", "Team.B",
             ["Outcome.WIN", "Outcome.LOSS", "1", None, "tie"][i % 5],
             *[None if (i + j) % 7 == 0 else i + j for j in range(len(COUNTERS))],
             "f.csv", dt.datetime(2020, 2, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, BOX_SCORE_SCHEMA)
    one = ops.box_scores_to_metrics(df.coalesce(1))
    many = ops.box_scores_to_metrics(df.repartition(parts))
    assert one.count() == 19 * n
    assert sorted(one.collect()) == sorted(many.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from(["Mild", "Severe", "None"])),
                     min_size=1, max_size=30))
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, "symptom string, level string")
    out = counted_shares(df, ["symptom"], "level").groupBy("symptom").agg(
        F.sum("share").alias("s"), F.sum("count").alias("c"), F.max("total").alias("t")).collect()
    for r in out:
        assert abs(r.s - 1.0) < 1e-12 and r.c == r.t == sum(1 for x in rows if x[0] == r.symptom)


@SETTINGS
@given(rows=st.lists(st.tuples(
    st.sampled_from(["p1", "p2", "p3"]), st.sampled_from(["T.A", "T.B"]),
    st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 3, 1)),
    st.sampled_from(["Outcome.WIN", "Outcome.LOSS", "tie", None])), min_size=1, max_size=30))
def test_trailing_wins_match_counting(spark, rows):
    from statlake.operators import league

    df = spark.createDataFrame(rows, "slug string, team string, date date, outcome string").repartition(3)
    got = {(r.team, r.date): r for r in league.trailing_team_wins(df).collect()}
    games = {}
    for _, team, day, outcome in rows:
        games[(team, day)] = games.get((team, day), False) or outcome == "Outcome.WIN"
    assert got.keys() == games.keys()
    for (team, day), r in got.items():
        assert r.won == games[(team, day)]
        for span in (7, 15, 30):
            window = [w for (t, d), w in games.items()
                      if t == team and day - dt.timedelta(days=span - 1) <= d <= day]
            assert (r[f"games_{span}d"], r[f"wins_{span}d"]) == (len(window), sum(window))
