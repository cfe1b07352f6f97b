"""League statistics against brute-force versions computed in NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.functions.boxscore import outcome_value
from statlake.operators import league
from statlake.sources.tables import read_box_scores


@pytest.fixture(scope="module")
def current(spark, data_dir):
    box = read_box_scores(spark, f"{data_dir}/sf0.01/box_scores.parquet")
    return league.current_enriched(box).cache()


def test_correlation_matches_numpy(current):
    out = {(r.team, r.metric_name): r for r in league.team_metric_win_correlation(current).collect()}
    rows = current.select("team", outcome_value("outcome").alias("y"), *league.PREDICTORS).collect()
    for team in {r.team for r in rows}:
        best = None
        for m in league.PREDICTORS:
            pairs = [(float(r[m]), r.y) for r in rows if r.team == team and r[m] is not None and r.y is not None]
            got = out[(team, m)]
            assert got.n == len(pairs)
            xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
            if len(pairs) < 2 or xs.min() == xs.max() or ys.min() == ys.max():
                assert got.correlation is None
                continue
            want = float(np.corrcoef(xs, ys)[0, 1])
            assert got.correlation == pytest.approx(want, abs=1e-9)
            if best is None or want > best[1] + 1e-12:
                best = (m, want)
        flagged = [m for m in league.PREDICTORS if out[(team, m)].is_best]
        assert flagged == ([best[0]] if best else [])


def test_win_predictor_matches_newton_fit(spark, current):
    ranked = {r.metric_name: r for r in league.win_predictor_ranking(current).collect()}
    since = dt.date(1979, 10, 1)
    rows = [r for r in current.select("date", outcome_value("outcome").alias("y"), *league.EDGE_METRICS).collect()
            if r.date >= since and r.y in (0, 1) and all(r[m] is not None for m in league.EDGE_METRICS)]
    x = np.array([[float(r[m]) for m in league.EDGE_METRICS] for r in rows])
    y = np.array([r.y for r in rows])
    keep = x.std(axis=0) > 0
    used = [m for m, k in zip(league.EDGE_METRICS, keep) if k]
    z = (x[:, keep] - x[:, keep].mean(axis=0)) / x[:, keep].std(axis=0)
    a = np.hstack([np.ones((len(z), 1)), z])
    w = np.zeros(a.shape[1])
    n = len(y)
    for _ in range(50):  # Newton steps on mean log-loss + 0.01 * |weights|^2 (intercept unpenalized)
        p = 1 / (1 + np.exp(-a @ w))
        pen = np.r_[0.0, np.full(len(used), 0.02)]
        grad = a.T @ (p - y) / n + pen * w
        hess = (a.T * (p * (1 - p))) @ a / n + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    assert set(ranked) == set(used)
    for m, weight in zip(used, w[1:]):
        assert ranked[m].weight == pytest.approx(weight, abs=0.01)
    order = sorted(used, key=lambda m: -abs(ranked[m].weight))
    assert [ranked[m].rank for m in order] == list(range(1, len(used) + 1))


def test_trailing_team_wins_window(spark):
    rows = [("a", "Team.X", dt.date(2020, 1, d), o) for d, o in
            ((1, "Outcome.WIN"), (10, "Outcome.LOSS"), (30, "Outcome.WIN"), (31, "Outcome.WIN"))]
    df = spark.createDataFrame(rows, "slug string, team string, date date, outcome string")
    out = [(r.date.day, r.games_30d, r.wins_30d) for r in league.trailing_team_wins(df).orderBy("date").collect()]
    assert out == [(1, 1, 1), (10, 2, 1), (30, 3, 2), (31, 3, 2)]


def test_quantiles_within_rank_error(spark, data_dir):
    from statlake.operators.boxscore import box_scores_to_metrics, dedup_metrics

    box = read_box_scores(spark, f"{data_dir}/sf0.001/box_scores.parquet")
    metrics = dedup_metrics(box_scores_to_metrics(box)).where(F.col("value").isNotNull())
    values = {}
    for r in metrics.collect():
        values.setdefault(r.metric_name, []).append(r.value)
    for r in league.metric_quantiles(metrics).collect():
        vs = sorted(values[r.metric_name])
        assert r.n == len(vs)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            lo, hi = sum(v < q for v in vs), sum(v <= q for v in vs)
            assert lo - 0.01 * r.n <= p * r.n <= hi + 0.01 * r.n


def test_largest_rescaled_gap_matches_brute_force(spark, data_dir):
    box = read_box_scores(spark, f"{data_dir}/sf0.1/box_scores.parquet")
    current = league.current_enriched(box).cache()
    got = {(r.metric_name, r.rank): (r.date, r.winner, r.loser, r.gap)
           for r in league.largest_rescaled_gap(current).collect()}
    metrics = league.PREDICTORS
    rows = current.select("date", "team", "opponent", outcome_value("outcome").alias("y"),
                          *metrics).collect()
    games = {}
    for r in rows:
        g = games.setdefault((r.date, r.team, r.opponent),
                             {"won": False, "lost": False, **{m: None for m in metrics}})
        g["won"] |= r.y == 1.0
        g["lost"] |= r.y == 0.0
        for m in metrics:
            if r[m] is not None:
                g[m] = (g[m] or 0.0) + float(r[m])
    for g in games.values():  # a team's ratio is that of its totals
        made, lost = g["assists"], g["turnovers"]
        g["asst_to"] = None if made is None or lost is None else made / lost if lost else made
    want = {}
    for m in metrics:
        sd = np.array([g[m] for g in games.values() if g[m] is not None]).std()
        gaps = []
        for (date, team, opp), g in games.items():
            other = games.get((date, opp, team))
            if g["won"] and not g["lost"] and other and other["lost"] and not other["won"]:
                if sd and g[m] is not None and other[m] is not None:
                    # Sums are whole numbers, so raw differences order ties exactly.
                    gaps.append((-(g[m] - other[m]), date, team, opp))
        for rank, (neg, date, team, opp) in enumerate(sorted(gaps)[:10], start=1):
            want[(m, rank)] = (date, team, opp, -neg / sd)
    assert got.keys() == want.keys()
    for key, (date, winner, loser, gap) in want.items():
        assert got[key][:3] == (date, winner, loser)
        assert got[key][3] == pytest.approx(gap, rel=1e-9, abs=1e-9)
    current.unpersist()


@pytest.fixture(scope="module")
def current_large(spark, data_dir):
    box = read_box_scores(spark, f"{data_dir}/sf0.1/box_scores.parquet")
    yield league.current_enriched(box).cache()


def _team_games(rows, metrics):
    games = {}
    for r in rows:
        g = games.setdefault((r.date, r.team, r.opponent),
                             {"won": False, "lost": False, **{m: None for m in metrics}})
        g["won"] |= r.y == 1.0
        g["lost"] |= r.y == 0.0
        for m in metrics:
            if r[m] is not None:
                g[m] = (g[m] or 0.0) + float(r[m])
    for g in games.values():  # a team's ratio is that of its totals
        made, lost = g["assists"], g["turnovers"]
        g["asst_to"] = None if made is None or lost is None else made / lost if lost else made
    return games


def test_game_winning_edge_matches_brute_force(current_large):
    metrics = league.EDGE_METRICS
    got = {(r.date, r.winner, r.loser): (r.metric_name, r.gap)
           for r in league.game_winning_edge(current_large).collect()}
    rows = current_large.select("date", "team", "opponent", outcome_value("outcome").alias("y"),
                                *metrics).collect()
    games = _team_games(rows, metrics)
    sd = {m: np.array([g[m] for g in games.values() if g[m] is not None]).std() for m in metrics}
    want = {}
    for (date, team, opp), g in games.items():
        other = games.get((date, opp, team))
        if g["won"] and not g["lost"] and other and other["lost"] and not other["won"]:
            gaps = [((g[m] - other[m]) / sd[m], -i, m) for i, m in enumerate(metrics)
                    if sd[m] and g[m] is not None and other[m] is not None]
            best = max(gaps) if gaps else (None, 0, None)
            want[(date, team, opp)] = (best[2], best[0])
    assert len(want) > 100
    assert got.keys() == want.keys()
    for key, (metric, gap) in want.items():
        assert got[key][0] == metric
        assert got[key][1] == pytest.approx(gap, rel=1e-9, abs=1e-9)


def test_trailing_spans_and_best_predictor(current_large):
    as_of = dt.date(2020, 9, 10)
    metrics = league.EDGE_METRICS
    rows = current_large.select("date", "team", outcome_value("outcome").alias("y"),
                                *metrics).collect()
    got = {(r.span_days, r.team): r for r in
           league.trailing_team_best_predictor(current_large, "2020-09-10").collect()}
    want_keys = set()
    for span in league.TRAILING_DAYS:
        lo = as_of - dt.timedelta(days=span)
        by_team = {}
        for r in rows:
            if lo <= r.date < as_of:
                by_team.setdefault(r.team, []).append(r)
        for team, team_rows in by_team.items():
            want_keys.add((span, team))
            corr = {}
            for m in metrics:
                pairs = np.array([(float(r[m]), r.y) for r in team_rows
                                  if r[m] is not None and r.y is not None]).reshape(-1, 2)
                if len(pairs) >= 2 and pairs[:, 0].std() > 0 and pairs[:, 1].std() > 0:
                    corr[m] = (np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1], len(pairs))
            out = got[(span, team)]
            if not corr:
                assert out.metric_name is None and out.correlation is None
                continue
            top = max(c for c, _ in corr.values())
            assert out.correlation == pytest.approx(top, abs=1e-9)
            assert corr[out.metric_name][0] == pytest.approx(top, abs=1e-9)
            assert out.n == corr[out.metric_name][1]
    assert got.keys() == want_keys
    # Trailing wins carry all three spans, each at least as wide as the shorter one.
    spans = league.trailing_team_wins(current_large).where(F.col("date") >= "2020-08-01").collect()
    assert spans and all(r.games_7d <= r.games_15d <= r.games_30d and r.wins_7d <= r.wins_15d <= r.wins_30d
                         for r in spans)


def test_decided_games_on_odd_rows(spark):
    # Made-up player lines: C has a win and a loss row (undecided), E's opponent
    # was never landed, G has no steals recorded at all, and G-H tie on assists.
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    rows = [
        ("a1", d1, "A", "B", "Outcome.WIN", 5, 1), ("a2", d1, "A", "B", "Outcome.WIN", 3, None),
        ("b1", d1, "B", "A", "Outcome.LOSS", 2, 0),
        ("c1", d1, "C", "D", "Outcome.WIN", 1, 1), ("c2", d1, "C", "D", "Outcome.LOSS", 1, 1),
        ("d1", d1, "D", "C", "Outcome.LOSS", 3, 0),
        ("e1", d2, "E", "F", "Outcome.WIN", 6, 3),
        ("g1", d2, "G", "H", "Outcome.WIN", 4, None),
        ("h1", d2, "H", "G", "Outcome.LOSS", 4, 2),
    ]
    df = spark.createDataFrame(rows, "slug string, date date, team string, opponent string, "
                                     "outcome string, assists bigint, steals bigint")
    metrics = ["assists", "steals"]
    sd_a = np.std([8, 2, 2, 3, 6, 4, 4])
    sd_s = np.std([1, 0, 2, 0, 3, 2])
    edge = {(r.date, r.winner, r.loser): (r.metric_name, r.gap)
            for r in league.game_winning_edge(df, metrics).collect()}
    assert edge.keys() == {(d1, "A", "B"), (d2, "G", "H")}
    gaps_ab = {"assists": 6 / sd_a, "steals": 1 / sd_s}
    best = max(gaps_ab, key=gaps_ab.get)
    assert edge[(d1, "A", "B")][0] == best
    assert edge[(d1, "A", "B")][1] == pytest.approx(gaps_ab[best])
    assert edge[(d2, "G", "H")] == ("assists", 0.0)
    top = {(r.metric_name, r.rank): (r.winner, r.gap)
           for r in league.largest_rescaled_gap(df, metrics, k=2).collect()}
    assert top[("assists", 1)] == ("A", pytest.approx(6 / sd_a))
    assert top[("assists", 2)] == ("G", 0.0)
    assert top.keys() == {("assists", 1), ("assists", 2), ("steals", 1)}


def test_trailing_best_predictor_spans(spark):
    # Made-up games before a run date of 2020-02-01: steals track wins exactly
    # in the last 15 days, assists only over 30; team Y has one game in range.
    rows = [
        ("x1", dt.date(2020, 1, 31), "X", "Outcome.WIN", 1, 5),
        ("x2", dt.date(2020, 1, 30), "X", "Outcome.LOSS", 2, 1),
        ("x3", dt.date(2020, 1, 20), "X", "Outcome.WIN", 3, 4),
        ("x4", dt.date(2020, 1, 5), "X", "Outcome.LOSS", 0, 9),
        ("x5", dt.date(2019, 12, 1), "X", "Outcome.WIN", 9, 0),   # before every span
        ("y1", dt.date(2020, 1, 24), "Y", "Outcome.WIN", 1, 1),   # 8 days before
    ]
    df = spark.createDataFrame(rows, "slug string, date date, team string, outcome string, "
                                     "assists bigint, steals bigint")
    got = {(r.span_days, r.team): (r.metric_name, r.n) for r in
           league.trailing_team_best_predictor(df, "2020-02-01", metrics=["assists", "steals"]).collect()}
    assert got[(7, "X")] == ("steals", 2)
    assert got[(15, "X")] == ("steals", 3)
    # Over 30 days: assists (1, 2, 3, 0) vs wins (1, 0, 1, 0) correlate 0.447;
    # steals (5, 1, 4, 9) vs wins correlate -0.087.
    assert got[(30, "X")] == ("assists", 4)
    assert got[(15, "Y")] == (None, None)
    assert (7, "Y") not in got


def test_team_ratio_is_that_of_its_totals(spark):
    line = dict.fromkeys(league.PREDICTORS, 1.0)
    rows = [("A", "B", "Outcome.WIN", 9, 1), ("A", "B", "Outcome.WIN", 1, 4), ("B", "A", "Outcome.LOSS", 3, 3)]
    made = [{**line, "date": "2020-01-01", "team": t, "opponent": o, "outcome": r, "assists": a, "turnovers": n, "asst_to": a / n}
            for t, o, r, a, n in rows]
    gap = league.decided_games(spark.createDataFrame(made)).first()["asst_to"]
    assert gap == pytest.approx((10 / 5 - 3 / 3) / 0.5)  # players' ratios would add up to 9.25


def test_win_model_without_training_rows_is_empty(spark, data_dir):
    current = league.current_enriched(read_box_scores(spark, f"{data_dir}/sf0.001/box_scores.parquet"))
    assert league.win_predictor_ranking(current, since="2100-01-01").collect() == []
    assert league.win_predictor_ranking(current.where("outcome = 'Outcome.WIN'")).collect() == []


def test_win_model_that_does_not_converge_raises(spark, data_dir):
    current = league.current_enriched(read_box_scores(spark, f"{data_dir}/sf0.01/box_scores.parquet"))
    with pytest.raises(RuntimeError, match="converge"):
        league.win_predictor_ranking(current, max_iter=1)
