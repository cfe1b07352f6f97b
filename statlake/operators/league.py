"""League statistics over current box scores: totals, seasons, correlations and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.boxscore import METRICS, outcome_value, season
from statlake.sources.tables import COUNTERS
from statlake.operators.boxscore import current_box_scores, enrich_box_scores
from statlake.session import checkpointed

# The 18 metrics other than the outcome, in storage order.
PREDICTORS = [m for m in METRICS if m != "outcome"]

# The metrics that explain a win: all but points, which decide it by definition.
EDGE_METRICS = [m for m in PREDICTORS if m != "points"]

# Trailing spans, in days, for team form.
TRAILING_DAYS = (7, 15, 30)


def current_enriched(box: DataFrame, keys: Sequence[str] = ("slug", "date")) -> DataFrame:
    """Current landing of every player-game, enriched."""
    return enrich_box_scores(current_box_scores(box, keys))


def daily_league_totals(current: DataFrame) -> DataFrame:
    """Per game day: player-games, players who played and summed points, rebounds, assists, minutes."""
    return current.groupBy("date").agg(
        F.count(F.lit(1)).alias("player_games"),
        F.count_if(F.col("seconds_played") > 0).alias("players_who_played"),
        F.sum("points").alias("points"),
        F.sum("total_rebounds").alias("total_rebounds"),
        F.sum("assists").alias("assists"),
        F.sum("minutes").alias("minutes"))


# Summable box-score columns for the full daily count table: the 14 landed
# counters, then points, total rebounds and minutes (the ratio is not summable).
SUMMABLE = COUNTERS + ["points", "total_rebounds", "minutes"]


def daily_league_counters(current: DataFrame, columns: Sequence[str] = SUMMABLE) -> DataFrame:
    """Per game day: player-games, players who played, and the sum of every counter.

    Sums skip NULL counters (NULL when all are NULL, as in seasons before a
    counter was kept). One hash aggregate keyed by date, combined in each task
    before the shuffle, so a day with many rows costs no more than others.
    """
    return current.groupBy("date").agg(
        F.count(F.lit(1)).alias("player_games"),
        F.count_if(F.col("seconds_played") > 0).alias("players_who_played"),
        *[F.sum(c).alias(c) for c in columns])


def player_season_totals(current: DataFrame) -> DataFrame:
    """Per player and season: games played, totals over them and per-game averages.

    A partial aggregate per map task keeps players with very many games cheap.
    """
    played = F.col("seconds_played") > 0

    def over_played(c):
        return F.sum(F.when(played, F.col(c)))

    agg = (current.withColumn("season", season("date").cast("int"))
           .groupBy("slug", "season").agg(
               F.count_if(played).alias("games"),
               over_played("points").alias("points"),
               over_played("total_rebounds").alias("total_rebounds"),
               over_played("assists").alias("assists"),
               over_played("minutes").alias("_minutes")))
    games = F.col("games")
    return agg.select(
        "slug", "season", "games", "points", "total_rebounds", "assists",
        F.when(games > 0, F.col("points") / games).alias("points_per_game"),
        F.when(games > 0, F.col("_minutes") / games).alias("minutes_per_game"))


def _win_correlations(current: DataFrame, keys: Sequence[str],
                      metrics: Sequence[str]) -> DataFrame:
    """Per ``keys`` and metric: n and the Pearson correlation of the metric with winning.

    Each player-game becomes one (metric, x, y) row per metric inside the scan
    stage; the partial aggregate then reduces them to one row per key and
    metric per task, so the shuffle carries keys x metrics rows, not player rows.
    Rows where either side is missing stay (so every key keeps all metrics)
    but are masked out of every statistic. The correlation is NULL when fewer
    than two pairs remain or either side is constant.
    """
    y = outcome_value("outcome")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric_name"),
                 F.col(m).cast("double").alias("x")) for i, m in enumerate(metrics)]))
    long = current.select(*keys, y.alias("y"), pairs.alias("p")).select(*keys, "y", "p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xs, ys = F.when(both, F.col("x")), F.when(both, F.col("y"))
    n = F.count_if(both)
    varies = (n >= 2) & (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    # Pearson r as population covariance over both deviations.
    r = F.when(varies, F.covar_pop(xs, ys) / (F.stddev_pop(xs) * F.stddev_pop(ys)))
    return long.groupBy(*keys, "pos", "metric_name").agg(n.alias("n"), r.alias("correlation"))


def team_metric_win_correlation(current: DataFrame, metrics: Sequence[str] = PREDICTORS) -> DataFrame:
    """Per team and metric: Pearson correlation with the win indicator and the best predictor."""
    full = _win_correlations(current, ["team"], metrics)
    best = Window.partitionBy("team").orderBy(F.desc_nulls_last("correlation"), "pos")
    return (full.withColumn("is_best", (F.row_number().over(best) == 1)
                            & F.col("correlation").isNotNull())
            .select("team", "metric_name", "n", "correlation", "is_best"))


def team_games(current: DataFrame) -> DataFrame:
    """One row per team and game day; the team won when its players' rows say so."""
    return current.groupBy("team", "date").agg(
        F.max(outcome_value("outcome") == 1.0).alias("won"),
        F.count(F.lit(1)).alias("player_rows"))


def trailing_team_wins(current: DataFrame, days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """Per team and game day: games and wins in the 7, 15 and 30 days ending that day.

    Each frame is a range over day numbers, so gaps between games are handled
    exactly. All frames share one partitioning and order, so Spark computes
    them in a single window pass over team-games, not player rows.
    """
    if isinstance(days, int):
        days = (days,)
    games = (team_games(current).withColumn("_day", F.unix_date("date"))
             .withColumn("won", F.coalesce("won", F.lit(False))))
    by_team = Window.partitionBy("team").orderBy("_day")
    cols = []
    for d in days:
        frame = by_team.rangeBetween(-(d - 1), 0)
        cols += [F.count(F.lit(1)).over(frame).alias(f"games_{d}d"),
                 F.count_if("won").over(frame).alias(f"wins_{d}d")]
    return games.select("team", "date", "won", *cols)


def decided_games(current: DataFrame, metrics: Sequence[str] = PREDICTORS,
                  game: Sequence[str] = ("date",)) -> DataFrame:
    """One row per decided game: date, winner, loser and one rescaled gap column per metric.

    Player lines are summed per team-game. A game pairs the winning and losing
    team-games of one date and team pair; team-games that both won and lost, or
    whose opponent was not landed, are left out. Each metric's gap is the
    winner-minus-loser difference of standardized team-game sums, which equals
    the raw difference over the population deviation of all team-games (the
    mean cancels). Equal raw gaps therefore give bit-identical values. A metric
    that never varies has a NULL gap. ``game`` names the columns, ``date`` among
    them, that tell two games of the same teams apart.
    """
    # A ratio of sums, as players' ratios don't add up to their team's.
    made, lost = F.sum("assists").cast("double"), F.sum("turnovers")
    ratio = F.when(lost == 0, made).otherwise(made / lost)
    sums = [ratio.alias(m) if m == "asst_to" else F.sum(F.col(m).cast("double")).alias(m) for m in metrics]
    # Team-games are read twice (deviations, then the pairing join); writing
    # them once keeps the box-score scan and its shuffles from running twice.
    tg = checkpointed(current.groupBy(*game, "team", "opponent")
                      .agg(F.max(outcome_value("outcome") == 1.0).alias("won"),
                           F.max(outcome_value("outcome") == 0.0).alias("lost"), *sums))
    # One row of deviations over all team-games, computed in a single pass and used as literals.
    sd = tg.agg(*[F.stddev_pop(m).alias(m) for m in metrics]).first()
    winners = tg.where(F.col("won") & ~F.col("lost")).alias("w")
    losers = tg.where(F.col("lost") & ~F.col("won")).alias("l")
    games = winners.join(losers, [F.col(f"w.{g}") == F.col(f"l.{g}") for g in game]
                         + [F.col("w.opponent") == F.col("l.team"), F.col("w.team") == F.col("l.opponent")])

    def gap(m: str):
        if not sd[m]:
            return F.lit(None).cast("double")
        return (F.col(f"w.{m}") - F.col(f"l.{m}")) / F.lit(sd[m])

    return games.select(F.col("w.date").alias("date"), F.col("w.team").alias("winner"),
                        F.col("l.team").alias("loser"), *[gap(m).alias(m) for m in metrics])


def largest_rescaled_gap(current: DataFrame, metrics: Sequence[str] = PREDICTORS,
                         k: int = 10, game: Sequence[str] = ("date",)) -> DataFrame:
    """Per metric, the ``k`` decided games with the largest rescaled winner-minus-loser gap.

    Ties go to the earlier date, then the winner's name. ``row_number <= k``
    lets Spark keep only k rows per metric in each task before the shuffle.
    """
    games = decided_games(current, metrics, game)
    long = games.select("date", "winner", "loser", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("gap")) for m in metrics]))
        .alias("g")).select("date", "winner", "loser", "g.metric_name", "g.gap")
    long = long.where(F.col("gap").isNotNull())
    w = Window.partitionBy("metric_name").orderBy(F.desc("gap"), "date", "winner")
    return (long.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("metric_name", "rank", "date", "winner", "loser", "gap"))


def game_winning_edge(current: DataFrame, metrics: Sequence[str] = EDGE_METRICS) -> DataFrame:
    """Per decided game, the metric in which the winner beat the loser by the most.

    Gaps are rescaled as in ``decided_games``; points are left out because they
    decide the game by definition. Ties go to the first metric in list order. The
    choice is an ``array_max`` over (gap, position) pairs within each row, so
    no shuffle is added after the join that pairs the two teams. Games with no
    computable gap keep a row with NULL metric and gap.
    """
    games = decided_games(current, metrics)
    pairs = F.array(*[F.struct(F.col(m).alias("gap"), F.lit(-i).alias("order"),
                               F.lit(m).alias("metric_name")) for i, m in enumerate(metrics)])
    best = F.array_max(F.filter(pairs, lambda p: p["gap"].isNotNull()))
    return games.select("date", "winner", "loser", best.alias("b")).select(
        "date", "winner", "loser", "b.metric_name", "b.gap")


def trailing_team_best_predictor(current: DataFrame, as_of,
                                 days: Sequence[int] = TRAILING_DAYS,
                                 metrics: Sequence[str] = EDGE_METRICS) -> DataFrame:
    """Per trailing span and team, the metric that goes most with winning.

    A span of ``d`` days holds the ``d`` days before ``as_of``. Only rows of the
    longest span are read (the date filter reaches the scan); each row is
    copied once into every span that holds it, then correlations are computed
    per (span, team, metric) exactly as in ``team_metric_win_correlation``.
    The best metric per (span, team) is a grouped max over (correlation,
    position), ties to the first metric in list order; a team with no
    computable correlation in a span keeps a row with NULL metric.
    Points are left out, as a team's points decide its wins.
    """
    end = F.lit(as_of).cast("date")
    age = F.datediff(end, F.col("date"))
    recent = current.where((F.col("date") < end) & (F.col("date") >= F.date_sub(end, max(days))))
    spans = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= age)
    rows = recent.select(F.explode(spans).alias("span_days"), *current.columns)
    corr = _win_correlations(rows, ["span_days", "team"], metrics)
    best = F.max(F.struct(F.col("correlation"), (-F.col("pos")).alias("order"),
                          F.col("metric_name"), F.col("n")))
    out = corr.groupBy("span_days", "team").agg(best.alias("b"))
    known = F.col("b.correlation").isNotNull()
    return out.select(
        F.col("span_days").cast("int"), "team",
        F.when(known, F.col("b.metric_name")).alias("metric_name"),
        F.when(known, F.col("b.n")).alias("n"),
        F.col("b.correlation").alias("correlation"))


def metric_quantiles(metrics: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     names: Sequence[str] = ("q25", "q50", "q75", "q99"),
                     accuracy: int = 1000) -> DataFrame:
    """Per metric: exact count and approximate quantiles of the non-NULL values.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most n / accuracy, 0.1% of n by default, ten times inside a 1% rank
    tolerance while keeping each sketch small.
    """
    q = F.percentile_approx("value", list(probabilities), accuracy)
    agg = (metrics.where(F.col("value").isNotNull()).groupBy("metric_name")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("metric_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def win_predictor_ranking(current: DataFrame, since="1979-10-01",
                          metrics: Sequence[str] = EDGE_METRICS, l2: float = 0.01,
                          max_iter: int = 500) -> DataFrame:
    """Rank metrics by their weight in an L2-penalized logistic model of a win.

    Training rows are player-games from ``since`` that were won or lost and have
    every metric; without both outcomes there is no model and no row. Points are
    left out, as a team's points decide the game. Metrics are standardized (constant ones dropped) and the
    model minimizes mean log-loss plus ``l2`` times the sum of squared weights.
    MLlib's penalty is ``regParam / 2`` times that sum, hence ``regParam = 2 * l2``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    y = outcome_value("outcome")
    rows = current.where((F.col("date") >= F.lit(since).cast("date")) & y.isin(0.0, 1.0))
    for m in metrics:
        rows = rows.where(F.col(m).isNotNull())
    # Training rows are read by the moments pass and again by the fit; writing
    # them once keeps the box-score scan and its shuffles from running twice.
    rows = checkpointed(rows.select(y.alias("label"),
                                    *[F.col(m).cast("double").alias(m) for m in metrics]))
    spark = rows.sparkSession
    moments = rows.agg(*[F.avg(m).alias(f"mu_{m}") for m in metrics],
                       *[F.stddev_pop(m).alias(f"sd_{m}") for m in metrics],
                       F.avg("label").alias("won")).first()
    if moments["won"] in (None, 0.0, 1.0):
        return spark.createDataFrame([], "metric_name string, weight double, rank int")
    used = [m for m in metrics if moments[f"sd_{m}"] is not None and moments[f"sd_{m}"] > 0]
    scaled = rows.select("label", *[((F.col(m) - moments[f"mu_{m}"]) / moments[f"sd_{m}"]).alias(m)
                                    for m in used])
    features = VectorAssembler(inputCols=used, outputCol="features").transform(scaled)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=2 * l2,
                               elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               maxIter=max_iter, tol=1e-6).fit(features)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the win model did not converge in {max_iter} iterations")
    weights = [float(w) for w in model.coefficients.toArray()]
    table = spark.createDataFrame(list(zip(used, weights)), "metric_name string, weight double")
    order = Window.orderBy(F.desc(F.abs("weight")), "metric_name")
    return table.withColumn("rank", F.row_number().over(order).cast("int"))

