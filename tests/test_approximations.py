"""Approximate and distinct-count queries against brute-force counts in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from statlake.operators import boxscore as ops
from statlake.operators import league
from statlake.operators import reports as rp
from statlake.sources.tables import SYMPTOM_REPORT_SCHEMA, read_box_scores

TS = dt.datetime


def _brute_symptoms(rows):
    names, reports = defaultdict(set), defaultdict(int)
    for r in rows:
        reports[r.user_id] += 1
        names[r.user_id].add(r.symptom_name)
    return {u: (reports[u], float(len(names[u]))) for u in reports}


def test_distinct_symptoms_on_odd_rows(spark):
    # Made-up reports: an exact repeat, names differing only in case or spacing
    # (distinct names), a NULL severity and a user with many rows of one name.
    rows = [
        (1, "u1", TS(2024, 1, 1), TS(2024, 1, 1), "Fatigue", "Mild"),
        (1, "u1", TS(2024, 1, 1), TS(2024, 1, 1), "Fatigue", "Mild"),
        (2, "u1", TS(2024, 1, 2), TS(2024, 1, 2), "fatigue", None),
        (3, "u1", None, TS(2024, 1, 3), "Fatigue ", "Severe"),
        (4, "u2", TS(2024, 1, 1), TS(2024, 1, 1), "Nausea", "None"),
    ] + [(100 + i, "heavy", TS(2024, 2, 1), TS(2024, 2, 1), "Pain", "Mild") for i in range(50)]
    df = spark.createDataFrame(rows, SYMPTOM_REPORT_SCHEMA)
    got = {r.user_id: (r.reports, r.symptoms_estimate)
           for r in rp.approx_distinct_symptoms_per_user(df).collect()}
    assert got == {"u1": (4, 3.0), "u2": (1, 1.0), "heavy": (50, 1.0)}


def test_distinct_symptoms_match_brute_force(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        df = spark.read.parquet(f"{data_dir}/{folder}/symptom_reports.parquet")
        got = {r.user_id: (r.reports, r.symptoms_estimate)
               for r in rp.approx_distinct_symptoms_per_user(df).collect()}
        assert got == _brute_symptoms(df.select("user_id", "symptom_name").collect())


def test_metric_quantiles_within_rank_tolerance(spark, data_dir):
    box = read_box_scores(spark, f"{data_dir}/sf0.01/box_scores.parquet")
    long = ops.dedup_metrics(ops.box_scores_to_metrics(box))
    values = defaultdict(list)
    for r in long.where(F.col("value").isNotNull()).select("metric_name", "value").collect():
        values[r.metric_name].append(r.value)
    out = league.metric_quantiles(long).collect()
    assert {r.metric_name for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.metric_name])
        assert r.n == len(vs)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            below = sum(1 for v in vs if v < q)
            at_or_below = sum(1 for v in vs if v <= q)
            assert below - 0.01 * r.n <= p * r.n <= at_or_below + 0.01 * r.n
