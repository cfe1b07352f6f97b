"""The daily league job: all tables, only rows before the run date, and the same result twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from statlake.plans import box_scores as bx
from statlake.plans.league_snapshot import TOTALS, build_league_snapshot
from statlake.sources.tables import read_table


def test_snapshot_holds_what_the_single_jobs_give(spark, data_dir, scratch):
    base, as_of = f"{data_dir}/sf0.001", bx.BOX_AS_OF
    box, games = bx.landed(spark, base), read_table(spark, base, "game_lines")
    # Made up for the test: a copy of the first day's lines, dated after the run date.
    later = box.where(F.col("date") == box.select(F.min("date")).first()[0]).withColumn("date", F.lit("2021-01-01").cast("date"))
    runs = [{r.table_name: (r.rows, r.total) for r in build_league_snapshot(
        spark, box.unionByName(later), games, scratch, as_of).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 9
    assert runs[0]["largest_rescaled_gap"][0] > 0
    for name, (rows, total) in runs[0].items():
        if name == "largest_rescaled_gap":
            continue
        alone = getattr(bx, f"run_{name}")(spark, base)
        want = alone.agg(F.count(F.lit(1)), F.sum(TOTALS.get(name, F.lit(None).cast("double"))).cast("double")).first()
        assert (rows, total) == tuple(want), name


def test_snapshot_of_nothing_has_all_tables(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    out = build_league_snapshot(spark, bx.landed(spark, base), read_table(spark, base, "game_lines"), scratch, "1900-01-01")
    assert len(out.collect()) == 9 and out.where((F.col("rows") > 0) | F.col("total").isNotNull()).isEmpty()
