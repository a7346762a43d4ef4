"""Shuffles sized by the files that their rows come from."""

import datetime as dt
from pricelab.plans import jobs
from pricelab.sources import feed, tables


def test_tasks_follow_the_size_of_the_files(spark, data_root, monkeypatch):
    bars = tables.read_table(spark, f"{data_root}/sf0.01", "daily_bars")
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    small = feed.together_by_day(bars).rdd.getNumPartitions()
    monkeypatch.setattr(tables, "TASK_BYTES", 10_000)
    assert feed.together_by_day(bars).rdd.getNumPartitions() >= 2 * small - 1 > 8


def test_change_rows_are_dealt_by_size_only(spark, data_root):
    plan = jobs.change_rows(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan


def test_adjusted_closes_and_their_regimes_stay_with_the_change_rows(spark, data_root):
    plan = jobs.volatility_regimes_job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    # The feed by day, the bars of record by instrument, and the few splits and dividends to them.
    assert plan.count("REPARTITION_BY_NUM") == 3 and "RoundRobin" not in plan


def test_rows_without_files_are_dealt_by_the_session(spark):
    rows = spark.range(100).withColumnRenamed("id", "instrument_id")
    assert sorted(r[0] for r in tables.spread(rows, "instrument_id").collect()) == list(range(100))
