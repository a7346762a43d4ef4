"""Physical plan properties the jobs rely on at scale."""

import datetime as dt

from pricelab.operators import arima
from pricelab.plans import jobs
from pricelab.sources import feed
from pricelab.sources.tables import DAILY_BARS_SCHEMA


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_windows_are_partitioned(spark, data_root):
    plan = plan_text(jobs.lagged_changes_job(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(instrument_id" in plan


def test_year_bound_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.index_rows(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan


def test_no_row_at_a_time_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.change_profile_job, jobs.align_peer_panel_job, jobs.load_price_files_job,
                jobs.arima_fit_ar_job, jobs.feature_table_job):
        assert "BatchEvalPython" not in plan_text(job(spark, d))


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.daily_totals_job(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source" not in scan.split("ReadSchema")[1]


def test_one_scan_of_the_feed(spark, data_root):
    d = f"{data_root}/sf0.001"
    for plan in (arima.fit_ar_120(arima.difference_frame(jobs.series_rows(spark, d))), jobs.arima_fit_ar_job(spark, d),
                 jobs.arima_aic_job(spark, d), jobs.glm_ridge_per_instrument_job(spark, d), jobs.wide_panel_job(spark, d)):
        scans = [line for line in plan_text(plan).splitlines() if "FileScan" in line and "daily_bars" in line]
        assert len(scans) == 1


def test_quotes_with_versions_shuffle_the_feed_once(spark, data_root):
    bars = jobs.read_table(spark, f"{data_root}/sf0.001", "daily_bars")
    assert plan_text(feed.latest_versions(feed.together_by_day(bars))).count("Exchange") == 1
    assert plan_text(feed.feed_quality_counts(bars)).count("Exchange") == 2


def test_reducing_the_feed_with_all_columns_needs_no_aggregate(spark):
    bars = spark.createDataFrame([
        (n, dt.date(2015, 6, 15 + day), 1.0, 2.0, 1.0, None if version == 2 else n + version / 4, 1.0, 5, f"source {version}",
         dt.datetime(2015, 6, 20 + version))
        for n in range(5) for day in range(3) for version in [*range(n), 0, 0]], DAILY_BARS_SCHEMA)
    rows, expected = feed.latest_rows(bars), feed.latest_versions(bars).select(feed.QUOTE_COLUMNS)
    assert "Aggregate" not in plan_text(rows) and plan_text(rows).count("Exchange") == 1
    assert rows.schema == expected.schema
    assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0


def test_dividend_calendar_is_in_order(spark, data_root):
    rows = jobs.dividend_calendar_job(spark, f"{data_root}/sf0.01").collect()
    assert rows and rows == sorted(rows, key=lambda r: (r.instrument_id, r.year, r.month, r.ex_date, r.announced_at))
