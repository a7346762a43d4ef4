"""Forecasts with chosen orders and on adjusted closes, against plain recursions and a law."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.operators import arima, arima_css
from pricelab.plans import jobs, refresh
from pricelab.sources import feed
from pricelab.sources.tables import DAILY_BARS_SCHEMA


def plain_forecast(row, y, steps=5):
    """Residual sum of squares and forecasts of a model, point by point."""
    z = list(np.diff(y, n=row["d"]))
    p, e, css = row["p"], [0.0] * len(z), 0.0

    def predict(t):
        ar = sum(a * z[t - i] for i, a in enumerate(row["ar"], 1))
        return row["intercept"] + ar + sum(m * e[t - j] for j, m in enumerate(row["ma"], 1) if t >= j)

    for t in range(p, len(z)):
        e[t] = z[t] - predict(t)
        css += e[t] ** 2
    for t in range(len(z), len(z) + steps):
        e.append(0.0)
        z.append(predict(t))
    levels = np.array(z[-steps:])
    for order in reversed(range(row["d"])):
        levels = np.diff(y, n=order)[-1] + np.cumsum(levels)
    return css, levels


@pytest.mark.parametrize("seed", range(6))
def test_forecasts_follow_from_the_chosen_model(seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=400)
    y = 50 + np.cumsum(e[1:] + 0.6 * e[:-1]) if seed % 2 else 50 + e
    row = arima_css.auto_forecast(1, y)
    css, forecasts = plain_forecast(row, y)
    assert row["forecasts"] == pytest.approx(forecasts, rel=1e-9)
    z = np.diff(y, n=row["d"])[row["p"]:]
    assert css <= ((z - z.mean()) ** 2).sum() * (1 + 1e-9)


def test_series_without_a_fit_are_forecast_too():
    assert arima_css.auto_forecast(1, np.full(40, 7.0))["forecasts"] == [7.0] * 5
    assert arima_css.auto_forecast(1, np.r_[3.0, np.full(39, 7.0)])["forecasts"] is not None
    assert arima_css.auto_forecast(1, np.arange(5.0))["forecasts"] is None


def test_adjusted_forecasts_equal_plain_ones_without_events(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = jobs.adjusted_close_series_job(spark, data_dir)
    plain_ids = {r.instrument_id for r in rows.groupBy("instrument_id").agg({"split_factor": "min", "dividend_factor": "min"})
                 .toDF("instrument_id", "a", "b").filter("a = 1 AND b = 1").collect()}
    plain = {(r.instrument_id, r.step): r.forecast for r in jobs.arima_forecast_job(spark, data_dir).collect()}
    got = {(r.instrument_id, r.step): r.forecast for r in jobs.adjusted_forecast_job(spark, data_dir).collect()}
    assert plain.keys() == got.keys() and plain_ids
    for key, value in got.items():
        if key[0] in plain_ids:
            assert value == pytest.approx(plain[key], rel=1e-9)


def test_every_long_series_is_forecast(spark, data_root):
    data_dir = f"{data_root}/odd"
    long = {r.instrument_id for r in jobs.pack_series_job(spark, data_dir).filter("n >= 30").collect()}
    rows = jobs.auto_forecast_job(spark, data_dir).collect()
    assert long <= {r.instrument_id for r in rows}
    assert all(np.isfinite(r.forecast) and len(r.ar) == r.p and len(r.ma) == r.q for r in rows)


def test_year_end_forecasts_equal_fits_to_cut_series(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    report = {(r.instrument_id, r.step): r for r in jobs.rolling_forecast_report_job(spark, data_dir).collect()}
    closes = jobs.adjusted_series(spark, data_dir).cache()
    origins = spark.read.parquet(jobs.table_location(spark, "year_end_forecasts")).collect()
    assert sum(r.origins for r in report.values()) == len(origins) > 0
    for origin in sorted({r.origin for r in origins})[::9]:
        cut = closes.filter(closes.trade_date <= origin)
        expected = {(r.instrument_id, r.step): r.forecast for r in arima.forecast_ar_120(
            arima.fit_ar_120(arima.difference_frame(cut))).collect()}
        for r in origins:
            if r.origin == origin:
                assert r.forecast == pytest.approx(expected[r.instrument_id, r.step], rel=1e-7)
    for (instrument, step), row in report.items():
        own = [r for r in origins if (r.instrument_id, r.step) == (instrument, step)]
        assert row.mse == pytest.approx(np.mean([(r.forecast - r.actual) ** 2 for r in own]))
        assert row.naive_smape == pytest.approx(np.mean(
            [200 * abs(r.naive - r.actual) / (abs(r.naive) + abs(r.actual)) for r in own]))


@pytest.mark.parametrize("cutoff", ["2018-12-01 00:00:00", "1999-01-01 00:00:00", "1900-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_refreshed_forecasts_equal_a_full_run(spark, data_root, cutoff):
    data_dir = f"{data_root}/odd"
    rows = {(r.instrument_id, r.step): r for r in jobs.refresh_forecasts_job(spark, data_dir, cutoff).collect()}
    full = {(r.instrument_id, r.step): r.forecast for r in jobs.arima_forecast_job(spark, data_dir).collect()}
    assert {k: r.forecast for k, r in rows.items() if r.forecast is not None} == pytest.approx(full, rel=1e-9)
    assert all(r.refitted or r.forecast == r.old_forecast for r in rows.values())


def test_unchanged_series_are_not_refitted(spark, tmp_path):
    day = dt.date(2020, 1, 6)
    def bar(instrument, i, close, hour):
        when = dt.datetime(2020, 3, 1, hour)
        return (instrument, day + dt.timedelta(7 * (i // 5) + i % 5), 1.0, 1.0, 1.0, close, close, 10, "eod", when)

    rng = np.random.default_rng(1)
    first = [bar(i, t, float(50 + rng.integers(9)), 1) for i in (1, 2, 3) for t in range(20)]
    # Instrument 1 gets an older day changed, 2 the same close again, 3 nothing.
    later = [bar(1, 9, 77.0, 2), bar(2, 9, first[29][5], 2)]
    path = str(tmp_path)
    feed.write_feed_batch(spark.createDataFrame(first, DAILY_BARS_SCHEMA), f"{path}/feed", 0)
    refresh.fit_all(spark, f"{path}/feed", path)
    # Mark the stored models: only a refit can replace the mark.
    models = spark.read.parquet(f"{path}/models/version=0").withColumn("intercept", F.lit(1e6)).toPandas()
    spark.createDataFrame(models, spark.read.parquet(f"{path}/models/version=0").schema).write.mode("overwrite").parquet(
        f"{path}/models/version=0")
    feed.write_feed_batch(spark.createDataFrame(later, DAILY_BARS_SCHEMA), f"{path}/feed", 1)
    for _ in range(2):  # a replay changes nothing
        assert [r.instrument_id for r in refresh.refit_changed(spark, f"{path}/feed", path, 1).collect()] == [1]
        renewed = {r.instrument_id: r.forecast for r in refresh.stored_forecasts(spark, path, 1).collect()}
        assert renewed[1] < 1e5 < min(renewed[2], renewed[3])
