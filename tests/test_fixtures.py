"""Small hand-built inputs with answers worked out from the definitions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.functions import metrics
from pricelab.operators import arima, features, panel, series

D0 = dt.date(2018, 3, 1)


def day(i):
    return D0 + dt.timedelta(days=i - 1)


def quotes_frame(spark, rows):
    return spark.createDataFrame(
        rows, "instrument_id long, trade_date date, close double, volume long")


def test_changes_and_logs(spark):
    closes = [10, 11, 0, 12, 13, 20, 11, 10, None, 14]
    volumes = [100, 100, 0, 100, 100, 200, 300, 400, 100, 50]
    q = quotes_frame(spark, [(1, day(i + 1), None if c is None else float(c), v)
                             for i, (c, v) in enumerate(zip(closes, volumes))])
    ch = {r.trade_date.day: r for r in series.lagged_changes(q).collect()}
    assert set(ch) == {1, 2, 4, 5, 6, 7, 8, 10}
    assert [ch[d].price_change for d in (1, 2, 4, 5)] == [None] * 4
    assert (ch[6].price_change, ch[7].price_change, ch[8].price_change, ch[10].price_change) == (10, 0, -2, 1)
    assert (ch[6].volume_change, ch[7].volume_change, ch[8].volume_change, ch[10].volume_change) == (100, 200, 300, -50)
    feats = features.feature_table(series.lagged_changes(q)).collect()
    assert [r.trade_date.day for r in feats] == [6]
    assert feats[0].price_change_log == pytest.approx(1.0)
    assert feats[0].volume_change_log == pytest.approx(2.0)
    prof = series.change_profile(series.lagged_changes(q)).collect()
    assert len(prof) == 1 and prof[0].n == 3
    assert prof[0].avg_price_change == pytest.approx((10 - 2 + 1) / 3)


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (4.0, 6.0)], "a double, f double")
    m = metrics.regression_metrics(df, "a", "f", price_bases=metrics.LOG10_AND_E_PRICE).first()
    assert m.mse == pytest.approx(1.5)
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.r2 == pytest.approx(-0.2)
    assert m.mae == pytest.approx(1.0)
    assert m.explained_variance == pytest.approx(3.25)
    assert m.smape == pytest.approx(36.666667, abs=1e-6)
    assert m.smape_price == pytest.approx(130.828083, abs=1e-6)
    assert m.smape_price_e == pytest.approx(84.291424, abs=1e-6)


def test_smape_is_symmetric_and_bounded(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b)) for a, b in rng.normal(size=(200, 2)) * 10] + [(0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, f double")
    e = metrics.with_errors(df, "a", "f").agg(F.min("sym_pct_error"), F.max("sym_pct_error")).first()
    assert 0 <= e[0] and e[1] <= 200
    one = metrics.regression_metrics(df, "a", "f").first().smape
    other = metrics.regression_metrics(df, "f", "a").first().smape
    assert one == pytest.approx(other)


EXACT = [100, 101, 112, 129, 150, 174, 200.5, 229.25]


def series_frame(spark, values, iid=1):
    return spark.createDataFrame([(iid, day(i + 1), float(v)) for i, v in enumerate(values)],
                                 "instrument_id long, trade_date date, close double")


def test_exact_arima_fit_and_forecast(spark):
    frame = arima.difference_frame(series_frame(spark, EXACT))
    model = arima.fit_ar_120(frame).first()
    assert model.status == "ok"
    assert model.intercept == pytest.approx(1.0)
    assert model.ar[0] == pytest.approx(0.5)
    assert model.sigma2 == pytest.approx(0.0, abs=1e-12)
    assert model.aic is None
    fc = [r.forecast for r in arima.forecast_ar_120(arima.fit_ar_120(frame)).orderBy("step").collect()]
    assert fc == pytest.approx([260.125, 293.0625, 328.03125, 365.015625, 404.0078125])
    fitted = arima.fitted_ar_120(frame, arima.fit_ar_120(frame)).orderBy("position").collect()
    assert [r.fitted for r in fitted[:3]] == [None, None, None]
    assert all(abs(r.residual) < 1e-9 for r in fitted[3:])


def test_degenerate_series_get_a_status(spark):
    short = arima.fit_ar_120(arima.difference_frame(series_frame(spark, [1, 2, 3, 4, 5], 1))).first()
    flat = arima.fit_ar_120(arima.difference_frame(series_frame(spark, [7.0] * 12, 2))).first()
    assert short.status == "too_short" and short.intercept is None
    assert flat.status == "singular" and flat.ar is None
    empty = series_frame(spark, [1.0]).limit(0)
    assert arima.fit_ar_120(arima.difference_frame(empty)).count() == 0
    assert arima.forecast_ar_120(arima.fit_ar_120(arima.difference_frame(
        series_frame(spark, [7.0] * 12, 2)))).count() == 0


def test_adding_a_series_leaves_others_unchanged(spark):
    rng = np.random.default_rng(11)
    a = np.cumsum(np.cumsum(rng.normal(size=60))) + 100
    b = np.cumsum(rng.normal(size=80)) + 50
    alone = arima.fit_ar_120(arima.difference_frame(series_frame(spark, a, 1))).first()
    both = arima.fit_ar_120(arima.difference_frame(
        series_frame(spark, a, 1).unionByName(series_frame(spark, b, 2)))).filter("instrument_id = 1").first()
    assert alone.intercept == pytest.approx(both.intercept)
    assert alone.ar[0] == pytest.approx(both.ar[0])


def test_panel_zero_fill(spark):
    quotes = quotes_frame(spark, [(1, day(1), 10.0, 5), (1, day(2), 11.0, 6),
                                  (2, day(2), 6.0, 1), (2, day(3), 7.0, 1)])
    links = spark.createDataFrame([(1, 2, 1, day(1))], "target_id long, peer_id long, peer_rank int, added_on date")
    inst = spark.createDataFrame([(1, None), (2, None)], "instrument_id long, index_code string")
    idx = spark.createDataFrame([], "index_code string, trade_date date, close double")
    members = panel.set_members(links, inst)
    rows = {(r.trade_date.day, r.role): (r.close, r.target_volume)
            for r in panel.align_panel(panel.panel_with_target(members, quotes, idx)).collect()}
    assert rows == {(1, "target"): (10.0, 5), (1, "peer"): (0.0, 5),
                    (2, "target"): (11.0, 6), (2, "peer"): (6.0, 6),
                    (3, "target"): (0.0, 0), (3, "peer"): (7.0, 0)}
