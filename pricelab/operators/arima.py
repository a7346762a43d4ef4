"""ARIMA models fitted to every instrument's series at once.

The series of an instrument is its complete change rows ordered by date;
positions 1..n count rows, not calendar days. After ``build_quotes`` a series
has at most one value per trading day, so each per-instrument window or
group is bounded by the calendar (about 10,000 rows for 39 years).

ARIMA(1,2,0) with an intercept is ordinary least squares of the second
difference z_t = y_t - 2y_{t-1} + y_{t-2} on z_{t-1}. Fitting, in-sample
prediction, forecasting and backtesting are therefore window lags, ``regr_*``
aggregates and an unrolled recursion: all JVM-side, one shuffle by
instrument. Orders with moving-average terms have recursive errors; those
fits run per instrument in ``applyInPandas`` (see ``arima_css``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.metrics import symmetric_pct_error
from pricelab.operators.features import FEATURES_CTE
from pricelab.operators.series import complete_changes

KEY = "instrument_id"
TIME = "trade_date"
MIN_AR_LENGTH = 6
FORECAST_STEPS = 5
# A residual sum of squares this small relative to the sum of squared
# differences is rounding noise: the fit is exact and its AIC undefined.
ZERO_CSS_RELATIVE = 1e-20
AIC_ORDERS = ((0, 1), (1, 1), (0, 2), (1, 2))


def arima_series(changes: DataFrame) -> DataFrame:
    """The ARIMA input: complete change rows, (instrument_id, trade_date, close)."""
    return complete_changes(changes).select(KEY, TIME, "close")


def pack_series(series: DataFrame) -> DataFrame:
    """One row per instrument: n and date-ordered arrays of dates and closes."""
    packed = (series.groupBy(KEY)
              .agg(F.sort_array(F.collect_list(F.struct(TIME, "close"))).alias("pts")))
    return packed.select(KEY, F.size("pts").cast("long").alias("n"),
                         F.col(f"pts.{TIME}").alias("dates"),
                         F.col("pts.close").alias("closes"))


def difference_frame(series: DataFrame) -> DataFrame:
    """Each series point with its position and lagged values.

    Columns: instrument_id, trade_date, t, n, y, y1, y2, y3 (y lagged by
    1-3 rows), z1 = first difference, z1l its lag, z2 = second difference,
    z2l its lag (NULL where undefined).
    """
    w = Window.partitionBy(KEY).orderBy(TIME)
    y = F.col("close")
    frame = series.select(
        KEY, TIME, F.row_number().over(w).alias("t"),
        F.count(F.lit(1)).over(Window.partitionBy(KEY)).alias("n"),
        y.alias("y"), F.lag(y, 1).over(w).alias("y1"), F.lag(y, 2).over(w).alias("y2"),
        F.lag(y, 3).over(w).alias("y3"))
    return frame.select(
        "*",
        (F.col("y") - F.col("y1")).alias("z1"),
        (F.col("y1") - F.col("y2")).alias("z1l"),
        (F.col("y") - 2 * F.col("y1") + F.col("y2")).alias("z2"),
        (F.col("y1") - 2 * F.col("y2") + F.col("y3")).alias("z2l"))


def _zero_css(css: Column, scale: Column) -> Column:
    """``css`` with rounding noise of an exact fit set to 0."""
    return F.when(css <= F.lit(ZERO_CSS_RELATIVE) * scale, F.lit(0.0)).otherwise(css)


def _aic(m: Column, css: Column, k: int) -> Column:
    return F.when(css > 0, m * (F.log(F.lit(2 * math.pi) * css / m) + 1) + 2 * k)


def fit_ar_120(frame: DataFrame, min_length: int = MIN_AR_LENGTH) -> DataFrame:
    """ARIMA(1,2,0) with intercept per instrument, by least squares.

    Columns: instrument_id, p, d, q, intercept, ar, ma, sigma2, aic, n_obs,
    status ('ok', 'too_short' when n < ``min_length``, 'singular' when all
    lagged differences are equal), plus y_n, y_n1 (last two values) and
    z_n (last second difference) for forecasting.
    """
    z, zl = F.col("z2"), F.col("z2l")
    # The coefficients are attached to each row, so the residuals need no second scan.
    series = Window.partitionBy(KEY)
    fitted = frame.select("*", F.regr_slope(z, zl).over(series).alias("phi"),
                          F.regr_intercept(z, zl).over(series).alias("c"))
    residual = z - F.col("c") - F.col("phi") * zl
    out = fitted.groupBy(KEY).agg(
        F.max("n").alias("n"),
        F.regr_count(z, zl).alias("m"),
        F.first("phi").alias("phi"),
        F.first("c").alias("c"),
        F.regr_sxx(z, zl).alias("sxx"),
        F.sum(residual * residual).alias("css_raw"),
        F.sum(F.when(zl.isNotNull(), z * z)).alias("zz"),
        F.max_by("y", "t").alias("y_n"),
        F.max_by("y1", "t").alias("y_n1"),
        F.max_by("z2", "t").alias("z_n"))
    status = (F.when(F.col("n") < min_length, "too_short")
              .when(~(F.coalesce(F.col("sxx"), F.lit(0.0)) > 0), "singular").otherwise("ok"))
    css = _zero_css(F.col("css_raw"), F.col("zz"))
    ok = F.col("status") == "ok"
    return (out.withColumn("status", status)
            .withColumn("css", F.when(ok, css))
            .select(KEY, F.lit(1).alias("p"), F.lit(2).alias("d"), F.lit(0).alias("q"),
                    F.when(ok, F.col("c")).alias("intercept"),
                    F.when(ok, F.array(F.col("phi"))).alias("ar"),
                    F.array().cast("array<double>").alias("ma"),
                    (F.col("css") / F.col("m")).alias("sigma2"),
                    _aic(F.col("m").cast("double"), F.col("css"), 2).alias("aic"),
                    F.col("n").alias("n_obs"), "status", "y_n", "y_n1", "z_n"))


MODEL_COLUMNS = [KEY, "p", "d", "q", "intercept", "ar", "ma", "sigma2", "aic", "n_obs", "status"]


def model_table(models: DataFrame) -> DataFrame:
    return models.select(*MODEL_COLUMNS)


def next_values(c: Column, phi: Column, y: Column, y1: Column, z: Column,
                horizon: int = FORECAST_STEPS) -> list[Column]:
    """The ``horizon`` observations that ARIMA(1,2,0) expects after y1, y.

    z_{n+j} = c + phi * z_{n+j-1} and y_{n+j} = 2y_{n+j-1} - y_{n+j-2} + z_{n+j},
    unrolled into column expressions.
    """
    steps = []
    for _ in range(horizon):
        z = c + phi * z
        y1, y = y, 2 * y - y1 + z
        steps.append(y)
    return steps


def forecast_ar_120(models: DataFrame, horizon: int = FORECAST_STEPS) -> DataFrame:
    """Next ``horizon`` observations of every 'ok' model: instrument_id, step, forecast."""
    ok = models.filter(F.col("status") == "ok")
    steps = next_values(F.col("intercept"), F.col("ar")[0], F.col("y_n"), F.col("y_n1"), F.col("z_n"), horizon)
    return (ok.select(KEY, F.posexplode(F.array(*steps)).alias("pos", "forecast"))
            .select(KEY, (F.col("pos") + 1).alias("step"), "forecast"))


def year_end_forecasts(frame: DataFrame, horizon: int = FORECAST_STEPS) -> DataFrame:
    """Forecasts from every past year end, each from a fit to the observations up to it.

    An origin is the last observation of a calendar year with ``horizon`` more to
    come. The fits are running sums over the series, not one refit an origin.
    Columns: instrument_id, origin (date), step, actual, forecast and naive (the
    close at the origin). Origins without a fit have no rows.
    """
    series = Window.partitionBy(KEY).orderBy("t")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z, zl, y = F.col("z2"), F.col("z2l"), F.col("y")
    fits = frame.select(
        "*", F.year(TIME).alias("year"), F.lead(F.year(TIME)).over(series).alias("next_year"),
        F.regr_slope(z, zl).over(so_far).alias("phi"), F.regr_intercept(z, zl).over(so_far).alias("c"),
        F.regr_sxx(z, zl).over(so_far).alias("sxx"),
        F.array(*(F.lead(y, j).over(series) for j in range(1, horizon + 1))).alias("actuals"))
    origins = fits.filter((F.col("year") != F.col("next_year")) & (F.col("t") + horizon <= F.col("n"))
                          & (F.col("t") >= MIN_AR_LENGTH) & (F.col("sxx") > 0))
    steps = next_values(F.col("c"), F.col("phi"), y, F.col("y1"), z, horizon)
    pairs = F.arrays_zip(F.col("actuals").alias("actual"), F.array(*steps).alias("forecast"))
    return (origins.select(KEY, F.col(TIME).alias("origin"), y.alias("naive"), F.posexplode(pairs).alias("pos", "p"))
            .select(KEY, "origin", (F.col("pos") + 1).alias("step"), "p.actual", "p.forecast", "naive"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Errors by instrument and step over all origins, beside those of the naive forecast."""
    a, f, naive = F.col("actual"), F.col("forecast"), F.col("naive")
    return forecasts.groupBy(KEY, "step").agg(
        F.count("*").alias("origins"), F.avg(F.pow(f - a, 2)).alias("mse"), F.avg(symmetric_pct_error(a, f)).alias("smape"),
        F.avg(F.pow(naive - a, 2)).alias("naive_mse"), F.avg(symmetric_pct_error(a, naive)).alias("naive_smape"))


def fitted_ar_120(frame: DataFrame, models: DataFrame) -> DataFrame:
    """One-step in-sample predictions of 'ok' models for every position.

    fitted = 2y_{t-1} - y_{t-2} + c + phi * z_{t-1}; NULL for t <= 3.
    """
    ok = models.filter(F.col("status") == "ok").select(
        KEY, F.col("intercept").alias("c"), F.col("ar")[0].alias("phi"))
    fitted = 2 * F.col("y1") - F.col("y2") + F.col("c") + F.col("phi") * F.col("z2l")
    return (frame.join(ok, KEY)
            .select(KEY, TIME, F.col("t").alias("position"), F.col("y").alias("actual"),
                    fitted.alias("fitted"))
            .withColumn("residual", F.col("actual") - F.col("fitted")))


def in_sample_accuracy(fitted: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE and sMAPE of the in-sample predictions per instrument."""
    a, f = F.col("actual"), F.col("fitted")
    return (fitted.filter(f.isNotNull())
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(f - a, 2)).alias("mse"),
                 F.avg(F.abs(f - a)).alias("mae"),
                 F.avg(symmetric_pct_error(a, f)).alias("smape"))
            .select(KEY, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "smape"))


def backtest_ar_120(frame: DataFrame, horizon: int = FORECAST_STEPS) -> DataFrame:
    """Hold back each series' last ``horizon`` points, fit on the rest,
    forecast and set the forecasts beside the actuals."""
    cut = F.col("n") - horizon
    history = frame.filter(F.col("t") <= cut).select(KEY, TIME, F.col("y").alias("close"))
    models = fit_ar_120(difference_frame(history))
    forecasts = forecast_ar_120(models, horizon)
    actuals = (frame.filter(F.col("t") > cut)
               .select(KEY, (F.col("t") - cut).cast("int").alias("step"), TIME,
                       F.col("y").alias("actual")))
    return (forecasts.join(actuals, [KEY, "step"])
            .select(KEY, "step", TIME, "actual", "forecast",
                    F.abs(F.col("forecast") - F.col("actual")).alias("abs_error")))


def aic_by_order(frame: DataFrame) -> DataFrame:
    """AIC of ARIMA(p, d, 0) with intercept for the orders in ``AIC_ORDERS``.

    p = 0: c is the mean of the d-th difference; p = 1: least squares on its
    lag. Only orders with m >= k + 1 (and, for p = 1, non-constant lags).
    """
    aggs = [F.max("n").alias("n")]
    for d in (1, 2):
        z, zl = F.col(f"z{d}"), F.col(f"z{d}l")
        aggs += [F.count(z).alias(f"m0{d}"), (F.var_pop(z) * F.count(z)).alias(f"css0{d}"),
                 F.sum(z * z).alias(f"zz0{d}"),
                 F.regr_count(z, zl).alias(f"m1{d}"), F.regr_sxx(z, zl).alias(f"sxx{d}")]
    series = Window.partitionBy(KEY)
    for d in (1, 2):
        z, zl = F.col(f"z{d}"), F.col(f"z{d}l")
        frame = frame.withColumn(f"e{d}", z - F.regr_intercept(z, zl).over(series)
                                 - F.regr_slope(z, zl).over(series) * zl)
        aggs += [F.sum(F.pow(f"e{d}", 2)).alias(f"css1{d}"),
                 F.sum(F.when(zl.isNotNull(), z * z)).alias(f"zz1{d}")]
    both = frame.groupBy(KEY).agg(*aggs)
    rows = []
    for p, d in AIC_ORDERS:
        k = p + 1
        m = F.col(f"m{p}{d}").cast("long")
        css = _zero_css(F.col(f"css{p}{d}"), F.col(f"zz{p}{d}"))
        keep = m >= k + 1
        if p == 1:
            keep = keep & (F.col(f"sxx{d}") > 0)
        rows.append(F.when(keep, F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"),
                                          F.lit(0).alias("q"), m.alias("m"), css.alias("css"),
                                          _aic(m.cast("double"), css, k).alias("aic"))))
    return (both.select(KEY, F.explode(F.array(*rows)).alias("o"))
            .filter(F.col("o").isNotNull()).select(KEY, "o.*"))


# Reference SQL (DuckDB dialect).
SERIES_CTE = FEATURES_CTE + """,
series AS (
  SELECT instrument_id, trade_date, close FROM changes
  WHERE price_change IS NOT NULL AND volume_change IS NOT NULL
),
frame AS (
  SELECT instrument_id, trade_date, t, n, y, y1, y2, y3,
         y - y1 AS z1, y1 - y2 AS z1l, y - 2 * y1 + y2 AS z2, y1 - 2 * y2 + y3 AS z2l
  FROM (SELECT instrument_id, trade_date, close AS y,
               row_number() OVER w AS t, count(*) OVER (PARTITION BY instrument_id) AS n,
               lag(close, 1) OVER w AS y1, lag(close, 2) OVER w AS y2, lag(close, 3) OVER w AS y3
        FROM series WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date))
)"""


def _ar_fit_sql(frame: str) -> str:
    return f"""
SELECT s.*, CASE WHEN s.n < 6 THEN 'too_short' WHEN NOT coalesce(s.sxx > 0, false) THEN 'singular'
                 ELSE 'ok' END AS status,
       CASE WHEN r.css_raw <= {ZERO_CSS_RELATIVE} * r.zz THEN 0 ELSE r.css_raw END AS css
FROM (SELECT instrument_id, max(n) AS n, regr_count(z2, z2l) AS m, regr_slope(z2, z2l) AS phi,
             regr_intercept(z2, z2l) AS c, regr_sxx(z2, z2l) AS sxx,
             arg_max(y, t) AS y_n, arg_max(y1, t) AS y_n1, arg_max(z2, t) AS z_n
      FROM {frame} GROUP BY instrument_id) s
LEFT JOIN (SELECT f.instrument_id, sum((f.z2 - g.c - g.phi * f.z2l) ^ 2) AS css_raw,
                  sum(f.z2 * f.z2) AS zz
           FROM {frame} f JOIN (SELECT instrument_id, regr_slope(z2, z2l) AS phi,
                                       regr_intercept(z2, z2l) AS c
                                FROM {frame} GROUP BY instrument_id) g
             ON g.instrument_id = f.instrument_id
           WHERE f.z2l IS NOT NULL GROUP BY f.instrument_id) r
  ON r.instrument_id = s.instrument_id"""


def _forecast_sql(models: str, horizon: int = FORECAST_STEPS) -> str:
    # The recursion expanded as nested expressions, one per step.
    ys = []
    z_expr, p2, p1 = "z_n", "y_n1", "y_n"
    for _ in range(horizon):
        z_expr = f"(c + phi * {z_expr})"
        y_expr = f"(2 * {p1} - {p2} + {z_expr})"
        ys.append(y_expr)
        p2, p1 = p1, y_expr
    union = "\n  UNION ALL\n".join(
        f"  SELECT instrument_id, {j + 1} AS step, {ys[j]} AS forecast FROM {models} WHERE status = 'ok'"
        for j in range(horizon))
    return union


PACK_SERIES_SQL = SERIES_CTE + """
SELECT instrument_id, count(*) AS n, list(trade_date ORDER BY trade_date) AS dates,
       list(close ORDER BY trade_date) AS closes
FROM series GROUP BY instrument_id
"""
PACK_SERIES_SQL = "WITH " + PACK_SERIES_SQL.lstrip()

ARIMA_FIT_AR_SQL = f"""
WITH {SERIES_CTE},
fit AS ({_ar_fit_sql('frame')})
SELECT instrument_id, 1 AS p, 2 AS d, 0 AS q,
       CASE WHEN status = 'ok' THEN c END AS intercept,
       CASE WHEN status = 'ok' THEN [phi] END AS ar, CAST([] AS DOUBLE[]) AS ma,
       CASE WHEN status = 'ok' THEN css / m END AS sigma2,
       CASE WHEN status = 'ok' AND css > 0 THEN m * (ln(2 * pi() * css / m) + 1) + 4 END AS aic,
       n AS n_obs, status
FROM fit
"""

ARIMA_FORECAST_SQL = f"""
WITH {SERIES_CTE},
fit AS ({_ar_fit_sql('frame')})
{_forecast_sql('fit')}
"""

ARIMA_FITTED_SQL = f"""
WITH {SERIES_CTE},
fit AS ({_ar_fit_sql('frame')})
SELECT f.instrument_id, f.trade_date, CAST(f.t AS INTEGER) AS position, f.y AS actual,
       2 * f.y1 - f.y2 + m.c + m.phi * f.z2l AS fitted,
       f.y - (2 * f.y1 - f.y2 + m.c + m.phi * f.z2l) AS residual
FROM frame f JOIN fit m ON m.instrument_id = f.instrument_id AND m.status = 'ok'
"""

ARIMA_ACCURACY_SQL = f"""
WITH {SERIES_CTE},
fit AS ({_ar_fit_sql('frame')}),
fitted AS (
  SELECT f.instrument_id, f.y AS a, 2 * f.y1 - f.y2 + m.c + m.phi * f.z2l AS p
  FROM frame f JOIN fit m ON m.instrument_id = f.instrument_id AND m.status = 'ok'
)
SELECT instrument_id, count(*) AS n, avg((p - a) ^ 2) AS mse, sqrt(avg((p - a) ^ 2)) AS rmse,
       avg(abs(p - a)) AS mae,
       avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0 ELSE 200 * abs(p - a) / (abs(a) + abs(p)) END) AS smape
FROM fitted WHERE p IS NOT NULL GROUP BY instrument_id
"""

FORECAST_BACKTEST_SQL = f"""
WITH {SERIES_CTE},
history AS (SELECT * FROM frame WHERE t <= n - 5),
hframe AS (
  SELECT instrument_id, trade_date, t, n, y, y1, y2, y3,
         y - y1 AS z1, y1 - y2 AS z1l, y - 2 * y1 + y2 AS z2, y1 - 2 * y2 + y3 AS z2l
  FROM (SELECT instrument_id, trade_date, y, t, count(*) OVER (PARTITION BY instrument_id) AS n,
               y1, y2, y3 FROM history)
),
fit AS ({_ar_fit_sql('hframe')}),
fc AS ({_forecast_sql('fit')})
SELECT fc.instrument_id, CAST(fc.step AS INTEGER) AS step, a.trade_date, a.y AS actual, fc.forecast,
       abs(fc.forecast - a.y) AS abs_error
FROM fc JOIN frame a ON a.instrument_id = fc.instrument_id AND a.t = a.n - 5 + fc.step
"""


def _aic_sql() -> str:
    parts = []
    for p, d in AIC_ORDERS:
        z, zl = f"z{d}", f"z{d}l"
        if p == 0:
            parts.append(f"""
  SELECT instrument_id, 0 AS p, {d} AS d, 0 AS q, count({z}) AS m,
         CASE WHEN var_pop({z}) * count({z}) <= {ZERO_CSS_RELATIVE} * sum({z} * {z}) THEN 0
              ELSE var_pop({z}) * count({z}) END AS css, 1 AS k, true AS fits
  FROM frame GROUP BY instrument_id""")
        else:
            parts.append(f"""
  SELECT f.instrument_id, 1, {d}, 0, count(*),
         CASE WHEN sum(({z} - g.c - g.phi * {zl}) ^ 2) <= {ZERO_CSS_RELATIVE} * sum({z} * {z}) THEN 0
              ELSE sum(({z} - g.c - g.phi * {zl}) ^ 2) END, 2, max(g.sxx) > 0
  FROM frame f JOIN (SELECT instrument_id, regr_slope({z}, {zl}) AS phi, regr_intercept({z}, {zl}) AS c,
                            regr_sxx({z}, {zl}) AS sxx
                     FROM frame GROUP BY instrument_id) g ON g.instrument_id = f.instrument_id
  WHERE {z} IS NOT NULL AND {zl} IS NOT NULL GROUP BY f.instrument_id""")
    union = "\n  UNION ALL".join(parts)
    return f"""
WITH {SERIES_CTE},
orders AS ({union}
)
SELECT instrument_id, CAST(p AS INTEGER) AS p, CAST(d AS INTEGER) AS d, CAST(q AS INTEGER) AS q, m, css,
       CASE WHEN css > 0 THEN m * (ln(2 * pi() * css / m) + 1) + 2 * k END AS aic
FROM orders WHERE m >= k + 1 AND fits
"""


ARIMA_AIC_SQL = _aic_sql()
