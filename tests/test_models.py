"""Models and per-series fits that have no SQL oracle: recovery, planted
signals, grid binding and order choice."""

import numpy as np
import pytest

from pricelab.operators import arima_css, boosting, regression


def arma_series(n, phi, theta, seed, c=0.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = c + phi * z[t - 1] + theta * e[t - 1] + e[t]
    return z


def plain_css(z, c, phi, theta):
    """CSS of given parameters, point by point."""
    e, css = 0.0, 0.0
    for t in range(1, len(z)):
        e = z[t] - c - phi * z[t - 1] - theta * e
        css += e * e
    return css


def test_arma_121_recovers_parameters():
    z = arma_series(5000, 0.6, 0.3, seed=1)
    y = np.cumsum(np.cumsum(z)) + 100.0
    fit = arima_css.arma_121(7, y)
    assert fit["status"] == "ok"
    assert fit["ar1"] == pytest.approx(0.6, abs=0.1)
    assert fit["ma1"] == pytest.approx(0.3, abs=0.1)
    zz = y[2:] - 2 * y[1:-1] + y[:-2]
    assert fit["css"] == pytest.approx(plain_css(zz, fit["intercept"], fit["ar1"], fit["ma1"]))
    assert fit["css"] <= plain_css(zz, 0.0, 0.6, 0.3) * (1 + 1e-6)
    # No worse than the nested AR(1) fit (theta = 0).
    ar_only = min(plain_css(zz, 0.0, p, 0.0) for p in np.linspace(-0.99, 0.99, 199))
    assert fit["css"] <= ar_only


def test_arma_121_short_series():
    fit = arima_css.arma_121(3, np.arange(7, dtype=float))
    assert fit["status"] == "too_short" and fit["css"] is None


def test_auto_order_differencing():
    rng = np.random.default_rng(5)
    noise = rng.normal(size=800) + 50
    walk = np.cumsum(rng.normal(size=800)) + 50
    assert arima_css.auto_order(1, noise)["d"] == 0
    assert arima_css.auto_order(2, walk)["d"] == 1
    flat = arima_css.auto_order(3, np.full(50, 4.0))
    assert flat["status"] == "constant"


def planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2.0 * x[:, 0] + 3.0 * (x[:, 1] > 0) + 0.1 * rng.normal(size=n)
    rows = [(i, float(a), float(b), float(c), float(t), i % 5) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, x3 double, label double, fold int")


def test_gbt_beats_the_mean_on_a_planted_signal(spark):
    df = planted(spark)
    train, test = df.filter("id % 5 <> 0"), df.filter("id % 5 = 0")
    model = regression.fit_gbt(train, ["x1", "x2", "x3"], "label")
    scored = regression.score(model, test, ["label"]).toPandas()
    mse = float(((scored.prediction - scored.label) ** 2).mean())
    assert np.isfinite(scored.prediction).all()
    assert mse < float(scored.label.var(ddof=0))


def test_tuning_grid_changes_the_model(spark):
    df = planted(spark, n=300)
    grid = {"maxDepth": [1, 3], "maxBins": [8], "maxIter": [1, 3]}
    result = regression.tune_gbt(df, ["x1", "x2", "x3"], "label", "fold", grid=grid, folds=5,
                                 parallelism=4)
    scores = [s[3] for s in result.settings]
    assert len(scores) == 4 and len(set(round(s, 12) for s in scores)) > 1
    best = min(result.settings, key=lambda s: (s[3], s[0], s[1], s[2]))
    assert result.best == best[:3]
    table = {(r.max_depth, r.max_bins, r.max_iter): r for r in regression.tuning_table(spark, result).collect()}
    assert table[best[:3]].setting_rank == 1


def test_prefix_scores_equal_separate_fits(spark):
    df = planted(spark, n=300)
    train, held = df.filter("fold <> 0"), df.filter("fold = 0")
    asm = regression.assembler(["x1", "x2", "x3"])
    full = regression.gbt_estimator("label", maxDepth=3, maxBins=16, maxIter=6).fit(asm.transform(train))
    prefix = full.evaluateEachIteration(asm.transform(held), "squared")
    short = regression.gbt_estimator("label", maxDepth=3, maxBins=16, maxIter=3).fit(asm.transform(train))
    pred = short.transform(asm.transform(held)).toPandas()
    assert prefix[2] == pytest.approx(float(((pred.prediction - pred.label) ** 2).mean()))


def test_tuning_equals_fits_on_the_rows(spark):
    df, names = planted(spark, n=3000), ["x1", "x2", "x3"]
    result = regression.tune_gbt(df, names, "label", "fold", grid={"maxDepth": [3], "maxBins": [4], "maxIter": [1, 4]})
    # Bins are ordered; adding 0 drops the note that would have them split as categories.
    binned = regression.feature_bins(df, names, [4])[4].transform(df).selectExpr(
        "id", "label", "fold", *[f"{x}_bin + 0 AS {x}_bin" for x in names])
    rows = regression.assembler([f"{x}_bin" for x in names]).transform(binned)
    fit = lambda train, k: regression.gbt_estimator("label", maxDepth=3, maxBins=4, maxIter=k).fit(train)
    errors = [fit(rows.filter(f"fold <> {f}"), 4).evaluateEachIteration(rows.filter(f"fold = {f}"), "squared")
              for f in range(5)]
    for _, _, k, mse in result.settings:
        assert mse == pytest.approx(np.mean([e[k - 1] for e in errors]))
    expected = fit(rows, result.best[2]).transform(rows).select("id", "prediction").toPandas().sort_values("id")
    found = regression.score(result.best_model, df, ["id"]).toPandas().sort_values("id")
    assert found.prediction.to_numpy() == pytest.approx(expected.prediction.to_numpy())


def test_tuning_takes_few_spark_jobs(spark):
    spark.sparkContext.setJobGroup("tuning", "tuning")
    try:
        grid = {"maxDepth": [2, 3, 4], "maxBins": [6, 8], "maxIter": [1]}
        regression.tune_gbt(planted(spark, n=300), ["x1", "x2", "x3"], "label", "fold", grid=grid)
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("tuning"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run < 30  # the 30 fits are tasks of one job


def test_ridge_closed_form_matches_glm(spark):
    df = planted(spark, n=400)
    closed = regression.ridge_by_group(df, ["x1", "x2", "x3"], "label", []).first()
    glm = regression.fit_glm(df, ["x1", "x2", "x3"], "label").stages[-1]
    assert closed.status == "ok"
    assert closed.intercept == pytest.approx(glm.intercept, rel=1e-6, abs=1e-9)
    for name, coef in zip(["x1", "x2", "x3"], glm.coefficients):
        assert getattr(closed, f"coef_{name}") == pytest.approx(coef, rel=1e-6, abs=1e-9)


def test_ridge_status(spark):
    rows = [(1, 1.0, 2.0, 3.0, 1.0)] * 3 + [(2, float(i), 1.0, float(i * i), float(i)) for i in range(6)]
    df = spark.createDataFrame(rows, "k long, x1 double, x2 double, x3 double, label double")
    res = {r.k: r for r in regression.ridge_by_group(df, ["x1", "x2", "x3"], "label", ["k"]).collect()}
    assert res[1].status == "too_few_rows" and res[1].intercept is None
    assert res[2].status == "singular" and res[2].coef_x1 is None


@pytest.mark.parametrize("theta", [0.0, 0.37, -0.9989, 0.99999])
def test_blocked_filter_equals_recursion(theta):
    rng = np.random.default_rng(9)
    u = rng.normal(size=(3, 1000))
    got = arima_css.ar1_filter(u, theta)
    want = np.zeros_like(u)
    for t in range(u.shape[1]):
        want[:, t] = u[:, t] - (theta * want[:, t - 1] if t else 0.0)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_regression_report(spark, data_root):
    from pricelab.operators import regression as reg
    from pricelab.plans import jobs
    from tests.frames import duck_connection

    data_dir = f"{data_root}/sf0.01"
    report = {r.model: r for r in jobs.regression_report_job(spark, data_dir).collect()}
    assert set(report) == {"gbt_log", "gbt_raw", "glm_ridge"}
    ref = duck_connection(data_dir).execute(reg.GLM_HOLDOUT_METRICS_SQL).df().iloc[0]
    glm = report["glm_ridge"]
    assert glm.n_test == ref["n"]
    for col in ("mse", "rmse", "r2", "mae", "explained_variance", "smape_price"):
        assert getattr(glm, col) == pytest.approx(float(ref[col]), rel=1e-6)
    for name in ("gbt_log", "gbt_raw"):
        row = report[name]
        assert row.n_test == glm.n_test
        assert all(np.isfinite([row.mse, row.rmse, row.r2, row.mae, row.explained_variance]))
        assert row.r2 > 0 and 0 <= row.smape_price <= 200


def test_time_split_report_ridge_row(spark, data_root):
    from pricelab.functions import metrics as met
    from pricelab.operators import features as feat
    from pricelab.plans import jobs

    data_dir = f"{data_root}/sf0.001"
    report = {r.model: r for r in jobs.time_split_report_job(spark, data_dir).collect()}
    split = jobs.time_split_rows(spark, data_dir)
    fit = regression.ridge_by_group(split.filter("is_train"), feat.LOG_FEATURES, feat.LOG_LABEL, []).first()
    pred = fit.intercept
    for f in feat.LOG_FEATURES:
        pred = pred + getattr(fit, f"coef_{f}") * split[f]
    scored = split.filter("NOT is_train").withColumn("prediction", pred)
    want = met.regression_metrics(scored, feat.LOG_LABEL, "prediction", price_bases=met.LOG10_PRICE).first()
    got = report["glm_ridge"]
    assert got.n_test == want.n
    for col in ("mse", "rmse", "r2", "mae", "explained_variance", "smape_price"):
        assert getattr(got, col) == pytest.approx(getattr(want, col), rel=1e-6)
    for name in ("gbt_log", "gbt_raw"):
        assert 0 <= report[name].smape_price <= 200 and np.isfinite(report[name].mse)


def test_order_search_is_not_fooled_by_noise_or_scale():
    rng = np.random.default_rng(0)
    for scale in (0.1, 5):
        orders = [arima_css.auto_order(1, 100 + scale * rng.normal(size=400)) for _ in range(12)]
        assert sum((o["p"], o["d"], o["q"]) == (0, 0, 0) for o in orders) > 6
    z = np.zeros(2000)
    for t in range(2, 2000):
        z[t] = 1.2 * z[t - 1] - 0.5 * z[t - 2] + rng.normal()
    assert [(o["p"], o["d"], o["q"]) for o in (arima_css.auto_order(1, z), arima_css.auto_order(1, 100 * z))] == [
        (2, 0, 0)] * 2


def test_residuals_equal_the_plain_recursion():
    x, e = np.random.default_rng(1).normal(size=300), np.zeros(300)
    for t in range(2, 300):
        e[t] = x[t] - 0.1 - 0.5 * x[t - 1] + 0.2 * x[t - 2] - 0.4 * e[t - 1] - 0.3 * e[t - 2]
    got = arima_css.css_residuals(x, 0.1, np.array([0.5, -0.2]), np.array([0.4, 0.3]))
    assert np.allclose(got, e[2:], atol=1e-12)


@pytest.mark.parametrize("q", [1, 3, 5])
def test_several_series_are_filtered_at_once(q):
    rng = np.random.default_rng(q)
    ma, u = rng.uniform(-0.3, 0.3, q), rng.normal(size=(3, 203))
    e = np.zeros((3, 203 + q))
    for t in range(203):
        e[:, t + q] = u[:, t] - e[:, t:t + q] @ ma[::-1]
    assert np.allclose(arima_css.ma_filter(u, ma), e[:, q:], atol=1e-12)


@pytest.mark.parametrize("p, q, start", [(5, 5, 5), (2, 1, 4), (0, 3, 0), (3, 0, 3)])
def test_refining_filters_three_series_for_all_terms(monkeypatch, p, q, start):
    rng = np.random.default_rng(p + q)
    z, ar, ma, plain = rng.normal(size=400), np.full(p, 0.1), np.full(q, 0.15), arima_css.ma_filter
    e = arima_css.css_residuals(z, 0.2, ar, ma, start)
    lags = [np.ones(len(e)), *(z[start - i:len(z) - i] for i in range(1, p + 1)),
            *(np.r_[np.zeros(j), e[:-j]] for j in range(1, q + 1))]
    filtered = []
    monkeypatch.setattr(arima_css, "ma_filter", lambda u, ma: filtered.append(u.size // len(e)) or plain(u, ma))
    arima_css.refine_css(z, 0.2, ar, ma, start)
    assert max(filtered, default=0) <= 3
    expected = plain(np.stack(lags), ma) if q else np.stack(lags)
    assert np.allclose(arima_css.residual_slopes(z, e, p, ma, start).T, expected, atol=1e-11)


def test_very_long_series_are_fitted():
    y = np.cumsum(np.cumsum(np.random.default_rng(2).normal(size=100_500)))
    assert arima_css.arma_121(1, y)["status"] == "ok"
    assert arima_css.auto_order(1, np.diff(y))["status"] == "ok"


def test_trees_leave_settled_cells_alone(monkeypatch):
    counted, count = [], np.bincount

    def counting(cells, *rest):
        counted.append(len(cells))
        return count(cells, *rest)

    bins = np.arange(64)[None]
    target = np.where(bins[0] < 32, 0.0, bins[0])  # the lower half has nothing to split
    monkeypatch.setattr(np, "bincount", counting)
    predicted = boosting.tree_values(bins, np.ones(64), target, 6)
    assert np.allclose(predicted[:32], 0) and counted[-1] <= 32
    assert np.allclose(boosting.tree_values(bins, np.ones(64), target, 7), target)


def test_tuning_jobs_agree_on_the_winner(spark, data_root, monkeypatch):
    from pricelab.plans import jobs

    monkeypatch.setattr(regression, "GBT_GRID", {"maxDepth": [2, 3], "maxBins": [8], "maxIter": [1, 2]})
    monkeypatch.setattr(jobs, "_LAST_SEARCH", {})
    data_dir = f"{data_root}/sf0.001"
    first = jobs.gbt_tuning_job(spark, data_dir).filter("setting_rank = 1").first()
    best = jobs.gbt_best_model_job(spark, data_dir)
    report = jobs.tuned_model_report_job(spark, data_dir).first()
    assert {tuple(first)[:3]} == {tuple(r) for r in best.select("max_depth", "max_bins", "max_iter").distinct().collect()}
    assert tuple(report)[:3] == tuple(first)[:3]
    assert report.n_test == best.count()
    mse = best.selectExpr("avg(pow(prediction - close_log, 2)) AS mse").first().mse
    assert report.mse == pytest.approx(mse) and report.rmse == pytest.approx(mse ** 0.5)
