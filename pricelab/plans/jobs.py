"""End-to-end jobs over a folder of input tables.

Each job reads only the tables it needs (with declared schemas, so columns
are pruned and filters pushed to the scan), derives its inputs with the same
operators every other job uses, and returns the result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.functions import metrics
from pricelab.operators import (
    actions, adjusted, arima, arima_css, cycles, features, final_bars, next_change, panel, peers, regimes,
    regression, risk, series, shapes, stats)
from pricelab.plans import refresh
from pricelab.plans.output import table_location, write_table
from pricelab.session import checkpoint_dir
from pricelab.sources import feed, files, marketdata
from pricelab.sources.tables import read_table, spread, table_path, table_version


# ---------------------------------------------------------------- feed ----

def quotes_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes rows (bars of record) derived from the raw feed."""
    return feed.build_quotes(read_table(spark, data_dir, "daily_bars"))


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows: four-row changes over the quotes rows.

    Both shuffles have as many tasks as the feed's size asks for, so the memory of
    one task does not grow with the feed.
    """
    quotes = feed.build_quotes(feed.together_by_day(read_table(spark, data_dir, "daily_bars")))
    return series.lagged_changes(spread(quotes, "instrument_id"))


def build_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the raw feed to bars of record and write the quotes table."""
    return _write_quotes(spark, read_table(spark, data_dir, "daily_bars"), "quotes")


def _write_quotes(spark: SparkSession, bars: DataFrame, name: str) -> DataFrame:
    """Write table ``name`` and, beside it, the rejected records as ``name``_rejects."""
    records = feed.latest_rows(bars).persist()
    try:
        write_table(records.filter(~feed.is_valid_record()), spark, f"{name}_rejects",
                    sort_by=["instrument_id", "trade_date"])
        return write_table(records.filter(feed.is_valid_record()), spark, name,
                           partition_year_of="trade_date", sort_by=["instrument_id", "trade_date"])
    finally:
        records.unpersist()


def feed_quality_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instrument counts of repeats, amendments, late rows and bad values."""
    return feed.feed_quality_counts(read_table(spark, data_dir, "daily_bars"))


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and day, close and volume summed over every feed row."""
    return feed.daily_totals(read_table(spark, data_dir, "daily_bars"))


# -------------------------------------------------------------- series ----

def lagged_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-row price and volume changes of every instrument."""
    return change_rows(spark, data_dir)


def change_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed -> quotes -> changes -> monthly change profile, written as a table."""
    profile = series.change_profile(change_rows(spark, data_dir))
    return write_table(profile, spark, "change_profile",
                       sort_by=["instrument_id", "year", "month"])


def yearly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean close and volume per instrument."""
    return series.yearly_means(quotes_rows(spark, data_dir))


def monthly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean close and volume per instrument over its usable days."""
    return series.monthly_means(change_rows(spark, data_dir))


def yearly_log_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means of close and changes beside the means of their log10."""
    return series.yearly_log_profile(change_rows(spark, data_dir))


# --------------------------------------------------------------- stats ----

def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of close, volume and both changes per instrument."""
    return stats.describe(change_rows(spark, data_dir), ["instrument_id"])


def describe_eras_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per instrument and market era."""
    return stats.describe_eras(change_rows(spark, data_dir))


def exact_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of close per instrument, as observed values."""
    return stats.exact_quantiles(quotes_rows(spark, data_dir), "close", ["instrument_id"])


def approx_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of close per instrument within 1% rank error."""
    return stats.approx_quantiles(quotes_rows(spark, data_dir), "close", ["instrument_id"])


def approx_change_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the four-row price change per instrument and year, 1% rank error."""
    return stats.approx_quantiles(change_rows(spark, data_dir), "price_change",
                                  ["instrument_id", "year"])


def price_volume_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of close with volume per instrument."""
    return stats.price_volume_correlation(quotes_rows(spark, data_dir))


# --------------------------------------------------------- market data ----

def load_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dividend per instrument and ex-date, written as a table."""
    rows = marketdata.current_dividends(read_table(spark, data_dir, "dividends"))
    return write_table(rows, spark, "dividends", sort_by=["instrument_id", "ex_date"])


def dividend_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dividend announcement in calendar order per instrument."""
    return marketdata.dividend_calendar(read_table(spark, data_dir, "dividends"))


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketdata.index_rows(read_table(spark, data_dir, "index_levels"))


def load_index_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index levels after 1979, one row per index and day, written as a table."""
    return write_table(index_rows(spark, data_dir), spark, "index_levels",
                       sort_by=["index_code", "trade_date"])


def symbol_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tickers with the instruments and exchanges carrying them."""
    return marketdata.symbol_directory(read_table(spark, data_dir, "instruments"))


# --------------------------------------------------------------- panel ----

def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.set_members(read_table(spark, data_dir, "peer_links"),
                             read_table(spark, data_dir, "instruments"))


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled panel of every competitive set, with helper columns."""
    return _panel_of(spark, data_dir, _members(spark, data_dir))


def _panel_of(spark: SparkSession, data_dir: str, members: DataFrame) -> DataFrame:
    """Panel of the sets in ``members``; other instruments' feed rows are left out first."""
    ids = members.select(F.col("target_id").alias("instrument_id")).union(
        members.select("member_id").filter("member_id IS NOT NULL")).distinct()
    bars = read_table(spark, data_dir, "daily_bars").join(ids, "instrument_id", "left_semi")
    return panel.panel_with_target(members, feed.build_quotes(bars), index_rows(spark, data_dir))


def align_peer_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel of every set (date x member, zero filled), written as a table."""
    rows = panel.align_panel(panel_rows(spark, data_dir))
    return write_table(rows, spark, "peer_panel",
                       sort_by=["target_id", "trade_date", "role", "member_id"])


def peer_comparison_job(spark: SparkSession, data_dir: str, after: int = 1994,
                        before: int = 2019) -> DataFrame:
    """Targets beside peers and index over a year window."""
    return panel.peer_comparison(panel_rows(spark, data_dir), after, before)


def stack_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and index levels stacked into one long table."""
    return panel.stack_sources(quotes_rows(spark, data_dir),
                               read_table(spark, data_dir, "index_levels"))


def panel_yearly_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean close of every panel member and the target's volume."""
    return panel.panel_yearly_means(panel_rows(spark, data_dir))


def panel_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every panel member's close, zero fills included."""
    return panel.panel_describe(panel_rows(spark, data_dir))


def peer_correlation_zero_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each target with each member over all set dates, zero filled."""
    return panel.zero_fill_correlation(panel_rows(spark, data_dir))


def peer_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a set's dates each member is really quoted, per year."""
    return panel.peer_coverage(panel_rows(spark, data_dir))


def peer_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each target with each peer over dates both are quoted."""
    members = _members(spark, data_dir)
    return panel.peer_correlation(_panel_of(spark, data_dir, members), members)


def wide_panel_job(spark: SparkSession, data_dir: str, target_id: int = 1000001) -> DataFrame:
    """One set's panel as a wide table, one row per date."""
    members = _members(spark, data_dir).filter(F.col("target_id") == target_id)
    return panel.wide_panel(_panel_of(spark, data_dir, members),
                            read_table(spark, data_dir, "peer_links"), target_id)


def _index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.index_pairs(quotes_rows(spark, data_dir),
                             read_table(spark, data_dir, "instruments"),
                             index_rows(spark, data_dir))


def index_covariance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance of every instrument with its benchmark index."""
    return panel.index_covariance(_index_pairs(spark, data_dir),
                                  read_table(spark, data_dir, "instruments"))


def yearly_index_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every instrument with its index, per year."""
    return panel.yearly_index_correlation(_index_pairs(spark, data_dir))


# ------------------------------------------------------- history files ----

def file_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.price_file_bars(read_table(spark, data_dir, "quote_lines"))


def load_price_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse history files into typed bars and write them as a table.

    Rejected lines are written beside them as a quarantine table. Lines are
    parsed once and kept while both tables are written.
    """
    parsed = files.parse_lines(read_table(spark, data_dir, "quote_lines")).persist()
    try:
        write_table(files.rejects_of(parsed), spark, "price_file_rejects",
                    sort_by=["file_name", "line_no"])
        return write_table(files.bars_of(parsed), spark, "price_files",
                           sort_by=["instrument_id", "trade_date"])
    finally:
        parsed.unpersist()


def price_file_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-file lines that fail validation."""
    return files.price_file_rejects(read_table(spark, data_dir, "quote_lines"))


def backfill_quotes_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes completed with file bars for days the feed lacks, written as a table."""
    rows = files.backfill_quotes(quotes_rows(spark, data_dir), file_bars(spark, data_dir))
    return write_table(rows, spark, "quotes_backfilled", partition_year_of="trade_date",
                       sort_by=["instrument_id", "trade_date"])


# ------------------------------------------------ features and models ----

def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression feature rows (complete change rows with their logs)."""
    return features.feature_table(change_rows(spark, data_dir))


def hash_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hash_split(feature_rows(spark, data_dir))


def time_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_split(feature_rows(spark, data_dir))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, volume, both changes and their logs; complete rows only."""
    return feature_rows(spark, data_dir).select(*features.FEATURE_COLUMNS)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the feature rows by key hash."""
    return hash_split_rows(spark, data_dir).select("instrument_id", "trade_date", "bucket", "is_train")


def time_holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fifth of every instrument's feature rows held out."""
    return time_split_rows(spark, data_dir).select("instrument_id", "trade_date", "position", "is_train")


def split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the feature set and its training and test parts."""
    return features.split_counts(hash_split_rows(spark, data_dir))


class _Fitted:
    """A split whose rows are written once to the shared checkpoint folder, sized
    by their bytes; the fits and the scoring read them from there."""

    def __init__(self, split: DataFrame):
        checkpoint_dir(split.sparkSession)
        rows = split.hint("rebalance").checkpoint()
        self.train = rows.filter("is_train").persist()
        self.test = rows.filter("NOT is_train")

    def release(self) -> None:
        self.train.unpersist()


def _glm(fitted: _Fitted):
    return regression.fit_glm(fitted.train, features.LOG_FEATURES, features.LOG_LABEL)


def glm_ridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge GLM of log close on the three log features; one coefficient row."""
    fitted = _Fitted(hash_split_rows(spark, data_dir))
    try:
        model = _glm(fitted)
        return regression.glm_coefficients(spark, model, fitted.train.count(), features.LOG_FEATURES)
    finally:
        fitted.release()


def _glm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _Fitted(hash_split_rows(spark, data_dir))
    model = _glm(fitted)
    fitted.release()
    return regression.score(model, fitted.test,
                            ["instrument_id", "trade_date", "year", features.LOG_LABEL])


def score_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge predictions beside the label for every test row."""
    return _glm_scores(spark, data_dir)


def row_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row squared and symmetric percentage error of the ridge predictions."""
    scored = _glm_scores(spark, data_dir).select(
        "instrument_id", "trade_date", F.col("close_log").alias("actual"),
        F.col("prediction").alias("predicted"))
    return metrics.with_errors(scored, "actual", "predicted")


def glm_holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the ridge model on log and price scale."""
    return metrics.regression_metrics(_glm_scores(spark, data_dir), "close_log", "prediction",
                                      price_bases=metrics.LOG10_AND_E_PRICE)


def glm_ridge_per_instrument_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form ridge model per instrument, with a status for unfit series."""
    columns = [*features.LOG_FEATURES, features.LOG_LABEL]
    # Test rows stay, without values, so that instruments with no others have a row too.
    rows = hash_split_rows(spark, data_dir).select(
        "instrument_id", *(F.when(F.col("is_train"), F.col(c)).alias(c) for c in columns))
    return regression.ridge_by_group(rows, features.LOG_FEATURES, features.LOG_LABEL, ["instrument_id"])


def _gbt_scores(fitted: _Fitted, log: bool) -> DataFrame:
    feats = features.LOG_FEATURES if log else features.RAW_FEATURES
    label = features.LOG_LABEL if log else features.RAW_LABEL
    model = regression.fit_gbt(fitted.train, feats, label)
    return regression.score(model, fitted.test, ["instrument_id", "trade_date", label])


def gbt_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for log close from the log features; test predictions."""
    fitted = _Fitted(hash_split_rows(spark, data_dir))
    try:
        return _gbt_scores(fitted, log=True)
    finally:
        fitted.release()


def gbt_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for raw close from raw volume and changes; test predictions."""
    fitted = _Fitted(hash_split_rows(spark, data_dir))
    try:
        return _gbt_scores(fitted, log=False)
    finally:
        fitted.release()


_LAST_SEARCH: dict = {}


def _tuned(spark: SparkSession, data_dir: str):
    """Cross-validate once for the same session and feed files (by name, size and
    time of change), so that the tuning table, the winner's predictions and its
    accuracy come from one search. Only the latest search is kept."""
    key = (spark.sparkContext.applicationId, table_version(spark, table_path(data_dir, "daily_bars")))
    if key not in _LAST_SEARCH:
        found = _tune(spark, data_dir)
        _LAST_SEARCH.clear()
        _LAST_SEARCH[key] = found
    return _LAST_SEARCH[key]


def _tune(spark: SparkSession, data_dir: str):
    split = hash_split_rows(spark, data_dir).withColumn(
        "fold", (F.col("bucket") % regression.CV_FOLDS).cast("int"))
    fitted = _Fitted(split)
    try:
        result = regression.tune_gbt(fitted.train, features.LOG_FEATURES, features.LOG_LABEL,
                                     fold_col="fold")
    finally:
        fitted.release()
    return fitted, result


def gbt_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated boosted trees over the 45-setting grid.

    Writes the per-setting table and the winner's test predictions.
    """
    fitted, result = _tuned(spark, data_dir)
    table = regression.tuning_table(spark, result)
    write_table(_best_scores(fitted, result), spark, "gbt_best_model",
                sort_by=["instrument_id", "trade_date"])
    return write_table(table, spark, "gbt_tuning", sort_by=["setting_rank"])


def _best_scores(fitted: _Fitted, result: regression.TuningResult) -> DataFrame:
    depth, bins, iters = result.best
    scored = regression.score(result.best_model, fitted.test,
                              ["instrument_id", "trade_date", features.LOG_LABEL])
    return scored.select("*", F.lit(depth).alias("max_depth"), F.lit(bins).alias("max_bins"),
                         F.lit(iters).alias("max_iter"))


def gbt_best_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the cross-validation winner, refitted on all training rows."""
    fitted, result = _tuned(spark, data_dir)
    return _best_scores(fitted, result)


def tuned_model_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings and holdout accuracy of the cross-validation winner; written."""
    fitted, result = _tuned(spark, data_dir)
    settings = [F.lit(value).alias(name) for name, value in zip(("max_depth", "max_bins", "max_iter"), result.best)]
    report = metrics.regression_metrics(_best_scores(fitted, result), features.LOG_LABEL, "prediction",
                                        price_bases=metrics.LOG10_PRICE)
    return write_table(report.select(
        *settings, F.lit(fitted.train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"),
        "mse", "rmse", "r2", "mae", "explained_variance", "smape_price"), spark, "tuned_model_report")


def _report(spark: SparkSession, split: DataFrame) -> DataFrame:
    fitted = _Fitted(split)
    log_keep = ["instrument_id", "trade_date", features.LOG_LABEL]
    try:
        # The three fits are independent Spark jobs; run them side by side.
        with ThreadPoolExecutor(max_workers=3) as pool:
            glm_f = pool.submit(lambda: regression.score(_glm(fitted), fitted.test, log_keep))
            log_f = pool.submit(_gbt_scores, fitted, True)
            raw_f = pool.submit(_gbt_scores, fitted, False)
            glm, gbt_log, gbt_raw = glm_f.result(), log_f.result(), raw_f.result()
    finally:
        fitted.release()
    cols = ["n", "mse", "rmse", "r2", "mae", "explained_variance", "smape_price"]

    def rows(name: str, scored: DataFrame, label: str, log: bool) -> DataFrame:
        m = metrics.regression_metrics(scored, label, "prediction",
                                       price_bases=metrics.LOG10_PRICE if log else None)
        if not log:
            m = m.withColumn("smape_price", F.col("smape"))
        return m.select(F.lit(name).alias("model"), *cols).withColumnRenamed("n", "n_test")

    return (rows("gbt_log", gbt_log, features.LOG_LABEL, True)
            .unionByName(rows("gbt_raw", gbt_raw, features.RAW_LABEL, False))
            .unionByName(rows("glm_ridge", glm, features.LOG_LABEL, True)))


def regression_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three same-day regressions on one hash split; metrics table written."""
    return write_table(_report(spark, hash_split_rows(spark, data_dir)), spark,
                       "regression_report", sort_by=["model"])


def time_split_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three regressions scored on every instrument's latest days; written."""
    return write_table(_report(spark, time_split_rows(spark, data_dir)), spark,
                       "time_split_report", sort_by=["model"])


# --------------------------------------------------------- forecasting ----

def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's ARIMA series: complete change rows, by date."""
    return arima.arima_series(change_rows(spark, data_dir))


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.difference_frame(series_rows(spark, data_dir))


def pack_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered arrays of dates and closes per instrument."""
    return arima.pack_series(series_rows(spark, data_dir))


def arima_fit_ar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,2,0) model row per instrument."""
    return arima.model_table(arima.fit_ar_120(_frame(spark, data_dir)))


def arima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,2,0) per instrument, write the model table and the
    five-step forecast table; returns the forecasts."""
    models = arima.fit_ar_120(_frame(spark, data_dir))
    written = write_table(models, spark, "arima_models", sort_by=["instrument_id"])
    write_table(arima.model_table(written), spark, "arima_model_table", sort_by=["instrument_id"])
    return write_table(arima.forecast_ar_120(written), spark, "arima_forecasts",
                       sort_by=["instrument_id", "step"])


def arima_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step ARIMA(1,2,0) predictions and residuals."""
    frame = _frame(spark, data_dir)
    return arima.fitted_ar_120(frame, arima.fit_ar_120(frame))


def arima_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of every instrument's ARIMA(1,2,0) fit."""
    frame = _frame(spark, data_dir)
    return arima.in_sample_accuracy(arima.fitted_ar_120(frame, arima.fit_ar_120(frame)))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-step out-of-sample check of ARIMA(1,2,0) per instrument."""
    return arima.backtest_ar_120(_frame(spark, data_dir))


def arima_aic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC of four autoregressive-integrated orders per instrument."""
    return arima.aic_by_order(_frame(spark, data_dir))


def _per_series(spark: SparkSession, data_dir: str, fit, schema: str) -> DataFrame:
    """Run a per-series fit on every packed series.

    Per-series fits are CPU-bound while their input is small, so the packed
    series (one row each) are spread round-robin over
    ``spark.sql.shuffle.partitions`` tasks: the task count follows the number
    of series rather than the bytes, which adaptive execution would otherwise
    pack into a single task.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = arima.pack_series(series_rows(spark, data_dir)).repartition(parts)
    return packed.mapInPandas(arima_css.fit_packed(fit), schema)


def arima_fit_arma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,2,1) per instrument by conditional least squares."""
    return _per_series(spark, data_dir, arima_css.arma_121, arima_css.ARMA_121_SCHEMA)


def arima_auto_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically chosen ARIMA order and fit per instrument."""
    return _per_series(spark, data_dir, arima_css.auto_order, arima_css.AUTO_SCHEMA)


def auto_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five closes of every instrument with its automatically
    chosen order; writes the table of models and that of forecasts."""
    models = write_table(_per_series(spark, data_dir, arima_css.auto_forecast, arima_css.AUTO_FORECAST_SCHEMA),
                         spark, "auto_models", sort_by=["instrument_id"])
    steps = models.select("instrument_id", F.posexplode("forecasts").alias("pos", "forecast"),
                          "p", "d", "q", "intercept", "ar", "ma")
    return write_table(steps.select("instrument_id", (F.col("pos") + 1).alias("step"), "p", "d", "q",
                                    "intercept", "ar", "ma", "forecast"),
                       spark, "auto_forecasts", sort_by=["instrument_id", "step"])


# -------------------------------------------------- adjusted closes ----

def _adjusted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.adjust_closes(change_rows(spark, data_dir),
                                  *(read_table(spark, data_dir, t) for t in ("splits", "dividends", "instruments")))


def adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's ARIMA series with adjusted closes."""
    return _adjusted_rows(spark, data_dir).filter("complete").select(
        "instrument_id", "trade_date", F.col("adjusted_close").alias("close"))


def adjusted_close_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes adjusted for splits and dividends, with their four-row change; written."""
    return write_table(_adjusted_rows(spark, data_dir).drop("volume", "complete"), spark, "adjusted_closes",
                       partition_year_of="trade_date", sort_by=["instrument_id", "trade_date"])


def adjusted_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five adjusted closes of every instrument by ARIMA(1,2,0);
    writes the model table and the forecast table."""
    closes = write_table(adjusted_series(spark, data_dir), spark, "adjusted_arima_series")
    frame = arima.difference_frame(spread(closes, "instrument_id"))
    models = write_table(arima.fit_ar_120(frame), spark, "adjusted_arima_models",
                         sort_by=["instrument_id"])
    last = closes.groupBy("instrument_id").agg(F.max("trade_date").alias("last_date"),
                                               F.max_by("close", "trade_date").alias("last_close"))
    forecasts = arima.forecast_ar_120(models).join(last, "instrument_id").select(
        "instrument_id", "step", "last_date", "last_close", "forecast")
    return write_table(forecasts, spark, "adjusted_forecasts", sort_by=["instrument_id", "step"])


def rolling_forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well forecasts of the adjusted closes would have done from every past year
    end, beside repeating the last close; writes each origin's forecasts and actuals."""
    frame = arima.difference_frame(adjusted_series(spark, data_dir))
    forecasts = write_table(arima.year_end_forecasts(frame), spark, "year_end_forecasts",
                            sort_by=["instrument_id", "origin", "step"])
    return arima.forecast_errors(forecasts)


def next_change_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target's change over the next four rows from its own price and volume,
    its index and its peers; writes the feature rows with their labels."""
    closes = _adjusted_rows(spark, data_dir)
    levels = marketdata.index_rows(spread(read_table(spark, data_dir, "index_levels"), *marketdata.INDEX_KEY))
    rows = next_change.change_features(closes, _members(spark, data_dir), levels)
    rows = write_table(rows, spark, "next_change_rows", sort_by=["target_id", "trade_date"])
    targets = read_table(spark, data_dir, "peer_links").select("target_id").distinct()
    return next_change.fit_by_target(targets, rows)


def market_cycle_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's return beside its index's through each bull and bear market;
    writes the table of phases."""
    phases = write_table(cycles.market_phases(index_rows(spark, data_dir)), spark, "market_phases",
                         sort_by=["index_code", "start_date"])
    return cycles.phase_returns(_adjusted_rows(spark, data_dir), read_table(spark, data_dir, "instruments"), phases)


def volatility_regimes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's history in stretches of like variance."""
    return regimes.volatility_regimes(_adjusted_rows(spark, data_dir))


def sector_risk_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of daily moves by sector and year; writes the monthly summaries that
    they are merged from."""
    summaries = risk.monthly_summaries(_adjusted_rows(spark, data_dir), read_table(spark, data_dir, "instruments"))
    return risk.risk_quantiles(write_table(summaries, spark, "sector_risk_summaries"))


def corporate_action_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves around splits and dividends in excess of the benchmark index."""
    closes = write_table(_adjusted_rows(spark, data_dir).select("instrument_id", "trade_date", "close", "adjusted_close"),
                         spark, "action_study_closes")
    splits, dividends, instruments = (read_table(spark, data_dir, t) for t in ("splits", "dividends", "instruments"))
    return actions.study(actions.applied_events(closes, splits, dividends, instruments),
                         actions.excess_moves(closes, instruments, index_rows(spark, data_dir)))


def similar_price_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past stretches that look most like each target's latest month, and what followed."""
    closes = _adjusted_rows(spark, data_dir).select(
        "instrument_id", "trade_date", F.col("adjusted_close").alias("close"))
    packed = write_table(arima.pack_series(closes), spark, "adjusted_series")
    return shapes.similar_shapes(packed, read_table(spark, data_dir, "peer_links").select("target_id"))


def suggest_peer_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten instruments whose price moves follow each instrument's most closely."""
    closes = write_table(_adjusted_rows(spark, data_dir).select("instrument_id", "trade_date", "adjusted_close"),
                         spark, "peer_search_closes")
    return peers.suggest_peers(closes, read_table(spark, data_dir, "peer_links"))


def final_bar_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the last intraday snapshot and the exchange's bar differ, per
    instrument and year; the differing days are written with both bars."""
    compared = final_bars.final_bars(read_table(spark, data_dir, "daily_bars"),
                                     read_table(spark, data_dir, "official_bars"))
    compared = write_table(compared, spark, "final_bars")
    write_table(compared.filter(final_bars.differs(*final_bars.VALUES)), spark, "final_bar_differences",
                sort_by=["instrument_id", "trade_date"])
    return final_bars.yearly_differences(compared)


# ---------------------------------------------------------- upserts ----

def merge_late_bars_job(spark: SparkSession, data_dir: str, cutoff: str = "2000-01-01 00:00:00",
                        batches: int = 2) -> DataFrame:
    """Write feed rows delivered before ``cutoff`` (UTC unless it names a zone) as
    the first batch and the later rows as ``batches`` more, by delivery time; write
    and return the quotes table that all batches make."""
    bars = read_table(spark, data_dir, "daily_bars")
    when = _utc(cutoff)
    path = table_location(spark, f"delivered_bars-{uuid.uuid4().hex}")
    feed.write_feed_batch(bars.filter(F.col("as_of") < F.lit(when)), path, 0)
    later = bars.filter(F.col("as_of") >= F.lit(when))
    for number, in_range in enumerate(_time_ranges(later, "as_of", batches), start=1):
        feed.write_feed_batch(later.filter(in_range), path, number)
    return _write_quotes(spark, feed.delivered_rows(spark, path), "merged_quotes")


def refresh_forecasts_job(spark: SparkSession, data_dir: str, cutoff: str = "2018-12-01 00:00:00") -> DataFrame:
    """Store models and forecasts as of ``cutoff`` (UTC unless it names a zone), then bring
    them up to date with the rows delivered later; returns both forecasts side by side."""
    path = table_location(spark, f"refreshed-{uuid.uuid4().hex}")
    bars, when = read_table(spark, data_dir, "daily_bars"), F.lit(_utc(cutoff))
    feed.write_feed_batch(bars.filter(F.col("as_of") < when), f"{path}/feed", 0)
    refresh.fit_all(spark, f"{path}/feed", path)
    feed.write_feed_batch(bars.filter(F.col("as_of") >= when), f"{path}/feed", 1)
    refitted = refresh.refit_changed(spark, f"{path}/feed", path, 1)
    return refresh.compare_forecasts(refresh.stored_forecasts(spark, path, 0),
                                     refresh.stored_forecasts(spark, path, 1), refitted)


def _utc(time: str) -> dt.datetime:
    when = dt.datetime.fromisoformat(time)
    return when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)


def _time_ranges(df: DataFrame, col: str, parts: int) -> list:
    """Conditions splitting the values of ``col`` into ``parts`` consecutive
    ranges of equal length (only the min and max are collected)."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return []
    step = (hi - lo) / parts
    edges = [lo + step * i for i in range(1, parts)]
    c = F.col(col)
    conds, prev = [], None
    for e in edges:
        conds.append(c < F.lit(e) if prev is None else (c >= F.lit(prev)) & (c < F.lit(e)))
        prev = e
    conds.append(F.lit(True) if prev is None else c >= F.lit(prev))
    return conds


def split_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the unadjusted close moved unlike the adjusted close (splits)."""
    return series.split_days(quotes_rows(spark, data_dir))


def dividend_yield_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly dividend per share over yearly mean close per instrument."""
    return marketdata.dividend_yield_profile(read_table(spark, data_dir, "dividends"),
                                             quotes_rows(spark, data_dir),
                                             read_table(spark, data_dir, "instruments"))
