"""Stored models and forecasts that follow the feed, refitting only what changed.

Feed rows are kept as the batches that were delivered; quotes are what all batches
up to a number make. Each batch has one version of the models and the forecasts. A
version is derived from the one before and its batch alone, so a replay after a stop
writes the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import arima, series
from pricelab.sources import feed
from pricelab.sources.batches import BATCH, read_batches
from pricelab.sources.tables import DAILY_BARS_SCHEMA

KEY = "instrument_id"


def _version(state_path: str, table: str, number: int) -> str:
    return f"{state_path}/{table}/version={number}"


def series_of(bars: DataFrame) -> DataFrame:
    """ARIMA series of the instruments in raw feed rows."""
    return arima.arima_series(series.lagged_changes(feed.build_quotes(bars)))


def _store(models: DataFrame, state_path: str, number: int) -> None:
    spark = models.sparkSession
    models.write.mode("overwrite").parquet(_version(state_path, "models", number))
    written = spark.read.parquet(_version(state_path, "models", number))
    arima.forecast_ar_120(written).write.mode("overwrite").parquet(_version(state_path, "forecasts", number))


def stored_forecasts(spark: SparkSession, state_path: str, number: int) -> DataFrame:
    """(instrument_id, step, forecast) as of batch ``number``."""
    return spark.read.parquet(_version(state_path, "forecasts", number))


def fit_all(spark: SparkSession, feed_path: str, state_path: str) -> None:
    """Models and forecasts of every instrument from the first batch, number 0."""
    bars = read_batches(spark, feed_path, DAILY_BARS_SCHEMA).filter(F.col(BATCH) == 0)
    _store(arima.fit_ar_120(arima.difference_frame(series_of(bars))), state_path, 0)


def refit_changed(spark: SparkSession, feed_path: str, state_path: str, number: int) -> DataFrame:
    """Bring models and forecasts up to batch ``number``; returns the refitted instrument_ids.

    Only instruments that the batch names can have changed. Their series with and
    without the batch are compared; those that are equal keep their model.
    """
    bars = read_batches(spark, feed_path, DAILY_BARS_SCHEMA).filter(F.col(BATCH) <= number)
    named = bars.filter(F.col(BATCH) == number).select(KEY).distinct()
    bars = bars.join(named, KEY, "left_semi")
    after = arima.pack_series(series_of(bars))
    before = arima.pack_series(series_of(bars.filter(F.col(BATCH) < number))).select(
        KEY, F.col("dates").alias("old_dates"), F.col("closes").alias("old_closes"))
    same = F.col("dates").eqNullSafe(F.col("old_dates")) & F.col("closes").eqNullSafe(F.col("old_closes"))
    path = _version(state_path, "changed", number)
    after.join(before, KEY, "full").filter(~same).select(KEY, "dates", "closes").write.mode("overwrite").parquet(path)
    changed = spark.read.parquet(path)
    points = changed.select(KEY, F.explode(F.arrays_zip("dates", "closes")).alias("p")).select(
        KEY, F.col("p.dates").alias("trade_date"), F.col("p.closes").alias("close"))
    kept = spark.read.parquet(_version(state_path, "models", number - 1)).join(changed, KEY, "left_anti")
    _store(kept.unionByName(arima.fit_ar_120(arima.difference_frame(points))), state_path, number)
    return changed.select(KEY)


def compare_forecasts(old: DataFrame, new: DataFrame, refitted: DataFrame) -> DataFrame:
    """Old and new forecast of each instrument and step, and whether the model was refitted."""
    return (old.withColumnRenamed("forecast", "old_forecast").join(new, [KEY, "step"], "full")
            .join(refitted.withColumn("refitted", F.lit(True)), KEY, "left")
            .select(KEY, "step", "old_forecast", "forecast", F.coalesce("refitted", F.lit(False)).alias("refitted")))
