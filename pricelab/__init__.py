"""pricelab: daily price-series analytics and forecasting on Spark.

The package turns a raw end-of-day price feed, per-instrument history files,
dividend announcements, peer sets and benchmark index levels into validated
tables, statistics, aligned peer panels, regression features, regression
models with holdout accuracy, and per-instrument ARIMA forecasts.

Every operator is a DataFrame -> DataFrame function keyed by instrument, so
one call covers any number of series and runs on the executors.
"""

__version__ = "0.1.0"
