"""Predicting the coming price change of each target of a competitive set.

Changes are base-10 logarithms of the ratio to four rows earlier. The label is
the change over the four rows to come, so no feature holds any of it. The latest
fifth of a target's rows is the test; training rows whose label reaches into it
are left out.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.functions.columns import log10_positive
from pricelab.sources.tables import spread

LAG = 4
FEATURES = ["price", "volume", "index", "peers"]
LEAST_SPREAD = 1e-12  # of the features' correlations; below it they do not give one best fit


def _log_ratio(now: str | Column, before: str | Column) -> Column:
    return log10_positive(now) - log10_positive(before)


def change_features(closes: DataFrame, members: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Feature rows of every target: its changes, its index's, its peers' mean and the label.

    Columns: target_id, trade_date, position (in the target's series), price,
    volume, index, peers, label. Rows lack nothing: where a value does not exist or
    is not positive, there is no row.

    Index levels are merged in by day, not sent whole to every task: they take little
    room in files and much in memory.
    """
    series = Window.partitionBy("instrument_id").orderBy("trade_date")
    rows = closes.select("instrument_id", "trade_date", "adjusted_close", "volume").select(
        "instrument_id", "trade_date", F.row_number().over(series).alias("position"),
        F.lag("trade_date", LAG).over(series).alias("from_date"),
        _log_ratio("adjusted_close", F.lag("adjusted_close", LAG).over(series)).alias("price"),
        _log_ratio("volume", F.lag("volume", LAG).over(series)).alias("volume"),
        _log_ratio(F.lead("adjusted_close", LAG).over(series), "adjusted_close").alias("label"))
    moves = (members.filter("role = 'peer'").select("target_id", F.col("member_id").alias("instrument_id"))
             .join(rows.filter("price IS NOT NULL").select("instrument_id", "trade_date", "price"), "instrument_id"))
    peers = (spread(moves, "target_id", "trade_date")
             .groupBy("target_id", "trade_date").agg(F.avg("price").alias("peers")))
    levels = index_levels.select("index_code", "trade_date", F.col("close").alias("level"))
    before = levels.select("index_code", F.col("trade_date").alias("from_date"), F.col("level").alias("before"))
    targets = members.filter("role = 'index'").select("target_id", "index_code")
    return (rows.withColumnRenamed("instrument_id", "target_id").join(targets, "target_id")
            .join(peers, ["target_id", "trade_date"])
            .join(levels.hint("merge"), ["index_code", "trade_date"])
            .join(before.hint("merge"), ["index_code", "from_date"])
            .select("target_id", "trade_date", "position", "price", "volume",
                    _log_ratio("level", "before").alias("index"), "peers", "label")
            .na.drop("any", subset=[*FEATURES, "label"]))


def split_with_gap(rows: DataFrame) -> DataFrame:
    """Add ``part``: 'test' for the latest fifth of a target's rows, 'train' for those before
    whose label ends no later than the first test row, null for the few between."""
    target = Window.partitionBy("target_id")
    number = F.row_number().over(target.orderBy("trade_date"))
    test = number > F.floor(F.count("*").over(target) * 4 / 5)
    return (rows.withColumn("test", test)
            .withColumn("first_test", F.min(F.when(F.col("test"), F.col("position"))).over(target))
            .withColumn("part", F.when(F.col("test"), "test")
                        .when(F.col("position") + LAG <= F.col("first_test"), "train"))
            .drop("test", "first_test"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def solve(n: pd.Series, products: pd.Series, means: pd.Series) -> pd.Series:
    """Intercept and coefficients of least squares from each group's covariances.

    ``products`` lists the covariances of the features and the label, row by row of
    the upper triangle. Null where more than one fit is best.
    """
    def one(count: int, upper: np.ndarray, mean: np.ndarray) -> list[float] | None:
        size = len(FEATURES) + 1
        if count < size or not np.isfinite(upper.astype(float)).all():
            return None
        full = np.zeros((size, size))
        full[np.triu_indices(size)] = upper
        full = full + np.triu(full, 1).T
        spread = np.sqrt(np.diag(full)[:-1])
        if (spread <= 1e-10 * np.abs(mean[:-1])).any():
            return None
        scaled = full[:-1, :-1] / np.outer(spread, spread)
        if np.linalg.eigvalsh(scaled)[0] < LEAST_SPREAD:
            return None
        slopes = np.linalg.solve(scaled, full[:-1, -1] / spread) / spread
        return [float(mean[-1] - slopes @ mean[:-1]), *slopes.tolist()]

    return pd.Series([one(*group) for group in zip(n, products, means)], dtype=object)


def fit_by_target(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit the label on the features by least squares and score the test rows, per target.

    zero_mse is the error of always predicting no change. Targets without a unique
    fit have null coefficients and mse, those without test rows null errors. ``rows``
    is read twice, so it should be a written table.
    """
    columns = [*FEATURES, "label"]
    parts = split_with_gap(spread(rows, "target_id"))
    train = [F.when(F.col("part") == "train", F.col(c)) for c in columns]
    products = [F.covar_pop(a, b) for a, b in itertools.combinations_with_replacement(train, 2)]
    fits = parts.groupBy("target_id").agg(
        F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test"),
        F.array(*products).alias("products"), F.array(*map(F.avg, train)).alias("means"))
    fits = fits.select("target_id", "n_train", "n_test", solve("n_train", "products", "means").alias("fit"))
    predicted = F.col("fit")[0]
    for i, feature in enumerate(FEATURES, 1):
        predicted = predicted + F.col("fit")[i] * F.col(feature)
    errors = (parts.filter("part = 'test'").join(fits, "target_id").groupBy("target_id")
              .agg(F.avg(F.pow(predicted - F.col("label"), 2)).alias("mse"), F.avg(F.pow("label", F.lit(2))).alias("zero_mse")))
    names = ["intercept", *(f"coef_{feature}" for feature in FEATURES)]
    return (targets.join(fits, "target_id", "left").join(errors, "target_id", "left")
            .select("target_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_test")),
                    *(F.col("fit")[i].alias(name) for i, name in enumerate(names)), "mse", "zero_mse"))
