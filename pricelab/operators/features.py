"""Regression features and repeatable train/test splits.

Features are the same-day quantities of a change row and their base-10 logs.
Dropping rows without a logarithm keeps only days on which both price and
volume rose over four rows; that selection is part of the feature definition
and biases the set toward rising days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.columns import log10_positive
from pricelab.operators.series import CHANGES_CTE, complete_changes

LOG_FEATURES = ["volume_log", "price_change_log", "volume_change_log"]
RAW_FEATURES = ["volume", "price_change", "volume_change"]
LOG_LABEL = "close_log"
RAW_LABEL = "close"
SPLIT_SEED = 42
TRAIN_BUCKETS = 80
FEATURE_COLUMNS = ["instrument_id", "trade_date", "year", "close", "volume", "price_change",
                   "volume_change", "close_log", "volume_log", "price_change_log",
                   "volume_change_log"]


def feature_table(changes: DataFrame) -> DataFrame:
    """Complete change rows with the logs of close, volume and both changes;
    only rows where all four logs exist."""
    rows = complete_changes(changes).select(
        "instrument_id", "trade_date", "year", "close", "volume", "price_change", "volume_change",
        log10_positive("close").alias("close_log"),
        log10_positive("volume").alias("volume_log"),
        log10_positive("price_change").alias("price_change_log"),
        log10_positive("volume_change").alias("volume_change_log"))
    return rows.na.drop("any", subset=["close_log"] + LOG_FEATURES)


def split_bucket(seed: int = SPLIT_SEED):
    """0-99 bucket from the MD5 of '<instrument_id>|<YYYY-MM-DD>|<seed>'.

    It depends only on the row's key, so the split is the same for every
    model, row order and partition count.
    """
    text = F.concat_ws("|", F.col("instrument_id").cast("string"),
                       F.date_format("trade_date", "yyyy-MM-dd"), F.lit(str(seed)))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 100).cast("int")


def hash_split(features: DataFrame, seed: int = SPLIT_SEED,
               train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Attach ``bucket`` and ``is_train`` (bucket < train_buckets)."""
    return (features.withColumn("bucket", split_bucket(seed))
            .withColumn("is_train", F.col("bucket") < train_buckets))


def time_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Attach ``position`` (1..n by trade_date per instrument) and
    ``is_train`` (position <= floor(train_share * n)): the latest rows of
    every instrument are held out."""
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    n = F.count(F.lit(1)).over(Window.partitionBy("instrument_id"))
    return (features.withColumn("position", F.row_number().over(w))
            .withColumn("is_train", F.col("position") <= F.floor(F.lit(train_share) * n)))


def split_counts(split: DataFrame) -> DataFrame:
    """Row counts of the whole set and its training and test parts."""
    return split.agg(F.count(F.lit(1)).alias("n_all"),
                     F.count_if(F.col("is_train")).alias("n_train"),
                     F.count_if(~F.col("is_train")).alias("n_test"))


FEATURES_CTE = CHANGES_CTE + """,
logged AS (
  SELECT instrument_id, trade_date, year, close, volume, price_change, volume_change,
         CASE WHEN close > 0 THEN log10(close) END AS close_log,
         CASE WHEN volume > 0 THEN log10(volume) END AS volume_log,
         CASE WHEN price_change > 0 THEN log10(price_change) END AS price_change_log,
         CASE WHEN volume_change > 0 THEN log10(volume_change) END AS volume_change_log
  FROM changes WHERE price_change IS NOT NULL AND volume_change IS NOT NULL
),
features AS (
  SELECT * FROM logged
  WHERE close_log IS NOT NULL AND volume_log IS NOT NULL AND price_change_log IS NOT NULL
    AND volume_change_log IS NOT NULL
),
split AS (
  SELECT *, CAST(CAST('0x' || substr(md5(CAST(instrument_id AS VARCHAR) || '|'
                 || strftime(trade_date, '%Y-%m-%d') || '|42'), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM features
),
time_split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY instrument_id) AS n_rows
  FROM features
)"""

FEATURE_TABLE_SQL = f"""
WITH {FEATURES_CTE}
SELECT instrument_id, trade_date, year, close, volume, price_change, volume_change,
       close_log, volume_log, price_change_log, volume_change_log
FROM features
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {FEATURES_CTE}
SELECT instrument_id, trade_date, bucket, bucket < 80 AS is_train FROM split
"""

TIME_HOLDOUT_SPLIT_SQL = f"""
WITH {FEATURES_CTE}
SELECT instrument_id, trade_date, position, position <= floor(0.8 * n_rows) AS is_train FROM time_split
"""

SPLIT_COUNTS_SQL = f"""
WITH {FEATURES_CTE}
SELECT count(*) AS n_all, count(*) FILTER (WHERE bucket < 80) AS n_train,
       count(*) FILTER (WHERE bucket >= 80) AS n_test
FROM split
"""
