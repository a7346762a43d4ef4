"""Per-instrument series operators: four-row changes and calendar profiles.

Every window here is partitioned by instrument. After ``build_quotes`` an
instrument has at most one row per trading day, so a window partition is
bounded by the length of the calendar (about 10,000 rows for 39 years), not
by the size of the feed; the sort inside it spills like any other sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.columns import log10_positive
from pricelab.sources.feed import QUOTES_CTE

SERIES_KEY = "instrument_id"
TIME = "trade_date"


def usable_closes(quotes: DataFrame) -> DataFrame:
    """Quotes rows with a usable price: close neither NULL nor 0."""
    return quotes.filter(F.col("close").isNotNull() & (F.col("close") != 0))


def lagged_changes(quotes: DataFrame, lag: int = 4) -> DataFrame:
    """Change rows: ``lag``-row price and volume changes per instrument.

    Rows with a NULL or 0 close are dropped first, so positions count usable
    rows, not calendar days. The first ``lag`` rows of each instrument have
    NULL changes. Columns: instrument_id, trade_date, year, month, close,
    volume, price_change, volume_change.
    """
    w = Window.partitionBy(SERIES_KEY).orderBy(TIME)
    return (usable_closes(quotes)
            .select(SERIES_KEY, TIME, "close", "volume")
            .select(
                SERIES_KEY, TIME,
                F.year(TIME).alias("year"),
                F.month(TIME).alias("month"),
                "close", "volume",
                (F.col("close") - F.lag("close", lag).over(w)).alias("price_change"),
                (F.col("volume") - F.lag("volume", lag).over(w)).alias("volume_change"),
            ))


def change_profile(changes: DataFrame, every_month: bool = False) -> DataFrame:
    """Monthly mean price and volume change over days whose price changed.

    Rows with a NULL or zero ``price_change`` are left out of both means.
    ``every_month`` keeps months without any other rows, with n = 0, and adds
    the number of all rows of a month as ``days``.
    """
    moved = F.col("price_change").isNotNull() & (F.col("price_change") != 0)
    days = [F.count(F.lit(1)).alias("days")] if every_month else []
    return ((changes if every_month else changes.filter(moved)).groupBy(SERIES_KEY, "year", "month")
            .agg(F.count_if(moved).alias("n"),
                 F.avg(F.when(moved, F.col("price_change"))).alias("avg_price_change"),
                 F.avg(F.when(moved, F.col("volume_change"))).alias("avg_volume_change"), *days))


def yearly_means(quotes: DataFrame) -> DataFrame:
    """Yearly mean close and volume per instrument over its quoted days."""
    return (quotes.groupBy(SERIES_KEY, F.year(TIME).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg("close").alias("avg_close"),
                 F.avg("volume").alias("avg_volume")))


def monthly_means(changes: DataFrame) -> DataFrame:
    """Monthly mean close and volume per instrument over its change rows."""
    return (changes.groupBy(SERIES_KEY, "year", "month")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg("close").alias("avg_close"),
                 F.avg("volume").alias("avg_volume")))


def complete_changes(changes: DataFrame) -> DataFrame:
    """Change rows whose price and volume changes are both present."""
    return changes.filter(F.col("price_change").isNotNull() & F.col("volume_change").isNotNull())


def yearly_log_profile(changes: DataFrame) -> DataFrame:
    """Yearly means of close and both changes beside the means of their log10.

    The log means skip rows where the value is not positive, so the two means
    of a measure cover different rows.
    """
    rows = complete_changes(changes)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in ("close", "price_change", "volume_change"):
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"avg_{c}"))
        aggs.append(F.avg(log10_positive(c)).alias(f"avg_{c}_log"))
    return rows.groupBy(SERIES_KEY, "year").agg(*aggs)


CHANGES_CTE = QUOTES_CTE + """,
changes AS (
  SELECT instrument_id, trade_date,
         CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         close, volume,
         close - lag(close, 4) OVER w AS price_change,
         volume - lag(volume, 4) OVER w AS volume_change
  FROM quotes WHERE close IS NOT NULL AND close <> 0
  WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
)"""

LAGGED_CHANGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT instrument_id, trade_date, year, month, close, volume, price_change, volume_change
FROM changes
"""

CHANGE_PROFILE_SQL = f"""
WITH {CHANGES_CTE}
SELECT instrument_id, year, month, count(*) AS n,
       avg(price_change) AS avg_price_change, avg(volume_change) AS avg_volume_change
FROM changes
WHERE price_change IS NOT NULL AND price_change <> 0
GROUP BY instrument_id, year, month
"""

YEARLY_MEANS_SQL = f"""
WITH {QUOTES_CTE}
SELECT instrument_id, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       avg(close) AS avg_close, avg(volume) AS avg_volume
FROM quotes GROUP BY instrument_id, year(trade_date)
"""

MONTHLY_MEANS_SQL = f"""
WITH {CHANGES_CTE}
SELECT instrument_id, year, month, count(*) AS n_days,
       avg(close) AS avg_close, avg(volume) AS avg_volume
FROM changes GROUP BY instrument_id, year, month
"""

YEARLY_LOG_PROFILE_SQL = f"""
WITH {CHANGES_CTE}
SELECT instrument_id, year, count(*) AS n,
       avg(close) AS avg_close,
       avg(CASE WHEN close > 0 THEN log10(close) END) AS avg_close_log,
       avg(price_change) AS avg_price_change,
       avg(CASE WHEN price_change > 0 THEN log10(price_change) END) AS avg_price_change_log,
       avg(volume_change) AS avg_volume_change,
       avg(CASE WHEN volume_change > 0 THEN log10(volume_change) END) AS avg_volume_change_log
FROM changes
WHERE price_change IS NOT NULL AND volume_change IS NOT NULL
GROUP BY instrument_id, year
"""


# A day-over-day raw price move this far from the adjusted move (as a ratio)
# marks a split (ratio above) or a reverse split (ratio below its inverse).
SPLIT_RATIO_THRESHOLD = 1.25


def split_days(quotes: DataFrame, threshold: float = SPLIT_RATIO_THRESHOLD) -> DataFrame:
    """Days whose unadjusted close moved unlike the adjusted close.

    Over quotes rows with positive close and adj_close, per instrument by
    date: factor = (previous close / close) / (previous adj_close /
    adj_close). A split of k for 1 gives a factor near k; a reverse split a
    factor near 1/k. Rows with factor >= threshold or <= 1/threshold are
    returned with the previous row's date and close.
    """
    rows = quotes.filter((F.col("close") > 0) & (F.col("adj_close") > 0)).select(
        SERIES_KEY, TIME, "close", "adj_close")
    w = Window.partitionBy(SERIES_KEY).orderBy(TIME)
    prev_close = F.lag("close").over(w)
    prev_adj = F.lag("adj_close").over(w)
    with_prev = rows.select(
        SERIES_KEY, TIME, F.lag(TIME).over(w).alias("prev_trade_date"),
        prev_close.alias("prev_close"), "close",
        ((prev_close / F.col("close")) / (prev_adj / F.col("adj_close"))).alias("factor"))
    return with_prev.filter((F.col("factor") >= threshold) | (F.col("factor") <= 1.0 / threshold))


SPLIT_DAYS_SQL = f"""
WITH {QUOTES_CTE},
rows AS (
  SELECT instrument_id, trade_date, close, adj_close,
         lag(trade_date) OVER w AS prev_trade_date, lag(close) OVER w AS prev_close,
         lag(adj_close) OVER w AS prev_adj
  FROM quotes WHERE close > 0 AND adj_close > 0
  WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
),
factors AS (
  SELECT instrument_id, trade_date, prev_trade_date, prev_close, close,
         (prev_close / close) / (prev_adj / adj_close) AS factor
  FROM rows
)
SELECT * FROM factors WHERE factor >= {SPLIT_RATIO_THRESHOLD} OR factor <= 1.0 / {SPLIT_RATIO_THRESHOLD}
"""
