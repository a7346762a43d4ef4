"""Market data: dividends, benchmark index levels and the symbol directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.columns import year_bounds

DIVIDEND_KEY = ["instrument_id", "ex_date"]
INDEX_KEY = ["index_code", "trade_date"]
INDEX_COLUMNS = INDEX_KEY + ["open", "high", "low", "close", "volume"]

# Index levels are kept for years after this one.
INDEX_FIRST_YEAR_AFTER = 1979


def current_dividends(dividends: DataFrame) -> DataFrame:
    """The current amount per instrument and ex-date: the latest announcement.

    A NULL or 0 amount in the latest announcement stands; an earlier
    announcement never replaces it.
    """
    latest = dividends.groupBy(*DIVIDEND_KEY).agg(
        F.max(F.struct("announced_at", "amount", "currency")).alias("rec"))
    return latest.select(*DIVIDEND_KEY, F.col("rec.amount").alias("amount"),
                         F.col("rec.currency").alias("currency"),
                         F.col("rec.announced_at").alias("announced_at"))


def dividend_calendar(dividends: DataFrame) -> DataFrame:
    """Every announcement with year and month of its ex-date, in calendar
    order per instrument. No filter and no deduplication."""
    return (dividends.select(
        "instrument_id",
        F.year("ex_date").alias("year"), F.month("ex_date").alias("month"),
        "ex_date", "amount", "announced_at")
        .orderBy("instrument_id", "year", "month", "ex_date", "announced_at"))


def index_rows(index_levels: DataFrame, after_year: int = INDEX_FIRST_YEAR_AFTER) -> DataFrame:
    """Index levels for years after ``after_year``, one row per index and day.

    Rows sharing index and day are copies, so any one of them stands for all.
    The year bound is a date range and reaches the scan as a pushed filter.
    """
    kept = index_levels.filter(year_bounds("trade_date", after=after_year))
    return (kept.groupBy(*INDEX_KEY)
            .agg(*[F.first(c).alias(c) for c in INDEX_COLUMNS[2:]]))


def normalised_symbol(symbol: str | Column = "symbol") -> Column:
    """Ticker without surrounding white space, upper-cased."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(F.regexp_replace(s, r"^\s+|\s+$", ""))


def symbol_directory(instruments: DataFrame) -> DataFrame:
    """Each normalised ticker with the instruments and exchanges carrying it.

    One group per ticker; its lists hold the instruments sharing that ticker,
    which a reused ticker keeps to a handful.
    """
    return (instruments.withColumn("symbol", normalised_symbol("symbol"))
            .groupBy("symbol")
            .agg(F.array_sort(F.collect_set("instrument_id")).alias("instrument_ids"),
                 F.array_sort(F.collect_set("exchange")).alias("exchanges"))
            .select("symbol", F.size("instrument_ids").cast("long").alias("n_instruments"),
                    "instrument_ids", "exchanges"))


LOAD_DIVIDENDS_SQL = """
SELECT instrument_id, ex_date, amount, currency, announced_at
FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, ex_date
                                   ORDER BY announced_at DESC) AS rn
      FROM dividends)
WHERE rn = 1
"""

DIVIDEND_CALENDAR_SQL = """
SELECT instrument_id, CAST(year(ex_date) AS INTEGER) AS year, CAST(month(ex_date) AS INTEGER) AS month,
       ex_date, amount, announced_at
FROM dividends
ORDER BY instrument_id, year, month, ex_date, announced_at
"""

INDEX_CTE = """
idx AS (SELECT DISTINCT index_code, trade_date, open, high, low, close, volume
        FROM index_levels WHERE year(trade_date) > 1979)"""

LOAD_INDEX_LEVELS_SQL = f"""
WITH {INDEX_CTE}
SELECT index_code, trade_date, open, high, low, close, volume FROM idx
"""

SYMBOL_DIRECTORY_SQL = r"""
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
       count(DISTINCT instrument_id) AS n_instruments,
       list_sort(list(DISTINCT instrument_id)) AS instrument_ids,
       list_sort(list(DISTINCT exchange)) AS exchanges
FROM instruments
GROUP BY 1
"""


def dividend_yield_profile(dividends: DataFrame, quotes: DataFrame,
                           instruments: DataFrame) -> DataFrame:
    """Yearly dividend per share over the yearly mean close, per instrument.

    Dividends are the current amount per ex-date (``current_dividends``),
    counted when positive and paid in the instrument's trading currency;
    years come from the ex-date. One row per instrument and year with quotes:
    n_dividends, dividends (0 when none), avg_close over non-NULL closes, and
    dividend_yield = dividends / avg_close (NULL unless avg_close > 0).
    """
    cur = instruments.select("instrument_id", F.col("currency").alias("trading_currency"))
    paid = (current_dividends(dividends).join(cur, "instrument_id")
            .filter((F.col("amount") > 0) & (F.col("currency") == F.col("trading_currency")))
            .groupBy("instrument_id", F.year("ex_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_dividends"), F.sum("amount").alias("dividends")))
    closes = (quotes.groupBy("instrument_id", F.year("trade_date").alias("year"))
              .agg(F.avg("close").alias("avg_close")))
    out = closes.join(paid, ["instrument_id", "year"], "left")
    return out.select(
        "instrument_id", "year",
        F.coalesce("n_dividends", F.lit(0).cast("long")).alias("n_dividends"),
        F.coalesce("dividends", F.lit(0.0)).alias("dividends"),
        "avg_close",
        F.when(F.col("avg_close") > 0,
               F.coalesce("dividends", F.lit(0.0)) / F.col("avg_close")).alias("dividend_yield"))


def _dividend_yield_sql() -> str:
    from pricelab.sources.feed import QUOTES_CTE

    return f"""
WITH {QUOTES_CTE},
current AS (
  SELECT instrument_id, ex_date, amount, currency
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, ex_date
                                     ORDER BY announced_at DESC) AS rn FROM dividends)
  WHERE rn = 1
),
paid AS (
  SELECT d.instrument_id, CAST(year(d.ex_date) AS INTEGER) AS year, count(*) AS n_dividends,
         sum(d.amount) AS dividends
  FROM current d JOIN instruments i ON i.instrument_id = d.instrument_id
  WHERE d.amount > 0 AND d.currency = i.currency
  GROUP BY 1, 2
),
closes AS (
  SELECT instrument_id, CAST(year(trade_date) AS INTEGER) AS year, avg(close) AS avg_close
  FROM quotes GROUP BY 1, 2
)
SELECT c.instrument_id, c.year, coalesce(p.n_dividends, 0) AS n_dividends,
       coalesce(p.dividends, 0) AS dividends, c.avg_close,
       CASE WHEN c.avg_close > 0 THEN coalesce(p.dividends, 0) / c.avg_close END AS dividend_yield
FROM closes c LEFT JOIN paid p ON p.instrument_id = c.instrument_id AND p.year = c.year
"""


DIVIDEND_YIELD_PROFILE_SQL = _dividend_yield_sql()
