"""The raw end-of-day feed: bars of record, validation and feed statistics.

A feed row is one delivered version of a bar. The bar of record of an
(instrument_id, trade_date) pair is the version with the greatest ``as_of``;
rows that share instrument, day and ``as_of`` are identical copies.

Neither that version nor the count of distinct deliveries depends on the order
of the rows or on repeats, so the same reduction serves a full rebuild and a
table that grows by batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.functions.columns import is_weekend
from pricelab.sources.batches import read_batches, write_batch
from pricelab.sources.tables import DAILY_BARS_SCHEMA, spread

KEY = ["instrument_id", "trade_date"]
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "source"]
QUOTE_COLUMNS = KEY + BAR_VALUES + ["as_of", "versions"]

# Seconds after midnight UTC of the trade date from which a delivery is late.
LATE_AFTER_SECONDS = 172_800


def is_valid_record(trade_date: str = "trade_date", close: str = "close") -> Column:
    """Validation of a bar of record: no weekend stamp and no negative close.

    A NULL or zero close passes; jobs that need a price drop it later.
    """
    negative = F.coalesce(F.col(close) < 0, F.lit(False))
    return ~is_weekend(trade_date) & ~negative


def together_by_day(bars: DataFrame) -> DataFrame:
    """Feed rows with all deliveries of a bar in one partition.

    Counting distinct deliveries would otherwise shuffle the feed twice, and the
    groups that a task holds would grow with the feed. Jobs that only sum up bars
    are better off without, as they can aggregate first.
    """
    return spread(bars, *KEY)


def latest_versions(bars: DataFrame) -> DataFrame:
    """The latest delivered version per (instrument_id, trade_date), with its ``versions``.

    ``max_by`` takes each value from the latest delivery; copies of a delivery
    are identical. Each value is its own aggregate, so a job that reads only some
    lets the optimizer prune the others from the scan and the shuffle. Distinct
    deliveries are counted, not gathered, so a day that was delivered many times
    takes no more memory than any other.
    """
    return (bars.groupBy(*KEY)
            .agg(*[F.max_by(c, "as_of").alias(c) for c in BAR_VALUES],
                 F.max("as_of").alias("as_of"),
                 F.count_distinct("as_of").alias("versions")))


def latest_rows(bars: DataFrame) -> DataFrame:
    """What ``latest_versions`` returns, for jobs that need all columns.

    Aggregates of text are slow, as Spark cannot keep them in a hash table. Sorting
    the rows and taking each bar's last one moves no value more than once.
    """
    bar = Window.partitionBy(*KEY).orderBy("as_of")
    return (together_by_day(bars)
            .withColumn("versions", F.dense_rank().over(bar).cast("long"))
            .withColumn("next_as_of", F.lead("as_of").over(bar))
            .filter("next_as_of IS NULL").select(QUOTE_COLUMNS))


def build_quotes(bars: DataFrame) -> DataFrame:
    """One validated bar of record per instrument and trading day.

    Columns: instrument_id, trade_date, open, high, low, close, adj_close,
    volume, source, as_of, versions. A pair whose latest version is rejected
    (weekend stamp or negative close) has no row; an older version never
    stands in for it.
    """
    return latest_versions(bars).filter(is_valid_record())


def rejected_quotes(bars: DataFrame) -> DataFrame:
    """The latest versions that ``build_quotes`` leaves out, for inspection."""
    return latest_versions(bars).filter(~is_valid_record())


def daily_totals(bars: DataFrame) -> DataFrame:
    """Sum close and volume per instrument and day over every feed row.

    Repeats, amendments and intraday snapshots all add up, as in a per-date
    ``GROUP BY`` over stacked sources; this is not a deduplication.
    """
    return (bars.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("close").alias("sum_close"),
                 F.sum("volume").alias("sum_volume")))


def feed_quality_counts(bars: DataFrame) -> DataFrame:
    """Per instrument: repeats, amendments, late deliveries and bad values.

    Three aggregation levels: per delivery, per (instrument, day) and per
    instrument; the first two share one shuffle.
    """
    late = (F.unix_seconds(F.col("as_of"))
            - F.unix_date(F.col("trade_date")).cast("long") * 86_400) >= LATE_AFTER_SECONDS
    deliveries = together_by_day(bars).groupBy(*KEY, "as_of").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("close").alias("close"))
    days = (deliveries.groupBy(*KEY)
            .agg(F.sum("copies").alias("raw_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max_by("close", "as_of").alias("record_close"))
            .withColumn("weekend", is_weekend("trade_date")))
    record_close = F.col("record_close")

    def flag(cond: Column) -> Column:
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return (days.groupBy("instrument_id")
            .agg(F.sum("raw_rows").alias("raw_rows"),
                 F.sum("distinct_rows").cast("long").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("days"),
                 flag(F.col("distinct_rows") >= 2).alias("amended_days"),
                 F.sum("late_rows").cast("long").alias("late_rows"),
                 flag(F.col("weekend")).alias("weekend_days"),
                 flag(record_close.isNull()).alias("null_close_days"),
                 flag(record_close == 0).alias("zero_close_days"),
                 flag(record_close < 0).alias("negative_close_days")))


# Reference SQL (DuckDB dialect) for the bar of record, used as the common
# first step of the statements below and in other modules.
QUOTES_CTE = """
quotes AS (
  SELECT r.instrument_id, r.trade_date, r.open, r.high, r.low, r.close, r.adj_close,
         r.volume, r.source, r.as_of, v.versions
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date
                                     ORDER BY as_of DESC) AS rn
        FROM daily_bars) r
  JOIN (SELECT instrument_id, trade_date, count(DISTINCT as_of) AS versions
        FROM daily_bars GROUP BY instrument_id, trade_date) v
    ON r.instrument_id = v.instrument_id AND r.trade_date = v.trade_date
  WHERE r.rn = 1 AND isodow(r.trade_date) < 6 AND NOT coalesce(r.close < 0, false)
)"""

BUILD_QUOTES_SQL = f"""
WITH {QUOTES_CTE}
SELECT instrument_id, trade_date, open, high, low, close, adj_close, volume, source, as_of, versions
FROM quotes
"""

DAILY_TOTALS_SQL = """
SELECT instrument_id, trade_date, count(*) AS n_rows,
       sum(close) AS sum_close, CAST(sum(volume) AS BIGINT) AS sum_volume
FROM daily_bars
GROUP BY instrument_id, trade_date
"""

FEED_QUALITY_COUNTS_SQL = """
WITH grouped AS (
  SELECT instrument_id, trade_date, as_of, count(*) AS copies, any_value(close) AS close,
         (epoch(as_of) - epoch(CAST(trade_date AS TIMESTAMP))) >= 172800 AS late
  FROM daily_bars GROUP BY instrument_id, trade_date, as_of
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY as_of DESC) AS rn
  FROM grouped
), days AS (
  SELECT instrument_id, trade_date, sum(copies) AS raw_rows, count(*) AS distinct_rows,
         sum(CASE WHEN late THEN 1 ELSE 0 END) AS late_rows,
         max(CASE WHEN rn = 1 AND close IS NULL THEN 1 ELSE 0 END) AS rec_null,
         max(CASE WHEN rn = 1 AND close = 0 THEN 1 ELSE 0 END) AS rec_zero,
         max(CASE WHEN rn = 1 AND close < 0 THEN 1 ELSE 0 END) AS rec_negative,
         isodow(trade_date) >= 6 AS weekend
  FROM versions GROUP BY instrument_id, trade_date
)
SELECT instrument_id,
       CAST(sum(raw_rows) AS BIGINT) AS raw_rows,
       CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       count(*) AS days,
       CAST(sum(CASE WHEN distinct_rows >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS amended_days,
       CAST(sum(late_rows) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN weekend THEN 1 ELSE 0 END) AS BIGINT) AS weekend_days,
       CAST(sum(rec_null) AS BIGINT) AS null_close_days,
       CAST(sum(rec_zero) AS BIGINT) AS zero_close_days,
       CAST(sum(rec_negative) AS BIGINT) AS negative_close_days
FROM days GROUP BY instrument_id
"""


def write_feed_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of raw feed rows, without its repeats, to the table at ``path``.

    Repeats are copies, so they meet in the same range of days and instruments. As a
    range holds few years, the rows are written where they are.
    """
    columns = [field.name for field in DAILY_BARS_SCHEMA]
    ranges = rows.select(columns).repartitionByRange("trade_date", "instrument_id")
    write_batch(ranges.distinct(), path, batch_id, "trade_date", gathered=True)


def delivered_rows(spark: SparkSession, path: str, min_year: int | None = None) -> DataFrame:
    """Feed rows of all batches at ``path``, optionally only from ``min_year`` on."""
    return read_batches(spark, path, DAILY_BARS_SCHEMA, min_year).drop("batch")
