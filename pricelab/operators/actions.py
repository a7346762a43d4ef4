"""How prices move around splits and dividends, compared with the benchmark index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.columns import sample_stddev
from pricelab.operators.adjusted import current_splits
from pricelab.sources.marketdata import current_dividends

REACH = 10  # rows before and after an event


def excess_moves(closes: DataFrame, instruments: DataFrame, index_levels: DataFrame) -> DataFrame:
    """(instrument_id, position, excess): log move of each row less that of its index.

    Rows without a row before, an index or positive levels on both dates are left out.
    """
    series = Window.partitionBy("instrument_id").orderBy("trade_date")
    rows = closes.select(
        "instrument_id", "trade_date", F.row_number().over(series).alias("position"),
        F.lag("trade_date").over(series).alias("from_date"),
        F.log(F.col("adjusted_close") / F.lag("adjusted_close").over(series)).alias("move"))
    levels = index_levels.filter("close > 0").select("index_code", "trade_date", F.log("close").alias("level"))
    before = levels.select("index_code", F.col("trade_date").alias("from_date"), F.col("level").alias("before"))
    return (rows.join(instruments.select("instrument_id", "index_code"), "instrument_id")
            .join(levels, ["index_code", "trade_date"]).join(before, ["index_code", "from_date"])
            .select("instrument_id", "position", (F.col("move") - F.col("level") + F.col("before")).alias("excess")))


def applied_events(closes: DataFrame, splits: DataFrame, dividends: DataFrame, instruments: DataFrame) -> DataFrame:
    """(instrument_id, action, row0): the splits and dividends that adjust at least one close.

    ``row0`` is the position of the first row on or after the ex-date. Events are
    sorted in among the rows, so each sees how many came before it.
    """
    paid = (current_dividends(dividends).filter("amount > 0")
            .join(instruments.select("instrument_id", "currency"), ["instrument_id", "currency"], "left_semi"))
    rows = (closes.select("instrument_id", "trade_date", "close")
            .unionByName(current_splits(splits).select(
                "instrument_id", F.col("ex_date").alias("trade_date"), F.lit("split").alias("action")), True)
            .unionByName(paid.select("instrument_id", F.col("ex_date").alias("trade_date"),
                                     F.lit("dividend").alias("action"), "amount"), True))
    instrument = Window.partitionBy("instrument_id")
    earlier = instrument.orderBy("trade_date", F.col("action").isNull())
    seen = rows.select(
        "*", F.count("close").over(earlier).alias("before"), F.last("close", True).over(earlier).alias("last_close"),
        F.max(F.when(F.col("action").isNull(), F.col("trade_date"))).over(instrument).alias("last_date"))
    return seen.filter("action IS NOT NULL AND before > 0 AND trade_date <= last_date "
                       "AND (action = 'split' OR amount < last_close)").select(
        "instrument_id", "action", (F.col("before") + 1).alias("row0"))


def study(events: DataFrame, moves: DataFrame, reach: int = REACH) -> DataFrame:
    """Mean excess move and its standard error by action and offset from the event's row."""
    spread = events.select("instrument_id", "action", "row0", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("offset"))
    found = spread.withColumn("position", (F.col("row0") + F.col("offset")).cast("int")).join(
        moves, ["instrument_id", "position"])
    return found.groupBy("action", "offset").agg(
        F.count("*").alias("n"), F.avg("excess").alias("mean_excess"),
        (sample_stddev("excess") / F.sqrt(F.count("*"))).alias("std_error"))


# Reference SQL (DuckDB dialect) over the table of adjusted closes.
ACTION_STUDY_SQL = """
WITH seq AS (
  SELECT *, row_number() OVER w AS pos, lag(adjusted_close) OVER w AS a1, lag(trade_date) OVER w AS d1
  FROM adjusted_closes WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
), levels AS (SELECT DISTINCT index_code, trade_date, close FROM index_levels WHERE close > 0 AND year(trade_date) > 1979),
announced AS (
  SELECT 'split' AS action, instrument_id, ex_date, arg_max(coalesce(ratio, 0), announced_at) AS value, NULL AS currency
  FROM splits GROUP BY ALL
  UNION ALL
  SELECT 'dividend', d.instrument_id, d.ex_date, coalesce(d.amount, 0), d.currency
  FROM (SELECT DISTINCT * FROM dividends) d
  WHERE d.announced_at = (SELECT max(announced_at) FROM dividends e
                          WHERE e.instrument_id = d.instrument_id AND e.ex_date = d.ex_date)
), events AS (
  SELECT e.*, (SELECT min(pos) FROM seq s WHERE s.instrument_id = e.instrument_id AND s.trade_date >= e.ex_date) AS row0
  FROM announced e LEFT JOIN instruments i ON i.instrument_id = e.instrument_id
  WHERE value > 0 AND (action = 'split' OR e.currency = i.currency)
), applied AS (
  SELECT e.* FROM events e JOIN seq s ON s.instrument_id = e.instrument_id AND s.pos = e.row0 - 1
  WHERE action = 'split' OR value < s.close
)
SELECT e.action, CAST(s.pos - e.row0 AS INTEGER) AS "offset", count(*) AS n,
       avg(ln(s.adjusted_close / s.a1) - ln(l.close / b.close)) AS mean_excess,
       stddev_samp(ln(s.adjusted_close / s.a1) - ln(l.close / b.close)) / sqrt(count(*)) AS std_error
FROM applied e JOIN seq s ON s.instrument_id = e.instrument_id AND abs(s.pos - e.row0) <= 10
JOIN instruments i ON i.instrument_id = s.instrument_id
JOIN levels l ON l.index_code = i.index_code AND l.trade_date = s.trade_date
JOIN levels b ON b.index_code = i.index_code AND b.trade_date = s.d1
GROUP BY 1, 2
"""
