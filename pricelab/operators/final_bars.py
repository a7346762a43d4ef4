"""Comparing the last intraday snapshot of a day with the exchange's end-of-day bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.sources.feed import KEY

VALUES = ["open", "high", "low", "close", "volume"]


def final_bars(bars: DataFrame, official_bars: DataFrame) -> DataFrame:
    """Each official bar beside the last snapshot taken at or after its session end.

    Columns: instrument_id, trade_date, ``official`` and ``snapshot`` (structs of
    the bar's values; snapshot is NULL where there is none). The latest published
    bar of a day is the official one.
    """
    official = official_bars.groupBy(*KEY).agg(
        F.max_by(F.struct("session_end", *VALUES), "published_at").alias("official"))
    snapshots = (bars.filter("source = 'intraday'").select(*KEY, *VALUES, "as_of")
                 .join(official.select(*KEY, "official.session_end"), KEY)
                 .filter("as_of >= session_end")
                 .groupBy(*KEY).agg(F.max_by(F.struct("as_of", *VALUES), "as_of").alias("snapshot")))
    return official.join(snapshots, KEY, "left")


def differs(*values: str):
    """Whether any of the values is not the same in both bars; NULL equals NULL."""
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"official.{v}").eqNullSafe(F.col(f"snapshot.{v}"))
    return F.col("snapshot").isNotNull() & ~same


def yearly_differences(compared: DataFrame) -> DataFrame:
    """Per instrument and year: official and compared days, and on how many the bars differ."""
    return (compared.groupBy("instrument_id", F.year("trade_date").alias("year"))
            .agg(F.count("*").alias("official_days"), F.count("snapshot").alias("compared_days"),
                 F.count_if(differs("close")).alias("close_differs"),
                 F.count_if(differs("volume")).alias("volume_differs"),
                 F.count_if(differs(*VALUES)).alias("differing_days"))
            .withColumn("differing_share", F.try_divide("differing_days", "compared_days")))


# Reference SQL (DuckDB dialect).
FINAL_BAR_DIFFERENCES_SQL = """
WITH official AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date
                                              ORDER BY published_at DESC) AS rn FROM official_bars)
  WHERE rn = 1
),
snapshot AS (
  SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY b.instrument_id, b.trade_date
                                                ORDER BY b.as_of DESC) AS rn
                 FROM daily_bars b JOIN official o
                   ON o.instrument_id = b.instrument_id AND o.trade_date = b.trade_date
                 WHERE b.source = 'intraday' AND b.as_of >= o.session_end)
  WHERE rn = 1
),
compared AS (
  SELECT o.instrument_id, o.trade_date, s.as_of IS NOT NULL AS found,
         o.close IS DISTINCT FROM s.close AS close_differs, o.volume IS DISTINCT FROM s.volume AS volume_differs,
         (o.open, o.high, o.low) IS DISTINCT FROM (s.open, s.high, s.low) AS others_differ
  FROM official o LEFT JOIN snapshot s ON s.instrument_id = o.instrument_id AND s.trade_date = o.trade_date
)
SELECT instrument_id, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS official_days,
       count(*) FILTER (found) AS compared_days,
       count(*) FILTER (found AND close_differs) AS close_differs,
       count(*) FILTER (found AND volume_differs) AS volume_differs,
       count(*) FILTER (found AND (close_differs OR volume_differs OR others_differ)) AS differing_days,
       count(*) FILTER (found AND (close_differs OR volume_differs OR others_differ))
         / nullif(count(*) FILTER (found), 0) AS differing_share
FROM compared GROUP BY ALL
"""
