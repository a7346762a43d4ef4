"""Risk quantiles of price moves by sector, from summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a summary; ranks are then right to about a fifth of a percent.
SUMMARY_SIZE = 2000
QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


def monthly_summaries(closes: DataFrame, instruments: DataFrame) -> DataFrame:
    """(sector, year, month, n, summary): one mergeable summary of daily moves each.

    A move is the relative change of the adjusted close between consecutive rows.
    Instruments that are not in ``instruments`` belong to the sector null.
    """
    series = Window.partitionBy("instrument_id").orderBy("trade_date")
    moves = closes.select("instrument_id", "trade_date", (
        F.col("adjusted_close") / F.lag("adjusted_close").over(series) - 1).alias("move")).filter("move IS NOT NULL")
    return (moves.join(instruments.select("instrument_id", "sector"), "instrument_id", "left")
            .groupBy("sector", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("move", SUMMARY_SIZE).alias("summary")))


def risk_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of each sector and year, and of each sector over all years (year null)."""
    def merged(year):
        return summaries.groupBy("sector", year.alias("year")).agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))

    return merged(F.col("year")).unionByName(merged(F.lit(None).cast("int"))).select(
        "sector", "year", "n", *(F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name)
                                 for name, p in QUANTILES.items()))
