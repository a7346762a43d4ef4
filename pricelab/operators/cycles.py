"""Bull and bear markets of benchmark indexes, and instruments' returns through them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FALL, RISE = 0.8, 1.2  # of a phase's extreme, from which on the market has turned
PHASES_SCHEMA = ("index_code string, phase string, start_date date, end_date date, is_open boolean, "
                 "index_return double")


def turning_points(closes: list[float]) -> Iterator[tuple[str, int, int, bool]]:
    """(phase, start, end, is_open) of each phase of a series, as positions.

    The first phase is a bull market. It ends at its high once a later close is at
    most 0.8 times that; a bear market ends at its low once a later close is at least
    1.2 times that. Of equal extremes the earliest counts. The next phase starts
    where the last one ended, and the one under way ends with the series.
    """
    phase, start, extreme = "bull", 0, 0
    for i, close in enumerate(closes):
        turned = close <= FALL * closes[extreme] if phase == "bull" else close >= RISE * closes[extreme]
        if turned:
            yield phase, start, extreme, False
            phase, start, extreme = "bear" if phase == "bull" else "bull", extreme, i
        elif close > closes[extreme] if phase == "bull" else close < closes[extreme]:
            extreme = i
    if closes:
        yield phase, start, len(closes) - 1, True


def market_phases(index_levels: DataFrame) -> DataFrame:
    """Phases of every index over its days with a positive close.

    An index has at most one level a trading day, so its series fits one task.
    """

    def phases(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", ignore_index=True)
        dates, closes = rows["trade_date"], rows["close"].tolist()
        return pd.DataFrame(
            [(rows["index_code"][0], phase, dates[a], dates[b], is_open, closes[b] / closes[a] - 1)
             for phase, a, b, is_open in turning_points(closes)],
            columns=["index_code", "phase", "start_date", "end_date", "is_open", "index_return"])

    return (index_levels.filter("close > 0").select("index_code", "trade_date", "close")
            .groupBy("index_code").applyInPandas(phases, PHASES_SCHEMA))


def phase_returns(closes: DataFrame, instruments: DataFrame, phases: DataFrame) -> DataFrame:
    """Return of each instrument through each phase of its index, from adjusted closes.

    Both ends of a phase belong to it. An instrument needs two rows in a phase.
    """
    coded = closes.select("instrument_id", "trade_date", "adjusted_close").join(
        instruments.select("instrument_id", "index_code"), "instrument_id")
    within = coded.join(phases, "index_code").filter(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    first, last = (by("adjusted_close", "trade_date") for by in (F.min_by, F.max_by))
    return (within.groupBy("instrument_id", "start_date", "end_date", "index_code", "phase", "is_open", "index_return")
            .agg((last / first - 1).alias("instrument_return"), F.count("*").alias("rows"))
            .filter("rows >= 2").drop("rows"))


# Reference SQL (DuckDB dialect): the returns, given the phases.
PHASE_RETURNS_SQL = """
SELECT a.instrument_id, p.start_date, p.end_date, p.index_code, p.phase, p.is_open, p.index_return,
       arg_max(a.adjusted_close, a.trade_date) / arg_min(a.adjusted_close, a.trade_date) - 1 AS instrument_return
FROM adjusted_closes a JOIN instruments i ON i.instrument_id = a.instrument_id
JOIN market_phases p ON p.index_code = i.index_code AND a.trade_date BETWEEN p.start_date AND p.end_date
GROUP BY ALL HAVING count(*) >= 2
"""
