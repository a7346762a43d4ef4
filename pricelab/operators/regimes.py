"""Calm and turbulent stretches of a series: where the variance of its moves changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MOVES = 20
FLOOR = 1e-8  # added to a variance, so that stretches without moves have a cost too
TIE = 1e-9
REGIMES_SCHEMA = "instrument_id long, start_date date, end_date date, n_moves long, volatility double"


def cut_moves(moves: np.ndarray, least: int = LEAST_MOVES) -> list[int]:
    """Ends of the regimes that cost least in total.

    A regime of m moves costs m ln(FLOOR + their mean square), and 3 ln(n) for
    being one more of all n moves. Of equal divisions the one with the fewest
    regimes counts, then the one with the earliest cut where they differ.

    The best division up to each move builds on shorter ones. A start that a later
    one beats by then can never be better again, so few starts remain to be compared.
    """
    n = moves.size
    if n < least:
        return []
    squares = np.concatenate([[0.0], np.cumsum(moves * moves)])
    extra = 3 * np.log(n)
    cost, count = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    before = np.zeros(n + 1, np.int64)
    cost[0] = 0

    def cuts(end: int) -> list[int]:
        out = []
        while end:
            out.append(end)
            end = int(before[end])
        return out[::-1]

    starts, expires = np.zeros(1, np.int64), np.full(1, n + 1)
    for end in range(least, n + 1):
        if end > least and np.isfinite(cost[end - least]):
            starts, expires = np.append(starts, end - least), np.append(expires, n + 1)
        stays = expires > end
        if not stays.all():
            starts, expires = starts[stays], expires[stays]
        size = end - starts
        total = cost[starts] + size * np.log(FLOOR + (squares[end] - squares[starts]) / size)
        best = total.min()
        ties = starts[total <= best + TIE]
        start = min(ties, key=lambda s: (count[s], cuts(s))) if ties.size > 1 else ties[0]
        cost[end], count[end], before[end] = best + extra, count[start] + 1, start
        # From ``end + least`` on, cutting at ``end`` is at least as good as these starts.
        beaten = (total > cost[end] + TIE) & (expires > n)
        expires[beaten] = end + least
    return cuts(n)


def volatility_regimes(closes: DataFrame) -> DataFrame:
    """Regimes of every instrument's adjusted closes, with the root mean square of their moves.

    A series has at most one close a trading day, so one task can hold it. Series
    with fewer than 20 moves have no rows. Each series is cut up in the task that has
    its closes; adjusted closes come spread by instrument, over more tasks the larger
    the feed is, and from the latest day back.
    """
    series = Window.partitionBy("instrument_id").orderBy(F.desc("trade_date"))
    moves = closes.select("instrument_id", "trade_date", F.log(
        F.col("adjusted_close") / F.lead("adjusted_close").over(series)).alias("move")).filter("move IS NOT NULL")
    packed = moves.groupBy("instrument_id").agg(F.sort_array(F.collect_list(F.struct("trade_date", "move"))).alias("m"))
    packed = packed.filter(F.size("m") >= LEAST_MOVES).select("instrument_id", "m.trade_date", "m.move")

    def regimes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for instrument, dates, own in batch.itertuples(index=False):
                ends = cut_moves(np.asarray(own))
                rows += [(instrument, dates[a], dates[b - 1], b - a, float(np.sqrt(np.mean(np.square(own[a:b])))))
                         for a, b in zip([0, *ends], ends)]
            yield pd.DataFrame(rows, columns=["instrument_id", "start_date", "end_date", "n_moves", "volatility"])

    return packed.mapInPandas(regimes, REGIMES_SCHEMA)
