"""Variance regimes, sector quantiles and moves around corporate actions, against plain versions."""

import itertools
import math

import numpy as np
import pytest

from pricelab.operators import actions, regimes, risk
from pricelab.plans import jobs
from tests.frames import duck_connection, frames_match


def total_cost(moves, ends):
    return sum((b - a) * math.log(1e-8 + np.mean(moves[a:b] ** 2)) + 3 * math.log(len(moves)) for a, b in zip([0, *ends], ends))


def test_cuts_equal_all_divisions_tried():
    rng = np.random.default_rng(8)
    for trial in range(150):
        moves = rng.normal(size=14) * np.repeat(rng.choice([1e-3, 1, 50], 7), 2)
        if trial % 10 == 0:
            moves[:] = 0
        divisions = [[*inner, 14] for k in range(5) for inner in itertools.combinations(range(1, 14), k)
                     if min(np.diff([0, *inner, 14])) >= 3]
        best = min(divisions, key=lambda ends: (round(total_cost(moves, ends), 8), len(ends), ends))
        assert regimes.cut_moves(moves, 3) == best
    assert regimes.cut_moves(np.ones(2), 3) == []


def test_dropping_starts_changes_no_cut():
    rng = np.random.default_rng(9)
    moves = rng.normal(size=700) * np.repeat(rng.choice([0.01, 0.02, 0.05], 14), 50)
    cost, before = [0.0] + [math.inf] * 700, [0] * 701
    squares = np.concatenate([[0], np.cumsum(moves ** 2)])
    for end in range(20, 701):
        for start in range(end - 19):
            c = cost[start] + (end - start) * math.log(1e-8 + (squares[end] - squares[start]) / (end - start)) + 3 * math.log(700)
            if c < cost[end]:
                cost[end], before[end] = c, start
    ends, end = [], 700
    while end:
        ends.append(end)
        end = before[end]
    assert len(ends) > 3 and regimes.cut_moves(moves) == ends[::-1]


def test_regimes_cover_all_moves(spark, data_root):
    closes = jobs.adjusted_close_series_job(spark, f"{data_root}/odd").toPandas()
    got = jobs.volatility_regimes_job(spark, f"{data_root}/odd").toPandas()
    rows = closes.groupby("instrument_id").size()
    assert got.groupby("instrument_id").n_moves.sum().to_dict() == (rows[rows > 20] - 1).to_dict()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantiles_are_moves_of_the_right_rank(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    con = duck_connection(data_dir)
    con.register("closes", jobs.adjusted_close_series_job(spark, data_dir).toPandas())
    moves = con.execute("""
        SELECT sector, year(trade_date) AS year, move FROM (
          SELECT *, adjusted_close / lag(adjusted_close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS move
          FROM closes) LEFT JOIN instruments USING (instrument_id) WHERE move IS NOT NULL""").fetchall()
    groups = {}
    for sector, year, move in moves:
        groups.setdefault((sector, year), []).append(move)
        groups.setdefault((sector, None), []).append(move)
    rows = jobs.sector_risk_quantiles_job(spark, data_dir).collect()
    assert {(r.sector, r.year) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        own = np.sort(groups[r.sector, r.year])
        assert r.n == own.size
        for name, p in risk.QUANTILES.items():
            low, high = np.searchsorted(own, r[name] - 1e-12) + 1, np.searchsorted(own, r[name] + 1e-12, "right")
            assert low <= high
            wanted = math.ceil(p * own.size)
            assert max(low - wanted, wanted - high, 0) <= max(1, 0.005 * own.size)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_action_study_equals_reference_sql(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    con = duck_connection(data_dir)
    con.register("adjusted_closes", jobs.adjusted_close_series_job(spark, data_dir).toPandas())
    got = jobs.corporate_action_study_job(spark, data_dir).toPandas()
    ok, message = frames_match(got, con.execute(actions.ACTION_STUDY_SQL).df())
    assert ok and len(got), message
