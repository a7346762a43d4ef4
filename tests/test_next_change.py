"""The next-change model against plain least squares, and a planted relation."""

import datetime as dt

import numpy as np
import pytest

from pricelab.operators import next_change
from pricelab.plans import jobs


def plain_model(data_dir, jobs_, spark, target):
    """Feature rows and fit of one target by loops over collected tables."""
    def collect(df, *cols):
        return [tuple(r) for r in df.select(*cols).collect()]

    closes = {}
    for i, day, adjusted in collect(jobs_.adjusted_close_series_job(spark, data_dir), "instrument_id", "trade_date", "adjusted_close"):
        closes.setdefault(i, []).append((day, adjusted))
    volumes = {(i, day): v for i, day, v in collect(jobs_.change_rows(spark, data_dir), "instrument_id", "trade_date", "volume")}
    levels = {(c, day): x for c, day, x in collect(jobs_.index_rows(spark, data_dir), "index_code", "trade_date", "close")}
    instruments = dict(collect(jobs_.read_table(spark, data_dir, "instruments"), "instrument_id", "index_code"))
    peers = {p for t, p in collect(jobs_.read_table(spark, data_dir, "peer_links"), "target_id", "peer_id")
             if t == target and p != t and p in instruments}

    def ratio(a, b):
        return np.log10(a / b) if a and b and a > 0 and b > 0 else None

    changes = {}
    for p in peers:
        own = sorted(closes.get(p, []))
        for (before, b), (day, a) in zip(own, own[4:]):
            if ratio(a, b) is not None:
                changes.setdefault(day, []).append(ratio(a, b))
    own, rows = sorted(closes.get(target, [])), []
    for t in range(4, len(own) - 4):
        (before, b), (day, a), (_, later) = own[t - 4], own[t], own[t + 4]
        code = instruments.get(target)
        row = [ratio(a, b), ratio(volumes.get((target, day)), volumes.get((target, before))),
               ratio(levels.get((code, day)), levels.get((code, before))),
               np.mean(changes[day]) if day in changes else None, ratio(later, a)]
        if None not in row:
            rows.append((t, *row))
    first = len(rows) * 4 // 5
    test = np.array(rows[first:])
    train = np.array([r for r in rows[:first] if r[0] + 4 <= test[0, 0]])
    fit, _, rank, _ = np.linalg.lstsq(np.c_[np.ones(len(train)), train[:, 1:5]], train[:, 5], rcond=None)
    assert rank == 5
    errors = np.c_[np.ones(len(test)), test[:, 1:5]] @ fit - test[:, 5]
    return len(train), len(test), fit, (errors ** 2).mean(), (test[:, 5] ** 2).mean()


def test_model_equals_plain_least_squares(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = jobs.next_change_model_job(spark, data_dir).collect()
    fitted = [r for r in rows if r.intercept is not None]
    assert len({r.target_id for r in rows}) == len(rows) and fitted
    for row in fitted:
        n_train, n_test, fit, mse, zero_mse = plain_model(data_dir, jobs, spark, row.target_id)
        assert (row.n_train, row.n_test) == (n_train, n_test)
        assert row[3:8] == pytest.approx(fit, rel=1e-6, abs=1e-9)
        assert (row.mse, row.zero_mse) == pytest.approx((mse, zero_mse), rel=1e-6)


COLUMNS = "target_id long, trade_date date, position int, price double, volume double, index double, peers double, label double"


def feature_rows(target, features, labels):
    day = dt.date(2020, 1, 1)
    return [(target, day + dt.timedelta(i), i + 1, *map(float, x), float(y)) for i, (x, y) in enumerate(zip(features, labels))]


def test_planted_relation_is_found_and_odd_targets_get_nulls(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(100, 4))
    y = 0.5 + x @ [1, -2, 3, 4]
    flat = np.c_[x[:, :3], np.full(100, 0.1)]
    rows = (feature_rows(1, x, y) + feature_rows(2, flat, y) + feature_rows(3, np.c_[x[:, :3], x[:, 0] * 2], y)
            + feature_rows(4, x[:3], y[:3]) + feature_rows(5, x[:1], y[:1]))
    table = spark.createDataFrame(rows, COLUMNS)
    targets = spark.createDataFrame([(i,) for i in range(1, 7)], "target_id long")
    got = {r.target_id: r for r in next_change.fit_by_target(targets, table).collect()}
    assert got[1][3:8] == pytest.approx([0.5, 1, -2, 3, 4]) and got[1].mse == pytest.approx(0, abs=1e-20)
    assert (got[1].n_train, got[1].n_test) == (77, 20)
    for i in (2, 3, 4, 5):
        assert got[i].intercept is None and got[i].mse is None and got[i].zero_mse > 0
    assert tuple(got[6]) == (6, 0, 0, *[None] * 7)


def test_index_levels_are_not_sent_whole_to_every_task(spark):
    closes = spark.createDataFrame([], "instrument_id long, trade_date date, adjusted_close double, volume long")
    members = spark.createDataFrame([], "target_id long, role string, member_id long, index_code string")
    levels = spark.createDataFrame([], "index_code string, trade_date date, close double")
    plan = next_change.change_features(closes, members, levels)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "[index_code" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_no_training_label_reaches_past_the_first_test_row(spark):
    table = spark.createDataFrame(feature_rows(1, np.ones((52, 4)), np.ones(52)), COLUMNS)
    rows = next_change.split_with_gap(table).collect()
    first = min(r.position for r in rows if r.part == "test")
    assert first == 42
    assert {r.position for r in rows if r.part == "train"} == set(range(1, first - 3))
