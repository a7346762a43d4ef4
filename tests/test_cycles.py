import random

from pricelab.operators import cycles
from pricelab.plans import jobs
from tests.frames import duck_connection, frames_match


def plain_phases(closes):
    """Each phase by looking at all of it again for every later close."""
    found, start, bull, seen = [], 0, True, 0
    while True:
        for j in range(seen, len(closes)):
            part = closes[start:j]
            if not part:
                continue
            top = max(part) if bull else min(part)
            if closes[j] <= 0.8 * top if bull else closes[j] >= 1.2 * top:
                end = start + part.index(top)
                found.append(("bull" if bull else "bear", start, end, False))
                start, bull, seen = end, not bull, j + 1
                break
        else:
            return found + [("bull" if bull else "bear", start, len(closes) - 1, True)]


def test_phases_equal_plain_scan():
    rng = random.Random(4)
    for _ in range(400):
        closes = [100.0]
        for _ in range(rng.randrange(60)):
            closes.append(closes[-1] * rng.choice([0.8, 0.9, 1.0, 1.0, 1.1, 1.2, 1.25]))
        assert list(cycles.turning_points(closes)) == plain_phases(closes)
    assert list(cycles.turning_points([])) == []
    assert list(cycles.turning_points([5.0, 4.0])) == [("bull", 0, 0, False), ("bear", 0, 1, True)]


def test_returns_equal_reference_sql(spark, data_root):
    for table_set in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{table_set}"
        got = jobs.market_cycle_returns_job(spark, data_dir).toPandas()
        con = duck_connection(data_dir)
        con.register("market_phases", cycles.market_phases(jobs.index_rows(spark, data_dir)).toPandas())
        con.register("adjusted_closes", jobs.adjusted_close_series_job(spark, data_dir).toPandas())
        ok, message = frames_match(got, con.execute(cycles.PHASE_RETURNS_SQL).df())
        assert ok and len(got), message
