import numpy as np
import pytest

from pricelab.operators import shapes
from pricelab.plans import jobs


def plain_matches(series, targets):
    """By comparing each target with one stretch after another."""
    def shape(values):
        spread = np.std(values)
        return None if min(values) == max(values) else (np.array(values) - np.mean(values)) / spread

    for target in targets:
        dates, closes = series[target]
        latest = shape(closes[-20:]) if len(closes) >= 20 else None
        if latest is None:
            continue
        found = []
        for match, (days, values) in series.items():
            best = None
            for i in range(len(values) - 24):
                if days[i + 24] > dates[-1] or (match == target and i + 19 >= len(values) - 20):
                    continue
                other = shape(values[i:i + 20])
                if other is not None:
                    apart = np.sqrt(((latest - other) ** 2).sum())
                    if best is None or apart < best[0] - 1e-9:
                        best = apart, match, days[i], days[i + 19], values[i + 24] / values[i + 19] - 1
            if best:
                found.append(best)
        for rank, (apart, match, start, end, later) in enumerate(sorted(found)[:10], 1):
            yield target, rank, match, start, end, apart, later


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [1, 4096])
def test_matches_equal_plain_search(spark, data_root, monkeypatch, table_set, block):
    monkeypatch.setattr(shapes, "TARGETS_AT_ONCE", block)
    data_dir = f"{data_root}/{table_set}"
    got = sorted(tuple(r) for r in jobs.similar_price_shapes_job(spark, data_dir).collect())
    packed = spark.read.parquet(jobs.table_location(spark, "adjusted_series")).collect()
    series = {r.instrument_id: (r.dates, r.closes) for r in packed}
    links = {r.target_id for r in jobs.read_table(spark, data_dir, "peer_links").collect()}
    expected = sorted(plain_matches(series, links & set(series)))
    assert [g[:5] for g in got] == [e[:5] for e in expected] and got
    assert [g[5:] for g in got] == [pytest.approx(e[5:], rel=1e-6, abs=1e-9) for e in expected]
