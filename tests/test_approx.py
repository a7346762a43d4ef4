"""Approximate quartile jobs return observed values within the stated rank error."""

import math

import numpy as np
import pytest

from pricelab.operators.series import CHANGES_CTE
from pricelab.plans import jobs
from pricelab.sources.feed import QUOTES_CTE
from tests.frames import duck_connection

CASES = [
    (jobs.approx_quartiles_job, f"WITH {QUOTES_CTE} SELECT instrument_id, close AS v FROM quotes "
                                "WHERE close IS NOT NULL", ["instrument_id"]),
    (jobs.approx_change_quartiles_job, f"WITH {CHANGES_CTE} SELECT instrument_id, year, "
                                       "price_change AS v FROM changes WHERE price_change IS NOT NULL",
     ["instrument_id", "year"]),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,values_sql,key", CASES, ids=["close", "price_change"])
def test_rank_error(spark, data_root, table_set, job, values_sql, key):
    data_dir = f"{data_root}/{table_set}"
    got = job(spark, data_dir).toPandas()
    values = duck_connection(data_dir).execute(values_sql).df()
    groups = {k if isinstance(k, tuple) else (k,): np.sort(g["v"].to_numpy())
              for k, g in values.groupby(key)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        srt = groups[tuple(getattr(row, c) for c in key)]
        n = len(srt)
        assert row.n == n
        for p, val in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = np.nonzero(srt == val)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - math.ceil(p * n))) <= max(1, 0.01 * n)
