"""Units on their way and waiting calls against SQL."""

import math

from emberlens.plans import response
from tests.compare import duck


def test_waiting_shares_match_duckdb(spark, sf001):
    found = {(r.neighborhood, r.wait_s): tuple(r)[2:] for r in response.arrival_wait_curve(spark, sf001).collect()}
    rows = duck(sf001, response.ARRIVAL_WAIT_CURVE_SQL).itertuples(index=False, name=None)
    expected = {(None if n != n else n, wait): rest for n, wait, *rest in rows}
    assert found.keys() == expected.keys() and len(found) > 1_000
    for key, (waiting, arrived, share) in expected.items():
        assert found[key][:2] == (waiting, arrived) and math.isclose(found[key][2], share, rel_tol=1e-9, abs_tol=1e-12)
