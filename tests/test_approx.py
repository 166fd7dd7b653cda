"""Approximate aggregates checked against exact answers computed in DuckDB."""

import pytest

from bazaar.plans import reports
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_customers_within_tolerance(spark, sf):
    folder = data_dir(sf)
    got = {r.venue_id: (r.customers, r.orders) for r in reports.distinct_customers_approx(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT venue_id, count(DISTINCT user_id), count(DISTINCT order_id) FROM food_orders GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for venue, users, orders in exact:
        approx, n = got[venue]
        assert n == orders
        assert abs(approx - users) <= max(2, 0.05 * users)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_bound(spark, sf):
    folder = data_dir(sf)
    got = {r.venue_id: r for r in reports.order_value_quantiles(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT venue_id, list(total_amount ORDER BY total_amount) FROM "
        "(SELECT DISTINCT ON (order_id) * FROM food_orders WHERE payment_status = 'paid') GROUP BY 1"
    ).fetchall()
    assert len(got) == len(rows)
    for venue, values in rows:
        r = got[venue]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1 / n
