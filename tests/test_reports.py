import pytest

from bazaar.plans import reports as R
from tests.compare import assert_same, duck

CASES = [
    (R.revenue_by_vendor, R.REVENUE_BY_VENDOR_SQL),
    (R.vendor_sales_summary, R.VENDOR_SALES_SUMMARY_SQL),
    (R.vendor_venue_counts, R.VENDOR_VENUE_COUNTS_SQL),
    (R.platform_stats, R.PLATFORM_STATS_SQL),
    (R.food_dashboard, R.FOOD_DASHBOARD_SQL),
    (R.stay_dashboard, R.STAY_DASHBOARD_SQL),
    (R.event_dashboard, R.EVENT_DASHBOARD_SQL),
    (R.payout_balance, R.PAYOUT_BALANCE_SQL),
    (R.payout_run, R.PAYOUT_RUN_SQL),
    (R.property_performance, R.PROPERTY_PERFORMANCE_SQL),
    (R.event_sales, R.EVENT_SALES_SQL),
    (R.seat_occupancy, R.SEAT_OCCUPANCY_SQL),
    (R.ticket_inventory, R.TICKET_INVENTORY_SQL),
    (R.top_items, R.TOP_ITEMS_SQL),
    (R.vendor_monthly_statement, R.VENDOR_MONTHLY_STATEMENT_SQL),
    (R.vendor_activity, R.VENDOR_ACTIVITY_SQL),
    (R.price_food_orders, R.PRICE_FOOD_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, sf):
    from tests.conftest import data_dir

    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)
