"""References that point at nothing, expected orders, and searches that lead to a visit."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators import search
from bazaar.operators.forecast import venue_demand_forecast
from bazaar.operators.orders import distinct_orders
from bazaar.plans import insights, jobs, views
from bazaar.sources.tables import Tables
from tests.builders import T0, request, requests_table, table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(insights.reference_audit, insights.REFERENCE_AUDIT_SQL), (views.search_conversion, views.SEARCH_CONVERSION_SQL)])
def test_jobs_match_their_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def test_every_orphan_is_listed(spark, sf0001):
    out = tempfile.mkdtemp(prefix="bazaar-audit-")
    jobs.audit_references(spark, sf0001, out)
    counts = spark.read.parquet(f"{out}/reference_audit")
    listed = spark.read.parquet(f"{out}/orphans").groupBy("table_name", "column_name").agg(F.count("*").alias("orphans"), F.countDistinct("missing_id").alias("missing_ids"))
    assert counts.count() == 22
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, counts.filter("orphans > 0").select(*listed.columns).collect()))


def test_visits_count_up_to_seven_days_after_the_search(spark):
    # Made up for the test: one search each by six users, and one visit each at a distance from it.
    week = 7 * 86400
    distances = {1: 0, 2: 1, 3: week, 4: week + 1, 5: -1, 6: None}
    for start in (0, week // 2, week - 1):
        log = requests_table(spark, [request("/api/venues?city=x", method="GET", at=start, user_id=u) for u in distances] + [request("/api/venues?city=x", method="GET", at=start)])
        venues = table(spark, "venues", [{"venue_id": 9, "city": "X", "is_live": True}])
        visits = [{"user_id": u, "venue_id": 9, "created_at": T0 + dt.timedelta(seconds=start + d)} for u, d in distances.items() if d is not None]
        orders, reservations = table(spark, "food_orders", visits[::2]), table(spark, "reservations", visits[1::2])
        assert [tuple(r) for r in search.search_conversion(log, venues, orders, reservations).collect()] == [(1, 6, 2, 2 / 6)]


@pytest.mark.parametrize("sf, cutoff", [("sf0.1", "2025-12-01 00:00:00"), ("sf0.1", "2025-09-01 00:00:00"), ("sf0.01", "2025-12-01 00:00:00")])
def test_forecast_beats_last_week(spark, sf, cutoff):
    orders = Tables(spark, data_dir(sf)).food_orders
    start = F.lit(cutoff).cast("timestamp")
    got = venue_demand_forecast(orders, cutoff)
    daily = distinct_orders(orders, "venue_id", "created_at").groupBy("venue_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("n"))
    back = F.date_sub(F.to_date(start), 7 - F.date_diff("day", F.to_date(start)) % 7)
    rows = got.withColumn("same", back).join(daily, ["venue_id", "day"], "left")
    rows = rows.join(daily.select("venue_id", F.col("day").alias("same"), F.col("n").alias("last")), ["venue_id", "same"], "left").fillna(0, ["n", "last"])
    square = lambda c: F.sum(F.pow(F.col(c) - F.col("n"), 2))
    ours, naive, least, n = rows.agg(square("expected_orders"), square("last"), F.min("expected_orders"), F.count("*")).first()
    assert least >= 0 and n == 28 * orders.filter(F.col("created_at") < start).select("venue_id").distinct().count()
    assert ours <= 0.8 * naive, ours / naive
    print(sf, cutoff, ours / naive)


def test_later_orders_do_not_change_the_forecast(spark, sf0001):
    orders = Tables(spark, sf0001).food_orders
    rows = lambda df: sorted((r[0], r[1], round(r[2], 9)) for r in venue_demand_forecast(df).collect())
    assert rows(orders) == rows(orders.filter("created_at < '2025-12-01'").unionByName(orders.limit(5).filter("created_at < '2025-12-01'")))
    assert rows(orders.limit(0)) == []
