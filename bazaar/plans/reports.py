"""Report jobs over one snapshot folder, with reference SQL that states each result.

Each job takes (spark, folder) and returns a DataFrame. The *_SQL constants
are the same reports written in plain SQL over views named after the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import reports
from bazaar.operators.orders import price_food_orders as _price_food_orders
from bazaar.sources.tables import Tables


def revenue_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.revenue_by_vendor(
        t.merchants, t.venues, t.food_orders, t.properties, t.stays, t.event_listings, t.ticket_purchases
    )


REVENUE_BY_VENDOR_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
food AS (
  SELECT v.merchant_id, count(*) AS food_orders,
         sum(CASE WHEN o.payment_status = 'paid' THEN o.total_amount END) AS food_revenue
  FROM o JOIN venues v USING (venue_id) GROUP BY v.merchant_id),
stay AS (
  SELECT p.host_id AS merchant_id, sum(s.total_amount) AS stay_revenue
  FROM stays s JOIN properties p USING (property_id) WHERE s.payment_status = 'paid' GROUP BY 1),
tick AS (
  SELECT e.merchant_id, sum(t.total_amount) AS ticket_revenue
  FROM ticket_purchases t JOIN event_listings e USING (event_id) WHERE t.payment_status = 'paid' GROUP BY 1)
SELECT m.merchant_id, m.business_name,
       coalesce(food.food_orders, 0)::BIGINT AS food_orders,
       coalesce(food.food_revenue, 0)::DECIMAL(18,2) AS food_revenue,
       coalesce(stay.stay_revenue, 0)::DECIMAL(18,2) AS stay_revenue,
       coalesce(tick.ticket_revenue, 0)::DECIMAL(18,2) AS ticket_revenue,
       (coalesce(food.food_revenue, 0) + coalesce(stay.stay_revenue, 0) + coalesce(tick.ticket_revenue, 0))::DECIMAL(18,2) AS total_revenue
FROM merchants m LEFT JOIN food USING (merchant_id) LEFT JOIN stay USING (merchant_id) LEFT JOIN tick USING (merchant_id)
ORDER BY total_revenue DESC, merchant_id
"""


def vendor_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.vendor_sales_summary(t.merchants, t.venues, t.food_orders)


VENDOR_SALES_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
a AS (SELECT v.merchant_id, sum(o.total_amount) AS revenue, count(*) AS n
      FROM o JOIN venues v USING (venue_id) GROUP BY 1)
SELECT m.merchant_id, coalesce(a.revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(a.n, 0)::BIGINT AS order_count,
       coalesce(round(a.revenue::DECIMAL(18,2) / a.n, 2), 0)::DECIMAL(18,2) AS avg_order_value
FROM merchants m LEFT JOIN a USING (merchant_id)
"""


def vendor_venue_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.vendor_venue_counts(t.merchants, t.venues)


VENDOR_VENUE_COUNTS_SQL = """
SELECT m.merchant_id, m.business_name, count(v.venue_id)::BIGINT AS venue_count
FROM merchants m LEFT JOIN venues v USING (merchant_id) GROUP BY 1, 2
"""


def platform_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.platform_stats(
        t.users, t.merchants, t.venues, t.properties, t.event_listings, t.food_orders, t.stays, t.ticket_purchases
    )


PLATFORM_STATS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders WHERE payment_status = 'paid'),
s AS (SELECT * FROM stays WHERE payment_status = 'paid'),
t AS (SELECT * FROM ticket_purchases WHERE payment_status = 'paid')
SELECT (SELECT count(*) FROM users)::BIGINT AS total_users,
       (SELECT count(*) FILTER (WHERE is_verified) FROM merchants)::BIGINT AS active_vendors,
       (SELECT count(*) FILTER (WHERE is_live) FROM venues)::BIGINT AS live_venues,
       (SELECT count(*) FILTER (WHERE status = 'approved' AND is_live) FROM properties)::BIGINT AS live_properties,
       (SELECT count(*) FILTER (WHERE status = 'approved' AND is_live) FROM event_listings)::BIGINT AS live_events,
       (SELECT count(*) FROM o)::BIGINT AS total_orders,
       (SELECT count(*) FROM s)::BIGINT AS total_stays,
       (SELECT count(*) FROM t)::BIGINT AS total_tickets,
       (SELECT coalesce(sum(total_amount), 0) FROM o)::DECIMAL(18,2) AS food_revenue,
       (SELECT coalesce(sum(total_amount), 0) FROM s)::DECIMAL(18,2) AS stays_revenue,
       (SELECT coalesce(sum(total_amount), 0) FROM t)::DECIMAL(18,2) AS events_revenue,
       ((SELECT coalesce(sum(total_amount), 0) FROM o) + (SELECT coalesce(sum(total_amount), 0) FROM s)
        + (SELECT coalesce(sum(total_amount), 0) FROM t))::DECIMAL(18,2) AS total_revenue,
       (SELECT count(*) FILTER (WHERE NOT is_live) FROM venues)::BIGINT AS pending_approval,
       (SELECT count(*) FILTER (WHERE kyc_status = 'pending') FROM merchants)::BIGINT AS kyc_pending
"""


def food_dashboard(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return reports.food_dashboard(t.merchants, t.venues, t.food_orders, as_of)


FOOD_DASHBOARD_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
vend AS (SELECT merchant_id FROM merchants
         WHERE list_has_any(business_types, ['restaurant', 'bar', 'cafe'])),
vc AS (SELECT merchant_id, count(*) AS venue_count FROM venues GROUP BY 1),
agg AS (
  SELECT v.merchant_id,
         count(*) FILTER (WHERE o.payment_status = 'paid') AS paid_orders,
         sum(o.total_amount) FILTER (WHERE o.payment_status = 'paid') AS paid_revenue,
         count(*) FILTER (WHERE o.order_status = 'pending') AS pending_orders,
         count(*) FILTER (WHERE o.payment_status = 'paid'
                          AND o.created_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 7 DAY) AS paid_last_7_days
  FROM o JOIN venues v USING (venue_id) GROUP BY 1)
SELECT vend.merchant_id, vc.venue_count::BIGINT AS venue_count,
       coalesce(paid_orders, 0)::BIGINT AS paid_orders, coalesce(paid_revenue, 0)::DECIMAL(18,2) AS paid_revenue,
       coalesce(pending_orders, 0)::BIGINT AS pending_orders, coalesce(paid_last_7_days, 0)::BIGINT AS paid_last_7_days
FROM vend JOIN vc USING (merchant_id) LEFT JOIN agg USING (merchant_id)
"""


def stay_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.stay_dashboard(t.merchants, t.properties, t.stays)


STAY_DASHBOARD_SQL = """
WITH hosts AS (SELECT merchant_id FROM merchants
               WHERE coalesce(is_property_host, false) OR coalesce(list_contains(business_types, 'property'), false)),
pc AS (SELECT host_id AS merchant_id, count(*) AS property_count FROM properties GROUP BY 1),
sa AS (SELECT p.host_id AS merchant_id,
              count(*) FILTER (WHERE s.booking_status = 'confirmed') AS confirmed_stays,
              count(*) FILTER (WHERE s.booking_status = 'pending') AS pending_stays,
              sum(s.total_amount) FILTER (WHERE s.payment_status = 'paid') AS paid_revenue
       FROM stays s JOIN properties p USING (property_id) GROUP BY 1)
SELECT h.merchant_id, coalesce(property_count, 0)::BIGINT AS property_count,
       coalesce(confirmed_stays, 0)::BIGINT AS confirmed_stays, coalesce(pending_stays, 0)::BIGINT AS pending_stays,
       coalesce(paid_revenue, 0)::DECIMAL(18,2) AS paid_revenue
FROM hosts h LEFT JOIN pc USING (merchant_id) LEFT JOIN sa USING (merchant_id)
"""


def event_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.event_dashboard(t.merchants, t.event_listings, t.ticket_purchases)


EVENT_DASHBOARD_SQL = """
WITH orgs AS (SELECT merchant_id FROM merchants
              WHERE coalesce(is_event_organizer, false) OR coalesce(list_contains(business_types, 'events'), false)),
ec AS (SELECT merchant_id, count(*) AS event_count, count(*) FILTER (WHERE is_live) AS live_events
       FROM event_listings GROUP BY 1),
pa AS (SELECT e.merchant_id, count(*) AS paid_purchases, sum(t.total_amount) AS paid_revenue
       FROM ticket_purchases t JOIN event_listings e USING (event_id) WHERE t.payment_status = 'paid' GROUP BY 1)
SELECT o.merchant_id, coalesce(event_count, 0)::BIGINT AS event_count, coalesce(live_events, 0)::BIGINT AS live_events,
       coalesce(paid_purchases, 0)::BIGINT AS paid_purchases, coalesce(paid_revenue, 0)::DECIMAL(18,2) AS paid_revenue
FROM orgs o LEFT JOIN ec USING (merchant_id) LEFT JOIN pa USING (merchant_id)
"""


def payout_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.payout_balance(t.merchants, t.venues, t.food_orders)


PAYOUT_BALANCE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
owed AS (
  SELECT v.merchant_id,
         o.total_amount - round(o.subtotal * coalesce(v.commission_rate, 25) * 0.01, 2) AS net
  FROM o JOIN venues v USING (venue_id)
  WHERE o.payment_status = 'paid' AND o.payout_status IS DISTINCT FROM 'paid'),
a AS (SELECT merchant_id, sum(net) AS balance, count(*) AS n FROM owed GROUP BY 1)
SELECT m.merchant_id, coalesce(a.balance, 0)::DECIMAL(18,2) AS balance, coalesce(a.n, 0)::BIGINT AS order_count
FROM merchants m LEFT JOIN a USING (merchant_id)
"""


def payout_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.payout_run(t.merchants, t.venues, t.food_orders)


PAYOUT_RUN_SQL = f"""
WITH b AS ({PAYOUT_BALANCE_SQL})
SELECT b.merchant_id, b.balance, (b.balance * 100)::BIGINT AS amount_minor, b.order_count, m.payout_account
FROM b JOIN merchants m USING (merchant_id)
WHERE length(m.payout_bank) > 0 AND length(m.payout_account) > 0 AND b.balance >= 1000
"""


def property_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.property_performance(t.properties, t.stays)


PROPERTY_PERFORMANCE_SQL = """
SELECT p.property_id, p.host_id, count(s.stay_id)::BIGINT AS stay_count,
       coalesce(sum(s.total_amount) FILTER (WHERE s.payment_status = 'paid'), 0)::DECIMAL(18,2) AS paid_revenue
FROM properties p LEFT JOIN stays s USING (property_id) GROUP BY 1, 2
"""


def event_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.event_sales(t.event_listings, t.ticket_purchases)


EVENT_SALES_SQL = """
WITH p AS (SELECT event_id, sum(total_amount) AS rev, sum(quantity) AS qty
           FROM ticket_purchases WHERE payment_status = 'paid' GROUP BY 1)
SELECT e.event_id, e.title, coalesce(len(e.ticket_types), 0)::INTEGER AS ticket_types,
       coalesce(p.rev, 0)::DECIMAL(18,2) AS paid_revenue, coalesce(p.qty, 0)::BIGINT AS paid_tickets
FROM event_listings e LEFT JOIN p USING (event_id)
"""


def seat_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.seat_occupancy(t.reservations, t.venues)


SEAT_OCCUPANCY_SQL = """
WITH r AS (SELECT venue_id, reservation_date, arrival_time, count(*) AS n, sum(party_size) AS taken
           FROM reservations WHERE status <> 'cancelled' GROUP BY 1, 2, 3)
SELECT r.venue_id, r.reservation_date, r.arrival_time, r.n::BIGINT AS reservations, r.taken::BIGINT AS seats_taken,
       nullif(v.total_seats, 0)::INTEGER AS total_seats, (nullif(v.total_seats, 0) - r.taken)::BIGINT AS seats_left
FROM r LEFT JOIN venues v USING (venue_id)
"""


def ticket_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.ticket_inventory(t.event_listings, t.ticket_purchases)


TICKET_INVENTORY_SQL = """
WITH tt AS (SELECT event_id, nullif(max_capacity, 0) AS cap, unnest(ticket_types) AS t FROM event_listings),
bt AS (SELECT ticket_type_id, sum(quantity) AS n FROM ticket_purchases GROUP BY 1),
be AS (SELECT event_id, sum(quantity) AS n FROM ticket_purchases GROUP BY 1)
SELECT tt.event_id, tt.t.ticket_type_id AS ticket_type_id, coalesce(bt.n, 0)::BIGINT AS type_issued,
       nullif(tt.t.quantity_total, 0)::INTEGER AS quantity_total,
       (nullif(tt.t.quantity_total, 0) - coalesce(bt.n, 0))::BIGINT AS type_left,
       coalesce(be.n, 0)::BIGINT AS event_issued, tt.cap::INTEGER AS max_capacity,
       (tt.cap - coalesce(be.n, 0))::BIGINT AS event_left
FROM tt LEFT JOIN bt ON bt.ticket_type_id = tt.t.ticket_type_id LEFT JOIN be ON be.event_id = tt.event_id
"""


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_items(t.venues, t.food_orders)


TOP_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
l AS (SELECT v.merchant_id, unnest(o.lines) AS l FROM o JOIN venues v USING (venue_id)),
g AS (SELECT merchant_id, l.name AS name, count(*) AS line_count, sum(l.unit_price * l.quantity) AS revenue
      FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY line_count DESC, encode(name)) AS rank FROM g)
SELECT merchant_id, rank::INTEGER AS rank, name, line_count::BIGINT AS line_count,
       coalesce(revenue, 0)::DECIMAL(18,2) AS revenue
FROM r WHERE rank <= 5
"""


def vendor_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.vendor_monthly_statement(
        t.venues, t.food_orders, t.properties, t.stays, t.event_listings, t.ticket_purchases
    )


VENDOR_MONTHLY_STATEMENT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
f AS (SELECT v.merchant_id, date_trunc('month', o.created_at)::DATE AS month, sum(o.total_amount) AS food_gross,
             sum(round(o.subtotal * coalesce(v.commission_rate, 25) * 0.01, 2)) AS food_fees
      FROM o JOIN venues v USING (venue_id) WHERE o.payment_status = 'paid' GROUP BY 1, 2),
s AS (SELECT p.host_id AS merchant_id, date_trunc('month', s.created_at)::DATE AS month, sum(s.total_amount) AS stay_gross
      FROM stays s JOIN properties p USING (property_id) WHERE s.payment_status = 'paid' GROUP BY 1, 2),
t AS (SELECT e.merchant_id, date_trunc('month', t.created_at)::DATE AS month, sum(t.total_amount) AS ticket_gross
      FROM ticket_purchases t JOIN event_listings e USING (event_id) WHERE t.payment_status = 'paid' GROUP BY 1, 2),
k AS (SELECT * FROM (SELECT merchant_id, month FROM f UNION SELECT merchant_id, month FROM s
      UNION SELECT merchant_id, month FROM t) WHERE merchant_id IS NOT NULL)
SELECT k.merchant_id, k.month, coalesce(food_gross, 0)::DECIMAL(18,2) AS food_gross,
       coalesce(food_fees, 0)::DECIMAL(18,2) AS food_fees, coalesce(stay_gross, 0)::DECIMAL(18,2) AS stay_gross,
       coalesce(ticket_gross, 0)::DECIMAL(18,2) AS ticket_gross,
       (coalesce(food_gross, 0) - coalesce(food_fees, 0) + coalesce(stay_gross, 0) + coalesce(ticket_gross, 0))::DECIMAL(18,2) AS net
FROM k LEFT JOIN f USING (merchant_id, month) LEFT JOIN s USING (merchant_id, month) LEFT JOIN t USING (merchant_id, month)
"""


def vendor_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.vendor_activity(
        t.venues, t.properties, t.event_listings, t.food_orders, t.reservations, t.ticket_purchases, t.stays
    )


VENDOR_ACTIVITY_SQL = """
WITH c AS (
  SELECT v.merchant_id, 'orders' AS channel, greatest(o.created_at, o.updated_at) AS t
  FROM food_orders o JOIN venues v USING (venue_id)
  UNION ALL SELECT v.merchant_id, 'reservations', r.created_at FROM reservations r JOIN venues v USING (venue_id)
  UNION ALL SELECT merchant_id, 'events', created_at FROM event_listings
  UNION ALL SELECT e.merchant_id, 'events', p.created_at FROM ticket_purchases p JOIN event_listings e USING (event_id)
  UNION ALL SELECT p.host_id, 'stays', s.created_at FROM stays s JOIN properties p USING (property_id))
SELECT merchant_id, channel, max(t) AS last_change_at FROM c
WHERE merchant_id IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.distinct_customers_approx(t.food_orders)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.order_value_quantiles(t.food_orders)


def price_food_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _price_food_orders(t.food_orders, t.venues)


PRICE_FOOD_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders)
SELECT o.order_id,
       round(o.subtotal * coalesce(v.commission_rate, 25) * 0.01, 2)::DECIMAL(18,2) AS platform_fee,
       floor(o.total_amount::DECIMAL(20,4) * coalesce(nullif(v.points_earn_rate, 0), 10) * 0.001)::BIGINT AS points,
       CASE WHEN o.payment_method = 'wallet' THEN 'paid' ELSE 'pending' END AS start_payment_status,
       CASE WHEN o.payment_method = 'wallet' THEN 'confirmed' ELSE 'pending' END AS start_order_status
FROM o LEFT JOIN venues v USING (venue_id)
"""
