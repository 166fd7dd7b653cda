"""Jobs over one snapshot folder that look at hosts' and customers' behaviour over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import accounts, admission, forecast, insights, references, reservations
from bazaar.sources.requests import distinct_requests
from bazaar.sources.tables import Tables


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    return references.reference_audit(Tables(spark, folder))


def venue_demand_forecast(spark: SparkSession, folder: str, cutoff: str = "2025-12-01 00:00:00") -> DataFrame:
    return forecast.venue_demand_forecast(Tables(spark, folder).food_orders, cutoff)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.linked_accounts(t.users, t.api_requests)


def property_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return insights.property_occupancy(t.properties, t.stays)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return insights.customer_retention(t.food_orders, t.stays, t.ticket_purchases)


def venue_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return insights.venue_recommendations(t.food_orders, t.venues)


def booking_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for all admitted table reservations, and for ticket purchases as tier bookings."""
    t = Tables(spark, folder)
    admitted = admission.admit_capacity(t.api_requests, t.reservations, t.venues).filter("outcome = 'accepted'").select("request_id")
    times = distinct_requests(t.api_requests.filter(F.col("path") == "/api/reservations"), ["request_id", "received_at"])
    made = admitted.join(times, "request_id").select(F.lit("reservation").alias("kind"), F.col("request_id").alias("source_id"), F.col("received_at").alias("booked_at"))
    tiers = t.ticket_purchases.select(F.lit("booking").alias("kind"), F.col("purchase_id").alias("source_id"), F.col("created_at").alias("booked_at"))
    return reservations.booking_codes(made.unionByName(tiers), t.reservations.select(F.col("qr_code").alias("code")))


CUSTOMER_RETENTION_SQL = """
WITH paid AS (
    SELECT user_id, created_at, total_amount FROM (SELECT DISTINCT order_id, user_id, created_at, total_amount, payment_status FROM food_orders) WHERE payment_status = 'paid'
    UNION ALL SELECT user_id, created_at, total_amount FROM stays WHERE payment_status = 'paid'
    UNION ALL SELECT user_id, created_at, total_amount FROM ticket_purchases WHERE payment_status = 'paid'
), dated AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(date_trunc('month', min(created_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month FROM paid
), sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS active_users, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""

PROPERTY_OCCUPANCY_SQL = """
WITH counted AS (
    SELECT property_id, check_in_date, check_out_date, CAST(total_amount AS DOUBLE) / (check_out_date - check_in_date) AS nightly
    FROM stays SEMI JOIN properties USING (property_id)
    WHERE booking_status IN ('confirmed', 'completed') AND check_in_date < check_out_date
), nights AS (
    SELECT property_id, nightly, CAST(unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM counted
)
SELECT property_id, CAST(date_trunc('month', night) AS DATE) AS month, CAST(count(DISTINCT night) AS INT) AS nights_sold,
       count(DISTINCT night) / day(last_day(any_value(night))) AS occupancy, sum(nightly) AS revenue
FROM nights GROUP BY property_id, date_trunc('month', night)
"""

REFERENCE_AUDIT_SQL = """
WITH orders AS (SELECT DISTINCT order_id, user_id, venue_id, lines FROM food_orders),
requests AS (SELECT DISTINCT request_id, user_id, merchant_id FROM api_requests),
payout_requests AS (SELECT DISTINCT request_id, merchant_id FROM vendor_requests),
refs AS (
    SELECT 'venues' AS table_name, 'merchant_id' AS column_name, 'merchant' AS kind, merchant_id AS id FROM venues
    UNION ALL SELECT 'menu_items', 'venue_id', 'venue', venue_id FROM menu_items
    UNION ALL SELECT 'food_orders', 'user_id', 'user', user_id FROM orders
    UNION ALL SELECT 'food_orders', 'venue_id', 'venue', venue_id FROM orders
    UNION ALL SELECT 'food_orders', 'lines.menu_item_id', 'item', l.menu_item_id FROM (SELECT unnest(lines) AS l FROM orders)
    UNION ALL SELECT 'reservations', 'user_id', 'user', user_id FROM reservations
    UNION ALL SELECT 'reservations', 'venue_id', 'venue', venue_id FROM reservations
    UNION ALL SELECT 'reservations', 'pre_order_lines.menu_item_id', 'item', l.menu_item_id FROM (SELECT unnest(pre_order_lines) AS l FROM reservations)
    UNION ALL SELECT 'properties', 'host_id', 'merchant', host_id FROM properties
    UNION ALL SELECT 'stays', 'user_id', 'user', user_id FROM stays
    UNION ALL SELECT 'stays', 'property_id', 'property', property_id FROM stays
    UNION ALL SELECT 'event_listings', 'merchant_id', 'merchant', merchant_id FROM event_listings
    UNION ALL SELECT 'event_listings', 'organizer_id', 'merchant', organizer_id FROM event_listings
    UNION ALL SELECT 'event_listings', 'venue_id', 'venue', venue_id FROM event_listings
    UNION ALL SELECT 'ticket_purchases', 'user_id', 'user', user_id FROM ticket_purchases
    UNION ALL SELECT 'ticket_purchases', 'event_id', 'event', event_id FROM ticket_purchases
    UNION ALL SELECT 'ticket_purchases', 'ticket_type_id', 'ticket_type', ticket_type_id FROM ticket_purchases
    UNION ALL SELECT 'promo_codes', 'venue_id', 'venue', venue_id FROM promo_codes
    UNION ALL SELECT 'api_requests', 'user_id', 'user', user_id FROM requests
    UNION ALL SELECT 'api_requests', 'merchant_id', 'merchant', merchant_id FROM requests
    UNION ALL SELECT 'payout_balances', 'merchant_id', 'merchant', merchant_id FROM payout_balances
    UNION ALL SELECT 'vendor_requests', 'merchant_id', 'merchant', merchant_id FROM payout_requests
), ids AS (
    SELECT 'user' AS kind, user_id AS known FROM users UNION SELECT 'merchant', merchant_id FROM merchants UNION SELECT 'venue', venue_id FROM venues
    UNION SELECT 'item', item_id FROM menu_items UNION SELECT 'property', property_id FROM properties UNION SELECT 'event', event_id FROM event_listings
    UNION SELECT 'ticket_type', tt.ticket_type_id FROM (SELECT unnest(ticket_types) AS tt FROM event_listings)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (id IS NULL) AS nulls,
       count(*) FILTER (id IS NOT NULL AND known IS NULL) AS orphans, count(DISTINCT id) FILTER (known IS NULL) AS missing_ids
FROM refs LEFT JOIN ids ON ids.kind = refs.kind AND known = id GROUP BY table_name, column_name
"""
