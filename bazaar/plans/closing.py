"""Month-end close, promo codes and merged accounts over one snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import closing
from bazaar.plans.money import MoneyFlow
from bazaar.sources.tables import Tables


def liability_close(spark: SparkSession, folder: str) -> DataFrame:
    f = MoneyFlow(spark, folder)
    return closing.liability_close(f.wallet, f.points, f.t.users)


def promo_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return closing.promo_performance(t.food_orders, t.promo_codes)


def account_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return closing.merged_accounts(t.users, t.food_orders, t.reservations, t.stays, t.ticket_purchases, t.api_requests)


PROMO_PERFORMANCE_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, user_id, upper(nullif(promo_code, '')) AS code, subtotal, delivery_fee, total_amount, created_at FROM food_orders
), firsts AS (
    SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
), used AS (
    SELECT code, count(*) AS uses, count(DISTINCT user_id) AS customers, sum(subtotal + delivery_fee - total_amount) AS discount, sum(total_amount) AS revenue
    FROM orders WHERE code IS NOT NULL GROUP BY code
)
SELECT code, p.code IS NOT NULL AS known, coalesce(uses, 0) AS uses, coalesce(customers, 0) AS customers,
       (SELECT count(*) FROM firsts WHERE firsts.code = coalesce(p.code, used.code)) AS new_customers,
       coalesce(discount, 0) AS discount, coalesce(revenue, 0) AS revenue, greatest(coalesce(uses - max_uses, 0), 0) AS over_cap
FROM promo_codes p FULL JOIN used USING (code)
"""

ACCOUNT_MERGE_SQL = r"""
WITH keyed AS (
    SELECT *, nullif(lower(trim(email, E' \t\r\n')), '') AS email_key FROM users
), mapped AS (
    SELECT user_id, wallet_balance, loyalty_points,
           CASE WHEN email_key IS NULL THEN user_id ELSE first_value(user_id) OVER (PARTITION BY email_key ORDER BY created_at, user_id) END AS kept
    FROM keyed
), activity AS (
    SELECT 'orders' AS kind, user_id FROM (SELECT DISTINCT order_id, user_id FROM food_orders)
    UNION ALL SELECT 'reservations', user_id FROM reservations
    UNION ALL SELECT 'stays', user_id FROM stays
    UNION ALL SELECT 'purchases', user_id FROM ticket_purchases
    UNION ALL SELECT 'requests', user_id FROM (SELECT DISTINCT request_id, user_id FROM api_requests)
), counted AS (
    SELECT kept, count(*) FILTER (kind = 'orders') AS orders, count(*) FILTER (kind = 'reservations') AS reservations, count(*) FILTER (kind = 'stays') AS stays,
           count(*) FILTER (kind = 'purchases') AS purchases, count(*) FILTER (kind = 'requests') AS requests
    FROM activity JOIN mapped USING (user_id) GROUP BY kept
)
SELECT kept AS user_id, count(*) - 1 AS merged, sum(wallet_balance) AS wallet_balance, sum(loyalty_points)::BIGINT AS loyalty_points,
       coalesce(any_value(orders), 0), coalesce(any_value(reservations), 0), coalesce(any_value(stays), 0), coalesce(any_value(purchases), 0), coalesce(any_value(requests), 0)
FROM mapped LEFT JOIN counted USING (kept) GROUP BY kept
"""
