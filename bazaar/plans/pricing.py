"""Pricing, promo, refund and check-in jobs over one snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import pricing
from bazaar.sources.tables import Tables


def price_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.price_tickets(t.api_requests, t.event_listings)


def price_stays(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.price_stays(t.api_requests, t.properties).select(
        "request_id", "property_id", "nights", "outcome", "base_amount", "service_fee", "total"
    )


def stay_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.stay_conflicts(t.api_requests, t.properties, t.stays)


def promo_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.promo_eligibility(t.api_requests, t.promo_codes, t.food_orders).select("request_id", "code", "reason")


def promo_discounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.promo_discounts(t.api_requests, t.promo_codes, t.food_orders)


def stay_refunds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.stay_refunds(t.api_requests, t.stays, t.properties).select(
        "request_id", "stay_id", "outcome", "days", "refund_pct", "refund_amount", "credited_amount"
    )


def order_refunds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.order_refunds(t.api_requests, t.food_orders).select("request_id", "order_id", "outcome", "refund")


def reservation_checkins(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.reservation_checkins(t.api_requests, t.reservations)


def preorder_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.preorder_totals(t.reservations, t.menu_items).select(
        "reservation_id", "priced_lines", "preorder_total", "points"
    )


PREORDER_TOTALS_SQL = """
WITH l AS (SELECT reservation_id, unnest(pre_order_lines) AS l FROM reservations),
m AS (SELECT DISTINCT ON (item_id) item_id, price FROM menu_items),
p AS (SELECT reservation_id, count(*) AS n, sum(m.price * l.quantity) AS total
      FROM l JOIN m ON m.item_id = l.menu_item_id GROUP BY 1)
SELECT r.reservation_id, coalesce(p.n, 0)::BIGINT AS priced_lines, coalesce(p.total, 0)::DECIMAL(18,2) AS preorder_total,
       (CASE WHEN len(coalesce(r.pre_order_lines, [])) > 0 THEN 20 ELSE 10 END)::INTEGER AS points
FROM reservations r LEFT JOIN p USING (reservation_id)
"""

PRICE_STAYS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE regexp_matches(path, '^/api/properties/[0-9]+/book$') AND status_code <> 429
             AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, received_at, CAST(regexp_extract(path, '/([0-9]+)/book', 1) AS BIGINT) AS property_id,
             TRY_CAST(json_extract_string(body, '$.check_in_date') AS DATE) AS ci,
             TRY_CAST(json_extract_string(body, '$.check_out_date') AS DATE) AS co
      FROM r),
j AS (SELECT b.*, p.property_id AS known, p.base_price_per_night, p.weekend_price, (co - ci) AS nights,
             CASE WHEN dayofweek(ci) IN (5, 6) AND p.weekend_price IS NOT NULL THEN p.weekend_price
                  ELSE p.base_price_per_night END AS rate
      FROM b LEFT JOIN properties p USING (property_id) WHERE ci IS NOT NULL AND co IS NOT NULL),
o AS (SELECT *, CASE WHEN known IS NULL THEN 'unknown_property'
                     WHEN nights < 1 OR ci < CAST(received_at AS DATE) THEN 'bad_dates' ELSE 'priced' END AS outcome
      FROM j)
SELECT request_id, property_id, nights::INTEGER AS nights, outcome,
       CASE WHEN outcome = 'priced' THEN (rate * nights)::DECIMAL(18,2) END AS base_amount,
       CASE WHEN outcome = 'priced' THEN round(rate * nights * 0.08, 0)::DECIMAL(18,2) END AS service_fee,
       CASE WHEN outcome = 'priced' THEN (rate * nights + round(rate * nights * 0.08, 0))::DECIMAL(18,2) END AS total
FROM o
"""


def _num(field: str) -> str:
    """DuckDB: a JSON body field as a decimal when it is a JSON number."""
    j = f"json_extract(body, '$.{field}')"
    return f"(CASE WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({j} AS DECIMAL(38,9)) END)"


def _whole(field: str, typ: str = "BIGINT") -> str:
    """DuckDB: a JSON body field as an integer when it is a whole JSON number."""
    n = _num(field)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS {typ}) END)"


def _handled(where: str) -> str:
    return (
        f"SELECT DISTINCT ON (request_id) * FROM api_requests WHERE {where} AND status_code <> 429"
    )


PRICE_TICKETS_SQL = f"""
WITH r AS ({_handled("regexp_matches(path, '^/api/events/[0-9]+/purchase$')")}
           AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, received_at, CAST(split_part(path, '/', 4) AS BIGINT) AS event_id,
             {_whole("ticket_type_id")} AS ticket_type_id, {_whole("quantity", "INTEGER")} AS quantity FROM r),
t AS (SELECT DISTINCT ON (event_id, t.ticket_type_id) event_id, t.ticket_type_id AS ticket_type_id,
             coalesce(t.price, 0) AS price, t.early_bird_price AS ebp, t.early_bird_deadline AS ebd
      FROM (SELECT event_id, unnest(ticket_types) AS t FROM event_listings)),
j AS (SELECT b.*, CASE WHEN t.ebp IS NOT NULL AND t.ebd IS NOT NULL AND b.received_at < t.ebd THEN t.ebp
                       ELSE t.price END AS unit
      FROM b JOIN t USING (event_id, ticket_type_id) WHERE b.quantity >= 1)
SELECT request_id, event_id, ticket_type_id, quantity, unit::DECIMAL(12,2) AS unit_price,
       (unit * quantity)::DECIMAL(18,2) AS total, round(unit * quantity * 0.05, 2)::DECIMAL(18,2) AS fee
FROM j
"""

_PROMO = f"""
WITH r AS ({_handled("path = '/api/promo/validate'")} AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, received_at, user_id, upper(json_extract_string(body, '$.code')) AS code,
             {_whole("venue_id")} AS venue_id, {_num("order_amount")} AS order_amount FROM r),
o AS (SELECT DISTINCT ON (order_id) order_id, user_id, upper(promo_code) AS code, created_at FROM food_orders),
u AS (SELECT b.*, (SELECT count(*) FROM o WHERE o.code = b.code AND o.created_at < b.received_at) AS uses,
             (SELECT count(*) FROM o WHERE o.code = b.code AND o.created_at < b.received_at AND o.user_id = b.user_id) AS user_uses
      FROM b)
SELECT u.request_id, u.code, u.order_amount, p.discount_type, p.discount_value, p.max_discount,
       CASE WHEN p.code IS NULL OR NOT p.is_active THEN 'invalid'
            WHEN u.received_at < p.valid_from OR u.received_at > p.valid_until THEN 'expired'
            WHEN p.max_uses IS NOT NULL AND u.uses >= p.max_uses THEN 'exhausted'
            WHEN p.venue_id IS NOT NULL AND p.venue_id IS DISTINCT FROM u.venue_id THEN 'wrong_venue'
            WHEN p.per_user_limit IS NOT NULL AND u.user_uses >= p.per_user_limit THEN 'limit_reached'
            WHEN u.order_amount < coalesce(p.min_order_amount, 0) THEN 'below_minimum'
            ELSE 'ok' END AS reason
FROM u LEFT JOIN promo_codes p ON p.code = u.code
"""

PROMO_ELIGIBILITY_SQL = f"SELECT request_id, code, reason FROM ({_PROMO})"

PROMO_DISCOUNTS_SQL = f"""
WITH e AS (SELECT * FROM ({_PROMO}) WHERE reason = 'ok'),
d AS (SELECT request_id, code, order_amount,
             round(CASE WHEN discount_type = 'percentage'
                        THEN CASE WHEN max_discount IS NOT NULL THEN least(order_amount * discount_value * 0.01, max_discount)
                                  ELSE order_amount * discount_value * 0.01 END
                        WHEN discount_type = 'fixed' THEN discount_value END, 0) AS discount
      FROM e)
SELECT request_id, code, discount::DECIMAL(18,2) AS discount, (order_amount - discount)::DECIMAL(18,2) AS new_total FROM d
"""

STAY_REFUNDS_SQL = f"""
WITH r AS ({_handled("regexp_matches(path, '^/api/properties/bookings/[0-9]+/cancel$')")}),
b AS (SELECT request_id, received_at, user_id, CAST(split_part(path, '/', 5) AS BIGINT) AS stay_id FROM r),
j AS (SELECT b.*, s.stay_id AS known, s.user_id AS owner, s.check_in_date, s.total_amount, s.payment_status,
             s.booking_status, coalesce(p.cancellation_policy, 'moderate') AS policy
      FROM b LEFT JOIN stays s USING (stay_id) LEFT JOIN properties p ON p.property_id = s.property_id),
e AS (SELECT *, coalesce(known IS NOT NULL AND user_id = owner AND booking_status IN ('pending', 'confirmed'), false) AS ok FROM j),
w AS (SELECT *, ok AND row_number() OVER (PARTITION BY stay_id, ok ORDER BY received_at, request_id) = 1 AS win FROM e),
o AS (SELECT *, CASE WHEN known IS NULL THEN 'not_found' WHEN user_id IS DISTINCT FROM owner THEN 'not_owner'
                     WHEN NOT win THEN 'not_cancellable' ELSE 'cancelled' END AS outcome,
             CAST(ceil((epoch_us(CAST(check_in_date AS TIMESTAMP)) - epoch_us(received_at)) / 86400000000.0) AS INTEGER) AS days
      FROM w),
q AS (SELECT *, CASE policy WHEN 'flexible' THEN CASE WHEN days >= 1 THEN 100 ELSE 0 END
                            WHEN 'moderate' THEN CASE WHEN days >= 5 THEN 100 WHEN days >= 1 THEN 50 ELSE 0 END
                            WHEN 'strict' THEN CASE WHEN days >= 14 THEN 100 WHEN days >= 7 THEN 50 ELSE 0 END
                            ELSE 0 END AS pct FROM o)
SELECT request_id, stay_id, outcome,
       CASE WHEN outcome = 'cancelled' THEN days END AS days,
       CASE WHEN outcome = 'cancelled' THEN pct END AS refund_pct,
       CASE WHEN outcome = 'cancelled' THEN (total_amount * pct * 0.01)::DECIMAL(18,2) END AS refund_amount,
       CASE WHEN outcome = 'cancelled' THEN CASE WHEN payment_status = 'paid' THEN (total_amount * pct * 0.01)::DECIMAL(18,2)
                                                 ELSE 0 END END::DECIMAL(18,2) AS credited_amount
FROM q
"""

ORDER_REFUNDS_SQL = f"""
WITH r AS ({_handled("regexp_matches(path, '^/api/food-orders/[0-9]+/cancel$')")}),
b AS (SELECT request_id, received_at, user_id, CAST(split_part(path, '/', 4) AS BIGINT) AS order_id FROM r),
o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
j AS (SELECT b.*, o.order_id AS known, o.user_id AS owner, o.order_status, o.payment_status, o.total_amount
      FROM b LEFT JOIN o USING (order_id)),
e AS (SELECT *, coalesce(known IS NOT NULL AND user_id = owner AND order_status IN ('pending', 'confirmed'), false) AS ok FROM j),
w AS (SELECT *, ok AND row_number() OVER (PARTITION BY order_id, ok ORDER BY received_at, request_id) = 1 AS win FROM e),
x AS (SELECT *, CASE WHEN known IS NULL THEN 'not_found' WHEN user_id IS DISTINCT FROM owner THEN 'not_owner'
                     WHEN NOT win THEN 'not_cancellable' ELSE 'cancelled' END AS outcome FROM w)
SELECT request_id, order_id, outcome,
       CASE WHEN outcome = 'cancelled' THEN CASE WHEN payment_status = 'paid' THEN total_amount ELSE 0 END END::DECIMAL(18,2) AS refund
FROM x
"""

RESERVATION_CHECKINS_SQL = f"""
WITH r AS ({_handled("path = '/api/reservations/checkin'")} AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, received_at, json_extract_string(body, '$.qr_code') AS qr_code FROM r),
s AS (SELECT DISTINCT ON (qr_code) qr_code, reservation_id, reservation_date, status FROM reservations),
j AS (SELECT b.request_id, s.reservation_id, s.status,
             CASE WHEN s.reservation_id IS NULL THEN 'not_found'
                  WHEN CAST(b.received_at AS DATE) < s.reservation_date THEN 'early'
                  WHEN CAST(b.received_at AS DATE) > s.reservation_date THEN 'expired' ELSE 'ok' END AS outcome
      FROM b LEFT JOIN s USING (qr_code))
SELECT request_id, reservation_id, outcome,
       CASE WHEN outcome = 'ok' THEN CASE WHEN status IN ('pending', 'confirmed') THEN 'seated' ELSE status END END AS new_status
FROM j
"""

STAY_CONFLICTS_SQL = f"""
WITH p AS ({PRICE_STAYS_SQL.replace("SELECT request_id, property_id, nights::INTEGER AS nights, outcome,", "SELECT request_id, property_id, ci, co, nights::INTEGER AS nights, outcome,")})
SELECT DISTINCT p.request_id, s.stay_id, p.property_id
FROM p JOIN stays s ON s.property_id = p.property_id AND s.booking_status <> 'cancelled'
 AND s.check_in_date < p.co AND s.check_out_date > p.ci
WHERE p.outcome = 'priced'
"""
