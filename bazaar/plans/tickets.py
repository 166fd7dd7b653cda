"""Ticket checkouts and door scans over one snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import checkout, tickets
from bazaar.sources.tables import Tables


def ticket_checkout(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checkout.ticket_checkout(t.api_requests, t.event_listings, t.ticket_purchases, t.users)


def redeem_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tickets.redeem_tickets(t.api_requests, t.ticket_purchases, t.event_listings)


def ticket_code_match(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tickets.ticket_code_match(t.api_requests, t.ticket_purchases)


REDEEM_TICKETS_SQL = """
WITH s AS (SELECT DISTINCT ON (request_id) request_id, received_at, merchant_id,
                  upper(trim(json_extract_string(body, '$.code'), ' \t\r\n')) AS code
           FROM api_requests WHERE path = '/api/vendor/tickets/scan' AND status_code <> 429),
p AS (SELECT s.*, TRY_CAST(regexp_extract(code, '^CPTKT-([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS pid,
             TRY_CAST(regexp_extract(code, '^CPTKT-([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS unit FROM s),
t AS (SELECT p.*, (tp.purchase_id IS NOT NULL AND unit BETWEEN 1 AND tp.quantity
                   AND 'CPTKT-' || pid || '-' || unit = code) AS issued, e.merchant_id AS owner
      FROM p LEFT JOIN ticket_purchases tp ON tp.purchase_id = p.pid LEFT JOIN event_listings e ON e.event_id = tp.event_id),
v AS (SELECT *, coalesce(issued, false) AS iss, coalesce(issued AND merchant_id = owner, false) AS valid FROM t),
f AS (SELECT code, arg_min(request_id, (received_at, request_id)) AS first_id, min(received_at) AS first_at
      FROM v WHERE valid GROUP BY code)
SELECT v.request_id, v.code AS ticket_code,
       CASE WHEN NOT iss THEN 'not_found' WHEN NOT valid THEN 'wrong_vendor'
            WHEN f.first_id = v.request_id THEN 'admitted' ELSE 'already_used' END AS outcome,
       CASE WHEN iss AND (f.first_at, f.first_id) <= (v.received_at, v.request_id) THEN f.first_at END AS first_used_at
FROM v LEFT JOIN f ON f.code = v.code
"""
