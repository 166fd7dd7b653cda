"""Ingestion and validation jobs over one snapshot folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import ingest
from bazaar.plans.pricing import _handled, _num, _whole
from bazaar.sources import requests
from bazaar.sources.tables import Tables


def request_log_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return requests.request_log_load(t.api_requests)


REQUEST_LOG_LOAD_SQL = """
SELECT DISTINCT ON (request_id) request_id, received_at, client, user_id, merchant_id, status_code,
       method || ' ' || regexp_replace(split_part(path, '?', 1), '/[0-9]+(/|$)', '/{id}\\1', 'g') AS endpoint,
       TRY_CAST(nullif(regexp_extract(split_part(path, '?', 1), '/([0-9]+)(/|$)', 1), '') AS BIGINT) AS path_id,
       CASE WHEN body IS NULL THEN NULL ELSE coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) END AS body_ok
FROM api_requests
"""


def order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.order_lines(t.food_orders)


ORDER_INGEST_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
l AS (SELECT order_id, unnest(lines) AS l, generate_subscripts(lines, 1) AS line_no FROM o)
SELECT order_id, line_no::INTEGER AS line_no, l.menu_item_id, l.name, l.quantity, l.unit_price,
       (l.unit_price * l.quantity)::DECIMAL(18,2) AS line_total,
       coalesce(l.quantity >= 1 AND l.unit_price >= 0, false) AS valid
FROM l
"""


def ticket_type_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.ticket_types(t.event_listings)


TICKET_TYPE_INGEST_SQL = """
SELECT event_id, t.ticket_type_id, t.name, coalesce(t.price, 0)::DECIMAL(12,2) AS price, t.early_bird_price,
       t.early_bird_deadline, t.quantity_total, coalesce(nullif(t.max_per_person, 0), 6)::INTEGER AS max_per_person
FROM (SELECT event_id, unnest(ticket_types) AS t FROM event_listings)
"""


def property_room_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.property_rooms(t.properties)


PROPERTY_ROOM_INGEST_SQL = """
SELECT property_id, room_no::INTEGER AS room_no, r.name, r.price_per_night,
       coalesce(nullif(r.max_guests, 0), 2)::INTEGER AS max_guests, coalesce(nullif(r.quantity, 0), 1)::INTEGER AS quantity
FROM (SELECT property_id, unnest(rooms) AS r, generate_subscripts(rooms, 1) AS room_no FROM properties)
WHERE length(trim(r.name, ' \t\r\n')) > 0 AND r.price_per_night IS NOT NULL
"""


def account_dedup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.account_dedup(t.users)


ACCOUNT_DEDUP_SQL = """
WITH k AS (SELECT *, nullif(lower(trim(email, ' \t\r\n')), '') AS email_key FROM users),
r AS (SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY created_at, user_id) AS rn,
             count(*) OVER (PARTITION BY email_key) AS n FROM k WHERE email_key IS NOT NULL)
SELECT email_key, user_id, full_name, created_at, (n - 1)::BIGINT AS repeats FROM r WHERE rn = 1
"""


def vendor_register(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.vendor_register(t.merchants)


VENDOR_REGISTER_SQL = """
WITH k AS (SELECT *, nullif(lower(trim(email, ' \t\r\n')), '') AS email_key,
                  CASE WHEN len(coalesce(business_types, [])) > 0 THEN business_types ELSE ['restaurant'] END AS types
           FROM merchants),
r AS (SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY created_at, merchant_id) AS rn,
             count(*) OVER (PARTITION BY email_key) AS n FROM k WHERE email_key IS NOT NULL)
SELECT merchant_id, trim(business_name, ' \t\r\n') AS business_name, email_key, types AS business_types,
       list_contains(types, 'property') AS is_host, list_contains(types, 'events') AS is_organizer,
       (n - 1)::BIGINT AS duplicates
FROM r WHERE rn = 1
"""


def waitlist_signups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.waitlist_signups(t.api_requests)


WAITLIST_SIGNUPS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'POST' AND path = '/api/waitlist' AND status_code <> 429
             AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, received_at, json_extract_string(body, '$.email') AS email,
             json_extract_string(body, '$.type') AS type, json_extract_string(body, '$.business_name') AS business_name
      FROM r),
w AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY received_at, request_id) AS rn
      FROM b WHERE email IS NOT NULL AND email <> '')
SELECT email, request_id, type, business_name, received_at AS signed_up_at,
       (count(*) OVER ())::BIGINT AS signups_total FROM w WHERE rn = 1
"""


def menu_text_import(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.menu_text_import(t.api_requests)


def review_submissions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.review_submissions(t.api_requests)


def dispute_submissions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.dispute_submissions(t.api_requests)


def property_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.property_ratings(t.api_requests)


def venue_slugs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.venue_slugs(t.venues)


def reviews_with_author(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.reviews_with_author(ingest.review_submissions(t.api_requests), t.users, t.venues)


def disputes_with_author(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.disputes_with_author(ingest.dispute_submissions(t.api_requests), t.users)


_OBJ = "json_type(TRY_CAST(body AS JSON)) = 'OBJECT'"

REVIEW_SUBMISSIONS_SQL = f"""
WITH r AS ({_handled("path = '/api/reviews'")}),
b AS (SELECT request_id, user_id, {_OBJ} AS ok,
             CASE WHEN {_OBJ} THEN {_whole("venue_id")} END AS venue_id,
             CASE WHEN {_OBJ} THEN {_num("rating")} END AS rating_num,
             CASE WHEN {_OBJ} THEN json_extract_string(body, '$.comment') END AS comment FROM r)
SELECT request_id, user_id, venue_id,
       CASE WHEN rating_num = floor(rating_num) THEN TRY_CAST(rating_num AS INTEGER) END AS rating, comment,
       CASE WHEN NOT coalesce(ok, false) THEN 'unparsable' WHEN user_id IS NULL THEN 'no_user'
            WHEN venue_id IS NULL THEN 'no_venue'
            WHEN NOT coalesce(rating_num = floor(rating_num) AND rating_num BETWEEN 1 AND 5, false) THEN 'bad_rating'
            ELSE 'approved' END AS outcome
FROM b
"""

DISPUTE_SUBMISSIONS_SQL = f"""
WITH r AS ({_handled("path = '/api/disputes'")}),
b AS (SELECT request_id, user_id, {_OBJ} AS ok,
             CASE WHEN {_OBJ} THEN json_extract_string(body, '$.type') END AS type,
             CASE WHEN {_OBJ} THEN {_whole("reference_id")} END AS reference_id,
             CASE WHEN {_OBJ} THEN json_extract_string(body, '$.description') END AS description FROM r),
o AS (SELECT *, CASE WHEN NOT coalesce(ok, false) THEN 'unparsable' WHEN user_id IS NULL THEN 'no_user'
                     WHEN coalesce(type, '') = '' THEN 'missing_type'
                     WHEN coalesce(description, '') = '' THEN 'missing_description' ELSE 'accepted' END AS outcome FROM b)
SELECT request_id, user_id, type, reference_id, description, outcome,
       CASE WHEN outcome = 'accepted' THEN 'open' END AS status FROM o
"""

PROPERTY_RATINGS_SQL = f"""
WITH r AS ({_handled("regexp_matches(path, '^/api/properties/[0-9]+/reviews$')")}
           AND user_id IS NOT NULL AND {_OBJ}),
b AS (SELECT CAST(split_part(path, '/', 4) AS BIGINT) AS property_id, {_num("overall_rating")} AS rating FROM r),
g AS (SELECT property_id, count(*) AS n, sum(CAST(rating AS BIGINT)) AS total FROM b
      WHERE rating = floor(rating) AND rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT property_id, n::BIGINT AS review_count,
       (CAST(floor((200 * total + n) / (2 * n)) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(3,2) AS avg_rating
FROM g
"""

MENU_TEXT_IMPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path = '/api/menu/import' AND {_OBJ}),
b AS (SELECT request_id, {_whole("venue_id")} AS venue_id, json_extract_string(body, '$.text') AS text FROM r),
l AS (SELECT request_id, venue_id, unnest(string_split(text, chr(10))) AS raw,
             generate_subscripts(string_split(text, chr(10)), 1) AS line_no
      FROM b WHERE venue_id IS NOT NULL AND text IS NOT NULL),
k AS (SELECT request_id, venue_id, line_no, regexp_replace(raw, chr(13) || '$', '') AS line FROM l),
n AS (SELECT *, strpos(line, ',') = 0 AS is_cat FROM k WHERE length(trim(line, ' \t\r\n')) > 0),
c AS (SELECT *, sum(CASE WHEN is_cat THEN 1 ELSE 0 END) OVER w AS cat_no,
             last_value(CASE WHEN is_cat THEN trim(line, ' \t\r\n') END IGNORE NULLS) OVER w AS cat_name
      FROM n WINDOW w AS (PARTITION BY request_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, string_split(line, ',') AS parts FROM c WHERE NOT is_cat)
SELECT request_id, venue_id, line_no::INTEGER AS line_no,
       CASE WHEN cat_no > 0 THEN cat_no - 1 END::INTEGER AS category_index, cat_name AS category_name,
       trim(parts[1], ' \t\r\n') AS name,
       coalesce(TRY_CAST(nullif(regexp_extract(trim(parts[2], ' \t\r\n'), '^([0-9]+([.][0-9]+)?)', 1), '') AS DECIMAL(12,2)), 0)::DECIMAL(12,2) AS price,
       nullif(trim(parts[3], ' \t\r\n'), '') AS description
FROM f
"""

DISPUTES_WITH_AUTHOR_SQL = f"""
WITH d AS ({DISPUTE_SUBMISSIONS_SQL})
SELECT d.request_id, d.user_id, u.full_name AS author_name, d.type, d.reference_id, d.description, d.status
FROM d LEFT JOIN users u USING (user_id) WHERE d.outcome = 'accepted'
"""
