"""Nested views, feeds and searches over one snapshot folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import ingest, search, views
from bazaar.sources.tables import Tables


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.orders_with_items(t.food_orders, t.users, t.venues)


ORDERS_WITH_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders)
SELECT o.order_id, o.user_id, o.venue_id, u.full_name AS customer_name, v.name AS venue_name, o.total_amount,
       o.payment_status, o.order_status, o.created_at,
       [{'menu_item_id': l.menu_item_id, 'name': l.name, 'quantity': l.quantity, 'unit_price': l.unit_price}
        FOR l IN o.lines] AS items
FROM o LEFT JOIN users u USING (user_id) LEFT JOIN venues v USING (venue_id)
"""


def reservations_with_preorders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.reservations_with_preorders(t.reservations, t.menu_items, t.users, t.venues)


RESERVATIONS_WITH_PREORDERS_SQL = """
WITH l AS (SELECT reservation_id, venue_id, unnest(pre_order_lines) AS l, generate_subscripts(pre_order_lines, 1) AS pos
           FROM reservations),
p AS (SELECT l.reservation_id,
             list({'menu_item_id': l.l.menu_item_id, 'name': m.name, 'quantity': l.l.quantity, 'unit_price': m.price}
                  ORDER BY l.pos) AS preorder
      FROM l JOIN menu_items m ON m.item_id = l.l.menu_item_id AND m.venue_id = l.venue_id GROUP BY 1)
SELECT r.reservation_id, r.user_id, r.venue_id, u.full_name AS guest_name, v.name AS venue_name, r.reservation_date,
       r.arrival_time, r.party_size, r.status, p.preorder
FROM reservations r LEFT JOIN p USING (reservation_id) LEFT JOIN users u USING (user_id) LEFT JOIN venues v USING (venue_id)
"""


def events_with_ticket_types(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.events_with_ticket_types(t.event_listings, t.merchants, t.ticket_purchases)


EVENTS_WITH_TICKET_TYPES_SQL = """
WITH tt AS (SELECT DISTINCT event_id, t.ticket_type_id, t.name, t.price, t.quantity_total
            FROM (SELECT event_id, unnest(ticket_types) AS t FROM event_listings)),
s AS (SELECT ticket_type_id, sum(quantity) AS sold FROM ticket_purchases GROUP BY 1),
ty AS (SELECT tt.event_id,
              list({'ticket_type_id': tt.ticket_type_id, 'name': tt.name, 'price': tt.price,
                    'quantity_total': tt.quantity_total, 'sold': coalesce(s.sold, 0)::BIGINT,
                    'available': (nullif(tt.quantity_total, 0) - coalesce(s.sold, 0))::BIGINT}
                   ORDER BY tt.ticket_type_id, tt.name, tt.price, tt.quantity_total) AS types
       FROM tt LEFT JOIN s USING (ticket_type_id) GROUP BY 1)
SELECT e.event_id, e.title, e.event_date, e.status, m.business_name AS organizer_name, ty.types
FROM event_listings e LEFT JOIN merchants m ON m.merchant_id = e.organizer_id LEFT JOIN ty USING (event_id)
"""


def property_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.property_detail(t.properties, t.merchants, t.stays, ingest.property_reviews(t.api_requests))


PROPERTY_DETAIL_SQL = """
WITH rv AS (SELECT DISTINCT ON (request_id) * FROM api_requests
            WHERE regexp_matches(path, '^/api/properties/[0-9]+/reviews$') AND status_code <> 429
              AND user_id IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
r AS (SELECT request_id, CAST(split_part(path, '/', 4) AS BIGINT) AS property_id, user_id, received_at,
             json_extract(body, '$.overall_rating') AS j, json_extract_string(body, '$.review_text') AS review_text FROM rv),
ok AS (SELECT *, CAST(CAST(j AS DOUBLE) AS INTEGER) AS overall_rating FROM r
       WHERE json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(j AS DOUBLE) = floor(CAST(j AS DOUBLE))
         AND CAST(j AS DOUBLE) BETWEEN 1 AND 5),
top AS (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY received_at DESC, request_id DESC) AS rn FROM ok),
rev AS (SELECT property_id, list({'request_id': request_id, 'user_id': user_id, 'overall_rating': overall_rating,
                                  'review_text': review_text, 'reviewed_at': received_at} ORDER BY rn) AS reviews
        FROM top WHERE rn <= 10 GROUP BY 1),
bk AS (SELECT property_id, list({'check_in_date': check_in_date, 'check_out_date': check_out_date}
                                ORDER BY check_in_date, check_out_date) AS booked
       FROM stays WHERE booking_status <> 'cancelled' GROUP BY 1),
p AS (SELECT property_id, name, host_id,
             [{'name': x.name, 'price_per_night': x.price_per_night, 'max_guests': coalesce(nullif(x.max_guests, 0), 2),
               'quantity': coalesce(nullif(x.quantity, 0), 1)}
              FOR x IN rooms IF length(trim(x.name, ' \\t\\r\\n')) > 0 AND x.price_per_night IS NOT NULL] AS rooms
      FROM properties)
SELECT p.property_id, p.name, m.business_name AS host_name, CASE WHEN len(p.rooms) > 0 THEN p.rooms END AS rooms,
       coalesce(rev.reviews, []) AS reviews, coalesce(bk.booked, []) AS booked
FROM p LEFT JOIN merchants m ON m.merchant_id = p.host_id LEFT JOIN rev USING (property_id) LEFT JOIN bk USING (property_id)
"""


def menu_tree(spark: SparkSession, folder: str, include_unavailable: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return views.menu_tree(t.menu_items, include_unavailable)


MENU_TREE_SQL = """
WITH c AS (SELECT venue_id, category_id, min(category_sort) AS cs, min(category_name) AS cn,
                  coalesce(list({'item_id': item_id, 'name': name, 'price': price, 'is_popular': is_popular}
                                ORDER BY is_popular DESC, encode(name), item_id) FILTER (WHERE is_available), []) AS items
           FROM menu_items GROUP BY 1, 2)
SELECT venue_id,
       list({'category_id': category_id, 'name': CASE WHEN category_id IS NULL THEN 'Other' ELSE cn END, 'items': items}
            ORDER BY category_id IS NULL, cs NULLS FIRST, category_id) AS categories
FROM c WHERE category_id IS NOT NULL OR len(items) > 0 GROUP BY 1
"""


def reservation_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.reservation_feed(t.reservations, t.users, t.venues)


RESERVATION_FEED_SQL = """
SELECT row_number() OVER (ORDER BY r.created_at DESC, reservation_id DESC)::INTEGER AS rank, reservation_id, r.created_at,
       u.full_name AS guest_name, v.name AS venue_name, reservation_date, arrival_time, party_size, r.status
FROM reservations r JOIN users u USING (user_id) JOIN venues v USING (venue_id)
ORDER BY r.created_at DESC, reservation_id DESC LIMIT 100
"""


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.order_feed(t.food_orders, t.users, t.venues)


ORDER_FEED_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders),
j AS (SELECT o.order_id, o.created_at, u.full_name AS customer_name, u.email AS customer_email, v.name AS venue_name,
             o.total_amount, o.payment_status, o.order_status
      FROM o JOIN users u USING (user_id) JOIN venues v USING (venue_id))
SELECT row_number() OVER (ORDER BY created_at DESC, order_id DESC)::INTEGER AS rank, * FROM j
ORDER BY created_at DESC, order_id DESC LIMIT 100
"""


def stay_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.stay_feed(t.stays, t.properties, t.users, t.merchants)


STAY_FEED_SQL = """
WITH j AS (SELECT s.stay_id, s.created_at, p.name AS property_name, u.full_name AS guest_name, m.business_name AS host_name,
                  s.check_in_date, s.check_out_date, s.total_amount, s.booking_status, s.payment_status
           FROM stays s JOIN properties p USING (property_id) JOIN users u ON u.user_id = s.user_id
           LEFT JOIN merchants m ON m.merchant_id = p.host_id)
SELECT row_number() OVER (ORDER BY created_at DESC, stay_id DESC)::INTEGER AS rank, * FROM j
ORDER BY created_at DESC, stay_id DESC LIMIT 100
"""


def listings_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.listings_with_owner(t.venues, t.properties, t.event_listings, t.merchants)


LISTINGS_WITH_OWNER_SQL = """
WITH l AS (SELECT 'venue' AS kind, venue_id AS listing_id, name, merchant_id AS owner_id FROM venues
           UNION ALL SELECT 'property', property_id, name, host_id FROM properties
           UNION ALL SELECT 'event', event_id, title, merchant_id FROM event_listings)
SELECT l.kind, l.listing_id, l.name, l.owner_id, m.business_name AS owner_name
FROM l LEFT JOIN merchants m ON m.merchant_id = l.owner_id
"""


def user_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.user_tickets(t.ticket_purchases, t.event_listings, t.venues)


USER_TICKETS_SQL = """
WITH tt AS (SELECT DISTINCT ON (event_id, t.ticket_type_id) event_id, title, event_date, venue_id, address,
                   t.ticket_type_id AS ticket_type_id, t.name AS type_name
            FROM (SELECT *, unnest(ticket_types) AS t FROM event_listings)),
p AS (SELECT p.*, tt.type_name, tt.title, tt.event_date, tt.venue_id AS ev_venue, tt.address,
             unnest(range(1, p.quantity + 1)) AS n
      FROM ticket_purchases p JOIN tt USING (event_id, ticket_type_id) WHERE p.quantity >= 1)
SELECT 'CPTKT-' || p.purchase_id || '-' || p.n AS ticket_code, p.purchase_id, p.user_id, p.event_id, p.ticket_type_id,
       p.type_name, p.title AS event_title, p.event_date, coalesce(v.name, p.address) AS place
FROM p LEFT JOIN venues v ON v.venue_id = p.ev_venue
"""


def issue_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.issue_tickets(t.ticket_purchases)


ISSUE_TICKETS_SQL = """
SELECT 'CPTKT-' || purchase_id || '-' || n AS ticket_code, purchase_id, n::INTEGER AS unit_no, event_id, ticket_type_id, user_id
FROM (SELECT *, unnest(range(1, quantity + 1)) AS n FROM ticket_purchases WHERE quantity >= 1)
"""


def public_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.public_profiles(t.users)


PUBLIC_PROFILES_SQL = "SELECT user_id, full_name, username, public_id, neighbourhood, city FROM users"


def moderation_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.moderation_queue(t.merchants, t.venues)


MODERATION_QUEUE_SQL = """
SELECT 'kyc' AS kind, merchant_id AS id, business_name AS name, business_name AS owner_name, created_at,
       NULL::BOOLEAN AS is_deleted
FROM merchants WHERE kyc_status = 'pending'
UNION ALL
SELECT 'venue', v.venue_id, v.name, m.business_name, v.created_at, v.is_deleted
FROM venues v LEFT JOIN merchants m USING (merchant_id) WHERE NOT v.is_live
"""


# ------------------------------------------------------------------ searches

def venue_search(
    spark: SparkSession, folder: str, search_text=None, city=None, category="all", price_range=None, sort="rating", limit=30
) -> DataFrame:
    t = Tables(spark, folder)
    return search.venue_search(t.venues, search_text, city, category, price_range, sort, limit)


VENUE_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, venue_id)::INTEGER AS rank,
       venue_id, name, category, city, price_range, avg_rating
FROM venues WHERE is_live ORDER BY avg_rating DESC NULLS FIRST, venue_id LIMIT 30
"""


def search_log_answers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_log_answers(t.api_requests, t.venues)


def search_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_conversion(t.api_requests, t.venues, t.food_orders, t.reservations)


SEARCH_LOG_ANSWERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, path FROM api_requests
           WHERE method = 'GET' AND starts_with(path, '/api/venues?') AND status_code <> 429),
p AS (SELECT request_id,
             nullif(url_decode(regexp_extract(path, '[?&]search=([^&]*)', 1)), '') AS search,
             nullif(url_decode(regexp_extract(path, '[?&]city=([^&]*)', 1)), '') AS city,
             nullif(url_decode(regexp_extract(path, '[?&]category=([^&]*)', 1)), '') AS category,
             nullif(url_decode(regexp_extract(path, '[?&]sort=([^&]*)', 1)), '') AS sort
      FROM r),
m AS (SELECT p.request_id, v.venue_id,
             row_number() OVER (PARTITION BY p.request_id ORDER BY
               CASE WHEN p.sort = 'newest' THEN v.created_at END DESC NULLS LAST,
               CASE WHEN p.sort = 'price' THEN v.price_range IS NULL END,
               CASE WHEN p.sort = 'price' THEN v.price_range END,
               CASE WHEN coalesce(p.sort, '') NOT IN ('newest', 'price') THEN v.avg_rating IS NULL END DESC,
               CASE WHEN coalesce(p.sort, '') NOT IN ('newest', 'price') THEN v.avg_rating END DESC,
               v.venue_id) AS rank
      FROM p JOIN venues v ON v.is_live
        AND (p.city IS NULL OR lower(v.city) = lower(p.city))
        AND (p.category IS NULL OR p.category = 'all' OR v.category = p.category)
        AND (p.search IS NULL OR coalesce(v.name ILIKE '%' || p.search || '%', false)
             OR coalesce(v.description ILIKE '%' || p.search || '%', false)
             OR coalesce(v.address ILIKE '%' || p.search || '%', false)
             OR coalesce(v.neighbourhood ILIKE '%' || p.search || '%', false)))
SELECT request_id, rank::INTEGER AS rank, venue_id FROM m WHERE rank <= 30
"""


def property_search(spark: SparkSession, folder: str, **params) -> DataFrame:
    t = Tables(spark, folder)
    return search.property_search(t.properties, t.stays, **params)


PROPERTY_SEARCH_SQL = """
WITH c AS (SELECT property_id, count(*) AS n FROM stays WHERE booking_status = 'confirmed' GROUP BY 1),
j AS (SELECT p.*, coalesce(c.n, 0)::BIGINT AS confirmed_stays FROM properties p LEFT JOIN c USING (property_id)
      WHERE p.is_live AND p.status = 'approved')
SELECT row_number() OVER (ORDER BY is_featured DESC, avg_rating DESC NULLS FIRST, property_id)::INTEGER AS rank,
       property_id, name, type, neighbourhood, base_price_per_night, avg_rating, is_featured, confirmed_stays
FROM j ORDER BY is_featured DESC, avg_rating DESC NULLS FIRST, property_id LIMIT 20
"""


def upcoming_events(spark: SparkSession, folder: str, **params) -> DataFrame:
    t = Tables(spark, folder)
    return search.upcoming_events(t.event_listings, t.merchants, t.venues, t.ticket_purchases, **params)


UPCOMING_EVENTS_SQL = f"""
WITH ty AS ({EVENTS_WITH_TICKET_TYPES_SQL}),
e AS (SELECT e.event_id, e.title, e.category, e.event_date, e.start_time, e.is_featured,
             coalesce(m.business_name, v.name) AS organizer_name
      FROM event_listings e LEFT JOIN merchants m ON m.merchant_id = e.organizer_id
      LEFT JOIN venues v ON v.venue_id = e.venue_id
      WHERE e.status = 'approved' AND e.event_date >= DATE '2025-12-01'
      ORDER BY e.is_featured DESC, e.event_date, e.start_time, e.event_id LIMIT 20)
SELECT row_number() OVER (ORDER BY e.is_featured DESC, e.event_date, e.start_time, e.event_id)::INTEGER AS rank,
       e.event_id, e.title, e.category, e.event_date, e.start_time, e.is_featured, e.organizer_name, ty.types
FROM e LEFT JOIN ty USING (event_id)
"""


def user_search(spark: SparkSession, folder: str, q: str = "zo%", caller_id: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return search.user_search(t.users, q, caller_id)


USER_SEARCH_SQL = """
SELECT user_id, username, public_id, full_name FROM users
WHERE is_active AND (coalesce(username ILIKE 'zo%', false) OR coalesce(public_id ILIKE 'zo%', false))
ORDER BY user_id LIMIT 10
"""


def search_all(spark: SparkSession, folder: str, q: str = "grill") -> DataFrame:
    t = Tables(spark, folder)
    return search.search_all(t.venues, t.event_listings, t.properties, q)


SEARCH_ALL_SQL = """
WITH v AS (SELECT 'venue' AS kind, venue_id AS id, name FROM venues
           WHERE is_live AND (coalesce(name ILIKE '%grill%', false) OR coalesce(category ILIKE '%grill%', false))
           ORDER BY id LIMIT 5),
e AS (SELECT 'event' AS kind, event_id AS id, title AS name FROM event_listings
      WHERE is_live AND status = 'approved'
        AND (coalesce(title ILIKE '%grill%', false) OR coalesce(description ILIKE '%grill%', false))
      ORDER BY id LIMIT 5),
p AS (SELECT 'property' AS kind, property_id AS id, name FROM properties
      WHERE is_live AND status = 'approved'
        AND (coalesce(name ILIKE '%grill%', false) OR coalesce(neighbourhood ILIKE '%grill%', false))
      ORDER BY id LIMIT 5),
u AS (SELECT * FROM v UNION ALL SELECT * FROM e UNION ALL SELECT * FROM p)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY id)::INTEGER AS rank, id, name FROM u
"""

SEARCH_CONVERSION_SQL = f"""
WITH answers AS ({SEARCH_LOG_ANSWERS_SQL}),
searches AS (SELECT DISTINCT request_id, user_id, received_at FROM api_requests WHERE user_id IS NOT NULL),
visits AS (SELECT user_id, venue_id, created_at FROM food_orders UNION ALL SELECT user_id, venue_id, created_at FROM reservations),
shown AS (
    SELECT rank, EXISTS (FROM visits v WHERE v.user_id = s.user_id AND v.venue_id = a.venue_id
                         AND v.created_at > s.received_at AND v.created_at <= s.received_at + INTERVAL 7 DAY) AS converted
    FROM answers a JOIN searches s USING (request_id)
)
SELECT rank, count(*) AS shown, count(*) FILTER (converted) AS converted, count(*) FILTER (converted) / count(*) AS rate FROM shown GROUP BY rank
"""
