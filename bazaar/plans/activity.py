"""Chat, friendship, notification and activity-feed jobs over one snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import admission, social
from bazaar.sources.tables import Tables


def _messages(t: Tables) -> DataFrame:
    return social.chat_message_ingest(t.api_requests)


def chat_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _messages(Tables(spark, folder))


def chat_threads(spark: SparkSession, folder: str) -> DataFrame:
    return social.chat_threads(_messages(Tables(spark, folder)))


def conversation_inbox(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return social.conversation_inbox(social.chat_threads(_messages(t)), t.users)


def expire_messages(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    v = social.expire_messages(_messages(t), social.message_saves(t.api_requests), as_of)
    return v.select("message_id", "thread_id", "saved", "visible")


def chat_history(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return social.chat_history(social.expire_messages(_messages(t), social.message_saves(t.api_requests), as_of))


def _friend_requests(t: Tables) -> DataFrame:
    return social.new_friend_requests(t.api_requests, t.users)


def new_friend_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _friend_requests(Tables(spark, folder)).drop("received_at")


def _edges(t: Tables) -> DataFrame:
    return social.friendship_status(_friend_requests(t), t.api_requests)


def friendship_status(spark: SparkSession, folder: str) -> DataFrame:
    return _edges(Tables(spark, folder)).drop("created_at")


def friend_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return social.friend_list(_edges(t), t.users)


def pending_friend_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return social.pending_friend_requests(_edges(t), t.users)


def order_system_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return social.order_system_messages(t.food_orders, t.venues)


def notification_outbox(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    changes = admission.replay_order_status(t.api_requests, t.food_orders, t.venues)
    return social.notification_outbox(
        t.food_orders, t.venues, t.merchants, t.users, changes, _friend_requests(t), _messages(t)
    )


def latest_push_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return social.latest_push_tokens(Tables(spark, folder).api_requests)


def saved_venue_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return social.saved_venue_list(t.api_requests, t.venues)


def unread_counts(spark: SparkSession, folder: str) -> DataFrame:
    from bazaar.operators import accounts

    t = Tables(spark, folder)
    changes = admission.replay_order_status(t.api_requests, t.food_orders, t.venues)
    notes = accounts.in_app_notifications(_friend_requests(t), changes, t.food_orders)
    return accounts.unread_counts(notes)


def visible_changes(spark: SparkSession, folder: str) -> DataFrame:
    from bazaar.operators import accounts

    return accounts.visible_changes(accounts.change_feed(Tables(spark, folder).api_requests))


def user_suspensions(spark: SparkSession, folder: str) -> DataFrame:
    from bazaar.operators import accounts

    t = Tables(spark, folder)
    return accounts.user_suspensions(t.users, t.api_requests)


# ------------------------------------------------------------------ reference SQL

USER_SUSPENSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, received_at, method, path FROM api_requests),
d AS (SELECT user_id, request_id, received_at, request_id % 2 = 0 AS suspend FROM r WHERE path = '/api/disputes'),
u AS (SELECT user_id, coalesce(is_suspended, false) AS stored FROM users),
s AS (SELECT d.*, coalesce(lag(suspend) OVER (PARTITION BY user_id ORDER BY received_at, request_id), stored) AS before,
             lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at, request_id) AS next_at,
             lead(request_id) OVER (PARTITION BY user_id ORDER BY received_at, request_id) AS next_id,
             row_number() OVER (PARTITION BY user_id ORDER BY received_at, request_id) AS n
      FROM d JOIN u USING (user_id)),
spans AS (SELECT user_id, received_at AS from_at, request_id AS from_id, next_at, next_id FROM s WHERE suspend
          UNION ALL SELECT user_id, TIMESTAMP '1900-01-01', 0, received_at, request_id FROM u LEFT JOIN s USING (user_id)
          WHERE stored AND coalesce(n, 1) = 1),
b AS (SELECT r.user_id, count(*) AS blocked FROM r JOIN spans USING (user_id)
      WHERE r.method = 'POST' AND (r.received_at, r.request_id) > (from_at, from_id)
        AND (next_at IS NULL OR (r.received_at, r.request_id) <= (next_at, next_id)) GROUP BY 1)
SELECT u.user_id, coalesce(arg_max(suspend, n), any_value(stored)) AS is_suspended, count(suspend) AS decisions,
       max(received_at) FILTER (suspend <> before) AS changed_at, coalesce(any_value(blocked), 0) AS blocked
FROM u LEFT JOIN s USING (user_id) LEFT JOIN b USING (user_id) GROUP BY 1
"""

# Chat sends with a numeric whole to_user_id, as message rows.
_MESSAGES = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE path = '/api/chat/send' AND status_code <> 429 AND user_id IS NOT NULL
             AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
b AS (SELECT request_id, user_id, received_at, json_extract(body, '$.to_user_id') AS tv,
             json_type(json_extract(body, '$.to_user_id')) AS tt,
             json_extract_string(body, '$.text') AS text, json_extract_string(body, '$.type') AS type FROM r),
m AS (SELECT *, CAST(CAST(tv AS DOUBLE) AS BIGINT) AS to_id FROM b
      WHERE tt IN ('BIGINT', 'UBIGINT') OR (tt = 'DOUBLE' AND CAST(tv AS DOUBLE) = floor(CAST(tv AS DOUBLE))))
SELECT request_id AS message_id,
       'social_' || least(user_id::VARCHAR, to_id::VARCHAR) || '_' || greatest(user_id::VARCHAR, to_id::VARCHAR) AS thread_id,
       user_id AS sender_id, to_id AS recipient_id, nullif(text, '') AS text, coalesce(nullif(type, ''), 'text') AS type,
       received_at AS sent_at, received_at + INTERVAL 12 HOUR AS expires_at
FROM m
"""

CHAT_MESSAGE_INGEST_SQL = _MESSAGES

CHAT_THREADS_SQL = f"""
WITH m AS ({_MESSAGES}),
t AS (SELECT thread_id, arg_max(m, (sent_at, message_id)) AS last, count(*) AS n FROM m GROUP BY 1)
SELECT thread_id, last.sender_id AS last_sender, last.sent_at AS last_at,
       coalesce(last.text, 'Shared a ' || last.type) AS preview,
       [least(last.sender_id::VARCHAR, last.recipient_id::VARCHAR), greatest(last.sender_id::VARCHAR, last.recipient_id::VARCHAR)] AS participants,
       n::BIGINT AS message_count
FROM t
"""

CONVERSATION_INBOX_SQL = f"""
WITH t AS ({CHAT_THREADS_SQL}),
p AS (SELECT DISTINCT thread_id, preview, last_at, participants, unnest(participants) AS me FROM t),
q AS (SELECT me::BIGINT AS user_id, thread_id, preview, last_at,
             coalesce(list_filter(participants, lambda x: x <> me)[1], me)::BIGINT AS other_id FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_at DESC, thread_id DESC) AS pos FROM q)
SELECT r.user_id, pos::INTEGER AS pos, thread_id, other_id, u.full_name AS other_name, preview, last_at
FROM r LEFT JOIN users u ON u.user_id = r.other_id WHERE pos <= 20
"""

_VISIBILITY = f"""
WITH m AS (SELECT * FROM ({_MESSAGES}) WHERE sent_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
s AS (SELECT DISTINCT ON (request_id) * FROM api_requests
      WHERE path = '/api/chat/messages/save' AND status_code <> 429
        AND received_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND user_id IS NOT NULL),
sv AS (SELECT DISTINCT m.message_id FROM m JOIN s
         ON TRY_CAST(json_extract(s.body, '$.message_request_id') AS BIGINT) = m.message_id
        AND json_type(json_extract(s.body, '$.message_request_id')) IN ('BIGINT', 'UBIGINT')
        AND s.user_id IN (m.sender_id, m.recipient_id))
SELECT m.*, sv.message_id IS NOT NULL AS saved,
       sv.message_id IS NOT NULL OR TIMESTAMPTZ '2025-12-01 00:00:00+00' <= m.expires_at AS visible
FROM m LEFT JOIN sv USING (message_id)
"""

EXPIRE_MESSAGES_SQL = f"SELECT message_id, thread_id, saved, visible FROM ({_VISIBILITY})"

CHAT_HISTORY_SQL = f"""
WITH v AS ({_VISIBILITY}),
l AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY sent_at DESC, message_id DESC) AS rn FROM v),
k AS (SELECT * FROM l WHERE rn <= 50 AND visible)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY sent_at DESC, message_id DESC)::INTEGER AS pos,
       message_id, sender_id, text, type, sent_at
FROM k
"""

_FRIEND_REQUESTS = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE path = '/api/chat/friends/request' AND status_code <> 429),
b AS (SELECT request_id, received_at, user_id AS requester_id,
             CASE WHEN json_type(json_extract(TRY_CAST(body AS JSON), '$.addressee_id')) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(body, '$.addressee_id') AS BIGINT) END AS addressee_id
      FROM r),
c AS (SELECT b.*, CASE WHEN requester_id IS NULL OR addressee_id IS NULL THEN 'invalid'
                       WHEN requester_id = addressee_id THEN 'self'
                       WHEN u.user_id IS NULL THEN 'unknown_user' END AS base
      FROM b LEFT JOIN users u ON u.user_id = b.addressee_id),
d AS (SELECT *, row_number() OVER (PARTITION BY least(requester_id, addressee_id), greatest(requester_id, addressee_id),
                                   base IS NULL ORDER BY received_at, request_id) AS rn FROM c)
SELECT request_id, requester_id, addressee_id,
       coalesce(base, CASE WHEN rn = 1 THEN 'created' ELSE 'exists' END) AS outcome, received_at
FROM d
"""

NEW_FRIEND_REQUESTS_SQL = f"SELECT request_id, requester_id, addressee_id, outcome FROM ({_FRIEND_REQUESTS})"

_EDGES = f"""
WITH e AS (SELECT requester_id, addressee_id, received_at AS created_at, request_id AS edge_req
           FROM ({_FRIEND_REQUESTS}) WHERE outcome = 'created'),
r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
      WHERE path = '/api/chat/friends/respond' AND status_code <> 429 AND user_id IS NOT NULL),
a AS (SELECT request_id, received_at, user_id AS addressee_id,
             CASE WHEN json_type(json_extract(TRY_CAST(body AS JSON), '$.requester_id')) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(body, '$.requester_id') AS BIGINT) END AS requester_id,
             json_extract_string(body, '$.action') AS action
      FROM r),
ap AS (SELECT e.requester_id, e.addressee_id, arg_max(a.action, (a.received_at, a.request_id)) AS action,
              max(a.received_at) AS at
       FROM e JOIN a ON a.requester_id = e.requester_id AND a.addressee_id = e.addressee_id
       WHERE a.action IN ('accept', 'decline') AND (e.created_at, e.edge_req) < (a.received_at, a.request_id)
       GROUP BY 1, 2)
SELECT e.requester_id, e.addressee_id,
       CASE ap.action WHEN 'accept' THEN 'accepted' WHEN 'decline' THEN 'declined' ELSE 'pending' END AS status,
       coalesce(ap.at, e.created_at) AS updated_at, e.created_at
FROM e LEFT JOIN ap USING (requester_id, addressee_id)
"""

FRIENDSHIP_STATUS_SQL = f"SELECT requester_id, addressee_id, status, updated_at FROM ({_EDGES})"

FRIEND_LIST_SQL = f"""
WITH e AS (SELECT * FROM ({_EDGES}) WHERE status = 'accepted'),
b AS (SELECT requester_id AS user_id, addressee_id AS friend_id, updated_at FROM e
      UNION ALL SELECT addressee_id, requester_id, updated_at FROM e)
SELECT b.user_id, row_number() OVER (PARTITION BY b.user_id ORDER BY updated_at DESC, friend_id)::INTEGER AS pos,
       friend_id, u.username, u.full_name, u.public_id, updated_at
FROM b LEFT JOIN users u ON u.user_id = b.friend_id
"""

PENDING_FRIEND_REQUESTS_SQL = f"""
SELECT e.addressee_id, e.requester_id, u.username, u.full_name, u.public_id, e.created_at AS requested_at
FROM ({_EDGES}) e JOIN users u ON u.user_id = e.requester_id WHERE e.status = 'pending'
"""

ORDER_SYSTEM_MESSAGES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM food_orders)
SELECT o.order_id,
       'system_' || least(o.user_id::VARCHAR, v.merchant_id::VARCHAR) || '_' || greatest(o.user_id::VARCHAR, v.merchant_id::VARCHAR) AS thread_id,
       v.merchant_id AS sender_id, 'Order #' || upper(right(o.order_id::VARCHAR, 6)) AS label, o.created_at AS sent_at,
       'Order placed at ' || v.name || ' — ' || o.total_amount::VARCHAR AS text
FROM o JOIN venues v USING (venue_id)
"""

LATEST_PUSH_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE path = '/api/notifications/token' AND status_code <> 429 AND user_id IS NOT NULL
             AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
t AS (SELECT user_id, request_id, received_at, json_extract_string(body, '$.fcm_token') AS token FROM r),
l AS (SELECT user_id, arg_max(token, (received_at, request_id)) AS token, max(received_at) AS updated_at
      FROM t WHERE token IS NOT NULL AND token <> '' GROUP BY 1)
SELECT user_id, token, updated_at, starts_with(token, 'ExponentPushToken') AS is_expo FROM l
"""

SAVED_VENUE_LIST_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE regexp_matches(path, '^/api/venues/[0-9]+/save$') AND status_code <> 429 AND user_id IS NOT NULL),
p AS (SELECT user_id, CAST(split_part(path, '/', 4) AS BIGINT) AS venue_id, count(*) AS toggles,
             arg_max(received_at, (received_at, request_id)) AS saved_at
      FROM r GROUP BY 1, 2 HAVING count(*) % 2 = 1)
SELECT p.user_id, p.venue_id, v.name AS venue_name, toggles::BIGINT AS toggles, saved_at,
       row_number() OVER (PARTITION BY p.user_id ORDER BY saved_at DESC, p.venue_id)::INTEGER AS rank
FROM p JOIN venues v USING (venue_id)
"""
