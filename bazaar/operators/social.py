"""Chat, friendships, notifications and other per-user feeds derived from the request log.

Messages are keyed by thread; thread metadata, inboxes and histories are
aggregates or ranking windows per thread or per user, so the work spreads
over as many tasks as there are threads or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import as_of_ts, jlong, jstr, sorted_pair_id
from bazaar.operators.orders import distinct_orders
from bazaar.sources.requests import requests_on

MESSAGE_TTL = "INTERVAL 12 HOURS"
EXPO_PREFIX = "ExponentPushToken"


# ------------------------------------------------------------------ chat

def chat_messages_from(requests: DataFrame) -> DataFrame:
    """Message rows from chat send requests (already filtered to the send path and parsed into `v`)."""
    r = requests.filter(F.col("user_id").isNotNull()).withColumn("_to", jlong("v", "to_user_id")).filter(
        F.col("_to").isNotNull()
    )
    text = jstr("v", "text")
    typ = jstr("v", "type")
    return r.select(
        F.col("request_id").alias("message_id"),
        sorted_pair_id("social", "user_id", "_to").alias("thread_id"),
        F.col("user_id").alias("sender_id"),
        F.col("_to").alias("recipient_id"),
        F.when(text != "", text).alias("text"),
        F.coalesce(F.when(typ != "", typ), F.lit("text")).alias("type"),
        F.col("received_at").alias("sent_at"),
        (F.col("received_at") + F.expr(MESSAGE_TTL)).alias("expires_at"),
    )


def chat_message_ingest(api_requests: DataFrame) -> DataFrame:
    """Chat sends as a message table keyed by thread, with expiry 12 hours after sending."""
    return chat_messages_from(requests_on(api_requests, path="/api/chat/send"))


def chat_threads(messages: DataFrame) -> DataFrame:
    """Per thread: last message preview, sender and time, participants and message count."""
    last = F.max_by(F.struct("sender_id", "sent_at", "text", "type", "recipient_id"), F.struct("sent_at", "message_id"))
    t = messages.groupBy("thread_id").agg(last.alias("m"), F.count("*").alias("message_count"))
    a, b = F.col("m.sender_id").cast("string"), F.col("m.recipient_id").cast("string")
    return t.select(
        "thread_id",
        F.col("m.sender_id").alias("last_sender"),
        F.col("m.sent_at").alias("last_at"),
        F.coalesce(F.col("m.text"), F.concat(F.lit("Shared a "), F.col("m.type"))).alias("preview"),
        F.array(F.least(a, b), F.greatest(a, b)).alias("participants"),
        F.col("message_count").cast("bigint"),
    )


def conversation_inbox(threads: DataFrame, users: DataFrame, n: int = 20) -> DataFrame:
    """Each user's n most recent threads with the other party's name and the last preview."""
    p = threads.select(
        "thread_id", "preview", "last_at", "participants",
        F.explode(F.array_distinct("participants")).alias("_me"),
    )
    p = p.withColumn("user_id", F.col("_me").cast("bigint")).withColumn(
        "other_id",
        F.coalesce(F.get(F.filter("participants", lambda x: x != F.col("_me")), 0), F.col("_me")).cast("bigint"),
    )
    w = Window.partitionBy("user_id").orderBy(F.col("last_at").desc(), F.col("thread_id").desc())
    top = p.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    names = users.select(F.col("user_id").alias("other_id"), F.col("full_name").alias("other_name"))
    return top.join(names, "other_id", "left").select(
        "user_id", F.col("pos").cast("int"), "thread_id", "other_id", "other_name", "preview", "last_at"
    )


def message_saves(api_requests: DataFrame) -> DataFrame:
    r = requests_on(api_requests, path="/api/chat/messages/save")
    return r.select(
        F.col("user_id").alias("saver_id"),
        F.col("received_at").alias("saved_at"),
        jlong("v", "message_request_id").alias("message_id"),
    ).filter(F.col("message_id").isNotNull() & F.col("saver_id").isNotNull())


def expire_messages(messages: DataFrame, saves: DataFrame, as_of: str | None = None) -> DataFrame:
    """Visibility at `as_of`: unsaved messages vanish strictly after 12 hours; a save keeps them."""
    t = as_of_ts(as_of)
    m = messages.filter(F.col("sent_at") <= t)
    s = saves.filter(F.col("saved_at") <= t)
    valid = (
        m.select("message_id", "sender_id", "recipient_id")
        .join(s, "message_id")
        .filter((F.col("saver_id") == F.col("sender_id")) | (F.col("saver_id") == F.col("recipient_id")))
        .select("message_id")
        .distinct()
        .withColumn("saved", F.lit(True))
    )
    j = m.join(valid, "message_id", "left").withColumn("saved", F.coalesce("saved", F.lit(False)))
    return j.withColumn("visible", F.col("saved") | (t <= F.col("expires_at")))


def chat_history(visibility: DataFrame, n: int = 50) -> DataFrame:
    """Per thread: the last n messages, then the hidden ones removed, newest first."""
    w = Window.partitionBy("thread_id").orderBy(F.col("sent_at").desc(), F.col("message_id").desc())
    last = visibility.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).filter(F.col("visible"))
    return last.withColumn("pos", F.row_number().over(w).cast("int")).select(
        "thread_id", "pos", "message_id", "sender_id", "text", "type", "sent_at"
    )


# ------------------------------------------------------------------ friendships

def new_friend_requests(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Decide each friend request: a new edge unless the two users already have one, in either direction."""
    r = requests_on(api_requests, path="/api/chat/friends/request").select(
        "request_id", "received_at", F.col("user_id").alias("requester_id"), jlong("v", "addressee_id").alias("addressee_id")
    )
    known = users.select(F.col("user_id").alias("addressee_id"), F.lit(True).alias("_known"))
    r = r.join(known, "addressee_id", "left")
    base = (
        F.when(F.col("requester_id").isNull() | F.col("addressee_id").isNull(), "invalid")
        .when(F.col("requester_id") == F.col("addressee_id"), "self")
        .when(F.col("_known").isNull(), "unknown_user")
    )
    r = r.withColumn("_base", base)
    pair = [F.least("requester_id", "addressee_id"), F.greatest("requester_id", "addressee_id")]
    w = Window.partitionBy(*pair, F.col("_base").isNull()).orderBy("received_at", "request_id")
    outcome = F.coalesce(F.col("_base"), F.when(F.row_number().over(w) == 1, "created").otherwise("exists"))
    return r.select("request_id", "requester_id", "addressee_id", outcome.alias("outcome"), "received_at")


def friendship_status(requests: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Final status of each created edge after the addressee's accept and decline responses."""
    edges = requests.filter(F.col("outcome") == "created").select(
        "requester_id", "addressee_id", F.col("received_at").alias("created_at"), F.col("request_id").alias("_edge_req")
    )
    resp = requests_on(api_requests, path="/api/chat/friends/respond").select(
        F.col("request_id").alias("_resp_id"),
        F.col("received_at").alias("_resp_at"),
        F.col("user_id").alias("addressee_id"),
        jlong("v", "requester_id").alias("requester_id"),
        jstr("v", "action").alias("action"),
    ).filter(F.col("action").isin("accept", "decline") & F.col("addressee_id").isNotNull())
    applied = edges.join(resp, ["requester_id", "addressee_id"]).filter(
        F.struct("created_at", "_edge_req") < F.struct(F.col("_resp_at"), F.col("_resp_id"))
    )
    last = applied.groupBy("requester_id", "addressee_id").agg(
        F.max_by(F.struct("action", "_resp_at"), F.struct("_resp_at", "_resp_id")).alias("r")
    )
    j = edges.join(last, ["requester_id", "addressee_id"], "left")
    status = F.when(F.col("r.action") == "accept", "accepted").when(F.col("r.action") == "decline", "declined").otherwise("pending")
    return j.select(
        "requester_id", "addressee_id", status.alias("status"),
        F.coalesce(F.col("r._resp_at"), F.col("created_at")).alias("updated_at"), "created_at",
    )


PROFILE = ["username", "full_name", "public_id"]


def friend_list(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted friends seen from both ends, with the friend's profile, latest change first."""
    acc = edges.filter(F.col("status") == "accepted")
    both = acc.select(F.col("requester_id").alias("user_id"), F.col("addressee_id").alias("friend_id"), "updated_at").unionByName(
        acc.select(F.col("addressee_id").alias("user_id"), F.col("requester_id").alias("friend_id"), "updated_at")
    )
    prof = users.select(F.col("user_id").alias("friend_id"), *PROFILE)
    w = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), F.col("friend_id").asc())
    return both.join(prof, "friend_id", "left").select(
        "user_id", F.row_number().over(w).cast("int").alias("pos"), "friend_id", *PROFILE, "updated_at"
    )


def pending_friend_requests(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Incoming pending requests per addressee, with the requester's profile."""
    prof = users.select(F.col("user_id").alias("requester_id"), *PROFILE)
    return edges.filter(F.col("status") == "pending").join(prof, "requester_id").select(
        "addressee_id", "requester_id", *PROFILE, F.col("created_at").alias("requested_at")
    )


# ------------------------------------------------------------------ system messages and outbox

def order_system_messages(food_orders: DataFrame, venues: DataFrame) -> DataFrame:
    """One automated message per new order in the customer and vendor thread, labelled with a short code."""
    v = venues.select("venue_id", F.col("merchant_id").alias("vendor_id"), F.col("name").alias("venue_name"))
    o = distinct_orders(food_orders, "user_id", "venue_id", "created_at", "total_amount").join(v, "venue_id")
    code = F.upper(F.substring(F.col("order_id").cast("string"), -6, 6))
    return o.select(
        "order_id",
        sorted_pair_id("system", "user_id", "vendor_id").alias("thread_id"),
        F.col("vendor_id").alias("sender_id"),
        F.concat(F.lit("Order #"), code).alias("label"),
        F.col("created_at").alias("sent_at"),
        F.concat(F.lit("Order placed at "), F.col("venue_name"), F.lit(" — "), F.col("total_amount").cast("string")).alias("text"),
    )


STATUS_NOTICES = ["confirmed", "preparing", "ready", "completed", "cancelled"]


def notification_outbox(
    food_orders: DataFrame,
    venues: DataFrame,
    merchants: DataFrame,
    users: DataFrame,
    status_changes: DataFrame,
    friend_requests: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """One outbox row per recipient and channel; recipients unknown to users or merchants give none.

    status_changes: (request_id, order_id, outcome, status_after); friend_requests:
    (request_id, addressee_id, outcome); messages: (message_id, sender_id, recipient_id).
    """
    cols = ["source_id", "channel", "kind", "recipient_id", "address"]
    m = merchants.select(F.col("merchant_id").alias("recipient_id"), F.col("email").alias("m_email"))
    u = users.select(F.col("user_id").alias("recipient_id"), F.col("email").alias("u_email"), F.col("fcm_token").alias("token"))
    orders = distinct_orders(food_orders, "venue_id", "user_id").withColumnRenamed("user_id", "customer_id")
    new_orders = (
        orders.join(venues.select("venue_id", F.col("merchant_id").alias("recipient_id")), "venue_id")
        .join(m, "recipient_id")
        .select(
            F.concat(F.lit("order:"), F.col("order_id").cast("string")).alias("source_id"),
            F.lit("email").alias("channel"), F.lit("new_order").alias("kind"), "recipient_id", F.col("m_email").alias("address"),
        )
    )
    is_expo = F.coalesce(F.col("token").startswith(EXPO_PREFIX), F.lit(False))
    changes = (
        status_changes.filter((F.col("outcome") == "applied") & F.col("status_after").isin(*STATUS_NOTICES))
        .join(orders.select("order_id", F.col("customer_id").alias("recipient_id")), "order_id")
        .join(u, "recipient_id")
        .select(
            F.concat(F.lit("status:"), F.col("request_id").cast("string")).alias("source_id"),
            F.lit("order_status").alias("kind"), "recipient_id", "u_email", "token",
            F.explode(F.when(is_expo, F.array(F.lit("email"), F.lit("push"))).otherwise(F.array(F.lit("email")))).alias("channel"),
        )
        .select("source_id", "channel", "kind", "recipient_id", F.when(F.col("channel") == "email", F.col("u_email")).otherwise(F.col("token")).alias("address"))
    )
    friends = (
        friend_requests.filter(F.col("outcome") == "created")
        .select("request_id", F.col("addressee_id").alias("recipient_id"))
        .join(u.select("recipient_id"), "recipient_id")
        .select(
            F.concat(F.lit("friend:"), F.col("request_id").cast("string")).alias("source_id"),
            F.lit("in_app").alias("channel"), F.lit("friend_request").alias("kind"), "recipient_id",
            F.lit(None).cast("string").alias("address"),
        )
    )
    pushes = (
        messages.filter(F.col("recipient_id") != F.col("sender_id"))
        .select("message_id", F.col("recipient_id"))
        .join(u, "recipient_id")
        .filter(is_expo)
        .select(
            F.concat(F.lit("message:"), F.col("message_id").cast("string")).alias("source_id"),
            F.lit("push").alias("channel"), F.lit("message").alias("kind"), "recipient_id", F.col("token").alias("address"),
        )
    )
    return new_orders.unionByName(changes).unionByName(friends).unionByName(pushes).select(*cols)


# ------------------------------------------------------------------ latest values and toggles

def latest_push_tokens(api_requests: DataFrame) -> DataFrame:
    """Latest push token per user by (received_at, request_id); older late rows never win."""
    r = requests_on(api_requests, path="/api/notifications/token").filter(F.col("user_id").isNotNull())
    r = r.select("user_id", "request_id", "received_at", jstr("v", "fcm_token").alias("token")).filter(
        F.col("token").isNotNull() & (F.col("token") != "")
    )
    last = r.groupBy("user_id").agg(F.max_by(F.struct("token", "received_at"), F.struct("received_at", "request_id")).alias("t"))
    return last.select(
        "user_id", F.col("t.token").alias("token"), F.col("t.received_at").alias("updated_at"),
        F.col("t.token").startswith(EXPO_PREFIX).alias("is_expo"),
    )


def saved_venue_list(api_requests: DataFrame, venues: DataFrame) -> DataFrame:
    """Currently saved venues per user from save toggles: a pair is saved after an odd number of toggles."""
    r = requests_on(api_requests, pattern=r"^/api/venues/[0-9]+/save$").filter(F.col("user_id").isNotNull())
    pairs = r.groupBy("user_id", F.col("path_id").alias("venue_id")).agg(
        F.count("*").alias("toggles"), F.max_by("received_at", F.struct("received_at", "request_id")).alias("saved_at")
    ).filter(F.col("toggles") % 2 == 1)
    j = pairs.join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id")
    w = Window.partitionBy("user_id").orderBy(F.col("saved_at").desc(), F.col("venue_id").asc())
    return j.select(
        "user_id", "venue_id", "venue_name", F.col("toggles").cast("bigint"), "saved_at",
        F.row_number().over(w).cast("int").alias("rank"),
    )
