"""Account data: saved addresses, one-time code verification, in-app notifications and the
visibility of change-feed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import email_key, jstr, parse_body
from bazaar.operators.groups import connected_groups
from bazaar.sources.requests import distinct_requests

CODE_TTL_MICROS = 10 * 60 * 1_000_000


def default_addresses(addresses: DataFrame) -> DataFrame:
    """Each user's addresses with exactly one default: the latest one added as default.

    addresses: (address_id, user_id, label, address, is_default, added_at). The
    default is listed first, then the rest newest first.
    """
    w_user = Window.partitionBy("user_id")
    latest_default = F.max_by(F.when(F.col("is_default"), F.col("address_id")), F.when(F.col("is_default"), F.struct("added_at", "address_id"))).over(w_user)
    a = addresses.withColumn("_default_id", latest_default).withColumn("is_default", F.col("address_id") == F.coalesce("_default_id", F.lit(-1)))
    w = w_user.orderBy(F.col("is_default").desc(), F.col("added_at").desc(), F.col("address_id").desc())
    return a.select("user_id", F.row_number().over(w).cast("int").alias("pos"), "address_id", "label", "address", "is_default", "added_at")


def verification_outcomes(issued: DataFrame, attempts: DataFrame, registration: bool = True) -> DataFrame:
    """Decide each attempt against the latest code issued to the account before it.

    issued: (account, issue_id, code, issued_at); attempts: (attempt_id, account, code, attempted_at).
    Outcome in order: none (no code, or the code was already used), wrong,
    expired (more than 10 minutes after issue), ok. The first ok uses the code
    up. Without `registration`, none is reported as wrong.
    """
    iss = issued.select("account", "issue_id", F.col("code").alias("_issued_code"), F.col("issued_at").alias("_t"), F.lit(0).alias("_kind"),
                        F.lit(None).cast("bigint").alias("attempt_id"), F.lit(None).cast("string").alias("_try"))
    att = attempts.select("account", F.lit(None).cast("bigint").alias("issue_id"), F.lit(None).cast("string").alias("_issued_code"),
                          F.col("attempted_at").alias("_t"), F.lit(1).alias("_kind"), "attempt_id", F.col("code").alias("_try"))
    w = Window.partitionBy("account").orderBy("_t", "_kind", "issue_id", "attempt_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = iss.unionByName(att).withColumn("_cur", F.last(F.when(F.col("_kind") == 0, F.struct("issue_id", "_issued_code", "_t")), ignorenulls=True).over(w))
    a = u.filter(F.col("_kind") == 1)
    fresh = (F.unix_micros("_t") - F.unix_micros(F.col("_cur._t"))) <= CODE_TTL_MICROS
    match = F.col("_try") == F.col("_cur._issued_code")
    a = a.withColumn("_good", F.coalesce(match & fresh, F.lit(False)))
    first_ok = a.filter("_good").groupBy(F.col("_cur.issue_id").alias("_iid")).agg(F.min(F.struct("_t", "attempt_id")).alias("_first"))
    a = a.join(first_ok, F.col("_cur.issue_id") == F.col("_iid"), "left")
    used_before = F.coalesce(F.col("_first") < F.struct("_t", "attempt_id"), F.lit(False))
    none = "none" if registration else "wrong"
    outcome = (
        F.when(F.col("_cur").isNull() | used_before, F.lit(none))
        .when(~match, "wrong")
        .when(~fresh, "expired")
        .otherwise("ok")
    )
    return a.select("attempt_id", "account", F.col("_cur.issue_id").alias("issue_id"), outcome.alias("outcome"), F.col("_t").alias("attempted_at"))


def in_app_notifications(friend_requests: DataFrame, status_changes: DataFrame, food_orders: DataFrame) -> DataFrame:
    """In-app notifications: one per created friend request (to the addressee) and one per applied
    order status change (to the customer). Nothing in the log marks them read."""
    orders = food_orders.select("order_id", F.col("user_id").alias("_customer")).dropDuplicates(["order_id"])
    fr = friend_requests.filter(F.col("outcome") == "created").select(
        F.concat(F.lit("friend:"), F.col("request_id").cast("string")).alias("notification_id"),
        F.col("addressee_id").alias("user_id"), F.lit("friend_request").alias("type"), F.col("received_at").alias("created_at"),
        F.lit(False).alias("is_read"),
    )
    st = status_changes.filter(F.col("outcome") == "applied").join(orders, "order_id").select(
        F.concat(F.lit("status:"), F.col("request_id").cast("string")).alias("notification_id"),
        F.col("_customer").alias("user_id"), F.lit("order_status").alias("type"), F.col("received_at").alias("created_at"),
        F.lit(False).alias("is_read"),
    )
    return fr.unionByName(st)


def unread_counts(notifications: DataFrame) -> DataFrame:
    """Unread in-app notifications per user."""
    return notifications.groupBy("user_id").agg(F.count_if(~F.col("is_read")).cast("bigint").alias("unread"))


def visible_changes(changes: DataFrame) -> DataFrame:
    """Route each change (path, value, changed_at) to the subscribers allowed to see it.

    `chats/<thread>/...` goes to the thread's participants (the user ids in
    the thread id), `users/<id>/...` to that user, `vendors/<id>/...` to that
    vendor; any other path to nobody. Ids are compared whole, never as substrings.
    """
    seg = F.split("path", "/")
    root, second = F.get(seg, 0), F.get(seg, 1)
    parts = F.split(second, "_")
    chat_members = F.when(
        (root == "chats") & (F.size(parts) == 3),
        F.array_distinct(F.array(F.get(parts, 1), F.get(parts, 2))),
    )
    recipients = (
        F.when(root == "chats", F.transform(chat_members, lambda x: F.struct(F.lit("user").alias("kind"), x.try_cast("bigint").alias("id"))))
        .when(root == "users", F.array(F.struct(F.lit("user").alias("kind"), second.try_cast("bigint").alias("id"))))
        .when(root == "vendors", F.array(F.struct(F.lit("vendor").alias("kind"), second.try_cast("bigint").alias("id"))))
    )
    out = changes.select("path", "value", "changed_at", F.explode(F.coalesce(recipients, F.array().cast("array<struct<kind:string,id:bigint>>"))).alias("r"))
    return out.filter(F.col("r.id").isNotNull()).select(
        "path", F.col("r.kind").alias("subscriber_kind"), F.col("r.id").alias("subscriber_id"), "value", "changed_at"
    )


def change_feed(api_requests: DataFrame) -> DataFrame:
    """Tree changes implied by the request log: chat messages, push token registrations and
    vendor order status updates, as (path, value, changed_at)."""
    from bazaar.operators.social import chat_message_ingest
    from bazaar.sources.requests import requests_on

    msgs = chat_message_ingest(api_requests).select(
        F.concat_ws("/", F.lit("chats"), "thread_id", F.lit("messages"), F.col("message_id").cast("string")).alias("path"),
        F.to_json(F.struct("sender_id", "text", "type")).alias("value"),
        F.col("sent_at").alias("changed_at"),
    )
    tokens = requests_on(api_requests, path="/api/notifications/token").filter(F.col("user_id").isNotNull()).select(
        F.concat_ws("/", F.lit("users"), F.col("user_id").cast("string"), F.lit("fcm_token")).alias("path"),
        jstr("v", "fcm_token").alias("value"),
        F.col("received_at").alias("changed_at"),
    )
    status = requests_on(api_requests, pattern=r"^/api/vendor/orders/[0-9]+/status$").filter(F.col("merchant_id").isNotNull()).select(
        F.concat_ws("/", F.lit("vendors"), F.col("merchant_id").cast("string"), F.lit("orders"), F.col("path_id").cast("string")).alias("path"),
        jstr("v", "status").alias("value"),
        F.col("received_at").alias("changed_at"),
    )
    return msgs.unionByName(tokens).unionByName(status)


def user_suspensions(users: DataFrame, api_requests: DataFrame, decision_path: str = "/api/disputes") -> DataFrame:
    """Each user's suspension state after all admin decisions, and the POST requests that suspensions blocked.

    A request on `decision_path` is a decision on its user: an even id suspends, an odd one reinstates. It
    governs the requests after it, up to and including the next decision's own. Users without decisions
    keep their stored state, NULL counting as not suspended.
    """
    state = users.select("user_id", F.coalesce("is_suspended", F.lit(False)).alias("_stored"))
    post = F.coalesce(F.col("method") == "POST", F.lit(False))
    rows = distinct_requests(
        api_requests.filter(post | (F.col("path") == decision_path)), ["request_id", "user_id", "received_at", "method", "path"]
    ).select("request_id", "user_id", "received_at", post.alias("_post"),
             F.when(F.col("path") == decision_path, F.col("request_id") % 2 == 0).alias("_suspend"))
    w = Window.partitionBy("user_id").orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("_suspend", ignorenulls=True).over(w), F.col("_stored"))
    decided = F.col("_suspend").isNotNull()
    changes = rows.join(state, "user_id").withColumn("_before", before).groupBy("user_id").agg(
        F.max_by("_suspend", F.when(decided, F.struct("received_at", "request_id"))).alias("_last"),
        F.count("_suspend").alias("decisions"),
        F.max(F.when(F.col("_suspend") != F.col("_before"), F.col("received_at"))).alias("changed_at"),
        F.count_if(F.col("_post") & F.col("_before")).alias("blocked"),
    )
    return state.join(changes, "user_id", "left").select(
        "user_id", F.coalesce("_last", "_stored").alias("is_suspended"), F.coalesce("decisions", F.lit(0)).cast("bigint").alias("decisions"),
        "changed_at", F.coalesce("blocked", F.lit(0)).cast("bigint").alias("blocked"))


TOKEN_PATH = "/api/notifications/token"


def linked_accounts(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Groups of accounts that share a mailbox, phone or push token, directly or through other accounts.

    Phones are compared by their digits, push tokens as sent, be they stored with the user or registered at
    any time since. Every user gets a row: group_id is the group's smallest user id, group_size its users.
    A value that many accounts share links each of them to one account, so its links grow with the accounts
    and not with their pairs.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    kept = users.select("user_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), email_key("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), digits.alias("value")),
        F.struct(F.lit("token").alias("kind"), F.col("fcm_token").alias("value")))).alias("s")).select("user_id", "s.*")
    sent = api_requests.filter((F.col("path") == TOKEN_PATH) & F.col("user_id").isNotNull())
    sent = sent.select("user_id", F.lit("token").alias("kind"), jstr(parse_body("body"), "fcm_token").alias("value"))
    sent = sent.join(users.select("user_id"), "user_id", "left_semi")
    shared = kept.unionByName(sent).filter(F.col("value") != "")
    first = shared.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    links = shared.join(first.filter("first != last"), ["kind", "value"]).select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = connected_groups(links)
    grouped = users.select("user_id").join(found.select(F.col("node").alias("user_id"), "group_id"), "user_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("user_id", "group_id", "group_size")
