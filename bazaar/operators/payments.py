"""Payment webhooks: signature check, parsing, exactly-once credits and reconciliation.

The signature check is the one per-row Python routine: Spark has no HMAC
function, so it runs as an Arrow-batched pandas UDF. The secret lives in the
UDF's closure, so it never appears in a plan or in any output column.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bazaar.functions.columns import TOTAL, first_by_order, jint, jlong, jnumber, jstr, total
from bazaar.operators.orders import LEDGER_COLUMNS, distinct_orders
from bazaar.sources.requests import requests_on

WEBHOOK_PATH = "/api/payments/webhook"
DEFAULT_SECRET = "sk_test_invented_0000000000000000"


def hmac_sha512_hex(secret: str):
    """A vectorised UDF giving the hex HMAC-SHA512 of each text's UTF-8 bytes under `secret`."""
    key = secret.encode("utf-8")

    @pandas_udf("string")
    def sign(body: pd.Series) -> pd.Series:
        return body.map(
            lambda b: None if b is None else hmac.new(key, b.encode("utf-8"), hashlib.sha512).hexdigest()
        )

    return sign


def webhook_requests(api_requests: DataFrame) -> DataFrame:
    """Distinct webhook requests, whatever their status code."""
    return requests_on(api_requests, path=WEBHOOK_PATH, handled_only=False, extra=["signature", "ingested_at"])


def verify_payment_log(api_requests: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Authentic when body and signature are present and the signature is the body's HMAC-SHA512."""
    return verify_payment_log_rows(webhook_requests(api_requests), secret)


def verify_payment_log_rows(r: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The signature check on webhook rows that already carry the parsed body `v`."""
    missing = F.col("signature").isNull() | F.col("body").isNull()
    expected = hmac_sha512_hex(secret)(F.col("body"))
    authentic = ~missing & (F.lower("signature") == expected)
    reason = F.when(missing, "missing_signature").when(~authentic, "bad_signature")
    return r.select(
        "request_id", "received_at", "ingested_at", "body", "v", "user_id",
        F.coalesce(authentic, F.lit(False)).alias("authentic"), reason.alias("reason"),
    )


def charge_fields(v: str | Column = "v") -> list[Column]:
    amount = jnumber(v, "data.amount")
    return [
        jstr(v, "event").alias("event"),
        jstr(v, "data.reference").alias("reference"),
        (amount / F.lit(100)).cast(TOTAL).alias("amount"),
        jstr(v, "data.metadata.type").alias("kind"),
        jlong(v, "data.metadata.user_id").alias("user_id"),
        jlong(v, "data.metadata.order_id").alias("order_id"),
        jlong(v, "data.metadata.booking_id").alias("booking_id"),
        jlong(v, "data.metadata.event_id").alias("event_id"),
        jlong(v, "data.metadata.ticket_type_id").alias("ticket_type_id"),
        jint(v, "data.metadata.quantity").alias("quantity"),
    ]


def parsed_webhooks(verified: DataFrame) -> DataFrame:
    """Authentic webhooks with their charge fields and a malformed flag (body unparsable, or a
    charge.success without reference or amount)."""
    a = verified.filter(F.col("authentic")).select("request_id", "received_at", "ingested_at", "v", *charge_fields())
    malformed = F.col("v").isNull() | (
        (F.col("event") == "charge.success") & (F.col("reference").isNull() | F.col("amount").isNull())
    )
    return a.withColumn("malformed", malformed)


FIELDS = ["reference", "amount", "kind", "user_id", "order_id", "booking_id", "event_id", "ticket_type_id", "quantity"]


def payment_event_scan(api_requests: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Successful charges from authentic webhooks, and malformed bodies flagged with NULL fields."""
    return scan_rows(parsed_webhooks(verify_payment_log(api_requests, secret)))


def scan_rows(p: DataFrame) -> DataFrame:
    """Charge records from parsed authentic webhooks: charge.success rows and malformed bodies."""
    keep = p.filter(F.col("malformed") | (F.col("event") == "charge.success"))
    return keep.select(
        "request_id", "received_at", "ingested_at", "malformed",
        *[F.when(~F.col("malformed"), F.col(c)).alias(c) for c in FIELDS],
    )


def wallet_topups(charges: DataFrame) -> DataFrame:
    """Wallet credits from successful top-up charges, the first arrival per reference only."""
    ok = charges.filter(
        ~F.col("malformed") & (F.col("kind") == "wallet_topup") & F.col("user_id").isNotNull() & (F.col("amount") > 0)
    )
    first = first_by_order(ok, ["reference"], [F.col("received_at"), F.col("request_id")])
    return first.select(
        "reference", "user_id", "amount", F.col("received_at").alias("credited_at"), "request_id"
    )


ORDER_KINDS = ["food_order", "property_booking", "event_ticket"]


def reconcile_payments(charges: DataFrame, food_orders: DataFrame, stays: DataFrame) -> DataFrame:
    """Match order, stay and ticket charges to what they pay for, first arrival per reference."""
    c = charges.filter(~F.col("malformed") & F.col("kind").isin(*ORDER_KINDS))
    c = first_by_order(c, ["reference"], [F.col("received_at"), F.col("request_id")])
    orders = distinct_orders(food_orders, *LEDGER_COLUMNS).select(
        F.col("order_id").alias("_oid"), F.col("user_id").alias("_ouser"), F.col("total_amount").alias("_odue")
    )
    st = stays.select(F.col("stay_id").alias("_sid"), F.col("user_id").alias("_suser"), F.col("total_amount").alias("_sdue"))
    j = c.join(
        orders, (F.col("kind") == "food_order") & (F.col("order_id") == F.col("_oid")) & (F.col("user_id") == F.col("_ouser")), "left"
    ).join(
        st, (F.col("kind") == "property_booking") & (F.col("booking_id") == F.col("_sid")) & (F.col("user_id") == F.col("_suser")), "left"
    )
    target = F.coalesce("_oid", "_sid")
    due = F.coalesce("_odue", "_sdue")
    ticket = F.col("kind") == "event_ticket"
    outcome = (
        F.when(ticket & (F.col("quantity") >= 1), "create_purchase")
        .when(ticket, "unmatched")
        .when(target.isNull(), "unmatched")
        .otherwise("mark_paid")
    )
    return j.select(
        "reference",
        "kind",
        target.alias("target_id"),
        outcome.alias("outcome"),
        "amount",
        due.cast(TOTAL).alias("amount_due"),
        (F.col("amount") != due).alias("mismatch"),
        F.when(ticket & (F.col("quantity") >= 1), F.round(F.col("amount") / F.col("quantity"), 2)).cast(TOTAL).alias("unit_price"),
        F.when(ticket, F.round(F.col("amount") * F.lit(5) / F.lit(100), 2)).cast(TOTAL).alias("fee"),
        "request_id",
        "received_at",
        "user_id",
        "event_id",
        "ticket_type_id",
        "quantity",
    )


def charge_matches(charges: DataFrame, food_orders: DataFrame, stays: DataFrame) -> DataFrame:
    """Whether each successful charge has what it pays for: its order or stay (same user), at least one
    ticket, or a signed-in user and a positive amount for a top-up."""
    orders = distinct_orders(food_orders, *LEDGER_COLUMNS).select(F.col("order_id").alias("_oid"), F.col("user_id").alias("_ouser"))
    st = stays.select(F.col("stay_id").alias("_sid"), F.col("user_id").alias("_suser"))
    j = charges.join(
        orders, (F.col("kind") == "food_order") & (F.col("order_id") == F.col("_oid")) & (F.col("user_id") == F.col("_ouser")), "left"
    ).join(
        st, (F.col("kind") == "property_booking") & (F.col("booking_id") == F.col("_sid")) & (F.col("user_id") == F.col("_suser")), "left"
    )
    matched = (
        F.when(F.col("kind") == "food_order", F.col("_oid").isNotNull())
        .when(F.col("kind") == "property_booking", F.col("_sid").isNotNull())
        .when(F.col("kind") == "event_ticket", F.coalesce(F.col("quantity") >= 1, F.lit(False)))
        .when(F.col("kind") == "wallet_topup", F.col("user_id").isNotNull() & F.coalesce(F.col("amount") > 0, F.lit(False)))
        .otherwise(F.lit(False))
    )
    return j.withColumn("matched", matched).drop("_oid", "_ouser", "_sid", "_suser")


def webhook_dispositions(
    api_requests: DataFrame, food_orders: DataFrame, stays: DataFrame, secret: str = DEFAULT_SECRET
) -> DataFrame:
    """One disposition per webhook request: rejected, malformed, ignored, repeat, unmatched or applied."""
    verified = verify_payment_log(api_requests, secret)
    parsed = parsed_webhooks(verified).select("request_id", "malformed", "event", *FIELDS)
    charges = payment_event_scan(api_requests, secret)
    rec = reconcile_payments(charges, food_orders, stays).select(
        "request_id", F.col("outcome").alias("_rec")
    )
    j = verified.select("request_id", "received_at", "authentic").join(parsed, "request_id", "left").join(
        rec, "request_id", "left"
    )
    success = F.col("authentic") & ~F.coalesce("malformed", F.lit(True)) & (F.col("event") == "charge.success")
    from pyspark.sql import Window

    # Only successful charges are ranked by reference; any other request is alone in its partition.
    charge = F.coalesce(success, F.lit(False))
    w = Window.partitionBy(F.when(charge, F.col("reference")), F.when(~charge, F.col("request_id"))).orderBy("received_at", "request_id")
    j = j.withColumn("_nth", F.row_number().over(w))
    topup_bad = (F.col("kind") == "wallet_topup") & (F.col("user_id").isNull() | ~F.coalesce(F.col("amount") > 0, F.lit(False)))
    known_kind = F.col("kind").isin("wallet_topup", *ORDER_KINDS)
    disposition = (
        F.when(~F.col("authentic"), "rejected")
        .when(F.col("malformed"), "malformed")
        .when(~F.coalesce(F.col("event") == "charge.success", F.lit(False)), "ignored")
        .when(F.col("_nth") > 1, "repeat")
        .when((F.col("_rec") == "unmatched") | topup_bad | ~F.coalesce(known_kind, F.lit(False)), "unmatched")
        .otherwise("applied")
    )
    return j.select(
        "request_id",
        "received_at",
        F.when(F.col("authentic") & ~F.col("malformed"), F.col("reference")).alias("reference"),
        disposition.alias("disposition"),
    )


def settlement_audit(charges: DataFrame, food_orders: DataFrame, stays: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders, stays and tickets marked paid through the gateway, each with the charge that settles it.

    A charge settles one record: of those with its reference the one created first. Repeated confirmations
    of a reference count once, by the first to arrive. Outcome: no_charge, short, over or settled.
    """
    marked = (F.col("payment_status") == "paid") & F.col("payment_method").isin("card", "transfer")
    record = lambda rows, kind, key, reference: rows.filter(marked).select(
        F.lit(kind).alias("kind"), F.col(key).alias("record_id"), F.col(reference).alias("reference"), "created_at", total("total_amount").alias("amount_due"))
    records = record(
        distinct_orders(food_orders, "payment_status", "payment_method", "payment_ref", "created_at", "total_amount"), "food_order", "order_id", "payment_ref"
    ).unionByName(record(stays, "stay", "stay_id", "booking_code")).unionByName(record(purchases, "ticket", "purchase_id", "payment_ref"))
    paid = charges.filter(~F.col("malformed") & F.col("reference").isNotNull()).groupBy("reference").agg(
        F.min_by("amount", F.struct("received_at", "request_id")).alias("amount_paid"))
    first = records.filter(F.col("reference").isNotNull()).groupBy("reference").agg(
        F.min(F.struct("created_at", "kind", "record_id")).alias("first")).select("reference", "first.kind", "first.record_id")
    settled = first.join(paid, "reference").select("kind", "record_id", total("amount_paid").alias("amount_paid"))
    outcome = (
        F.when(F.col("amount_paid").isNull(), "no_charge").when(F.col("amount_paid") < F.col("amount_due"), "short")
        .when(F.col("amount_paid") > F.col("amount_due"), "over").otherwise("settled")
    )
    return records.join(settled, ["kind", "record_id"], "left").select(
        "kind", "record_id", "reference", "amount_due", "amount_paid", outcome.alias("outcome"))
