"""Pricing, eligibility, refund and check-in rules applied to logged requests.

Each job joins the requests to the rates or policies they depend on and
applies native column expressions. Money is exact decimal arithmetic, rounded
half up where the rule rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, jdate, jint, jlong, jnumber, jstr
from bazaar.functions.windows import hour_bucket, running_sum
from bazaar.operators.ingest import ticket_types
from bazaar.operators.orders import LEDGER_COLUMNS, distinct_orders
from bazaar.sources.requests import requests_on

EVENT_PURCHASE = r"^/api/events/[0-9]+/purchase$"
STAY_BOOKING = r"^/api/properties/[0-9]+/book$"
STAY_CANCEL = r"^/api/properties/bookings/[0-9]+/cancel$"
ORDER_CANCEL = r"^/api/food-orders/[0-9]+/cancel$"

TICKET_FEE_PCT = 5
STAY_FEE_PCT = 8


def _pct(amount: Column, pct) -> Column:
    return amount.cast("decimal(20,4)") * F.lit(pct).cast("decimal(7,2)") / F.lit(100)


# ------------------------------------------------------------------ tickets

def ticket_requests(api_requests: DataFrame) -> DataFrame:
    """Logged ticket purchase requests with event, type and quantity from path and body."""
    r = requests_on(api_requests, pattern=EVENT_PURCHASE)
    return r.select(
        "request_id",
        "received_at",
        "user_id",
        F.col("path_id").alias("event_id"),
        jlong("v", "ticket_type_id").alias("ticket_type_id"),
        jint("v", "quantity").alias("quantity"),
        jstr("v", "payment_method").alias("payment_method"),
        F.col("v").isNotNull().alias("body_ok"),
    )


def price_tickets(api_requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Unit price (early-bird strictly before its deadline), total, and a 5% fee that is not added."""
    req = ticket_requests(api_requests).filter(
        F.col("body_ok") & F.col("ticket_type_id").isNotNull() & (F.col("quantity") >= 1)
    )
    types = ticket_types(listings).dropDuplicates(["event_id", "ticket_type_id"])
    j = req.join(types, ["event_id", "ticket_type_id"])
    early = (
        F.col("early_bird_price").isNotNull()
        & F.col("early_bird_deadline").isNotNull()
        & (F.col("received_at") < F.col("early_bird_deadline"))
    )
    unit = F.when(early, F.col("early_bird_price")).otherwise(F.col("price")).cast("decimal(12,2)")
    total = (unit * F.col("quantity")).cast(TOTAL)
    return j.select(
        "request_id",
        "event_id",
        "ticket_type_id",
        "quantity",
        unit.alias("unit_price"),
        total.alias("total"),
        F.round(_pct(total, TICKET_FEE_PCT), 2).cast(TOTAL).alias("fee"),
    )


# ------------------------------------------------------------------ stays

def stay_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_on(api_requests, pattern=STAY_BOOKING)
    return r.select(
        "request_id",
        "received_at",
        "user_id",
        F.col("path_id").alias("property_id"),
        jdate("v", "check_in_date").alias("check_in_date"),
        jdate("v", "check_out_date").alias("check_out_date"),
        jint("v", "guests").alias("guests"),
        jstr("v", "payment_method").alias("payment_method"),
    ).filter(F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull())


def price_stays(api_requests: DataFrame, properties: DataFrame) -> DataFrame:
    """Stay prices: the check-in day's rate (weekend for Friday or Saturday) on every night, plus 8% in whole units."""
    req = stay_requests(api_requests)
    props = properties.select("property_id", "base_price_per_night", "weekend_price", F.lit(True).alias("_known"))
    j = req.join(props, "property_id", "left")
    nights = F.datediff("check_out_date", "check_in_date")
    outcome = (
        F.when(F.col("_known").isNull(), "unknown_property")
        .when((nights < 1) | (F.col("check_in_date") < F.to_date("received_at")), "bad_dates")
        .otherwise("priced")
    )
    weekend = F.dayofweek("check_in_date").isin(6, 7) & F.col("weekend_price").isNotNull()
    rate = F.when(weekend, F.col("weekend_price")).otherwise(F.col("base_price_per_night"))
    base = (rate * nights).cast(TOTAL)
    fee = F.round(_pct(base, STAY_FEE_PCT), 0).cast(TOTAL)
    priced = outcome == "priced"
    return j.select(
        "request_id",
        "property_id",
        nights.cast("int").alias("nights"),
        outcome.alias("outcome"),
        F.when(priced, base).alias("base_amount"),
        F.when(priced, fee).alias("service_fee"),
        F.when(priced, (base + fee).cast(TOTAL)).alias("total"),
        "received_at",
        "user_id",
        "check_in_date",
        "check_out_date",
        "payment_method",
    )


def _week_span(start: Column, end_exclusive: Column) -> Column:
    """Week numbers covered by the nights [start, end); a zero-night range covers its start week."""
    first = F.floor(F.unix_date(start) / 7)
    last = F.floor(F.unix_date(F.greatest(F.date_sub(end_exclusive, 1), start)) / 7)
    return F.sequence(first.cast("bigint"), last.cast("bigint"))


def overlapping_pairs(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Pairs on one property whose half-open date ranges overlap.

    Both sides carry property_id, check_in_date and check_out_date. Instead
    of pairing every row on a property, each side is spread over the weeks
    its nights cover and joined on (property, week); only pairs that share a
    week are compared, and each pair is kept once.
    """
    l = left.select(
        lkey, "property_id", F.col("check_in_date").alias("l_in"), F.col("check_out_date").alias("l_out"),
        F.explode(_week_span(F.col("check_in_date"), F.col("check_out_date"))).alias("_week"),
    )
    r = right.select(
        rkey, "property_id", F.col("check_in_date").alias("r_in"), F.col("check_out_date").alias("r_out"),
        F.explode(_week_span(F.col("check_in_date"), F.col("check_out_date"))).alias("_week"),
    )
    return (
        l.join(r, ["property_id", "_week"])
        .filter((F.col("r_in") < F.col("l_out")) & (F.col("r_out") > F.col("l_in")))
        .select(lkey, rkey, "property_id")
        .dropDuplicates([lkey, rkey])
    )


def stay_conflicts(api_requests: DataFrame, properties: DataFrame, stays: DataFrame) -> DataFrame:
    """Priced stay requests and uncancelled stored stays on the same property whose ranges overlap."""
    req = price_stays(api_requests, properties).filter(F.col("outcome") == "priced")
    existing = stays.filter(F.col("booking_status") != "cancelled")
    return overlapping_pairs(req, existing, "request_id", "stay_id")


# ------------------------------------------------------------------ promos

def promo_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_on(api_requests, path="/api/promo/validate").filter(F.col("v").isNotNull())
    return r.select(
        "request_id",
        "received_at",
        "user_id",
        F.upper(jstr("v", "code")).alias("code"),
        jlong("v", "venue_id").alias("venue_id"),
        jnumber("v", "order_amount").alias("order_amount"),
    )


def promo_usage_before(requests: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Per request: orders with its code created strictly before it, overall and by the same user.

    Requests and orders are interleaved per code in time order; a running
    count of orders then gives every request its usage with one sort per
    code, instead of pairing each request with every order of its code.
    """
    orders = (
        distinct_orders(food_orders, "promo_code", "user_id", "created_at")
        .filter(F.col("promo_code").isNotNull())
        .select(F.upper("promo_code").alias("code"), "user_id", F.col("created_at").alias("ts"), F.lit(1).alias("is_order"), F.lit(None).cast("bigint").alias("request_id"))
    )
    reqs = requests.filter(F.col("code").isNotNull()).select(
        "code", "user_id", F.col("received_at").alias("ts"), F.lit(0).alias("is_order"), "request_id"
    )
    both = orders.unionByName(reqs)
    # At an equal instant a request sorts before the order, so only strictly earlier orders count.
    # Two-level running counts keep a code used by a large share of orders spread over its hours.
    order = ["ts", "is_order"]
    counted = running_sum(both, ["code"], order, "is_order", hour_bucket("ts"), "uses")
    counted = running_sum(counted, ["code", "user_id"], order, "is_order", hour_bucket("ts"), "user_uses")
    return counted.filter(F.col("is_order") == 0).select("request_id", "uses", "user_uses")


def promo_eligibility(api_requests: DataFrame, promo_codes: DataFrame, food_orders: DataFrame) -> DataFrame:
    """The first failing rule for each promo validation, or ok."""
    req = promo_requests(api_requests)
    usage = promo_usage_before(req, food_orders)
    promos = promo_codes.select(
        "code", "is_active", "valid_from", "valid_until", "max_uses", F.col("venue_id").alias("promo_venue_id"),
        "per_user_limit", "min_order_amount", "discount_type", "discount_value", "max_discount",
        F.lit(True).alias("_known"),
    )
    j = req.join(promos, "code", "left").join(usage, "request_id", "left")
    uses = F.coalesce("uses", F.lit(0))
    user_uses = F.coalesce("user_uses", F.lit(0))
    reason = (
        F.when(F.col("_known").isNull() | ~F.col("is_active"), "invalid")
        .when(
            F.coalesce(F.col("received_at") < F.col("valid_from"), F.lit(False))
            | F.coalesce(F.col("received_at") > F.col("valid_until"), F.lit(False)),
            "expired",
        )
        .when(F.coalesce(uses >= F.col("max_uses"), F.lit(False)), "exhausted")
        .when(F.col("promo_venue_id").isNotNull() & ~F.col("promo_venue_id").eqNullSafe(F.col("venue_id")), "wrong_venue")
        .when(F.coalesce(user_uses >= F.col("per_user_limit"), F.lit(False)), "limit_reached")
        .when(F.coalesce(F.col("order_amount") < F.coalesce("min_order_amount", F.lit(0)), F.lit(False)), "below_minimum")
        .otherwise("ok")
    )
    return j.withColumn("reason", reason)


def promo_discounts(api_requests: DataFrame, promo_codes: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Discount for each eligible validation: capped percentage or fixed amount, half up to a whole unit."""
    ok = promo_eligibility(api_requests, promo_codes, food_orders).filter(F.col("reason") == "ok")
    pct = F.col("order_amount") * F.col("discount_value") / F.lit(100)
    pct = F.when(F.col("max_discount").isNotNull(), F.least(pct, F.col("max_discount"))).otherwise(pct)
    raw = F.when(F.col("discount_type") == "percentage", pct).when(F.col("discount_type") == "fixed", F.col("discount_value"))
    discount = F.round(raw, 0).cast(TOTAL)
    return ok.select(
        "request_id", "code", discount.alias("discount"), (F.col("order_amount") - discount).cast(TOTAL).alias("new_total")
    )


# ------------------------------------------------------------------ cancellations

def _first_success(df: DataFrame, key: str, eligible: Column) -> Column:
    """True on the first eligible request per key by (received_at, request_id)."""
    w = Window.partitionBy(key, eligible).orderBy("received_at", "request_id")
    return eligible & (F.row_number().over(w) == 1)


REFUND_RULES = {
    # policy: [(minimum days before check-in, refund percent)], first match wins, else 0
    "flexible": [(1, 100)],
    "moderate": [(5, 100), (1, 50)],
    "strict": [(14, 100), (7, 50)],
}


def refund_percent(policy: Column, days: Column) -> Column:
    expr = F.lit(0)
    branches = None
    for name, steps in REFUND_RULES.items():
        inner = F.lit(0)
        for min_days, pct in reversed(steps):
            inner = F.when(days >= min_days, F.lit(pct)).otherwise(inner)
        branches = F.when(policy == name, inner) if branches is None else branches.when(policy == name, inner)
    return branches.otherwise(expr)


def stay_refunds(api_requests: DataFrame, stays: DataFrame, properties: DataFrame) -> DataFrame:
    """Guest stay cancellations: refund percent by policy and days to check-in; credited only if paid."""
    req = requests_on(api_requests, pattern=STAY_CANCEL).select(
        "request_id", "received_at", "user_id", F.col("path_id").alias("stay_id")
    )
    s = stays.select(
        "stay_id", "property_id", F.col("user_id").alias("owner_id"), "check_in_date", "total_amount",
        "payment_status", "booking_status", F.lit(True).alias("_known"),
    ).join(properties.select("property_id", "cancellation_policy"), "property_id", "left")
    j = req.join(s, "stay_id", "left")
    eligible = (
        F.col("_known").isNotNull()
        & F.col("user_id").eqNullSafe(F.col("owner_id"))
        & F.col("booking_status").isin("pending", "confirmed")
    )
    j = j.withColumn("_win", _first_success(j, "stay_id", F.coalesce(eligible, F.lit(False))))
    outcome = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(~F.col("user_id").eqNullSafe(F.col("owner_id")), "not_owner")
        .when(~F.col("_win"), "not_cancellable")
        .otherwise("cancelled")
    )
    micros = F.unix_micros(F.to_timestamp(F.col("check_in_date"))) - F.unix_micros("received_at")
    days = F.ceil(micros.cast("decimal(20,0)") / F.lit(86_400_000_000)).cast("int")
    policy = F.coalesce("cancellation_policy", F.lit("moderate"))
    pct = refund_percent(policy, days)
    refund = (F.col("total_amount") * pct / F.lit(100)).cast(TOTAL)
    ok = outcome == "cancelled"
    return j.select(
        "request_id",
        "stay_id",
        outcome.alias("outcome"),
        F.when(ok, days).alias("days"),
        F.when(ok, pct).cast("int").alias("refund_pct"),
        F.when(ok, refund).alias("refund_amount"),
        F.when(ok, F.when(F.col("payment_status") == "paid", refund).otherwise(F.lit(0).cast(TOTAL))).alias("credited_amount"),
        "received_at",
        F.col("owner_id").alias("user_id"),
    )


def order_refunds(api_requests: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Customer cancellations: allowed from pending or confirmed; paid orders are refunded in full."""
    req = requests_on(api_requests, pattern=ORDER_CANCEL).select(
        "request_id", "received_at", "user_id", F.col("path_id").alias("order_id")
    )
    o = distinct_orders(food_orders, *LEDGER_COLUMNS).select(
        "order_id", F.col("user_id").alias("owner_id"), "order_status", "payment_status", "total_amount",
        F.lit(True).alias("_known"),
    )
    j = req.join(o, "order_id", "left")
    eligible = (
        F.col("_known").isNotNull()
        & F.col("user_id").eqNullSafe(F.col("owner_id"))
        & F.col("order_status").isin("pending", "confirmed")
    )
    j = j.withColumn("_win", _first_success(j, "order_id", F.coalesce(eligible, F.lit(False))))
    outcome = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(~F.col("user_id").eqNullSafe(F.col("owner_id")), "not_owner")
        .when(~F.col("_win"), "not_cancellable")
        .otherwise("cancelled")
    )
    refund = F.when(F.col("payment_status") == "paid", F.col("total_amount")).otherwise(F.lit(0))
    return j.select(
        "request_id",
        "order_id",
        outcome.alias("outcome"),
        F.when(outcome == "cancelled", refund).cast(TOTAL).alias("refund"),
        "received_at",
        F.col("owner_id").alias("user_id"),
    )


# ------------------------------------------------------------------ reservations

def reservation_checkins(api_requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Check-in scans labelled not found, early, expired or ok by UTC date, with the new status."""
    req = requests_on(api_requests, path="/api/reservations/checkin").filter(F.col("v").isNotNull())
    req = req.select("request_id", "received_at", jstr("v", "qr_code").alias("qr_code"))
    res = reservations.select("qr_code", "reservation_id", "reservation_date", "status").dropDuplicates(["qr_code"])
    j = req.join(res, "qr_code", "left")
    day = F.to_date("received_at")
    outcome = (
        F.when(F.col("reservation_id").isNull(), "not_found")
        .when(day < F.col("reservation_date"), "early")
        .when(day > F.col("reservation_date"), "expired")
        .otherwise("ok")
    )
    new_status = F.when(outcome == "ok", F.when(F.col("status").isin("pending", "confirmed"), "seated").otherwise(F.col("status")))
    return j.select("request_id", "reservation_id", outcome.alias("outcome"), new_status.alias("new_status"))


def preorder_totals(reservations: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Pre-order price from the menu (unknown items skipped) and points: 20 with any submitted line, else 10."""
    lines = reservations.select("reservation_id", F.explode("pre_order_lines").alias("l"))
    menu = menu_items.select(F.col("item_id").alias("_item"), F.col("price").alias("_price")).dropDuplicates(["_item"])
    priced = (
        lines.join(menu, F.col("l.menu_item_id") == F.col("_item"))
        .groupBy("reservation_id")
        .agg(F.count("*").alias("priced_lines"), F.sum(F.col("_price") * F.col("l.quantity")).alias("preorder_total"))
    )
    submitted = F.size(F.coalesce("pre_order_lines", F.array())) > 0
    return reservations.select("reservation_id", "user_id", "created_at", submitted.alias("_sub")).join(
        priced, "reservation_id", "left"
    ).select(
        "reservation_id",
        F.coalesce("priced_lines", F.lit(0)).cast("bigint").alias("priced_lines"),
        F.coalesce("preorder_total", F.lit(0)).cast(TOTAL).alias("preorder_total"),
        F.when(F.col("_sub"), 20).otherwise(10).cast("int").alias("points"),
        "user_id",
        "created_at",
    )
