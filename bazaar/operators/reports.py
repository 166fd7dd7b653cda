"""Vendor and platform reports.

Every report aggregates each fact table on its own key *before* joining to
the small dimension tables, so independent one-to-many branches never multiply
each other and the wide shuffles carry partial aggregates, not raw rows. A hot
venue or event costs one partial-aggregate row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, as_of_ts, nonzero, sum_total, zero_total
from bazaar.operators.orders import DEFAULT_COMMISSION, distinct_orders, platform_fee, price_food_orders

def _paid():
    return F.col("payment_status") == "paid"


def _food_by_venue(food_orders: DataFrame) -> DataFrame:
    """Per venue: distinct orders of any status and their paid revenue."""
    return (
        distinct_orders(food_orders, "venue_id", "total_amount", "payment_status")
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("food_orders"),
            F.sum(F.when(_paid(), F.col("total_amount"))).alias("food_revenue"),
        )
    )


def _by_merchant(per_venue: DataFrame, venues: DataFrame, measures: list[str]) -> DataFrame:
    """Roll per-venue partial results up to the venue's merchant."""
    return (
        per_venue.join(venues.select("venue_id", "merchant_id"), "venue_id")
        .groupBy("merchant_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def _paid_stays_by_host(stays: DataFrame, properties: DataFrame) -> DataFrame:
    per_property = stays.filter(_paid()).groupBy("property_id").agg(F.sum("total_amount").alias("stay_revenue"))
    return (
        per_property.join(properties.select("property_id", F.col("host_id").alias("merchant_id")), "property_id")
        .groupBy("merchant_id")
        .agg(F.sum("stay_revenue").alias("stay_revenue"))
    )


def _paid_tickets_by_merchant(purchases: DataFrame, listings: DataFrame) -> DataFrame:
    per_event = purchases.filter(_paid()).groupBy("event_id").agg(F.sum("total_amount").alias("ticket_revenue"))
    return (
        per_event.join(listings.select("event_id", "merchant_id"), "event_id")
        .groupBy("merchant_id")
        .agg(F.sum("ticket_revenue").alias("ticket_revenue"))
    )


def revenue_by_vendor(
    merchants: DataFrame,
    venues: DataFrame,
    food_orders: DataFrame,
    properties: DataFrame,
    stays: DataFrame,
    listings: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Every vendor's food order count and paid food, stay and ticket revenue.

    Revenue is gross: refunded or cancelled rows that are still paid count.
    Each branch is aggregated on its own, then joined, largest total first.
    """
    food = _by_merchant(_food_by_venue(food_orders), venues, ["food_orders", "food_revenue"])
    stay = _paid_stays_by_host(stays, properties)
    ticket = _paid_tickets_by_merchant(purchases, listings)
    out = (
        merchants.select("merchant_id", "business_name")
        .join(food, "merchant_id", "left")
        .join(stay, "merchant_id", "left")
        .join(ticket, "merchant_id", "left")
        .select(
            "merchant_id",
            "business_name",
            F.coalesce("food_orders", F.lit(0)).cast("bigint").alias("food_orders"),
            F.coalesce("food_revenue", zero_total()).cast(TOTAL).alias("food_revenue"),
            F.coalesce("stay_revenue", zero_total()).cast(TOTAL).alias("stay_revenue"),
            F.coalesce("ticket_revenue", zero_total()).cast(TOTAL).alias("ticket_revenue"),
        )
        .withColumn("total_revenue", (F.col("food_revenue") + F.col("stay_revenue") + F.col("ticket_revenue")).cast(TOTAL))
    )
    return out.orderBy(F.col("total_revenue").desc(), F.col("merchant_id").asc())


def vendor_sales_summary(merchants: DataFrame, venues: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Food revenue, order count and average order value over all orders, any status."""
    per_venue = (
        distinct_orders(food_orders, "venue_id", "total_amount")
        .groupBy("venue_id")
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )
    m = _by_merchant(per_venue, venues, ["order_count", "revenue"])
    return merchants.select("merchant_id").join(m, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("revenue", zero_total()).cast(TOTAL).alias("revenue"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.round(F.col("revenue") / F.col("order_count"), 2), zero_total()).cast(TOTAL).alias("avg_order_value"),
    )


def vendor_venue_counts(merchants: DataFrame, venues: DataFrame) -> DataFrame:
    """Venues per vendor, deleted and unpublished ones included; 0 when none."""
    counts = venues.groupBy("merchant_id").agg(F.count("*").alias("venue_count"))
    return merchants.select("merchant_id", "business_name").join(counts, "merchant_id", "left").select(
        "merchant_id", "business_name", F.coalesce("venue_count", F.lit(0)).cast("bigint").alias("venue_count")
    )


def platform_stats(
    users: DataFrame,
    merchants: DataFrame,
    venues: DataFrame,
    properties: DataFrame,
    listings: DataFrame,
    food_orders: DataFrame,
    stays: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """One row of platform-wide figures; each part is a global aggregate of one table."""
    live_approved = (F.col("status") == "approved") & F.col("is_live")
    parts = [
        users.agg(F.count("*").alias("total_users")),
        merchants.agg(
            F.count_if(F.col("is_verified")).alias("active_vendors"),
            F.count_if(F.col("kyc_status") == "pending").alias("kyc_pending"),
        ),
        venues.agg(
            F.count_if(F.col("is_live")).alias("live_venues"),
            F.count_if(~F.col("is_live")).alias("pending_approval"),
        ),
        properties.agg(F.count_if(live_approved).alias("live_properties")),
        listings.agg(F.count_if(live_approved).alias("live_events")),
        distinct_orders(food_orders.filter(_paid()), "total_amount").agg(
            F.count("*").alias("total_orders"), sum_total(F.col("total_amount")).alias("food_revenue")
        ),
        stays.filter(_paid()).agg(
            F.count("*").alias("total_stays"), sum_total(F.col("total_amount")).alias("stays_revenue")
        ),
        purchases.filter(_paid()).agg(
            F.count("*").alias("total_tickets"), sum_total(F.col("total_amount")).alias("events_revenue")
        ),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)  # every part is a single-row global aggregate
    return row.select(
        F.col("total_users").cast("bigint"),
        F.col("active_vendors").cast("bigint"),
        F.col("live_venues").cast("bigint"),
        F.col("live_properties").cast("bigint"),
        F.col("live_events").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        F.col("total_stays").cast("bigint"),
        F.col("total_tickets").cast("bigint"),
        "food_revenue",
        "stays_revenue",
        "events_revenue",
        (F.col("food_revenue") + F.col("stays_revenue") + F.col("events_revenue")).cast(TOTAL).alias("total_revenue"),
        F.col("pending_approval").cast("bigint"),
        F.col("kyc_pending").cast("bigint"),
    )


FOOD_TYPES = ["restaurant", "bar", "cafe"]


def food_dashboard(merchants: DataFrame, venues: DataFrame, food_orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Food vendors with a venue: venues, paid orders and revenue, pending orders, paid orders in the last 7 days."""
    since = as_of_ts(as_of) - F.expr("INTERVAL 7 DAYS")
    vendors = merchants.filter(F.arrays_overlap(F.col("business_types"), F.array(*[F.lit(t) for t in FOOD_TYPES])))
    venue_counts = venues.groupBy("merchant_id").agg(F.count("*").alias("venue_count"))
    per_venue = (
        distinct_orders(food_orders, "venue_id", "payment_status", "total_amount", "order_status", "created_at")
        .groupBy("venue_id")
        .agg(
            F.count_if(_paid()).alias("paid_orders"),
            F.sum(F.when(_paid(), F.col("total_amount"))).alias("paid_revenue"),
            F.count_if(F.col("order_status") == "pending").alias("pending_orders"),
            F.count_if(_paid() & (F.col("created_at") > since)).alias("paid_last_7_days"),
        )
    )
    measures = ["paid_orders", "paid_revenue", "pending_orders", "paid_last_7_days"]
    orders = _by_merchant(per_venue, venues, measures)
    return (
        vendors.select("merchant_id")
        .join(venue_counts, "merchant_id")
        .join(orders, "merchant_id", "left")
        .select(
            "merchant_id",
            F.col("venue_count").cast("bigint"),
            F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
            F.coalesce("paid_revenue", zero_total()).cast(TOTAL).alias("paid_revenue"),
            F.coalesce("pending_orders", F.lit(0)).cast("bigint").alias("pending_orders"),
            F.coalesce("paid_last_7_days", F.lit(0)).cast("bigint").alias("paid_last_7_days"),
        )
    )


def stay_dashboard(merchants: DataFrame, properties: DataFrame, stays: DataFrame) -> DataFrame:
    """Hosts: properties (each once), confirmed and pending stays, paid stay revenue."""
    hosts = merchants.filter(
        F.coalesce(F.col("is_property_host"), F.lit(False))
        | F.coalesce(F.array_contains("business_types", "property"), F.lit(False))
    ).select("merchant_id")
    per_property = stays.groupBy("property_id").agg(
        F.count_if(F.col("booking_status") == "confirmed").alias("confirmed_stays"),
        F.count_if(F.col("booking_status") == "pending").alias("pending_stays"),
        F.sum(F.when(_paid(), F.col("total_amount"))).alias("paid_revenue"),
    )
    per_host = (
        properties.select("property_id", F.col("host_id").alias("merchant_id"))
        .join(per_property, "property_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("property_count"),
            F.sum("confirmed_stays").alias("confirmed_stays"),
            F.sum("pending_stays").alias("pending_stays"),
            F.sum("paid_revenue").alias("paid_revenue"),
        )
    )
    return hosts.join(per_host, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("property_count", F.lit(0)).cast("bigint").alias("property_count"),
        F.coalesce("confirmed_stays", F.lit(0)).cast("bigint").alias("confirmed_stays"),
        F.coalesce("pending_stays", F.lit(0)).cast("bigint").alias("pending_stays"),
        F.coalesce("paid_revenue", zero_total()).cast(TOTAL).alias("paid_revenue"),
    )


def event_dashboard(merchants: DataFrame, listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Organizers: events (each once), live events, paid purchases and paid ticket revenue."""
    organizers = merchants.filter(
        F.coalesce(F.col("is_event_organizer"), F.lit(False))
        | F.coalesce(F.array_contains("business_types", "events"), F.lit(False))
    ).select("merchant_id")
    per_event = purchases.filter(_paid()).groupBy("event_id").agg(
        F.count("*").alias("paid_purchases"), F.sum("total_amount").alias("paid_revenue")
    )
    per_org = (
        listings.select("event_id", "merchant_id", "is_live")
        .join(per_event, "event_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("is_live")).alias("live_events"),
            F.sum("paid_purchases").alias("paid_purchases"),
            F.sum("paid_revenue").alias("paid_revenue"),
        )
    )
    return organizers.join(per_org, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        F.coalesce("live_events", F.lit(0)).cast("bigint").alias("live_events"),
        F.coalesce("paid_purchases", F.lit(0)).cast("bigint").alias("paid_purchases"),
        F.coalesce("paid_revenue", zero_total()).cast(TOTAL).alias("paid_revenue"),
    )


def owed_orders(venues: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Distinct paid orders not yet paid out (a NULL payout status is owed), with fee and net."""
    commission = F.coalesce(F.col("commission_rate"), F.lit(DEFAULT_COMMISSION).cast("decimal(5,2)"))
    orders = distinct_orders(food_orders, "venue_id", "subtotal", "total_amount", "payment_status", "payout_status").filter(
        _paid() & ~F.col("payout_status").eqNullSafe("paid")
    )
    return (
        orders.select("order_id", "venue_id", "subtotal", "total_amount")
        .join(venues.select("venue_id", "merchant_id", "commission_rate"), "venue_id")
        .withColumn("fee", platform_fee(F.col("subtotal"), commission))
        .withColumn("net", (F.col("total_amount") - F.col("fee")).cast(TOTAL))
    )


def payout_balance(merchants: DataFrame, venues: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Amount each vendor is owed: paid totals minus platform fees over orders not yet paid out."""
    owed = owed_orders(venues, food_orders).groupBy("merchant_id").agg(
        F.sum("net").alias("balance"), F.count("*").alias("order_count")
    )
    return merchants.select("merchant_id").join(owed, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("balance", zero_total()).cast(TOTAL).alias("balance"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def payout_run(merchants: DataFrame, venues: DataFrame, food_orders: DataFrame, minimum: int = 1000) -> DataFrame:
    """Payout instructions in minor units for vendors with bank details and a balance of at least `minimum`."""
    has_bank = (F.length(F.col("payout_bank")) > 0) & (F.length(F.col("payout_account")) > 0)
    bal = payout_balance(merchants, venues, food_orders)
    return (
        merchants.filter(has_bank)
        .select("merchant_id", "payout_account")
        .join(bal, "merchant_id")
        .filter(F.col("balance") >= minimum)
        .select(
            "merchant_id",
            "balance",
            (F.col("balance") * 100).cast("bigint").alias("amount_minor"),
            "order_count",
            "payout_account",
        )
    )


def property_performance(properties: DataFrame, stays: DataFrame) -> DataFrame:
    """Per property: stays of any status and paid stay revenue."""
    per = stays.groupBy("property_id").agg(
        F.count("*").alias("stay_count"), F.sum(F.when(_paid(), F.col("total_amount"))).alias("paid_revenue")
    )
    return properties.select("property_id", "host_id").join(per, "property_id", "left").select(
        "property_id",
        "host_id",
        F.coalesce("stay_count", F.lit(0)).cast("bigint").alias("stay_count"),
        F.coalesce("paid_revenue", zero_total()).cast(TOTAL).alias("paid_revenue"),
    )


def event_sales(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per event: ticket types, paid revenue and paid ticket quantity, each counted once."""
    per = purchases.filter(_paid()).groupBy("event_id").agg(
        F.sum("total_amount").alias("paid_revenue"), F.sum("quantity").alias("paid_tickets")
    )
    types = F.when(F.col("ticket_types").isNull(), F.lit(0)).otherwise(F.size("ticket_types"))
    return listings.select("event_id", "title", types.cast("int").alias("ticket_types")).join(
        per, "event_id", "left"
    ).select(
        "event_id",
        "title",
        "ticket_types",
        F.coalesce("paid_revenue", zero_total()).cast(TOTAL).alias("paid_revenue"),
        F.coalesce("paid_tickets", F.lit(0)).cast("bigint").alias("paid_tickets"),
    )


def seat_occupancy(reservations: DataFrame, venues: DataFrame) -> DataFrame:
    """Seats taken per venue, date and exact arrival time, cancellations left out."""
    taken = (
        reservations.filter(F.col("status") != "cancelled")
        .groupBy("venue_id", "reservation_date", "arrival_time")
        .agg(F.count("*").alias("reservations"), F.sum("party_size").alias("seats_taken"))
    )
    seats = venues.select("venue_id", nonzero("total_seats").alias("total_seats"))
    return taken.join(seats, "venue_id", "left").select(
        "venue_id",
        "reservation_date",
        "arrival_time",
        F.col("reservations").cast("bigint"),
        F.col("seats_taken").cast("bigint"),
        F.col("total_seats").cast("int"),
        (F.col("total_seats") - F.col("seats_taken")).cast("bigint").alias("seats_left"),
    )


def ticket_inventory(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Tickets issued and left per ticket type, and issued against each event's capacity."""
    by_type = purchases.groupBy("ticket_type_id").agg(F.sum("quantity").alias("type_issued"))
    by_event = purchases.groupBy("event_id").agg(F.sum("quantity").alias("event_issued"))
    types = listings.select(
        "event_id", nonzero("max_capacity").alias("max_capacity"), F.explode("ticket_types").alias("t")
    ).select(
        "event_id",
        F.col("t.ticket_type_id").alias("ticket_type_id"),
        nonzero("t.quantity_total").alias("quantity_total"),
        "max_capacity",
    )
    j = types.join(by_type, "ticket_type_id", "left").join(by_event, "event_id", "left")
    type_issued = F.coalesce("type_issued", F.lit(0)).cast("bigint")
    event_issued = F.coalesce("event_issued", F.lit(0)).cast("bigint")
    return j.select(
        "event_id",
        "ticket_type_id",
        type_issued.alias("type_issued"),
        F.col("quantity_total").cast("int"),
        (F.col("quantity_total") - type_issued).cast("bigint").alias("type_left"),
        event_issued.alias("event_issued"),
        F.col("max_capacity").cast("int"),
        (F.col("max_capacity") - event_issued).cast("bigint").alias("event_left"),
    )


def top_items(venues: DataFrame, food_orders: DataFrame, k: int = 5) -> DataFrame:
    """Each vendor's k most ordered item names by number of order lines, with their revenue."""
    lines = (
        distinct_orders(food_orders, "venue_id", "lines")
        .select("venue_id", F.explode("lines").alias("l"))
        .groupBy("venue_id", F.col("l.name").alias("name"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.col("l.unit_price") * F.col("l.quantity")).alias("revenue"),
        )
    )
    per_merchant = (
        lines.join(venues.select("venue_id", "merchant_id"), "venue_id")
        .groupBy("merchant_id", "name")
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("merchant_id").orderBy(F.col("line_count").desc(), F.col("name").asc())
    return (
        per_merchant.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "merchant_id",
            F.col("rank").cast("int"),
            "name",
            F.col("line_count").cast("bigint"),
            F.coalesce("revenue", zero_total()).cast(TOTAL).alias("revenue"),
        )
    )


def vendor_monthly_statement(
    venues: DataFrame,
    food_orders: DataFrame,
    properties: DataFrame,
    stays: DataFrame,
    listings: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Per vendor and calendar month: paid food, stay and ticket revenue, food fees and net."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    fees = price_food_orders(food_orders, venues).select("order_id", "platform_fee")
    food = (
        distinct_orders(food_orders, "venue_id", "total_amount", "created_at", "payment_status")
        .filter(_paid())
        .select("order_id", "venue_id", "total_amount", month)
        .join(fees, "order_id", "left")
        .groupBy("venue_id", "month")
        .agg(F.sum("total_amount").alias("food_gross"), F.sum("platform_fee").alias("food_fees"))
        .join(venues.select("venue_id", "merchant_id"), "venue_id")
        .groupBy("merchant_id", "month")
        .agg(F.sum("food_gross").alias("food_gross"), F.sum("food_fees").alias("food_fees"))
    )
    stay = (
        stays.filter(_paid())
        .groupBy("property_id", month)
        .agg(F.sum("total_amount").alias("stay_gross"))
        .join(properties.select("property_id", F.col("host_id").alias("merchant_id")), "property_id")
        .groupBy("merchant_id", "month")
        .agg(F.sum("stay_gross").alias("stay_gross"))
    )
    ticket = (
        purchases.filter(_paid())
        .groupBy("event_id", month)
        .agg(F.sum("total_amount").alias("ticket_gross"))
        .join(listings.select("event_id", "merchant_id"), "event_id")
        .groupBy("merchant_id", "month")
        .agg(F.sum("ticket_gross").alias("ticket_gross"))
    )
    j = (
        food.join(stay, ["merchant_id", "month"], "full")
        .join(ticket, ["merchant_id", "month"], "full")
        .filter(F.col("merchant_id").isNotNull())
    )
    parts = {c: F.coalesce(c, zero_total()).cast(TOTAL) for c in ["food_gross", "food_fees", "stay_gross", "ticket_gross"]}
    return j.select(
        "merchant_id",
        "month",
        *[v.alias(k) for k, v in parts.items()],
        (parts["food_gross"] - parts["food_fees"] + parts["stay_gross"] + parts["ticket_gross"]).cast(TOTAL).alias("net"),
    )


def vendor_activity(
    venues: DataFrame,
    properties: DataFrame,
    listings: DataFrame,
    food_orders: DataFrame,
    reservations: DataFrame,
    purchases: DataFrame,
    stays: DataFrame,
) -> DataFrame:
    """Last change time per vendor and channel; a max is idempotent, so repeats need no removal."""
    vmap = venues.select("venue_id", "merchant_id")
    orders = (
        food_orders.groupBy("venue_id")
        .agg(F.max(F.greatest("created_at", "updated_at")).alias("t"))
        .join(vmap, "venue_id")
        .select("merchant_id", F.lit("orders").alias("channel"), "t")
    )
    resv = (
        reservations.groupBy("venue_id")
        .agg(F.max("created_at").alias("t"))
        .join(vmap, "venue_id")
        .select("merchant_id", F.lit("reservations").alias("channel"), "t")
    )
    ev_sales = purchases.groupBy("event_id").agg(F.max("created_at").alias("t")).join(
        listings.select("event_id", "merchant_id"), "event_id"
    )
    events = listings.select("merchant_id", F.col("created_at").alias("t")).unionByName(
        ev_sales.select("merchant_id", "t")
    ).select("merchant_id", F.lit("events").alias("channel"), "t")
    stay = (
        stays.groupBy("property_id")
        .agg(F.max("created_at").alias("t"))
        .join(properties.select("property_id", F.col("host_id").alias("merchant_id")), "property_id")
        .select("merchant_id", F.lit("stays").alias("channel"), "t")
    )
    return (
        orders.unionByName(resv)
        .unionByName(events)
        .unionByName(stay)
        .filter(F.col("merchant_id").isNotNull() & F.col("t").isNotNull())
        .groupBy("merchant_id", "channel")
        .agg(F.max("t").alias("last_change_at"))
    )


def distinct_customers_approx(food_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per venue (HyperLogLog++), exact distinct orders.

    The sketch is merged map-side, so a venue with a third of all orders
    costs one sketch per task. The exact order count is a separate aggregate
    over de-duplicated orders; mixing it into the same aggregate as a
    DISTINCT count would expand every row once per distinct aggregate.
    """
    customers = food_orders.groupBy("venue_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("customers")
    )
    orders = distinct_orders(food_orders, "venue_id").groupBy("venue_id").agg(F.count("*").cast("bigint").alias("orders"))
    return customers.join(orders, "venue_id").select("venue_id", "customers", "orders")


def order_value_quantiles(food_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid order totals per venue."""
    q = (
        distinct_orders(food_orders, "venue_id", "total_amount", "payment_status")
        .filter(_paid())
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
    )
    return q.select(
        "venue_id",
        F.col("n").cast("bigint"),
        F.col("p")[0].cast("decimal(12,2)").alias("p50"),
        F.col("p")[1].cast("decimal(12,2)").alias("p90"),
        F.col("p")[2].cast("decimal(12,2)").alias("p99"),
    )
