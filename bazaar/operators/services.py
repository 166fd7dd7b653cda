"""Bookable services and generic tier bookings: catalogue with slots, pricing, histories and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, as_of_ts

SLOT = "struct<slot_id:bigint,slot_date:date,start_time:string,end_time:string,capacity:int,booked:int,is_full:boolean>"


def services_with_slots(services: DataFrame, slots: DataFrame, as_of: str | None = None) -> DataFrame:
    """Available services by name, each with its available slots from the as-of day on.

    services: (service_id, venue_id, name, price, duration_mins, is_available);
    slots: (slot_id, service_id, slot_date, start_time, end_time, capacity, booked, is_available).
    Full slots stay listed (flagged); a service without slots has an empty list.
    """
    day = F.to_date(as_of_ts(as_of))
    s = slots.filter(F.col("is_available") & (F.col("slot_date") >= day)).select(
        "service_id",
        F.struct(
            "slot_id", "slot_date", "start_time", "end_time", "capacity", "booked",
            (F.col("booked") >= F.col("capacity")).alias("is_full"),
        ).alias("slot"),
    )
    per = s.groupBy("service_id").agg(
        F.array_sort(
            F.collect_list("slot"),
            lambda a, b: F.when(a["slot_date"] < b["slot_date"], -1).when(a["slot_date"] > b["slot_date"], 1)
            .when(a["start_time"] < b["start_time"], -1).when(a["start_time"] > b["start_time"], 1)
            .when(a["slot_id"] < b["slot_id"], -1).when(a["slot_id"] > b["slot_id"], 1).otherwise(0),
        ).alias("slots")
    )
    out = services.filter(F.col("is_available")).join(per, "service_id", "left")
    return out.select(
        "service_id", "venue_id", "name", "price", "duration_mins",
        F.coalesce("slots", F.array().cast(f"array<{SLOT}>")).alias("slots"),
    ).orderBy("name", "service_id")


def price_bookings(requests: DataFrame, tiers: DataFrame, services: DataFrame) -> DataFrame:
    """Unit price times quantity for service and tier bookings; a booking with no tier costs nothing.

    A request without a quantity of at least one, such as one whose body is unreadable, has no price.

    requests: (request_id, kind 'service'|'tier', target_id, quantity); tiers: (tier_id, price);
    services: (service_id, price).
    """
    t = tiers.select(F.col("tier_id").alias("_tid"), F.col("price").alias("_tier_price"))
    s = services.select(F.col("service_id").alias("_sid"), F.col("price").alias("_service_price"))
    j = requests.join(t, (F.col("kind") == "tier") & (F.col("target_id") == F.col("_tid")), "left").join(
        s, (F.col("kind") == "service") & (F.col("target_id") == F.col("_sid")), "left"
    )
    unit = (
        F.when(F.coalesce(F.col("quantity") < 1, F.lit(True)), F.lit(None))
        .when(F.col("kind") == "service", F.col("_service_price"))
        .when(F.col("target_id").isNull(), F.lit(0))
        .otherwise(F.col("_tier_price"))
    )
    outcome = F.when(F.coalesce(F.col("quantity") < 1, F.lit(True)), "bad_quantity").when(unit.isNull(), "unknown_target").otherwise("priced")
    return j.select(
        "request_id", "kind", "target_id", "quantity", unit.cast("decimal(12,2)").alias("unit_price"),
        F.when(unit.isNotNull(), unit * F.col("quantity")).cast(TOTAL).alias("total"), outcome.alias("outcome"),
    )


def booking_history(bookings: DataFrame, venues: DataFrame, listings: DataFrame, status: str | None = None) -> DataFrame:
    """Each user's bookings with their optional venue and event, newest first.

    bookings: (booking_id, user_id, venue_id?, event_id?, tier_id?, quantity, total_amount, status, created_at).
    """
    b = bookings if status is None else bookings.filter(F.col("status") == status)
    j = b.join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id", "left").join(
        listings.select("event_id", F.col("title").alias("event_title"), "event_date"), "event_id", "left"
    )
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("booking_id").desc())
    return j.select(
        "user_id", F.row_number().over(w).cast("int").alias("pos"), "booking_id", "status", "quantity", "total_amount",
        "venue_id", "venue_name", "event_id", "event_title", "event_date", "created_at",
    )


def service_schedule(
    bookings: DataFrame, services: DataFrame, slots: DataFrame, venues: DataFrame, users: DataFrame, view: str = "customer"
) -> DataFrame:
    """Service bookings with service, slot, venue and customer; customers see the latest slot first, venues the earliest.

    bookings: (booking_id, user_id, service_id, slot_id, quantity, status, created_at).
    """
    j = (
        bookings.join(services.select("service_id", F.col("name").alias("service_name"), "venue_id"), "service_id")
        .join(slots.select("slot_id", "slot_date", "start_time", "end_time"), "slot_id")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id")
        .join(users.select("user_id", F.col("full_name").alias("customer_name")), "user_id")
    )
    owner, order = ("user_id", [F.col("slot_date").desc(), F.col("start_time").desc(), F.col("booking_id").desc()]) if view == "customer" else (
        "venue_id", [F.col("slot_date").asc(), F.col("start_time").asc(), F.col("booking_id").asc()])
    w = Window.partitionBy(owner).orderBy(*order)
    return j.select(
        F.lit(view).alias("view"), F.col(owner).alias("owner_id"), F.row_number().over(w).cast("int").alias("pos"),
        "booking_id", "service_name", "slot_date", "start_time", "end_time", "venue_name", "customer_name", "quantity", "status",
    )
