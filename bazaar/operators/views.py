"""Nested views and feeds: parents with their children as arrays of structs.

Children embedded in the parent row (order lines, rooms, ticket types) are
reshaped in place with higher-order functions, which needs no shuffle. Children
held in another table are aggregated per parent first and then joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import nonzero, trim_ws
from bazaar.operators.orders import distinct_orders


def orders_with_items(food_orders: DataFrame, users: DataFrame, venues: DataFrame) -> DataFrame:
    """Each distinct order with customer and venue names and its lines nested in stored order."""
    items = F.transform(
        F.coalesce(F.col("lines"), F.array()),
        lambda l: F.struct(
            l["menu_item_id"].alias("menu_item_id"),
            l["name"].alias("name"),
            l["quantity"].alias("quantity"),
            l["unit_price"].alias("unit_price"),
        ),
    )
    return (
        distinct_orders(
            food_orders, "user_id", "venue_id", "total_amount", "payment_status", "order_status", "created_at", "lines"
        )
        .join(users.select("user_id", F.col("full_name").alias("customer_name")), "user_id", "left")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id", "left")
        .select(
            "order_id",
            "user_id",
            "venue_id",
            "customer_name",
            "venue_name",
            "total_amount",
            "payment_status",
            "order_status",
            "created_at",
            items.alias("items"),
        )
    )


def reservations_with_preorders(
    reservations: DataFrame, menu_items: DataFrame, users: DataFrame, venues: DataFrame
) -> DataFrame:
    """Reservations with guest and venue names and their pre-ordered dishes priced from the venue's menu."""
    lines = reservations.select(
        "reservation_id", "venue_id", F.posexplode("pre_order_lines").alias("pos", "l")
    )
    menu = menu_items.select(
        F.col("item_id").alias("menu_item_id"), "venue_id", F.col("name").alias("m_name"), F.col("price").alias("m_price")
    )
    priced = (
        lines.join(menu, (lines["l.menu_item_id"] == menu["menu_item_id"]) & (lines["venue_id"] == menu["venue_id"]))
        .groupBy("reservation_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("pos"),
                        F.struct(
                            F.col("l.menu_item_id").alias("menu_item_id"),
                            F.col("m_name").alias("name"),
                            F.col("l.quantity").alias("quantity"),
                            F.col("m_price").alias("unit_price"),
                        ).alias("line"),
                    )
                )
            ).alias("_p")
        )
        .select("reservation_id", F.transform("_p", lambda x: x["line"]).alias("preorder"))
    )
    return (
        reservations.join(priced, "reservation_id", "left")
        .join(users.select("user_id", F.col("full_name").alias("guest_name")), "user_id", "left")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id", "left")
        .select(
            "reservation_id",
            "user_id",
            "venue_id",
            "guest_name",
            "venue_name",
            "reservation_date",
            "arrival_time",
            "party_size",
            "status",
            "preorder",
        )
    )


def sold_per_type(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("ticket_type_id").agg(F.sum("quantity").alias("sold"))


def ticket_types_with_sales(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per event: its distinct ticket types sorted by id, each with sold and available counts."""
    types = listings.select("event_id", F.explode("ticket_types").alias("t")).select(
        "event_id",
        F.col("t.ticket_type_id").alias("ticket_type_id"),
        F.col("t.name").alias("name"),
        F.col("t.price").alias("price"),
        F.col("t.quantity_total").alias("quantity_total"),
    )
    sold = sold_per_type(purchases)
    j = types.join(sold, "ticket_type_id", "left").withColumn("sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    elem = F.struct(
        "ticket_type_id",
        "name",
        "price",
        "quantity_total",
        "sold",
        (nonzero("quantity_total") - F.col("sold")).cast("bigint").alias("available"),
    )
    return j.groupBy("event_id").agg(F.array_sort(F.array_distinct(F.collect_list(elem))).alias("types"))


def events_with_ticket_types(listings: DataFrame, merchants: DataFrame, purchases: DataFrame) -> DataFrame:
    """Events with organizer name and their distinct ticket types with sold and available counts."""
    org = merchants.select(F.col("merchant_id").alias("organizer_id"), F.col("business_name").alias("organizer_name"))
    return (
        listings.select("event_id", "title", "event_date", "status", "organizer_id")
        .join(org, "organizer_id", "left")
        .join(ticket_types_with_sales(listings, purchases), "event_id", "left")
        .select("event_id", "title", "event_date", "status", "organizer_name", "types")
    )


def valid_rooms(rooms: Column) -> Column:
    """Rooms with a name and a price, in submitted order, with default guests and quantity."""
    numbered = F.transform(rooms, lambda r, i: F.struct(r.alias("r"), (i + 1).alias("room_no")))
    kept = F.filter(
        numbered, lambda x: (F.length(trim_ws(x["r"]["name"])) > 0) & x["r"]["price_per_night"].isNotNull()
    )
    return kept


def property_detail(
    properties: DataFrame, merchants: DataFrame, stays: DataFrame, reviews: DataFrame, n_reviews: int = 10
) -> DataFrame:
    """Property page: valid rooms, the latest reviews and the date ranges already booked.

    `reviews` holds accepted property reviews (request_id, property_id, user_id,
    overall_rating, review_text, reviewed_at).
    """
    rooms = F.transform(
        valid_rooms(F.col("rooms")),
        lambda x: F.struct(
            x["r"]["name"].alias("name"),
            x["r"]["price_per_night"].alias("price_per_night"),
            F.coalesce(nonzero(x["r"]["max_guests"]), F.lit(2)).alias("max_guests"),
            F.coalesce(nonzero(x["r"]["quantity"]), F.lit(1)).alias("quantity"),
        ),
    )
    rooms = F.when(F.size(F.coalesce(rooms, F.array())) > 0, rooms)
    w = Window.partitionBy("property_id").orderBy(F.col("reviewed_at").desc(), F.col("request_id").desc())
    latest = (
        reviews.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n_reviews)
        .groupBy("property_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("_rn"),
                        F.struct("request_id", "user_id", "overall_rating", "review_text", "reviewed_at").alias("x"),
                    )
                )
            ).alias("_r")
        )
        .select("property_id", F.transform("_r", lambda e: e["x"]).alias("reviews"))
    )
    booked = (
        stays.filter(F.col("booking_status") != "cancelled")
        .groupBy("property_id")
        .agg(F.array_sort(F.collect_list(F.struct("check_in_date", "check_out_date"))).alias("booked"))
    )
    host = merchants.select(F.col("merchant_id").alias("host_id"), F.col("business_name").alias("host_name"))
    empty_reviews = F.array().cast(
        "array<struct<request_id:bigint,user_id:bigint,overall_rating:int,review_text:string,reviewed_at:timestamp>>"
    )
    empty_booked = F.array().cast("array<struct<check_in_date:date,check_out_date:date>>")
    return (
        properties.select("property_id", "name", "host_id", rooms.alias("rooms"))
        .join(host, "host_id", "left")
        .join(latest, "property_id", "left")
        .join(booked, "property_id", "left")
        .select(
            "property_id",
            "name",
            "host_name",
            "rooms",
            F.coalesce("reviews", empty_reviews).alias("reviews"),
            F.coalesce("booked", empty_booked).alias("booked"),
        )
    )


def menu_tree(menu_items: DataFrame, include_unavailable: bool = False) -> DataFrame:
    """Each venue's menu: categories in display order with their items; uncategorised items last as Other."""
    listed = F.lit(True) if include_unavailable else F.col("is_available")
    item = F.struct(
        (~F.col("is_popular")).alias("_k1"),
        F.col("name").alias("_k2"),
        F.col("item_id").alias("_k3"),
        F.struct("item_id", "name", "price", "is_popular").alias("item"),
    )
    cats = (
        menu_items.groupBy("venue_id", "category_id")
        .agg(
            F.min("category_sort").alias("category_sort"),
            F.min("category_name").alias("category_name"),
            F.array_sort(F.collect_list(F.when(listed, item))).alias("_items"),
        )
        .withColumn("items", F.transform("_items", lambda e: e["item"]))
        .filter(F.col("category_id").isNotNull() | (F.size("items") > 0))
    )
    uncategorised = F.col("category_id").isNull()
    elem = F.struct(
        uncategorised.alias("_k0"),
        F.col("category_sort").alias("_k1"),
        F.col("category_id").alias("_k2"),
        F.struct(
            "category_id",
            F.when(uncategorised, F.lit("Other")).otherwise(F.col("category_name")).alias("name"),
            "items",
        ).alias("c"),
    )
    return (
        cats.groupBy("venue_id")
        .agg(F.array_sort(F.collect_list(elem)).alias("_c"))
        .select("venue_id", F.transform("_c", lambda e: e["c"]).alias("categories"))
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows under `order`, numbered from 1 (a global top-k, then a window over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def reservation_feed(reservations: DataFrame, users: DataFrame, venues: DataFrame, n: int = 100) -> DataFrame:
    """Admin feed of the newest table reservations with guest and venue."""
    j = (
        reservations.join(users.select("user_id", F.col("full_name").alias("guest_name")), "user_id")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id")
        .select("reservation_id", "created_at", "guest_name", "venue_name", "reservation_date", "arrival_time", "party_size", "status")
    )
    out = _ranked_top(j, [F.col("created_at").desc(), F.col("reservation_id").desc()], n)
    return out.select("rank", *j.columns)


def order_feed(food_orders: DataFrame, users: DataFrame, venues: DataFrame, n: int = 100) -> DataFrame:
    """Admin feed of the newest food orders with customer and venue details."""
    j = (
        distinct_orders(food_orders, "user_id", "venue_id", "created_at", "total_amount", "payment_status", "order_status")
        .join(users.select("user_id", F.col("full_name").alias("customer_name"), F.col("email").alias("customer_email")), "user_id")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id")
        .select(
            "order_id", "created_at", "customer_name", "customer_email", "venue_name",
            "total_amount", "payment_status", "order_status",
        )
    )
    out = _ranked_top(j, [F.col("created_at").desc(), F.col("order_id").desc()], n)
    return out.select("rank", *[c for c in j.columns])


def stay_feed(
    stays: DataFrame,
    properties: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    n: int = 100,
    guest_id: int | None = None,
    host_id: int | None = None,
    booking_code: str | None = None,
) -> DataFrame:
    """Feed of the newest stays with property, guest and host.

    Without a scope it is the admin feed; a guest, host or booking code
    narrows it to that guest's trips, that host's bookings or one booking.
    """
    if guest_id is not None:
        stays = stays.filter(F.col("user_id") == guest_id)
    if booking_code is not None:
        stays = stays.filter(F.col("booking_code") == booking_code)
    if host_id is not None:
        properties = properties.filter(F.col("host_id") == host_id)
    j = (
        stays.join(properties.select("property_id", "host_id", F.col("name").alias("property_name")), "property_id")
        .join(users.select("user_id", F.col("full_name").alias("guest_name")), "user_id")
        .join(merchants.select(F.col("merchant_id").alias("host_id"), F.col("business_name").alias("host_name")), "host_id", "left")
        .select(
            "stay_id", "created_at", "property_name", "guest_name", "host_name", "check_in_date",
            "check_out_date", "total_amount", "booking_status", "payment_status",
        )
    )
    out = _ranked_top(j, [F.col("created_at").desc(), F.col("stay_id").desc()], n)
    return out.select("rank", *[c for c in j.columns])


def listings_with_owner(venues: DataFrame, properties: DataFrame, listings: DataFrame, merchants: DataFrame) -> DataFrame:
    """All venues, properties and events with their owning vendor's name; orphans are kept."""
    rows = (
        venues.select(F.lit("venue").alias("kind"), F.col("venue_id").alias("listing_id"), "name", F.col("merchant_id").alias("owner_id"))
        .unionByName(
            properties.select(F.lit("property").alias("kind"), F.col("property_id").alias("listing_id"), "name", F.col("host_id").alias("owner_id"))
        )
        .unionByName(
            listings.select(F.lit("event").alias("kind"), F.col("event_id").alias("listing_id"), F.col("title").alias("name"), F.col("merchant_id").alias("owner_id"))
        )
    )
    owners = merchants.select(F.col("merchant_id").alias("owner_id"), F.col("business_name").alias("owner_name"))
    return rows.join(owners, "owner_id", "left").select("kind", "listing_id", "name", "owner_id", "owner_name")


def ticket_units(purchases: DataFrame) -> DataFrame:
    """One row per ticket: a purchase of quantity q >= 1 issues units 1..q with code CPTKT-<purchase>-<n>."""
    return purchases.filter(F.col("quantity") >= 1).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("quantity"))).alias("unit_no")
    ).withColumn(
        "ticket_code", F.concat(F.lit("CPTKT-"), F.col("purchase_id").cast("string"), F.lit("-"), F.col("unit_no").cast("string"))
    )


def issue_tickets(purchases: DataFrame) -> DataFrame:
    """Tickets issued by each purchase, whatever its payment status; unknown types still issue."""
    return ticket_units(purchases).select(
        "ticket_code", "purchase_id", F.col("unit_no").cast("int"), "event_id", "ticket_type_id", "user_id"
    )


def sold_counts(purchases: DataFrame) -> DataFrame:
    """New sold count per ticket type from the issued tickets."""
    return purchases.filter(F.col("quantity") >= 1).groupBy("event_id", "ticket_type_id").agg(
        F.sum("quantity").cast("bigint").alias("sold")
    )


def user_tickets(purchases: DataFrame, listings: DataFrame, venues: DataFrame) -> DataFrame:
    """Every issued ticket of a known event and type, with buyer, type, event and place."""
    types = listings.select(
        "event_id",
        F.col("title").alias("event_title"),
        "event_date",
        F.col("venue_id").alias("ev_venue_id"),
        F.col("address").alias("ev_address"),
        F.explode("ticket_types").alias("t"),
    ).select(
        "event_id", "event_title", "event_date", "ev_venue_id", "ev_address",
        F.col("t.ticket_type_id").alias("ticket_type_id"), F.col("t.name").alias("type_name"),
    ).dropDuplicates(["event_id", "ticket_type_id"])
    places = venues.select(F.col("venue_id").alias("ev_venue_id"), F.col("name").alias("venue_name"))
    known = purchases.filter(F.col("quantity") >= 1).join(types, ["event_id", "ticket_type_id"]).join(places, "ev_venue_id", "left")
    return ticket_units(known).select(
        "ticket_code", "purchase_id", "user_id", "event_id", "ticket_type_id", "type_name", "event_title", "event_date",
        F.coalesce("venue_name", "ev_address").alias("place"),
    )


PUBLIC_PROFILE_COLUMNS = ["user_id", "full_name", "username", "public_id", "neighbourhood", "city"]


def public_profiles(users: DataFrame) -> DataFrame:
    """User rows safe to show: an allow-list of identifiers and display fields, no contact or credential columns."""
    return users.select(*PUBLIC_PROFILE_COLUMNS)


def moderation_queue(merchants: DataFrame, venues: DataFrame) -> DataFrame:
    """Vendors with pending KYC and venues that are not live (deleted ones included), newest first."""
    kyc = merchants.filter(F.col("kyc_status") == "pending").select(
        F.lit("kyc").alias("kind"),
        F.col("merchant_id").alias("id"),
        F.col("business_name").alias("name"),
        F.col("business_name").alias("owner_name"),
        "created_at",
        F.lit(None).cast("boolean").alias("is_deleted"),
    )
    owners = merchants.select("merchant_id", F.col("business_name").alias("owner_name"))
    ven = (
        venues.filter(~F.col("is_live"))
        .join(owners, "merchant_id", "left")
        .select(F.lit("venue").alias("kind"), F.col("venue_id").alias("id"), "name", "owner_name", "created_at", "is_deleted")
    )
    return kyc.unionByName(ven).orderBy(F.col("created_at").desc(), "kind", "id")
