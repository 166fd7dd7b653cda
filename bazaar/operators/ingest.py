"""Ingestion: splitting embedded arrays into child tables, first-wins de-duplication,
and validation of submissions taken from the request log.

Rejected input is never dropped silently: validators return every row with an
`outcome` (or reason) so callers can append the accepted rows and quarantine
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import (
    TOTAL,
    email_key,
    first_by_order,
    jlong,
    jnumber,
    jstr,
    nonzero,
    trim_ws,
)
from bazaar.operators.orders import distinct_orders
from bazaar.sources.requests import requests_on


# ------------------------------------------------------------ nested splits

def order_lines(food_orders: DataFrame) -> DataFrame:
    """One row per line of each distinct order, with line total and validity."""
    lines = distinct_orders(food_orders, "lines").select("order_id", F.posexplode("lines").alias("pos", "l"))
    q, p = F.col("l.quantity"), F.col("l.unit_price")
    return lines.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("l.menu_item_id").alias("menu_item_id"),
        F.col("l.name").alias("name"),
        q.alias("quantity"),
        p.alias("unit_price"),
        (p * q).cast(TOTAL).alias("line_total"),
        F.coalesce((q >= 1) & (p >= 0), F.lit(False)).alias("valid"),
    )


def order_table(food_orders: DataFrame) -> DataFrame:
    """The order table written beside the lines: distinct orders without the lines column."""
    return distinct_orders(food_orders, *[c for c in food_orders.columns if c != "lines"])


def ticket_types(listings: DataFrame) -> DataFrame:
    """Ticket types split out of event listings, with price 0 and at most 6 per person by default."""
    t = listings.select("event_id", F.explode("ticket_types").alias("t"))
    return t.select(
        "event_id",
        F.col("t.ticket_type_id").alias("ticket_type_id"),
        F.col("t.name").alias("name"),
        F.coalesce(F.col("t.price"), F.lit(0).cast("decimal(12,2)")).alias("price"),
        F.col("t.early_bird_price").alias("early_bird_price"),
        F.col("t.early_bird_deadline").alias("early_bird_deadline"),
        F.col("t.quantity_total").alias("quantity_total"),
        F.coalesce(nonzero("t.max_per_person"), F.lit(6)).cast("int").alias("max_per_person"),
    )


def property_rooms(properties: DataFrame) -> DataFrame:
    """Rooms with a name and a price, numbered by submitted position, with default guests and quantity."""
    r = properties.select("property_id", F.posexplode("rooms").alias("pos", "r"))
    keep = (F.length(trim_ws("r.name")) > 0) & F.col("r.price_per_night").isNotNull()
    return r.filter(keep).select(
        "property_id",
        (F.col("pos") + 1).cast("int").alias("room_no"),
        F.col("r.name").alias("name"),
        F.col("r.price_per_night").alias("price_per_night"),
        F.coalesce(nonzero("r.max_guests"), F.lit(2)).cast("int").alias("max_guests"),
        F.coalesce(nonzero("r.quantity"), F.lit(1)).cast("int").alias("quantity"),
    )


def skipped_rooms(properties: DataFrame) -> DataFrame:
    """Count of submitted rooms skipped per property (no name or no price)."""
    kept = F.size(
        F.filter(F.coalesce("rooms", F.array()), lambda r: (F.length(trim_ws(r["name"])) > 0) & r["price_per_night"].isNotNull())
    )
    return properties.select("property_id", (F.size(F.coalesce("rooms", F.array())) - kept).alias("skipped"))


# ------------------------------------------------------------ first-wins keys

def account_dedup(users: DataFrame) -> DataFrame:
    """First account per normalised email and how many later sign-ups repeated it."""
    keyed = users.select("user_id", "full_name", "created_at", email_key("email").alias("email_key")).filter(
        F.col("email_key").isNotNull()
    )
    # An aggregate, reduced map-side, so one mailbox registered many times stays cheap.
    first = keyed.groupBy("email_key").agg(
        F.min_by(F.struct("user_id", "full_name", "created_at"), F.struct("created_at", "user_id")).alias("w"),
        F.count("*").alias("_n"),
    )
    return first.select(
        "email_key", "w.user_id", "w.full_name", "w.created_at", (F.col("_n") - 1).cast("bigint").alias("repeats")
    )


def account_merges(users: DataFrame) -> DataFrame:
    """Losing user ids with the winning account they map to."""
    keyed = users.select("user_id", "created_at", email_key("email").alias("email_key")).filter(F.col("email_key").isNotNull())
    winners = account_dedup(users).select("email_key", F.col("user_id").alias("winner_id"))
    # One winner row per key: a join that adaptive execution can split when one key is very common.
    return (
        keyed.join(winners, "email_key")
        .filter(F.col("user_id") != F.col("winner_id"))
        .select("user_id", "winner_id", "email_key")
    )


def vendor_register(merchants: DataFrame) -> DataFrame:
    """One vendor per normalised email: trimmed name, default type, host and organizer flags."""
    keyed = merchants.withColumn("email_key", email_key("email")).filter(F.col("email_key").isNotNull())
    ranked = keyed.groupBy("email_key").agg(
        F.min_by(F.struct("merchant_id", "business_name", "business_types"), F.struct("created_at", "merchant_id")).alias("w"),
        F.count("*").alias("_n"),
    ).select("email_key", "w.*", "_n")
    types = F.when(F.size(F.coalesce("business_types", F.array())) > 0, F.col("business_types")).otherwise(
        F.array(F.lit("restaurant"))
    )
    return ranked.select(
        "merchant_id",
        trim_ws("business_name").alias("business_name"),
        "email_key",
        types.alias("business_types"),
        F.array_contains(types, "property").alias("is_host"),
        F.array_contains(types, "events").alias("is_organizer"),
        (F.col("_n") - 1).cast("bigint").alias("duplicates"),
    )


def waitlist_signups(api_requests: DataFrame) -> DataFrame:
    """First waitlist sign-up per raw email (case and spaces matter), with the total count."""
    r = requests_on(api_requests, path="/api/waitlist", method="POST").filter(F.col("v").isNotNull())
    r = r.select(
        "request_id",
        "received_at",
        jstr("v", "email").alias("email"),
        jstr("v", "type").alias("type"),
        jstr("v", "business_name").alias("business_name"),
    ).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    first = first_by_order(r, ["email"], [F.col("received_at"), F.col("request_id")])
    # The total is a one-row global aggregate joined to every row, not a window over one partition.
    total = first.agg(F.count("*").cast("bigint").alias("signups_total"))
    return first.crossJoin(total).select(
        "email",
        "request_id",
        "type",
        "business_name",
        F.col("received_at").alias("signed_up_at"),
        "signups_total",
    )


# ------------------------------------------------------------ text import

def menu_text_import(api_requests: DataFrame) -> DataFrame:
    """Parse pasted menu text into categories and priced items, line by line.

    Lines empty after trimming are skipped. A line without a comma opens a
    category (numbered from 0 per request); other lines are `name, price,
    description` under the latest category. The price is the leading number
    of the second field, else 0.
    """
    r = requests_on(api_requests, path="/api/menu/import", handled_only=False)
    r = r.select("request_id", jlong("v", "venue_id").alias("venue_id"), jstr("v", "text").alias("text")).filter(
        F.col("venue_id").isNotNull() & F.col("text").isNotNull()
    )
    lines = r.select(
        "request_id", "venue_id", F.posexplode(F.split("text", "\n")).alias("pos", "raw")
    ).select(
        "request_id",
        "venue_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", "\r$", "").alias("line"),
    )
    lines = lines.filter(F.length(trim_ws("line")) > 0)
    is_cat = ~F.col("line").contains(",")
    w = Window.partitionBy("request_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_cat_no", F.sum(F.when(is_cat, 1).otherwise(0)).over(w)).withColumn(
        "_cat_name", F.last(F.when(is_cat, trim_ws("line")), ignorenulls=True).over(w)
    )
    fields = F.split("line", ",")
    price_txt = F.regexp_extract(trim_ws(F.get(fields, 1)), r"^([0-9]+(\.[0-9]+)?)", 1)
    desc = trim_ws(F.get(fields, 2))
    return lines.filter(~is_cat).select(
        "request_id",
        "venue_id",
        "line_no",
        F.when(F.col("_cat_no") > 0, F.col("_cat_no") - 1).cast("int").alias("category_index"),
        F.col("_cat_name").alias("category_name"),
        trim_ws(F.get(fields, 0)).alias("name"),
        F.coalesce(F.when(price_txt != "", price_txt).try_cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)")).alias("price"),
        F.when(desc != "", desc).alias("description"),
    )


# ------------------------------------------------------------ submissions

def review_submissions(api_requests: DataFrame) -> DataFrame:
    """Venue reviews: ratings that are whole numbers from 1 to 5 are approved, others rejected with a reason."""
    r = requests_on(api_requests, path="/api/reviews")
    rating_num = jnumber("v", "rating")
    whole = (rating_num == F.floor(rating_num)) & (rating_num >= 1) & (rating_num <= 5)
    venue = jlong("v", "venue_id")
    outcome = (
        F.when(F.col("v").isNull(), "unparsable")
        .when(F.col("user_id").isNull(), "no_user")
        .when(venue.isNull(), "no_venue")
        .when(~F.coalesce(whole, F.lit(False)), "bad_rating")
        .otherwise("approved")
    )
    return r.select(
        "request_id",
        "user_id",
        venue.alias("venue_id"),
        F.when(rating_num == F.floor(rating_num), rating_num).try_cast("int").alias("rating"),
        jstr("v", "comment").alias("comment"),
        outcome.alias("outcome"),
    )


def dispute_submissions(api_requests: DataFrame) -> DataFrame:
    """Disputes need a type and a description; accepted ones start open."""
    r = requests_on(api_requests, path="/api/disputes")
    typ, desc = jstr("v", "type"), jstr("v", "description")
    outcome = (
        F.when(F.col("v").isNull(), "unparsable")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.coalesce(typ, F.lit("")) == "", "missing_type")
        .when(F.coalesce(desc, F.lit("")) == "", "missing_description")
        .otherwise("accepted")
    )
    return r.select(
        "request_id",
        "user_id",
        typ.alias("type"),
        jlong("v", "reference_id").alias("reference_id"),
        desc.alias("description"),
        outcome.alias("outcome"),
        F.when(outcome == "accepted", F.lit("open")).alias("status"),
    )


def property_reviews(api_requests: DataFrame) -> DataFrame:
    """Accepted property reviews: a signed-in user and a whole overall_rating from 1 to 5."""
    r = requests_on(api_requests, pattern=r"^/api/properties/[0-9]+/reviews$")
    rating = jnumber("v", "overall_rating")
    ok = F.col("user_id").isNotNull() & F.col("v").isNotNull() & (rating == F.floor(rating)) & (rating >= 1) & (rating <= 5)
    return r.filter(ok).select(
        "request_id",
        F.col("path_id").alias("property_id"),
        "user_id",
        rating.cast("int").alias("overall_rating"),
        jstr("v", "review_text").alias("review_text"),
        F.col("received_at").alias("reviewed_at"),
    )


def property_ratings(api_requests: DataFrame) -> DataFrame:
    """Average overall rating (half up, 2 places) and review count per reviewed property."""
    return (
        property_reviews(api_requests)
        .groupBy("property_id")
        .agg(F.count("*").alias("review_count"), F.avg(F.col("overall_rating").cast("decimal(10,4)")).alias("_avg"))
        .select(
            "property_id",
            F.col("review_count").cast("bigint"),
            F.round("_avg", 2).cast("decimal(3,2)").alias("avg_rating"),
        )
    )


# ------------------------------------------------------------ codes

SLUG_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"


def venue_slugs(venues: DataFrame) -> DataFrame:
    """URL slugs: lower-cased name with each character outside a-z and 0-9 as `-`, plus a 5-character suffix.

    The suffix is five base-36 digits of the venue id after a fixed
    multiplication modulo 36^5 by a number prime to it. That map is a
    bijection on residues, so reruns give the same slug and any two ids that
    differ by less than 36^5 (about 60 million) get different suffixes.
    """
    base = F.regexp_replace(F.lower("name"), r"[^a-z0-9]", "-")
    n = 36**5
    scrambled = F.pmod(F.pmod(F.col("venue_id"), F.lit(n)) * F.lit(48271) + F.lit(12345), F.lit(n))
    suffix = F.lpad(F.lower(F.conv(scrambled.cast("string"), 10, 36)), 5, "0")
    return venues.select(
        "venue_id",
        base.alias("slug_base"),
        F.concat(base, F.lit("-"), suffix).alias("slug"),
        F.col("slug").alias("stored_slug"),
    )


def reviews_with_author(reviews: DataFrame, users: DataFrame, venues: DataFrame) -> DataFrame:
    """Approved venue reviews with their author's and venue's names; reviews of unknown users or venues are kept."""
    return (
        reviews.filter(F.col("outcome") == "approved")
        .join(users.select("user_id", F.col("full_name").alias("author_name")), "user_id", "left")
        .join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id", "left")
        .select("request_id", "venue_id", "venue_name", "user_id", "author_name", "rating", "comment")
    )


def disputes_with_author(disputes: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted disputes with the claimant's name, for the admin dispute list; disputes by unknown users are kept."""
    return (
        disputes.filter(F.col("outcome") == "accepted")
        .join(users.select("user_id", F.col("full_name").alias("author_name")), "user_id", "left")
        .select("request_id", "user_id", "author_name", "type", "reference_id", "description", "status")
    )
