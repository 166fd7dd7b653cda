"""Taking in vendors and what they list: identity checks, required fields, the right to list, defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import trim_ws
from bazaar.operators.ingest import vendor_register

DEFAULT_CITY = "Lagos"
DEFAULT_PRICE_RANGE = 2
DEFAULT_GUESTS = 2
DEFAULT_CANCELLATION = "moderate"
DEFAULT_PREP_MINUTES = 15

#: The columns of each kind that defaults can fill.
FILLED = {"venue": ["city", "price_range"], "property": ["max_guests", "cancellation_policy"], "item": ["prep_time_mins"]}


def address_key(address: str | Column) -> Column:
    """An address for comparison: lower case, white space at the ends dropped and inside read as one space; empty becomes NULL."""
    key = F.lower(F.regexp_replace(trim_ws(address), r"[ \t\r\n]+", " "))
    return F.when(key != "", key)


def vendor_kyc_intake(merchants: DataFrame, venues: DataFrame) -> DataFrame:
    """A pending KYC record per registered vendor, its address being that of its earliest venue.

    The address is verified when a live venue of any vendor has it. Known addresses are reduced to distinct
    ones first, so a building with very many venues is one row in the join.
    """
    earliest = venues.groupBy("merchant_id").agg(F.min_by("address", F.struct("created_at", "venue_id")).alias("business_address"))
    known = venues.filter("is_live AND NOT is_deleted").select(address_key("address").alias("_key")).filter("_key IS NOT NULL").distinct()
    vendors = vendor_register(merchants).select("merchant_id").join(merchants.select("merchant_id", "created_at"), "merchant_id")
    rows = vendors.join(earliest, "merchant_id", "left").withColumn("_key", address_key("business_address"))
    return rows.join(known.withColumn("_known", F.lit(True)), "_key", "left").select(
        "merchant_id", "business_address", F.lit("pending").alias("kyc_status"), F.col("created_at").alias("submitted_at"),
        F.coalesce("_known", F.lit(False)).alias("address_verified"))


def empty(*names: str) -> Column:
    found = F.lit(False)
    for name in names:
        found = found | (F.coalesce(name, F.lit("")) == "")
    return found


def or_default(name: str, default: int) -> Column:
    """A count that is NULL or 0 takes the default."""
    return F.when(F.coalesce(name, F.lit(0)) == 0, default).otherwise(F.col(name)).cast("int")


def listing_submissions(venues: DataFrame, listings: DataFrame, properties: DataFrame, menu_items: DataFrame, merchants: DataFrame) -> DataFrame:
    """The outcome of each submitted venue, event, property and menu item, with defaults filled in."""
    approved = merchants.filter(F.col("kyc_status") == "approved").select("merchant_id", F.lit(True).alias("_approved"))
    hosts = merchants.filter(F.array_contains("business_types", "property")).select(F.col("merchant_id").alias("host_id"), F.lit(True).alias("_host"))
    shape = {"city": "string", "price_range": "int", "max_guests": "int", "cancellation_policy": "string", "prep_time_mins": "int"}

    def submitted(kind: str, rows: DataFrame, key: str, fault: Column, **filled: Column) -> DataFrame:
        values = [filled.get(name, F.lit(None)).cast(type_).alias(name) for name, type_ in shape.items()]
        return rows.select(F.lit(kind).alias("kind"), F.col(key).alias("listing_id"), F.coalesce(fault, F.lit("accepted")).alias("outcome"), *values)

    unapproved = F.col("merchant_id").isNotNull() & F.col("_approved").isNull()
    events = submitted("event", listings.join(approved, "merchant_id", "left"), "event_id",
                       F.when(unapproved, "kyc_not_approved").when(empty("title", "start_time", "category"), "missing_field"))
    homes = submitted("property", properties.join(hosts, "host_id", "left"), "property_id", F.when(F.col("_host").isNull(), "not_a_host"),
                      max_guests=or_default("max_guests", DEFAULT_GUESTS),
                      cancellation_policy=F.when(empty("cancellation_policy"), DEFAULT_CANCELLATION).otherwise(F.col("cancellation_policy")))
    places = submitted("venue", venues, "venue_id", F.when(empty("name", "address"), "missing_field"),
                       city=F.when(empty("city"), DEFAULT_CITY).otherwise(F.col("city")), price_range=or_default("price_range", DEFAULT_PRICE_RANGE))
    items = submitted("item", menu_items, "item_id", F.when(empty("name") | (F.coalesce("price", F.lit(0)) == 0), "missing_field"),
                      prep_time_mins=or_default("prep_time_mins", DEFAULT_PREP_MINUTES))
    return events.unionByName(homes).unionByName(places).unionByName(items)
