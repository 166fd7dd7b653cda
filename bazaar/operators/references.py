"""References between the tables: which of them point at nothing.

A database would refuse such rows; files don't. All referring values of all tables go through one join with
all ids that exist, each different value once, so a venue named by a third of the orders is one row there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.tables import Tables

#: Per table its row id and its references: column (or field of a nested list) and what it names.
REFERENCES = {
    "venues": ("venue_id", {"merchant_id": "merchant"}),
    "menu_items": ("item_id", {"venue_id": "venue"}),
    "food_orders": ("order_id", {"user_id": "user", "venue_id": "venue", "lines.menu_item_id": "item"}),
    "reservations": ("reservation_id", {"user_id": "user", "venue_id": "venue", "pre_order_lines.menu_item_id": "item"}),
    "properties": ("property_id", {"host_id": "merchant"}),
    "stays": ("stay_id", {"user_id": "user", "property_id": "property"}),
    "event_listings": ("event_id", {"merchant_id": "merchant", "organizer_id": "merchant", "venue_id": "venue"}),
    "ticket_purchases": ("purchase_id", {"user_id": "user", "event_id": "event", "ticket_type_id": "ticket_type"}),
    "promo_codes": ("code", {"venue_id": "venue"}),
    "api_requests": ("request_id", {"user_id": "user", "merchant_id": "merchant"}),
    "payout_balances": ("merchant_id", {"merchant_id": "merchant"}),
    "vendor_requests": ("request_id", {"merchant_id": "merchant"}),
}
#: Tables whose export or log repeats some rows exactly.
REPEATING = {"food_orders", "api_requests", "vendor_requests"}


def existing_ids(t: Tables) -> DataFrame:
    """(kind, id) of everything that a reference can name."""
    ids = [
        t.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
        t.merchants.select(F.lit("merchant"), "merchant_id"),
        t.venues.select(F.lit("venue"), "venue_id"),
        t.menu_items.select(F.lit("item"), "item_id"),
        t.properties.select(F.lit("property"), "property_id"),
        t.event_listings.select(F.lit("event"), "event_id"),
        t.event_listings.select(F.lit("ticket_type"), F.explode("ticket_types.ticket_type_id")),
    ]
    return reduce(DataFrame.union, ids).distinct()


def references(t: Tables) -> DataFrame:
    """One row per reference and referring row or list element: table_name, column_name, row_id, kind, id."""
    found = []
    for name, (row_id, columns) in REFERENCES.items():
        flat = [c for c in columns if "." not in c]
        nested = [c.split(".")[0] for c in columns if "." in c]
        rows = getattr(t, name).select(*dict.fromkeys([row_id, *flat, *nested]))
        rows = rows.distinct() if name in REPEATING else rows
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(columns[c]).alias("kind"), F.col(c).alias("id")) for c in flat])
        parts = [rows.select(F.col(row_id).cast("string").alias("row_id"), F.explode(each).alias("r")).select("row_id", "r.*")]
        parts += [rows.select(F.col(row_id).cast("string").alias("row_id"), F.lit(c).alias("column_name"), F.lit(columns[c]).alias("kind"), F.explode(c).alias("id"))
                  for c in columns if "." in c]
        found += [p.select(F.lit(name).alias("table_name"), "column_name", "row_id", "kind", "id") for p in parts]
    return reduce(DataFrame.unionByName, found)


def reference_audit(t: Tables) -> DataFrame:
    """Per reference: rows, those with NULL, those whose value names nothing, and how many values those are.

    Each reference has a row, also when its table is empty.
    """
    values = references(t).groupBy("table_name", "column_name", "kind", "id").agg(F.count("*").alias("n"))
    judged = values.join(existing_ids(t).withColumn("known", F.lit(True)), ["kind", "id"], "left")
    orphan = F.col("id").isNotNull() & F.col("known").isNull()
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counted = judged.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), total(F.isnull("id")).alias("nulls"), total(orphan).alias("orphans"), F.count_if(orphan).alias("missing_ids"))
    names = t.spark.createDataFrame([(name, c) for name, (_, columns) in REFERENCES.items() for c in columns], "table_name string, column_name string")
    return names.join(counted, ["table_name", "column_name"], "left").fillna(0)


def orphans(t: Tables) -> DataFrame:
    """Every referring row whose value names nothing, for review."""
    lost = references(t).filter("id IS NOT NULL").join(existing_ids(t), ["kind", "id"], "left_anti")
    return lost.select("table_name", "column_name", "row_id", F.col("id").alias("missing_id"))
