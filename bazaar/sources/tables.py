"""Typed reads of the marketplace tables.

Every table is read with a declared schema, never inferred, so a drifting file
fails loudly instead of silently changing types. Readers take the folder that
holds the Parquet files; nothing here names a particular data location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(12,2)"

ORDER_LINE = f"struct<menu_item_id:bigint,name:string,quantity:int,unit_price:{MONEY},special_notes:string>"
PREORDER_LINE = "struct<menu_item_id:bigint,quantity:int,special_notes:string>"
ROOM = f"struct<name:string,price_per_night:{MONEY},max_guests:int,quantity:int>"
TICKET_TYPE = (
    f"struct<ticket_type_id:bigint,name:string,price:{MONEY},early_bird_price:{MONEY},"
    "early_bird_deadline:timestamp,quantity_total:int,max_per_person:int>"
)

# Declared column types of each table, in file order.
SCHEMAS: dict[str, str] = {
    "users": (
        "user_id bigint, full_name string, email string, phone string, username string, public_id string, "
        f"neighbourhood string, city string, wallet_balance {MONEY}, loyalty_points int, fcm_token string, "
        "is_active boolean, is_suspended boolean, created_at timestamp"
    ),
    "merchants": (
        "merchant_id bigint, business_name string, email string, business_types array<string>, "
        "is_property_host boolean, is_event_organizer boolean, kyc_status string, is_verified boolean, "
        "payout_bank string, payout_account string, created_at timestamp"
    ),
    "venues": (
        "venue_id bigint, merchant_id bigint, name string, slug string, category string, description string, "
        "address string, neighbourhood string, city string, price_range int, avg_rating decimal(3,2), "
        "is_live boolean, is_deleted boolean, points_earn_rate int, commission_rate decimal(5,2), "
        "total_seats int, created_at timestamp"
    ),
    "menu_items": (
        "item_id bigint, venue_id bigint, category_id bigint, category_name string, category_sort int, "
        f"name string, description string, price {MONEY}, prep_time_mins int, dietary_tags array<string>, "
        "is_popular boolean, is_available boolean, created_at timestamp"
    ),
    "food_orders": (
        f"order_id bigint, user_id bigint, venue_id bigint, order_type string, lines array<{ORDER_LINE}>, "
        f"subtotal {MONEY}, delivery_fee {MONEY}, total_amount {MONEY}, payment_method string, "
        "payment_status string, payment_ref string, order_status string, payout_status string, "
        "promo_code string, created_at timestamp, updated_at timestamp"
    ),
    "reservations": (
        "reservation_id bigint, user_id bigint, venue_id bigint, reservation_date date, arrival_time string, "
        f"party_size int, status string, pre_order boolean, pre_order_lines array<{PREORDER_LINE}>, "
        "qr_code string, created_at timestamp"
    ),
    "properties": (
        "property_id bigint, host_id bigint, type string, name string, address string, neighbourhood string, "
        f"max_guests int, base_price_per_night {MONEY}, weekend_price {MONEY}, cancellation_policy string, "
        "amenities array<string>, status string, is_live boolean, is_featured boolean, avg_rating decimal(3,2), "
        f"rooms array<{ROOM}>, created_at timestamp"
    ),
    "stays": (
        "stay_id bigint, property_id bigint, user_id bigint, check_in_date date, check_out_date date, "
        f"guests int, total_amount {MONEY}, payment_method string, payment_status string, "
        "booking_status string, booking_code string, created_at timestamp, cancelled_at timestamp, "
        "cancelled_by string"
    ),
    "event_listings": (
        "event_id bigint, merchant_id bigint, organizer_id bigint, venue_id bigint, title string, "
        "description string, category string, address string, event_date date, start_time string, "
        "is_free boolean, is_live boolean, is_featured boolean, status string, max_capacity int, "
        f"ticket_types array<{TICKET_TYPE}>, created_at timestamp"
    ),
    "ticket_purchases": (
        "purchase_id bigint, event_id bigint, ticket_type_id bigint, user_id bigint, quantity int, "
        f"unit_price {MONEY}, total_amount {MONEY}, payment_method string, payment_status string, "
        "payment_ref string, created_at timestamp"
    ),
    "promo_codes": (
        "code string, is_active boolean, valid_from timestamp, valid_until timestamp, max_uses int, "
        f"venue_id bigint, per_user_limit int, min_order_amount {MONEY}, discount_type string, "
        f"discount_value {MONEY}, max_discount {MONEY}, created_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp, ingested_at timestamp, client string, user_id bigint, "
        "merchant_id bigint, method string, path string, status_code int, body string, signature string"
    ),
    "payout_balances": f"merchant_id bigint, available_payout {MONEY}",
    "vendor_requests": (
        "request_id bigint, received_at timestamp, ingested_at timestamp, client string, "
        "merchant_id bigint, method string, path string, status_code int, body string"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of one marketplace table stored as Parquet under `folder`."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Typed, partitioned read of a marketplace table from a live database.

    The read is split into `num_partitions` range queries on a numeric
    column, so no single task pulls the whole table; the declared column
    types are imposed with `customSchema`. Needs the database's JDBC driver
    on the cluster's class path.
    """
    return spark.read.jdbc(
        url,
        name,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties={**(properties or {}), "customSchema": SCHEMAS[name]},
    )


class Tables:
    """Lazy, cached handles on every table of one snapshot folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
