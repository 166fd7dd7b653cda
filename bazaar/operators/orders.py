"""Food orders as stored: de-duplication and per-order pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL

# Platform commission in percent and loyalty points per 1000 spent, when a venue sets none.
DEFAULT_COMMISSION = 25
DEFAULT_EARN_RATE = 10


# The order columns the pricing, refund, payment and ledger jobs read. Asking for this one set lets a
# single de-duplication shuffle serve all of them within a plan: Spark reuses identical exchanges.
LEDGER_COLUMNS = (
    "user_id", "venue_id", "subtotal", "total_amount", "payment_method", "payment_status", "order_status", "created_at",
)


def distinct_orders(food_orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order id: the export repeats some orders as identical rows.

    Pass the columns a job needs: copies are identical in every column, so a
    plain DISTINCT over (order_id, cols) removes them. That plans as a hash
    aggregate with map-side partial de-duplication, instead of the sort-based
    first-value aggregate that a de-duplication keyed on order_id alone needs
    for text columns.
    """
    if cols:
        return food_orders.select("order_id", *[c for c in cols if c != "order_id"]).distinct()
    return food_orders.dropDuplicates(["order_id"])


def platform_fee(subtotal, commission) -> F.Column:
    """subtotal * commission / 100, half up to 2 places, in exact decimals."""
    return F.round(subtotal.cast("decimal(20,4)") * commission.cast("decimal(7,2)") / F.lit(100), 2).cast(TOTAL)


def price_food_orders(food_orders: DataFrame, venues: DataFrame) -> DataFrame:
    """Platform fee, loyalty points and starting status of each distinct order.

    The commission defaults to 25 when the venue sets none or is unknown (0 is a
    real rate); the earn rate defaults to 10 when NULL, 0 or unknown. Points are
    floor(total / 1000 * rate) in exact decimals, so 8200 at rate 15 is 123.
    """
    rates = venues.select(
        "venue_id",
        F.col("commission_rate").alias("_commission"),
        F.col("points_earn_rate").alias("_earn"),
    )
    orders = distinct_orders(food_orders, *LEDGER_COLUMNS)
    j = orders.join(rates, "venue_id", "left")
    commission = F.coalesce(F.col("_commission"), F.lit(DEFAULT_COMMISSION).cast("decimal(5,2)"))
    earn = F.coalesce(F.when(F.col("_earn") != 0, F.col("_earn")), F.lit(DEFAULT_EARN_RATE))
    wallet = F.col("payment_method") == "wallet"
    return j.select(
        "order_id",
        platform_fee(F.col("subtotal"), commission).alias("platform_fee"),
        F.floor(F.col("total_amount").cast("decimal(20,4)") * earn.cast("decimal(10,0)") / F.lit(1000))
        .cast("bigint")
        .alias("points"),
        F.when(wallet, "paid").otherwise("pending").alias("start_payment_status"),
        F.when(wallet, "confirmed").otherwise("pending").alias("start_order_status"),
    )
