"""New snapshots of mutable tables after a batch of decisions.

Without a table format that supports MERGE, a change is a new snapshot: the
old rows, left-joined to one update row per key, with updated columns taking
the new value. Updates are reduced to one row per key first, so the join never
multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import distinct_orders


def apply_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace the columns present in `updates` (one row per key) for matching keys; NULL keeps the old value."""
    cols = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    j = table.join(u, key, "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in table.columns])


def orders_snapshot(food_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct orders with status updates (order_id plus any of order_status, payment_status, payout_status, payment_ref)."""
    return apply_updates(distinct_orders(food_orders), updates, "order_id")


def stays_snapshot(stays: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_updates(stays, updates, "stay_id")


def paid_out_orders(owed: DataFrame, instructions: DataFrame, transfers: DataFrame | None = None) -> DataFrame:
    """The orders a payout run summed, for merchants whose transfer succeeded or is pending.

    owed: the owed orders the run summed (order_id, merchant_id); transfers:
    (merchant_id, status); without transfers every instruction counts as pending.
    """
    ok = instructions.select("merchant_id")
    if transfers is not None:
        ok = ok.join(transfers.filter(F.col("status").isin("success", "pending")).select("merchant_id"), "merchant_id", "left_semi")
    return owed.join(ok, "merchant_id", "left_semi").select("order_id", F.lit("paid").alias("payout_status"))
