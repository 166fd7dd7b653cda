"""Finance and marketing summaries: the month-end close, promo codes, and accounts merged into one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, sum_total
from bazaar.operators.ingest import account_merges
from bazaar.operators.orders import distinct_orders
from bazaar.sources.requests import distinct_requests


def liability_close(wallet: DataFrame, points: DataFrame, users: DataFrame) -> DataFrame:
    """What the platform owes its customers at the end of each month, and what came in and went out.

    wallet: (at, amount) and points: (at, points), both signed. The ledgers shrink to a row per month before
    anything runs over all months in order, so only the calendar goes through one task.
    """
    def monthly(rows: DataFrame, value: str, name: str) -> DataFrame:
        flow = lambda sign: F.coalesce(F.sum(F.when(F.col(value) * sign > 0, F.col(value) * sign)), F.lit(0))
        return rows.groupBy(F.trunc("at", "MM").alias("month")).agg(flow(1).alias(f"{name}_in"), flow(-1).alias(f"{name}_out"))

    flows = monthly(wallet, "amount", "wallet").join(monthly(points, "points", "points"), "month", "full")
    ends = flows.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = ends.filter("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    opening = users.agg(F.struct(F.coalesce(F.sum("wallet_balance"), F.lit(0)).alias("wallet"), F.coalesce(F.sum("loyalty_points"), F.lit(0)).alias("points")).alias("opening"))
    months = calendar.join(flows, "month", "left").fillna(0, ["points_in", "points_out"]).withColumn("opening", opening.scalar()).select("*", "opening.*")
    so_far = Window.orderBy("month")
    columns = []
    for name, kind in (("wallet", TOTAL), ("points", "bigint")):
        came, went = (F.coalesce(f"{name}_{way}", F.lit(0)) for way in ("in", "out"))
        closing = F.col(name) + F.sum(came - went).over(so_far)
        columns += [(closing - came + went).cast(kind).alias(f"{name}_opening"), came.cast(kind).alias(f"{name}_in"),
                    went.cast(kind).alias(f"{name}_out"), closing.cast(kind).alias(f"{name}_closing")]
    return months.select("month", *columns)


def promo_performance(food_orders: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Per promo code: uses, customers, customers won, discount, revenue and uses beyond its cap.

    Orders are reduced to a row per code and customer first, so a code on every third order stays cheap.
    """
    orders = distinct_orders(food_orders, "user_id", "promo_code", "subtotal", "delivery_fee", "total_amount", "created_at")
    orders = orders.withColumn("code", F.upper(F.when(F.col("promo_code") != "", F.col("promo_code"))))
    given = F.col("subtotal") + F.col("delivery_fee") - F.col("total_amount")
    by_customer = orders.groupBy("code", "user_id").agg(
        F.count("*").alias("uses"), F.sum(given).alias("discount"), F.sum("total_amount").alias("revenue"), F.min(F.struct("created_at", "order_id")).alias("first"))
    won = by_customer.groupBy("user_id").agg(F.min_by("code", "first").alias("code")).groupBy("code").agg(F.count("*").alias("new_customers"))
    used = by_customer.filter("code IS NOT NULL").groupBy("code").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("customers"), F.sum("discount").alias("discount"), F.sum("revenue").alias("revenue"))
    rows = promo_codes.select("code", "max_uses", F.lit(True).alias("known")).join(used, "code", "full").join(won, "code", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    beyond = F.greatest(F.coalesce(F.col("uses") - F.col("max_uses"), F.lit(0)), F.lit(0))
    return rows.select("code", F.coalesce("known", F.lit(False)).alias("known"), count("uses"), count("customers"), count("new_customers"),
                       *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("discount", "revenue")], beyond.cast("bigint").alias("over_cap"))


# ------------------------------------------------------------------ accounts merged into one

def with_remaining_user(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """The rows with the user ids of merged accounts replaced by those of the accounts that remain."""
    names = rows.columns
    moved = rows.join(merges.select("user_id", "winner_id"), "user_id", "left")
    return moved.select(*[F.coalesce("winner_id", "user_id").alias("user_id") if c == "user_id" else F.col(c) for c in names])


def account_merge(users: DataFrame, merges: DataFrame, activity: dict[str, DataFrame]) -> DataFrame:
    """Accounts that remain, with the money, points and activity of those merged into them.

    merges: (user_id, winner_id) of merged accounts; activity: rows with user_id by the name of their count.
    Every table is counted per user before ids change, so a busy account moves as one row.
    """
    parts = [rows.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("n")).select("user_id", F.lit(name).alias("kind"), "n") for name, rows in activity.items()]
    counts = reduce(DataFrame.unionByName, parts)
    counts = with_remaining_user(counts, merges).groupBy("user_id").agg(*[F.sum(F.when(F.col("kind") == name, F.col("n"))).alias(name) for name in activity])
    kept = with_remaining_user(users.select("user_id", "wallet_balance", "loyalty_points"), merges).groupBy("user_id").agg(
        (F.count("*") - 1).alias("merged"), sum_total("wallet_balance").alias("wallet_balance"), F.sum("loyalty_points").cast("bigint").alias("loyalty_points"))
    return kept.join(counts, "user_id", "left").select(
        "user_id", "merged", "wallet_balance", "loyalty_points", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in activity])


def merged_accounts(users: DataFrame, food_orders: DataFrame, reservations: DataFrame, stays: DataFrame, purchases: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Accounts registered twice with one mailbox, merged into the first."""
    return account_merge(users, account_merges(users), {
        "orders": distinct_orders(food_orders, "user_id"), "reservations": reservations, "stays": stays, "purchases": purchases,
        "requests": distinct_requests(api_requests, ["request_id", "user_id"])})
