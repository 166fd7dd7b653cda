"""Signed wallet and loyalty-points ledgers, and the balances derived from them.

Stored balances are never trusted: every balance is the opening value plus a
running sum over a ledger that collects every place that moves money or
points, ordered by (at, movement_id). The running sums are two-level (per
user and hour, then within the hour), so they spread over users and, for a
very active user, over that user's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, loyalty_tier
from bazaar.functions.windows import hour_bucket, running_sum
from bazaar.operators.orders import LEDGER_COLUMNS, distinct_orders

WALLET_COLUMNS = ["user_id", "movement_id", "source", "at", "amount"]
POINTS_COLUMNS = ["user_id", "movement_id", "source", "at", "points"]


def _mid(source: str, id_col: str):
    return F.concat(F.lit(source + ":"), F.col(id_col).cast("string"))


def wallet_movements_base(
    topups: DataFrame,
    redemptions: DataFrame,
    stay_refunds: DataFrame,
    order_refunds: DataFrame,
    food_orders: DataFrame,
    stays: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Every wallet movement except withdrawals, signed: credits positive, debits negative.

    topups: (reference, user_id, amount, credited_at); redemptions: admitted
    redemptions (request_id, user_id, type, outcome, credit, received_at);
    stay_refunds and order_refunds: (request_id, user_id, received_at, credited_amount | refund).
    """
    wallet = F.col("payment_method") == "wallet"
    parts = [
        topups.select("user_id", _mid("topup", "reference").alias("movement_id"), F.lit("topup").alias("source"),
                      F.col("credited_at").alias("at"), F.col("amount").cast(TOTAL).alias("amount")),
        redemptions.filter((F.col("outcome") == "accepted") & (F.col("type") == "wallet")).select(
            "user_id", _mid("redemption", "request_id").alias("movement_id"), F.lit("redemption").alias("source"),
            F.col("received_at").alias("at"), F.col("credit").cast(TOTAL).alias("amount")),
        stay_refunds.filter(F.col("credited_amount") > 0).select(
            "user_id", _mid("stay_refund", "request_id").alias("movement_id"), F.lit("stay_refund").alias("source"),
            F.col("received_at").alias("at"), F.col("credited_amount").cast(TOTAL).alias("amount")),
        order_refunds.filter(F.col("refund") > 0).select(
            "user_id", _mid("order_refund", "request_id").alias("movement_id"), F.lit("order_refund").alias("source"),
            F.col("received_at").alias("at"), F.col("refund").cast(TOTAL).alias("amount")),
        distinct_orders(food_orders, *LEDGER_COLUMNS).filter(wallet).select(
            "user_id", _mid("food_order", "order_id").alias("movement_id"), F.lit("food_order").alias("source"),
            F.col("created_at").alias("at"), (-F.col("total_amount")).cast(TOTAL).alias("amount")),
        stays.filter(wallet).select(
            "user_id", _mid("stay", "stay_id").alias("movement_id"), F.lit("stay").alias("source"),
            F.col("created_at").alias("at"), (-F.col("total_amount")).cast(TOTAL).alias("amount")),
        purchases.filter(wallet).select(
            "user_id", _mid("ticket", "purchase_id").alias("movement_id"), F.lit("ticket").alias("source"),
            F.col("created_at").alias("at"), (-F.col("total_amount")).cast(TOTAL).alias("amount")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*WALLET_COLUMNS)


def withdrawals(debits: DataFrame) -> DataFrame:
    """Accepted withdrawals as negative wallet movements (debits: request_id, user_id, kind, amount, outcome, received_at)."""
    acc = debits.filter((F.col("outcome") == "accepted") & (F.col("kind") == "withdrawal"))
    return acc.select(
        "user_id", _mid("withdrawal", "request_id").alias("movement_id"), F.lit("withdrawal").alias("source"),
        F.col("received_at").alias("at"), (-F.col("amount")).cast(TOTAL).alias("amount"),
    )


def running_balance(movements: DataFrame, users: DataFrame, value: str, opening_col: str, out: str) -> DataFrame:
    """Opening balance plus the running sum of `value` per user in (at, movement_id) order.

    The running sum is two-level (per user and hour, then within the hour), so
    one very active account is spread over many tasks.
    """
    opening = users.select("user_id", F.col(opening_col).alias("_open"))
    summed = running_sum(movements, ["user_id"], ["at", "movement_id"], value, hour_bucket("at"), "_run")
    return summed.join(opening, "user_id", "left").withColumn(
        out, F.coalesce("_open", F.lit(0)) + F.col("_run")
    ).drop("_open", "_run")


def wallet_running_balance(movements: DataFrame, users: DataFrame) -> DataFrame:
    """Balance after each wallet movement; it may go negative."""
    b = running_balance(movements, users, "amount", "wallet_balance", "balance_after")
    return b.select("movement_id", "user_id", "at", "amount", F.col("balance_after").cast(TOTAL))


def points_earnings(purchases: DataFrame, stays: DataFrame, priced_orders: DataFrame, food_orders: DataFrame, preorders: DataFrame) -> DataFrame:
    """Points earned: tickets and stays floor(total / 1000) * 10 at creation, paid food orders their
    priced points, reservations their pre-order points."""
    def per_k(c: str):
        return (F.floor(F.col(c) / F.lit(1000)) * 10).cast("bigint")

    paid = distinct_orders(food_orders, *LEDGER_COLUMNS).filter(F.col("payment_status") == "paid").select("order_id", "user_id", "created_at")
    parts = [
        purchases.select("user_id", _mid("ticket", "purchase_id").alias("movement_id"), F.lit("ticket").alias("source"),
                         F.col("created_at").alias("at"), per_k("total_amount").alias("points")),
        stays.select("user_id", _mid("stay", "stay_id").alias("movement_id"), F.lit("stay").alias("source"),
                     F.col("created_at").alias("at"), per_k("total_amount").alias("points")),
        paid.join(priced_orders.select("order_id", "points"), "order_id").select(
            "user_id", _mid("food_order", "order_id").alias("movement_id"), F.lit("food_order").alias("source"),
            F.col("created_at").alias("at"), F.col("points").cast("bigint")),
        preorders.select("user_id", _mid("reservation", "reservation_id").alias("movement_id"), F.lit("reservation").alias("source"),
                         F.col("created_at").alias("at"), F.col("points").cast("bigint")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*POINTS_COLUMNS)


def redemption_movements(redemptions: DataFrame) -> DataFrame:
    return redemptions.filter(F.col("outcome") == "accepted").select(
        "user_id", _mid("redemption", "request_id").alias("movement_id"), F.lit("redemption").alias("source"),
        F.col("received_at").alias("at"), (-F.col("points")).cast("bigint").alias("points"),
    )


def loyalty_tiers(movements: DataFrame, users: DataFrame) -> DataFrame:
    """Running points balance and tier after every points movement."""
    b = running_balance(movements, users, "points", "loyalty_points", "points_after")
    return b.select(
        "movement_id", "user_id", "at", F.col("points_after").cast("bigint"), loyalty_tier("points_after").alias("tier")
    )


def rolling_redemptions(movements: DataFrame) -> DataFrame:
    """Points redeemed by the user in (at - 24 hours, at] at every redemption, rows at one instant included."""
    r = movements.filter(F.col("source") == "redemption").withColumn("_us", F.unix_micros("at"))
    w = Window.partitionBy("user_id").orderBy("_us").rangeBetween(-86_400_000_000 + 1, 0)
    return r.select("movement_id", "user_id", "at", F.sum(F.abs("points")).over(w).cast("bigint").alias("redeemed_24h"))


def recent_wallet_activity(balances: DataFrame, n: int = 20) -> DataFrame:
    """The n newest wallet movements per user."""
    w = Window.partitionBy("user_id").orderBy(F.col("at").desc(), F.col("movement_id").desc())
    return balances.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n).select(
        "user_id", F.col("pos").cast("int"), "movement_id", "at", "amount", "balance_after"
    )


def last_per_user(df: DataFrame, value: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.max_by(value, F.struct("at", "movement_id")).alias(value))


def user_activity_summary(
    users: DataFrame,
    food_orders: DataFrame,
    stays: DataFrame,
    purchases: DataFrame,
    messages: DataFrame,
    balances: DataFrame,
    tiers: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """One row per user: orders, paid food spend, stays, tickets, messages, final balance, points, tier, last seen."""
    o = distinct_orders(food_orders, *LEDGER_COLUMNS).groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum(F.when(F.col("payment_status") == "paid", F.col("total_amount"))).alias("paid_food_spend"),
    )
    s = stays.groupBy("user_id").agg(F.count("*").alias("stays"))
    t = purchases.groupBy("user_id").agg(F.sum("quantity").alias("tickets"))
    m = messages.groupBy(F.col("sender_id").alias("user_id")).agg(F.count("*").alias("messages_sent"))
    wb = last_per_user(balances, "balance_after")
    pt = last_per_user(tiers, "points_after")
    seen = requests.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("received_at").alias("last_seen_at"))
    j = users.select("user_id", "wallet_balance", "loyalty_points")
    for part in (o, s, t, m, wb, pt, seen):
        j = j.join(part, "user_id", "left")
    points = F.coalesce(F.col("points_after"), F.col("loyalty_points").cast("bigint"))
    return j.select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("paid_food_spend", F.lit(0)).cast(TOTAL).alias("paid_food_spend"),
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("messages_sent", F.lit(0)).cast("bigint").alias("messages_sent"),
        F.coalesce("balance_after", "wallet_balance").cast(TOTAL).alias("wallet_balance"),
        points.cast("bigint").alias("points"),
        loyalty_tier(points).alias("tier"),
        "last_seen_at",
    )


def recent_points_activity(tiers: DataFrame, movements: DataFrame, n: int = 20) -> DataFrame:
    """The n newest points movements per user with the balance and tier after each, for rewards screens."""
    j = tiers.join(movements.select("movement_id", "source", "points"), "movement_id")
    w = Window.partitionBy("user_id").orderBy(F.col("at").desc(), F.col("movement_id").desc())
    return j.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n).select(
        "user_id", F.col("pos").cast("int"), "movement_id", "source", "at", "points", "points_after", "tier"
    )
