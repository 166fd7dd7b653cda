"""Ticket purchases as one checkout over stock, event capacity and wallet funds.

A purchase can fail for want of tickets, which depends on earlier purchases for the event, or for want of
money, which depends on the buyer's earlier purchases for any event. So neither events nor buyers can be
walked alone, and walking the whole log in one task would not scale. Instead both are walked in turn: events
with what is assumed about the buyers' funds, then buyers with the tickets that they would get. When a turn
changes no assumption, every decision follows from those before it, which only one set of decisions does: that
of a walk through the whole log. Each turn settles at least the next link of the longest chain of such
dependencies, and chains are short.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, zero_total
from bazaar.functions.windows import hour_bucket, running_sum
from bazaar.operators.admission import decide_tickets, ticket_contest
from bazaar.operators.folds import ordered_fold
from bazaar.operators.pricing import price_tickets, ticket_requests
from bazaar.session import cut_lineage


def funded_in_order(wallet: DataFrame) -> DataFrame:
    """Whether each wallet purchase is covered, in order per buyer; those that get their tickets lower the balance."""
    def step(balance: Decimal, row: dict):
        funded = balance >= row["total"]
        return balance - row["total"] if funded and row["_stocked"] else balance, {"request_id": row["request_id"], "_funded": funded}

    return ordered_fold(wallet, ["user_id"], ["received_at", "request_id"], lambda row: row["_open"], step, "request_id bigint, _funded boolean")


def ticket_checkout(api_requests: DataFrame, listings: DataFrame, purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Every logged ticket purchase with its outcome, price, points and the buyer's balance after it.

    Without a known buyer the balance is 0, so only free tickets can be paid from it.
    """
    refused, contested = ticket_contest(api_requests, listings, purchases)
    asked = ticket_requests(api_requests).select("request_id", "received_at", "user_id", (F.col("payment_method") == "wallet").alias("_by_wallet"))
    asked = asked.join(price_tickets(api_requests, listings).select("request_id", "total"), "request_id", "left")
    opening = users.select("user_id", F.col("wallet_balance").cast(TOTAL).alias("_open"), F.lit(True).alias("_known"))
    asked = cut_lineage(asked.join(opening, "user_id", "left").withColumns({
        "_by_wallet": F.coalesce("_by_wallet", F.lit(False)), "_known": F.coalesce("_known", F.lit(False)), "_open": F.coalesce("_open", zero_total())}))

    costs = F.col("_by_wallet") & F.coalesce(F.col("total") > 0, F.lit(False))
    contested = cut_lineage(contested.join(asked.select("request_id", costs.alias("_costs"), "_known"), "request_id"))
    wallet = cut_lineage(contested.filter("_costs AND _known").select("request_id").join(asked.select("request_id", "received_at", "user_id", "total", "_open"), "request_id"))
    funded = cut_lineage(wallet.select("request_id", (F.col("_open") >= F.col("total")).alias("_funded")))
    while True:
        assumed = contested.join(funded, "request_id", "left").withColumn("_funded", F.coalesce("_funded", ~F.col("_costs")))
        decided = cut_lineage(decide_tickets(assumed))
        stocked = decided.select("request_id", F.col("outcome").isin("accepted", "insufficient").alias("_stocked"))
        found = cut_lineage(funded_in_order(wallet.join(stocked, "request_id")))
        changed = found.join(funded.withColumnRenamed("_funded", "_before"), "request_id").filter("_funded != _before")
        funded = found
        if changed.isEmpty():
            break

    rows = refused.unionByName(decided).join(asked, "request_id")
    accepted = F.col("outcome") == "accepted"
    paid = F.when(accepted & F.col("_by_wallet"), F.coalesce("total", zero_total())).otherwise(zero_total())
    rows = running_sum(rows.withColumn("_paid", paid), ["user_id"], ["received_at", "request_id"], "_paid", hour_bucket("received_at"), "_spent")
    return rows.select(
        "request_id", "event_id", "user_id", "outcome", "total",
        F.when(accepted, F.when(F.col("_by_wallet"), "paid").otherwise("pending")).alias("payment_status"),
        F.when(accepted, F.floor(F.col("total") / 1000) * 10).cast("bigint").alias("points"),
        F.when(F.col("_known"), F.col("_open") - F.col("_spent")).cast(TOTAL).alias("balance_after"))
