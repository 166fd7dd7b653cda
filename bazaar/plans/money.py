"""Payments, admission, wallet and loyalty jobs over one snapshot folder.

The ledgers depend on each other: redemptions are admitted against points
earned, the wallet takes accepted redemptions as credits, and withdrawals are
admitted against every other wallet movement. `MoneyFlow` wires that chain
once per snapshot so each job reads the same intermediate results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import admission, ledger, payments, pricing, ratelimit
from bazaar.operators.orders import price_food_orders
from bazaar.session import cut_lineage
from bazaar.sources.requests import distinct_requests
from bazaar.sources.tables import Tables


class MoneyFlow:
    def __init__(self, spark: SparkSession, folder: str, secret: str = payments.DEFAULT_SECRET):
        self.t = Tables(spark, folder)
        self.secret = secret

    @cached_property
    def charges(self) -> DataFrame:
        return payments.payment_event_scan(self.t.api_requests, self.secret)

    @cached_property
    def topups(self) -> DataFrame:
        return payments.wallet_topups(self.charges)

    @cached_property
    def earnings(self) -> DataFrame:
        t = self.t
        preorders = pricing.preorder_totals(t.reservations, t.menu_items)
        return cut_lineage(ledger.points_earnings(
            t.ticket_purchases, t.stays, price_food_orders(t.food_orders, t.venues), t.food_orders, preorders
        ))

    @cached_property
    def redemptions(self) -> DataFrame:
        return cut_lineage(admission.admit_redemptions(self.t.api_requests, self.t.users, self.earnings))

    @cached_property
    def points(self) -> DataFrame:
        return self.earnings.unionByName(ledger.redemption_movements(self.redemptions))

    @cached_property
    def stay_refunds(self) -> DataFrame:
        return pricing.stay_refunds(self.t.api_requests, self.t.stays, self.t.properties)

    @cached_property
    def order_refunds(self) -> DataFrame:
        return pricing.order_refunds(self.t.api_requests, self.t.food_orders)

    @cached_property
    def wallet_base(self) -> DataFrame:
        t = self.t
        return cut_lineage(ledger.wallet_movements_base(
            self.topups, self.redemptions, self.stay_refunds, self.order_refunds, t.food_orders, t.stays, t.ticket_purchases
        ))

    @cached_property
    def debits(self) -> DataFrame:
        return cut_lineage(admission.admit_debits(self.t.api_requests, self.t.users, self.wallet_base))

    @cached_property
    def wallet(self) -> DataFrame:
        return self.wallet_base.unionByName(ledger.withdrawals(self.debits))

    @cached_property
    def balances(self) -> DataFrame:
        return ledger.wallet_running_balance(self.wallet, self.t.users)

    @cached_property
    def tiers(self) -> DataFrame:
        return ledger.loyalty_tiers(self.points, self.t.users)


# ------------------------------------------------------------------ payments

def verify_payment_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return payments.verify_payment_log(t.api_requests).select("request_id", "received_at", "authentic", "reason")


def payment_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).charges.drop("ingested_at")


def wallet_topups(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).topups


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    f = MoneyFlow(spark, folder)
    return payments.reconcile_payments(f.charges, f.t.food_orders, f.t.stays).select(
        "reference", "kind", "target_id", "outcome", "amount", "amount_due", "mismatch", "unit_price", "fee"
    )


def payment_webhook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return payments.webhook_dispositions(t.api_requests, t.food_orders, t.stays)


def settlement_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = MoneyFlow(spark, folder)
    return payments.settlement_audit(f.charges, f.t.food_orders, f.t.stays, f.t.ticket_purchases)


# ------------------------------------------------------------------ admission

def admit_capacity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.admit_capacity(t.api_requests, t.reservations, t.venues)


def admit_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.admit_tickets(t.api_requests, t.event_listings, t.ticket_purchases)


def admit_stays(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.admit_stays(t.api_requests, t.properties, t.stays)


def replay_order_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.replay_order_status(t.api_requests, t.food_orders, t.venues).drop("received_at")


def admit_debits(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).debits.drop("received_at")


def admit_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).redemptions.drop("received_at")


def rate_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ratelimit.rate_limit_breaches(t.api_requests)


# ------------------------------------------------------------------ ledgers

def wallet_movements(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).wallet


def wallet_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).balances


def recent_wallet_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.recent_wallet_activity(MoneyFlow(spark, folder).balances)


def points_movements(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).points


def loyalty_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return MoneyFlow(spark, folder).tiers


def rolling_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.rolling_redemptions(MoneyFlow(spark, folder).points)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    from bazaar.operators.social import chat_message_ingest

    f = MoneyFlow(spark, folder)
    t = f.t
    return ledger.user_activity_summary(
        t.users, t.food_orders, t.stays, t.ticket_purchases, chat_message_ingest(t.api_requests),
        f.balances, f.tiers, distinct_requests(t.api_requests, ["request_id", "user_id", "received_at"]),
    )


def recent_points_activity(spark: SparkSession, folder: str) -> DataFrame:
    f = MoneyFlow(spark, folder)
    return ledger.recent_points_activity(f.tiers, f.points)
