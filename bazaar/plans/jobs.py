"""Batch jobs that write their results: report tables, child tables, quarantines,
ledgers and new snapshots of the tables a batch of decisions changes.

Each job reads one snapshot folder and writes named tables under `out`, a
folder the caller names per run. Accepted and rejected rows always add up to
the input: rejected rows land in a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import parse_body
from bazaar.operators import accounts, admission, closing, ingest, listings, maintenance, payments, payouts, pricing, references, reports, reservations, social, snapshots, views
from bazaar.plans.money import MoneyFlow
from bazaar.session import cut_lineage
from bazaar.sources.chat_tree import read_thread_messages
from bazaar.sources.requests import distinct_requests, request_log_load
from bazaar.sources.sinks import append_table, write_table
from bazaar.sources.tables import Tables


def write_revenue_report(spark: SparkSession, folder: str, out: str) -> None:
    """Every vendor's food order count and paid food, stay and ticket revenue, as a report table."""
    t = Tables(spark, folder)
    write_table(
        reports.revenue_by_vendor(t.merchants, t.venues, t.food_orders, t.properties, t.stays, t.event_listings, t.ticket_purchases),
        out, "revenue_by_vendor",
    )


def load_request_log(spark: SparkSession, folder: str, out: str) -> None:
    """Typed request table partitioned by received date; bodies that do not parse are quarantined with the reason."""
    t = Tables(spark, folder)
    typed = request_log_load(t.api_requests).withColumn("received_date", F.to_date("received_at"))
    write_table(typed, out, "requests", ["received_date"])
    raw = distinct_requests(t.api_requests, ["request_id", "received_at", "path", "body"])
    bad = raw.filter(F.col("body").isNotNull() & parse_body("body").isNull()).withColumn(
        "reason", F.when(F.try_parse_json("body").isNull(), "unparsable_body").otherwise("not_an_object")
    )
    write_table(bad, out, "requests_quarantine")


def ingest_orders(spark: SparkSession, folder: str, out: str) -> None:
    """Order table without lines, the valid lines, and the invalid lines in quarantine."""
    t = Tables(spark, folder)
    write_table(ingest.order_table(t.food_orders), out, "orders")
    lines = ingest.order_lines(t.food_orders)
    write_table(lines.filter("valid").drop("valid"), out, "order_lines")
    write_table(lines.filter(~F.col("valid")).drop("valid").withColumn("reason", F.lit("quantity_below_one_or_negative_price")),
                out, "order_lines_quarantine")


def ingest_catalogue(spark: SparkSession, folder: str, out: str) -> None:
    """Ticket types, rooms with skipped counts, and issued tickets with sold counts."""
    t = Tables(spark, folder)
    write_table(ingest.ticket_types(t.event_listings), out, "ticket_types")
    write_table(ingest.property_rooms(t.properties), out, "property_rooms")
    write_table(ingest.skipped_rooms(t.properties).filter(F.col("skipped") > 0), out, "property_rooms_skipped")
    write_table(views.issue_tickets(t.ticket_purchases), out, "tickets")
    write_table(views.sold_counts(t.ticket_purchases), out, "ticket_sold_counts")


def dedup_accounts(spark: SparkSession, folder: str, out: str) -> None:
    """The first account per normalised email, and every later account mapped to it."""
    t = Tables(spark, folder)
    write_table(ingest.account_dedup(t.users), out, "accounts")
    write_table(ingest.account_merges(t.users), out, "account_merges")


def ingest_submissions(spark: SparkSession, folder: str, out: str) -> None:
    """Approved reviews and accepted disputes appended; the rest quarantined with their outcome as reason."""
    t = Tables(spark, folder)
    reviews = ingest.review_submissions(t.api_requests)
    append_table(reviews.filter(F.col("outcome") == "approved").drop("outcome").withColumn("status", F.lit("approved")), out, "reviews")
    write_table(reviews.filter(F.col("outcome") != "approved").withColumnRenamed("outcome", "reason"), out, "reviews_quarantine")
    disputes = ingest.dispute_submissions(t.api_requests)
    append_table(disputes.filter(F.col("outcome") == "accepted").drop("outcome"), out, "disputes")
    write_table(disputes.filter(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason").drop("status"),
                out, "disputes_quarantine")


def verify_webhooks(spark: SparkSession, folder: str, out: str, secret: str = payments.DEFAULT_SECRET) -> None:
    """Rejected webhook rows go to quarantine; the secret is never written."""
    t = Tables(spark, folder)
    v = payments.verify_payment_log(t.api_requests, secret)
    write_table(v.filter(~F.col("authentic")).select("request_id", "received_at", "body", "reason"), out, "webhooks_quarantine")


def apply_payments(spark: SparkSession, folder: str, out: str, secret: str = payments.DEFAULT_SECRET) -> None:
    """Wallet credits once per reference; orders and stays marked paid; ticket purchases created; mismatches for review."""
    f = MoneyFlow(spark, folder, secret)
    t = f.t
    write_table(f.topups, out, "wallet_credits")
    rec = payments.reconcile_payments(f.charges, t.food_orders, t.stays)
    paid = F.lit("paid").alias("payment_status")
    order_updates = rec.filter((F.col("outcome") == "mark_paid") & (F.col("kind") == "food_order")).select(
        F.col("target_id").alias("order_id"), paid, F.lit("confirmed").alias("order_status"), F.col("reference").alias("payment_ref"))
    write_table(snapshots.orders_snapshot(t.food_orders, order_updates), out, "orders")
    stay_updates = rec.filter((F.col("outcome") == "mark_paid") & (F.col("kind") == "property_booking")).select(
        F.col("target_id").alias("stay_id"), paid, F.lit("confirmed").alias("booking_status"))
    write_table(snapshots.stays_snapshot(t.stays, stay_updates), out, "stays")
    purchases = rec.filter(F.col("outcome") == "create_purchase").select(
        F.col("request_id").alias("purchase_id"), "event_id", "ticket_type_id", "user_id", "quantity", "unit_price",
        F.col("amount").alias("total_amount"), F.col("fee").alias("platform_fee"), F.lit("card").alias("payment_method"),
        paid, F.col("reference").alias("payment_ref"), F.col("received_at").alias("created_at"))
    append_table(purchases, out, "ticket_purchases")
    write_table(rec.filter(F.col("mismatch")), out, "payment_mismatches")
    parsed = payments.parsed_webhooks(payments.verify_payment_log(t.api_requests, secret))
    bad = parsed.filter("malformed").select("request_id", "received_at", F.lit("malformed_body").alias("reason"))
    write_table(bad, out, "webhooks_malformed")


def write_wallet_ledger(spark: SparkSession, folder: str, out: str) -> None:
    """The signed wallet ledger with balances, partitioned by month."""
    f = MoneyFlow(spark, folder)
    ledger = f.balances.join(f.wallet.select("movement_id", "source"), "movement_id").withColumn(
        "month", F.date_format("at", "yyyy-MM"))
    write_table(ledger, out, "wallet_ledger", ["month"])


def apply_order_changes(spark: SparkSession, folder: str, out: str) -> None:
    """Order snapshot after status replay, and wallet credits for refunded cancellations."""
    t = Tables(spark, folder)
    replay = admission.replay_order_status(t.api_requests, t.food_orders, t.venues)
    final = replay.filter(F.col("outcome") == "applied").groupBy("order_id").agg(
        F.max_by("status_after", F.struct("received_at", "request_id")).alias("order_status"))
    write_table(snapshots.orders_snapshot(t.food_orders, final), out, "orders")
    refunds = pricing.order_refunds(t.api_requests, t.food_orders)
    append_table(refunds.filter(F.col("refund") > 0).select(
        "user_id", F.concat(F.lit("order_refund:"), F.col("request_id").cast("string")).alias("movement_id"),
        F.col("received_at").alias("at"), F.col("refund").alias("amount")), out, "wallet_credits")


def apply_stay_changes(spark: SparkSession, folder: str, out: str) -> None:
    """Stay snapshot with guest cancellations, wallet refund credits, and accepted new stays appended."""
    t = Tables(spark, folder)
    refunds = pricing.stay_refunds(t.api_requests, t.stays, t.properties)
    cancelled = refunds.filter(F.col("outcome") == "cancelled").select(
        "stay_id", F.lit("cancelled").alias("booking_status"), F.col("received_at").alias("cancelled_at"),
        F.lit("guest").alias("cancelled_by"))
    write_table(snapshots.stays_snapshot(t.stays, cancelled), out, "stays")
    append_table(refunds.filter(F.col("credited_amount") > 0).select(
        "user_id", F.concat(F.lit("stay_refund:"), F.col("request_id").cast("string")).alias("movement_id"),
        F.col("received_at").alias("at"), F.col("credited_amount").alias("amount")), out, "wallet_credits")
    decided = admission.admit_stays(t.api_requests, t.properties, t.stays).filter(F.col("outcome") == "accepted")
    priced = pricing.price_stays(t.api_requests, t.properties)
    new = decided.join(priced.drop("property_id"), "request_id").select(
        F.col("request_id").alias("stay_id"), "property_id", "user_id", "check_in_date", "check_out_date",
        F.col("total").cast("decimal(12,2)").alias("total_amount"), "payment_method", "payment_status", "booking_status",
        F.concat(F.lit("CPSTAY-"), F.upper(F.conv(F.col("request_id").cast("string"), 10, 36))).alias("booking_code"),
        F.col("received_at").alias("created_at"))
    append_table(new, out, "stays_appended")


def run_payouts(spark: SparkSession, folder: str, out: str, transfers: DataFrame | None = None) -> None:
    """Payout instructions, then an order snapshot marking exactly the summed orders paid out."""
    t = Tables(spark, folder)
    owed = reports.owed_orders(t.venues, t.food_orders)
    instructions = reports.payout_run(t.merchants, t.venues, t.food_orders)
    write_table(instructions, out, "payout_instructions")
    marked = snapshots.paid_out_orders(owed, instructions, transfers)
    write_table(snapshots.orders_snapshot(t.food_orders, marked), out, "orders")


def apply_suspensions(spark: SparkSession, folder: str, out: str) -> None:
    """A user snapshot with the suspension state after all admin decisions."""
    t = Tables(spark, folder)
    state = accounts.user_suspensions(t.users, t.api_requests).select("user_id", "is_suspended")
    write_table(snapshots.apply_updates(t.users, state, "user_id"), out, "users")


def record_friendships(spark: SparkSession, folder: str, out: str) -> None:
    """Created edges appended with an in-app notification each, and the replayed friendship snapshot."""
    t = Tables(spark, folder)
    requests = social.new_friend_requests(t.api_requests, t.users)
    created = requests.filter(F.col("outcome") == "created")
    append_table(created.select("requester_id", "addressee_id", F.lit("pending").alias("status"),
                                F.col("received_at").alias("created_at")), out, "friendship_requests")
    append_table(created.select(F.col("addressee_id").alias("user_id"), F.lit("friend_request").alias("type"),
                                F.col("requester_id").alias("from_user_id"), F.col("received_at").alias("created_at"),
                                F.lit(False).alias("is_read")), out, "user_notifications")
    write_table(social.friendship_status(requests, t.api_requests), out, "friendships")


def write_outbox(spark: SparkSession, folder: str, out: str) -> None:
    """One outbox row per recipient and channel for orders, status changes, friend requests and messages."""
    t = Tables(spark, folder)
    changes = admission.replay_order_status(t.api_requests, t.food_orders, t.venues)
    outbox = social.notification_outbox(
        t.food_orders, t.venues, t.merchants, t.users, changes,
        social.new_friend_requests(t.api_requests, t.users), social.chat_message_ingest(t.api_requests),
    )
    write_table(outbox, out, "notification_outbox")


def audit_settlements(spark: SparkSession, folder: str, out: str) -> None:
    """Records marked paid whose money is missing or of another amount, for review."""
    f = MoneyFlow(spark, folder)
    audit = payments.settlement_audit(f.charges, f.t.food_orders, f.t.stays, f.t.ticket_purchases)
    write_table(audit.filter(F.col("outcome") != "settled"), out, "unsettled_records")


def apply_property_edits(spark: SparkSession, folder: str, out: str, edits: DataFrame) -> None:
    """A property snapshot after the hosts' edits, and the rejected edits with their reason."""
    t = Tables(spark, folder)
    judged = maintenance.judge_edits(t.properties, edits, "property_id", "host_id", maintenance.HOST_FIELDS)
    edited = maintenance.apply_edits(t.properties, judged, "property_id")
    write_table(edited.select(*t.properties.columns), out, "properties")
    rejected = judged.filter(F.col("outcome") != "applied").select("edit_id", "property_id", "editor_id", "edited_at", F.col("outcome").alias("reason"))
    write_table(rejected, out, "property_edits_rejected")


def apply_reservation_changes(spark: SparkSession, folder: str, out: str, commands: DataFrame) -> None:
    """A reservation snapshot with the statuses after all vendors' and guests' commands."""
    t = Tables(spark, folder)
    final = reservations.final_statuses(reservations.replay_reservation_status(commands, t.reservations))
    write_table(snapshots.apply_updates(t.reservations, final, "reservation_id"), out, "reservations")


def decide_payouts(spark: SparkSession, folder: str, out: str) -> None:
    """Accepted payout requests as pending payouts, and the payout balances that they leave."""
    t = Tables(spark, folder)
    decided = cut_lineage(payouts.payout_requests(t.vendor_requests, t.payout_balances, t.merchants))
    append_table(payouts.pending_payouts(decided, t.merchants), out, "payouts")
    write_table(payouts.balances_after(t.payout_balances, decided), out, "payout_balances")


def open_kyc_records(spark: SparkSession, folder: str, out: str) -> None:
    """A pending KYC record for every registered vendor."""
    t = Tables(spark, folder)
    write_table(listings.vendor_kyc_intake(t.merchants, t.venues), out, "kyc")


def intake_listings(spark: SparkSession, folder: str, out: str) -> None:
    """Accepted submissions appended to one table per kind, not yet live; the rest in quarantine with the reason."""
    t = Tables(spark, folder)
    judged = cut_lineage(listings.listing_submissions(t.venues, t.event_listings, t.properties, t.menu_items, t.merchants))
    start = {"status": F.lit("pending"), "is_live": F.lit(False)}
    for kind, name, key in (("venue", "venues", "venue_id"), ("event", "event_listings", "event_id"), ("property", "properties", "property_id"), ("item", "menu_items", "item_id")):
        table = getattr(t, name)
        accepted = judged.filter((F.col("kind") == kind) & (F.col("outcome") == "accepted")).drop("kind", "outcome").withColumnRenamed("listing_id", key)
        filled = listings.FILLED.get(kind, [])
        rows = table.drop(*filled).join(accepted.select(key, *filled), key).select(*table.columns)
        append_table(rows.withColumns({c: v for c, v in start.items() if c in table.columns}), out, name)
    write_table(judged.filter(F.col("outcome") != "accepted").select("kind", "listing_id", F.col("outcome").alias("reason")), out, "listings_quarantine")


def close_months(spark: SparkSession, folder: str, out: str) -> None:
    """What the platform owes its customers at the end of each month."""
    f = MoneyFlow(spark, folder)
    write_table(closing.liability_close(f.wallet, f.points, f.t.users), out, "liability_close")


def merge_accounts(spark: SparkSession, folder: str, out: str) -> None:
    """Users without merged accounts, their money and points summed; all activity under the remaining ids; the map between them."""
    t = Tables(spark, folder)
    merges = cut_lineage(ingest.account_merges(t.users))
    sums = closing.merged_accounts(t.users, t.food_orders, t.reservations, t.stays, t.ticket_purchases, t.api_requests)
    sums = sums.select("user_id", F.col("wallet_balance").cast("decimal(12,2)").alias("wallet_balance"), F.col("loyalty_points").cast("int").alias("loyalty_points"))
    write_table(t.users.drop("wallet_balance", "loyalty_points").join(sums, "user_id").select(*t.users.columns), out, "users")
    for name in ("food_orders", "reservations", "stays", "ticket_purchases", "api_requests"):
        write_table(closing.with_remaining_user(getattr(t, name), merges), out, name)
    write_table(merges.select("user_id", F.col("winner_id").alias("remaining_user_id")), out, "merged_accounts")


def load_chat_export(spark: SparkSession, export: str, out: str) -> None:
    """Flat message table of an exported tree of social and system threads."""
    write_table(read_thread_messages(spark, export), out, "chat_messages")


def audit_references(spark: SparkSession, folder: str, out: str) -> None:
    """Counts per reference between the tables, and every row that points at nothing for review."""
    t = Tables(spark, folder)
    write_table(references.reference_audit(t), out, "reference_audit")
    write_table(references.orphans(t), out, "orphans")
