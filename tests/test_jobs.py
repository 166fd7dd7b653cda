"""Write jobs end to end into a scratch folder, then check the written tables add up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators import ingest, pricing
from bazaar.plans import jobs
from bazaar.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def out():
    return tempfile.mkdtemp(prefix="bazaar-jobs-")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def read(spark, out, sub, name):
    return spark.read.parquet(f"{out}/{sub}/{name}")


def test_request_log_and_quarantine(spark, folder, out):
    jobs.load_request_log(spark, folder, f"{out}/log")
    t = Tables(spark, folder)
    n = t.api_requests.select("request_id").distinct().count()
    typed = read(spark, out, "log", "requests")
    assert typed.count() == n
    bad = read(spark, out, "log", "requests_quarantine")
    assert bad.count() == typed.filter(~F.col("body_ok")).count()
    with pytest.raises(Exception):
        jobs.load_request_log(spark, folder, f"{out}/log")  # a table is never overwritten


def test_orders_split(spark, folder, out):
    jobs.ingest_orders(spark, folder, f"{out}/orders")
    lines = ingest.order_lines(Tables(spark, folder).food_orders).count()
    good = read(spark, out, "orders", "order_lines").count()
    bad = read(spark, out, "orders", "order_lines_quarantine").count()
    assert good + bad == lines and bad > 0
    assert "lines" not in read(spark, out, "orders", "orders").columns


def test_submissions_split(spark, folder, out):
    jobs.ingest_submissions(spark, folder, f"{out}/subs")
    total = ingest.review_submissions(Tables(spark, folder).api_requests).count()
    assert read(spark, out, "subs", "reviews").count() + read(spark, out, "subs", "reviews_quarantine").count() == total


def test_stay_changes(spark, folder, out):
    jobs.apply_stay_changes(spark, folder, f"{out}/stays")
    t = Tables(spark, folder)
    snap = read(spark, out, "stays", "stays")
    assert snap.count() == t.stays.count()
    cancelled = pricing.stay_refunds(t.api_requests, t.stays, t.properties).filter(F.col("outcome") == "cancelled").count()
    was = t.stays.filter(F.col("booking_status") == "cancelled").count()
    assert snap.filter(F.col("booking_status") == "cancelled").count() == was + cancelled


def test_payout_marks_summed_orders(spark, folder, out):
    jobs.run_payouts(spark, folder, f"{out}/payouts")
    instr = read(spark, out, "payouts", "payout_instructions")
    orders = read(spark, out, "payouts", "orders")
    before = Tables(spark, folder).food_orders.select("order_id", "payout_status").distinct()
    changed = orders.join(before.withColumnRenamed("payout_status", "old"), "order_id").filter(
        ~F.col("old").eqNullSafe(F.col("payout_status")))
    assert changed.count() == instr.agg(F.sum("order_count")).first()[0]


def test_other_jobs_write(spark, folder, out):
    for job in (jobs.write_revenue_report, jobs.ingest_catalogue, jobs.dedup_accounts, jobs.verify_webhooks,
                jobs.apply_payments, jobs.write_wallet_ledger, jobs.apply_order_changes, jobs.record_friendships,
                jobs.write_outbox):
        job(spark, folder, f"{out}/{job.__name__}")
    assert read(spark, out, "write_wallet_ledger", "wallet_ledger").select("month").distinct().count() > 1


def test_listings_and_payouts_are_taken_in(spark, folder, out):
    t = Tables(spark, folder)
    jobs.intake_listings(spark, folder, f"{out}/listings")
    counts = {n: read(spark, out, "listings", n).count() for n in ("venues", "event_listings", "properties", "menu_items", "listings_quarantine")}
    assert sum(counts.values()) == sum(x.count() for x in (t.venues, t.event_listings, t.properties, t.menu_items)) and min(counts.values()) > 0
    assert read(spark, out, "listings", "properties").filter("status != 'pending' OR is_live OR cancellation_policy IS NULL").count() == 0
    jobs.decide_payouts(spark, folder, f"{out}/payouts")
    drawn = read(spark, out, "payouts", "payouts").agg(F.sum("amount")).first()[0]
    left = read(spark, out, "payouts", "payout_balances").agg(F.sum("available_payout")).first()[0]
    assert drawn > 0 and drawn + left == t.payout_balances.agg(F.sum("available_payout")).first()[0]
    jobs.open_kyc_records(spark, folder, f"{out}/kyc")
    assert read(spark, out, "kyc", "kyc").filter("kyc_status = 'pending'").count() > 0


def test_merged_accounts_keep_all_activity(spark, folder, out):
    jobs.merge_accounts(spark, folder, f"{out}/merged")
    t = Tables(spark, folder)
    users, merged = read(spark, out, "merged", "users"), read(spark, out, "merged", "merged_accounts")
    assert users.count() + merged.count() == t.users.count() and merged.count() > 0 and users.columns == t.users.columns
    for name in ("food_orders", "api_requests"):
        moved = read(spark, out, "merged", name)
        assert moved.count() == getattr(t, name).count() and moved.join(merged, "user_id", "left_semi").count() == 0
