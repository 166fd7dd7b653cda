"""Stream and batch agree: land the request log in arrival order, stream it in several
micro-batches with a restart in the middle, and compare the sink with the batch job."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bazaar.operators import payments, social
from bazaar.sources.tables import Tables
from bazaar.streaming import jobs, sinks
from tests.builders import request, requests_table
from tests.compare import norm
from tests.conftest import data_dir


def land(src: str, dest: str, parts: int, first: int, last: int, table: str = "api_requests", order: str = "ingested_at"):
    """Write slices first..last-1 of the table, sorted by arrival, as separate files."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    n = t.num_rows
    os.makedirs(dest, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(dest, f"part-{i:03d}.parquet"))


def land_request(spark, scratch: str, dest: str, row: dict):
    """One request as a file of its own."""
    made = os.path.join(scratch, f"request-{row['request_id']}")
    requests_table(spark, [row]).coalesce(1).write.parquet(made)
    name = next(f for f in os.listdir(made) if f.endswith(".parquet"))
    shutil.copy(os.path.join(made, name), os.path.join(dest, f"request{row['request_id']}.parquet"))


def same(a, b):
    ra = sorted((tuple(norm(v) for v in r) for r in a.collect()), key=repr)
    rb = sorted((tuple(norm(v) for v in r) for r in b.collect()), key=repr)
    assert len(ra) == len(rb) and ra == rb


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="bazaar-stream-")


def run_twice(start, src, landing, parts=6):
    land(src, landing, parts, 0, parts // 2)
    start().awaitTermination()
    land(src, landing, parts, parts // 2, parts)
    start().awaitTermination()  # restart from the checkpoint


def test_chat_messages_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "messages", "ckpt"))
    run_twice(lambda: jobs.chat_message_stream(spark, landing, table, ckpt, files_per_batch=1), src, landing)
    got = jobs.read_messages(spark, table)
    want = social.chat_message_ingest(Tables(spark, src).api_requests)
    same(got.select(*want.columns), want)


def test_chat_threads_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "threads", "ckpt"))
    run_twice(lambda: jobs.chat_thread_stream(spark, landing, table, ckpt, files_per_batch=2), src, landing)
    got = sinks.latest_snapshot(spark, table)
    want = social.chat_threads(social.chat_message_ingest(Tables(spark, src).api_requests))
    same(got.select(*want.columns), want)


def test_push_tokens_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "tokens", "ckpt"))
    run_twice(lambda: jobs.push_token_stream(spark, landing, table, ckpt, files_per_batch=1), src, landing)
    got = sinks.latest_snapshot(spark, table)
    want = social.latest_push_tokens(Tables(spark, src).api_requests)
    same(got.select(*want.columns), want)


def test_rate_limits_stream_equals_batch(spark, scratch):
    """The log lands in order of arrival, so many hits come late; a last request, made up, lets time pass beyond them all."""
    from bazaar.operators.ratelimit import rate_limit_breaches
    from bazaar.streaming.stateful import rows_too_late

    src = data_dir("sf0.01")
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "breaches", "ckpt"))
    start = lambda: jobs.rate_limit_job(spark, landing, table, ckpt, files_per_batch=1, horizon="60 days")
    land(src, landing, 4, 0, 2)
    start().awaitTermination()
    land(src, landing, 4, 2, 4)
    start().awaitTermination()
    land_request(spark, scratch, landing, request("/end", at=400 * 86400, request_id=-1))
    query = start()
    query.awaitTermination()
    assert rows_too_late(query) == 0
    want = rate_limit_breaches(Tables(spark, src).api_requests)
    same(sinks.read_appended(spark, table).select(*want.columns), want)


def test_rate_limit_stream_counts_rows_too_late(spark, scratch):
    from bazaar.streaming.stateful import rows_too_late

    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "breaches", "ckpt"))
    os.mkdir(landing)
    for hour in (0, 10, 20, 5, 30):  # made up: the fourth request comes 15 hours after its time
        land_request(spark, scratch, landing, request("/x", at=hour * 3600))
        query = jobs.rate_limit_job(spark, landing, table, ckpt, horizon="1 hour")
        query.awaitTermination()
        assert rows_too_late(query) == (hour == 5)


def test_ticket_redemptions_stream_equals_batch_when_in_order(spark, scratch):
    from bazaar.operators.tickets import redeem_tickets

    src = data_dir("sf0.01")
    t = Tables(spark, src)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "scans", "ckpt"))

    def start():
        return jobs.ticket_redemption_job(spark, landing, table, ckpt, t.ticket_purchases, t.event_listings, files_per_batch=1)

    # Scans land in arrival order; a scan that arrives late is decided when it arrives, as at a door.
    land(src, landing, 4, 0, 2)
    start().awaitTermination()
    land(src, landing, 4, 2, 4)
    start().awaitTermination()
    got = {r.request_id: r for r in sinks.read_appended(spark, table).collect()}
    want = {r.request_id: r for r in redeem_tickets(t.api_requests, t.ticket_purchases, t.event_listings).collect()}
    assert set(got) == set(want)
    admitted = [r.ticket_code for r in got.values() if r.outcome == "admitted"]
    assert len(admitted) == len(set(admitted))
    assert {r.ticket_code for r in want.values() if r.outcome == "admitted"} == set(admitted)
    for k, w in want.items():
        if w.outcome in ("not_found", "wrong_vendor"):
            assert got[k].outcome == w.outcome


def test_order_messages_and_vendor_activity_streams(spark, scratch):
    from bazaar.operators import reports

    src = data_dir("sf0.01")
    t = Tables(spark, src)
    landing = os.path.join(scratch, "orders_in")
    land(src, landing, 4, 0, 2, table="food_orders", order="updated_at")
    root, ck1, act, ck2 = (os.path.join(scratch, x) for x in ("chat", "ck1", "activity", "ck2"))

    def start_all():
        jobs.order_message_stream(spark, landing, root, ck1, t.venues, files_per_batch=1).awaitTermination()
        jobs.vendor_activity_stream(spark, landing, act, ck2, t.venues, files_per_batch=1).awaitTermination()

    start_all()
    land(src, landing, 4, 2, 4, table="food_orders", order="updated_at")
    start_all()
    want = social.order_system_messages(t.food_orders, t.venues)
    same(sinks.read_appended(spark, f"{root}/messages").select(*want.columns), want)
    threads = sinks.latest_snapshot(spark, f"{root}/threads")
    assert threads.count() == want.select("thread_id").distinct().count()
    activity = sinks.latest_snapshot(spark, act)
    batch = reports.vendor_activity(t.venues, t.properties, t.event_listings, t.food_orders, t.reservations,
                                    t.ticket_purchases, t.stays).filter("channel = 'orders'")
    same(activity.select(*batch.columns), batch)


def test_webhook_stream_equals_batch_in_arrival_order(spark, scratch):
    src = data_dir("sf0.01")
    t = Tables(spark, src)
    landing, root, ckpt = (os.path.join(scratch, x) for x in ("in", "webhooks", "ckpt"))
    run_twice(lambda: jobs.webhook_stream(spark, landing, root, ckpt, t.food_orders, t.stays, files_per_batch=1),
              src, landing, parts=8)
    got = sinks.latest_snapshot(spark, f"{root}/dispositions")
    want = payments.webhook_dispositions(t.api_requests, t.food_orders, t.stays)
    same(got.select(*want.columns), want)


def test_vendor_activity_all_channels_stream(spark, scratch):
    from bazaar.operators import reports

    src = data_dir("sf0.01")
    t = Tables(spark, src)
    names = ["food_orders", "reservations", "event_listings", "ticket_purchases", "stays"]
    landings = {n: os.path.join(scratch, n) for n in names}
    table, ckpt = os.path.join(scratch, "activity"), os.path.join(scratch, "ck")
    for half in ((0, 2), (2, 4)):
        for n in names:
            land(src, landings[n], 4, half[0], half[1], table=n, order="created_at")
        jobs.vendor_activity_all_stream(spark, landings, table, ckpt, t.venues, t.properties, t.event_listings,
                                        files_per_batch=2).awaitTermination()
    got = sinks.latest_snapshot(spark, table)
    want = reports.vendor_activity(t.venues, t.properties, t.event_listings, t.food_orders, t.reservations,
                                   t.ticket_purchases, t.stays)
    same(got.select(*want.columns), want)


def test_wallet_topups_stream_credits_once(spark, scratch):
    src = data_dir("sf0.01")
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "credits", "ckpt"))
    run_twice(lambda: jobs.wallet_topup_stream(spark, landing, table, ckpt, files_per_batch=1), src, landing, parts=8)
    got = sinks.latest_snapshot(spark, table)
    want = payments.wallet_topups(payments.payment_event_scan(Tables(spark, src).api_requests))
    same(got.select(*want.columns), want)
    assert got.count() == got.select("reference").distinct().count()
    # Every successful top-up charge either became a credit or was counted as a retry.
    charges = payments.payment_event_scan(Tables(spark, src).api_requests).filter(
        "NOT malformed AND kind = 'wallet_topup' AND user_id IS NOT NULL AND amount > 0")
    retries = sinks.read_appended(spark, f"{table}_late_retries").agg({"late_retries": "sum"}).first()[0]
    assert retries == charges.count() - got.count()
