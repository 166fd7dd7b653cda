"""Ordered folds against straightforward single-machine replays of the same rules."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from bazaar.plans import money
from tests.builders import request, requests_table
from tests.compare import duck, norm
from tests.conftest import data_dir


def load(folder, sql):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def body(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def num(v):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def whole(v):
    v = num(v)
    return int(v) if v is not None and float(v).is_integer() else None


def requests(folder, where):
    return load(folder, f"SELECT DISTINCT ON (request_id) * FROM api_requests WHERE {where}")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admit_capacity(spark, sf):
    folder = data_dir(sf)
    seats = {r["venue_id"]: r["total_seats"] for r in load(folder, "SELECT venue_id, total_seats FROM venues")}
    taken = defaultdict(int)
    for r in load(folder, "SELECT venue_id, reservation_date, arrival_time, party_size FROM reservations WHERE status <> 'cancelled'"):
        taken[(r["venue_id"], r["reservation_date"], r["arrival_time"])] += r["party_size"]
    want = {}
    left = {}
    reqs = requests(folder, "path = '/api/reservations' AND status_code <> 429")
    for r in sorted(reqs, key=lambda r: (r["received_at"], r["request_id"])):
        b = body(r["body"])
        if b is None:
            continue
        venue, party, when, at = whole(b.get("venue_id")), whole(b.get("party_size")), b.get("reservation_date"), b.get("arrival_time")
        try:
            day = dt.date.fromisoformat(when) if isinstance(when, str) else None
        except ValueError:
            day = None
        if r["user_id"] is None or venue is None or day is None or at is None or party is None or party < 1:
            want[r["request_id"]] = ("invalid", None)
        elif venue not in seats:
            want[r["request_id"]] = ("unknown_venue", None)
        elif not seats[venue]:
            want[r["request_id"]] = ("accepted", None)
        else:
            k = (venue, day, str(at))
            cur = left.setdefault(k, seats[venue] - taken[k])
            if party <= cur:
                left[k] = cur - party
                want[r["request_id"]] = ("accepted", left[k])
            else:
                want[r["request_id"]] = ("full", cur)
    got = {r.request_id: (r.outcome, r.seats_left) for r in money.admit_capacity(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admit_tickets(spark, sf):
    folder = data_dir(sf)
    types, caps = {}, {}
    for e in load(folder, "SELECT event_id, max_capacity, ticket_types FROM event_listings"):
        caps[e["event_id"]] = e["max_capacity"] or None
        for t in e["ticket_types"] or []:
            types.setdefault((e["event_id"], t["ticket_type_id"]), (t["quantity_total"] or None, t["max_per_person"] or 6))
    type_sold, event_sold = defaultdict(int), defaultdict(int)
    for p in load(folder, "SELECT event_id, ticket_type_id, quantity FROM ticket_purchases"):
        type_sold[p["ticket_type_id"]] += p["quantity"]
        event_sold[p["event_id"]] += p["quantity"]
    want = {}
    reqs = requests(folder, "regexp_matches(path, '^/api/events/[0-9]+/purchase$') AND status_code <> 429")
    for r in sorted(reqs, key=lambda r: (r["received_at"], r["request_id"])):
        event = int(r["path"].split("/")[3])
        b = body(r["body"]) or {}
        tid, q = whole(b.get("ticket_type_id")), whole(b.get("quantity"))
        if q is None or q < 1:
            out = "bad_quantity"
        elif (event, tid) not in types:
            out = "unknown_type"
        else:
            cap, per = types[(event, tid)]
            if cap is not None and type_sold[tid] + q > cap:
                out = "sold_out"
            elif caps.get(event) is not None and event_sold[event] + q > caps[event]:
                out = "event_full"
            elif q > per:
                out = "over_limit"
            else:
                out = "accepted"
                type_sold[tid] += q
                event_sold[event] += q
        want[r["request_id"]] = out
    got = {r.request_id: r.outcome for r in money.admit_tickets(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_order_status(spark, sf):
    folder = data_dir(sf)
    vendor_of = {r["venue_id"]: r["merchant_id"] for r in load(folder, "SELECT venue_id, merchant_id FROM venues")}
    orders = {r["order_id"]: r for r in load(folder, "SELECT DISTINCT ON (order_id) order_id, user_id, venue_id, order_status FROM food_orders")}
    status = {k: v["order_status"] for k, v in orders.items()}
    want = {}
    reqs = requests(folder, "(regexp_matches(path, '^/api/vendor/orders/[0-9]+/status$') OR "
                            "regexp_matches(path, '^/api/food-orders/[0-9]+/cancel$')) AND status_code <> 429")
    for r in sorted(reqs, key=lambda r: (r["received_at"], r["request_id"])):
        oid = int(r["path"].split("/")[4 if r["path"].startswith("/api/vendor") else 3])
        vendor = r["path"].startswith("/api/vendor")
        if oid not in orders:
            want[r["request_id"]] = ("not_found", None)
            continue
        o = orders[oid]
        if vendor:
            new = (body(r["body"]) or {}).get("status")
            if r["merchant_id"] is None or r["merchant_id"] != vendor_of.get(o["venue_id"]):
                out = "not_owner"
            elif new not in ("confirmed", "preparing", "ready", "completed", "cancelled"):
                out = "bad_status"
            else:
                out, status[oid] = "applied", new
        else:
            if r["user_id"] != o["user_id"]:
                out = "not_owner"
            elif status[oid] not in ("pending", "confirmed"):
                out = "not_allowed"
            else:
                out, status[oid] = "applied", "cancelled"
        want[r["request_id"]] = (out, status[oid])
    got = {r.request_id: (r.outcome, r.status_after) for r in money.replay_order_status(spark, folder).collect()}
    assert got == want


RULES = [("all", None, 1000, 900), ("login", "/api/auth/login", 20, 900), ("disputes", "/api/disputes", 5, 3600),
         ("reviews", "/api/reviews", 10, 3600), ("redeem", "/api/rewards/redeem", 10, 3600), ("chat", "/api/chat/", 60, 60)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("windows_per_block", [1, 64])
def test_rate_limits(spark, sf, windows_per_block):
    from bazaar.operators.ratelimit import rate_limit_breaches
    from bazaar.sources.tables import Tables

    folder = data_dir(sf)
    reqs = requests(folder, "true")
    state = {}
    want = set()
    for r in sorted(reqs, key=lambda r: (r["received_at"], r["request_id"])):
        for rule, path, limit, secs in RULES:
            hit = path is None or (r["path"].startswith(path) if rule == "chat" else r["path"] == path)
            if not hit:
                continue
            k = (r["client"], rule)
            start, n = state.get(k, (None, 0))
            if start is None or (r["received_at"] - start).total_seconds() >= secs:
                start, n = r["received_at"], 0
            n += 1
            state[k] = (start, n)
            if n > limit:
                want.add((r["request_id"], rule, n))
    result = rate_limit_breaches(Tables(spark, folder).api_requests, windows_per_block=windows_per_block)
    got = {(r.request_id, r.rule, r.hit_no) for r in result.collect()}
    assert got == want


@pytest.mark.parametrize("windows_per_block", [1, 3])
def test_rate_limits_of_a_busy_client(spark, windows_per_block):
    # Made up for the test: bursts, pauses, many hits at one instant and gaps of exactly one window.
    from bazaar.operators.ratelimit import rate_limit_breaches

    rng, at, hits = random.Random(2), 0.0, []
    for i in range(4000):
        at += rng.choice([0, 0, 0.5, 1, 7, 10, 30 if i % 50 == 0 else 2])
        hits.append(request("/x", at=at, request_id=i, client="busy" if i % 9 else "other"))
    want, windows = set(), {}
    for h in hits:
        start, n = windows.get(h["client"], (None, 0))
        if start is None or (h["received_at"] - start).total_seconds() >= 10:
            start, n = h["received_at"], 0
        windows[h["client"]] = start, n + 1
        if n + 1 > 4:
            want.add((h["request_id"], start.isoformat(), n + 1))
    rng.shuffle(hits)
    got = rate_limit_breaches(requests_table(spark, hits + hits[:50]), [("any", "any", None, 4, 10)], windows_per_block)
    assert {(r.request_id, norm(r.window_start), r.hit_no) for r in got.collect()} == want and len(want) > 500


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admit_stays(spark, sf):
    from bazaar.plans import pricing

    folder = data_dir(sf)
    priced = load(folder, f"SELECT p.*, r.received_at, json_extract_string(r.body, '$.payment_method') AS pm, "
                          f"TRY_CAST(json_extract_string(r.body, '$.check_in_date') AS DATE) AS ci, "
                          f"TRY_CAST(json_extract_string(r.body, '$.check_out_date') AS DATE) AS co "
                          f"FROM ({pricing.PRICE_STAYS_SQL}) p JOIN (SELECT DISTINCT ON (request_id) * FROM api_requests) r USING (request_id)")
    stays = load(folder, "SELECT property_id, check_in_date, check_out_date FROM stays WHERE booking_status <> 'cancelled'")
    booked = defaultdict(list)
    for s in stays:
        booked[s["property_id"]].append((s["check_in_date"], s["check_out_date"]))
    want = {}
    for r in sorted(priced, key=lambda r: (r["received_at"], r["request_id"])):
        if r["outcome"] != "priced":
            want[r["request_id"]] = ("invalid", None, None)
            continue
        ranges = booked[r["property_id"]]
        if any(a < r["co"] and b > r["ci"] for a, b in ranges):
            want[r["request_id"]] = ("conflict", None, None)
        else:
            ranges.append((r["ci"], r["co"]))
            wallet = r["pm"] == "wallet"
            want[r["request_id"]] = ("accepted", "paid" if wallet else "pending", "confirmed" if wallet else "pending")
    got = {r.request_id: (r.outcome, r.payment_status, r.booking_status) for r in money.admit_stays(spark, folder).collect()}
    assert got == want
