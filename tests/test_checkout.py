"""Ticket checkouts against a walk through the whole log, one request after the other."""

import json
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from bazaar.operators.checkout import ticket_checkout
from bazaar.sources.tables import Tables
from tests.builders import money, request, requests_table, table
from tests.conftest import data_dir


def walk(log, listings, purchases, users):
    types = {(e.event_id, t.ticket_type_id): t for e in listings for t in e.ticket_types}
    caps = {e.event_id: e.max_capacity for e in listings}
    of_type, of_event = defaultdict(int), defaultdict(int)
    for p in purchases:
        of_type[p.ticket_type_id] += p.quantity
        of_event[p.event_id] += p.quantity
    left = {u.user_id: u.wallet_balance for u in users}
    out = {}
    for r in sorted(set(log), key=lambda r: (r.received_at, r.request_id)):
        path = re.fullmatch(r"/api/events/([0-9]+)/purchase", r.path)
        if not path or r.status_code == 429:
            continue
        try:
            body = json.loads(r.body or "")
        except ValueError:
            body = {}
        event, kind, n = int(path[1]), body.get("ticket_type_id"), body.get("quantity")
        t = types.get((event, kind))
        total = None
        if not isinstance(n, int) or n < 1:
            outcome = "bad_quantity"
        elif t is None:
            outcome = "unknown_type"
        else:
            early = t.early_bird_price is not None and t.early_bird_deadline is not None and r.received_at < t.early_bird_deadline
            price = t.early_bird_price if early else t.price
            total = (price or Decimal(0)) * n
            if t.quantity_total and of_type[kind] + n > t.quantity_total:
                outcome = "sold_out"
            elif caps[event] and of_event[event] + n > caps[event]:
                outcome = "event_full"
            elif n > (t.max_per_person or 6):
                outcome = "over_limit"
            elif body.get("payment_method") == "wallet" and total and left.get(r.user_id, 0) < total:
                outcome = "insufficient"
            else:
                outcome = "accepted"
                of_type[kind] += n
                of_event[event] += n
                if body.get("payment_method") == "wallet" and r.user_id in left:
                    left[r.user_id] -= total or 0
        ok = outcome == "accepted"
        out[r.request_id] = (event, r.user_id, outcome, total, ("paid" if body.get("payment_method") == "wallet" else "pending") if ok else None,
                             int(total // 1000) * 10 if ok and total is not None else None, left.get(r.user_id))
    return out


def checked(log, listings, purchases, users):
    want = walk(log.drop("ingested_at").collect(), listings.collect(), purchases.collect(), users.collect())
    got = ticket_checkout(log, listings, purchases, users).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    return {w[2] for w in want.values()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_logged_purchases(spark, sf):
    t = Tables(spark, data_dir(sf))
    assert "accepted" in checked(t.api_requests, t.event_listings, t.ticket_purchases, t.users)


@pytest.mark.parametrize("seed", [1, 2])
def test_money_and_tickets_that_depend_on_each_other(spark, seed):
    # Made up for the test: few tickets and little money, so that most decisions change later ones elsewhere.
    rng = random.Random(seed)
    kind = lambda e, k: (e * 10 + k, "t", money(rng.choice([500, 1000, 1500])), None, None, rng.choice([8, 15, None]), 4)
    listings = table(spark, "event_listings", [{"event_id": e, "max_capacity": rng.choice([20, 30, 0]), "ticket_types": [kind(e, k) for k in range(2)]} for e in range(6)])
    users = table(spark, "users", [{"user_id": u, "wallet_balance": money(rng.randrange(2000, 12000))} for u in range(12)])
    log = []
    for i in range(300):
        e = rng.randrange(6)
        body = {"ticket_type_id": e * 10 + rng.randrange(2), "quantity": rng.randrange(1, 6), "payment_method": rng.choice(["wallet", "wallet", "wallet", "card"])}
        log.append(request(f"/api/events/{e}/purchase", body, at=i // 2, user_id=rng.choice([None, 77, *range(12)])))
    outcomes = checked(requests_table(spark, log + log[:9]), listings, table(spark, "ticket_purchases", []), users)
    assert {"accepted", "insufficient", "sold_out", "over_limit"} <= outcomes


def test_a_purchase_without_money_holds_no_tickets(spark):
    tickets = [(1, "t", money(1000), None, None, 5, 6)]
    listings = table(spark, "event_listings", [{"event_id": 1, "ticket_types": tickets}])
    users = table(spark, "users", [{"user_id": 1, "wallet_balance": money(3999)}, {"user_id": 2, "wallet_balance": money(3000)}])
    ask = lambda u, n, at: request("/api/events/1/purchase", {"ticket_type_id": 1, "quantity": n, "payment_method": "wallet"}, at=at, user_id=u)
    got = ticket_checkout(requests_table(spark, [ask(1, 4, 1), ask(2, 3, 2)]), listings, table(spark, "ticket_purchases", []), users)
    assert sorted((r.user_id, r.outcome, r.points, r.balance_after) for r in got.collect()) == [(1, "insufficient", None, Decimal("3999.00")), (2, "accepted", 30, Decimal("0.00"))]
