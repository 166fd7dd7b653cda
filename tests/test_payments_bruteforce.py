"""Webhook verification, parsing, reconciliation and dispositions replayed in plain Python."""

import hashlib
import hmac
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaar.operators.payments import DEFAULT_SECRET
from bazaar.plans import money
from tests.compare import duck
from tests.conftest import data_dir

CENT = Decimal("0.01")


def rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def number(v):
    return Decimal(str(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def whole(v):
    n = number(v)
    return int(n) if n is not None and n == n.to_integral_value() else None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def scan(folder):
    con = duck(folder)
    key = DEFAULT_SECRET.encode()
    out = {}
    for r in rows(con, "SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path = '/api/payments/webhook'"):
        body, sig = r["body"], r["signature"]
        if body is None or sig is None:
            out[r["request_id"]] = {"authentic": False, "reason": "missing_signature", **r}
            continue
        if hmac.new(key, body.encode(), hashlib.sha512).hexdigest() != sig.lower():
            out[r["request_id"]] = {"authentic": False, "reason": "bad_signature", **r}
            continue
        try:
            b = json.loads(body)
        except ValueError:
            b = None
        b = b if isinstance(b, dict) else None
        data = (b or {}).get("data") if isinstance((b or {}).get("data"), dict) else {}
        meta = data.get("metadata") if isinstance(data.get("metadata"), dict) else {}
        amount = number(data.get("amount"))
        ref = text(data.get("reference"))
        event = text((b or {}).get("event"))
        malformed = b is None or (event == "charge.success" and (ref is None or amount is None))
        out[r["request_id"]] = {
            "authentic": True, "reason": None, **r, "malformed": malformed, "event": event, "reference": ref,
            "amount": None if amount is None else (amount / 100).quantize(CENT, ROUND_HALF_UP),
            "kind": text(meta.get("type")), "user_id": whole(meta.get("user_id")), "order_id": whole(meta.get("order_id")),
            "booking_id": whole(meta.get("booking_id")), "quantity": whole(meta.get("quantity")),
        }
    return con, out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_webhooks(spark, sf):
    folder = data_dir(sf)
    con, hooks = scan(folder)
    got = {r.request_id: (r.authentic, r.reason) for r in money.verify_payment_log(spark, folder).collect()}
    assert got == {k: (v["authentic"], v["reason"]) for k, v in hooks.items()}

    charges = {k: v for k, v in hooks.items() if v["authentic"] and (v["malformed"] or v["event"] == "charge.success")}
    got = {r.request_id: (r.malformed, r.reference, r.amount, r.kind, r.user_id) for r in money.payment_event_scan(spark, folder).collect()}
    assert got == {k: (v["malformed"],) + ((None,) * 4 if v["malformed"] else (v["reference"], v["amount"], v["kind"], v["user_id"]))
                   for k, v in charges.items()}

    orders = {(o["order_id"], o["user_id"]): o["total_amount"] for o in rows(con, "SELECT DISTINCT order_id, user_id, total_amount FROM food_orders")}
    stays = {(s["stay_id"], s["user_id"]): s["total_amount"] for s in rows(con, "SELECT stay_id, user_id, total_amount FROM stays")}
    ok = sorted((v for v in charges.values() if not v["malformed"]), key=lambda v: (v["received_at"], v["request_id"]))
    first, seen = {}, set()
    for v in ok:
        if v["kind"] in ("food_order", "property_booking", "event_ticket") and v["reference"] not in first:
            first[v["reference"]] = v
    want = {}
    for ref, v in first.items():
        if v["kind"] == "food_order":
            due = orders.get((v["order_id"], v["user_id"]))
            want[ref] = ("unmatched" if due is None else "mark_paid", due)
        elif v["kind"] == "property_booking":
            due = stays.get((v["booking_id"], v["user_id"]))
            want[ref] = ("unmatched" if due is None else "mark_paid", due)
        else:
            want[ref] = ("create_purchase" if (v["quantity"] or 0) >= 1 else "unmatched", None)
    got = {r.reference: (r.outcome, r.amount_due) for r in money.reconcile_payments(spark, folder).collect()}
    assert got == want

    disp = {}
    for k, v in sorted(hooks.items(), key=lambda kv: (kv[1]["received_at"], kv[0])):
        if not v["authentic"]:
            disp[k] = "rejected"
        elif v["malformed"]:
            disp[k] = "malformed"
        elif v["event"] != "charge.success":
            disp[k] = "ignored"
        elif v["reference"] in seen:
            disp[k] = "repeat"
        else:
            seen.add(v["reference"])
            kind = v["kind"]
            if kind == "wallet_topup":
                matched = v["user_id"] is not None and v["amount"] > 0
            elif kind in ("food_order", "property_booking", "event_ticket"):
                matched = want[v["reference"]][0] != "unmatched"
            else:
                matched = False
            disp[k] = "applied" if matched else "unmatched"
    got = {r.request_id: r.disposition for r in money.payment_webhook_ingest(spark, folder).collect()}
    assert got == disp
