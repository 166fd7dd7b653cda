"""The wallet and points chain (webhooks, redemptions, refunds, debits, balances) replayed in plain Python."""

import hashlib
import hmac
import json
from collections import defaultdict, deque
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pytest

from bazaar.operators.payments import DEFAULT_SECRET
from bazaar.plans import money, pricing
from tests.compare import duck
from tests.conftest import data_dir

CENT = Decimal("0.01")
DAY_US = 86_400_000_000


def rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def number(v):
    return Decimal(str(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def whole(v):
    n = number(v)
    return int(n) if n is not None and n == n.to_integral_value() else None


def us(t):
    return int(t.timestamp() * 1_000_000)


def replay(folder):
    con = duck(folder)
    key = DEFAULT_SECRET.encode()
    charges = []
    for r in rows(con, "SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path = '/api/payments/webhook'"):
        body, sig = r["body"], r["signature"]
        if body is None or sig is None or hmac.new(key, body.encode(), hashlib.sha512).hexdigest() != sig.lower():
            continue
        b = obj(body)
        data = (b or {}).get("data") if isinstance((b or {}).get("data"), dict) else {}
        meta = data.get("metadata") if isinstance(data.get("metadata"), dict) else {}
        ref = data.get("reference")
        ref = ref if isinstance(ref, str) else (None if ref is None else json.dumps(ref))
        amount = number(data.get("amount"))
        event = (b or {}).get("event")
        if b is None or (event == "charge.success" and (ref is None or amount is None)):
            continue
        if event != "charge.success":
            continue
        charges.append({"request_id": r["request_id"], "received_at": r["received_at"], "reference": ref,
                        "amount": (amount / 100).quantize(CENT, ROUND_HALF_UP), "kind": meta.get("type"),
                        "user_id": whole(meta.get("user_id"))})
    topups = {}
    for c in sorted(charges, key=lambda c: (c["received_at"], c["request_id"])):
        if c["kind"] == "wallet_topup" and c["user_id"] is not None and c["amount"] > 0 and c["reference"] not in topups:
            topups[c["reference"]] = c

    earn = []
    for p in rows(con, "SELECT purchase_id, user_id, total_amount, created_at FROM ticket_purchases"):
        earn.append((p["user_id"], f"ticket:{p['purchase_id']}", p["created_at"], int(p["total_amount"] // 1000) * 10))
    for s in rows(con, "SELECT stay_id, user_id, total_amount, created_at FROM stays"):
        earn.append((s["user_id"], f"stay:{s['stay_id']}", s["created_at"], int(s["total_amount"] // 1000) * 10))
    rates = {v["venue_id"]: v["points_earn_rate"] for v in rows(con, "SELECT venue_id, points_earn_rate FROM venues")}
    for o in rows(con, "SELECT DISTINCT ON (order_id) * FROM food_orders WHERE payment_status = 'paid'"):
        rate = rates.get(o["venue_id"]) or 10
        pts = int((o["total_amount"] * rate / 1000).to_integral_value(ROUND_FLOOR))
        earn.append((o["user_id"], f"food_order:{o['order_id']}", o["created_at"], pts))
    for r in rows(con, "SELECT reservation_id, user_id, created_at, len(coalesce(pre_order_lines, [])) AS n FROM reservations"):
        earn.append((r["user_id"], f"reservation:{r['reservation_id']}", r["created_at"], 20 if r["n"] > 0 else 10))

    users = {u["user_id"]: u for u in rows(con, "SELECT user_id, wallet_balance, loyalty_points FROM users")}
    stream = defaultdict(list)
    for u, mid, at, pts in earn:
        stream[u].append((at, mid, "move", pts))
    for r in rows(con, "SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path = '/api/rewards/redeem' "
                       "AND status_code <> 429 AND user_id IS NOT NULL"):
        stream[r["user_id"]].append((r["received_at"], str(r["request_id"]), "req", r))
    redemptions = {}
    for u, items in stream.items():
        bal = users[u]["loyalty_points"] if u in users else 0
        recent, total = deque(), 0
        for at, _id, kind, x in sorted(items, key=lambda i: (i[0], i[1])):
            if kind == "move":
                bal += x
                continue
            now = us(at)
            while recent and recent[0][0] <= now - DAY_US:
                total -= recent.popleft()[1]
            b = obj(x["body"])
            typ = (b or {}).get("type")
            raw = number((b or {}).get("points"))
            pts = int(raw) if raw is not None and raw == raw.to_integral_value() else None
            if b is None or typ not in ("wallet", "offer"):
                out = "invalid"
            elif typ == "wallet" and (pts is None or pts <= 0 or pts % 1000):
                out = "bad_amount"
            elif typ == "offer" and (raw is None or raw <= 0):
                out = "bad_amount"
            elif bal < raw:
                out = "insufficient"
            elif typ == "wallet" and pts + total > 5000:
                out = "daily_cap"
            else:
                out = "accepted"
                bal -= raw
                recent.append((now, raw))
                total += raw
            redemptions[x["request_id"]] = (u, typ, pts, out, at)

    wallet = []
    for c in topups.values():
        wallet.append((c["user_id"], f"topup:{c['reference']}", c["received_at"], c["amount"]))
    for rid, (u, typ, pts, out, at) in redemptions.items():
        if out == "accepted" and typ == "wallet":
            wallet.append((u, f"redemption:{rid}", at, Decimal(pts)))
    refunds = rows(con, f"SELECT q.*, s.user_id AS owner, a.received_at FROM ({pricing.STAY_REFUNDS_SQL}) q "
                        "JOIN stays s USING (stay_id) JOIN (SELECT DISTINCT request_id, received_at FROM api_requests) a USING (request_id) "
                        "WHERE credited_amount > 0")
    for r in refunds:
        wallet.append((r["owner"], f"stay_refund:{r['request_id']}", r["received_at"], r["credited_amount"]))
    orefunds = rows(con, f"SELECT q.*, o.user_id AS owner, a.received_at FROM ({pricing.ORDER_REFUNDS_SQL}) q "
                         "JOIN (SELECT DISTINCT order_id, user_id FROM food_orders) o USING (order_id) "
                         "JOIN (SELECT DISTINCT request_id, received_at FROM api_requests) a USING (request_id) WHERE refund > 0")
    for r in orefunds:
        wallet.append((r["owner"], f"order_refund:{r['request_id']}", r["received_at"], r["refund"]))
    for o in rows(con, "SELECT DISTINCT ON (order_id) * FROM food_orders WHERE payment_method = 'wallet'"):
        wallet.append((o["user_id"], f"food_order:{o['order_id']}", o["created_at"], -o["total_amount"]))
    for s in rows(con, "SELECT * FROM stays WHERE payment_method = 'wallet'"):
        wallet.append((s["user_id"], f"stay:{s['stay_id']}", s["created_at"], -s["total_amount"]))
    for p in rows(con, "SELECT * FROM ticket_purchases WHERE payment_method = 'wallet'"):
        wallet.append((p["user_id"], f"ticket:{p['purchase_id']}", p["created_at"], -p["total_amount"]))

    minimum = {"/api/wallet/withdraw": 1000, "/api/payments/withdraw": 500, "/api/wallet/topup": 100}
    stream = defaultdict(list)
    for u, mid, at, amt in wallet:
        stream[u].append((at, mid, "move", amt))
    debits = {}
    for r in rows(con, "SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path IN "
                       "('/api/wallet/withdraw', '/api/payments/withdraw', '/api/wallet/topup') AND status_code <> 429"):
        if r["user_id"] is None:
            debits[r["request_id"]] = "invalid"
        else:
            stream[r["user_id"]].append((r["received_at"], str(r["request_id"]), "req", r))
    withdrawals = []
    for u, items in stream.items():
        bal = users[u]["wallet_balance"] if u in users else Decimal(0)
        for at, _id, kind, x in sorted(items, key=lambda i: (i[0], i[1])):
            if kind == "move":
                bal += x
                continue
            b = obj(x["body"])
            amt = number((b or {}).get("amount"))
            if b is None or amt is None or amt <= 0:
                out = "invalid"
            elif amt < minimum[x["path"]]:
                out = "below_minimum"
            elif x["path"] == "/api/wallet/topup":
                out = "initiated"
            elif bal < amt:
                out = "insufficient"
            else:
                out = "accepted"
                bal -= amt
                withdrawals.append((u, f"withdrawal:{x['request_id']}", at, -amt.quantize(CENT, ROUND_HALF_UP)))
            debits[x["request_id"]] = (out, bal.quantize(CENT, ROUND_HALF_UP))
    wallet += withdrawals
    balances = {}
    per_user = defaultdict(list)
    for m in wallet:
        per_user[m[0]].append(m)
    for u, items in per_user.items():
        bal = users[u]["wallet_balance"] if u in users else Decimal(0)
        for _u, mid, at, amt in sorted(items, key=lambda i: (i[2], i[1])):
            bal += amt
            balances[mid] = bal
    return redemptions, debits, balances


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_money_chain(spark, sf):
    folder = data_dir(sf)
    redemptions, debits, balances = replay(folder)
    got = {r.request_id: r.outcome for r in money.admit_redemptions(spark, folder).collect()}
    assert got == {k: v[3] for k, v in redemptions.items()}
    got = {r.request_id: (r.outcome if r.user_id is None else (r.outcome, r.balance_after)) for r in money.admit_debits(spark, folder).collect()}
    assert got == debits
    got = {r.movement_id: r.balance_after for r in money.wallet_running_balance(spark, folder).collect()}
    assert got == balances
