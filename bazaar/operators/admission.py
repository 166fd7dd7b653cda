"""Admission and replay jobs: each request's outcome depends on the outcomes before it.

All of them run on the keyed fold in `folds.py`: requests are partitioned by
the resource they compete for (seating, event, property, user, order,
client) and walked in (time, id) order. Rows that cannot compete (invalid
requests, unlimited resources) are decided with plain column expressions and
never enter the fold.
"""

from __future__ import annotations

from collections import deque
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL, jdate, jint, jnumber, jstr, nonzero
from bazaar.functions.windows import running_sum
from bazaar.operators.folds import is_null, ordered_fold
from bazaar.operators.ingest import ticket_types
from bazaar.operators.orders import distinct_orders
from bazaar.operators.pricing import EVENT_PURCHASE, ORDER_CANCEL, overlapping_pairs, price_stays
from bazaar.sources.requests import distinct_requests, requests_on


# ------------------------------------------------------------------ table capacity

def admit_capacity(api_requests: DataFrame, reservations: DataFrame, venues: DataFrame) -> DataFrame:
    """Admit reservation requests in order when the party fits the seats left at the seating."""
    r = requests_on(api_requests, path="/api/reservations").filter(F.col("v").isNotNull())
    r = r.select(
        "request_id", "received_at", "user_id",
        F.col("v").alias("_v"),
    ).select(
        "request_id", "received_at", "user_id",
        F.try_variant_get("_v", "$.venue_id", "bigint").alias("venue_id"),
        jdate("_v", "reservation_date").alias("reservation_date"),
        jstr("_v", "arrival_time").alias("arrival_time"),
        jint("_v", "party_size").alias("party_size"),
    )
    seats = venues.select("venue_id", nonzero("total_seats").alias("total_seats"), F.lit(True).alias("_known"))
    taken = (
        reservations.filter(F.col("status") != "cancelled")
        .groupBy("venue_id", "reservation_date", "arrival_time")
        .agg(F.sum("party_size").alias("_taken"))
    )
    j = r.join(seats, "venue_id", "left").join(taken, ["venue_id", "reservation_date", "arrival_time"], "left")
    invalid = (
        F.col("user_id").isNull() | F.col("venue_id").isNull() | F.col("reservation_date").isNull()
        | F.col("arrival_time").isNull() | F.col("party_size").isNull() | (F.col("party_size") < 1)
    )
    pre = (
        F.when(invalid, "invalid")
        .when(F.col("_known").isNull(), "unknown_venue")
        .when(F.col("total_seats").isNull(), "accepted")
    )
    j = j.withColumn("_pre", pre).withColumn("_left0", (F.col("total_seats") - F.coalesce("_taken", F.lit(0))).cast("bigint"))
    cols = ["request_id", "venue_id", "reservation_date", "arrival_time", "party_size"]
    decided = j.filter(F.col("_pre").isNotNull()).select(
        *cols, F.col("_pre").alias("outcome"), F.lit(None).cast("bigint").alias("seats_left")
    )
    contested = j.filter(F.col("_pre").isNull()).select(*cols, "received_at", "_left0")

    def init(row):
        return int(row["_left0"])

    def step(left, row):
        p = int(row["party_size"])
        if p <= left:
            left -= p
            outcome = "accepted"
        else:
            outcome = "full"
        return left, {
            "request_id": row["request_id"], "venue_id": row["venue_id"], "reservation_date": row["reservation_date"],
            "arrival_time": row["arrival_time"], "party_size": p, "outcome": outcome, "seats_left": left,
        }

    schema = (
        "request_id bigint, venue_id bigint, reservation_date date, arrival_time string, party_size int, "
        "outcome string, seats_left bigint"
    )
    folded = ordered_fold(
        contested, ["venue_id", "reservation_date", "arrival_time"], ["received_at", "request_id"], init, step, schema
    )
    return decided.unionByName(folded)


# ------------------------------------------------------------------ tickets

TICKET_DECISION = "request_id bigint, event_id bigint, ticket_type_id bigint, quantity int, outcome string"


def ticket_contest(api_requests: DataFrame, listings: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticket purchase requests that fail by themselves, and those that contend for stock, with caps and earlier sales."""
    r = requests_on(api_requests, pattern=EVENT_PURCHASE).select(
        "request_id", "received_at", F.col("path_id").alias("event_id"),
        F.try_variant_get("v", "$.ticket_type_id", "bigint").alias("ticket_type_id"),
        jint("v", "quantity").alias("quantity"),
    )
    types = ticket_types(listings).select(
        "event_id", "ticket_type_id", nonzero("quantity_total").alias("_type_cap"), "max_per_person", F.lit(True).alias("_type_known")
    ).dropDuplicates(["event_id", "ticket_type_id"])
    caps = listings.select("event_id", nonzero("max_capacity").alias("_event_cap"))
    type_sold = purchases.groupBy("ticket_type_id").agg(F.sum("quantity").alias("_type_sold0"))
    event_sold = purchases.groupBy("event_id").agg(F.sum("quantity").alias("_event_sold0"))
    j = (
        r.join(types, ["event_id", "ticket_type_id"], "left")
        .join(caps, "event_id", "left")
        .join(type_sold, "ticket_type_id", "left")
        .join(event_sold, "event_id", "left")
    )
    pre = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
        .when(F.col("_type_known").isNull(), "unknown_type")
    )
    j = j.withColumn("_pre", pre)
    cols = ["request_id", "event_id", "ticket_type_id", "quantity"]
    decided = j.filter(F.col("_pre").isNotNull()).select(*cols, F.col("_pre").alias("outcome"))
    contested = j.filter(F.col("_pre").isNull()).select(
        *cols, "received_at", "_type_cap", "max_per_person", "_event_cap",
        F.coalesce("_type_sold0", F.lit(0)).cast("bigint").alias("_type_sold0"),
        F.coalesce("_event_sold0", F.lit(0)).cast("bigint").alias("_event_sold0"),
    )
    return decided, contested


def decide_tickets(contested: DataFrame) -> DataFrame:
    """Decide contending requests in order per event. One whose column `_funded` is false holds no tickets."""
    def init(row):
        return {"event": int(row["_event_sold0"]), "types": {}}

    def step(state, row):
        tid = int(row["ticket_type_id"])
        q = int(row["quantity"])
        sold_t = state["types"].get(tid, int(row["_type_sold0"]))
        type_cap = None if is_null(row["_type_cap"]) else int(row["_type_cap"])
        event_cap = None if is_null(row["_event_cap"]) else int(row["_event_cap"])
        if type_cap is not None and sold_t + q > type_cap:
            outcome = "sold_out"
        elif event_cap is not None and state["event"] + q > event_cap:
            outcome = "event_full"
        elif q > int(row["max_per_person"]):
            outcome = "over_limit"
        elif not row.get("_funded", True):
            outcome = "insufficient"
        else:
            outcome = "accepted"
            state["types"][tid] = sold_t + q
            state["event"] += q
        return state, {"request_id": row["request_id"], "event_id": row["event_id"], "ticket_type_id": tid, "quantity": q, "outcome": outcome}

    return ordered_fold(contested, ["event_id"], ["received_at", "request_id"], init, step, TICKET_DECISION)


def admit_tickets(api_requests: DataFrame, listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Admit ticket purchase requests in order against type stock, event capacity and the per-purchase maximum."""
    decided, contested = ticket_contest(api_requests, listings, purchases)
    return decided.unionByName(decide_tickets(contested))


# ------------------------------------------------------------------ stays

def admit_stays(api_requests: DataFrame, properties: DataFrame, stays: DataFrame) -> DataFrame:
    """Admit priced stay requests in order when they overlap no stored or earlier accepted stay."""
    priced = price_stays(api_requests, properties)
    ok = priced.filter(F.col("outcome") == "priced")
    existing = stays.filter(F.col("booking_status") != "cancelled")
    blocked = overlapping_pairs(ok, existing, "request_id", "stay_id").select("request_id").distinct().withColumn("_blocked", F.lit(True))
    contested = ok.join(blocked, "request_id", "left").select(
        "request_id", "property_id", "received_at", "check_in_date", "check_out_date", "payment_method",
        F.coalesce("_blocked", F.lit(False)).alias("_blocked"),
    )
    invalid = priced.filter(F.col("outcome") != "priced").select(
        "request_id", "property_id", F.lit("invalid").alias("outcome"),
        F.lit(None).cast("string").alias("payment_status"), F.lit(None).cast("string").alias("booking_status"),
    )

    def init(row):
        return []

    def step(accepted, row):
        a, b = row["check_in_date"], row["check_out_date"]
        clash = row["_blocked"] or any(x < b and y > a for x, y in accepted)
        out = {"request_id": row["request_id"], "property_id": row["property_id"]}
        if clash:
            out.update(outcome="conflict", payment_status=None, booking_status=None)
        else:
            accepted.append((a, b))
            wallet = row["payment_method"] == "wallet"
            out.update(outcome="accepted", payment_status="paid" if wallet else "pending", booking_status="confirmed" if wallet else "pending")
        return accepted, out

    schema = "request_id bigint, property_id bigint, outcome string, payment_status string, booking_status string"
    folded = ordered_fold(contested, ["property_id"], ["received_at", "request_id"], init, step, schema)
    return invalid.unionByName(folded)


# ------------------------------------------------------------------ order status replay

VENDOR_STATUS_PATH = r"^/api/vendor/orders/[0-9]+/status$"
VENDOR_STATUSES = ("confirmed", "preparing", "ready", "completed", "cancelled")


def replay_order_status(api_requests: DataFrame, food_orders: DataFrame, venues: DataFrame) -> DataFrame:
    """Replay vendor status updates and customer cancellations per order, in order."""
    vendor = requests_on(api_requests, pattern=VENDOR_STATUS_PATH).select(
        "request_id", "received_at", "user_id", "merchant_id", F.col("path_id").alias("order_id"),
        F.lit("vendor").alias("actor"), jstr("v", "status").alias("new_status"),
    )
    customer = requests_on(api_requests, pattern=ORDER_CANCEL).select(
        "request_id", "received_at", "user_id", "merchant_id", F.col("path_id").alias("order_id"),
        F.lit("customer").alias("actor"), F.lit(None).cast("string").alias("new_status"),
    )
    orders = distinct_orders(food_orders, "user_id", "venue_id", "order_status").select(
        "order_id", F.col("user_id").alias("_owner"), "venue_id", F.col("order_status").alias("_status0")
    ).join(venues.select("venue_id", F.col("merchant_id").alias("_vendor")), "venue_id", "left")
    cmds = vendor.unionByName(customer).join(orders, "order_id", "left")
    found = cmds.filter(F.col("_status0").isNotNull() | F.col("_owner").isNotNull())
    missing = cmds.filter(F.col("_status0").isNull() & F.col("_owner").isNull()).select(
        "request_id", "order_id", "actor", F.lit("not_found").alias("outcome"), F.lit(None).cast("string").alias("status_after"),
        "received_at",
    )

    def init(row):
        return row["_status0"]

    def step(status, row):
        actor = row["actor"]
        if actor == "vendor":
            if is_null(row["merchant_id"]) or is_null(row["_vendor"]) or int(row["merchant_id"]) != int(row["_vendor"]):
                outcome = "not_owner"
            elif row["new_status"] not in VENDOR_STATUSES:
                outcome = "bad_status"
            else:
                outcome, status = "applied", row["new_status"]
        else:
            if is_null(row["user_id"]) or int(row["user_id"]) != int(row["_owner"]):
                outcome = "not_owner"
            elif status not in ("pending", "confirmed"):
                outcome = "not_allowed"
            else:
                outcome, status = "applied", "cancelled"
        return status, {"request_id": row["request_id"], "order_id": row["order_id"], "actor": actor, "outcome": outcome, "status_after": status,
                        "received_at": row["received_at"]}

    schema = "request_id bigint, order_id bigint, actor string, outcome string, status_after string, received_at timestamp"
    folded = ordered_fold(found, ["order_id"], ["received_at", "request_id"], init, step, schema)
    return missing.unionByName(folded)


# ------------------------------------------------------------------ wallet debits

CENT = Decimal("0.01")
WITHDRAW_MINIMUMS = {"/api/wallet/withdraw": 1000, "/api/payments/withdraw": 500}
TOPUP_PATH = "/api/wallet/topup"
TOPUP_MINIMUM = 100


def debit_requests(api_requests: DataFrame) -> DataFrame:
    """Logged withdrawal and top-up requests with kind, minimum and amount."""
    paths = list(WITHDRAW_MINIMUMS) + [TOPUP_PATH]
    rows = requests_on(api_requests.filter(F.col("path").isin(*paths)))
    kind = F.when(F.col("path") == TOPUP_PATH, "topup").otherwise("withdrawal")
    minimum = F.lit(TOPUP_MINIMUM)
    for p, m in WITHDRAW_MINIMUMS.items():
        minimum = F.when(F.col("path") == p, F.lit(m)).otherwise(minimum)
    return rows.select(
        "request_id", "received_at", "user_id", kind.alias("kind"), minimum.alias("minimum"),
        jnumber("v", "amount").alias("amount"), F.col("v").isNotNull().alias("body_ok"),
    )


def balance_before(
    requests: DataFrame, movements: DataFrame, opening: DataFrame, value: str, out: str
) -> DataFrame:
    """Each request's balance from stored movements only: opening plus every movement before it.

    requests: (user_id, _at, _id, ...); movements: (user_id, _at, _id, value). Both are
    ordered by (time, id as text). The running sum is two-level, so a busy account
    spreads over its hours; the fold that follows only walks the requests.
    """
    req_cols = [c for c in requests.columns]
    both = requests.withColumn(value, F.lit(0).cast(movements.schema[value].dataType)).withColumn("_is_req", F.lit(True)).unionByName(
        movements.withColumn("_is_req", F.lit(False)), allowMissingColumns=True
    )
    run = running_sum(both, ["user_id"], ["_at", "_id"], value, F.date_trunc("hour", F.col("_at")), "_moved")
    reqs = run.filter("_is_req").join(opening, "user_id", "left")
    return reqs.select(*req_cols, (F.coalesce(F.col("_open"), F.lit(0)) + F.col("_moved")).alias(out))


def admit_debits(api_requests: DataFrame, users: DataFrame, other_movements: DataFrame) -> DataFrame:
    """Decide withdrawals and top-ups in order per user against the running wallet balance.

    other_movements: every wallet movement except withdrawals (user_id, movement_id, at, amount).
    The balance before a request is the stored part (opening plus earlier
    movements, a parallel running sum) minus the withdrawals accepted so far,
    which is the only state the per-user fold carries.
    """
    req = debit_requests(api_requests)
    pre = (
        F.when(F.col("user_id").isNull() | ~F.col("body_ok") | F.col("amount").isNull() | (F.col("amount") <= 0), "invalid")
        .when(F.col("amount") < F.col("minimum"), "below_minimum")
        .when(F.col("kind") == "topup", "initiated")
    )
    req = req.withColumn("_pre", pre)
    opening = users.select("user_id", F.col("wallet_balance").cast("decimal(38,9)").alias("_open"))
    requests = req.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("received_at").alias("_at"), F.col("request_id").cast("string").alias("_id"),
        "request_id", "kind", F.col("amount").cast("decimal(38,9)").alias("amount"), "_pre",
    )
    movements = other_movements.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("at").alias("_at"), F.col("movement_id").alias("_id"), F.col("amount").cast("decimal(38,9)").alias("_delta"),
    )
    stream = balance_before(requests, movements, opening, "_delta", "_base")
    invalid = req.filter(F.col("user_id").isNull()).select(
        "request_id", "user_id", "kind", F.col("amount").cast(TOTAL).alias("amount"), F.lit("invalid").alias("outcome"),
        F.lit(None).cast(TOTAL).alias("balance_after"), "received_at",
    )

    def init(row):
        return Decimal(0)

    def step(taken, row):
        amt = None if is_null(row["amount"]) else Decimal(row["amount"])
        bal = Decimal(row["_base"]) - taken
        outcome = row["_pre"]
        if is_null(outcome):
            if bal < amt:
                outcome = "insufficient"
            else:
                outcome = "accepted"
                taken += amt
                bal -= amt
        return taken, {
            "request_id": row["request_id"], "user_id": row["user_id"], "kind": row["kind"],
            "amount": None if amt is None else amt.quantize(CENT, ROUND_HALF_UP), "outcome": outcome,
            "balance_after": bal.quantize(CENT, ROUND_HALF_UP), "received_at": row["_at"],
        }

    schema = (
        "request_id bigint, user_id bigint, kind string, amount decimal(18,2), outcome string, "
        "balance_after decimal(18,2), received_at timestamp"
    )
    folded = ordered_fold(stream, ["user_id"], ["_at", "request_id"], init, step, schema)
    return invalid.unionByName(folded)


# ------------------------------------------------------------------ points redemptions

DAILY_CAP = 5000
WALLET_STEP = 1000
DAY_MICROS = 86_400_000_000


def admit_redemptions(api_requests: DataFrame, users: DataFrame, earnings: DataFrame) -> DataFrame:
    """Decide points redemptions in order per user: balance, multiples of 1000 and a trailing 24-hour cap.

    earnings: points movements other than redemptions (user_id, movement_id, at, points).
    Earned points before each request come from a parallel running sum; the
    fold carries only the redemptions it accepted (total and the last 24 hours).
    """
    req = requests_on(api_requests, path="/api/rewards/redeem").filter(F.col("user_id").isNotNull()).select(
        "request_id", "received_at", "user_id", jstr("v", "type").alias("type"),
        jnumber("v", "points").alias("_pts"), F.col("v").isNotNull().alias("body_ok"),
    )
    points = F.when(F.col("_pts") == F.floor("_pts"), F.col("_pts")).cast("bigint")
    opening = users.select("user_id", F.col("loyalty_points").cast("bigint").alias("_open"))
    requests = req.select(
        "user_id", F.col("received_at").alias("_at"), F.col("request_id").cast("string").alias("_id"), "request_id",
        "type", points.alias("points"), F.col("_pts").cast("double").alias("_raw"), "body_ok",
    )
    movements = earnings.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("at").alias("_at"), F.col("movement_id").alias("_id"), F.col("points").cast("bigint").alias("_delta"),
    )
    stream = balance_before(requests, movements, opening, "_delta", "_base").withColumn("_us", F.unix_micros("_at"))

    def init(row):
        return {"used": 0, "recent": deque(), "sum": 0}

    def step(st, row):
        pts = None if is_null(row["points"]) else int(row["points"])
        now = int(row["_us"])
        recent = st["recent"]
        while recent and recent[0][0] <= now - DAY_MICROS:
            st["sum"] -= recent.popleft()[1]
        bal = int(row["_base"]) - st["used"]
        typ = row["type"]
        raw = row["_raw"]
        credit = Decimal(0)
        if not row["body_ok"] or typ not in ("wallet", "offer"):
            outcome = "invalid"
        elif typ == "wallet" and (pts is None or pts <= 0 or pts % WALLET_STEP != 0):
            outcome = "bad_amount"
        elif typ == "offer" and (is_null(raw) or raw <= 0):
            outcome = "bad_amount"
        elif bal < (pts if pts is not None else raw):
            outcome = "insufficient"
        elif typ == "wallet" and pts + st["sum"] > DAILY_CAP:
            outcome = "daily_cap"
        else:
            outcome = "accepted"
            used = pts if pts is not None else raw
            st["used"] += used
            recent.append((now, used))
            st["sum"] += used
            if typ == "wallet":
                credit = Decimal(pts)
        return st, {
            "request_id": row["request_id"], "user_id": row["user_id"], "type": typ,
            "points": pts, "outcome": outcome, "credit": credit.quantize(CENT, ROUND_HALF_UP), "received_at": row["_at"],
        }

    schema = "request_id bigint, user_id bigint, type string, points bigint, outcome string, credit decimal(18,2), received_at timestamp"
    return ordered_fold(stream, ["user_id"], ["_at", "request_id"], init, step, schema)
