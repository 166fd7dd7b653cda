"""Reservation status commands and check-in codes. All rows are made up for the tests."""

import datetime as dt
import random
import re

from bazaar.operators import reservations
from tests.builders import table, ts

COMMANDS = "request_id bigint, reservation_id bigint, actor string, requested string, received_at timestamp"
BOOKINGS = "kind string, source_id bigint, booked_at timestamp"


def test_commands_replay_in_order(spark):
    rng = random.Random(5)
    stored = {i: rng.choice(["pending", "pending", "confirmed", "Pending", "completed"]) for i in range(40)}
    asked = ["confirmed", "seated", "completed", "cancelled", "no_show", "delivered", None, "pending"]
    commands = [(n, rng.randrange(42), rng.choice(["guest", "vendor"]), rng.choice(asked), ts(rng.randrange(0, 90_000, 600))) for n in range(400)]
    status, want = dict(stored), {}
    for n, r, actor, requested, at in sorted(commands, key=lambda c: (c[4], c[0])):
        if r not in status:
            continue
        if actor == "vendor":
            ok = requested in ("confirmed", "seated", "completed", "cancelled", "no_show")
            outcome, status[r] = ("applied", requested) if ok else ("bad_status", status[r])
        else:
            outcome, status[r] = ("applied", "cancelled") if status[r] == "pending" else ("not_allowed", status[r])
        want[n] = outcome, status[r]
    stored_rows = table(spark, "reservations", [{"reservation_id": i, "status": s} for i, s in stored.items()])
    got = reservations.replay_reservation_status(spark.createDataFrame(commands, COMMANDS), stored_rows)
    assert {r.request_id: (r.outcome, r.status_after) for r in got.collect()} == want
    final = {r.reservation_id: r.status for r in reservations.final_statuses(got).collect()}
    assert {**stored, **final} == status


def test_codes_are_unique_stable_and_avoid_stored_ones(spark):
    bookings = [(kind, i * 60_466_176, ts(i // 300 / 1000)) for kind in ("reservation", "booking") for i in range(1500)]
    none = spark.createDataFrame([("CPR-7E4SR6MQMZ",), (None,)], "code string")
    codes = lambda rows, stored: {(r.kind, r.source_id): r.code for r in reservations.booking_codes(spark.createDataFrame(rows, BOOKINGS), stored).collect()}
    first = codes(bookings, none)
    assert len(set(first.values())) == len(first) == 3000
    for (kind, source), code in first.items():
        at = next(b[2] for b in bookings if b[:2] == (kind, source))
        ms = (at.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        assert re.fullmatch(rf"CPR-{ms}-[A-Z0-9]{{5}}" if kind == "reservation" else rf"CP-{ms}-[A-Z0-9]{{6}}", code)
    assert codes(random.Random(1).sample(bookings, 3000), none) == first
    taken = random.Random(2).sample(sorted(first.values()), 700)
    second = codes(bookings, spark.createDataFrame([(c,) for c in taken], "code string"))
    assert len(set(second.values()) | set(taken)) == 3700
