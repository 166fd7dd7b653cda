"""Vendor intake and listings against their SQL, payouts against a plain replay. All small rows are made up for the tests."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaar.operators import listings
from tests.builders import table, ts


def replayed(log, balances, merchants):
    left = {m.merchant_id: Decimal(0) for m in merchants} | {b.merchant_id: b.available_payout or Decimal(0) for b in balances}
    account = {m.merchant_id: m.payout_account for m in merchants}
    out = {}
    for r in sorted(set(log), key=lambda r: (r.received_at, r.request_id)):
        if r.path != "/api/vendor/request-payout" or r.status_code == 429:
            continue
        try:
            body = json.loads(r.body or "")
        except ValueError:
            body = None
        amount = body.get("amount") if isinstance(body, dict) else None
        amount = Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
        known = r.merchant_id in account
        if not known or amount is None or amount <= 0:
            outcome = "invalid"
        elif amount < 1000:
            outcome = "below_minimum"
        elif not account[r.merchant_id]:
            outcome = "no_account"
        elif left[r.merchant_id] < amount:
            outcome = "insufficient"
        else:
            outcome = "accepted"
            left[r.merchant_id] -= amount
        out[r.request_id] = (r.merchant_id, amount, outcome, left[r.merchant_id] if known else None)
    return out


def test_addresses_compare_without_case_and_spacing(spark):
    venue = lambda i, m, address, live: {"venue_id": i, "merchant_id": m, "address": address, "is_live": live, "is_deleted": False, "created_at": ts(i)}
    merchants = table(spark, "merchants", [{"merchant_id": m, "email": f"{m}@x", "created_at": ts(m)} for m in (1, 2, 3, 4)])
    venues = table(spark, "venues", [venue(1, 1, " 5  High\tSt ", False), venue(2, 2, "5 high st", True), venue(3, 3, " ", True), venue(4, 1, "other", True)])
    got = {r.merchant_id: (r.business_address, r.address_verified) for r in listings.vendor_kyc_intake(merchants, venues).collect()}
    assert got == {1: (" 5  High\tSt ", True), 2: ("5 high st", True), 3: (" ", False), 4: (None, False)}
