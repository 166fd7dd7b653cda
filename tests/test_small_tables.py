"""Expected rows of jobs on a few rows each. All rows are made up for the tests."""

import datetime as dt

import pytest

from bazaar.functions.columns import TOTAL
from bazaar.operators import accounts, ledger, maintenance, services
from tests.builders import money, table, ts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_decisions_act_in_order(spark):
    venues = table(spark, "venues", [{"venue_id": 1, "is_live": True, "is_deleted": False}])
    merchants = table(spark, "merchants", [{"merchant_id": 5, "kyc_status": "pending", "is_verified": False}])
    targets = maintenance.moderation_targets(merchants, venues, table(spark, "event_listings", [{"event_id": 2, "status": "pending", "is_live": False}]), table(spark, "properties", []))
    decisions = spark.createDataFrame([
        (3, "venue", 1, "unsuspend", ts(9)), (1, "venue", 1, "suspend", ts(1)), (2, "venue", 1, "fly", ts(2)), (4, "venue", 1, "delete", ts(10)), (5, "event", 2, "approve", ts(0)),
        (6, "merchant", 5, "kyc_reject", ts(0)), (7, "merchant", 5, "kyc_approve", ts(0)), (8, "event", 77, "approve", ts(0))],
        "decision_id long, kind string, target_id long, action string, decided_at timestamp")
    got = maintenance.apply_moderation(spark, targets, decisions).drop("kind", "target_id", "action")
    assert rows(got) == [
        (1, "applied", None, False, None, None, False), (2, "bad_action", None, False, None, None, False),
        (3, "applied", None, True, None, None, False), (4, "applied", None, False, None, None, True),
        (5, "applied", "approved", True, None, None, None), (6, "applied", None, None, "rejected", False, None),
        (7, "applied", None, None, "approved", True, None), (8, "unknown_target", None, None, None, None, None)]


def test_patches_compare_values_by_type(spark):
    items = table(spark, "menu_items", [{"item_id": i, "name": "Soup", "price": money(9500)} for i in (1, 2, 3)])
    patches = spark.createDataFrame([
        (1, 1, "price", "9500", ts(1)), (2, 2, "price", "10450.004", ts(1)), (3, 2, "price", "dear", ts(2)), (4, 2, "name", "", ts(1)),
        (5, 3, "name", "Broth", ts(2)), (6, 3, "name", "Stew", ts(1)), (7, 3, "item_id", "9", ts(1)), (8, 99, "name", "x", ts(1))],
        "patch_id long, item_id long, field string, value string, patched_at timestamp")
    assert rows(maintenance.patch_non_null(items, patches, "item_id", ["name", "price"])) == [(2, "price", "9500.00", "10450.00"), (3, "name", "Soup", "Broth")]


def test_deletes_cascade_and_check_owners(spark):
    venues = table(spark, "venues", [{"venue_id": 1, "merchant_id": 7}, {"venue_id": 2, "merchant_id": 7}])
    items = table(spark, "menu_items", [{"item_id": i, "venue_id": 1, "category_id": 4} for i in (10, 11)])
    events = table(spark, "event_listings", [{"event_id": 20, "venue_id": 2, "merchant_id": 7}])
    asked = [(1, "category", 4, 1, 7), (2, "item", 10, None, 8), (3, "venue", 1, None, 7), (4, "venue", 2, None, 7), (5, "event", 20, None, 7), (6, "event", 21, None, 7)]
    got = maintenance.delete_cascade(spark.createDataFrame(asked, "request_id long, kind string, target_id long, venue_id long, owner_id long"), venues, items, events)
    found = {r.request_id: (r.outcome, r.cascaded_rows) for r in got.collect()}
    assert found[1] == ("deleted", 2) and found[4] == ("deleted", 1) and found[5] == ("deleted", 0) and found[6] == ("not_found", None)
    assert found[2][0] not in ("deleted", "not_found") and found[3][0] not in ("deleted", "not_found", found[2][0])


def test_disputes_are_settled_once(spark):
    disputes = spark.createDataFrame([(1, 50, "open"), (2, 51, "open")], "request_id long, user_id long, status string")
    decisions = spark.createDataFrame([
        (1, 1, "refund", "card", 5.0, ts(0)), (2, 1, "refund", "wallet", 5.0, ts(1)), (3, 1, "close", None, None, ts(2)), (4, 2, "close", None, None, ts(0)), (5, 9, "close", None, None, ts(0)), (6, 2, "burn", None, None, ts(0))],
        "decision_id long, dispute_id long, action string, refund_method string, amount double, decided_at timestamp")
    assert rows(maintenance.settle_disputes(disputes, decisions).drop("dispute_id", "action")) == [
        (1, "invalid_refund", None, None, None), (2, "refund", "resolved", 50, money(5)), (3, "already_settled", None, None, None),
        (4, "close", "closed", None, None), (5, "not_found", None, None, None), (6, "bad_action", None, None, None)]


def test_bookings_are_priced(spark):
    asked = spark.createDataFrame([(1, "tier", 3, 2), (2, "tier", None, 2), (3, "service", 4, 3), (4, "service", 9, 1), (5, "tier", None, None)], "request_id long, kind string, target_id long, quantity int")
    price = lambda key, i, p: spark.createDataFrame([(i, money(p))], f"{key} long, price decimal(12,2)")
    got = services.price_bookings(asked, price("tier_id", 3, 10), price("service_id", 4, 7)).select("request_id", "total", "outcome")
    assert rows(got) == [(1, money(20), "priced"), (2, money(0), "priced"), (3, money(21), "priced"), (4, None, "unknown_target"), (5, None, "bad_quantity")]


@pytest.fixture
def catalogue(spark):
    offered = spark.createDataFrame([(1, 5, "Tasting", money(9), 90, True), (2, 5, "Bar", money(8), 60, True), (3, 5, "Gone", money(8), 60, False)],
                                    "service_id long, venue_id long, name string, price decimal(12,2), duration_mins int, is_available boolean")
    day = dt.date(2025, 12, 2)
    slots = [(11, 1, day, "19:00", "20:00", 2, 2, True), (12, 1, day, "18:00", "19:00", 2, 0, True), (13, 1, dt.date(2025, 11, 30), "18:00", "19:00", 2, 0, True), (14, 1, day, "17:00", "18:00", 2, 0, False)]
    return offered, spark.createDataFrame(slots, "slot_id long, service_id long, slot_date date, start_time string, end_time string, capacity int, booked int, is_available boolean")


def test_services_list_their_open_slots(catalogue):
    got = services.services_with_slots(*catalogue, as_of="2025-12-01 00:00:00").collect()
    assert [(r.name, [(s.slot_id, s.is_full) for s in r.slots]) for r in got] == [("Bar", []), ("Tasting", [(12, False), (11, True)])]


def test_schedules_run_from_both_ends(spark, catalogue):
    booked = spark.createDataFrame([(1, 8, 1, 11, 1, "confirmed"), (2, 8, 1, 12, 2, "confirmed"), (3, 99, 1, 12, 2, "confirmed")], "booking_id long, user_id long, service_id long, slot_id long, quantity int, status string")
    venues, users = table(spark, "venues", [{"venue_id": 5, "name": "V"}]), table(spark, "users", [{"user_id": 8, "full_name": "Ada"}])
    order = lambda view: [r.booking_id for r in services.service_schedule(booked, *catalogue, venues, users, view).orderBy("pos").collect()]
    assert order("customer") == [1, 2] and order("venue") == [2, 1]


def test_changes_reach_only_their_subscribers(spark):
    changes = spark.createDataFrame([("chats/social_12_2/messages/1", "a", ts(0)), ("users/12/fcm_token", "b", ts(0)), ("vendors/2/orders/5", "c", ts(0)), ("users/x/y", "d", ts(0)), ("secret/12", "e", ts(0))],
                                    "path string, value string, changed_at timestamp")
    assert rows(accounts.visible_changes(changes).select("value", "subscriber_kind", "subscriber_id")) == [("a", "user", 12), ("a", "user", 2), ("b", "user", 12), ("c", "vendor", 2)]


def test_unread_notifications_are_counted(spark):
    seen = spark.createDataFrame([(1, False), (1, False), (1, True), (2, True)], "user_id long, is_read boolean")
    assert rows(accounts.unread_counts(seen)) == [(1, 2), (2, 0)]


def test_points_ledger_and_its_views(spark):
    hour = 3600
    redeemed = spark.createDataFrame([(1, 5, "accepted", 1000, ts(0)), (2, 5, "accepted", 2000, ts(23 * hour)), (3, 5, "accepted", 3000, ts(24 * hour)), (4, 5, "daily_cap", 9000, ts(24 * hour))],
                                     "request_id long, user_id long, outcome string, points long, received_at timestamp")
    movements = ledger.redemption_movements(redeemed)
    assert rows(movements.select("movement_id", "points")) == [("redemption:1", -1000), ("redemption:2", -2000), ("redemption:3", -3000)]
    # The first redemption is exactly 24 hours old at the third and no longer counts.
    assert rows(ledger.rolling_redemptions(movements).select("movement_id", "redeemed_24h")) == [("redemption:1", 1000), ("redemption:2", 3000), ("redemption:3", 5000)]
    tiers = ledger.loyalty_tiers(movements, table(spark, "users", [{"user_id": 5, "loyalty_points": 7000}]))
    newest = ledger.recent_points_activity(tiers, movements, n=2).select("pos", "movement_id", "points", "points_after", "tier")
    assert rows(newest) == [(1, "redemption:3", -3000, 1000, "Insider"), (2, "redemption:2", -2000, 4000, "Elite")]


def test_newest_wallet_movements(spark):
    balances = spark.createDataFrame([(5, f"m{i}", ts(i // 2), money(i), money(i)) for i in range(4)], f"user_id long, movement_id string, at timestamp, amount {TOTAL}, balance_after {TOTAL}")
    assert [(r.pos, r.movement_id) for r in ledger.recent_wallet_activity(balances, n=3).orderBy("pos").collect()] == [(1, "m3"), (2, "m2"), (3, "m1")]
