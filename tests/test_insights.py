"""Linked accounts, settlement, edits, occupancy, retention and recommendations."""

import contextlib
import datetime as dt
import io
import random
from collections import defaultdict

import pytest

from bazaar.operators import accounts, insights, maintenance, payments
from bazaar.operators.groups import connected_groups
from bazaar.plans import insights as plans
from bazaar.sources.tables import Tables
from tests.builders import money, request, requests_table, table, ts
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(plans.customer_retention, plans.CUSTOMER_RETENTION_SQL), (plans.property_occupancy, plans.PROPERTY_OCCUPANCY_SQL)])
def test_jobs_match_their_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def test_groups_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(500)]
    random.Random(1).shuffle(chain)
    links = chain + [(1000, i) for i in range(1001, 3000)] + [(5000, 5001), (5001, 5000), (7000, 7000)]
    got = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(501)} | {i: 1000 for i in range(1000, 3000)} | {5000: 5000, 5001: 5000}


def test_accounts_linked_by_any_shared_value(spark):
    users = table(spark, "users", [
        {"user_id": 9, "email": " A@x.com\t", "phone": "+1 (2)"}, {"user_id": 2, "email": "a@X.com", "fcm_token": "T"},
        {"user_id": 7, "email": "b", "phone": "1-2", "fcm_token": ""}, {"user_id": 4, "email": "c", "phone": "none"},
        {"user_id": 5, "email": "d", "phone": "", "fcm_token": "t"}, {"user_id": 6, "email": "e", "fcm_token": ""}])
    path = "/api/notifications/token"
    log = requests_table(spark, [request(path, {"fcm_token": "T"}, user_id=5), request(path, {"fcm_token": "T"}, user_id=99),
                                 request(path, {"fcm_token": ""}, user_id=4), request(path, raw_body="{", user_id=6), request("/x", {"fcm_token": "t"}, user_id=4)])
    got = {r.user_id: (r.group_id, r.group_size) for r in accounts.linked_accounts(users, log).collect()}
    assert got == {9: (2, 4), 2: (2, 4), 7: (2, 4), 5: (2, 4), 4: (4, 1), 6: (6, 1)}


def test_each_charge_settles_one_record(spark):
    paid = {"payment_status": "paid", "payment_method": "card"}
    orders = [{"order_id": 1, "payment_ref": "A", "total_amount": money(10), "created_at": ts(5), **paid},
              {"order_id": 2, "payment_ref": None, "total_amount": money(10), "created_at": ts(1), **paid},
              {"order_id": 3, "payment_ref": "C", "total_amount": money(10), "created_at": ts(1), "payment_status": "paid", "payment_method": "wallet"}]
    stays = [{"stay_id": 1, "booking_code": "A", "total_amount": money(12), "created_at": ts(5), **paid},
             {"stay_id": 2, "booking_code": "B", "total_amount": money(7), "created_at": ts(5), **paid}]
    tickets = [{"purchase_id": 8, "payment_ref": "D", "total_amount": money(7), "created_at": ts(5), **paid}]
    charges = spark.createDataFrame(
        [(1, ts(3), False, "A", money(99)), (2, ts(2), False, "A", money(10)), (3, ts(1), True, None, None), (4, ts(1), False, "B", money(6.99)), (5, ts(1), False, "D", money(8))],
        "request_id bigint, received_at timestamp, malformed boolean, reference string, amount decimal(18,2)")
    got = payments.settlement_audit(charges, table(spark, "food_orders", orders + orders[:1]), table(spark, "stays", stays), table(spark, "ticket_purchases", tickets))
    assert sorted((r.kind, r.record_id, r.outcome, r.amount_paid) for r in got.collect()) == [
        ("food_order", 1, "settled", money(10)), ("food_order", 2, "no_charge", None),
        ("stay", 1, "no_charge", None), ("stay", 2, "short", money(6.99)), ("ticket", 8, "over", money(8))]


def test_edits_set_what_was_sent_even_to_null(spark):
    properties = table(spark, "properties", [
        {"property_id": 1, "host_id": 5, "weekend_price": money(9), "max_guests": 2, "is_live": True},
        {"property_id": 2, "host_id": 5, "weekend_price": money(9), "max_guests": 2, "is_live": True}])
    edits = spark.createDataFrame([
        (1, 1, 5, ts(3), ["weekend_price"], None, None, None), (2, 1, 5, ts(1), ["weekend_price", "max_guests"], money(7), 4, None),
        (3, 1, 5, ts(4), ["is_live"], None, None, False), (4, 1, 6, ts(5), ["max_guests"], None, 99, None),
        (5, 1, 5, ts(2), ["max_guests", "is_live"], None, 3, False), (6, 77, 5, ts(2), ["max_guests"], None, 3, None)],
        "edit_id bigint, property_id bigint, editor_id bigint, edited_at timestamp, sent array<string>, weekend_price decimal(12,2), max_guests int, is_live boolean")
    got = {r.property_id: (r.weekend_price, r.max_guests, r.is_live, r.applied, r.rejected, r.updated_at) for r in maintenance.property_edits(properties, edits).collect()}
    assert got == {1: (None, 3, True, 3, 2, ts(3)), 2: (money(9), 2, True, 0, 0, None)}


def test_a_night_shared_by_two_stays_is_sold_once(spark):
    properties = table(spark, "properties", [{"property_id": 1}])
    day = dt.date(2024, 2, 28)
    stay = lambda first, last, amount: {"property_id": 1, "booking_status": "confirmed", "check_in_date": first, "check_out_date": last, "total_amount": money(amount)}
    stays = table(spark, "stays", [stay(day, dt.date(2024, 3, 2), 300), stay(day, dt.date(2024, 2, 29), 50), stay(day, day, 1000)])
    got = sorted(tuple(r)[1:] for r in insights.property_occupancy(properties, stays).collect())
    assert got == [(dt.date(2024, 2, 1), 2, 2 / 29, 250.0), (dt.date(2024, 3, 1), 1, 1 / 31, 100.0)]


def test_recommendations_are_open_new_and_no_worse_than_popularity(spark):
    t = Tables(spark, data_dir("sf0.1"))
    tried = {(r.user_id, r.venue_id): r.first_at for r in insights.first_orders(t.food_orders).collect()}
    newest = {}
    for (user, venue), at in tried.items():
        newest[user] = max(newest.get(user, (at, venue)), (at, venue))
    count = defaultdict(int)
    for user, _ in tried:
        count[user] += 1
    held = {u: v for u, (_, v) in newest.items() if count[u] > 1}
    learned = defaultdict(set)
    customers = defaultdict(int)
    for user, venue in tried:
        if held.get(user) != venue:
            learned[user].add(venue)
            customers[venue] += 1
    is_open = [r.venue_id for r in t.venues.collect() if r.is_live and not r.is_deleted]
    popular = sorted(is_open, key=lambda v: (-customers[v], v))
    got = defaultdict(list)
    for r in insights.venue_recommendations(t.food_orders, t.venues).orderBy("user_id", "pos").collect():
        got[r.user_id].append((r.pos, r.venue_id, r.score))
    assert set(got) == set(learned)
    for user, rows in got.items():
        chosen = [v for _, v, _ in rows]
        assert [p for p, _, _ in rows] == [*range(1, 11)] and len(set(chosen)) == 10
        assert set(chosen) <= set(is_open) - learned[user] and sorted((s for *_, s in rows), reverse=True) == [s for *_, s in rows]
    hits = sum(v in [w for _, w, _ in got[u]] for u, v in held.items())
    plain = sum(v in [w for w in popular if w not in learned[u]][:10] for u, v in held.items())
    assert len(held) > 1000 and hits >= 0.95 * plain
    rows = [(u, v) for u, v in held.items()]
    recommended = spark.createDataFrame([(u, v) for u, r in got.items() for _, v, _ in r], "user_id bigint, venue_id bigint")
    assert abs(insights.hit_rate(recommended, spark.createDataFrame(rows, "user_id bigint, venue_id bigint")) - hits / len(held)) < 1e-9


def test_recommendations_follow_what_customers_try_together(spark):
    """Venues 0-9 are popular; whoever tried 50 goes on to 51."""
    rng = random.Random(3)
    orders = [(u, v, ts(k)) for u in range(600) for k, v in enumerate(rng.sample(range(20), 3))]
    orders += [(u, v, ts(k)) for u in range(1000, 1300) for k, v in enumerate([50, 51])] + [(5000, 50, ts(1))]
    venues = table(spark, "venues", [{"venue_id": v, "is_live": True, "is_deleted": False} for v in [*range(20), 50, 51]])
    got = insights.recommend_venues(spark.createDataFrame(orders, "user_id bigint, venue_id bigint, first_at timestamp"), venues)
    assert got.filter("user_id = 5000 AND pos = 1").first().venue_id == 51


def test_all_customers_share_the_first_places(spark):
    popular = spark.createDataFrame([(p, 10 + p, 1 / p) for p in range(1, 6)], "place int, venue_id long, share double")
    got = insights.most_popular(spark.createDataFrame([(1, 1), (2, 2), (3, 4), (4, 9)], "user_id long, n int"), popular, front=2)
    assert sorted((r.user_id, r.venue_id) for r in got.collect()) == [(1, 11), (2, 11), (2, 12), *[(3, v) for v in range(11, 15)], *[(4, v) for v in range(11, 16)]]
    few = insights.most_popular(spark.range(1000).selectExpr("id AS user_id", "3 AS n"), popular).explain
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        few()
    assert "BroadcastHashJoin" in plan.getvalue()


def test_few_venues_are_all_recommended(spark):
    venues = table(spark, "venues", [{"venue_id": v, "is_live": v != 3, "is_deleted": v == 4} for v in range(6)])
    tried = spark.createDataFrame([(1, 0, ts(1))], "user_id bigint, venue_id bigint, first_at timestamp")
    assert [r.venue_id for r in insights.recommend_venues(tried, venues).orderBy("pos").collect()] == [1, 2, 5]
