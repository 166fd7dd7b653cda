"""Boundary cases of the business rules, on small tables built in the test (all rows invented)."""

import datetime as dt
from decimal import Decimal

from bazaar.operators import admission, ingest, ledger, payments, pricing, ratelimit, reports, social
from bazaar.operators.orders import price_food_orders
from tests.builders import money, request, requests_table, table, ts

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_revenue_branches_do_not_multiply(spark):
    merchants = table(spark, "merchants", [{"merchant_id": 1, "business_name": "A"}])
    venues = table(spark, "venues", [{"venue_id": 10, "merchant_id": 1}])
    orders = table(spark, "food_orders", [
        {"order_id": 1, "venue_id": 10, "total_amount": money(100), "payment_status": "paid"},
        {"order_id": 2, "venue_id": 10, "total_amount": money(200), "payment_status": "paid"},
        {"order_id": 2, "venue_id": 10, "total_amount": money(200), "payment_status": "paid"},
    ])
    props = table(spark, "properties", [{"property_id": 20, "host_id": 1}])
    stays = table(spark, "stays", [
        {"stay_id": i, "property_id": 20, "total_amount": money(a), "payment_status": "paid"}
        for i, a in [(1, 1000), (2, 2000), (3, 3000)]
    ])
    events = table(spark, "event_listings", [{"event_id": 30, "merchant_id": 1}])
    purchases = table(spark, "ticket_purchases", [{"purchase_id": 1, "event_id": 30, "total_amount": money(50), "payment_status": "paid"}])
    out = reports.revenue_by_vendor(merchants, venues, orders, props, stays, events, purchases).collect()[0]
    assert (out.food_orders, out.food_revenue, out.stay_revenue, out.ticket_revenue, out.total_revenue) == (
        2, money(300), money(6000), money(50), money(6350))


def test_stay_dashboard_counts_each_property_once(spark):
    merchants = table(spark, "merchants", [{"merchant_id": 1, "business_name": "H", "is_property_host": True}])
    props = table(spark, "properties", [{"property_id": 20, "host_id": 1}])
    stays = table(spark, "stays", [{"stay_id": i, "property_id": 20, "booking_status": "confirmed"} for i in range(3)])
    r = reports.stay_dashboard(merchants, props, stays).collect()[0]
    assert (r.property_count, r.confirmed_stays) == (1, 3)


def test_payout_balance_null_status_is_owed(spark):
    merchants = table(spark, "merchants", [{"merchant_id": 1, "business_name": "A"}])
    venues = table(spark, "venues", [{"venue_id": 10, "merchant_id": 1}])
    orders = table(spark, "food_orders", [
        {"order_id": i, "venue_id": 10, "subtotal": money(1000), "total_amount": money(1000), "payment_status": "paid", "payout_status": s}
        for i, s in [(1, None), (2, "pending"), (3, "paid")]
    ])
    r = reports.payout_balance(merchants, venues, orders).collect()[0]
    assert (r.balance, r.order_count) == (money(1500), 2)


def test_event_sales_types_do_not_multiply_revenue(spark):
    events = table(spark, "event_listings", [{"event_id": 1, "title": "E", "ticket_types": [
        {"ticket_type_id": 1, "name": "a"}, {"ticket_type_id": 2, "name": "b"}]}])
    purchases = table(spark, "ticket_purchases", [{"purchase_id": 1, "event_id": 1, "ticket_type_id": 1, "quantity": 1,
                                                    "total_amount": money(100), "payment_status": "paid"}])
    r = reports.event_sales(events, purchases).collect()[0]
    assert (r.ticket_types, r.paid_revenue, r.paid_tickets) == (2, money(100), 1)


def test_top_items_rank_by_line_count_not_quantity(spark):
    venues = table(spark, "venues", [{"venue_id": 10, "merchant_id": 1}])

    def line(name, q):
        return {"menu_item_id": None, "name": name, "quantity": q, "unit_price": money(10), "special_notes": None}

    orders = table(spark, "food_orders", [
        {"order_id": 1, "venue_id": 10, "lines": [line("Rice", 1), line("Soup", 9)]},
        {"order_id": 2, "venue_id": 10, "lines": [line("Rice", 1)]},
    ])
    got = rows(reports.top_items(venues, orders).orderBy("rank"), "rank", "name", "line_count", "revenue")
    assert got == [(1, "Rice", 2, money(20)), (2, "Soup", 1, money(90))]


def test_menu_text_import_lines(spark):
    text = "Water, 200\nMains\n   \nRice, 1500x, hot, large\nSoup, free\r\n"
    reqs = requests_table(spark, [request("/api/menu/import", {"venue_id": 7, "text": text}, request_id=1)])
    got = rows(ingest.menu_text_import(reqs).orderBy("line_no"), "line_no", "category_index", "category_name", "name", "price", "description")
    assert got == [
        (1, None, None, "Water", money(200), None),
        (4, 0, "Mains", "Rice", money(1500), "hot"),
        (5, 0, "Mains", "Soup", money(0), None),
    ]


def _stay_request(rid, prop, ci, co, at=0, user=5, method="wallet"):
    return request(f"/api/properties/{prop}/book", {"check_in_date": ci, "check_out_date": co, "guests": 2, "payment_method": method},
                   at=at, user_id=user, request_id=rid)


def test_stay_conflicts_half_open(spark):
    props = table(spark, "properties", [{"property_id": 3, "base_price_per_night": money(100)}])
    stays = table(spark, "stays", [{"stay_id": 9, "property_id": 3, "check_in_date": D(2026, 1, 5), "check_out_date": D(2026, 1, 8), "booking_status": "pending"}])
    reqs = requests_table(spark, [_stay_request(1, 3, "2026-01-07", "2026-01-09"), _stay_request(2, 3, "2026-01-08", "2026-01-10")])
    assert rows(pricing.stay_conflicts(reqs, props, stays), "request_id", "stay_id") == [(1, 9)]


def test_price_stays_weekend_rate_applies_to_every_night(spark):
    props = table(spark, "properties", [{"property_id": 3, "base_price_per_night": money(10000), "weekend_price": money(15000)}])
    reqs = requests_table(spark, [_stay_request(1, 3, "2024-01-05", "2024-01-08", at=-10**8), _stay_request(2, 3, "2024-01-04", "2024-01-07", at=-10**8)])
    got = sorted(rows(pricing.price_stays(reqs, props), "request_id", "outcome", "total"))
    assert got == [(1, "priced", money(48600)), (2, "priced", money(32400))]


def test_friend_request_blocked_by_declined_reverse_edge(spark):
    users = table(spark, "users", [{"user_id": 1}, {"user_id": 2}])
    reqs = requests_table(spark, [
        request("/api/chat/friends/request", {"addressee_id": 2}, at=0, user_id=1, request_id=1),
        request("/api/chat/friends/respond", {"requester_id": 1, "action": "decline"}, at=5, user_id=2, request_id=2),
        request("/api/chat/friends/request", {"addressee_id": 1}, at=10, user_id=2, request_id=3),
        request("/api/chat/friends/request", {"addressee_id": 2}, at=11, user_id=2, request_id=4),
    ])
    fr = social.new_friend_requests(reqs, users)
    assert sorted(rows(fr, "request_id", "outcome")) == [(1, "created"), (3, "exists"), (4, "self")]
    edges = social.friendship_status(fr, reqs)
    assert rows(edges, "requester_id", "addressee_id", "status") == [(1, 2, "declined")]


def test_food_order_fee_and_points_exact(spark):
    venues = table(spark, "venues", [{"venue_id": 1}, {"venue_id": 2, "points_earn_rate": 15}])
    orders = table(spark, "food_orders", [
        {"order_id": 1, "venue_id": 1, "subtotal": money(2500), "total_amount": money(2900), "payment_method": "wallet"},
        {"order_id": 2, "venue_id": 2, "subtotal": money(8200), "total_amount": money(8200), "payment_method": "card"},
    ])
    got = sorted(rows(price_food_orders(orders, venues), "order_id", "platform_fee", "points", "start_payment_status"))
    assert got == [(1, money(625), 29, "paid"), (2, money(2050), 123, "pending")]


def test_ticket_early_bird_strictly_before_deadline(spark):
    deadline = ts(100)
    events = table(spark, "event_listings", [{"event_id": 4, "ticket_types": [
        {"ticket_type_id": 8, "name": "GA", "price": money(5000), "early_bird_price": money(4000),
         "early_bird_deadline": deadline, "quantity_total": None, "max_per_person": None}]}])
    reqs = requests_table(spark, [
        request("/api/events/4/purchase", {"ticket_type_id": 8, "quantity": 2}, at=99.999, user_id=1, request_id=1),
        request("/api/events/4/purchase", {"ticket_type_id": 8, "quantity": 2}, at=100, user_id=1, request_id=2),
    ])
    got = sorted(rows(pricing.price_tickets(reqs, events), "request_id", "total", "fee"))
    assert got == [(1, money(8000), money(400)), (2, money(10000), money(500))]


def test_promo_discount_rounding_and_caps(spark):
    promos = table(spark, "promo_codes", [
        {"code": "TEN", "is_active": True, "discount_type": "percentage", "discount_value": money(10)},
        {"code": "CAP", "is_active": True, "discount_type": "percentage", "discount_value": money(10), "max_discount": money(500)},
        {"code": "FIX", "is_active": True, "discount_type": "fixed", "discount_value": money(800)},
    ])
    orders = table(spark, "food_orders", [])
    reqs = requests_table(spark, [
        request("/api/promo/validate", {"code": "ten", "venue_id": 1, "order_amount": 1005}, user_id=1, request_id=1),
        request("/api/promo/validate", {"code": "CAP", "venue_id": 1, "order_amount": 9000}, user_id=1, request_id=2),
        request("/api/promo/validate", {"code": "FIX", "venue_id": 1, "order_amount": 300}, user_id=1, request_id=3),
    ])
    got = sorted(rows(pricing.promo_discounts(reqs, promos, orders), "request_id", "discount", "new_total"))
    assert got == [(1, money(101), money(904)), (2, money(500), money(8500)), (3, money(800), money(-500))]


def test_promo_usage_counts_only_earlier_orders(spark):
    promos = table(spark, "promo_codes", [{"code": "ONE", "is_active": True, "max_uses": 1, "discount_type": "fixed", "discount_value": money(1)}])
    orders = table(spark, "food_orders", [{"order_id": 1, "user_id": 9, "promo_code": "one", "created_at": ts(10)}])
    reqs = requests_table(spark, [
        request("/api/promo/validate", {"code": "ONE", "venue_id": 1, "order_amount": 10}, at=10, user_id=1, request_id=1),
        request("/api/promo/validate", {"code": "ONE", "venue_id": 1, "order_amount": 10}, at=11, user_id=1, request_id=2),
    ])
    got = sorted(rows(pricing.promo_eligibility(reqs, promos, orders), "request_id", "reason"))
    assert got == [(1, "ok"), (2, "exhausted")]


def test_stay_refund_days_round_up(spark):
    check_in = dt.datetime(2026, 2, 10)
    props = table(spark, "properties", [{"property_id": 3, "cancellation_policy": None}])
    stays = table(spark, "stays", [
        {"stay_id": i, "property_id": 3, "user_id": 5, "check_in_date": check_in.date(), "total_amount": money(1000),
         "payment_status": "paid", "booking_status": "confirmed"} for i in (1, 2, 3)])
    day = 86400
    reqs = requests_table(spark, [
        request("/api/properties/bookings/1/cancel", at=(check_in - ts(0)).total_seconds() - 4 * day - 1, user_id=5, request_id=1),
        request("/api/properties/bookings/2/cancel", at=(check_in - ts(0)).total_seconds() - 4 * day, user_id=5, request_id=2),
        request("/api/properties/bookings/3/cancel", at=(check_in - ts(0)).total_seconds(), user_id=5, request_id=3),
        request("/api/properties/bookings/3/cancel", at=(check_in - ts(0)).total_seconds() + 1, user_id=5, request_id=4),
    ])
    got = sorted(rows(pricing.stay_refunds(reqs, stays, props), "request_id", "outcome", "refund_pct", "credited_amount"))
    assert got == [(1, "cancelled", 100, money(1000)), (2, "cancelled", 50, money(500)),
                   (3, "cancelled", 0, money(0)), (4, "not_cancellable", None, None)]


def test_loyalty_tier_thresholds(spark):
    users = table(spark, "users", [{"user_id": 1, "loyalty_points": 0}])
    moves = spark.createDataFrame(
        [(1, f"m:{i}", "x", ts(i), p) for i, p in enumerate([499, 1, 500, 1000])],
        "user_id bigint, movement_id string, source string, at timestamp, points bigint",
    )
    got = rows(ledger.loyalty_tiers(moves, users).orderBy("at"), "points_after", "tier")
    assert got == [(499, "Explorer"), (500, "Local"), (1000, "Insider"), (2000, "Elite")]


def test_withdrawals_admitted_in_order(spark):
    users = table(spark, "users", [{"user_id": 1, "wallet_balance": money(2000)}])
    empty = spark.createDataFrame([], "user_id bigint, movement_id string, at timestamp, amount decimal(18,2)")
    reqs = requests_table(spark, [
        request("/api/wallet/withdraw", {"amount": 1200}, at=1, user_id=1, request_id=1),
        request("/api/wallet/withdraw", {"amount": 1000}, at=2, user_id=1, request_id=2),
        request("/api/payments/withdraw", {"amount": 800}, at=3, user_id=1, request_id=3),
        request("/api/wallet/withdraw", {"amount": 999}, at=4, user_id=1, request_id=4),
        request("/api/wallet/topup", {"amount": 50}, at=5, user_id=1, request_id=5),
        request("/api/wallet/topup", {"amount": "100"}, at=6, user_id=1, request_id=6),
    ])
    got = sorted(rows(admission.admit_debits(reqs, users, empty), "request_id", "outcome", "balance_after"))
    assert got == [(1, "accepted", money(800)), (2, "insufficient", money(800)), (3, "accepted", money(0)),
                   (4, "below_minimum", money(0)), (5, "below_minimum", money(0)), (6, "invalid", money(0))]


def test_capacity_is_a_fold_not_a_running_sum(spark):
    venues = table(spark, "venues", [{"venue_id": 1, "total_seats": 10}])
    resv = table(spark, "reservations", [])
    body = {"venue_id": 1, "reservation_date": "2026-03-01", "arrival_time": "19:00:00"}
    reqs = requests_table(spark, [
        request("/api/reservations", {**body, "party_size": p}, at=i, user_id=1, request_id=i + 1) for i, p in enumerate([6, 5, 4])
    ])
    got = sorted(rows(admission.admit_capacity(reqs, resv, venues), "request_id", "outcome", "seats_left"))
    assert got == [(1, "accepted", 4), (2, "full", 4), (3, "accepted", 0)]


def test_stays_admitted_against_earlier_acceptances(spark):
    props = table(spark, "properties", [{"property_id": 3, "base_price_per_night": money(100)}])
    stays = table(spark, "stays", [])
    reqs = requests_table(spark, [
        _stay_request(1, 3, "2026-01-01", "2026-01-05", at=1), _stay_request(2, 3, "2026-01-04", "2026-01-08", at=2),
        _stay_request(3, 3, "2026-01-07", "2026-01-09", at=3),
    ])
    got = sorted(rows(admission.admit_stays(reqs, props, stays), "request_id", "outcome"))
    assert got == [(1, "accepted"), (2, "conflict"), (3, "accepted")]


def test_redemption_daily_cap_window_is_half_open(spark):
    users = table(spark, "users", [{"user_id": 1, "loyalty_points": 9000}])
    empty = spark.createDataFrame([], "user_id bigint, movement_id string, at timestamp, points bigint")
    h = 3600
    reqs = requests_table(spark, [
        request("/api/rewards/redeem", {"type": "wallet", "points": 5000}, at=0, user_id=1, request_id=1),
        request("/api/rewards/redeem", {"type": "wallet", "points": 1000}, at=23 * h, user_id=1, request_id=2),
        request("/api/rewards/redeem", {"type": "wallet", "points": 1000}, at=24 * h, user_id=1, request_id=3),
        request("/api/rewards/redeem", {"type": "wallet", "points": 1500}, at=25 * h, user_id=1, request_id=4),
    ])
    got = sorted(rows(admission.admit_redemptions(reqs, users, empty), "request_id", "outcome", "credit"))
    assert got == [(1, "accepted", money(5000)), (2, "daily_cap", money(0)), (3, "accepted", money(1000)), (4, "bad_amount", money(0))]


def test_rate_limit_window_opens_at_first_hit(spark):
    rules = [("test", "any", None, 2, 60)]
    reqs = requests_table(spark, [request("/x", at=s, request_id=i) for i, s in enumerate([50, 55, 65, 111])])
    assert rows(ratelimit.rate_limit_breaches(reqs, rules), "request_id", "hit_no") == [(2, 3)]


def test_history_limit_applies_before_expiry(spark):
    msgs = spark.createDataFrame(
        [(i, "social_1_2", 1, 2, "hi", "text", ts(i), ts(i + 12 * 3600)) for i in range(51)],
        "message_id bigint, thread_id string, sender_id bigint, recipient_id bigint, text string, type string, "
        "sent_at timestamp, expires_at timestamp",
    )
    saves = spark.createDataFrame([(1, ts(100), 0)], "saver_id bigint, saved_at timestamp, message_id bigint")
    vis = social.expire_messages(msgs, saves, (ts(13 * 3600)).isoformat(sep=" "))
    assert social.chat_history(vis).count() == 0
    exact = social.expire_messages(msgs, saves, (ts(50 + 12 * 3600)).isoformat(sep=" "))
    assert rows(exact.filter("message_id = 50"), "visible") == [(True,)]


def test_stay_feed_scopes(spark):
    from bazaar.operators import views

    props = table(spark, "properties", [{"property_id": 1, "host_id": 7, "name": "P1"}, {"property_id": 2, "host_id": 8, "name": "P2"}])
    users = table(spark, "users", [{"user_id": 5, "full_name": "G5"}, {"user_id": 6, "full_name": "G6"}])
    hosts = table(spark, "merchants", [{"merchant_id": 7, "business_name": "H7"}])
    stays = table(spark, "stays", [
        {"stay_id": 1, "property_id": 1, "user_id": 5, "booking_code": "CPSTAY-A", "created_at": ts(1)},
        {"stay_id": 2, "property_id": 2, "user_id": 6, "booking_code": "CPSTAY-B", "created_at": ts(2)},
        {"stay_id": 3, "property_id": 1, "user_id": 6, "booking_code": "CPSTAY-C", "created_at": ts(3)},
    ])
    assert rows(views.stay_feed(stays, props, users, hosts), "rank", "stay_id", "host_name") == [(1, 3, "H7"), (2, 2, None), (3, 1, "H7")]
    assert rows(views.stay_feed(stays, props, users, hosts, guest_id=6), "stay_id") == [(3,), (2,)]
    assert rows(views.stay_feed(stays, props, users, hosts, host_id=7), "stay_id") == [(3,), (1,)]
    assert rows(views.stay_feed(stays, props, users, hosts, booking_code="CPSTAY-B"), "stay_id") == [(2,)]


def test_command_line_lists_jobs(capsys):
    from bazaar.__main__ import JOBS, main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_topup_credited_once_per_reference(spark):
    body = '{"event":"charge.success","data":{"reference":"R1","amount":150000,"metadata":{"type":"wallet_topup","user_id":7}}}'
    sign = payments.hmac_sha512_hex(payments.DEFAULT_SECRET)
    sig = spark.createDataFrame([(body,)], "b string").select(sign("b")).first()[0]
    reqs = requests_table(spark, [
        request(payments.WEBHOOK_PATH, raw_body=body, signature=sig.upper(), at=1, request_id=1),
        request(payments.WEBHOOK_PATH, raw_body=body, signature=sig, at=2, request_id=2),
        request(payments.WEBHOOK_PATH, raw_body=body, signature="00", at=3, request_id=3),
    ])
    credits = payments.wallet_topups(payments.payment_event_scan(reqs))
    assert rows(credits, "reference", "user_id", "amount", "request_id") == [("R1", 7, Decimal("1500.00"), 1)]
    checks = sorted(rows(payments.verify_payment_log(reqs), "request_id", "authentic", "reason"))
    assert checks == [(1, True, None), (2, True, None), (3, False, "bad_signature")]
