import pytest

from bazaar.operators import ingest
from bazaar.plans import activity as A
from bazaar.plans import ingest as I
from bazaar.plans import pricing as P
from bazaar.plans import views as V
from tests.builders import request, requests_table, table
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (V.orders_with_items, V.ORDERS_WITH_ITEMS_SQL),
    (V.reservations_with_preorders, V.RESERVATIONS_WITH_PREORDERS_SQL),
    (V.events_with_ticket_types, V.EVENTS_WITH_TICKET_TYPES_SQL),
    (V.order_feed, V.ORDER_FEED_SQL),
    (V.reservation_feed, V.RESERVATION_FEED_SQL),
    (A.user_suspensions, A.USER_SUSPENSIONS_SQL),
    (V.stay_feed, V.STAY_FEED_SQL),
    (V.listings_with_owner, V.LISTINGS_WITH_OWNER_SQL),
    (V.user_tickets, V.USER_TICKETS_SQL),
    (V.issue_tickets, V.ISSUE_TICKETS_SQL),
    (V.public_profiles, V.PUBLIC_PROFILES_SQL),
    (V.moderation_queue, V.MODERATION_QUEUE_SQL),
    (V.venue_search, V.VENUE_SEARCH_SQL),
    (V.search_log_answers, V.SEARCH_LOG_ANSWERS_SQL),
    (V.property_search, V.PROPERTY_SEARCH_SQL),
    (V.user_search, V.USER_SEARCH_SQL),
    (V.search_all, V.SEARCH_ALL_SQL),
    (V.menu_tree, V.MENU_TREE_SQL),
    (V.property_detail, V.PROPERTY_DETAIL_SQL),
    (V.upcoming_events, V.UPCOMING_EVENTS_SQL),
    (I.request_log_load, I.REQUEST_LOG_LOAD_SQL),
    (I.order_ingest, I.ORDER_INGEST_SQL),
    (I.ticket_type_ingest, I.TICKET_TYPE_INGEST_SQL),
    (I.property_room_ingest, I.PROPERTY_ROOM_INGEST_SQL),
    (I.account_dedup, I.ACCOUNT_DEDUP_SQL),
    (I.vendor_register, I.VENDOR_REGISTER_SQL),
    (I.waitlist_signups, I.WAITLIST_SIGNUPS_SQL),
    (P.preorder_totals, P.PREORDER_TOTALS_SQL),
    (P.price_stays, P.PRICE_STAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, min_rows=0 if sf == "odd" else 1)


PRICING = [
    (P.price_tickets, P.PRICE_TICKETS_SQL),
    (P.promo_eligibility, P.PROMO_ELIGIBILITY_SQL),
    (P.promo_discounts, P.PROMO_DISCOUNTS_SQL),
    (P.stay_refunds, P.STAY_REFUNDS_SQL),
    (P.order_refunds, P.ORDER_REFUNDS_SQL),
    (P.reservation_checkins, P.RESERVATION_CHECKINS_SQL),
    (P.stay_conflicts, P.STAY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", PRICING, ids=[c[0].__name__ for c in PRICING])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pricing_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, min_rows=0)


SUBMISSIONS = [
    (I.review_submissions, I.REVIEW_SUBMISSIONS_SQL),
    (I.dispute_submissions, I.DISPUTE_SUBMISSIONS_SQL),
    (I.property_ratings, I.PROPERTY_RATINGS_SQL),
    (I.menu_text_import, I.MENU_TEXT_IMPORT_SQL),
    (I.disputes_with_author, I.DISPUTES_WITH_AUTHOR_SQL),
]


@pytest.mark.parametrize("job,sql", SUBMISSIONS, ids=[c[0].__name__ for c in SUBMISSIONS])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_submissions_match_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, min_rows=0)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_venue_slugs_unique_and_well_formed(spark, sf):
    from pyspark.sql import functions as F

    slugs = I.venue_slugs(spark, data_dir(sf))
    assert slugs.count() == slugs.select("slug").distinct().count()
    suffix = F.regexp_extract("slug", r"-([a-z0-9]{5})$", 1)
    bad = slugs.filter((F.length(suffix) != 5) | (F.col("slug") != F.concat("slug_base", F.lit("-"), suffix)))
    assert bad.count() == 0
    assert slugs.filter(F.col("slug_base").rlike("[^a-z0-9-]")).count() == 0


def test_approved_reviews_carry_names(spark):
    # Made up for the test: reviews by known and unknown users, of known and unknown venues, and a rejected one.
    sent = [(1, 7, 5), (1, 8, 4), (2, 7, 3), (1, 7, 6)]
    log = requests_table(spark, [request("/api/reviews", {"venue_id": v, "rating": r, "comment": "fine"}, user_id=u, request_id=i) for i, (u, v, r) in enumerate(sent)])
    users, venues = table(spark, "users", [{"user_id": 1, "full_name": "Ann"}]), table(spark, "venues", [{"venue_id": 7, "name": "Grill"}])
    got = ingest.reviews_with_author(ingest.review_submissions(log), users, venues)
    assert sorted(map(tuple, got.collect())) == [(0, 7, "Grill", 1, "Ann", 5, "fine"), (1, 8, None, 1, "Ann", 4, "fine"), (2, 7, "Grill", 2, None, 3, "fine")]
