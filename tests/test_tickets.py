import pytest

from bazaar.operators import tickets
from bazaar.plans import tickets as P
from tests.builders import request, requests_table, table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_redeem_tickets_matches_sql(spark, sf):
    folder = data_dir(sf)
    assert_same(P.redeem_tickets(spark, folder), duck(folder), P.REDEEM_TICKETS_SQL)


def test_code_match_kinds(spark):
    # invented purchases and scans
    purchases = table(spark, "ticket_purchases", [
        {"purchase_id": 12345678, "event_id": 1, "quantity": 2},
        {"purchase_id": 12345679, "event_id": 1, "quantity": 1},
        {"purchase_id": 99999999, "event_id": 1, "quantity": 1},
    ])
    scans = [
        ("cptkt-12345678-2", "full", 1, "CPTKT-12345678-2"),
        ("1234567", "none", 0, None),  # shorter than 8 characters
        ("12345678", "prefix", 2, None),  # both units of the first purchase
        ("1234567", "none", 0, None),
        ("99999999", "prefix", 1, "CPTKT-99999999-1"),
        ("12345678-1", "prefix", 1, "CPTKT-12345678-1"),
        ("CPTKT-12345679", "short", 1, "CPTKT-12345679-1"),
        ("CPTKT-12345678", "short", 2, None),
    ]
    reqs = requests_table(spark, [
        request(tickets.SCAN_PATH, {"code": c}, request_id=i, merchant_id=1) for i, (c, *_r) in enumerate(scans)
    ])
    got = {r.request_id: (r.match_kind, r.candidates, r.ticket_code) for r in tickets.ticket_code_match(reqs, purchases).collect()}
    assert got == {i: tuple(s[1:]) for i, s in enumerate(scans)}
