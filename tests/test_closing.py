"""Month-end close, promo codes and merged accounts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL
from bazaar.operators import closing
from bazaar.plans import closing as plans
from bazaar.sources.tables import Tables
from tests.builders import money, table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(plans.promo_performance, plans.PROMO_PERFORMANCE_SQL), (plans.account_merge, plans.ACCOUNT_MERGE_SQL)])
def test_jobs_match_their_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def test_nothing_is_lost_when_accounts_merge(spark, sf001):
    users = Tables(spark, sf001).users
    got = plans.account_merge(spark, sf001).agg(F.sum("wallet_balance"), F.sum("loyalty_points"), F.sum("merged") + F.count("*")).first()
    assert tuple(got) == tuple(users.agg(F.sum("wallet_balance"), F.sum("loyalty_points"), F.count("*")).first())


def test_each_month_opens_with_the_last_closing(spark):
    # Made up for the test: a quiet month lies between two busy ones, and one ledger starts later.
    at = lambda month, day: dt.datetime(2025, month, day, 23, 59)
    wallet = spark.createDataFrame([(at(1, 31), money(50)), (at(1, 2), money(-20)), (at(4, 1), money(7))], f"at timestamp, amount {TOTAL}")
    points = spark.createDataFrame([(at(3, 31), 30), (at(4, 30), -10)], "at timestamp, points bigint")
    users = table(spark, "users", [{"user_id": 1, "wallet_balance": money(100), "loyalty_points": 5}, {"user_id": 2, "wallet_balance": money(1), "loyalty_points": 0}])
    got = [tuple(r) for r in closing.liability_close(wallet, points, users).orderBy("month").collect()]
    m = money
    assert got == [
        (dt.date(2025, 1, 1), m(101), m(50), m(20), m(131), 5, 0, 0, 5), (dt.date(2025, 2, 1), m(131), m(0), m(0), m(131), 5, 0, 0, 5),
        (dt.date(2025, 3, 1), m(131), m(0), m(0), m(131), 5, 30, 0, 35), (dt.date(2025, 4, 1), m(131), m(7), m(0), m(138), 35, 0, 10, 25)]
    assert closing.liability_close(wallet.limit(0), points.limit(0), users).count() == 0
