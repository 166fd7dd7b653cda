"""Jobs that combine checked parts: the combination is checked against DuckDB over the same parts."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bazaar.plans import activity, money
from tests.builders import table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def register(con, name, df):
    con.register(name, df.toPandas())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_user_activity_summary(spark, sf):
    folder = data_dir(sf)
    con = duck(folder)
    register(con, "balances", money.wallet_running_balance(spark, folder))
    register(con, "tiers", money.loyalty_tiers(spark, folder))
    register(con, "messages", activity.chat_message_ingest(spark, folder))
    sql = """
    WITH o AS (SELECT user_id, count(*) AS n, sum(total_amount) FILTER (WHERE payment_status = 'paid') AS spend
               FROM (SELECT DISTINCT ON (order_id) * FROM food_orders) GROUP BY 1),
    s AS (SELECT user_id, count(*) AS n FROM stays GROUP BY 1),
    t AS (SELECT user_id, sum(quantity) AS n FROM ticket_purchases GROUP BY 1),
    m AS (SELECT sender_id AS user_id, count(*) AS n FROM messages GROUP BY 1),
    b AS (SELECT user_id, arg_max(balance_after, ("at", movement_id)) AS bal FROM balances GROUP BY 1),
    p AS (SELECT user_id, arg_max(points_after, ("at", movement_id)) AS pts FROM tiers GROUP BY 1),
    seen AS (SELECT user_id, max(received_at) AS seen_at FROM api_requests WHERE user_id IS NOT NULL GROUP BY 1),
    j AS (SELECT u.user_id, coalesce(o.n, 0) AS orders, coalesce(o.spend, 0) AS spend, coalesce(s.n, 0) AS stays,
                 coalesce(t.n, 0) AS tickets, coalesce(m.n, 0) AS msgs, coalesce(b.bal, u.wallet_balance) AS bal,
                 coalesce(p.pts, u.loyalty_points) AS pts, seen.seen_at
          FROM users u LEFT JOIN o USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN t USING (user_id)
          LEFT JOIN m USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN seen USING (user_id))
    SELECT user_id, orders::BIGINT, spend::DECIMAL(18,2), stays::BIGINT, tickets::BIGINT, msgs::BIGINT, bal::DECIMAL(18,2),
           pts::BIGINT, CASE WHEN pts >= 2000 THEN 'Elite' WHEN pts >= 1000 THEN 'Insider' WHEN pts >= 500 THEN 'Local'
                             ELSE 'Explorer' END, seen_at
    FROM j
    """
    assert_same(money.user_activity_summary(spark, folder), con, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_notification_outbox(spark, sf):
    from bazaar.operators.admission import replay_order_status
    from bazaar.sources.tables import Tables

    folder = data_dir(sf)
    con = duck(folder)
    t = Tables(spark, folder)
    register(con, "changes", replay_order_status(t.api_requests, t.food_orders, t.venues))
    register(con, "friends", activity.new_friend_requests(spark, folder))
    register(con, "messages", activity.chat_message_ingest(spark, folder))
    sql = """
    WITH o AS (SELECT DISTINCT ON (order_id) order_id, user_id, venue_id FROM food_orders),
    expo AS (SELECT user_id, email, fcm_token, coalesce(starts_with(fcm_token, 'ExponentPushToken'), false) AS push FROM users)
    SELECT 'order:' || o.order_id, 'email', 'new_order', m.merchant_id, m.email
    FROM o JOIN venues v USING (venue_id) JOIN merchants m ON m.merchant_id = v.merchant_id
    UNION ALL
    SELECT 'status:' || c.request_id, 'email', 'order_status', u.user_id, u.email
    FROM changes c JOIN o USING (order_id) JOIN expo u ON u.user_id = o.user_id
    WHERE c.outcome = 'applied' AND c.status_after IN ('confirmed', 'preparing', 'ready', 'completed', 'cancelled')
    UNION ALL
    SELECT 'status:' || c.request_id, 'push', 'order_status', u.user_id, u.fcm_token
    FROM changes c JOIN o USING (order_id) JOIN expo u ON u.user_id = o.user_id
    WHERE c.outcome = 'applied' AND c.status_after IN ('confirmed', 'preparing', 'ready', 'completed', 'cancelled') AND u.push
    UNION ALL
    SELECT 'friend:' || f.request_id, 'in_app', 'friend_request', f.addressee_id, NULL
    FROM friends f JOIN users u ON u.user_id = f.addressee_id WHERE f.outcome = 'created'
    UNION ALL
    SELECT 'message:' || g.message_id, 'push', 'message', u.user_id, u.fcm_token
    FROM messages g JOIN expo u ON u.user_id = g.recipient_id WHERE g.recipient_id <> g.sender_id AND u.push
    """
    assert_same(activity.notification_outbox(spark, folder), con, sql)


def test_wallet_movements_are_computed_once(spark):
    flow = money.MoneyFlow(spark, "unused")
    flow.t = SimpleNamespace(**{name: table(spark, name, []) for name in ("food_orders", "stays", "ticket_purchases")})
    seen = spark.sparkContext.accumulator(0)

    @F.udf("decimal(12,2)")
    def checked(amount):
        seen.add(1)
        return amount

    row = "request_id long, user_id long, received_at timestamp"
    topups = spark.range(1).selectExpr("'a' AS reference", "id AS user_id", "cast(5 AS decimal(12,2)) AS amount", "timestamp'2025-01-01' AS credited_at")
    vars(flow).update(topups=topups.withColumn("amount", checked("amount")), stay_refunds=spark.createDataFrame([], f"{row}, credited_amount decimal(12,2)"),
                      order_refunds=spark.createDataFrame([], f"{row}, refund decimal(12,2)"),
                      redemptions=spark.createDataFrame([], f"{row}, type string, outcome string, credit decimal(12,2)"))
    assert [flow.wallet_base.count() and flow.wallet_base.first().amount for _ in range(3)] == [5, 5, 5] and seen.value == 1
