"""What hosts, marketing and the home screen learn from bookings and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL
from bazaar.operators.orders import distinct_orders
from bazaar.session import cut_lineage


def property_occupancy(properties: DataFrame, stays: DataFrame) -> DataFrame:
    """Nights sold, occupancy and room revenue per property and month, from confirmed and completed stays.

    The nights of a stay in one month are bits of a number. Joining the bits of overlapping stays counts
    every night once, however many stays share it, without a row for each night.
    """
    last = F.date_sub("check_out_date", 1)
    rows = stays.filter(F.col("booking_status").isin("confirmed", "completed") & (F.col("check_in_date") < F.col("check_out_date")))
    rows = rows.join(properties.select("property_id"), "property_id", "left_semi").select(
        "property_id", "check_in_date", last.alias("last"), (F.col("total_amount").cast("double") / F.datediff("check_out_date", "check_in_date")).alias("nightly"),
        F.explode(F.sequence(F.trunc("check_in_date", "MM"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    first = F.day(F.greatest("check_in_date", "month"))
    nights = F.day(F.least("last", F.last_day("month"))) - first + 1
    rows = rows.select("property_id", "month", "nightly", first.alias("first"), nights.alias("nights"))
    rows = rows.withColumn("days", F.expr("shiftleft(shiftleft(1L, nights) - 1, first)"))
    months = rows.groupBy("property_id", "month").agg(
        F.bit_count(F.bit_or("days")).alias("nights_sold"), F.sum(F.col("nightly") * F.col("nights")).alias("revenue"))
    return months.select("property_id", "month", "nights_sold", (F.col("nights_sold") / F.day(F.last_day("month"))).alias("occupancy"), "revenue")


def customer_retention(food_orders: DataFrame, stays: DataFrame, purchases: DataFrame) -> DataFrame:
    """For customers who first paid in one month: how many pay again in each later month, and how much.

    Any paid food order, stay or ticket counts. Payments are summed by customer and month before anything else.
    """
    columns = ["user_id", "payment_status", "created_at", "total_amount"]
    paid = distinct_orders(food_orders, *columns).select(*columns).unionByName(stays.select(*columns)).unionByName(purchases.select(*columns))
    month = F.trunc("created_at", "MM")
    active = paid.filter(F.col("payment_status") == "paid").groupBy("user_id", month.alias("month")).agg(F.sum("total_amount").alias("spent"))
    first = Window.partitionBy("user_id")
    cohorts = active.withColumn("cohort_month", F.min("month").over(first)).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_users"), F.sum("spent").cast(TOTAL).alias("revenue"))
    sizes = cohorts.filter("month = cohort_month").select("cohort_month", F.col("active_users").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_after"), "cohort_size", "active_users", "revenue")


# ------------------------------------------------------------------ venue recommendations

def first_orders(food_orders: DataFrame) -> DataFrame:
    """(user_id, venue_id, first_at): when each customer first ordered at each venue."""
    return distinct_orders(food_orders, "user_id", "venue_id", "created_at").groupBy("user_id", "venue_id").agg(F.min("created_at").alias("first_at"))


def newest_venues(tried: DataFrame) -> DataFrame:
    """The venue that each customer of two or more venues tried last; set aside to measure recommendations."""
    last = tried.groupBy("user_id").agg(F.max(F.struct("first_at", "venue_id")).alias("last"), F.count("*").alias("n"))
    return last.filter("n > 1").select("user_id", F.col("last.venue_id").alias("venue_id"))


def popular_venues(tried: DataFrame, venues: DataFrame) -> DataFrame:
    """All open venues by the number of their customers: venue_id, customers, share of all customers' venues, place."""
    counts = tried.groupBy("venue_id").agg(F.count("*").alias("customers"))
    open_now = venues.filter("is_live AND NOT is_deleted").select("venue_id").join(counts, "venue_id", "left").fillna(0, "customers")
    total = open_now.agg(F.greatest(F.sum("customers"), F.lit(1)).alias("all"))
    # Venues are few beside orders. Places are counted within ranges of sizes, so no task sorts all venues.
    ranked = open_now.withColumn("size", F.floor(F.log2(F.col("customers") + 1)))
    above = ranked.groupBy("size").agg(F.count("*").alias("n"))
    above = above.select("size", F.coalesce(F.sum("n").over(Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    place = F.row_number().over(Window.partitionBy("size").orderBy(F.desc("customers"), "venue_id"))
    share = F.col("customers") / F.lit(total.first()["all"])
    return ranked.join(above, "size").select("venue_id", "customers", share.alias("share"), (place + F.col("above")).alias("place"))


def recommend_venues(tried: DataFrame, venues: DataFrame, top: int = 10, recent: int = 3, related: int = 20, trust: float = 200.0, per_task: int = 100_000) -> DataFrame:
    """user_id, pos, venue_id and score of the open venues that each customer is likeliest to try next.

    tried: (user_id, venue_id, first_at). For each venue it is counted which venue its customers tried next,
    among their following `recent` ones. These shares are drawn towards general popularity, the more so the
    fewer customers a venue has (`trust` customers count as much as popularity). A venue keeps the `related`
    venues that gain most over their popularity. A customer's score is the mean over the `recent` venues
    tried last. Pairs are formed along each customer's history, so they grow with the orders.
    """
    popular = cut_lineage(popular_venues(tried, venues))
    history = tried.withColumn("step", F.row_number().over(Window.partitionBy("user_id").orderBy("first_at", "venue_id")))
    history = cut_lineage(history.withColumn("steps", F.count("*").over(Window.partitionBy("user_id"))))

    after = history.select("user_id", F.col("venue_id").alias("next"), F.explode(F.sequence(F.col("step") - recent, F.col("step") - 1)).alias("step"))
    pairs = history.join(after, ["user_id", "step"]).groupBy("venue_id", "next").agg(F.count("*").alias("n"))
    leaving = pairs.groupBy("venue_id").agg(F.sum("n").alias("all"))
    gain = F.col("n") - F.col("all") * F.col("share")
    pairs = pairs.join(leaving, "venue_id").join(popular.select(F.col("venue_id").alias("next"), "share"), "next").filter(gain > 0)
    best = F.row_number().over(Window.partitionBy("venue_id").orderBy(gain.desc(), "next"))
    lifts = pairs.withColumn("best", best).filter(F.col("best") <= related).select("venue_id", "next", "share", (gain / (F.col("all") + trust)).alias("lift"))

    last = history.filter(F.col("step") > F.col("steps") - recent).select("user_id", "venue_id", F.least("steps", F.lit(recent)).alias("of"))
    likely = last.join(lifts, "venue_id").select("user_id", F.col("next").alias("venue_id"), "share", (F.col("lift") / F.col("of")).alias("lift"))
    common = most_popular(history.filter("step = 1").select("user_id", (F.col("steps") + top).cast("int").alias("n")), popular)
    # Venues already tried are told by a missing share.
    known = history.select("user_id", "venue_id", F.lit(None).cast("double").alias("share"), F.lit(0.0).alias("lift"))
    # Each task takes about so many customers that its memory doesn't grow with the orders.
    tasks = 1 + history.count() // per_task
    choice = likely.unionByName(common.withColumn("lift", F.lit(0.0))).unionByName(known).repartition(tasks, "user_id").groupBy("user_id", "venue_id").agg(
        F.max("share").alias("share"), F.sum("lift").alias("lift"), F.count_if(F.isnull("share")).alias("tried"))
    choice = choice.filter("tried = 0").select("user_id", "venue_id", (F.col("share") + F.col("lift")).alias("score"))
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "venue_id"))
    return choice.withColumn("pos", pos).filter(F.col("pos") <= top).select("user_id", "pos", "venue_id", "score")


def most_popular(customers: DataFrame, popular: DataFrame, front: int = 1000) -> DataFrame:
    """(user_id, venue_id, share) of the n most popular venues for each customer (user_id, n).

    Every customer needs the first places, so each task holds those: a join that shuffles by place would put
    all customers into a few tasks. Only customers who need places beyond them take part in such a join.
    """
    venues = popular.select("place", "venue_id", "share")
    first = customers.select("user_id", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(front)))).alias("place"))
    more = customers.filter(F.col("n") > front).select("user_id", F.explode(F.sequence(F.lit(front + 1), F.col("n"))).alias("place"))
    rows = first.join(F.broadcast(venues.filter(F.col("place") <= front)), "place").unionByName(more.join(venues.filter(F.col("place") > front), "place"))
    return rows.select("user_id", "venue_id", "share")


def venue_recommendations(food_orders: DataFrame, venues: DataFrame) -> DataFrame:
    """Ten venues for each customer, learned without the venue that the customer tried last, so that they can be measured."""
    tried = first_orders(food_orders)
    return recommend_venues(cut_lineage(tried.join(newest_venues(tried), ["user_id", "venue_id"], "left_anti")), venues)


def hit_rate(recommended: DataFrame, held: DataFrame) -> float:
    """Share of customers with a venue set aside (user_id, venue_id) who find it among their recommendations."""
    found = held.join(recommended.select("user_id", "venue_id").distinct().withColumn("hit", F.lit(1)), ["user_id", "venue_id"], "left")
    return found.agg(F.coalesce(F.sum("hit") / F.count("*"), F.lit(0.0))).first()[0]
