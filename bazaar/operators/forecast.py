"""Expected food orders per venue and day, for planning staff and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import distinct_orders

#: A week counts half as much as one that is so many weeks younger.
HALF_LIFE = 4
#: A venue's rate is taken over this many weeks at least, so that one early order doesn't make a busy venue.
LEAST_WEEKS = 4
#: A venue's own pattern of weekdays counts as much as that of all venues once it has so many orders.
OWN_PATTERN = 50


def venue_demand_forecast(food_orders: DataFrame, cutoff: str = "2025-12-01 00:00:00", days: int = 28) -> DataFrame:
    """Expected orders of each venue on each of the days from the cutoff on, learned from the orders before it.

    A venue's weekly rate is a mean over its past weeks in which recent ones count more. It is spread over the
    weekdays by the venue's own pattern, drawn towards that of all venues the fewer orders the venue has.
    Orders shrink to seven rows per venue before anything else.
    """
    start = F.lit(cutoff).cast("timestamp")
    past = distinct_orders(food_orders.filter(F.col("created_at") < start), "venue_id", "created_at").filter("venue_id IS NOT NULL")
    age = F.date_diff(F.to_date(start), F.to_date("created_at"))
    past = past.select("venue_id", F.pmod(age, F.lit(7)).alias("weekday"), F.greatest(F.ceil(age / 7), F.lit(1)).alias("week"))
    fade = 0.5 ** (1 / HALF_LIFE)
    by_weekday = past.groupBy("venue_id", "weekday").agg(F.sum(F.pow(F.lit(fade), F.col("week") - 1)).alias("orders"), F.max("week").alias("weeks"))
    own = by_weekday.groupBy("venue_id").agg(
        F.sum("orders").alias("total"), F.greatest(F.max("weeks"), F.lit(LEAST_WEEKS)).alias("weeks"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "orders"))).alias("pattern"))
    everywhere = by_weekday.groupBy().agg(F.sum("orders").alias("all_orders"), *[F.sum(F.when(F.col("weekday") == d, F.col("orders")).otherwise(0)).alias(f"d{d}") for d in range(7)])
    everywhere = everywhere.select(F.array(*[F.col(f"d{d}") / F.col("all_orders") for d in range(7)]).alias("shares"))
    rows = own.withColumn("shares", everywhere.scalar()).select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    share = (F.coalesce(F.try_element_at("pattern", weekday), F.lit(0.0)) + OWN_PATTERN * F.get("shares", weekday)) / (F.col("total") + OWN_PATTERN)
    per_week = F.col("total") * (1 - fade) / (1 - F.pow(F.lit(fade), F.col("weeks")))
    return rows.select("venue_id", F.date_add(F.to_date(start), F.col("ahead")).alias("day"), (per_week * share).alias("expected_orders"))
