"""The two-level running sum equals a plain running sum, including for a key holding most rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.windows import hour_bucket, running_sum


def test_running_sum_matches_single_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.7 else rnd.choice([2, 3, None])  # key 1 holds most rows; NULL keys included
        at = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        rows.append((key, at, f"m{i:05d}", rnd.randint(-50, 80)))
    df = spark.createDataFrame(rows, "k bigint, at timestamp, id string, v bigint")
    got = running_sum(df, ["k"], ["at", "id"], "v", hour_bucket("at"), "run")
    w = Window.partitionBy("k").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    def key(r):
        return r.id

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
