"""Exact search against a comparison with every vector."""

import math

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm.nearest import best_matches

SCHEMA = "vec_id long, embedding array<double>"


def compared_with_all(rows, asks, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for at, (i, v) in enumerate(whole):
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for n, (j, w) in enumerate(whole) if n != at and len(v) == len(w))
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(want)


def test_matches_equal_a_full_comparison(spark):
    # Made up for the test: clusters, many equal vectors, long and short ones, odd components and lengths.
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * rng.choice([0.2, 1, 3]) + rng.normal(size=8) * 0.1).tolist()) for i in range(900)]
    rows += [(1000 + i, centres[0].tolist()) for i in range(400)]
    rows += [(2000, None), (2001, [1.0, None] + [0.0] * 6), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [0.0] * 8), (2010, [1.0, 2.0]), (2011, [3.0, 1.0]), (2020, []), (None, [1.0] * 8), (1000, centres[0].tolist())]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = best_matches(vectors, F.col("vec_id") % 10 == 0, per_page=150)
    assert sorted(tuple(r) for r in got.collect()) == compared_with_all(rows, lambda i: i % 10 == 0, 5)


def test_huge_components_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i), 3.0, float(i)]) for i in range(20)]
    got = best_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 3, k=2)
    assert sorted(tuple(r) for r in got.collect()) == compared_with_all(rows, lambda i: i < 3, 2)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0]), (1, [2.0])], SCHEMA).withColumn("region", F.lit("x"))
    assert [tuple(r) for r in best_matches(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert best_matches(one.filter("false"), F.lit(True)).count() == 0
