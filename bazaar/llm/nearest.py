"""Exact top-k search by inner product over paged metric trees.

One more component, which brings every vector to the length of the longest, turns the highest inner product
into the smallest distance, so that the triangle inequality holds. Regions around centres are the upper
nodes of the tree; each knows its covering radius. The pages of a region hold its vectors in lower nodes,
each with a radius and its members' distances to its centre. A query first searches one page of its most
promising region. The scores found there bar all regions and nodes whose bound is lower; the rest are
searched from the best bound down, and members that the stored distances rule out are never compared.

The centres are fitted on a bounded sample, which decides only how much is ruled out, never the result.
Vectors of different lengths are not compared. Vectors that are null or hold null or non-finite components
take no part, nor do rows without an id. Repeated rows each count. Scores are exact integers; one beyond a
64-bit integer is returned as the nearest such integer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructType

from bazaar.llm.documents import settle
from bazaar.llm.vectors import distances, k_means

SCALE = 256
PLACE = ["dims", "region", "page", "block"]


@F.pandas_udf(StructType().add("v", BinaryType()).add("norm", DoubleType()))
def scaled(vectors: pd.Series) -> pd.DataFrame:
    """The components as whole numbers, and the squared length."""
    rows = []
    with np.errstate(over="ignore", invalid="ignore"):
        for v in vectors:
            x = None if v is None else np.floor(SCALE * np.asarray(v, dtype=np.float64))
            rows.append((None, None) if x is None or not np.isfinite(x).all() else (x.tobytes(), float(x @ x)))
    return pd.DataFrame(rows, columns=["v", "norm"])


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), dims)


def bound(norm: np.ndarray, longest: float, gap: np.ndarray) -> np.ndarray:
    """The highest inner product that a query of this squared length can have at no less than this distance.

    Raised by more than the arithmetic can be wrong.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        high = (norm + longest - np.maximum(gap, 0) ** 2) / 2 + 1e-9 * (norm + longest) + 1e-6
    return np.where(np.isnan(high), np.inf, high)


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])


def apart(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(distances(x, centres), 0))


def whole_numbers(x: np.ndarray, exact: bool) -> np.ndarray:
    """Doubles where their sums of products are exact, else Python's integers."""
    return x if exact else np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape)


def search_page(x: np.ndarray, ids: np.ndarray, rows: np.ndarray, asked: pd.DataFrame, longest: float, k: int, per_node: int = 128):
    """(query row, query id, member's id, score) for the members of a page that can be among a query's k best."""
    dims = x.shape[1]
    long = lengthened(x, longest)
    centres = k_means(long, 1 + len(x) // per_node, rounds=2)
    gaps = apart(long, centres)
    label = gaps.argmin(1)
    order = np.argsort(label, kind="stable")
    x, ids, rows, label, away = x[order], ids[order], rows[order], label[order], gaps[order, label[order]]
    starts = np.searchsorted(label, np.arange(len(centres) + 1))
    radius = np.array([away[a:z].max(initial=0) for a, z in zip(starts, starts[1:])])
    q = matrix(asked["v"], dims)
    top = max(np.abs(x).max(initial=0), np.abs(q).max(initial=0))
    exact = dims * top * top < 2 ** 53
    members, questions = whole_numbers(x, exact), whole_numbers(q, exact)
    norms, reach = (q * q).sum(1), apart(np.column_stack([q, np.zeros(len(q))]), centres)
    for i, (row, query, floor) in enumerate(zip(asked["row"], asked["vec_id"], asked["floor"])):
        high = bound(norms[i], longest, reach[i] - radius)
        nodes = np.argsort(-high)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=members.dtype)
        at, step = 0, 2
        while at < len(nodes) and high[nodes[at]] >= floor:
            some = np.concatenate([np.arange(starts[n], starts[n + 1]) for n in nodes[at:at + step]])
            near = bound(norms[i], longest, np.abs(reach[i][label[some]] - away[some])) >= floor
            some = some[near & (rows[some] != row)]
            found, scores = np.concatenate([found, some]), np.concatenate([scores, members[some] @ questions[i]])
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                floor = max(floor, float(scores[-1]))
            at, step = at + step, 2 * step
        limit = np.iinfo(np.int64)
        yield from ((row, query, int(ids[f]), min(max(int(s), limit.min), limit.max)) for f, s in zip(found, scores))


def best_matches(vectors: DataFrame, asks: Column, k: int = 5, per_page: int = 4096, sample: int = 10_000, regions: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other rows for each row (vec_id, embedding) that asks."""
    rows = vectors.select("vec_id", F.coalesce(asks, F.lit(False)).alias("asks"), scaled("embedding").alias("s"))
    rows = settle(rows.select("vec_id", "asks", "s.*", (F.length("s.v") / 8).cast("int").alias("dims")).filter("v IS NOT NULL AND vec_id IS NOT NULL"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    n, longest = rows.agg(F.count("*"), F.max("norm")).first()
    fit = [r["v"] for r in rows.orderBy(F.xxhash64("v"), "row").select("v").limit(sample).collect()]
    usual = int(np.bincount([len(v) // 8 for v in fit] or [0]).argmax())
    fit = matrix([v for v in fit if len(v) == 8 * usual], usual)
    centres = k_means(lengthened(fit, longest or 0.0), min(1 + n // per_page, regions)) if len(fit) else np.zeros((1, usual + 1))

    @F.pandas_udf(StructType().add("region", IntegerType()).add("away", DoubleType()))
    def placed(v: pd.Series, dims: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"region": np.zeros(len(v), dtype=np.int32), "away": np.zeros(len(v))})
        fits = (dims == usual).to_numpy()
        gaps = apart(lengthened(matrix(v[fits], usual), longest), centres)
        out.loc[fits, "region"], out.loc[fits, "away"] = gaps.argmin(1).astype(np.int32), gaps.min(1)
        return out

    members = settle(rows.withColumn("at", placed("v", "dims")).select(*rows.columns, "at.*"))
    sizes = members.groupBy("dims", "region").agg(F.ceil(F.count("*") / per_page).cast("int").alias("pages"), F.max("away").alias("radius"))
    radius = np.full(len(centres), -np.inf)
    for r in sizes.filter(F.col("dims") == usual).collect():
        radius[r["region"]] = r["radius"]

    @F.pandas_udf(ArrayType(IntegerType()))
    def promising(v: pd.Series, dims: pd.Series, floor: pd.Series) -> pd.Series:
        """Regions that can hold a score of at least the floor; without a floor, the one with the best bound."""
        out = []
        for data, d, least in zip(v, dims, floor):
            if d != usual:
                out.append([0])
                continue
            q = np.frombuffer(data)
            high = np.where(np.isinf(radius), -np.inf, bound(q @ q, longest, apart(np.append(q, 0)[None], centres)[0] - radius))
            out.append([int(high.argmax())] if np.isnan(least) else np.flatnonzero((high >= least) & np.isfinite(radius)).tolist())
        return pd.Series(out)

    def search(asked: DataFrame) -> DataFrame:
        """Queries (row, vec_id, v, dims, floor, region, page) against the members of their pages, in blocks."""
        calls = asked.groupBy("dims", "region").agg(F.ceil(F.count("*") / per_page).cast("int").alias("blocks"))
        known = sizes.join(calls, ["dims", "region"])
        page = F.pmod(F.xxhash64("row"), F.col("pages")).cast("int").alias("page")
        left = members.join(known, ["dims", "region"]).select("dims", "region", page, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "row", "vec_id", "v")
        right = asked.join(calls, ["dims", "region"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        right = right.select(*[F.col(c).alias(c) for c in [*PLACE, "row", "vec_id", "v", "floor"]])

        def meet(key, there: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(there) and len(queries):
                found = [*search_page(matrix(there["v"], int(key[0])), there["vec_id"].to_numpy(), there["row"].to_numpy(), queries, longest, k)]
            return pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"])

        return left.groupBy(*PLACE).cogroup(right.groupBy(*PLACE)).applyInPandas(meet, "row long, query_id long, vec_id long, score long")

    asked = members.filter("asks").select("row", "vec_id", "v", "dims")
    first = asked.withColumn("region", promising("v", "dims", F.lit(float("nan")))[0]).join(sizes, ["dims", "region"])
    first = first.select(*asked.columns, "region", F.pmod(F.xxhash64("row"), F.col("pages")).cast("int").alias("page"), F.lit(float("-inf")).alias("floor"))
    floors = search(first).groupBy("row").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor"))
    asked = settle(asked.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))
    rest = asked.withColumn("region", F.explode(promising("v", "dims", "floor"))).join(sizes, ["dims", "region"])
    rest = rest.select(*asked.columns, "region", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    found = search(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def match_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return best_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
