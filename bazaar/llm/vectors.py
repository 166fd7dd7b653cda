"""Near-duplicate vectors by product quantisation.

Equal vectors are merged first. The rest lie in coarse inverted lists, each with a code per subspace of
what its list's centre leaves over. A vector is compared with the lists whose centres are nearest to it:
table lookups give approximate distances, whose error is known for each member, so a bound drops only
members that can't be near enough. The others are compared by exact cosine in double precision.

Vectors that are null, zero or hold null or non-finite components, or whose length differs from the
index's, link with nothing. The index is fitted on a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from bazaar.llm.components import connected_components
from bazaar.llm.documents import settle

SUBSPACES, CODES = 8, 32
BLOCK = 2_000
QUERIES = 20_000


def unit(v) -> np.ndarray | None:
    """The vector as doubles of length one, or None if it has no direction."""
    if v is None or len(v) == 0 or any(x is None for x in v):
        return None
    x = np.asarray(v, dtype=np.float64)
    top = np.abs(x).max()
    return x / top / np.linalg.norm(x / top) if np.isfinite(top) and top > 0 else None


@F.pandas_udf(StructType().add("key", StringType()).add("v", BinaryType()))
def normalised(vectors: pd.Series) -> pd.DataFrame:
    rows = [None if u is None else u.tobytes() for u in map(unit, vectors)]
    return pd.DataFrame({"key": [r and hashlib.sha256(r).hexdigest() for r in rows], "v": rows})


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T


def k_means(x: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    centres = x[np.random.default_rng(5).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = distances(x, centres).argmin(1)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def parts(dims: int) -> list[np.ndarray]:
    return [p for p in np.array_split(np.arange(dims), SUBSPACES) if len(p)]


def link_block(members: np.ndarray, queries: np.ndarray, centre: np.ndarray, books: list[np.ndarray], cosine: float):
    """Pairs (query, member) with at least this cosine."""
    rest, columns = members - centre, parts(members.shape[1])
    codes = [distances(rest[:, c], b).argmin(1) for c, b in zip(columns, books)]
    error = np.sqrt(sum(((rest[:, c] - b[k]) ** 2).sum(1) for c, b, k in zip(columns, books, codes)))
    bound = (np.sqrt(2 - 2 * cosine) + error + 1e-6) ** 2
    for at in range(0, len(queries), 256):
        q = queries[at:at + 256]
        approximate = sum(distances((q - centre)[:, c], b)[:, k] for c, b, k in zip(columns, books, codes))
        a, b = np.nonzero(approximate <= bound)
        for cut in range(0, len(a), 100_000):
            i, j = a[cut:cut + 100_000], b[cut:cut + 100_000]
            ok = np.einsum("ij,ij->i", q[i], members[j]) >= cosine
            yield at + i[ok], j[ok]


def vector_groups(vectors: DataFrame, cosine: float = 0.9, sample: int = 20_000, per_list: int = 300, probes: int = 8) -> DataFrame:
    """vec_id, n_links and component_id for rows (vec_id, embedding)."""
    rows = settle(vectors.select("vec_id", normalised("embedding").alias("n")).select("vec_id", "n.*"))
    classes = settle(rows.filter("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")))
    n = classes.count()
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not n:
        return plain
    fit = [np.frombuffer(r["v"]) for r in classes.orderBy("key").limit(sample).collect()]
    dims = int(np.bincount([len(v) for v in fit]).argmax())
    x = np.array([v for v in fit if len(v) == dims])
    centres = k_means(x, min(1 + n // per_list, 4096))
    rest = x - centres[distances(x, centres).argmin(1)]
    books = [k_means(rest[:, c], CODES) for c in parts(dims)]

    @F.pandas_udf("array<int>")
    def nearest(v: pd.Series) -> pd.Series:
        d = distances(np.array([np.frombuffer(b) for b in v]).reshape(-1, dims), centres)
        return pd.Series(list(np.argsort(d, axis=1)[:, :probes].astype(np.int32)))

    usable = classes.filter(F.length("v") == 8 * dims)
    placed = settle(usable.select("id", "copies", "v", nearest("v").alias("lists")))
    def blocks_of(rows: DataFrame, size: int) -> Column:
        """For each list, into how many blocks of about this size its rows are dealt."""
        sizes = {r["list"]: r["count"] for r in rows.groupBy("list").count().collect()}
        return F.array(*[F.lit(max(1, -(-sizes.get(i, 0) // size))) for i in range(len(centres))])

    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.get(blocks, F.col("list"))).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("list")) - 1))
    asking = placed.select("id", "copies", "v", F.col("lists")[0].alias("home"), F.explode("lists").alias("list"))
    members = placed.withColumn("list", F.col("lists")[0])
    of_members, of_queries = blocks_of(members, BLOCK), blocks_of(asking, QUERIES)
    members = members.select("list", dealt(of_members).alias("block"), each(of_queries).alias("part"), "id", "copies", "v", "lists")
    queries = asking.select("list", each(of_members).alias("block"), dealt(of_queries).alias("part"), "id", "copies", "v", "home")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["a", "b", "n"]
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in names})
        m, q = (np.array([np.frombuffer(b) for b in f["v"]]) for f in (left, right))
        mid, qid, copies = left["id"].to_numpy(), right["id"].to_numpy(), left["copies"].to_numpy()
        ids, place = np.unique(np.concatenate([mid, qid]), return_inverse=True)
        mp, qp = place[:len(mid)], place[len(mid):]
        found = [*link_block(m, q, centres[left["list"].iloc[0]], books, cosine)]
        i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, dtype=np.int64)]) for k in (0, 1))
        other = qid[i] != mid[j]
        i, j = i[other], j[other]
        root = np.arange(len(ids))  # a spanning star of each local group carries all its links
        while True:
            old = root.copy()
            low = np.minimum(root[qp[i]], root[mp[j]])
            np.minimum.at(root, qp[i], low)
            np.minimum.at(root, mp[j], low)
            if (root == old).all():
                break
        # A member that doesn't ask the query's own list won't find this link itself, so it is counted for both here.
        links = np.bincount(qp[i], weights=copies[j], minlength=len(ids))
        asks = np.array(left["lists"].tolist())
        unseen = (asks[j] != right["home"].to_numpy()[i][:, None]).all(axis=1)
        links += np.bincount(mp[j[unseen]], weights=right["copies"].to_numpy()[i[unseen]], minlength=len(ids))
        links = links.astype(np.int64)
        out = pd.DataFrame({"a": ids, "b": ids[root], "n": links})
        return out[(out["a"] != out["b"]) | (out["n"] > 0)]

    links = settle(members.groupBy("list", "block", "part").cogroup(queries.groupBy("list", "block", "part")).applyInPandas(compare, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = classes.select("key", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    found = found.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(found, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    groups = vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
