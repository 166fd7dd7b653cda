"""Near-duplicate documents by MinHash signatures, cut into bands.

Documents with equal shingle sets are first merged into one class. Classes whose signatures agree in a whole
band share a region. In each region the class that is most like the others is its centre, and only it is
compared with the rest: a family of copies around one text becomes one group by as many pairs as it has members.

Links are confirmed on the full shingle sets. Regions that then still hold several groups are finished exactly:
their sets meet in one task, which passes on only links that join groups. So the number of rows never grows with
the square of a region's size. Large regions are cut into blocks, and every two blocks meet.

Text is lower-cased for A-Z only. A document without words has no shingles and links with nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructType

from bazaar.llm.components import connected_components
from bazaar.llm.documents import marked, read_documents, settle, whole_row
from bazaar.llm.keys import hashes_of, mix

BANDS, WIDTH = 16, 4
HASHES = BANDS * WIDTH


def least_agreement(percent: int) -> int:
    """Equal hashes that two sets at the threshold have, but for five standard deviations."""
    p = percent / 100
    return int(HASHES * p - 5 * (HASHES * p * (1 - p)) ** 0.5)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word sequences of one text."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    each = hashes_of(text.encode().lower())
    if not len(each):
        return each
    n = max(1, len(each) - words + 1)
    keys = np.full(n, len(each[:words]), dtype=np.uint64)
    for i in range(min(words, len(each))):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += each[i:i + n]
    keys = mix(keys)
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


_rng = np.random.default_rng(11)
FACTORS = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def signature(keys: np.ndarray) -> bytes:
    """For each hash function 16 bits of the smallest value over the set."""
    # The keys are well mixed, so a product with an odd factor orders them anew. The upper bits of a smallest value are mostly zero.
    least = np.min([(FACTORS[:, None] * keys[at:at + 512]).min(axis=1) for at in range(0, len(keys), 512)], axis=0)
    return (least >> np.uint64(20)).astype(">u2").tobytes()


@F.pandas_udf(StructType().add("n_shingles", LongType()).add("set_key", StringType()).add("signature", BinaryType()))
def describe(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        keys = shingles(text)
        rows.append((len(keys), hashlib.blake2b(keys.tobytes(), digest_size=16).hexdigest() if len(keys) else None, signature(keys) if len(keys) else None))
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])


def shared_regions(classes: DataFrame, block: int = 2000) -> DataFrame:
    """(region, blocks, block, id, signature) for classes whose signature agrees in a band with that of another class."""
    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", 2 * WIDTH * i + 1, 2 * WIDTH))
    regions = classes.select("id", F.explode(F.array(*[band(i) for i in range(BANDS)])).alias("region"))
    sizes = regions.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1").select("region", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    return regions.join(sizes, "region").join(classes.select("id", "signature"), "id").select("region", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "signature")


def each_block(batches):
    """The rows of each block of each region, from batches sorted by both."""
    held = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        region, block = (rows.column(c).to_numpy() for c in ("region", "block"))
        cuts = [0, *(np.flatnonzero((region[1:] != region[:-1]) | (block[1:] != block[:-1])) + 1).tolist()]
        for at, end in zip(cuts, cuts[1:]):
            yield rows.slice(at, end - at)
        held = rows.slice(cuts[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def centred(least: int):
    """For the rows of each block (region, id): its centre, whether the signatures of both agree well enough
    (likely), and whether the row may have links to others than the centre (open)."""
    def centre(batches):
        done = []
        for rows in each_block(batches):
            ids, n = rows.column("id").to_numpy(), rows.num_rows
            hashes = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=">u2").astype(np.uint16).reshape(n, HASHES)
            agree = np.concatenate([(hashes[at:at + 16, None] == hashes).sum(axis=2, dtype=np.uint8) for at in range(0, n, 16)])
            middle = int(np.lexsort((ids, -agree.sum(axis=1, dtype=np.int64)))[0])
            likely = agree[middle] >= least
            others = (agree >= least).sum(axis=1) - likely > 1
            likely[middle] = others[middle] = False
            # Rows of other blocks are not seen here.
            done.append((np.full(n, rows.column("region")[0].as_py()), ids, np.full(n, ids[middle]), likely, others | (rows.column("blocks")[0].as_py() > 1)))
            if len(done) == 1000:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    def batch_of(done):
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*done)], names=["region", "id", "centre", "likely", "open"])
    return centre


def links_between_groups(percent: int):
    """Links (a, b) among the sets of two blocks, or of one, as few as join all groups that have any."""
    def links(rows: pa.Table) -> pa.Table:
        ids, group = rows.column("id").to_numpy(), np.unique(rows.column("group").to_numpy(), return_inverse=True)[1]
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("set").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        holders = np.split(np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")], np.cumsum(counts)[:-1])
        ends, found = np.cumsum(sizes), []
        # A link of the largest group is found from its other end.
        for i in np.flatnonzero(group != np.bincount(group).argmax()):
            common = np.bincount(np.concatenate([holders[k] for k in shingle[ends[i] - sizes[i]:ends[i]]]), minlength=len(sets))
            linked = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (group != group[i]))
            joined, first = np.unique(group[linked], return_index=True)
            found += [(ids[i], ids[k]) for k in linked[first]]
            group[np.isin(group, joined)] = group[i]
        return pa.table([pa.array([f[end] for f in found], pa.int64()) for end in (0, 1)], names=["a", "b"])
    return links


def remaining_links(rows: DataFrame, sets: DataFrame, percent: int, block: int = 500_000) -> DataFrame:
    """Links between groups (region, id, group, n_shingles) of the same region, by comparing all their sets (id, set).

    A block holds about so many shingles.
    """
    sizes = rows.groupBy("region").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1)))
    met = rows.join(sizes, "region").withColumn("own", own).select("region", "id", "group", "own", other.alias("other"))
    met = met.join(sets, "id").select("region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "group", "set")
    return met.groupBy("region", "low", "high").applyInArrow(links_between_groups(percent), "a long, b long")


@F.pandas_udf(BinaryType())
def shingle_set(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).tobytes())


def confirmed(percent: int):
    def both(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            p, q = shingles(x), shingles(y)
            merged = np.sort(np.concatenate([p, q]))
            common = int((merged[1:] == merged[:-1]).sum())
            out.append(100 * common >= percent * (len(p) + len(q) - common))
        return pd.Series(out, dtype=bool)
    return F.pandas_udf(both, "boolean")


def text_key() -> Column:
    return F.md5(F.col("text").cast("binary"))


def linked_sets(docs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """(set_key, doc_id, group) for each distinct shingle set, with the smallest doc_id that has it.

    described holds set_key, n_shingles, signature, text_key and doc_id of the documents. Texts are fetched by key for
    the pairs to be compared, and only those move between tasks.
    """
    first = described.filter("set_key IS NOT NULL").groupBy("set_key").agg(*[F.min(c).alias(c) for c in ("doc_id", "text_key", "n_shingles", "signature")])
    sets = settle(first.withColumn("id", F.monotonically_increasing_id()))
    keys = sets.select("id", F.col("text_key").alias("key"))
    texts = docs.select(text_key().alias("key"), "text")

    def texts_of(wanted: DataFrame) -> DataFrame:
        return marked(texts, wanted).filter("marked").groupBy("key").agg(F.first("text").alias("text"))

    def confirm(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(keys.select(F.col("id").alias(end), F.col("key").alias(f"key_{end}")), end)
        pairs = settle(pairs.select("a", "b", "key_a", "key_b"))
        found = texts_of(pairs.select(F.explode(F.array("key_a", "key_b")).alias("key")))
        left = pairs.join(found.select(F.col("key").alias("key_a"), F.col("text").alias("ta")), "key_a")
        both = left.join(found.select(F.col("key").alias("key_b"), F.col("text").alias("tb")), "key_b")
        return both.filter(confirmed(percent)("ta", "tb")).select("a", "b")

    regions = shared_regions(sets).repartition("region", "block").sortWithinPartitions("region", "block")
    rows = settle(regions.mapInArrow(centred(least_agreement(percent)), "region long, id long, centre long, likely boolean, open boolean"))
    # The centres of one region's blocks are compared with one of them.
    centres = rows.groupBy("region").agg(F.min("centre").alias("a"), F.collect_set("centre").alias("b")).select("a", F.explode("b").alias("b")).filter("a != b")
    pairs = rows.filter("likely").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).unionByName(centres).distinct()
    groups = settle(connected_components(confirm(pairs)))

    grouped = rows.filter("open").join(groups.withColumnRenamed("node", "id"), "id", "left").select("region", "id", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    rest = settle(grouped.join(several, "region", "left_semi").join(sets.select("id", "n_shingles", F.col("text_key").alias("key")), "id"))
    if not rest.isEmpty():
        full = texts_of(rest).select("key", shingle_set("text").alias("set")).join(rest.select("id", "key").distinct(), "key").select("id", "set")
        links = remaining_links(rest.drop("key"), full, percent)
        groups = settle(connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))))
    return sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select("set_key", "doc_id", F.coalesce("component", "id").alias("group"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for each row.

    Links hold between sets with 100 * intersection >= percent * union. Of rows with the same doc_id each
    counts. Rows without doc_id count too; a group of such rows alone has no component_id.
    """
    described = settle(docs.select("doc_id", text_key().alias("text_key"), describe("text").alias("d")).select("doc_id", "text_key", "d.*"))
    sets = settle(linked_sets(docs, described, percent))
    least = sets.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_set = sets.select("set_key", "group").join(least, "group").select("set_key", "component_id", F.lit(True).alias("grouped"))
    found = described.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with its own columns: that with the smallest doc_id.

    Ids may be missing or repeat; of rows equal in id and text one stays. Rows without words all stay.
    Texts move between tasks only for the few rows that bit tables can't settle.
    """
    row_key = F.concat(F.coalesce(text_key(), F.lit("-")), F.to_json(F.struct("doc_id")))
    described = settle(docs.select("doc_id", text_key().alias("text_key"), row_key.alias("key"), describe("text").alias("d")).select("doc_id", "text_key", "key", "d.*"))
    sets = linked_sets(docs, described, percent).select("set_key", "group")
    rows = described.filter("set_key IS NOT NULL").groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("set_key").alias("set_key"), F.count("*").alias("copies"))
    rows = settle(rows.join(sets, "set_key").select("key", "doc_id", "copies", "group"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")).select("first.key", F.lit(True).alias("stays"))
    judged = settle(rows.join(first, "key", "left").select("key", "copies", F.coalesce("stays", F.lit(False)).alias("stays")))
    # Rows that the first table doesn't mark stay. Of the others, the second marks all that may stay after all.
    special = judged.filter("NOT stays OR copies > 1").select("key", "stays")
    unsure = marked(described.select("key").distinct(), special).filter("marked").join(special.filter("NOT stays"), "key", "left_anti")
    told = marked(docs.select(row_key.alias("key"), whole_row(docs).alias("row")), special)
    some = marked(told.filter("marked").select("key", "row"), unsure, seed=1).filter("marked").join(special, "key", "left")
    once = some.filter("stays").groupBy("key").agg(F.first("row").alias("row"))
    return told.filter("NOT marked").select("row.*").unionByName(some.filter("stays IS NULL").select("row.*")).unionByName(once.select("row.*"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(read_documents(spark, folder)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
