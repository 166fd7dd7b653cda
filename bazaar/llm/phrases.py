"""Fixed phrases of each language: two to four words that stand together more often than apart.

A phrase is cut in two at every place; its score compares its count with the counts of the two parts, and
the lowest-scoring cut counts. Phrases grow from their beginnings by branch and bound. The counts of a
word pair bound the scores of every longer phrase that begins (or ends) with it, so only pairs whose bound
reaches a language's current floor are grown. The floor starts at the score of a high-ranking pair and is
lowered until as many phrases as asked for survive at or above it; nothing below it can then enter.

Which words and pairs may grow is told to the tasks by bit tables of a fixed size. A clash of bits only
means that more phrases are counted, and exact joins drop them afterwards.

Words are known by 64-bit numbers until the final phrases are spelled. Null texts are empty, a null
language is `und`, repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from bazaar.llm.documents import read_documents, settle
from bazaar.llm.keys import IN_WORD, hashes_of, mix

WORDS = ["a", "b", "c", "d"]
LONGEST = len(WORDS)
FOLD = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
TABLE_BITS = 26
BLOCK = 1 << 24


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, folded text) in blocks that end between two pieces; pieces are ended by line feeds."""
    waiting: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            data = text.as_py().encode().translate(FOLD)
            at = 0
            while len(data) - at > BLOCK and (end := data.find(b"\n", at + BLOCK)) >= 0:
                yield lang.as_py(), data[at:end]
                at = end
            waiting.setdefault(lang.as_py(), []).append(data[at:])
            held += len(data) - at
            if held > BLOCK:
                yield from ((k, b"\n".join(v)) for k, v in waiting.items())
                waiting, held = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in waiting.items())


def numbered(lang: str, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number within its language, its piece, and where it starts."""
    own = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = IN_WORD[raw]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    piece = np.searchsorted(np.flatnonzero(raw == 10), starts)
    return np.maximum(mix(hashes_of(data) + own), np.uint64(1)), piece, starts


def key_of(words: list[np.ndarray]) -> np.ndarray:
    """One number for a phrase; words numbered 0 are absent."""
    key = words[0]
    for w in words[1:]:
        key = np.where(w == 0, key, mix(key * np.uint64(0x9E3779B97F4A7C15) + w))
    return key


@F.pandas_udf(IntegerType())
def spot(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series((key_of([x.to_numpy().view(np.uint64) for x in (a, b, c, d)]) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase, in a table of 8 MB however many phrases there are."""
    place = phrases.select(spot(*WORDS).alias("p"))
    rows = place.groupBy(F.shiftright("p", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, p & 63)")).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = (key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def tallied(words: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases and how often each occurs."""
    _, first, n = np.unique(key_of(words), return_index=True, return_counts=True)
    return [w[first] for w in words], n


def phrase_table(words: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    words = words + [np.zeros(len(n), dtype=np.uint64)] * (LONGEST - len(words))
    return pa.record_batch([*[pa.array(w.view(np.int64)) for w in words], pa.array(n.astype(np.int64))], names=[*WORDS, "n"])


PHRASES = ", ".join(f"{w} long" for w in WORDS) + ", n long"


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, a, n) for each word; the row with a = 0 counts all words of the language."""
    def count(batches):
        for lang, data in blocks(batches):
            words, _, _ = numbered(lang, data)
            (found,), n = tallied([words])
            found, n = np.append(found, np.uint64(0)), np.append(n, len(words))
            yield pa.record_batch([pa.array([lang] * len(n)), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "a", "n"])

    return docs.mapInArrow(count, "lang string, a long, n long").groupBy("lang", "a").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts of word pairs whose two words are marked as frequent."""
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for lang, data in blocks(batches):
            words, piece, _ = numbered(lang, data)
            ok = marked(table.value, words)
            at = np.flatnonzero(ok[:-1] & ok[1:] & (piece[:-1] == piece[1:]))
            yield phrase_table(*tallied([words[at], words[at + 1]]))

    return docs.mapInArrow(count, PHRASES).groupBy(*WORDS).agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, heads: np.ndarray, tails: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Counts of phrases of three and four words that a marked pair begins or ends, as far as scores need them.

    Heads are pairs that can begin a phrase at or above the floor, tails can end one. Of four words, those
    are counted that can reach the floor themselves or that contain three words that can.
    """
    tables = docs.sparkSession.sparkContext.broadcast((heads, tails, frequent))

    def count(batches):
        for lang, data in blocks(batches):
            words, piece, _ = numbered(lang, data)
            if len(words) < 3:
                continue
            pair = key_of([words[:-1], words[1:]])
            head, tail, often = (marked(t, pair) for t in tables.value)
            often &= piece[:-1] == piece[1:]
            three = often[:-1] & often[1:]
            at = np.flatnonzero(three & (head[:-1] | tail[1:]))
            yield phrase_table(*tallied([words[at + i] for i in range(3)]))
            reach = head[:-1] & tail[1:]
            at = np.flatnonzero(three[:-1] & three[1:] & (reach[:-1] | reach[1:] | head[:-2] & tail[2:]))
            yield phrase_table(*tallied([words[at + i] for i in range(4)]))

    return docs.mapInArrow(count, PHRASES).groupBy(*WORDS).agg(F.sum("n").alias("n"))


def part(first: int, last: int) -> Column:
    """The words from first up to last of a phrase, as a phrase of its own."""
    return F.struct(*[(F.col(WORDS[first + i]) if first + i < last else F.lit(0).cast("long")).alias(w) for i, w in enumerate(WORDS)])


def ratio(together: Column, apart: Column) -> Column:
    """floor(2,000,000 * together / apart), exact for any counts."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * together.cast("decimal(19,0)"), apart)


def scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds l, r and score of the lowest-scoring cut; sizes holds the counts of all parts."""
    size = F.when(F.col("c") == 0, 2).when(F.col("d") == 0, 3).otherwise(4)
    cuts = F.array(*[F.when(size > k, F.struct(
        F.lit(k).alias("k"), part(0, k).alias("left"),
        F.when(size == 2, part(k, 2)).when(size == 3, part(k, 3)).otherwise(part(k, 4)).alias("right"))) for k in range(1, LONGEST)])
    cut = phrases.select(*WORDS, "n", F.explode(F.filter(cuts, lambda x: x.isNotNull())).alias("cut")).select(*WORDS, "n", "cut.*")
    known = sizes.select(F.struct(*WORDS).alias("part"), F.col("n").alias("of"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select(F.col("part").alias(side), F.col("of").alias(name)), side)
    least = F.min(F.struct(ratio(F.col("n"), F.col("l").cast("decimal(19,0)") + F.col("r")).alias("score"), "k", "l", "r"))
    return cut.groupBy(*WORDS, "n").agg(least.alias("least")).select(*WORDS, "n", "least.l", "least.r", "least.score")


def absorbed(longer: DataFrame) -> DataFrame:
    """The most frequent phrase, one word longer, that contains each phrase.

    A phrase two words longer adds nothing: the one between the two is at least as frequent.
    """
    inner = F.when(F.col("d") == 0, F.array(part(0, 2), part(1, 3))).otherwise(F.array(part(0, 3), part(1, 4)))
    return longer.select(F.explode(inner).alias("p"), "n").groupBy("p").agg(F.max("n").alias("within")).select("p.*", "within")


def spelled(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The text of each phrase."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(phrases))

    def spell(batches):
        for lang, data in blocks(batches):
            words, piece, starts = numbered(lang, data)
            for size in range(2, LONGEST + 1):
                last = len(words) - size + 1
                if last < 1:
                    break
                run = [words[i:last + i] for i in range(size)]
                at = np.flatnonzero(marked(table.value, key_of(run)) & (piece[:last] == piece[size - 1:]))
                _, first = np.unique(key_of([w[at] for w in run]), return_index=True)
                at = at[first]
                yield pa.record_batch([*phrase_table([w[at] for w in run], at).columns[:-1], pa.array(texts(data, starts, at, size), pa.string())], names=[*WORDS, "phrase"])

    found = docs.mapInArrow(spell, PHRASES.replace("n long", "phrase string"))
    return phrases.join(found.groupBy(*WORDS).agg(F.min("phrase").alias("phrase")), WORDS)


def texts(data: bytes, starts: np.ndarray, at: np.ndarray, size: int) -> list[str]:
    """The words from each place on, joined by single spaces."""
    out = []
    for i in at.tolist():
        end = starts[i + size] if i + size < len(starts) else len(data)
        out.append(b" ".join(data[starts[i]:end].split()[:size]).decode())
    return out


def top_phrases(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """lang, rank, phrase, a (its count), l and r (counts of its parts), n (words of the language) and score.

    A phrase needs `least` occurrences. It is left out if a longer one contains it in at least 80 % of them.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = settle(count_words(docs).filter((F.col("n") >= least) | (F.col("a") == 0)))
    totals = words.filter("a = 0").select("lang", F.col("n").alias("total"))
    absent = [F.lit(0).cast("long").alias(w) for w in WORDS[1:]]
    words = words.filter("a != 0").select("lang", "a", *absent, "n")
    pairs = settle(count_pairs(docs, bit_table(words)).filter(F.col("n") >= least))
    pairs = settle(scored(pairs, words.drop("lang")).join(words.select("lang", "a"), "a"))
    frequent = bit_table(pairs)
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    done, depth = None, 2 * top
    langs = totals.select("lang")
    while True:
        floors = pairs.select("lang", "score", F.row_number().over(order).alias("place")).filter(F.col("place") <= depth)
        floors = floors.groupBy("lang").agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("floor"))
        grown = settle(pairs.join(floors, "lang").join(langs, "lang", "left_semi"))
        reach = lambda side: bit_table(grown.filter(ratio(F.col("n"), F.col(side).cast("decimal(19,0)") + F.col("n")) >= F.col("floor")))
        some = docs.join(langs, "lang", "left_semi")
        longer = settle(count_longer(some, reach("l"), reach("r"), frequent).filter(F.col("n") >= least))
        sizes = words.drop("lang").unionByName(pairs.select(*WORDS, "n")).unionByName(longer.filter("d = 0"))
        rated = scored(longer, sizes).join(words.select("lang", "a"), "a").join(floors, "lang")
        rated = grown.unionByName(rated).filter("score >= floor").join(absorbed(longer), WORDS, "left")
        whole = F.col("within").isNull() | (F.col("within").cast("decimal(22,0)") * 5 < F.col("n").cast("decimal(22,0)") * 4)
        rated = settle(rated.filter(whole).drop("within"))
        settled = floors.join(rated.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
        short = settled.filter((F.col("floor") > 0) & (F.coalesce("kept", F.lit(0)) < top)).select("lang")
        short = settle(short.join(langs, "lang", "left_semi"))
        ready = rated.join(short, "lang", "left_anti")
        done = ready if done is None else done.unionByName(ready)
        if short.isEmpty():
            break
        langs, depth = short, 4 * depth
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    best = settle(done.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top).drop("place", "floor"))
    last = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = spelled(docs, best).withColumn("rank", F.row_number().over(last).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_phrases(read_documents(spark, folder))
