"""Log-probabilities of texts under a Katz backoff model of word pairs.

Counts of words and of word pairs are discounted by Good-Turing. The mass taken from the pairs that
begin with a word goes to the words never seen after it, in proportion to their own probability, with
a weight that makes the whole sum to one exactly; at least half an occurrence is always left for them.
Single words back off likewise to words never seen at all, whose number is estimated from the words
seen once and twice.

Count tables are partitioned by ranges of hash keys. Groups of documents send the sorted keys of their
words and pairs in packed form, once each, and get the totals back in the same order, so no row per
token is ever shuffled, and a frequent word costs one entry per group.

Text is lower-cased for A-Z; each text ends in an end token, which is also the context of its first
word. A null text counts as empty. Ids may be null or repeated: every row is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import in_fold, read_documents, settle
from bazaar.llm.keys import in_chunks, mix, pack, ranges, unpack, word_keys

END = np.uint64(1)
HIGHEST = 5
WORDS, PAIRS, CONTEXTS = 0, 1, 2
SENT = "kind int, bucket int, chunk int, n int, keys binary, amounts binary"
TOTALS = "kind int, bucket int, chunk int, n int, totals binary, summary array<long>"


class Tokens:
    """The tokens of a group of documents; `word` and `pair` place each among the sorted distinct keys."""

    def __init__(self, table: pa.Table):
        rows = table.column("row").combine_chunks()
        words, ends = word_keys(rows.field("text").to_pylist(), ignore_case=True)
        self.rows, self.ends = rows, ends + np.arange(len(ends))
        tokens = np.insert(words, ends[1:], END)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        # The token before a text's first one is the end of the text before it, as it should be.
        self.context = np.concatenate([[np.searchsorted(self.words, END)], self.word[:-1]])
        self.pairs, self.first, self.pair = np.unique(
            mix(self.words[self.context] * np.uint64(0x9E3779B97F4A7C15) + tokens), return_index=True, return_inverse=True)
        self.trains = np.repeat(~np.array(rows.field("held_out").to_pylist(), dtype=bool), np.diff(self.ends))


def squeeze(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed byte plane by byte plane."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def spread(n: int, data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def sent(kind: int, chunk: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> list[tuple]:
    """One row per key range; amounts has a row of eight-byte numbers for each key."""
    return [(kind, b, chunk, z - a, pack(keys[a:z]), squeeze(amounts[a:z].ravel())) for b, (a, z) in enumerate(ranges(keys, buckets)) if a < z]


def as_table(rows: list[tuple], names: list[str], last: pa.DataType) -> pa.Table:
    types = [pa.int32()] * 4 + [pa.binary()] * (len(names) - 5) + [last]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def sent_table(rows: list[tuple]) -> pa.Table:
    return as_table(rows, ["kind", "bucket", "chunk", "n", "keys", "amounts"], pa.binary())


def add_up(table: pa.Table) -> pa.Table:
    """Totals over all groups for one range of keys, sent back to each group in the order of its keys.

    Words and pairs: twice the count, plus one for the first group that has the key. The summary holds
    the sum of counts, the keys that have one, and how many occur once, twice and so on.
    """
    rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
    kind, bucket = rows[0]["kind"], rows[0]["bucket"]
    keys, first, where = np.unique(np.concatenate([unpack(r["n"], r["keys"]) for r in rows]), return_index=True, return_inverse=True)
    summary = None
    if kind == CONTEXTS:
        amounts = np.concatenate([spread(2 * r["n"], r["amounts"], np.float64).reshape(-1, 2) for r in rows])
        back = np.stack([np.bincount(where, weights=a) for a in amounts.T], axis=1)[where]
    else:
        counts = np.bincount(where, weights=np.concatenate([spread(r["n"], r["amounts"], np.int64) for r in rows])).astype(np.int64)
        summary = [int(counts.sum()), int((counts > 0).sum()), *(int((counts == r).sum()) for r in range(1, HIGHEST + 2))]
        back = 2 * counts[where]
        back[first] += 1
    cuts = np.cumsum([r["n"] for r in rows])[:-1]
    out = [(kind, bucket, r["chunk"], r["n"], squeeze(part.ravel()), None if i else summary) for i, (r, part) in enumerate(zip(rows, np.split(back, cuts)))]
    return as_table(out, ["kind", "bucket", "chunk", "n", "totals", "summary"], pa.list_(pa.int64()))


def received(table: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    if kind == CONTEXTS:
        return np.concatenate([spread(2 * r["n"], r["totals"], np.float64).reshape(-1, 2) for r in rows])
    return np.concatenate([spread(r["n"], r["totals"], np.int64) for r in rows])


def good_turing(times: list[int]) -> np.ndarray:
    """Discount factors of the counts 0 to HIGHEST. times: how many items occur once, twice and so on.

    Where small numbers leave no proper factor, half an occurrence is taken off.
    """
    n = [0, *times]
    cut = (HIGHEST + 1) * n[HIGHEST + 1] / n[1] if n[1] else 1.0
    out = [1.0]
    for r in range(1, HIGHEST + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        out.append(d if 0 < d < 1 else (r - 0.5) / r)
    return np.array(out)


@dataclass
class Backoff:
    """What the whole training text says: token count, distinct tokens and discounts."""

    total: int
    distinct: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    unknown: float  # probability of one word never seen

    @classmethod
    def fit(cls, words: list[int], pairs: list[int]) -> Backoff:
        total, distinct, *times = words
        factors = good_turing(times)
        freed = sum(r * (1 - factors[r]) * times[r - 1] for r in range(1, HIGHEST + 1)) / max(total, 1) if total else 1.0
        unseen = max(1.0, times[0] ** 2 / (2 * max(times[1], 1)))
        return cls(total, distinct, factors, good_turing(pairs[2:]), max(freed, 1e-12) / unseen)

    @staticmethod
    def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return counts * np.where(counts <= HIGHEST, factors[np.minimum(counts, HIGHEST)], 1.0)

    def word(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounted(counts, self.word_factors) / max(self.total, 1), self.unknown)

    def after(self, pair: np.ndarray, context: np.ndarray, kept: np.ndarray, covered: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Probability of a token after another. kept and covered: discounted counts, and probabilities as
        single words, summed over all tokens seen after that context."""
        context = np.maximum(context, 1)
        scale = np.minimum(1.0, (context - 0.5) / np.maximum(kept, 1e-12))
        weight = (1 - scale * kept / context) / np.maximum(1 - covered, 1e-12)
        return np.where(pair > 0, scale * self.discounted(pair, self.pair_factors) / context, weight * word)


def score_texts(docs: DataFrame) -> DataFrame:
    """docs: doc_id, held_out, text. The model learns from rows that are not held out."""
    grouped, buckets = in_chunks(docs.select("doc_id", "held_out", "text"))

    def count(table: pa.Table) -> pa.Table:
        t, chunk = Tokens(table), table.column("chunk")[0].as_py()
        times = lambda at, n: np.bincount(at[t.trains], minlength=n).astype(np.int64)
        return sent_table(sent(WORDS, chunk, t.words, times(t.word, len(t.words)), buckets) + sent(PAIRS, chunk, t.pairs, times(t.pair, len(t.pairs)), buckets))

    counts = settle(grouped.groupBy("chunk").applyInArrow(count, SENT).groupBy("kind", "bucket").applyInArrow(add_up, TOTALS))
    summary = {r["kind"]: r["s"] for r in counts.filter("summary IS NOT NULL").groupBy("kind").agg(
        F.array(*[F.sum(F.col("summary")[i]) for i in range(HIGHEST + 3)]).alias("s")).collect()}
    none = [0] * (HIGHEST + 3)
    model = Backoff.fit(summary.get(WORDS, none), summary.get(PAIRS, none))

    def contexts(table: pa.Table, totals: pa.Table) -> pa.Table:
        t, words, pairs = Tokens(table), received(totals, WORDS) >> 1, received(totals, PAIRS)
        mine = (pairs & 1 > 0) & (pairs > 1)  # each pair is added by one group alone
        at = t.first[mine]
        kept, covered = model.discounted(pairs[mine] >> 1, model.pair_factors), model.word(words[t.word[at]])
        sums = np.stack([np.bincount(t.context[at], weights=x, minlength=len(t.words)) for x in (kept, covered)], axis=1)
        return sent_table(sent(CONTEXTS, table.column("chunk")[0].as_py(), t.words, sums, buckets))

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        t, words, pairs, sums = Tokens(table), received(totals, WORDS) >> 1, received(totals, PAIRS) >> 1, received(totals, CONTEXTS)
        known = words[t.word]
        p = model.after(pairs[t.pair], words[t.context], *sums[t.context].T, model.word(known))
        per_text = lambda x: np.add.reduceat(x, t.ends[:-1])
        return pa.table({
            "doc_id": t.rows.field("doc_id"), "held_out": t.rows.field("held_out"), "n_tokens": np.diff(t.ends),
            "n_known": per_text((known > 0).astype(np.int64)), "train_tokens": np.full(len(t.rows), model.total),
            "base_score": per_text(np.log10((known + 1) / (model.total + model.distinct + 1))), "score": per_text(np.log10(p))})

    by_chunk = grouped.groupBy("chunk")
    sums = by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(contexts, SENT).groupBy("kind", "bucket").applyInArrow(add_up, TOTALS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(counts.unionByName(sums).groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score, learned from six sevenths of them."""
    return score_texts(read_documents(spark, folder).select("doc_id", in_fold(7, 2).alias("held_out"), "text"))
