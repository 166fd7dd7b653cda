"""Removal of long word sequences that occur more than once in the collection.

Every document is cut into non-overlapping reference blocks, and every rolling window of a block's
length is looked up among them. As a sequence of 35 words holds a whole 18-word block wherever it
occurs, all repeats are found this way. Places near a hit are extended to full sequences, and those
that really occur twice merge into maximal repeats, of which every word is removed.

Documents are dealt into groups; groups and key ranges exchange sorted keys in packed form, and a
document's text is shuffled once. Null texts have no words. Ids may be null or repeated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import read_documents
from bazaar.llm.keys import PACKED, by_bucket, in_chunks, packed_table, unpacked, window_keys, word_keys

MANY, ALIGNED = np.uint64(1), np.uint64(2)
FLAGS = np.uint64(3)


def _texts(table: pa.Table) -> list[str | None]:
    return table.column("row").combine_chunks().field("text").to_pylist() if table.num_rows else []


def _distinct(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Each key once, its lowest bits telling whether it occurs several times and whether it is a block."""
    if not len(keys):
        return keys
    keys, where, count = np.unique(keys & ~FLAGS, return_inverse=True, return_counts=True)
    aligned = np.zeros(len(keys), dtype=np.uint64)
    aligned[where[flags]] = ALIGNED
    return keys | aligned | (count > 1).astype(np.uint64)


def repeated_keys(table: pa.Table) -> pa.Table:
    """Of one key range: the keys that occur twice or more and once at least as a block, back to their groups."""
    groups = unpacked(table)
    every = np.concatenate([k for _, k in groups])
    keys, where = np.unique(every & ~FLAGS, return_inverse=True)
    times = np.bincount(where, weights=1.0 + (every & MANY).astype(float))
    block = np.bincount(where, weights=(every & ALIGNED).astype(float)) > 0
    found = keys[(times > 1) & block]
    return packed_table([(0, chunk, np.intersect1d(k & ~FLAGS, found, assume_unique=True)) for chunk, k in groups])


def _among(keys: np.ndarray, table: pa.Table) -> np.ndarray:
    found = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *(k for _, k in unpacked(table))]))
    if not len(found):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(found, keys & ~FLAGS), len(found) - 1)
    return found[at] == keys & ~FLAGS


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Columns row (the document), n_words, n_removed, kept_sha256 and kept: the words left, null if all stay."""
    block = (length + 1) // 2
    grouped, chunks = in_chunks(docs)
    buckets = chunks

    def probe(table: pa.Table) -> pa.Table:
        words, ends = word_keys(_texts(table))
        keys, at = window_keys(words, ends, block)
        keys = keys >> np.uint64(16) << np.uint64(16)  # 48 bits suffice to find candidates
        starts = np.repeat(ends[:-1], np.diff(ends))
        return by_bucket(table.column("chunk")[0].as_py(), _distinct(keys, (at - starts[at]) % block == 0), buckets)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return packed_table([])
        words, ends = word_keys(_texts(table))
        keys, at = window_keys(words, ends, block)
        near = np.zeros(len(words) + 1, dtype=np.int64)
        near[at + 1] = _among(keys >> np.uint64(16) << np.uint64(16), hits)
        near = np.cumsum(near)
        keys, at = window_keys(words, ends, length)
        keys = keys[near[at + length - block + 1] > near[at]]
        return by_bucket(table.column("chunk")[0].as_py(), _distinct(keys, np.ones(len(keys), dtype=bool)), buckets)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = _texts(table)
        words, ends = word_keys(texts)
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        if repeats.num_rows:
            keys, at = window_keys(words, ends, length)
            at = at[_among(keys, repeats)]
            gone[at] += 1
            gone[at + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        out = []
        for text, a, b in zip(texts, ends[:-1], ends[1:]):
            left, removed = (text or "").encode().split(), int(gone[a:b].sum())
            if removed:
                left = [w for w, g in zip(left, gone[a:b].tolist()) if not g]
            joined = b" ".join(left)
            out.append((int(b - a), removed, hashlib.sha256(joined).hexdigest(), joined.decode() if removed else None))
        columns = list(zip(*out)) or [[]] * 4
        kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string(), "kept": pa.string()}
        return pa.table({"row": table.column("row")} | {name: pa.array(c, t) for c, (name, t) in zip(columns, kinds.items())})

    probes = grouped.groupBy("chunk").applyInArrow(probe, PACKED)
    hits = probes.groupBy("bucket").applyInArrow(repeated_keys, PACKED)
    windows = grouped.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, PACKED)
    repeats = windows.groupBy("bucket").applyInArrow(repeated_keys, PACKED)
    result = f"row {grouped.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, kept string"
    return grouped.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(remove, result)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated sequences taken out of their texts; others keep their text as it is."""
    rows = remove_repeats(docs)
    return rows.select(*[F.coalesce("kept", "row.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_documents(spark, folder).select("doc_id", "text")).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
