"""Hash keys of word sequences, and their compact exchange between groups of documents and key ranges."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.documents import whole_row

PACKED = "bucket int, chunk int, n int, data binary"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def in_chunks(docs: DataFrame, chars: int = 8_000_000) -> tuple[DataFrame, int]:
    """Columns `chunk` and `row`: documents dealt by hash into groups of about so many characters; and the number of groups."""
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = int(total // chars + 1)
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"), whole_row(docs).alias("row")), chunks


IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
LETTERS = mix(np.arange(1000, 1256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * IN_WORD


def place_factors(place: np.ndarray) -> np.ndarray:
    return mix((place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


PLACES = place_factors(np.arange(256))
SPACE = re.compile(rb"[ \t-\r]")


def hashes_of(text: bytes, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash for each word: the sum of its bytes' numbers, each times a factor for its place."""
    parts, at = [np.zeros(0, dtype=np.uint64)], 0
    while at < len(text):
        space = SPACE.search(text, at + block)
        end = space.start() if space else len(text)
        data = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
        at = end
        inside = IN_WORD[data]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts):
            lengths = np.diff(starts, append=len(data))
            place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
            factors = PLACES[place] if lengths.max() <= len(PLACES) else place_factors(place)
            parts.append(mix(np.add.reduceat(LETTERS[data[starts[0]:]] * factors, starts - starts[0])))
    return np.concatenate(parts)


def word_keys(texts: list[str | None], ignore_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each word of the texts in turn, and where each text starts and ends.

    ignore_case holds for A-Z only.
    """
    parts, ends = [np.zeros(0, dtype=np.uint64)], [0]
    for text in texts:
        data = (text or "").encode()
        parts.append(hashes_of(data.lower() if ignore_case else data))
        ends.append(ends[-1] + len(parts[-1]))
    return np.concatenate(parts), np.array(ends)


def window_keys(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of so many words that lie within one text, and their places."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    last = np.repeat(ends[1:], np.diff(ends))[:n]
    at = np.flatnonzero(np.arange(n) + length <= last)
    return mix(keys[at]), at


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unpack(n: int, data: bytes) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def packed_table(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    rows = [(b, c, len(k), pack(k)) for b, c, k in rows if len(k)]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.binary()))], names=["bucket", "chunk", "n", "data"])


def ranges(keys: np.ndarray, buckets: int) -> list[tuple[int, int]]:
    """Where equal ranges of the key space start and end among sorted keys."""
    step = (1 << 64) // buckets + 1
    cuts = np.searchsorted(keys, np.array([i * step for i in range(1, buckets)], dtype=np.uint64)).tolist()
    return list(zip([0, *cuts], [*cuts, len(keys)]))


def by_bucket(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Sorted keys cut into equal ranges of the key space."""
    return packed_table([(b, chunk, keys[a:z]) for b, (a, z) in enumerate(ranges(keys, buckets))])


def unpacked(table: pa.Table) -> list[tuple[int, np.ndarray]]:
    return [(r["chunk"], unpack(r["n"], r["data"])) for r in table.select(["chunk", "n", "data"]).to_pylist()]
