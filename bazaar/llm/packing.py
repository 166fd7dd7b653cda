"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces, with any shorter piece first. The plan is
made from the histogram of piece lengths alone, which has at most one entry per length, by linear
grouping: large lengths are put in groups of equal cardinality and rounded up to the group's largest,
configurations of rounded sizes are chosen to fill a sequence best, the real lengths take the
places of the rounded ones, and small pieces then go where they fit best. Pieces of one length are
interchangeable, so a piece finds its place by its rank within its length, in parallel.

Null texts count as empty: one piece with the end token alone.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.documents import read_documents, settle

END = 2
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_level_encoder(definition: bytes):
    """The byte-level BPE of a tokenizer.json, whose ids are its merge ranks."""
    import tiktoken

    model = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # written as themselves; other bytes follow from U+0100 on
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, definition: bytes) -> np.ndarray:
    """The ids of one text. The fast encoder gives up on white space of a million characters; the tokenizer itself doesn't."""
    try:
        return byte_level_encoder(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32."""
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", definition), END).astype("<u4")
                ends = [*range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip([0, *ends], ends)):
                    out.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fill(size: np.ndarray, count: np.ndarray, free: int) -> list[int]:
    """The groups, each as often as used, whose sizes fill this room best. Sizes fall, and large ones are preferred."""
    reached, steps = 1, []  # bit n: some pieces fill n exactly
    for g in np.flatnonzero((count > 0) & (size <= free)).tolist():
        n, before = int(size[g]), reached
        steps.append((g, n, before))
        for k in range(1, min(int(count[g]), free // n) + 1):
            reached |= before << k * n
        reached &= (2 << free) - 1
        if reached >> free:
            break
    at, picked = reached.bit_length() - 1, []
    for g, n, before in reversed(steps):
        while not before >> at & 1:
            picked.append(g)
            at -= n
    return picked


def plan_sequences(histogram: dict[int, int], capacity: int = 1024, groups: int = 256) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, count, first sequence, offset): so many pieces of a length, each at that
    offset of its own sequence. Work and result depend on the number of lengths, not of pieces."""
    large = sorted((n for n in histogram if n > capacity // 8), reverse=True)
    used: dict[int, int] = dict.fromkeys(histogram, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    open_: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, count)
    next_sequence = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count

    share = max(1, -(-sum(histogram[n] for n in large) // groups))
    sizes: list[int] = []
    stock: list[list[list[int]]] = []  # per group: [length, count] from the longest on
    room = 0
    for n in large:
        left = histogram[n]
        while left:
            if not room:
                sizes.append(n)
                stock.append([])
                room = share
            take = min(left, room)
            stock[-1].append([n, take])
            left, room = left - take, room - take
    size = np.array(sizes, dtype=np.int64)
    count = np.array([sum(c for _, c in s) for s in stock], dtype=np.int64)
    while count.any():
        first = int(np.argmax(count > 0))
        count[first] -= 1
        free = capacity - size[first]
        picked = [first, *best_fill(size, count, int(free))]
        count[first] += 1
        uses = {g: picked.count(g) for g in picked}
        times = min(int(count[g]) // k for g, k in uses.items())
        for g, k in uses.items():
            count[g] -= k * times
        slots = []
        for g in picked:  # real lengths take the places of the rounded ones
            need, own = times, []
            while need:
                n, have = stock[g][0]
                take = min(need, have)
                own.append([n, take])
                need -= take
                stock[g][0][1] -= take
                if not stock[g][0][1]:
                    stock[g].pop(0)
            slots.append(own)
        while slots[0]:
            take, at = min(s[0][1] for s in slots), 0
            for s in slots:
                place(s[0][0], take, next_sequence, at)
                at += s[0][0]
                s[0][1] -= take
                if not s[0][1]:
                    s.pop(0)
            open_.setdefault(capacity - at, []).append((next_sequence, take))
            next_sequence += take
    for n in sorted((n for n in histogram if n <= capacity // 8), reverse=True):
        left = histogram[n]
        while left:
            free = min((r for r in open_ if r >= n), default=None)
            if free is None:
                free, new = capacity, -(-left // (capacity // n))
                open_[free] = [(next_sequence, new)]
                next_sequence += new
            sequence, have = open_[free].pop()
            take = min(left, have)
            if have > take:
                open_[free].append((sequence + take, have - take))
            if not open_[free]:
                del open_[free]
            place(n, take, sequence, capacity - free)
            open_.setdefault(free - n, []).append((sequence, take))
            left -= take
    return runs


def pack(pieces: DataFrame, capacity: int = 1024, salts: int = 64) -> DataFrame:
    """Add sequence_id and offset to materialised pieces. A full piece is a sequence by itself, numbered after the planned ones."""
    whole, pieces = pieces.filter(F.col("length") == capacity), pieces.filter(F.col("length") != capacity)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).collect()  # at most capacity * salts rows
    histogram: dict[int, int] = {}
    before = {}
    for r in sorted(counts, key=lambda r: (r["length"], r["salt"])):
        before[r["length"], r["salt"]] = histogram.get(r["length"], 0)
        histogram[r["length"]] = before[r["length"], r["salt"]] + r["n"]
    runs = np.array(sorted(plan_sequences(histogram, capacity)), dtype=np.int64).reshape(-1, 5)
    starts = np.zeros((capacity + 1, salts), dtype=np.int64)
    for (length, salt), n in before.items():
        starts[length, salt] = n

    def seat(frames):
        keys = (runs[:, 0] << 44) + runs[:, 1]
        for frame in frames:
            length = frame["length"].to_numpy()
            rank = starts[length, frame["salt"].to_numpy()] + frame["nth"].to_numpy() - 1
            run = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            frame["sequence_id"] = runs[run, 3] + rank - runs[run, 1]
            frame["offset"] = runs[run, 4]
            yield frame.drop(columns=["salt", "nth"])

    ranked = salted.withColumn("nth", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")).cast("long"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    seated = ranked.mapInPandas(seat, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    planned = int((runs[:, 3] + runs[:, 2]).max(initial=0))
    return seated.unionByName(whole.select("*", (F.monotonically_increasing_id() + planned).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence. The file defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(settle(token_pieces(docs, path)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_documents(spark, folder))
