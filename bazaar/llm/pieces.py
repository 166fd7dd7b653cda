"""Varied subword segmentation with a SentencePiece BPE vocabulary.

Words are built up from characters by the vocabulary's merges, best first. Each candidate merge is
skipped with some probability, decided by a keyed hash of the seed, the document and the word's place
in it, so one seed gives the same pieces on every run, another seed other ones, and a frequent word is
cut in many ways over the corpus. Decoding gives back the exact text, whatever was skipped; characters
that the vocabulary lacks, and the mark it uses for spaces, are written as bytes.

A null text has no pieces and decodes to null.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import read_documents
from bazaar.llm.keys import mix

SPACE = "▁"
MARK = ""
SHORT = 32
LOW = np.array([(1 << n) - 1 for n in range(SHORT + 1)], dtype=np.uint64)
NONE = (1 << 20) - 1
#: Characters segmented at a time.
TOGETHER = 4_000_000
UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCoder:
    def __init__(self, model: bytes, seed: int = 0, dropout: float = 0.1):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.rank = {pieces[i]: -vocabulary.get_score(i) for i in plain}
        # Every way in which two symbols, pieces or single characters, make up a piece.
        self.symbols = dict(self.ids)
        for piece in self.ids:
            for sign in piece:
                self.symbols.setdefault(sign, len(pieces) + len(self.symbols))
        splits = ((self.symbols.get(p[:i]), self.symbols.get(p[i:]), n) for p, n in self.ids.items() for i in range(1, len(p)))
        pairs = np.array(sorted((a << 20 | b, i) for a, b, i in splits if a is not None and b is not None) + [(1 << 62, 0)])
        # Pieces by rank; a pair is known by the place of what it merges to.
        self.by_rank = np.array(sorted(plain, key=lambda i: self.rank[pieces[i]]))
        place = np.zeros(len(pieces), dtype=np.int32)
        place[self.by_rank] = np.arange(len(plain))
        self.pair_keys, self.pair_places = np.ascontiguousarray(pairs[:, 0]), place[pairs[:, 1]]
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.seed, self.dropout = seed, round(dropout * 256)
        self.sign_symbols = np.full(0x110000, NONE)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.sign_symbols[ord(symbol)] = i

    def skips(self, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Random bits for each word, from its document's number and its place there: which of its candidate merges are skipped.

        They are joined by `and` and `or`, so that each is set as often as the dropout says.
        """
        key = mix(places.astype(np.uint64) + mix(docs.view(np.uint64) + np.uint64(self.seed)))
        bits = np.zeros(len(key), dtype=np.uint64)
        for i in range(8):
            drawn = mix(key * np.uint64(2 * i + 0x9E3779B97F4A7C15))
            bits = drawn | bits if self.dropout >> i & 1 else drawn & bits
        return bits if self.dropout < 256 else ~bits

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what two neighbours merge to, or NONE."""
        key = left << 20 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_places[at], np.int32(NONE))

    def _merge(self, text: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the characters of words of one length, a merge of each per step, best and leftmost pair first.

        The candidates use the word's bits in turn, over and over. Returns the symbols and which of them are left.
        """
        n, size = text.shape
        rows, turn = np.arange(n), 0
        text = np.column_stack([text, np.full(n, NONE)])  # the last column stands for the end
        after, before = np.tile(np.arange(1, size + 2), (n, 1)), np.tile(np.arange(-1, size), (n, 1))
        rank = self._pairs(text[:, :-1], text[:, 1:])
        left = np.ones((n, size), dtype=bool)
        while len(rows):
            i = rank[rows].argmin(axis=1)
            best = rank[rows, i]
            open_ = best != NONE
            rows, i, best, turn = rows[open_], i[open_], best[open_], turn + 1
            skip = bits[rows] >> np.uint64(turn % size) & np.uint64(1) == 1
            rank[rows[skip], i[skip]] = NONE
            r, i, best = rows[~skip], i[~skip], best[~skip]
            gone = after[r, i]
            text[r, i], left[r, gone], rank[r, gone] = self.by_rank[best], False, NONE
            behind = after[r, gone]
            after[r, i], before[r, behind] = behind, i
            rank[r, i] = self._pairs(text[r, i], text[r, behind])
            inner = before[r, i] >= 0
            r, i = r[inner], i[inner]
            front = before[r, i]
            rank[r, front] = self._pairs(text[r, front], text[r, i])
        return text[:, :size], left

    def _as_bytes(self, piece: str) -> list[int]:
        """Ids for what the vocabulary lacks."""
        return [self.bytes[b] for b in piece.encode()]

    def _merged_long(self, part: str, skipped: int, size: int) -> list[str]:
        """The same for one word with a heap, whose work hardly grows with the length."""
        n, text, rank, turn = len(part), list(part), self.rank, 0
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        agenda = [(rank[merged], a, merged) for a, merged in enumerate(map(add, part, part[1:])) if merged in rank]
        heapq.heapify(agenda)
        while agenda:
            _, a, merged = heapq.heappop(agenda)
            b = after[a]
            if not text[a] or b == n or text[a] + text[b] != merged:
                continue
            turn += 1
            if skipped >> turn % size & 1:
                continue
            text[a], text[b], after[a] = merged, "", after[b]
            c = after[a]
            if c < n:
                before[c] = a
                if (longer := merged + text[c]) in rank:
                    heapq.heappush(agenda, (rank[longer], a, longer))
            c = before[a]
            if c >= 0 and (longer := text[c] + merged) in rank:
                heapq.heappush(agenda, (rank[longer], c, longer))
        return [piece for piece in text if piece]

    def encode_all(self, texts: list[str], docs: list[int]) -> list[np.ndarray]:
        """The ids of each text. The numbers in docs tell documents apart, so that a word is cut differently in each.

        Equal words with the same merges skipped are segmented once.
        """
        known: dict[str, int] = {}
        words = []
        for text in texts:
            units = []
            for at, part in enumerate(text.split(SPACE)):  # the mark itself can't stand for itself
                units += ([MARK] if at else []) + UNITS.findall(("" if at else SPACE) + part.replace(" ", SPACE))
            words.append(np.array([known.setdefault(u, len(known)) for u in units], dtype=np.int64))
        size = np.array([len(w) for w in known] or [0])
        start = np.cumsum(size) - size
        signs = np.frombuffer("".join(known).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        word, lengths = np.concatenate(words), [len(w) for w in words]
        skipped = self.skips(np.repeat(np.array(docs), lengths), np.concatenate([np.arange(n) for n in lengths]))
        each, which = np.unique(word.astype(np.uint64) << np.uint64(32) | skipped & LOW[np.minimum(size[word], SHORT)], return_inverse=True)
        word, skipped = (each >> np.uint64(32)).astype(np.int64), each & LOW[SHORT]

        found, rows, counts = [], [], []
        for n in np.unique(size[word]).tolist():
            alike = np.flatnonzero(size[word] == n)
            if 0 < n <= SHORT:
                for some in np.array_split(alike, 1 + len(alike) // 20_000):
                    own = signs[start[word[some]][:, None] + np.arange(n)]
                    merged, left = self._merge(self.sign_symbols[own], skipped[some])
                    spell = (left & (merged >= len(self.written))).any(axis=1)
                    found.append(merged[~spell][left[~spell]])
                    rows.append(some[~spell])
                    counts.append(left[~spell].sum(axis=1))
                    for row, symbols, chars, there in zip(some[spell].tolist(), merged[spell].tolist(), own[spell].tolist(), left[spell].tolist()):
                        ids = [i for symbol, sign, ok in zip(symbols, chars, there) if ok for i in ([symbol] if symbol < len(self.written) else self._as_bytes(chr(sign)))]
                        found.append(np.array(ids))
                        rows.append(np.array([row]))
                        counts.append(np.array([len(ids)]))
            else:
                for row in alike.tolist():
                    a = start[word[row]]
                    unit = signs[a:a + n].tobytes().decode("utf-32-le", "surrogatepass")
                    pieces = self._merged_long(unit, int(skipped[row]), SHORT) if n else [SPACE]
                    ids = [i for piece in pieces for i in ([self.ids[piece]] if n and piece in self.ids else self._as_bytes(piece))]
                    found.append(np.array(ids))
                    rows.append(np.array([row]))
                    counts.append(np.array([len(ids)]))
        count = np.zeros(len(word), dtype=np.int64)
        first = count.copy()
        if rows:
            row, each = np.concatenate(rows), np.concatenate(counts)
            count[row], first[row] = each, np.cumsum(each) - each
        pieces = np.concatenate(found or [np.zeros(0)]).astype(np.int32)
        out, at = [], 0
        for own in words:
            w = which[at:at + len(own)]
            at += len(own)
            ends = np.cumsum(count[w])
            out.append(pieces[np.repeat(first[w] - ends + count[w], count[w]) + np.arange(ends[-1] if len(w) else 0)])
        return out

    def encode(self, text: str, doc: int = 0) -> np.ndarray:
        return self.encode_all([text], [doc])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def coder(model: bytes, seed: int, dropout: float) -> PieceCoder:
    return PieceCoder(model, seed, dropout)


def segment(docs: DataFrame, model_file: str | None = None, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """doc_id, ids and lossless: whether decoding gave back the text. The file defaults to piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def encode(batches):
        c = coder(model, seed, dropout)
        for batch in batches:
            texts, numbers = batch.column(1), batch.column(2).to_pylist()
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(ends // TOGETHER)) + 1).tolist(), batch.num_rows]
            for a, z in zip(cuts, cuts[1:]):
                some = texts[a:z].to_pylist()
                ids = c.encode_all([t or "" for t in some], numbers[a:z])
                ids = [i if t is not None else i[:0] for i, t in zip(ids, some)]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *ids])), mask=pa.array([t is None for t in some], pa.bool_()))
                lossless = [t is None or c.decode(i) == t for t, i in zip(some, ids)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:z], lists, pa.array(lossless, pa.bool_())], names=["doc_id", "ids", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(encode, f"doc_id {kind}, ids array<int>, lossless boolean")


def segmentation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document."""
    return segment(read_documents(spark, folder)).select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "lossless", "ids")
