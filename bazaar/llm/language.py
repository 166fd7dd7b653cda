"""Language identification by averaged embeddings of hashed character sequences and a linear softmax.

The classifier is trained by stochastic gradient descent on a bounded sample of labelled documents,
whose whole texts are reduced to counts per hash bucket before they leave their tasks.
A text's embedding is the mean over all its 3- and 4-byte sequences, so embeddings and output layer
fold into one table of class scores per hash bucket, and whole texts are scored by lookups. Scores
are calibrated on a held-back part of the sample; below `reject_below` a prediction counts as unsure.

A text that is null or has no letter is `und` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from bazaar.llm.documents import in_fold, read_documents

BUCKETS = 1 << 14
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # class scores of each hash bucket
    bias: np.ndarray
    scale: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.scale * (counts @ self.table[keys] / max(counts.sum(), 1) + self.bias))


def features_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets that the sequences of a whole text fall into, and how many fall into each."""
    data, total = text.lower().encode(), np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data), BLOCK):
        total += np.bincount(buckets_of(data[max(0, at - 3):at + BLOCK]), minlength=BUCKETS)
    keys = np.flatnonzero(total)
    return keys, total[keys]


def buckets_of(data: bytes) -> np.ndarray:
    b = np.frombuffer(b" " + data + b"  ", dtype=np.uint8).astype(np.uint32)
    three = b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35
    four = three[:-1] * 31 + b[3:] * 0x27D4EB2F
    return (np.concatenate([three, four]) >> 18).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(samples: list[tuple[tuple[np.ndarray, np.ndarray], str]], dims: int = 8, passes: int = 4, rate: float = 2.0, seed: int = 7) -> LanguageModel | None:
    """Fit on pairs of features and language; every fifth is held back for calibration. None without samples."""
    if not samples:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in samples})
    target = [languages.index(lang) for _, lang in samples]
    fit = [i for i in range(len(samples)) if i % 5] or [0]
    embed, out, bias = rng.normal(0, 0.1, (BUCKETS, dims)), np.zeros((dims, len(languages))), np.zeros(len(languages))
    for step in range(passes):
        for i in rng.permutation(fit):
            keys, counts = samples[i][0]
            weight = counts / counts.sum()
            mean = weight @ embed[keys]
            error = softmax(mean @ out + bias)
            error[target[i]] -= 1
            embed[keys] -= rate * np.outer(weight * len(keys) ** 0.5, out @ error)
            out -= rate / 4 * np.outer(mean, error)
            bias -= rate / 40 * error
    model = LanguageModel(languages, embed @ out, bias)
    held = [i for i in range(len(samples)) if i % 5 == 0]
    raw = [model.probabilities(*samples[i][0]) for i in held]
    loss = lambda s: -sum(np.log(max(softmax(s * np.log(p + 1e-12))[target[i]], 1e-12)) for i, p in zip(held, raw))
    model.scale = min((0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    right = [p.max() for i, p in ((i, model.probabilities(*samples[i][0])) for i in held) if p.argmax() == target[i]]
    model.reject_below = float(np.quantile(right, 0.01)) if right else 0.0
    return model


@F.pandas_udf(StructType().add("keys", BinaryType()).add("counts", BinaryType()))
def packed_features(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([[part.astype(np.int32).tobytes() for part in features_of(t)] for t in texts], columns=["keys", "counts"])


def labelled_sample(docs: DataFrame, per_language: int = 400, rows: int = 5_000) -> list[tuple[tuple[np.ndarray, np.ndarray], str]]:
    """Features and language of about so many labelled documents of each language, and of at most `rows` in all.

    A hash of id and text chooses them, so the same table gives the same sample.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    # Rows are chosen by language and draw alone. They are few, so texts needn't move to meet them.
    draws = labelled.groupBy("lang", "draw").count()
    sizes = draws.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = draws.join(sizes, "lang").filter(F.pmod("draw", F.lit(1_000_000)) * F.col("n") < 1_000_000 * per_language)
    chosen = chosen.select("lang", "draw").orderBy("draw", "lang").limit(rows)
    texts = labelled.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
    sample = texts.select("lang", "draw", packed_features("text").alias("f")).orderBy("draw", "lang").collect()
    return [((np.frombuffer(r["f"]["keys"], dtype=np.int32), np.frombuffer(r["f"]["counts"], dtype=np.int32)), r["lang"]) for r in sample]


def identify(text: pd.Series, model: LanguageModel | None) -> pd.DataFrame:
    rows = []
    for t in text:
        if not model or not isinstance(t, str) or not LETTER.search(t):
            rows.append(("und", 0.0, True))
            continue
        p = model.probabilities(*features_of(t))
        rows.append((model.languages[int(p.argmax())], float(p.max()), bool(p.max() < model.reject_below)))
    return pd.DataFrame(rows, columns=["lang_pred", "score", "unsure"])


def _predictor(model: LanguageModel | None):
    def predict(text: pd.Series) -> pd.DataFrame:
        return identify(text, model)
    return predict


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_documents(spark, folder)
    model = train(labelled_sample(docs.filter(~in_fold(3, 1))))
    predict = F.pandas_udf(_predictor(model), "lang_pred string, score double, unsure boolean")
    return docs.select("doc_id", in_fold(3, 1).alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
