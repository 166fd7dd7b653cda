"""Toxicity scores that see through disguised spelling.

Words written with look-alike signs, repeated letters or letters set apart are restored by a noisy
channel: the letters that each run of signs may stand for, and the word breaks between letters set apart,
form a lattice, and Viterbi decoding picks the likeliest path under a letter model. Restored and plain words are then held against terms (words and
word beginnings) whose share of toxic documents among labelled ones is surely high. The evidence of
distinct terms is combined as independent causes. A text without any such term, an empty or a null
one included, scores 0.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import in_fold, marked, read_documents, settle

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
EDGES = ".,;:!?\"'()[]{}#*$%&|<>"
SIGNS = re.escape("".join(c for c in LOOKALIKES if not c.isdigit()))
DISGUISED = re.compile(rf"(?<!\S)(?=\S{{0,39}}[^\W\d_])(?=\S{{0,39}}(?:[0-9{SIGNS}]|([^\W\d_])\1\1))\S{{3,40}}(?!\S)")
SPACED = re.compile(rf"(?<!\S)[^\W_{SIGNS}](?:[ .\-_][\w{SIGNS}]){{2,}}[ .\-_]\w(?![^\s.,;:!?])")
RUNS = re.compile(r"(.)\1*", re.S)


class LetterModel:
    """Log-probabilities of a letter after two others, a space standing for a word's edge."""

    def __init__(self, triples: dict[str, int]):
        """triples: how often three signs follow each other in plain words with two spaces before and one behind."""
        counts: list[dict[str, int]] = [{}, {}, {}, {}]
        for triple, n in triples.items():
            for size in range(1, 4):
                part = triple[-size:]
                counts[size][part] = counts[size].get(part, 0) + n
        before: list[dict[str, int]] = [{"": sum(counts[1].values())}, {}, {}]
        for size in (2, 3):
            for part, n in counts[size].items():
                before[size - 1][part[:-1]] = before[size - 1].get(part[:-1], 0) + n
        self.counts, self.before, self.known = counts, before, {}

    def log(self, last: str, sign: str) -> float:
        """Longer contexts weigh more, the better they are known."""
        found = self.known.get(last + sign)
        if found is None:
            p = 1e-6
            for size in range(1, 4):
                context = last[3 - size:]
                n = self.before[size - 1].get(context, 0)
                p = (self.counts[size].get(context + sign, 0) + 5 * p) / (n + 5)
            found = self.known[last + sign] = math.log(p)
        return found

    @lru_cache(maxsize=50_000)
    def restore(self, word: str, spaced: bool = False) -> tuple[str, ...]:
        """The likeliest words behind a disguised spelling.

        A run of one sign stands for one or two letters. Letters set apart may be several words.
        """
        best = {"  ": (0.0, "")}
        for run in RUNS.finditer(word.lower()):
            sign = run[0][0]
            letters = [(c, -1.0) for c in LOOKALIKES.get(sign, "")] or ([(sign, 0.0)] if sign.isalpha() else [])
            ways = [(c * n, cost) for c, cost in letters for n in range(1, 1 + min(2, len(run[0])))]
            ways += [(way + " ", cost - 1.0) for way, cost in ways] if spaced else []
            if not ways:  # a mere separator
                continue
            found: dict[str, tuple[float, str]] = {}
            for last, (total, path) in best.items():
                for way, cost in ways:
                    score, end = total + cost, last
                    for c in way:
                        score, end = score + self.log(end, c), end[1] + c
                    end = "  " if end[1] == " " else end
                    if end not in found or score > found[end][0]:
                        found[end] = score, path + way
            best = found
        return tuple(max((total + (self.log(last, " ") if last != "  " else 0.0), path) for last, (total, path) in best.items())[1].split())


def words_of(text: str, letters: LetterModel) -> set[str]:
    """Distinct lower-case words without punctuation, with the restored forms of disguised ones."""
    words = {w.strip(EDGES) for w in set(text.lower().split())}
    for m in DISGUISED.finditer(text):
        words.update(letters.restore(m[0].lstrip(".,;:?\"'()[]{}").rstrip(".,;:!?\"'()[]{}")))
    for m in SPACED.finditer(text):
        words.update(letters.restore(re.sub(r"[ .\-_]", "", m[0]), True))
    return words


def terms(words) -> set[str]:
    """Words, and beginnings of four and five letters marked by a hyphen."""
    return {t for w in words if w for t in (w, w[:4] + "-", w[:5] + "-")}


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (text, toxic) of all labelled documents. Only their texts move between tasks, and once."""
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("key"), "toxic").distinct()
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("text_key"))
    ids = marked(texts.select(F.col("doc_id").alias("key"), "text_key"), known).filter("marked")
    wanted = settle(ids.join(known, "key").select(F.col("text_key").alias("key"), "toxic").distinct())
    found = marked(texts.select(F.col("text_key").alias("key"), "text"), wanted).filter("marked").groupBy("key").agg(F.first("text").alias("text"))
    return settle(found.join(wanted, "key").select("text", "toxic"))


def fit_terms(labelled: DataFrame, min_docs: int = 5, sure: float = 0.6) -> dict[str, float]:
    """The share of toxic texts for each term whose share surely lies above `sure` (Wilson bound).

    labelled: text and toxic (0 or 1).
    """
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(EDGES))))
    start = lambda w, n: F.concat(F.substring(w, 1, n), F.lit("-"))
    forms = F.array_distinct(F.flatten(F.transform(F.array_remove(words, ""), lambda w: F.array(w, start(w, 4), start(w, 5)))))
    counts = labelled.select("toxic", F.explode(forms).alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).filter(F.col("k") >= min_docs)
    z = 2.0
    p = F.col("k") / F.col("n")
    low = (p + z * z / (2 * F.col("n")) - z * F.sqrt(p * (1 - p) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))) / (1 + z * z / F.col("n"))
    return {r["term"]: r["share"] for r in counts.filter(low >= sure).select("term", ((F.col("k") + 0.5) / (F.col("n") + 1)).alias("share")).collect()}


def letter_model(texts: DataFrame) -> LetterModel:
    """Letters of all plain words of the texts."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("w")).filter(F.col("w").rlike(r"^\p{L}{1,30}$")).groupBy("w").count()
    padded = F.concat(F.lit("  "), "w", F.lit(" "))
    triples = F.transform(F.sequence(F.lit(1), F.length("w") + 1), lambda i: F.substring(padded, i, F.lit(3)))
    return LetterModel({r["t"]: r["n"] for r in words.select(F.explode(triples).alias("t"), "count").groupBy("t").agg(F.sum("count").alias("n")).collect()})


def scorer(shares: dict[str, float], letters: LetterModel):
    found = set(shares)

    def score(texts: pd.Series) -> pd.Series:
        def one(text):
            hits = terms(words_of(text, letters)) & found if isinstance(text, str) else ()
            # A word and its beginnings are one piece of evidence: the surest counts.
            causes: dict[str, float] = {}
            for t in hits:
                causes[t[:4]] = max(causes.get(t[:4], 0.0), shares[t])
            return 1.0 - float(np.prod([1.0 - p for p in causes.values()]))
        return texts.map(one).astype("float64")
    return score


def toxicity_report(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, learned from all labelled ones outside the held-out fold."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labelled = labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~in_fold(3, 1)))
    score = F.pandas_udf(scorer(fit_terms(labelled), letter_model(labelled)), "double")
    return docs.select("doc_id", in_fold(3, 1).alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
