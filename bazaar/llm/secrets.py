"""Secret scan with corpus-wide ownership counts.

Three fixed kinds are always reported: assignments to a credential name, access key ids and long hex
strings. Other long tokens that mix cases and digits are candidates: they are reported as `live` only if their value
occurs with a single owner and repository. A value that several owners copied is an example, not a
credential. Values leave the scan as hashes only.

Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import read_documents, settle, whole_row

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OTHER = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ["assign", "access", "hex", "live"]
SPAN = "struct<kind:int,start:int,end:int,value:string>"


def spans_in(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, hash of the value) of the fixed kinds and of candidates, which have kind 3."""
    found = [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(kind, m.start(), m.end(), m[0]) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    fixed = [(a, b) for _, a, b, _ in found]
    for m in OTHER.finditer(text):
        v = m[0]
        if re.search("[a-z]", v) and re.search("[A-Z]", v) and re.search("[0-9]", v) and not any(a < m.end() and m.start() < b for a, b in fixed):
            found.append((3, m.start(), m.end(), v))
    return sorted((k, a, b, hashlib.sha256(v.encode()).hexdigest()) for k, a, b, v in found)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """doc_id, row_key (of doc_id and text) and spans: array of kind, start, end, value and n_owners."""
    @F.pandas_udf(f"array<{SPAN}>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: spans_in(t or ""))

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col(owner).alias("owner"),
                       F.col(repository).alias("repository"), scan("text").alias("spans"))
    rows = settle(rows.withColumn("at", F.monotonically_increasing_id()))
    each = rows.select("at", "owner", "repository", F.explode("spans").alias("s")).select("at", "owner", "repository", "s.*")
    owners = each.select("value", "owner", "repository").distinct().groupBy("value").agg(F.count("*").alias("n_owners"))
    kept = each.join(owners, "value").filter("kind < 3 OR n_owners = 1")
    by_row = kept.groupBy("at").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "n_owners"))).alias("found"))
    return rows.drop("spans").join(by_row, "at", "left").select("doc_id", "row_key", F.coalesce("found", F.array()).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every reported span replaced by [SECRET]; all else stays."""
    @F.pandas_udf("string")
    def hide(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, found):
            out, last = [], 0
            for s in found:
                if s["start"] >= last:
                    out += [text[last:s["start"]], "[SECRET]"]
                last = max(last, s["end"])
            return "".join(out) + text[last:]
        return pd.Series([one(t, f) for t, f in zip(texts, spans)], dtype=object)

    found = find_secrets(docs).filter(F.size("spans") > 0).dropDuplicates(["row_key"]).select("row_key", F.col("spans").alias("found"))
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).join(found, "row_key", "left")
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(hide(F.coalesce("row.text", F.lit("")), F.coalesce("found", F.array())))
    return rows.select("row", text.alias("clean")).select(*[F.col("clean").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of what each document holds."""
    def written(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["n_owners"] == 1)).cast("long").alias("n_owner_specific"))
