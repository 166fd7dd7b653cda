"""Quality rules with cutoffs that are proven, on labelled documents, to reject few good ones.

Each rule rejects a document when one of its measures lies above a cutoff. Cutoffs are tried from
loose to tight on the good labelled documents of each stratum (a band of document lengths). A cutoff
is admitted while an exact binomial test shows, for it and for all looser ones, that it rejects less
than the allowed share of good documents. The tests of one rule run in a fixed order and need no
correction among themselves; the error level is divided by the number of rules and strata. Among the
admitted cutoffs the one that tells bad from good documents best is used, the loosest if several do.
A stratum with too few labels to prove anything gets no cutoff, so only the fixed rules apply there.

Everything runs as DataFrame expressions. A null text counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.documents import marked, read_documents, settle, whole_row

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Each measure's cutoffs, from loose to tight: a document above the cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "capitals_per_char": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_words": [0.28, 0.25, 0.2, 0.15, 0.1, 0.05],
    "duplicate_lines": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1],
}
#: Strata: documents with fewer words than the first bound, than the second, and so on.
LENGTH_BANDS = [100, 300, 1000]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a costly expression once and use it several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_in_repeated_windows(words: Column, length: int = WINDOW) -> Column:
    """How many words lie in windows of so many words that occur twice or more in the array."""
    def covered(keys: Column) -> Column:
        by_key = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        starts = _let(by_key, lambda rows: F.transform(
            F.filter(rows, lambda row, i: F.coalesce(F.get(rows, i + 1)["key"] == row["key"], F.lit(False))
                     | F.coalesce(F.get(rows, i - 1)["key"] == row["key"], F.lit(False))),
            lambda row: row["at"]))
        return F.aggregate(
            F.array_sort(starts), F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(length), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"])

    def count(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(1), F.size(w) - (length - 1)), lambda i: F.xxhash64(F.slice(w, i, length)))
        return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(0))

    # Bound once: an expression that makes the array would otherwise run again for every window.
    return _let(words, lambda w: F.when(F.size(w) > length, count(w)).otherwise(0)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `row` (the whole input row) and `m` (its measures)."""
    rows = docs.select(whole_row(docs).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.select("row", "text", F.array_remove(F.split("text", SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("row", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda all_: F.struct(F.size(all_).alias("n"), (F.size(all_) - F.size(F.array_distinct(all_))).alias("dup"))).alias("lines"),
        words_in_repeated_windows(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
    ).alias("c"))
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    band = F.lit(0)
    for bound in LENGTH_BANDS:
        band = band + (F.col("c.n_words") >= bound).cast("int")
    return rows.select("row", F.struct(
        "c.n_words", "c.word_chars", "c.n_symbols", F.col("c.lines.dup").cast("long").alias("n_dup_lines"), "c.n_repeat_words",
        band.alias("band"),
        per("c.n_symbols", "c.n_words").alias("symbols_per_word"),
        per("c.capitals", "c.word_chars").alias("capitals_per_char"),
        per("c.n_repeat_words", "c.n_words").alias("repeated_words"),
        per("c.lines.dup", "c.lines.n").alias("duplicate_lines"),
    ).alias("m"))


def base_failed(m: str = "m") -> Column:
    """Too short, or more than three tenths of the words in repeated windows."""
    return (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most k successes in n independent trials of probability p, summed in logarithms."""
    start = n * math.log1p(-p)
    odds = math.log(p) - math.log1p(-p)
    total = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(start.alias("term"), start.alias("total")),
        lambda acc, i: _let(acc["term"] + F.log((n - i + 1) / i) + odds, lambda term: F.struct(
            term.alias("term"),
            (F.greatest(term, acc["total"]) + F.log1p(F.exp(-F.abs(term - acc["total"])))).alias("total"))),
        lambda acc: acc["total"])
    return F.exp(total)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> dict[tuple[int, str], float]:
    """The cutoff of each (stratum, rule) that has a proven one.

    measured: columns doc_id and m; labels: doc_id and quality (1 good, 0 bad). The result holds at
    most one number per band and rule, whatever the size of the tables.
    """
    labelled = measured.filter(~base_failed()).join(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    levels = labelled.select("quality", "m.band", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(len(cuts)).alias("n_cuts"),
                 sum(((F.col(f"m.{rule}") > cut).cast("int") for cut in cuts), F.lit(0)).alias("level"))
        for rule, cuts in CUTOFFS.items()])).alias("r")).select("quality", "band", "r.*")
    counted = levels.groupBy("band", "rule", "n_cuts", "level").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
    # A document above `level` cutoffs is rejected by the `level` tightest ones.
    by_cut = counted.select("*", F.explode(F.sequence(F.lit(1), F.col("n_cuts"))).alias("cut"))
    hit = F.col("cut") > F.col("n_cuts") - F.col("level")
    tests = by_cut.groupBy("band", "rule", "cut").agg(
        F.sum("good").alias("n"), F.sum(F.when(hit, F.col("good")).otherwise(0)).alias("k"), F.sum(F.when(hit, F.col("bad")).otherwise(0)).alias("caught"))
    level = error / (len(CUTOFFS) * (len(LENGTH_BANDS) + 1))
    proven = F.when(F.col("k") < F.col("n") * max_false_rejection, at_most(F.col("k"), F.col("n"), max_false_rejection) <= level).otherwise(False)
    tests = tests.select("*", proven.alias("proven"))
    looser = tests.select("band", "rule", F.col("cut").alias("failed"), "proven").filter("NOT proven").groupBy("band", "rule").agg(F.min("failed").alias("failed"))
    best = (tests.join(looser, ["band", "rule"], "left").filter("(failed IS NULL OR cut < failed) AND caught > k")
            .groupBy("band", "rule").agg(F.max_by("cut", F.struct(F.col("caught") - F.col("k"), -F.col("cut"))).alias("cut")))
    return {(r["band"], r["rule"]): CUTOFFS[r["rule"]][r["cut"] - 1] for r in best.collect()}


def accepted(cutoffs: dict[tuple[int, str], float], m: str = "m") -> Column:
    """True for documents that pass the fixed rules and every proven cutoff of their stratum."""
    verdict = ~base_failed(m)
    for (band, rule), cut in sorted(cutoffs.items()):
        verdict = verdict & ~((F.col(f"{m}.band") == band) & (F.col(f"{m}.{rule}") > cut))
    return verdict


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns. Cutoffs are fitted on those that labels cover.

    A document without text or with too few words goes, and repeated rows are judged alike.
    """
    key = F.col("doc_id").cast("string").alias("key")
    # A bit table finds the labelled documents, so that measures are joined with labels instead of texts.
    covered = marked(docs.select("doc_id", "text", key), labels.select(key)).filter("marked")
    cutoffs = fit_cutoffs(measure(covered.select("doc_id", "text")).select("row.doc_id", "m"), labels)
    return measure(docs).filter(accepted(cutoffs)).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    measured = settle(measure(docs).select("row.doc_id", "m"))
    cutoffs = fit_cutoffs(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed().alias("base_failed"), accepted(cutoffs).alias("kept"))
