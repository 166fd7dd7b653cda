"""Rate limits per client: which logged requests exceed them.

A window opens at a client's first hit, and the next one at the first hit at least one window length later.
Where a window opens thus depends on all windows before it. To share that walk among many tasks, a client's
time is cut into blocks of several window lengths. Each block is summed up as a map: for every time at which
the window open on entry may end, the window that is open when the block ends. These maps are small, as only
hits in a block's first window length can matter, and one pass over them tells each block the window it
begins with. Then all blocks are counted at once. A busy client takes the same way as any other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.folds import sorted_groups
from bazaar.sources.requests import distinct_requests

RATE_RULES = [
    # rule, path predicate kind, path, limit, window seconds
    ("all", "any", None, 1000, 900),
    ("login", "exact", "/api/auth/login", 20, 900),
    ("disputes", "exact", "/api/disputes", 5, 3600),
    ("reviews", "exact", "/api/reviews", 10, 3600),
    ("redeem", "exact", "/api/rewards/redeem", 10, 3600),
    ("chat", "prefix", "/api/chat/", 60, 60),
]
KEYS = ["client", "rule"]
WINDOWS_PER_BLOCK = 64


def rule_hits(requests: DataFrame, rules=RATE_RULES) -> DataFrame:
    """One row per (request, rule it counts toward), with the rule's limit and window length."""
    entries = []
    for rule, how, path, limit, secs in rules:
        if how == "any":
            cond = F.lit(True)
        elif how == "exact":
            cond = F.col("path") == path
        else:
            cond = F.col("path").startswith(path)
        entries.append(F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(limit).alias("limit"), F.lit(secs).alias("secs"))))
    hits = requests.select(
        "request_id", "client", "received_at", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("r")
    )
    return hits.select("request_id", "client", "received_at", "r.rule", "r.limit", "r.secs")


def counted(times: list[int], span: int, start: int | None, hits: int) -> Iterator[tuple[int, int]]:
    """(window start, number in the window) for hits in order, going on from the window that is open."""
    for t in times:
        if start is None or t - start >= span:
            start, hits = t, 0
        hits += 1
        yield start, hits


def windows_after(times: np.ndarray, span: int, begin: int) -> tuple[list[int], list[int], list[int]]:
    """(hit, last window's start, its hits) for each hit that may be the block's first to open a window."""
    following = np.searchsorted(times, times + span).tolist()
    last = [0] * len(times)
    for i in range(len(times) - 1, -1, -1):
        last[i] = i if following[i] == len(times) else last[following[i]]
    first = np.unique(times, return_index=True)[1]
    first = first[:np.searchsorted(times[first], begin + span) + 1].tolist()
    # Of several hits that lead to the same last window, the latest stands for all.
    first = [i for i, later in zip(first, [*first[1:], None]) if later is None or last[i] != last[later]]
    return [int(times[i]) for i in first], [int(times[last[i]]) for i in first], [len(times) - last[i] for i in first]


def rate_limit_breaches(api_requests: DataFrame, rules=RATE_RULES, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Hits beyond a per-client limit, with their window's start and their number in it.

    rules: (name, "any" | "exact" | "prefix", path, limit, window seconds).
    """
    hits = rule_hits(distinct_requests(api_requests, ["request_id", "client", "received_at", "path"]), rules)
    # Who never sent more than the limit can't exceed it.
    busy = hits.groupBy(*KEYS, "limit").agg(F.count("*").alias("n")).filter(F.col("n") > F.col("limit")).select(*KEYS)
    span = F.col("secs").cast("long") * 1_000_000
    hits = hits.join(busy, KEYS, "left_semi").select("request_id", *KEYS, F.unix_micros("received_at").alias("at"), "limit", span.alias("span"))
    hits = hits.withColumn("begin", F.col("at") - F.pmod("at", F.col("span") * windows_per_block))
    block = [*KEYS, "begin"]

    def sum_up(key, rows):
        yield (*key, rows["span"][0], len(rows["at"]), *windows_after(np.array(rows["at"]), rows["span"][0], key[2]))

    maps = sorted_groups(hits.select(*block, "at", "span"), block, ["at"], sum_up,
                         "client string, rule string, begin long, span long, n long, opens array<long>, start array<long>, hits array<long>")

    def chain(key, rows):
        start, number = None, 0
        for begin, span, n, opens, starts, numbers in zip(*[rows[c] for c in ("begin", "span", "n", "opens", "start", "hits")]):
            yield (*key, begin, start, number)
            at = 0 if start is None else bisect_left(opens, start + span)
            start, number = (starts[at], numbers[at]) if at < len(opens) else (start, number + n)

    entries = sorted_groups(maps, KEYS, ["begin"], chain, "client string, rule string, begin long, start long, hits long")

    def flag(key, rows):
        windows = counted(rows["at"], rows["span"][0], rows["start"][0], rows["hits"][0])
        for request, at, limit, (start, number) in zip(rows["request_id"], rows["at"], rows["limit"], windows):
            if number > limit:
                yield request, key[1], key[0], at, start, number

    flagged = sorted_groups(hits.join(entries, block), block, ["at", "request_id"], flag,
                            "request_id long, rule string, client string, at long, start long, hit_no int")
    return flagged.select("request_id", "rule", "client", F.timestamp_micros("at").alias("received_at"),
                          F.timestamp_micros("start").alias("window_start"), "hit_no")
