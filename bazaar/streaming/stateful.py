"""Stateful streaming operators with per-key state in the state store.

Both keep a small state per key (`applyInPandasWithState`) and apply rows in
order of (event time, id).

- Rate limits hold hits back until the watermark has passed them, so that hits
  that arrive out of order are still counted in order. A timer releases them.
  Beside them the state has the open window and its hits, and it goes when the
  window is over; it stays bounded by the clients active within the horizon.
- Ticket redemption keeps the admitting scan per ticket, for as long as the
  ticket exists; the state grows with the tickets scanned, not with scans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bazaar.operators.ratelimit import RATE_RULES, counted, rule_hits

BREACH_SCHEMA = "request_id bigint, rule string, client string, received_at timestamp, window_start timestamp, hit_no int"
WINDOW_STATE = "start bigint, hits bigint, held_at array<bigint>, held_ids array<bigint>"


def rate_limit_stream(requests: DataFrame, watermark: str | None = "2 hours", rules=RATE_RULES) -> DataFrame:
    """Flag requests beyond a per-client limit, once the watermark has passed them.

    requests: a stream of distinct requests (request_id, client, received_at, path).
    Rows that arrive after the watermark has passed them can't be judged any more;
    `rows_too_late` counts them.
    """
    hits = rule_hits(requests, rules)
    if watermark is not None:  # else the input already carries a watermark on received_at
        hits = hits.withWatermark("received_at", watermark)
    columns = [c.split()[0] for c in BREACH_SCHEMA.split(", ")]
    limits = {rule: (limit, secs * 1_000_000) for rule, _, _, limit, secs in rules}

    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        client, rule = key
        limit, span = limits[rule]
        start, n, times, ids = state.get if state.exists else (None, 0, [], [])
        held = [*zip(times, ids)]
        for batch in batches if not state.hasTimedOut else ():
            held += zip(batch["at"].tolist(), batch["request_id"].tolist())
        held.sort()
        passed = state.getCurrentWatermarkMs() * 1000
        ready = bisect_right(held, (passed, float("inf")))
        out = []
        for (at, request), (start, n) in zip(held[:ready], counted([at for at, _ in held[:ready]], span, start, n)):
            if n > limit:
                out.append((request, rule, client, pd.Timestamp(at, unit="us"), pd.Timestamp(start, unit="us"), n))
        held = held[ready:]
        if held or start is not None and start + span > passed:
            state.update((start, n, [at for at, _ in held], [request for _, request in held]))
            state.setTimeoutTimestamp(-(-(held[0][0] if held else start + span) // 1000))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=columns)

    hits = hits.withColumn("at", F.unix_micros("received_at"))
    return hits.groupBy("client", "rule").applyInPandasWithState(
        decide, BREACH_SCHEMA, WINDOW_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def rows_too_late(query: StreamingQuery) -> int:
    """Rows that a query has dropped because the watermark had passed them, as far as its recent progress tells."""
    return sum(operator["numRowsDroppedByWatermark"] for report in query.recentProgress for operator in report["stateOperators"])


SCAN_SCHEMA = "request_id bigint, ticket_code string, outcome string, first_used_at timestamp"


def ticket_redemption_stream(scans: DataFrame, purchases: DataFrame, listings: DataFrame) -> DataFrame:
    """Admit each ticket at its first valid scan, keeping the admitting scan per ticket in state.

    scans: a stream of distinct scan requests (request_id, received_at, merchant_id, scanned).
    The state survives restarts in the checkpoint, so a restarted stream
    never admits a ticket twice. Unknown codes need no state.
    """
    from bazaar.operators.tickets import resolve_codes

    s = resolve_codes(scans, purchases).join(
        listings.select("event_id", F.col("merchant_id").alias("_owner")), "event_id", "left"
    ).withColumn("_valid", F.col("_issued") & F.coalesce(F.col("merchant_id") == F.col("_owner"), F.lit(False)))
    unknown = s.filter(~F.col("_issued")).select(
        "request_id", "ticket_code", F.lit("not_found").alias("outcome"),
        F.lit(None).cast("timestamp").alias("first_used_at"),
    )
    issued = s.filter("_issued").select("request_id", "received_at", "ticket_code", F.col("_valid").alias("valid"))
    columns = [c.split()[0] for c in SCAN_SCHEMA.split(", ")]

    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            yield pd.DataFrame([], columns=columns)
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(["received_at", "request_id"])
        first = state.get[0] if state.exists else None
        out = []
        for row in pdf.itertuples(index=False):
            if not row.valid:
                out.append((row.request_id, row.ticket_code, "wrong_vendor", first))
            elif first is None:
                first = pd.Timestamp(row.received_at).to_pydatetime()
                out.append((row.request_id, row.ticket_code, "admitted", first))
            else:
                out.append((row.request_id, row.ticket_code, "already_used", first))
        if first is not None:
            state.update((first,))
        yield pd.DataFrame(out, columns=columns)

    decided = issued.groupBy("ticket_code").applyInPandasWithState(
        decide, SCAN_SCHEMA, "first_used_at timestamp", "append", GroupStateTimeout.NoTimeout
    )
    return unknown.unionByName(decided)
