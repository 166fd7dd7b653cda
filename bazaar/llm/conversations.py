"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty or alternates user and assistant, perhaps after one system message. Turns can
be kept (K), given another role (R), deleted (D), and empty ones inserted (I). Of all cheapest repairs, the
one whose edits come first in ASCII order is chosen.

The edits follow from the cost that each state of the conversation leaves to its end. These costs are worked
out backwards and stored only at every root-of-n-th turn; the turns between are worked out again on the way
forward. Turns lie sorted over all partitions, so a conversation of any length is shared by many tasks: each
sums up what its part costs from state to state, and the few parts at partition borders are chained.
Only a conversation's fingerprint is taken in one task, as a stream.

Null roles and texts count as one space. Turns are ordered by number, nulls first, then by role and text;
equal rows are counted instead of moved. A null conversation id is a conversation of its own, and an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.documents import settle

# States of a conversation: empty, after the system message, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
CHANGE, DELETE = 3, 4
BLANKS = " \t\n\v\f\r"

Costs = tuple[float, ...]


def with_inserts(costs: list[float]) -> Costs:
    for _ in range(2):
        costs = [min(c, CHANGE + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = with_inserts([0, inf, inf, 0])


def edits_from(state: int, turn: str, after: Costs) -> Iterator[tuple[float, str, int]]:
    """(cost to the end, edit, next state) for a turn: `-` if it must go, else its role's initial, then ~ if truncated."""
    yield DELETE + after[state], "D", state
    if turn != "-":
        more = CHANGE if turn.endswith("~") else 0
        kept = AFTER.get((state, turn[:1]))
        if kept is not None:
            yield more + after[kept], "K", kept
        yield CHANGE + more + after[NEXT[state]], "R", NEXT[state]


@lru_cache(100_000)
def before(turn: str, after: Costs) -> tuple[Costs, float]:
    """What each state costs before this turn: above the cheapest state, and that state's own cost."""
    costs = with_inserts([min(c for c, _, _ in edits_from(state, turn, after)) for state in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(100_000)
def step(state: int, turn: str, after: Costs) -> tuple[str, int]:
    """The first tight edits in ASCII order, up to the one that uses the turn."""
    costs, least = before(turn, after)
    edits = ""
    while True:
        tight = [(edit, to) for cost, edit, to in edits_from(state, turn, after) if cost == costs[state] + least]
        if costs[state] == CHANGE + costs[NEXT[state]]:
            tight.append(("I", NEXT[state]))
        edit, state = min(tight)
        edits += edit
        if edit != "I":
            return edits, state


def backwards(turns: list[str], after: Costs) -> tuple[Costs, float]:
    total = 0
    for turn in reversed(turns):
        after, least = before(turn, after)
        total += least
    return after, total


def walk(turns: list[str], state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """(edits, state after them) for each turn; keeps about as many costs at a time as the root of their number."""
    size = isqrt(len(turns)) + 1
    stored = []
    for at in range((len(turns) - 1) // size * size, -1, -size):
        stored.append((at, after))
        after, _ = backwards(turns[at:at + size], after)
    while stored:
        at, after = stored.pop()
        block, behind = turns[at:at + size], []
        for turn in reversed(block):
            behind.append(after)
            after, _ = before(turn, after)
        for turn in block:
            edits, state = step(state, turn, behind.pop())
            yield edits, state


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, pa.Table]]:
    """(conversation, partition, its rows there) of sorted rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        for conv, run in groupby(batch.column("conv_id").to_pylist()):
            part = batch.slice(at, sum(1 for _ in run))
            at += part.num_rows
            if held and held[0].column("conv_id")[0].as_py() != conv:
                yield held[0].column("conv_id")[0].as_py(), held[0].column("part")[0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield held[0].column("conv_id")[0].as_py(), held[0].column("part")[0].as_py(), pa.Table.from_batches(held)


def judged(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and the fault of the first copy."""
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text")).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("same", F.md5(F.to_json(F.struct("conv_id", "role", "text"), {"ignoreNullFields": "false"}).cast("binary")))
    first = rows.groupBy("same").agg(F.min(F.struct("turn")).alias("first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(~F.col("first.turn").eqNullSafe(F.col("turn")), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.join(first, "same").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def border_states(rows: DataFrame) -> tuple[dict, dict]:
    """For conversations that lie in several partitions: the costs after each part but the last, and the state before each but the first.

    The driver gets at most two short rows from each partition.
    """
    def sum_up(batches):
        found = []
        for conv, part, table in conversations(batches):
            found[1:] = [(conv, part, table.column("code"))]
        for conv, part, codes in found:
            costs = []
            for to in range(4):
                column, least = backwards(codes.to_pylist(), with_inserts([0 if s == to else inf for s in range(4)]))
                costs.append([float(c + least) for c in column])
            yield pa.record_batch([pa.array([x]) for x in (conv, part)] + [pa.array([costs], pa.list_(pa.list_(pa.float64())))], schema=pa.schema(
                [("conv_id", pa.int64()), ("part", pa.int32()), ("costs", pa.list_(pa.list_(pa.float64())))]))

    parts = defaultdict(dict)
    for r in rows.mapInArrow(sum_up, "conv_id long, part int, costs array<array<double>>").collect():
        parts[r["conv_id"]][r["part"]] = r["costs"]
    after, following = {}, {}
    for conv, own in parts.items():
        costs, order = END, sorted(own)
        for part, later in reversed([*zip(order, order[1:])]):
            costs = [min(own[later][to][state] + costs[to] for to in range(4)) for state in range(4)]
            costs = tuple(c - min(costs) for c in costs)
            after[conv, part], following[conv, part] = costs, later

    def pass_through(batches):
        for conv, part, table in conversations(batches):
            if (conv, part) in after:
                turns = table.column("code").to_pylist()
                last = []
                for state in range(4):
                    for _, state in walk(turns, state, after[conv, part]):
                        pass
                    last.append(state)
                yield pa.record_batch([pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array([last], pa.list_(pa.int32()))], names=["conv_id", "part", "to"])

    start = {}
    if after:
        for r in sorted(rows.mapInArrow(pass_through, "conv_id long, part int, to array<int>").collect(), key=lambda r: r["part"]):
            at = r["conv_id"], r["part"]
            start[r["conv_id"], following[at]] = r["to"][start.get(at, EMPTY)]
    return after, start


REPAIRED = "conv_id long, part int, place long, turn long, role string, copies long, fault string, edits string, lines string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of each distinct turn (conv_id, turn, role, text), and the lines `role:text` that they leave.

    Rows are in order by part and place. Edits holds the inserts before a turn, its own edit, one D for each
    further copy, and the inserts that end the conversation; lines is null if nothing is left.
    """
    order = ["conv_id", "turn", "role"]
    start = F.when(F.col("role").substr(1, 1).isin("s", "u", "a"), F.col("role").substr(1, 1)).otherwise("?")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.concat(start, F.lit("~"))).otherwise(start)
    rows = judged(turns).repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    rows = settle(rows.select("*", code.alias("code"), F.spark_partition_id().alias("part")))
    rest, states = border_states(rows.select("conv_id", "part", "code"))

    def edit(batches):
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("copies", pa.int64()), ("fault", pa.string()), ("edits", pa.string()), ("lines", pa.string())])
        out, place, held = [], 0, 0
        for conv, part, table in conversations(batches):
            after, state = rest.get((conv, part), END), states.get((conv, part), EMPTY)
            columns = [table.column(c) for c in ("turn", "role", "text", "copies", "fault")]
            left = table.num_rows
            for (edits, to), row in zip(walk(table.column("code").to_pylist(), state, after), zip(*columns)):
                turn, role, text, copies, fault = (x.as_py() for x in row)
                left -= 1
                lines = []
                for e in edits:
                    if e != "D":
                        initial = role if e == "K" else ROLE[NEXT[state]]
                        state = AFTER[state, initial[0]]
                        lines.append(f"{initial}:{text if e != 'I' else ''}")
                edits += "D" * (copies - 1)
                if left == 0 and (conv, part) not in rest and state == USER:
                    edits, state = edits + "I", ASSISTANT
                    lines.append("assistant:")
                place += 1
                held += len(text)
                out.append((conv, part, place, turn, role, copies, fault, edits, "\n".join(lines) if lines else None))
                if len(out) == 10_000 or held > 1 << 24:
                    yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*out), schema)], schema=schema)
                    out, held = [], 0
        if out:
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*out), schema)], schema=schema)

    return rows.select("conv_id", "part", "turn", "role", "text", "copies", "fault", "code").mapInArrow(edit, REPAIRED)


class Summary:
    """Running figures of one conversation."""

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self):
        self.faults = defaultdict(int)
        self.turns, self.first, self.last = 0, None, None
        self.illegal, self.initial, self.mended = 0, None, 0
        self.audit, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, turn, role, copies, fault, edits, lines):
        self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.illegal += copies - 1
        self.initial = role[:1]
        self.mended += fault == "truncated" and edits.lstrip("I")[0] != "D"
        self.audit.append(edits)
        if lines is not None:
            self.digest.update((b"\n" if self.begun else b"") + lines.encode())
            self.begun = True

    def values(self) -> list:
        audit = "".join(self.audit)
        cost = DELETE * audit.count("D") + CHANGE * (audit.count("I") + audit.count("R") + self.mended)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, cost, audit, self.digest.hexdigest()]


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, pairs of roles that can't follow each other, cost, edits and a fingerprint of the repaired text."""
    fields = ["conv_id", "turn", "role", "copies", "fault", "edits", "lines"]

    def fold(batches):
        types = [pa.int64()] * 7 + [pa.string()] * 2
        conv, own, out = None, None, []
        make = lambda: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", *Summary.names])
        for batch in batches:
            for at, *row in zip(*[batch.column(f).to_pylist() for f in fields]):
                if own is None or at != conv:
                    if own:
                        out.append([conv, *own.values()])
                    conv, own = at, Summary()
                own.add(*row)
            if len(out) > 10_000:
                yield make()
                out = []
        if own:
            out.append([conv, *own.values()])
            yield make()

    rows = repair_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return rows.select(*fields).mapInArrow(fold, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """repair_summary for every conversation in ids (conv_id), also those without turns."""
    known, found = ids.select("conv_id").distinct().alias("i"), repair_summary(turns).alias("r")
    missing = {name: F.lit(0).cast("long") for name in Summary.names[:6]} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    joined = known.join(found, F.col("i.conv_id").eqNullSafe(F.col("r.conv_id")), "left")
    return joined.select("i.conv_id", *[F.coalesce(f"r.{name}", default).alias(name) for name, default in missing.items()])
