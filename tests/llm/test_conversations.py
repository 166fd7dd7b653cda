"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from bazaar.llm.conversations import repair_conversations, repair_report, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string"
NOTHING = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def best_repair(turns):
    """The expected summary of one conversation's (turn, role, text), by trying edits from the cheapest on."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        fits = [i for i in "sua" if last + i in ("s", "u", "su", "ua", "au")]
        roles = [r for r in ("user", "assistant") if r[0] in fits]
        for role in roles:
            heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] else 0
                if role[:1] in fits:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for new in roles:
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, length):
    texts = ["Yes.", "No!", "Why?", "cut of", " \n", "", None, "Well. ", "Done.\t", "é…"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(length)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.") for _ in range(length)]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repairs_are_the_cheapest(spark, many_partitions):
    rng = random.Random(11)
    talks = {c: made_up(rng, rng.randrange(1, 12)) for c in range(60)} | {None: made_up(rng, 9), 100: made_up(rng, 700), 101: made_up(rng, 300)}
    rows = [(c, *t) for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    parts = repair_conversations(turns).filter("conv_id = 100").select("part").distinct().count()
    assert parts > 1  # the long conversation is shared by several tasks
    got = {r[0]: tuple(r[1:]) for r in repair_summary(turns).collect()}
    assert got == {c: best_repair(t) for c, t in talks.items()}


def test_equal_turns_by_the_thousand_are_deleted(spark):
    talk = [(1, "user", "Hello.")] * 3000 + [(2, "assistant", "Hi.")]
    got = tuple(repair_summary(spark.createDataFrame([(1, *t) for t in talk], SCHEMA)).first())[1:]
    assert got == best_repair(talk) and got[5] == 4 * 2999


def test_conversations_without_turns_and_extra_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x", "y")], SCHEMA + ", part string, code string")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")).collect()}
    assert got == {1: best_repair([(0, "user", "Hi.")]), 2: NOTHING, None: NOTHING}
    assert repair_summary(turns.filter("false")).count() == 0


def test_very_long_text(spark):
    text = "word " * 400_000 + "end."
    got = repair_summary(spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], SCHEMA)).first()
    assert got["audit"] == "KK" and got["repaired_sha256"] == hashlib.sha256(f"user:{text}\nassistant:{text}".encode()).hexdigest()
