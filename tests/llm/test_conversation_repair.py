"""Repair of conversations, against a search through all edits. All turns here are made up."""

import heapq
import random
import re

from pyspark.sql import functions as F

from tidewater.llm import conversation_repair
from tidewater.llm.storage import Workspace


def plain(rows):
    """(blank, duplicate, truncated, illegal, cost, audit, turns) by a search of the cheapest, alphabetically first edits."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append(1 if not body else 2 if (role, text) in seen else 3 if body[-1] not in ".!?" else 0)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for name in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, initials + name[0], (*turns, (name, ""))))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, initials, turns))
            if fault in (0, 3):
                heapq.heappush(heap, (cost + fault, audit + "K", at + 1, initials + (role[:1] or "-"), (*turns, (role, text))))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (cost + fault + 3, audit + "R", at + 1, initials + name[0], (*turns, (name, text))))
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return tuple(faults.count(n) for n in (1, 2, 3)) + (illegal, cost, audit, list(turns))


def repaired(spark, conversations, monkeypatch=None):
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x")).repartition(5)
    edited, report = conversation_repair.repair(table, Workspace(spark, "test"))
    audits, turns = {}, {}
    for r in sorted(edited.collect(), key=lambda r: r.place):
        audits[r.conv_id] = audits.get(r.conv_id, "") + r.script.translate(conversation_repair.AUDIT)
    for r in sorted(conversation_repair.repaired_turns(edited).collect(), key=lambda r: (r.place, r.nth)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, audits[r.conv_id], turns.get(r.conv_id, [])) for r in report.collect()}


def made_up(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", " ", "", f"{rng.random()}!", "why? \n"]))
            for _ in range(n)]


def test_equals_the_search(spark):
    rng = random.Random(5)
    conversations = {i: made_up(rng, rng.randrange(1, 12)) for i in range(300)}
    assert repaired(spark, conversations) == {i: plain(turns) for i, turns in conversations.items()}


def test_long_conversations_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART", 7)
    rng = random.Random(6)
    conversations = {i: made_up(rng, 100) for i in range(8)}
    assert repaired(spark, conversations) == {i: plain(turns) for i, turns in conversations.items()}


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (None, None, "assistant", "a."), (2, None, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edited, report = conversation_repair.repair(table, Workspace(spark, "test"))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {1: (2, 1, 2, 0, 3, 15, ), None: (0, 0, 0, 0, 0, 3), 2: (0, 0, 0, 1, 0, 4)}
    assert edited.count() == 6
    edited, report = conversation_repair.repair(table.limit(0), Workspace(spark, "test"))
    assert edited.count() == report.count() == 0
