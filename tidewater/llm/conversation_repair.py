"""Repair of conversations at least cost.

A sound conversation has at most one system turn, first, and then user and
assistant turns in alternation, ending with the assistant; or no turn at all. A
turn can be kept, given another role (user or assistant), or deleted, and an empty
turn can be inserted anywhere. Blank and repeated turns have to be deleted;
keeping a truncated one costs extra. Of the cheapest repairs, that is chosen whose
audit (the initials of its edits in order) comes first alphabetically.

What has been repaired so far is in one of four states, so a cost vector of four
numbers says all about the turns before a place, and another all about those
after it. The two vectors meet in the middle of a conversation, where the best
crossing is chosen; both halves are then solved alike. Only vectors are kept, so
memory doesn't grow with the square of anything, and conversations may be of any
length: long ones are cut into parts, whose crossings are chosen first and which
are then solved side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace
from tidewater.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What a repair ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# For each state, the turn that may be inserted (u, a) and the state after it.
NEXT = {NOTHING: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
NEVER = 1 << 60
# Scripts name what each turn becomes: u, a: an inserted turn; K: kept; U, A: given that role; D: deleted.
INSERTED, GIVEN = "ua", "UA"
AUDIT = str.maketrans("uaUA", "IIRR")
# Codes of turns: s, u, a or x (another role) if sound; in capitals if truncated; 0 to 3 if to be deleted.
ROLES = "suax"
SOUND, CUT, DOOMED = ROLES, ROLES.upper(), "0123"
END = "."
NOT_SPACE = r"[^\x20\x09-\x0D]"
FAULTS = ("blank", "duplicate", "truncated")
# Turns that one part of a conversation has at most.
PART = 4096

Step = dict[tuple[int, int], tuple[int, object]]


@cache
def choices(code: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """The best way to treat a turn for each state before and after it: cost, audit, script. Insertions come before the turn."""
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for start in range(4):
        state, script = start, ""
        for _ in range(3):
            cost = INSERT * len(script)
            letter, after = NEXT[state]
            if code == END:
                ways = [(cost, script, NOTHING)] if state in (NOTHING, ASSISTANT) else []
            else:
                ways = [(cost + DELETE, script + "D", state)]
                if code not in DOOMED:
                    extra = TRUNCATED if code in CUT else 0
                    ways.append((cost + extra + REROLE, script + letter.upper(), after))
                    if code.lower() == letter:
                        ways.append((cost + extra, script + "K", after))
                    elif code.lower() == "s" and state == NOTHING:
                        ways.append((cost + extra, script + "K", SYSTEM))
            for total, text, end in ways:
                best[start, end] = min(best.get((start, end), (NEVER, "", "")), (total, text.translate(AUDIT), text))
            script, state = script + letter, after
    return best


def forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """The least cost from ``start`` to each state after ``steps``, and the alphabetical order of the audits that lead there."""
    cost, order = [NEVER] * 4, [0] * 4
    cost[start] = 0
    for step in steps:
        best: list[tuple] = [(NEVER,)] * 4
        for (a, b), (c, audit, *_) in step.items():
            if cost[a] + c < NEVER:
                best[b] = min(best[b], (cost[a] + c, order[a], audit))
        ranked = sorted((found[1:], state) for state, found in enumerate(best) if found[0] < NEVER)
        cost, order = [found[0] for found in best], [0] * 4
        for n, (_, state) in enumerate(ranked):
            order[state] = n
    return cost, order


def backward(steps: Sequence[Step], end: int) -> list[int]:
    """The least cost from each state before ``steps`` to ``end``."""
    cost = [NEVER] * 4
    cost[end] = 0
    for step in reversed(steps):
        before = [NEVER] * 4
        for (a, b), (c, *_) in step.items():
            before[a] = min(before[a], c + cost[b])
        cost = before
    return cost


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the best way from ``start`` to ``end``."""
    if len(steps) == 1:
        return [end]
    half = len(steps) // 2
    cost, order = forward(steps[:half], start)
    rest = backward(steps[half:], end)
    middle = min(range(4), key=lambda s: (cost[s] + rest[s], order[s]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


def summary(codes: str) -> list[int]:
    """A part of a conversation as one step: for each state before and after it, the cost and the order of the audits."""
    steps = [choices(c) for c in codes]
    return [x for start in range(4) for pair in zip(*forward(steps, start), strict=True) for x in pair]


def as_step(numbers: Sequence[int]) -> Step:
    return {(i // 4, i % 4): (int(numbers[2 * i]), int(numbers[2 * i + 1])) for i in range(16)}


def path(parts: Sequence[Sequence[int]]) -> list[int]:
    """The states before each part of a conversation and after the last, and the cost of the whole repair."""
    steps = [as_step(p) for p in parts]
    return [NOTHING, *crossings(steps, NOTHING, NOTHING), forward(steps, NOTHING)[0][NOTHING]]


def scripts(codes: str, start: int, end: int) -> list[str]:
    """What each turn of a part becomes. What is inserted at the end of the conversation stands with the last turn."""
    steps = [choices(c) for c in codes]
    states = [start, *crossings(steps, start, end)]
    out = [step[a, b][2] for step, a, b in zip(steps, states[:-1], states[1:], strict=True)]
    return [*out[:-2], out[-2] + out[-1]] if codes.endswith(END) else out


# Most conversations are short and alike; their answers are kept.
SHORT = 40
short_summary, short_scripts = lru_cache(50_000)(summary), lru_cache(50_000)(scripts)


def _summaries(codes: pd.Series) -> pd.Series:
    return pd.Series([(short_summary if len(c) < SHORT else summary)(c) for c in codes])


def _paths(parts: pd.Series) -> pd.Series:
    return pd.Series([path(p) for p in parts])


def _all_scripts(codes: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([(short_scripts if len(c) < SHORT else scripts)(c, int(a), int(b)) for c, a, b in zip(codes, start, end, strict=True)])


def _illegal(codes: Column) -> Column:
    """How many neighbouring turns don't follow each other, by the initials of their roles."""
    roles = F.translate(codes, CUT + DOOMED, ROLES * 2)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return (F.greatest(F.length(roles) - 1, F.lit(0)) - legal).cast("long")


def place_turns(turns: DataFrame, work: Workspace, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns with a number, ``place``, that puts them in order: conv_id, turn, role, text, digest, place."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in (("role", role), ("text", text))])
    # The first characters decide between partitions, so that no whole text is sampled; within them the whole text counts.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40)))
    return work.stage(dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
                      .withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)).withColumn("place", F.monotonically_increasing_id()), "placed")


def coded_parts(placed: DataFrame, work: Workspace) -> DataFrame:
    """The turns in parts of bounded length: conv_id, part, places, codes, and how many are blank, duplicate and truncated."""
    same = F.xxhash64("conv_id", "role", "digest").alias("same")
    again = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = again.select(same, F.struct("conv_id", "role", "digest").alias("of"), "earliest")
    last = F.regexp_extract("text", rf"({NOT_SPACE})[\x20\x09-\x0D]*\z", 1)
    # 1 to 3 for a role that begins with s, u or a; 4 for others.
    initial = F.when(F.left("role", F.lit(1)).isin(*ROLES[:3]), F.instr(F.lit(ROLES), F.left("role", F.lit(1)))).otherwise(len(ROLES))
    looked_at = placed.select("conv_id", "place", same, F.struct("conv_id", "role", "digest").alias("own"), initial.alias("initial"), last.alias("last"))
    fault = (F.when(F.col("last") == "", 1).when(F.col("place") > F.col("earliest"), 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    joined = looked_at.join(again, (looked_at["same"] == again["same"]) & F.col("own").eqNullSafe(F.col("of")), "left")
    code = F.substring(F.when(F.col("fault") == 3, CUT).when(F.col("fault") > 0, DOOMED).otherwise(SOUND), F.col("initial"), F.lit(1))
    coded = joined.select("conv_id", "place", "initial", fault.alias("fault"))
    in_order = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    return work.stage(
        coded.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part")).agg(
            in_order.alias("t"), *[F.count_if(F.col("fault") == n).alias(k) for n, k in enumerate(FAULTS, 1)])
        .select("conv_id", "part", F.transform("t", lambda x: x["place"]).alias("places"),
                F.array_join(F.transform("t", lambda x: x["code"]), "").alias("codes"), *FAULTS), "parts")


def repair(turns: DataFrame, work: Workspace, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The given turns with what becomes of each, and a report on each conversation.

    Turns are taken by number, those without one first, and equal numbers by role
    and text. Of a turn's faults the first counts: blank (nothing but white space),
    duplicate (role and text seen earlier in the conversation), truncated (the last
    character that isn't white space is none of . ! ?). Null roles and texts count as
    empty. A null conversation id is a conversation of its own.

    The first table has conv_id, place (a number that orders the turns), script
    (what the turn becomes, by the letters above), role and text; ``repaired_turns``
    makes the new turns of it. The report has conv_id, gaps (turn numbers missing
    between the first and the last), blank, duplicate, truncated, illegal
    (neighbours that can't follow each other) and cost.
    """
    ship_package(turns.sparkSession)
    summarise, find_path, write = (F.pandas_udf(f, kind) for f, kind in (
        (_summaries, "array<long>"), (_paths, "array<long>"), (_all_scripts, "array<string>")))
    placed = place_turns(turns, work, conv_id, turn, role, text)
    parts = coded_parts(placed, work)

    # The states in which each conversation passes from part to part.
    edges = F.concat(F.left("codes", F.lit(1)), F.right("codes", F.lit(1)))
    summed = (parts.select("*", F.get("places", F.lit(0)).alias("key"), summarise("codes").alias("numbers"), edges.alias("edges"), _illegal(F.col("codes")).alias("bad"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "key", "numbers", "edges", "bad"))).alias("p"),
                                      *[F.sum(k).alias(k) for k in FAULTS]))
    end = F.array(*[F.lit(x).cast("long") for x in summary(END)])
    whole = work.stage(summed.withColumn("path", find_path(F.concat(F.transform("p", lambda x: x["numbers"]), F.array(end)))), "paths")
    # The last turn of a part and the first of the next are neighbours too.
    seams = F.transform(F.slice("p", 2, F.size("p")), lambda x, i: _illegal(F.concat(F.right(F.get("p", i)["edges"], F.lit(1)), F.left(x["edges"], F.lit(1)))))
    illegal = F.aggregate(F.concat(seams, F.transform("p", lambda x: x["bad"])), F.lit(0).cast("long"), lambda a, b: a + b)
    gaps = placed.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of")))
              .select("conv_id", "gaps", *FAULTS, illegal.alias("illegal"), F.element_at("path", -1).alias("cost")))

    # The end of a conversation is solved with its last part.
    final = F.col("at") + 1 == F.size("p")
    crossed = whole.select("path", "p", F.posexplode("p").alias("at", "x")).select(
        F.col("x.key").alias("key"), F.get("path", F.col("at")).alias("start"),
        F.when(final, F.lit(NOTHING)).otherwise(F.get("path", F.col("at") + 1)).alias("end"), F.when(final, END).otherwise("").alias("tail"))
    edits = (parts.withColumn("key", F.get("places", F.lit(0))).join(crossed, "key")
             .select("places", write(F.concat("codes", "tail"), "start", "end").alias("scripts"))
             .select(F.explode(F.arrays_zip("places", "scripts")).alias("e")).select(F.col("e.places").alias("place"), F.col("e.scripts").alias("script")))
    return placed.select("conv_id", "place", "role", "text").join(edits, "place").select("conv_id", "place", "script", "role", "text"), report


def turns_of(script: Column, role: Column, text: Column) -> Column:
    """The turns (role, text) that a script makes of a given turn."""
    own = lambda letter: F.when(letter == "K", role).when(F.lower(letter) == "u", F.lit("user")).otherwise(F.lit("assistant"))
    letters = F.filter(F.split(script, ""), lambda x: (x != "D") & (x != ""))
    return F.transform(letters, lambda x: F.struct(own(x).alias("role"), F.when(x.isin(*INSERTED), F.lit("")).otherwise(text).alias("text")))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns after the repair: conv_id, place, nth (of several turns at one place), role, text."""
    made = edited.select("conv_id", "place", F.posexplode(turns_of(F.col("script"), F.col("role"), F.col("text"))).alias("nth", "t"))
    return made.select("conv_id", "place", "nth", "t.role", "t.text")
