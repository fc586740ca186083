"""Cheapest repair of broken conversations.

A conversation is sound if it is empty or an optional system turn followed by one or
more pairs of a user and an assistant turn.  Every turn can be kept (free), given the
role user or assistant (1) or deleted (2), and empty turns can be inserted (5).  Turns
without content and repeated turns must go; a truncated turn that stays costs 5 more.

Each edit has one letter: D, I, K or R.  Of the cheapest repairs the one with the least
letters in alphabetical order is taken.  Both rules are one comparison of whole numbers:
the weight of an edit holds its cost in the high digits, and below them one digit for
each place of the edit list, where the edit writes its letter; unused places at the end
stay zero.  Weights add up along a path through the turns, the smallest sum is the
answer, and its digits spell the edits.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = "DIKR"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
DIGIT_BITS = 3
# What a conversation may hold after each role ("" is its start), and after which roles it may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
EDITS = pa.list_(pa.struct([("letter", pa.string()), ("turn", pa.int32()), ("role", pa.string())]))
REPAIR_DDL = "struct<cost:bigint,audit:string,edits:array<struct<letter:string,turn:int,role:string>>>"


@lru_cache(maxsize=1 << 14)
def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of one conversation.

    ``marks`` has a character for each turn: the initial of its role if that is s, u or
    a, ``-`` if the role is empty and ``?`` for any other; in upper case (``_``, ``!``) if the
    turn is truncated; ``x`` if it must be deleted.

    A repair never gains by an insertion: without the new turn, its partner goes for 2 and
    a system turn left alone for 2 more, which is less than 5.  So the graph offers one
    insertion, and the minimum turns it down.
    """
    places = len(marks) + 1

    def weight(cost: int, letter: str, place: int) -> int:
        return (cost << (DIGIT_BITS * places)) + ((LETTERS.index(letter) + 1) << (DIGIT_BITS * (places - 1 - place)))

    def offer(paths: dict, node: tuple[str, int], total: int) -> None:
        if node not in paths or total < paths[node]:
            paths[node] = total

    def with_insertion(paths: dict, done: int) -> dict:
        for (last, inserted), total in list(paths.items()):
            if not inserted:
                for role in NEXT[last]:
                    if role != "s":
                        offer(paths, (role, 1), total + weight(INSERT, "I", done))
        return paths

    paths = with_insertion({("", 0): 0}, 0)
    for done, mark in enumerate(marks):
        reached: dict[tuple[str, int], int] = {}
        role = {"_": "-", "!": "?"}.get(mark, mark.lower())
        extra = TRUNCATED if mark in "SUA_!" else 0
        for (last, inserted), total in paths.items():
            place = done + inserted
            offer(reached, (last, inserted), total + weight(DELETE, "D", place))
            if mark == "x":
                continue
            if role == "-" or role in NEXT[last]:
                offer(reached, (last if role == "-" else role, inserted), total + weight(KEEP + extra, "K", place))
            for new in NEXT[last]:
                if new != "s":
                    offer(reached, (new, inserted), total + weight(REROLE + extra, "R", place))
        paths = with_insertion(reached, done + 1)
    best = min(total for (last, _), total in paths.items() if last in ENDS)
    digits = ((best >> (DIGIT_BITS * (places - 1 - k))) & 7 for k in range(places))
    return best >> (DIGIT_BITS * places), "".join(LETTERS[d - 1] for d in digits if d)


def edit_list(marks: str, audit: str) -> list[dict]:
    """The edits with the turn that each one works on and the role that it gives."""
    edits, last, turn = [], "", 0
    for letter in audit:
        role = None
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
            last = role[0]
        elif letter == "K" and marks[turn] not in "-_":
            last = marks[turn].lower()
        edits.append({"letter": letter, "turn": None if letter == "I" else turn, "role": role})
        turn += letter != "I"
    return edits


def repair(marks: Column) -> Column:
    """Cost, letters and edits of the cheapest repair, from the marks of a conversation's turns."""
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", EDITS)])

    def solve(given: pa.Array) -> pa.Array:
        out = []
        for text in given.to_pylist():
            cost, audit = cheapest_edits(text)
            out.append({"cost": cost, "audit": audit, "edits": edit_list(text, audit)})
        return pa.array(out, kind)

    solve.__annotations__ = {"given": pa.Array, "return": pa.Array}
    return F.arrow_udf(solve, REPAIR_DDL)(marks)


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds ``place`` (from 0) and ``fault``: the first of blank, duplicate or truncated that holds.

    All windows share one shuffle by conversation.
    """
    order = ["turn", "role", "text"]
    placed = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return placed.withColumn("_again", again).withColumn(
        "fault",
        F.when(last == "", "blank").when(F.col("_again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated"),
    ).drop("_again")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    taken in order of ``turn`` (NULL first; ties by role, then text).  NULL roles and texts are
    one space.  Rows without ``conv_id`` form one conversation.  An empty role has no initial,
    so such a turn can stay anywhere.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (the letters of the edits) and ``repaired``, an array of role and
    text.  The turns of a conversation meet in one row, as they do in its result.
    """
    blank = F.lit(" ")
    given = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    initial = F.substring("role", 1, 1)
    mark = F.when(initial == "", "-").when(initial.isin("s", "u", "a"), initial).otherwise("?")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.translate(F.upper(mark), "-?", "_!")).otherwise(mark)
    marked = with_faults(given).withColumn("mark", mark)
    talks = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "mark"))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    initials = F.transform("turns.role", lambda role: F.substring(role, 1, 1))
    neighbours = F.size("turns") - 1
    pairs = F.zip_with(F.slice(initials, F.lit(1), neighbours), F.slice(initials, F.lit(2), neighbours), lambda a, b: F.concat(a, b))
    solved = talks.select(
        "conv_id", "turns", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        repair(F.array_join("turns.mark", "")).alias("repair"),
    )
    stay = F.filter("repair.edits", lambda edit: edit["letter"] != "D")
    repaired = F.transform(
        stay,
        lambda edit: F.struct(
            F.coalesce(edit["role"], F.get("turns.role", edit["turn"])).alias("role"),
            F.coalesce(F.get("turns.text", edit["turn"]), F.lit("")).alias("text"),
        ),
    )
    return solved.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", repaired.alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The same table with ``repaired_sha256`` in place of the turns: over ``role:text``, joined by newlines."""
    joined = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(joined.cast("binary"), 256)).drop("repaired")
