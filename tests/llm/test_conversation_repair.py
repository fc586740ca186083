"""Conversation repair against a search of every edit list."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import product

import pytest

from cidspark.llm.conversation_repair import cheapest_edits, repair_digests, repaired_conversations


def searched(marks: str) -> tuple[int, str]:
    """The first sound result when edit lists are tried in order of cost, then letters."""
    queue = [(0, "", "", 0)]
    while queue:
        cost, audit, roles, turn = heapq.heappop(queue)
        if turn == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for new in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", roles + new, turn))
        if turn < len(marks):
            mark = marks[turn]
            heapq.heappush(queue, (cost + 2, audit + "D", roles, turn + 1))
            if mark != "x":
                extra = 5 * (mark in "SUA_!")
                initial = {"-": "", "_": ""}.get(mark, mark.lower())
                heapq.heappush(queue, (cost + extra, audit + "K", roles + initial, turn + 1))
                for new in "ua":
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", roles + new, turn + 1))
    raise AssertionError("no repair found")


@pytest.mark.parametrize("length", range(5))
def test_equals_a_search_of_all_edit_lists(length):
    for marks in map("".join, product("suaSUAx?-", repeat=length)):
        assert cheapest_edits(marks) == searched(marks), marks


def test_long_conversations():
    assert cheapest_edits("ua" * 2000) == (0, "K" * 4000)
    assert cheapest_edits("suxuxux") == (9, "KDDKDRD")


def test_repairs_and_faults(spark):
    # Turns made up for this test, with faults on purpose.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi!"), (1, 6, "assistant", "cut off"),
        (2, 1, "user", "One."), (2, 1, "user", "Two."),
        (3, None, None, None), (3, None, "tool", " \t"),
        (None, 1, "assistant", "Yes?"), (None, 0, "", "a."), (None, 2, "user", "No. \n"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns).collect()}
    assert found[1] == (2, 0, 1, 1, 0, 4, "KKKDD", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")])
    assert found[2] == (0, 0, 0, 0, 1, 1, "KR", [("user", "One."), ("assistant", "Two.")])
    assert found[3] == (0, 2, 0, 0, 1, 4, "DD", [])
    assert found[None] == (0, 0, 0, 0, 1, 2, "KRR", [("", "a."), ("user", "Yes?"), ("assistant", "No. \n")])
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(repaired_conversations(turns)).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest()
    assert repaired_conversations(turns.limit(0)).collect() == []
