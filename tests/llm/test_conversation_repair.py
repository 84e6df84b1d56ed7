"""Conversation repair against a search over all edits, on short chats made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from polarity.llm.conversation_repair import repair_turns, report_repairs, solve_segment

NAMES = {"u": "user", "a": "assistant"}


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def _cheapest(rows, faults):
    """Cost, letters and repaired turns of the best of all edits, by trying each of them.

    Deleting everything is always possible and bounds the search.
    """
    best = (2 * len(rows), "D" * len(rows), [])

    def extend(at, cost, letters, turns):
        nonlocal best
        if cost > best[0]:
            return
        roles = "".join(role[:1] for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters, turns))
        if letters[-2:] != "II":
            for name in NAMES.values():
                extend(at, cost + 5, letters + "I", [*turns, (name, "")])
        if at < len(rows):
            _, role, text = rows[at]
            extend(at + 1, cost + 2, letters + "D", turns)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] else 0
                extend(at + 1, cost + extra, letters + "K", [*turns, (role, text)])
                for name in NAMES.values():
                    extend(at + 1, cost + extra + 1, letters + "R", [*turns, (name, text)])

    extend(0, 0, "", [])
    return best


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(5)
    found = {}
    for chat in range(40):
        rows = [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", " "]),
                 draw.choice(["Yes.", "No!", "Why?", "and then", " \n", "Well. "]))
                for _ in range(draw.randint(1, 5))]
        found[chat] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return found


@pytest.fixture(scope="module")
def table(spark, chats):
    rows = [(chat, *row, "made up") for chat, own in chats.items() for row in own]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, fault string")


def test_segments_add_up():
    draw = random.Random(7)
    for _ in range(20):
        rows = ["".join(draw.choices(["u ", "a ", "s ", "ut", "ab"])) for _ in range(12)]
        end = (0, 10, 5, 0)
        prices, _ = solve_segment("".join(rows), end)
        for cut in (1, 5, 11):
            later, _ = solve_segment("".join(rows[cut:]), end)
            assert solve_segment("".join(rows[:cut]), later)[0] == prices


def test_reports_match_a_full_search(table, chats):
    reports = {row.conv_id: row for row in report_repairs(table).collect()}
    assert set(reports) == set(chats)
    for chat, rows in chats.items():
        faults, report = _faults(rows), reports[chat]
        cost, letters, turns = _cheapest(rows, faults)
        numbers = {turn for turn, _, _ in rows if turn is not None}
        digest = sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, letters, digest), rows
        assert [report.blank, report.duplicate, report.truncated] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(one[1][0] + two[1][0] not in ("su", "ua", "au")
                                     for one, two in zip(rows, rows[1:]))


def test_repaired_turns_are_orderly(table, chats):
    rows = repair_turns(table).collect()
    assert sum(row.edit != "I" for row in rows) == sum(map(len, chats.values()))
    for _, own in groupby(rows, lambda row: row.conv_id):
        roles = "".join(row.role[0] for row in own if row.edit != "D")
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_nulls_and_a_very_long_conversation(spark):
    chat = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(20_000)]
    odd = [(None, 1, "user", "Hi."), (2, None, None, None), (2, 1, "", "Hm."), (3, 1, "user", "One."),
           (3, 2, "assistant", "Two.")]
    table = spark.createDataFrame(chat + odd, "conv_id long, turn int, role string, text string")
    found = {row.conv_id: row for row in report_repairs(table).collect()}
    assert (found[1].cost, found[1].audit) == (4, "D" + "K" * 19_998 + "D")
    assert (found[None].cost, found[None].audit) == (2, "D")
    assert (found[2].cost, found[2].audit, found[2].blank) == (4, "DD", 1)
    assert (found[3].cost, found[3].audit) == (0, "KK")
    assert report_repairs(table.where("false")).count() == 0
