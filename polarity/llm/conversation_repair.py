"""Repair of conversations: the cheapest edits that restore an orderly exchange of turns.

A repaired conversation is empty or has an optional system turn followed by pairs of a user
and an assistant turn.  Its edits are a shortest path through a lattice of integer costs with
a node for each row and each last role so far.  An auction finds it: a path grows along its
cheapest arc and, where it gets stuck, raises the price of its last node and draws back.  The
final prices make every arc of every cheapest path tight, so the first path in ASCII order
can be read off the tight arcs.

A conversation is solved backwards in segments, each of which needs only the prices at its
end.  Rows stream through a task, so a conversation of any length takes little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
#: Added to the cost of a row that ends in mid-sentence and stays.
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")

#: Last role so far: none, system, user or assistant; then the role that must follow each.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
INITIALS = " sua"
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert after the last row, to end on an assistant turn or with nothing at all.
CLOSING = (0, 2, 1, 0)
SEGMENT_ROWS = 16
#: Rows of a result that a task hands on at once.
ROWS_AT_ONCE = 500

ROWS = "conv_id {}, turn long, role string, text binary, time int, fault string"
REPAIRED = "conv_id {}, edit string, role string, text binary, turn long, old_role string, fault string"
REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


def _arcs(row: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open before a row: letter, cost, rows passed and new state.

    ``row`` is the initial of its role and that of its fault, or a space.
    """
    initial, fault = row
    follows = FOLLOWING[state]
    arcs = [(DELETE, DELETE_COST, 1, state), (INSERT, INSERT_COST, 0, follows)]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        if initial == INITIALS[follows]:
            arcs.append((KEEP, extra, 1, follows))
        elif initial == INITIALS[SYSTEM] and state == START:
            arcs.append((KEEP, extra, 1, SYSTEM))
        arcs.append((REROLE, extra + REROLE_COST, 1, follows))
    return arcs


@lru_cache(1 << 16)
def solve_segment(rows: str, exits: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices before the first of some rows, and for each row the edits from each state.

    ``rows`` holds two characters a row (see ``_arcs``); ``exits`` are the prices behind the
    last one.  A row's edits are four strings, joined by commas, that end with its own letter.
    """
    count = len(rows) // 2
    goal = 4 * count + 4
    arcs = [[(letter, cost, 4 * (at + step) + new) for letter, cost, step, new
             in _arcs(rows[2 * at:2 * at + 2], state)] for at in range(count) for state in STATES]
    arcs += [[("", cost, goal)] for cost in exits]
    price = [0] * (goal + 1)
    for origin in STATES:
        path = [origin]
        while path[-1] != goal:
            node = path[-1]
            least, target = min((cost + price[end], end) for _, cost, end in arcs[node])
            if price[node] == least:
                path.append(target)
                continue
            price[node] = least
            if len(path) > 1:
                path.pop()

    @lru_cache(None)
    def first_edit(node: int) -> tuple[str, int] | None:
        """The first letter, in ASCII order, of a tight arc from which tight arcs reach the goal."""
        for letter, cost, end in sorted(arcs[node]):
            if price[node] == cost + price[end] and (end == goal or first_edit(end)):
                return letter, end
        return None

    def edits(node: int) -> str:
        letters, end = "", node
        while end // 4 == node // 4:
            found = first_edit(end)
            if not found:
                return ""
            letters, end = letters + found[0], found[1]
        return letters

    return tuple(price[:4]), tuple(",".join(edits(4 * at + state) for state in STATES)
                                   for at in range(count))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's edits; conversations arrive whole, one after another, last row first."""
    current, exits = object(), ()
    for batch in batches:
        codes = [(role or " ")[0] + (fault or " ")[0] for role, fault in
                 zip(batch["role"].to_pylist(), batch["fault"].to_pylist(), strict=True)]
        edits: list[str] = []
        for conversation, group in groupby(zip(batch["conv_id"].to_pylist(), codes, strict=True),
                                           itemgetter(0)):
            if conversation != current:
                current, exits = conversation, tuple(INSERT_COST * n for n in CLOSING)
            own = [code for _, code in group]
            for start in range(0, len(own), SEGMENT_ROWS):
                segment = own[start:start + SEGMENT_ROWS][::-1]
                exits, found = solve_segment("".join(segment), tuple(e - min(exits) for e in exits))
                edits += found[::-1]
        yield batch.append_column("edits", pa.array(edits, pa.string()))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of every conversation in order, as rows of REPAIRED."""
    current, state = object(), START

    def inserted(times: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(times):
            state = FOLLOWING[state]
            yield current, INSERT, NAMES[state], b"", None, None, None

    for batch in batches:
        for conversation, turn, role, text, _, fault, edits in zip(
                *(column.to_pylist() for column in batch.columns), strict=True):
            if conversation != current:
                yield from inserted(CLOSING[state])
                current, state = conversation, START
            own = edits.split(",")[state]
            yield from inserted(len(own) - 1)
            new_role = role
            if own[-1] == REROLE:
                new_role = NAMES[FOLLOWING[state]]
            if own[-1] != DELETE:
                state = INITIALS.index(new_role[0])
            yield conversation, own[-1], new_role, text, turn, role, fault
    yield from inserted(CLOSING[state])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row of REPORT for each conversation."""
    for conversation, rows in groupby(_repaired(batches), itemgetter(0)):
        faults = dict.fromkeys(FAULTS, 0)
        digest, letters = sha256(), []
        cost = illegal = turns = 0
        first = last = before = None
        kept = False
        for _, edit, role, text, turn, old_role, fault in rows:
            letters.append(edit)
            if edit != DELETE:
                digest.update((b"\n" if kept else b"") + f"{role}:".encode() + text)
                kept = True
            if edit == INSERT:
                cost += INSERT_COST
                continue
            cost += {DELETE: DELETE_COST, REROLE: REROLE_COST, KEEP: 0}[edit]
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        gaps = last - first + 1 - turns if turns else 0
        yield (conversation, gaps, *faults.values(), illegal, cost, "".join(letters),
               digest.hexdigest())


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field
                                          in zip(zip(*some, strict=True), schema, strict=True)],
                                         schema=schema)


def _faults(rows: DataFrame) -> DataFrame:
    """The rows of ROWS: nulls made empty and each row's first fault named.

    ``time`` counts a conversation's rows of one role and text, so no two rows are the same.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(body == "", "blank").when(F.col("time") > 1, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").withColumn("time", F.row_number().over(equal))
            .select("conv_id", "turn", "role", F.col("text").cast("binary").alias("text"), "time",
                    fault.alias("fault")))


def _edited(rows: DataFrame, edit: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
            schema: str) -> DataFrame:
    kind = rows.schema["conv_id"].dataType.simpleString()
    arrow = to_arrow_schema(StructType.fromDDL(schema.format(kind)))
    order = [F.col("turn").asc_nulls_first(), "role", "text", "time"]
    backwards = [F.col("turn").desc_nulls_last(), *map(F.desc, order[1:])]
    planned = (_faults(rows).sortWithinPartitions("conv_id", *backwards)
               .mapInArrow(_plan, ROWS.format(kind) + ", edits string"))
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(
        lambda batches: _in_batches(edit(batches), arrow), schema.format(kind))


def repair_turns(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation in order, with the turn that it leaves.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  ``edit`` is K (kept), R (given another
    role), D (deleted) or I (an empty turn inserted); the repaired conversation is all rows
    but the deleted ones.  ``turn``, ``old_role`` and ``fault`` describe the row before.

    A conversation's rows are taken by turn, nulls first; rows of one turn go by role and
    text.  A blank row has only white space, a duplicate repeats role and text of an earlier
    row, and a truncated row does not end in ``.``, ``!`` or ``?``.  The first of these counts.
    Null roles and texts are empty; rows whose role is empty are never kept as they are.
    Rows with a null conv_id form one conversation.
    """
    return _edited(rows, _repaired, REPAIRED).withColumn("text", F.col("text").cast("string"))


def report_repairs(rows: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of every conversation.

    Takes rows as ``repair_turns`` does.  ``gaps`` are missing turn numbers, ``illegal`` the
    pairs of neighbours whose roles do not follow each other, ``audit`` the edits' letters in
    order.  The digest is that of ``role:text`` lines.
    """
    return _edited(rows, _reports, REPORT)
