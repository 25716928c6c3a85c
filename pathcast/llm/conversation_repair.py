"""Repair of the turn structure of conversations at the lowest cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# A conversation may open with the system and is then pairs of user and assistant.
# States name the last role; "" is the start. These are the roles that may follow, and where a conversation may end.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOW)
COMPLETE = ("", "a")
DELETE, INSERT, REROLE, UNMENDED = 3, 2, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")


class Arc(NamedTuple):
    """One edit: its letter (D, I, K or R), its cost, the state after it, and whether it uses up a turn."""

    edit: str
    cost: int
    state: str
    onward: bool


@lru_cache(maxsize=None)
def arcs(state: str, initial: str, fault: str) -> tuple[Arc, ...]:
    """Edits open to a turn in ``state``, in the order of their letters. After the last turn ``initial`` is 'end'."""
    wanted = FOLLOW[state][-1]
    insert = Arc("I", INSERT, wanted, False)
    if initial == "end":
        return (insert, *([Arc("", 0, state, True)] if state in COMPLETE else []))
    found = [Arc("D", DELETE, state, True), insert]
    if fault not in ("blank", "duplicate"):
        extra = UNMENDED if fault == "truncated" else 0
        if initial and initial in FOLLOW[state]:
            found.append(Arc("K", extra, initial, True))
        found.append(Arc("R", REROLE + extra, wanted, True))
    return tuple(found)


@lru_cache(maxsize=100_000)
def prices(initial: str, fault: str, later: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each state before a turn to the end, given the cost from each state after it.

    An auction for shortest paths. A path starts at a node of this turn. While
    its last node has a price below the cheapest arc leaving it, the price
    rises to that and the path contracts by a node; otherwise the path extends
    along that arc. It ends at a node after the turn, whose price has settled
    before. The price of its first node is then the exact cost, and prices are
    kept for the next start.
    """
    price = dict.fromkeys(STATES, min(later))
    after = dict(zip(STATES, later))
    for start in STATES:
        path = [start]
        while True:
            best = min(arcs(path[-1], initial, fault), key=lambda arc: arc.cost + (after if arc.onward else price)[arc.state])
            level = best.cost + (after if best.onward else price)[best.state]
            if price[path[-1]] < level:
                price[path[-1]] = level
                if len(path) > 1:
                    path.pop()
            elif best.onward:
                break
            else:
                path.append(best.state)
    return tuple(price[state] for state in STATES)


@lru_cache(maxsize=100_000)
def traced(state: str, initial: str, fault: str, later: tuple[int, ...]) -> tuple[Arc, ...]:
    """The cheapest edits up to and with this turn: of the tight arcs, always that of the smallest letter."""
    price = dict(zip(STATES, prices(initial, fault, later)))
    after = dict(zip(STATES, later))
    found: list[Arc] = []
    while not found or not found[-1].onward:
        found.append(next(a for a in arcs(state, initial, fault) if price[state] == a.cost + (after if a.onward else price)[a.state]))
        state = found[-1].state
    return tuple(found)


END = prices("end", "", (0,) * len(STATES))


def lowered(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs above the lowest: only differences decide, and few of them exist."""
    least = min(costs)
    return tuple(c - least for c in costs)


def priced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn the prices after it. Turns come from the last of a conversation to its first."""
    known, later = False, END
    current = None
    for batch in batches:
        column = []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if not known or conversation != current:
                known, current, later = True, conversation, lowered(END)
            column.append(later)
            later = lowered(prices(role[:1], fault, later))
        yield batch.append_column("later", pa.array(column, pa.list_(pa.int32())))


class Edit(NamedTuple):
    """A turn with what was done to it; an inserted one has no ``given_role``, ``turn`` or ``fault``."""

    conv_id: object
    place: int
    edit: str
    cost: int
    turn: int | None
    given_role: str | None
    role: str
    text: str
    fault: str | None


def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[Edit]:
    """Follow the tight arcs of each conversation from its first turn to its last."""
    known, current, state, place = False, None, "", 0

    def closing() -> Iterator[Edit]:
        """Turns inserted after the last one."""
        found = traced(state, "end", "", (0,) * len(STATES))[:-1] if known else ()
        for i, arc in enumerate(found):
            yield Edit(current, place + i, "I", arc.cost, None, None, ROLES[arc.state], "", None)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "later"))
        for conversation, turn, role, text, fault, later in zip(*columns):
            if not known or conversation != current:
                yield from closing()
                known, current, state, place = True, conversation, "", 0
            for arc in traced(state, role[:1], fault, tuple(later)):
                state = arc.state
                if not arc.onward:
                    yield Edit(current, place, "I", arc.cost, None, None, ROLES[state], "", None)
                else:
                    new = ROLES[state] if arc.edit == "R" else role
                    yield Edit(current, place, arc.edit, arc.cost, turn, role, new, text, fault)
                place += 1
    yield from closing()


def edit_rows(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits as rows, some thousands at a time."""
    held = []
    for edit in edits(batches):
        held.append(edit)
        if len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


class Report:
    """Running figures of one conversation; holds a letter per edit, and no texts."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal, self.cost, self.audit = 0, 0, []
        self.first = self.last = self.before = None
        self.turns = 0
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: Edit) -> None:
        self.cost += edit.cost
        self.audit.append(edit.edit)
        if edit.given_role is not None:
            self.counts[edit.fault] += 1
            initial = edit.given_role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            # Turns come in order, so a new number is one that differs from the last.
            if edit.turn is not None and edit.turn != self.last:
                self.first = edit.turn if self.first is None else self.first
                self.last, self.turns = edit.turn, self.turns + 1
        if edit.edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{edit.role}:{edit.text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = [self.counts[f] for f in FAULTS[1:]]
        return (self.conversation, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def reported(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row of figures per conversation."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    report, rows = None, []
    for edit in edits(batches):
        if report is None or edit.conv_id != report.conversation:
            rows += [report.row()] if report else []
            report = Report(edit.conv_id)
            if len(rows) == 2000:
                yield table(rows)
                rows = []
        report.add(edit)
    if report:
        yield table([*rows, report.row()])


def priced_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their faults and prices: whole conversations per partition, each in order.

    The rows are dealt by conversation once. All that follows sorts within
    partitions and streams, so a very long conversation takes time but not memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role, text).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rest: Column = F.rtrim("text", F.lit(SPACES))
    fault = F.when(rest == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(rest, -1, 1).isin(".", "!", "?"), "truncated")
    turns = turns.withColumn("again", again).select("conv_id", "turn", "role", "text", F.coalesce(fault, F.lit("")).alias("fault"))
    backwards = turns.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    fields = ", ".join(f"{c} {t}" for c, t in turns.dtypes)
    return backwards.mapInArrow(priced, f"{fields}, later array<int>").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _arrow(fields: str, id_type: str) -> tuple[str, pa.Schema]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return (ddl := f"conv_id {id_type}, {fields}"), to_arrow_schema(StructType.fromDDL(ddl))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Edit each conversation, at the lowest cost, into one that a model can learn from.

    That is: a system turn or none, then one or more pairs of user and
    assistant, or nothing at all. Keeping a turn is free. Giving it the role of
    user or assistant costs 2, deleting it 3 and inserting an empty turn 2.
    Blank turns, and those whose role and text came before, must go; one that
    stays without a final ``.``, ``!`` or ``?`` costs 1 more. Of equally cheap
    edits those come first that read first as letters: D, I, K, R.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    a row per edit: ``conv_id``, ``place`` (from 0), ``edit``, ``cost``, ``turn``,
    ``given_role``, ``role`` and ``text`` after the edit, and the ``fault`` the
    turn had (empty: none). Rows with ``edit`` D are no longer part of it.

    The edits form a lattice of turns and roles whose shortest path an auction
    finds: node prices settle from the last turn to the first, and the path
    follows the arcs they leave tight.

    Turns without a number come first, and equal numbers are ordered by role
    and text. A null role or text counts as a space. Rows without a conv_id are
    one conversation. Other columns are ignored.
    """
    ddl, schema = _arrow(
        "place long, edit string, cost long, turn long, given_role string, role string, text string, fault string",
        conversations.schema["conv_id"].dataType.simpleString(),
    )
    return priced_turns(conversations).mapInArrow(lambda batches: edit_rows(batches, schema), ddl)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, costs and edits of each conversation; see ``repaired_turns``.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbouring turns whose roles may not follow each other), ``cost``,
    ``audit`` (the letters of the edits) and ``repaired_sha256``, a digest of
    the repaired lines ``role:text``.
    """
    ddl, schema = _arrow(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
        conversations.schema["conv_id"].dataType.simpleString(),
    )
    return priced_turns(conversations).mapInArrow(lambda batches: reported(batches, schema), ddl)
