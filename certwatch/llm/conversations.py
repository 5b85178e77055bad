"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the assistant; it
may also be empty. A row is ``blank`` without any character but white space, ``duplicate`` if its role and text stood
earlier in the conversation, and ``truncated`` if its last character that is no white space isn't one of ``.!?``; only the first of these counts. The edits of
``COSTS`` turn the rows into a sound conversation: a row is kept, given the other role or deleted, and empty turns may be
inserted anywhere. Blank and duplicate rows have to go, and a truncated row that stays costs extra. The repair is the
cheapest one; among equals, that whose edits' initials come first in ASCII order.

It is found by interval parsing over a grammar in Chomsky normal form. Symbol ``(p, q)`` stands for a span of rows that leads from
a conversation in state ``p`` to one in state ``q``, with the rules ``(p, q) -> (p, r) (r, q)``. A cell holds the least ``(cost,
audit)`` of each symbol; insertions are closed over in the cells of single rows and at the end. Cells are joined by
span length: single rows, two, four, and so on. Each derivation passes through some state at any cut, so one cut for each
span is enough, and the spans of a long conversation can be parsed in different tasks.

Rows are taken by turn, null first, then by role and text. Null roles and texts count as one space. Rows without a
``conv_id`` are one conversation. Repeated rows are duplicates; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

COSTS = {"Keep": 0, "Rerole": 3, "Delete": 4, "Insert": 3}
#: What a truncated row costs on top if it stays.
TRUNCATED = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn with this initial leads to.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: States in which a conversation may end.
SOUND = (START, ASSISTANT)
#: Roles that a row may be given, by the state they lead to.
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns of a conversation that are parsed in one task.
SPAN = 1024
#: Rows that go into one cell before it is passed on.
ROWS = 4096

Cell = dict[int, dict[int, tuple[int, str]]]


def _least(parts: Iterable[tuple[int, int, int, str]]) -> Cell:
    cell: Cell = {}
    for before, after, cost, audit in parts:
        row = cell.setdefault(before, {})
        row[after] = min(row.get(after, (cost, audit)), (cost, audit))
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least(
        (before, after, cost + more, audit + rest)
        for before, row in left.items() for middle, (cost, audit) in row.items() for after, (more, rest) in right.get(middle, {}).items()
    )


def _insertions() -> Cell:
    """The closure of insertions over an empty span."""
    given = [(before, STEPS[before, role[0]], COSTS["Insert"], "I") for before in range(4) for role in ROLES.values() if (before, role[0]) in STEPS]
    none = [(state, state, 0, "") for state in range(4)]
    return joined(_least(none + given), _least(none + given))


INSERTIONS = _insertions()


@lru_cache(None)
def row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row, with any insertions before it."""
    edits = [(state, state, COSTS["Delete"], "D") for state in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        edits += [(before, after, COSTS["Keep"] + extra, "K") for (before, role), after in STEPS.items() if role == initial]
        edits += [(before, after, COSTS["Rerole"] + extra, "R") for (before, _), after in STEPS.items() if after in ROLES]
    return joined(INSERTIONS, _least(edits))


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of a row of neighbouring spans, joined two by two until one is left."""
    while len(cells) > 1:
        cells = [joined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


#: Counts of a conversation's rows by their first fault.
FAULTS = ("blank", "duplicate", "truncated")
LEGAL = ("su", "ua", "au")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _mapped(rows: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``run`` over the rows of each partition as they come; ``columns`` follow the conversation's id."""
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def batches(taken: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = run(_rows(taken))
        while some := list(islice(made, 2000)):
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(batches, schema)


def _spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The counts, ends and cell of each span of a conversation; rows come in order."""
    for (conversation, span), members in groupby(rows, key=lambda row: row[:2]):
        for part in count():
            some = list(islice(members, ROWS))
            if not some:
                break
            turns, initials, faults = ([row[k] for row in some] for k in (2, 3, 4))
            known = [turn for turn in turns if turn is not None] or [None]
            cell = span_cell([row_cell(initial, fault) for initial, fault in zip(initials, faults, strict=True)])
            yield (
                conversation, span, part, *(faults.count(fault) for fault in FAULTS), sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
                len({*known} - {None}), known[0], known[-1], initials[0], initials[-1],
                [{"before": before, "after": after, "cost": cost, "audit": audit} for before, ends in cell.items() for after, (cost, audit) in ends.items()],
            )


def _audits(spans: Iterator[tuple]) -> Iterator[tuple]:
    """The counts, cost and audit of each conversation from its spans, which come in order."""
    for conversation, parts in groupby(spans, key=lambda row: row[0]):
        totals, cells, lowest, highest, last = [0] * 5, [], None, None, None
        for _, _, _, *counts, first_turn, last_turn, first_role, last_role, cell in parts:
            counts[3] += last is not None and last + first_role not in LEGAL
            counts[4] -= first_turn is not None and first_turn == highest
            totals = [a + b for a, b in zip(totals, counts, strict=True)]
            lowest, highest, last = first_turn if lowest is None else lowest, last_turn if last_turn is not None else highest, last_role
            cells.append(_least((c["before"], c["after"], c["cost"], c["audit"]) for c in cell))
        ends = joined(span_cell(cells), INSERTIONS)[START]
        cost, audit = min(ends[state] for state in SOUND if state in ends)
        *faulty, turns = totals
        yield conversation, highest - lowest + 1 - turns if turns else 0, *faulty, cost, audit


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple[str, str]]]]:
    """Each conversation's audit row and its repaired turns; the audit row comes first, then the conversation's rows in order."""

    def turns(audit: str, members: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = START
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(members)[1:3]
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[ASSISTANT if state == USER else USER]
            state = STEPS[state, role[0]]
            yield role, text

    for _, members in groupby(rows, key=lambda row: row[0]):
        conversation, _, _, found = next(members)
        yield (conversation, *found.values()), turns(found["audit"], members)


def _as_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conversation, *_), turns in _repaired(rows):
        yield from ((conversation, place, role, text) for place, (role, text) in enumerate(turns))


def _as_report(rows: Iterator[tuple]) -> Iterator[tuple]:
    for found, turns in _repaired(rows):
        digest, gap = hashlib.sha256(), ""
        for role, text in turns:
            digest.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        yield *found, digest.hexdigest()


_FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_audits(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role``, ``text`` and ``found`` of each conversation's rows in order, led by a row that has only ``found``."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    order = [F.col(name).asc_nulls_first() for name in ("turn", "role", "text")]

    ending = F.expr(r"right(trim(TRAILING ' \t\n\u000B\f\r' FROM text), 1)")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(ending == "", "blank").when(again, "duplicate").when(~ending.isin(*".!?"), "truncated").otherwise("")
    judged = rows.select("conv_id", F.floor(F.col("turn") / SPAN).alias("span"), "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), "role", "text")
    judged = judged.repartition("conv_id", "span").sortWithinPartitions("conv_id", "span", *order, F.col("fault") == "duplicate").drop("role", "text")
    spans = _mapped(
        judged, _spans, "span long, part long, blank long, duplicate long, truncated long, illegal long, turns long, "
        "first_turn long, last_turn long, first_role string, last_role string, cell array<struct<before:int,after:int,cost:long,audit:string>>",
    )
    audits = _mapped(spans.repartition("conv_id").sortWithinPartitions("conv_id", "span", "part"), _audits, _FOUND)

    found = F.struct(*(name for name in audits.columns if name != "conv_id"))
    both = rows.withColumn("found", F.lit(None).cast(audits.select(found).schema[0].dataType)).unionByName(audits.select("conv_id", found.alias("found")), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("found").isNull(), *order)
    return ordered.select("conv_id", "role", "text", "found")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``. Empty ones have no rows."""
    return _mapped(_with_audits(turns), _as_turns, "place long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and what its repair takes.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles may not follow each other.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return _mapped(_with_audits(turns), _as_report, f"{_FOUND}, repaired_sha256 string")
