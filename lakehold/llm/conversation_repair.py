"""Repair the turn order of conversations with the fewest changes.

A conversation reads ``system? (user assistant)+`` or is empty. Turns that are
blank or repeated must go, turns that stop in mid-sentence are costly to keep,
and the rest may be kept, deleted, given another role, or preceded by an empty
turn. Of all cheapest repairs, the one whose letters come first in ASCII counts.

The method is that of the Four Russians. What the rest of a conversation costs
depends only on which role was last, so it is a vector of four numbers, and once
its least number is taken off, few vectors remain. A table, made once, holds for
every vector and every block of ``BLOCK`` turns the vector in front of the block.

1. One shuffle brings conversations together.
2. Each is read from its end: a lookup per block gives the costs after the block.
3. Each is read from its start: blocks are expanded backward from those costs,
   and the first letter that keeps the cost least is taken at every turn.

Both readings are streams, so memory doesn't grow with a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns per block; the table has 9 ** BLOCK columns.
BLOCK = 4

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: What may follow: nothing yet, after the system, after the user, after the assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Kinds of turns: to be deleted, or an initial with or without an end of the sentence.
KINDS = ["", "s", "u", "a", "-", "s+", "u+", "a+", "-+"]

WHITE = r"\x20\x09-\x0D"


def _before(after: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """Costs in front of a turn of this kind, by state, from the costs behind it."""
    costs = [DELETE + cost for cost in after]
    for state, ways in enumerate(NEXT if kind else ()):
        for role, then in ways.items():
            if role == kind[0] or role in ROLES:
                change = KEEP if role == kind[0] else REROLE
                costs[state] = min(costs[state], change + TRUNCATED * (len(kind) - 1) + after[then])
    for _ in NEXT:
        for state, ways in enumerate(NEXT):
            costs[state] = min([costs[state], *(INSERT + costs[then] for role, then in ways.items() if role in ROLES)])
    return tuple(costs)


@cache
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All cost vectors (least number 0), and for each the one in front of every block.

    A block's column is its kinds, last turn first, read as digits.
    """
    vectors, steps = [AT_END], []
    numbers = {AT_END: 0}
    for vector in vectors:  # grows while it is read
        row = []
        for kind in KINDS:
            costs = _before(vector, kind)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            row.append(numbers[costs])
        steps.append(row)
    step = np.array(steps)
    table = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        table = step[table].reshape(len(vectors), -1)
    return vectors, table


@cache
def _expanded(state: int, behind: int, kinds: tuple[int, ...]) -> tuple[str, str, int]:
    """Letters of the edits of a block, the initials of roles set by them, and the state after it."""
    costs = [block_table()[0][behind]]
    for kind in reversed(kinds):
        costs.insert(0, _before(costs[0], KINDS[kind]))
    letters, roles = "", ""
    for now, after, kind in zip(costs, costs[1:], (KINDS[k] for k in kinds)):
        while True:
            if now[state] == DELETE + after[state]:
                letters, roles = letters + "D", roles + "-"
                break
            inserted = next(r for r in NEXT[state] if r in ROLES)
            if now[state] == INSERT + now[NEXT[state][inserted]]:
                letters, roles, state = letters + "I", roles + inserted, NEXT[state][inserted]
                continue
            kept = kind[0] in NEXT[state] and now[state] == TRUNCATED * (len(kind) - 1) + after[NEXT[state][kind[0]]]
            role = kind[0] if kept else inserted
            letters, roles, state = letters + ("K" if kept else "R"), roles + role, NEXT[state][role]
            break
    return letters, roles, state


def _flagged(turns: DataFrame) -> DataFrame:
    """Turns by conversation, each with its first fault; null roles and texts are one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(F.col("repeat"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated").otherwise("none"))
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        F.when((initial > 0) & (F.col("role") != ""), initial).otherwise(4)
        + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    return (rows.repartition("conv_id").withColumn("repeat", repeat).withColumn("fault", fault)
            .withColumn("kind", kind.cast("int")).drop("repeat"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's end: number the turns and look up the costs behind each block."""
    table = block_table()[1]
    conversation, place, behind, block = object(), 0, 0, 0
    for batch in batches:
        places, costs = [], []
        for conv_id, kind in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()):
            if conv_id != conversation:
                conversation, place, behind, block = conv_id, 0, 0, 0
            elif place % BLOCK == 0:
                behind, block = int(table[behind, block]), 0
            places.append(place)
            costs.append(behind)
            place, block = place + 1, block * len(KINDS) + kind
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64()), pa.array(costs, pa.int32())],
                                         names=[*batch.schema.names, "place", "behind"])


def _read_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's start: a row for every edit."""
    conversation, state, block, out, schema = object(), 0, [], [], None

    def end_block() -> None:
        nonlocal state
        letters, roles, state = _expanded(state, block[0]["behind"], tuple(row["kind"] for row in block))
        rows = iter(block)
        for letter, role in zip(letters, roles):
            row = {"conv_id": conversation, "text": ""} if letter == "I" else next(rows)
            new = None if letter == "D" else row["role"] if letter == "K" else ROLES[role]
            out.append(row | {"edit": letter, "new_role": new})
        block.clear()

    def end_conversation() -> None:
        nonlocal state
        while AT_END[state]:
            role, state = next((r, then) for r, then in NEXT[state].items() if r in ROLES)
            out.append({"conv_id": conversation, "text": "", "edit": "I", "new_role": ROLES[role]})
        state = 0

    def written() -> pa.RecordBatch:
        done = pa.RecordBatch.from_pylist(out, schema)
        out.clear()
        return done

    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("turn", pa.int64()),
                            *((c, pa.string()) for c in ("role", "text", "fault", "edit", "new_role"))])
        for row in batch.to_pylist():
            if row["conv_id"] != conversation:
                end_conversation()
                conversation = row["conv_id"]
            block.append(row)
            if row["place"] % BLOCK == 0:
                end_block()
        yield written()
    if schema:
        end_conversation()
        yield written()


def repair(turns: DataFrame) -> DataFrame:
    """Edits that put conversations right; takes ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row is a turn with its ``fault`` (blank, duplicate, truncated or none)
    and its ``edit``: K keeps it, R sets ``new_role``, D deletes it (no
    ``new_role``), and I is an empty turn put in, which has no ``turn``. The rows
    of a conversation follow each other in order within a partition.

    Turns are taken by number, those without one first, then by role and text.
    Null roles and texts count as one space, and rows without a ``conv_id`` make
    one conversation. An empty table gives no rows; other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    given = f"conv_id {kind}, turn long, role string, text string, fault string"
    back = [F.col("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.asc("kind")]
    numbered = (_flagged(turns).select("conv_id", "turn", "role", "text", "fault", "kind").sortWithinPartitions(*back)
                .mapInArrow(_read_back, f"{given}, kind int, place long, behind int")
                .sortWithinPartitions("conv_id", F.desc("place")))
    return numbered.mapInArrow(_read_on, f"{given}, edit string, new_role string")


class _Summary:
    """What is counted of one conversation while its edits pass by."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.first, self.last, self.before = conv_id, 0, None, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "none"), 0)
        self.illegal, self.cost, self.audit, self.text, self.empty = 0, 0, bytearray(), hashlib.sha256(), True

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit += edit.encode()
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            self.counts[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": self.audit.decode(), "repaired_sha256": self.text.hexdigest()}


def summaries(turns: DataFrame) -> DataFrame:
    """A row per conversation: its faults, what the repair costs, its edits, and a digest of the repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    can't follow each other, both before the repair.
    """
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    edits = repair(turns)
    kind = edits.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            schema, done = pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in counted),
                                      ("audit", pa.string()), ("repaired_sha256", pa.string())]), []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv_id != summary.conv_id:
                    done += [summary.row()] if summary else []
                    summary = _Summary(conv_id)
                summary.add(*edit)
            yield pa.RecordBatch.from_pylist(done, schema)
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row()], schema)
    return edits.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in counted)
                            + ", audit string, repaired_sha256 string")
