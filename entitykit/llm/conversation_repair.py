"""Repairs the structure of chat conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns may be kept, given another role, deleted, or inserted with an empty
text.  Blank and repeated turns have to go; a turn whose text breaks off costs as much as an
inserted one if it stays.

The cheapest edits are found by depth-first branch and bound: a stack of open prefixes, a
lower bound on what the remaining turns cost, the best repair so far, and for each turn and
state the best prefix that reached it.  Of equally cheap repairs the one whose edits come
first in the alphabet is taken, so a result never depends on the order of the search.

Conversations are read in order as a stream, ``BLOCK`` turns at a time.  For a long one only
the best repair for each state at the end of a block is carried on, so memory does not grow
with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 32
RETITLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}

# states: nothing yet, after the system turn, after a user turn, after an assistant turn
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (START, ASSISTANT)

REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    unwanted: bool = False  # blank or repeated
    broken: bool = False


def least_edits(turns: list[Turn], entry: int, exits: Iterable[int], last: bool) -> tuple[int, str] | None:
    """``(cost, edits)`` of the best way from state ``entry`` to one of ``exits``, if there is one.

    Edits are ``K`` keep, ``R`` other role, ``D`` delete and ``I`` insert.  Turns are inserted before others;
    after the last turn only if it is the ``last`` of its conversation.
    """
    n = len(turns)
    bound = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        bound[i] = bound[i + 1] + (DELETE if turns[i].unwanted or turns[i].broken else 0)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, entry)]
    while stack:
        cost, edits, i, state = stack.pop()
        if best and (cost + bound[i], edits) > (best[0], best[1][: len(edits)]):
            continue
        if (i, state) in reached and reached[i, state] <= (cost, edits):
            continue
        reached[i, state] = cost, edits
        if i == n and state in exits:
            best = min(best, (cost, edits)) if best else (cost, edits)
            continue
        after = NEXT[state, EXPECTED[state][0]]
        ways = [(cost + INSERT, edits + "I", i, after)] if i < n or last else []
        if i < n:
            turn = turns[i]
            ways.append((cost + DELETE, edits + "D", i + 1, state))
            if not turn.unwanted:
                stay = cost + (BROKEN if turn.broken else 0)
                kept = NEXT.get((state, turn.role[:1]))
                if kept != after:
                    ways.append((stay + RETITLE, edits + "R", i + 1, after))
                if kept is not None:
                    ways.append((stay, edits + "K", i + 1, kept))
        # the cheapest is looked at first
        stack.extend(sorted(ways, key=lambda w: (w[0] + bound[w[2]], w[1]), reverse=True))
    return best


def replay(turns: Iterable[Turn], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of the turns that ``edits`` leave, from state ``state`` on."""
    rest = iter(turns)
    for edit in edits:
        if edit == "D":
            next(rest)
            continue
        turn = Turn(EXPECTED[state], "") if edit == "I" else next(rest)
        role = turn.role if edit == "K" else EXPECTED[state]
        state = NEXT[state, role[0]]
        yield role, turn.text


@dataclass
class Repair:
    """One conversation on its way through the search."""

    # per state at the end of the turns so far: cost, edits and hash of the repaired text
    best: dict = field(default_factory=lambda: {START: (0, "", hashlib.sha256())})
    block: list[Turn] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    numbers: list[int] = field(default_factory=list)  # smallest, largest and latest turn number
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("distinct", "blank", "duplicate", "truncated", "illegal"), 0))
    before: str | None = None

    def add(self, number: int | None, role: str, text: str) -> None:
        if len(self.block) == BLOCK:
            self.close_block(last=False)
        if number is not None:
            self.counts["distinct"] += not self.numbers or self.numbers[2] != number
            self.numbers = [self.numbers[0] if self.numbers else number, number, number]
        words = text.rstrip(SPACE)
        own = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = None
        if not words:
            fault = "blank"
        elif own in self.seen:
            fault = "duplicate"
        elif not words.endswith(ENDINGS):
            fault = "truncated"
        self.seen.add(own)
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.before = role[:1]
        self.block.append(Turn(role, text, fault in ("blank", "duplicate"), fault == "truncated"))

    def close_block(self, last: bool) -> None:
        found: dict[int, tuple] = {}
        for exits in ([COMPLETE] if last else [(s,) for s in range(4)]):
            ways = []
            for entry, (cost, edits, _) in self.best.items():
                way = least_edits(self.block, entry, exits, last)
                if way:
                    ways.append((cost + way[0], edits + way[1], entry, way[1]))
            if ways:
                cost, edits, entry, own = min(ways)
                text = self.best[entry][2].copy()
                empty = self.best[entry][1].strip("D") == ""
                for role, words in replay(self.block, own, entry):
                    text.update(f"{'' if empty else chr(10)}{role}:{words}".encode("utf-8", "surrogatepass"))
                    empty = False
                found[exits[0]] = cost, edits, text
        self.best, self.block = found, []

    def report(self) -> list:
        self.close_block(last=True)
        (cost, edits, text), = self.best.values()
        c = self.counts
        gaps = self.numbers[1] - self.numbers[0] + 1 - c["distinct"] if self.numbers else 0
        return [gaps, c["blank"], c["duplicate"], c["truncated"], c["illegal"], cost, edits, text.hexdigest()]


def _in_order(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations (conv_id, turn, role, text)``.

    ``blank``, ``duplicate`` and ``truncated`` count the turns with each fault, the first that
    applies; ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the
    turn numbers that are missing.  ``cost`` and ``audit`` describe the cheapest repair, and
    ``repaired_sha256`` is the hash of its ``role:text`` lines.

    Turns are taken by number, nulls first, and by role and text within a number.  A null role
    or text counts as empty.  Other columns are ignored.
    """
    rows = _in_order(conversations)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for part in parts:
                yield from zip(*(part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")))

        def reports() -> Iterator[list]:
            for conv_id, own in groupby(turns(), key=lambda r: r[0]):
                repair = Repair()
                for _, number, role, text in own:
                    repair.add(number, role, text)
                yield [conv_id, *repair.report()]

        yield from _batches(reports(), schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = _arrow_schema(rows, f"conv_id {kind}, {REPORT}")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kind}, {REPORT}"
    )


def repaired_turns(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: the repaired conversations, turns numbered from 0.

    ``reports`` comes from ``repair_conversations``; its edits are applied to the same turns.
    """
    rows = _in_order(conversations).select("*", F.lit(None).cast("string").alias("audit"))
    heads = reports.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit"
    )

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for part in parts:
                yield from zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")))

        def repaired() -> Iterator[list]:
            for conv_id, own in groupby(turns(), key=lambda r: r[0]):
                edits = next(own)[3]
                for number, (role, text) in enumerate(replay((Turn(r[1], r[2]) for r in own), edits, START)):
                    yield [conv_id, number, role, text]

        yield from _batches(repaired(), schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, turn bigint, role string, text string"
    schema = _arrow_schema(rows, ddl)
    # the edits of a conversation come before its turns
    first: Column = F.col("audit").isNull()
    return rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", first, "turn", "role", "text").mapInArrow(run, ddl)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def _batches(rows: Iterator[list], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[list] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
