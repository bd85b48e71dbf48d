"""Cheapest repair of conversations whose turns got lost, repeated or cut off.

A good conversation is an optional system turn and then pairs of a user and an
assistant turn. Each row is kept, given another role or deleted, and empty
turns may be inserted; the cheapest edits win, of equally cheap ones those
whose initials come first in ASCII. They are found depth first: a stack holds
what is still to try, and a branch ends where its cost and the least that the
rest can cost exceed the best repair so far, or where a better way to the same
row and role is known.

Conversations are streamed in turn order, a few rows at a time. What
crosses such a border is the best repair for each role the next turn may need,
so a conversation can be longer than memory. Rows are held back only
while two repairs with different beginnings are both still possible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.common import slices

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROWS_AT_ONCE = 16
#: What any repair of a stretch can be turned into another for: a missing pair of turns.
SLACK = 2 * INSERT

START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Row:
    role: str
    text: str
    fault: str | None = None


@dataclass
class Stretch:
    """The edits of some rows, and the role before them."""

    rows: list[Row]
    before: int
    edits: str

    def turns(self) -> Iterator[tuple[str, str, str]]:
        """``edit, role, text`` of every edit; the role and text of a deleted row are its own."""
        state, rows = self.before, iter(self.rows)
        for edit in self.edits:
            row = Row("", "") if edit == "I" else next(rows)
            if edit == "D":
                yield edit, row.role, row.text
                continue
            state = INITIALS[row.role[0]] if edit == "K" else FOLLOWS[state]
            yield edit, row.role if edit == "K" else ROLES[state], row.text


@dataclass
class Repair:
    """A repair of all rows so far; ``open`` holds what isn't common to all repairs that may still win."""

    cost: int = 0
    edits: str = ""
    open: list[Stretch] = field(default_factory=list)


def _least(row: Row) -> int:
    return DELETE if row.fault else 0 if row.role[:1] in INITIALS else REROLE


def suffix_bounds(rows: list[Row]) -> list[int]:
    """What the rows from each place on cost at least.

    Of two neighbours with the same role one has to change, so pairs of them are
    counted, no row in two of them.
    """
    least = [*map(_least, rows), 0]
    found = [0] * (len(rows) + 2)
    for i in reversed(range(len(rows))):
        pair = i + 1 < len(rows) and not least[i] + least[i + 1] and rows[i].role[0] == rows[i + 1].role[0]
        found[i] = max(least[i] + found[i + 1], pair + least[i] + least[i + 1] + found[i + 2])
    return found


def _moves(row: Row, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, initial and role after each edit of a row, the dearest first."""
    yield DELETE, "D", state
    if row.fault in (BLANK, DUPLICATE):
        return
    more, role = CUT_OFF if row.fault else 0, INITIALS.get(row.role[:1])
    yield more + REROLE, "R", FOLLOWS[state]
    if role == FOLLOWS[state] or role == SYSTEM and state == START:
        yield more, "K", role


def search(rows: list[Row], begun: dict[int, Repair], last: bool) -> dict[int, Repair]:
    """The best repair up to the end of ``rows`` for each role before it, continuing those in ``begun``.

    With ``last``, only the best whole conversation, under its last role.
    """
    rest = suffix_bounds(rows)
    best: tuple[int, str] | None = None
    known: dict[tuple[int, int], tuple[int, str, int]] = {}
    stack = [(r.cost, r.edits, 0, state, state) for state, r in begun.items()]
    while stack:
        cost, edits, at, state, origin = stack.pop()
        if best and ((cost + rest[at], edits) > best if last else cost + rest[at] > best[0] + SLACK):
            continue
        if (at, state) in known and known[at, state] <= (cost, edits, origin):
            continue
        known[at, state] = cost, edits, origin
        if at == len(rows) and (not last or state in (START, ASSISTANT)):
            best = min(best, (cost, edits)) if best else (cost, edits)
        if last or at < len(rows):
            stack.append((cost + INSERT, edits + "I", at, FOLLOWS[state], origin))
        if at < len(rows):
            stack += [(cost + more, edits + e, at + 1, after, origin) for more, e, after in _moves(rows[at], state)]
    found = {}
    for state in FOLLOWS:
        cost, edits, origin = known.get((len(rows), state), (0, "", None))
        if origin is None or (last and (cost, edits) != best) or cost > best[0] + SLACK:
            continue
        own = Stretch(rows, origin, edits[len(begun[origin].edits):])
        found[state] = Repair(cost, edits, [*begun[origin].open, own])
    return found


def repair_rows(rows: Iterator[Row], at_once: int = ROWS_AT_ONCE) -> Iterator[Stretch]:
    """Stretches of the cheapest repair of one conversation, as soon as they are certain."""
    repairs, ahead = {START: Repair()}, list(islice(rows, at_once))
    while True:
        own, ahead = ahead, list(islice(rows, at_once))
        repairs = search(own, repairs, last=not ahead)
        left = list(repairs.values())
        while left[0].open and all(r.open and r.open[0] is left[0].open[0] for r in left):
            certain = left[0].open[0]
            for r in left:
                r.open, r.edits = r.open[1:], r.edits[len(certain.edits):]
            yield certain
        if not ahead:
            return


def _fault(text: str, repeated: bool) -> str | None:
    seen = text.rstrip(WHITE_SPACE)
    return BLANK if not seen else DUPLICATE if repeated else None if seen[-1] in ".!?" else TRUNCATED


def in_turn_order(turns: DataFrame) -> DataFrame:
    """Rows of each conversation side by side, with the turn that first had their role and text.

    That turn comes from an aggregate over the corpus, so nobody has to remember
    what a long conversation has said.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    ).withColumn("said", F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))))
    first = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    first = first.where("times > 1").select(F.col("conv_id").alias("own"), F.col("said").alias("same"), "first")
    joined = rows.join(first, rows.conv_id.eqNullSafe(first.own) & (rows.said == first.same), "left")
    later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    return joined.select("conv_id", "turn", "role", "text", later.alias("later")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )


class Conversation:
    """Turns of one conversation on their way to repair, and what was wrong with them."""

    def __init__(self, rows: Iterator[tuple]):
        self.rows, self.faults, self.illegal = rows, {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0
        self.turns, self.least, self.most, self.cost = 0, None, None, 0

    def __iter__(self) -> Iterator[Row]:
        before = None
        for _, turn, role, text, later in self.rows:
            if turn is not None and turn != self.most:
                self.least, self.most, self.turns = turn if self.least is None else self.least, turn, self.turns + 1
            fault = _fault(text, later or before == (role, text))
            if fault:
                self.faults[fault] += 1
            self.illegal += before is not None and before[0][:1] + role[:1] not in ("su", "ua", "au")
            before = role, text
            yield Row(role, text, fault)

    @property
    def gaps(self) -> int:
        return 0 if self.least is None else self.most - self.least + 1 - self.turns


def _packed(batches: Iterator[pa.RecordBatch], schema: pa.Schema, build) -> Iterator[pa.RecordBatch]:
    """What ``build`` makes of each conversation, in batches; conv_id keeps its type."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conv_id"), *schema])
    rows = build(_conversations(chain([first], batches)))
    while some := list(islice(rows, 1024)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation]]:
    rows = (row for b in slices(batches, 1024) for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, own in groupby(rows, key=lambda r: r[0]):
        yield key, Conversation(own)


def edit_cost(stretch: Stretch) -> int:
    rows, cost = iter(stretch.rows), 0
    for edit in stretch.edits:
        fault = None if edit == "I" else next(rows).fault
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault and edit != "D" else 0)
    return cost


def repair_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the repaired conversations, and what was deleted from them.

    ``edit`` is K (kept), R (other role), I (inserted) or D (deleted, no part of
    the result). Rows of ``conv_id, turn, role, text`` go by turn (nulls first),
    then role and text; a null role or text is empty, and other columns are
    ignored. Rows without conv_id are one conversation.
    """
    rows = in_turn_order(turns)

    def build(conversations: Iterator[tuple[object, Conversation]]) -> Iterator[tuple]:
        for key, conversation in conversations:
            edited = (turn for stretch in repair_rows(iter(conversation)) for turn in stretch.turns())
            yield from ((key, place, *turn) for place, turn in enumerate(edited))

    schema = pa.schema([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _packed(batches, schema, build), f"conv_id {id_type}, place bigint, edit string, role string, text string"
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair.

    ``gaps`` counts turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` rows by their first fault, and ``illegal``
    neighbours that don't take turns. ``audit`` has the initial of every edit,
    ``repaired_sha256`` is of ``role:text`` lines. ``repair_turns`` says how
    rows are ordered and nulls treated; an empty table gives an empty result.
    """
    rows = in_turn_order(turns)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]

    def build(conversations: Iterator[tuple[object, Conversation]]) -> Iterator[tuple]:
        for key, conversation in conversations:
            edits, cost, lines, between = [], 0, hashlib.sha256(), b""
            for stretch in repair_rows(iter(conversation)):
                edits.append(stretch.edits)
                cost += edit_cost(stretch)
                for edit, role, text in stretch.turns():
                    if edit != "D":
                        lines.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                        between = b"\n"
            yield (key, conversation.gaps, *conversation.faults.values(), conversation.illegal, cost, "".join(edits),
                   lines.hexdigest())

    schema = pa.schema([*((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _packed(batches, schema, build),
        f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string",
    )
