"""Chat transcripts rendered with any template, with the place of every turn.

A template is a function from a list of turns to a string, and nothing else is
known about it. It is rendered for one turn more at a time. Where the new
output continues the last one, what was added is the new turn's span. A
template that changes what it wrote before can't be used for incremental
training, and is reported with the turn where it does so.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.common import slices

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

MARK, END = "### ", " </turn>\n"
#: Characters that control strings are made of, and how a text writes them.
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
UNESCAPES = {v[1]: k for k, v in ESCAPES.items()}


def escape(text: str) -> str:
    """``text`` without control characters, so that it can't end or begin a turn."""
    return text.translate(str.maketrans(ESCAPES))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: UNESCAPES[m[1]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text </turn>`` for each turn."""
    return "".join(f"{MARK}{escape(role)}: {escape(text)}{END}" for role, text in turns)


def read_turn(span: str) -> Turn:
    """Role and text of one turn that ``marked_turns`` wrote."""
    if not span.startswith(MARK) or not span.endswith(END):
        raise ValueError(f"not a turn: {span[:80]!r}")
    role, _, text = span[len(MARK):-len(END)].partition(": ")
    return unescape(role), unescape(text)


@dataclass
class Rendering:
    """What successive renderings of a conversation showed."""

    text: str = ""
    ends: list[int] = field(default_factory=list)
    rewritten_at: int | None = None


def render_turns(turns: list[Turn], template: Template) -> Rendering:
    """Render prefixes of ``turns`` and locate each turn's span from what changed.

    ``ends[i]`` is where turn i ends in ``text``. At the first turn that
    changes earlier output, ``rewritten_at`` names it and spans end there.
    """
    seen = Rendering()
    for count in range(1, len(turns) + 1):
        text = template(turns[:count])
        if seen.rewritten_at is None:
            if text.startswith(seen.text):
                seen.ends.append(len(text))
            else:
                seen.rewritten_at = count - 1
        seen.text = text
    return seen


FORMATTED = T.StructType([
    T.StructField("n_turns", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("loss_turns", T.ArrayType(T.LongType())),
    T.StructField("rewritten_at", T.LongType()),
])


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, trained_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id``, the rendered ``text``, the character position ``ends``
    of each turn in it, ``loss_turns`` (turns of ``trained_roles``) and
    ``rewritten_at``, null for a template that only appends. Turns go by
    ``turn`` (nulls first), ties by role and text; repeated rows are turns of
    their own. A null role or text is empty. Conversations are sorted, not
    gathered: a task holds one at a time.
    """
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in slices(batches, 1024):
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

        schema = None
        for key, group in groupby(each(), key=lambda r: r[0]):
            own = [(role, text) for _, role, text in group]
            seen = render_turns(own, template)
            schema = schema or arrow_schema()
            yield pa.RecordBatch.from_pylist([{
                "conv_id": key, "n_turns": len(own), "text": seen.text, "ends": seen.ends,
                "loss_turns": [i for i, (role, _) in enumerate(own) if role in trained_roles],
                "rewritten_at": seen.rewritten_at,
            }], schema)

    id_type = pa.string() if isinstance(kind.dataType, T.StringType) else pa.int64()

    def arrow_schema() -> pa.Schema:
        return pa.schema([
            ("conv_id", id_type), ("n_turns", pa.int64()), ("text", pa.string()), ("ends", pa.list_(pa.int64())),
            ("loss_turns", pa.list_(pa.int64())), ("rewritten_at", pa.int64()),
        ])

    return rows.mapInArrow(run, T.StructType([kind, *FORMATTED.fields]))


def read_back(text: str, ends: list[int]) -> list[Turn]:
    """The turns of a conversation that ``marked_turns`` rendered."""
    return [read_turn(text[a:b]) for a, b in zip([0, *ends], ends)]
