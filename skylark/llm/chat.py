"""Chat formatting: conversations as marked-up turns with a loss flag per segment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """What surrounds a turn, which roles are learned, and which role may follow which state.

    ``follows`` maps (state, role) to the next state; the machine begins in
    ``start``. A role that may not come next marks its turn as out of order,
    and the machine goes on from the state named after that role.
    """

    begin: str
    middle: str
    end: str
    learned: frozenset[str]
    follows: dict[tuple[str, str], str]


CHAT = Template(
    begin="<|im_start|>", middle="<|im_sep|>", end="<|im_end|>", learned=frozenset({"assistant"}),
    follows={("start", "system"): "system", ("start", "user"): "user", ("system", "user"): "user",
             ("user", "assistant"): "assistant", ("assistant", "user"): "user"})

SEGMENTS = "array<struct<text: string, loss: boolean>>"


def escape(text: str) -> str:
    """Control strings begin with ``<|``; one backslash more between the two breaks them up."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def segments(role: str, text: str, template: Template = CHAT) -> list[tuple[str, bool]]:
    return [(template.begin + escape(role) + template.middle, False), (escape(text), role in template.learned), (template.end, False)]


def read_back(formatted: str, template: Template = CHAT) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, or part of one."""
    parts = "(.*?)".join(re.escape(mark) for mark in (template.begin, template.middle, template.end))
    return [(unescape(role), unescape(text)) for role, text in re.findall(parts, formatted, re.DOTALL)]


def format_turns(turns: DataFrame, template: Template = CHAT, key: str = "conv_id") -> DataFrame:
    """One row per turn, conversations whole and in order within a partition.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns
    of their own, and a null role or text is empty. Returns ``key``,
    ``position``, ``segments`` (their texts joined are the formatted turn) and
    ``in_order``. The turns stream through, so a conversation may be longer
    than a task's memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, position = object(), "start", 0
        for batch in batches:
            made, places, right = [], [], []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text"))):
                if conversation != now:
                    now, state, position = conversation, "start", 0
                following = template.follows.get((state, role))
                right.append(following is not None)
                state = following or role
                made.append([{"text": t, "loss": loss} for t, loss in segments(role, text, template)])
                places.append(position)
                position += 1
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(places, pa.int64()), pa.array(made, kind), pa.array(right, pa.bool_())],
                ["key", "position", "segments", "in_order"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(F.col(key).alias("key"), "turn", text("role"), text("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
            .mapInArrow(run, f"key {kind}, position long, segments {SEGMENTS}, in_order boolean").withColumnRenamed("key", key))
