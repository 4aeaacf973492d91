"""Repair of damaged conversations with as few edits as possible.

A repaired conversation has at most one system turn, at the beginning, and then
user and assistant turns by turns. Which edits are cheapest from some turn on
depends only on the roles and faults of the turns that follow and on the role
that must come next. Conversations that end alike therefore share that part of
the work: their signatures, read from the end, form an automaton, and each of
its nodes is solved once for each role that may be expected there, for all
conversations at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.storage import saved

BLANKS = " \t\n\v\f\r"
ENDINGS = ".!?"
ALLOWED_PAIRS = {"su", "ua", "au"}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# States are named after the last role; this one must come next.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
MUST_GO = "x"

Choices = dict[str, tuple[int, str]]


def at_end() -> Choices:
    """Cost and next edit for each state where no turn follows."""
    return {"": (0, ""), "s": (2 * INSERT, "I"), "u": (INSERT, "I"), "a": (0, "")}


def before(turn: str, rest: Choices) -> Choices:
    """Cost and next edit for each state before ``turn``, a letter of a signature, given those after it.

    Of equally cheap edits the first in the alphabet is taken. No two edits of
    a state share a letter, so this gives the first of all cheapest audits.
    """
    choices, cut_off = {}, CUT_OFF if turn.isupper() else 0
    for state, role in NEXT.items():
        options = [(DELETE + rest[state][0], "D")]
        if turn != MUST_GO:
            options.append((RENAME + cut_off + rest[role[0]][0], "R"))
            if turn.lower() == role[0] or (turn.lower(), state) == ("s", ""):
                options.append((cut_off + rest[turn.lower()][0], "K"))
        choices[state] = min(options)
    for _ in "ua":  # a cheapest repair never inserts more than one pair in one place
        for state, role in NEXT.items():
            choices[state] = min(choices[state], (INSERT + choices[role[0]][0], "I"))
    return choices


def solve(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """The cost and audit of each signature; neighbours should end alike, as they share that part."""
    ends, last = [at_end()], ""
    for signature in signatures:
        shared = 0
        while shared < min(len(last), len(signature)) and last[-1 - shared] == signature[-1 - shared]:
            shared += 1
        del ends[shared + 1:]
        for turn in reversed(signature[:len(signature) - shared]):
            ends.append(before(turn, ends[-1]))
        audit, state, left = [], "", len(signature)
        while edit := ends[left][state][1]:
            audit.append(edit)
            if edit != "D":
                state = signature[len(signature) - left].lower() if edit == "K" else NEXT[state][0]
            left -= edit != "I"
        yield ends[-1][""][0], "".join(audit)
        last = signature


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def signatures(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: how many turns have which fault, and its ``signature``.

    The signature has one letter per turn: the role's initial (``o`` for other
    roles), in upper case if the text is cut off, or ``x`` if the turn must go.
    Turns are read in order; only their letters are kept.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
        kind = None
        now, counts, letters, before_it, seen = object(), {}, [], "", [None, None, 0]

        def closed() -> list:
            gaps = seen[1] - seen[0] + 1 - seen[2] if seen[2] else 0
            return [now, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], "".join(letters)]

        def out(rows: list[list]) -> pa.RecordBatch:
            return _columns(rows, names, [kind, *[pa.int64()] * 5, pa.string()])

        for batch in batches:
            kind, done = batch.column("key").type, []
            for key, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "initial", "fault"))):
                if key != now:
                    if letters:
                        done.append(closed())
                    now, counts, letters, before_it, seen = key, dict.fromkeys(names[2:6], 0), [], "", [None, None, 0]
                if turn is not None and turn != seen[1]:  # turns come in order
                    seen = [turn if seen[0] is None else seen[0], turn, seen[2] + 1]
                if fault:
                    counts[fault] += 1
                counts["illegal"] += bool(letters) and before_it + initial not in ALLOWED_PAIRS
                before_it = initial
                letter = initial if initial in ("s", "u", "a") else "o"
                letters.append(MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield out(done)
        if letters:
            yield out([closed()])

    rows = _ordered(turns, key).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    written = F.rtrim(F.col("text"), F.lit(BLANKS))
    rows = rows.withColumn("again", again).select(
        "key", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"),
        F.when(written == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.right(written, F.lit(1)).isin(*ENDINGS), "truncated").alias("fault"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.sortWithinPartitions("key", "turn", "role", "text").select("key", "turn", "initial", "fault")
            .mapInArrow(read, f"key {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")
            .withColumnRenamed("key", key))


def _columns(rows: list[list], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation its faults, the ``cost`` of the cheapest repair and its ``audit``, one letter per edit.

    Turns are ordered by ``turn``, nulls first, then by role and text; a null
    role or text is one space. A turn without text other than blanks, or whose
    role and text came before, must go. Letters are those of ``EDITS``. Null
    keys are one conversation; an empty table has none. The result is written,
    so the repair below reads what was decided here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = list(solve(iter(batch.column("signature").to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("signature"), pa.array([c for c, _ in solved], pa.int64()), pa.array([a for _, a in solved], pa.string())],
                ["signature", "cost", "audit"])

    found = saved(signatures(turns, key), "turn-signatures")
    # In order of their ends, signatures that share a node of the automaton come one after another.
    alike = (found.select("signature", F.reverse("signature").alias("end")).distinct()
             .repartitionByRange("end").sortWithinPartitions("end").select("signature"))
    plans = alike.mapInArrow(run, "signature string, cost long, audit string")
    return saved(found.join(plans, "signature").drop("signature"), "repair-plans")


def repair(turns: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The edits of every conversation in order: ``key``, ``step``, ``edit``, ``role``, ``text``.

    Rows whose ``edit`` is not ``delete`` are the repaired conversation.
    Inserted turns have an empty text. Conversations are whole and in order
    within a partition; they stream through, so they may be of any length.
    """
    names = ["key", "step", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, audit, step, state, kind = None, "", 0, "", None

        def edited(role: str | None = None, text: str = "") -> Iterator[list]:
            """The next turn's edit with all inserts before it, or the inserts at the end."""
            nonlocal step, state
            while step < len(audit):
                edit = audit[step]
                step += 1
                new = role if edit in "KD" else NEXT[state]
                state = state if edit == "D" else new[0]
                yield [now, step, EDITS[edit], new, "" if edit == "I" else text]
                if edit != "I":
                    return

        for batch in batches:
            kind, done = batch.column("key").type, []
            for key, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "audit", "role", "text"))):
                if plan is None:
                    done += edited(role, text)
                else:
                    done += edited()
                    now, audit, step, state = key, plan, 0, ""
            yield _columns(done, names, [kind, pa.int64(), *[pa.string()] * 3])
        if kind is not None:
            yield _columns(list(edited()), names, [kind, pa.int64(), *[pa.string()] * 3])

    rows = _ordered(turns, key).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(key).alias("key"), "audit")
    kind = rows.schema["key"].dataType.simpleString()
    return (heads.unionByName(rows, allowMissingColumns=True).repartition("key")
            .sortWithinPartitions("key", F.isnull("audit"), "turn", "role", "text").select("key", "audit", "role", "text")
            .mapInArrow(run, f"key {kind}, step long, edit string, role string, text string").withColumnRenamed("key", key))
