"""Secrets in texts: known shapes, and literals assigned to names that sound secret."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "named"]

# One name-literal pair of source code or configuration: name = "...", "name": '...', name: bare, name := bare, name => "...".
# A name is taken whole from its first letter on, so that a long word is looked at once and not from each of its letters.
PAIR = re.compile(r"""(?x)
    (?<![\w$.-]) (?:(?![A-Za-z_$])[\w$.-])*+
    (?P<name>[A-Za-z_$][\w$.-]*+) ["']? \]? [ \t]*+ (?: :[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+= | := | => | = (?!=) | : (?!:) ) [ \t]*
    (?: [rbuf]? "(?P<double>(?:[^"\\\n]|\\.)*)" | [rbuf]? '(?P<single>(?:[^'\\\n]|\\.)*)' | (?P<bare>[^\s"',;(){}\[\]<>]+) )""")
# How much a word in the target name says that the value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
             "credentials": 3, "private": 2, "auth": 1, "key": 1, "access": 1, "api": 1, "signature": 1, "salt": 1}
LEAST_SCORE = 4.0
# From this weight on the name alone decides.
SURE_NAME = 3
# Values that stand for a secret kept elsewhere, or for none.
PLACEHOLDER = re.compile(
    r"""(?xis) \s* | (.)\1* | \$\w+ | %\w+%? | %\(\w+\)s | [$#]?\{.*\} | \$\(.*\) | <.*> | \[.*\] | your[_-][\w-]+ |
    none | null | nil | undefined | true | false | changeme | change[\s_-]me | placeholder | redacted | todo | string | required | optional""")
# An unquoted name, path of names or small number.
REFERENCE = re.compile(r"[A-Za-z_$][A-Za-z_$]*|[A-Za-z_$][\w$]*(?:(?:\.|->|::)[A-Za-z_$][\w$]*)+|\d{1,3}")


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def name_weight(name: str) -> int:
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return sum(SENSITIVE.get(w.lower(), 0) for w in dict.fromkeys(words))


def literal_weight(value: str) -> float:
    """0 for short, spaced or wordlike values, up to 3 for long random ones."""
    if len(value) < 8 or re.search(r"\s", value) or re.fullmatch(r"[A-Za-z]?[a-z]+", value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(3.0, bits / 2 + kinds / 4)


def stands_alone(value: str, quoted: bool) -> bool:
    """Whether ``value`` is itself what a sensitive name holds: no placeholder and no plain reference."""
    return not PLACEHOLDER.fullmatch(value) and (quoted or not REFERENCE.fullmatch(value))


def named_literals(text: str) -> list[Span]:
    """Literals whose own name, or a later name they are assigned to, is sensitive enough.

    Only lines with an assignment sign are lexed. A bare value that is the name
    of an earlier pair passes its sensitivity on to that pair's literal.
    """
    found: list[Span] = []
    constants: dict[str, tuple[int, int, str, bool]] = {}
    at = 0
    while (sign := re.compile("[=:]").search(text, at)):
        start, end = text.rfind("\n", at, sign.start()) + 1 or at, text.find("\n", sign.start())
        end = len(text) if end < 0 else end
        for pair in PAIR.finditer(text, start, end):
            group = next(g for g in ("double", "single", "bare") if pair[g] is not None)
            name, literal = pair["name"], (*pair.span(group), pair[group], group != "bare")
            if group == "bare" and pair[group] in constants:
                literal = constants[pair[group]]
            constants[name] = literal
            weight, value = name_weight(name), literal_weight(literal[2])
            if weight > 1 and value and weight + value >= LEAST_SCORE or weight >= SURE_NAME and stands_alone(*literal[2:]):
                found.append(Span(literal[0], "named", literal[1]))
        at = end
        if at >= len(text):
            break
    return list(dict.fromkeys(found))


def find_secrets(text: str) -> list[Span]:
    """Spans of secrets by start, then kind; offsets are code points, the end is exclusive."""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
        spans += named_literals(text)
    spans += [Span(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [Span(m.start(), "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) for every row; none for null and empty texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, kind)], ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; every row and column stays, null texts stay null."""
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            texts = pa.array([t and redact(t, find_secrets(t)) for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == "text" else batch.column(n) for n in names], names)

    return docs.mapInArrow(clean, docs.schema)
