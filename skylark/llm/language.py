"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of one fixed vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over its bytes finds without listing them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm import samples
from skylark.llm import wordbytes as wb

STRETCH = 24                # longer words are scored in stretches of this many bytes
LABELLED_ROWS = 3_000
UNKNOWN = "und"


# Weights of the bytes of a string, the last byte first, in its 64-bit hash.
_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(STRETCH + 1)], dtype=np.uint64)


class Table(NamedTuple):
    """The pieces of one length: each has a slot of its own, found by a product with ``factor``."""

    factor: np.uint64
    shift: np.uint64
    slots: np.ndarray       # number of the piece, counted from 1
    codes: np.ndarray       # hash of the piece in that slot


class Model(NamedTuple):
    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray     # per piece and language; row 0 is for strings that are no piece


def vocabulary(model_file: str) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary that fit in a stretch with its blank, and every single byte."""
    known = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {known.id_to_piece(k).replace("▁", " ").lower().encode() for k in range(known.get_piece_size())
              if not (known.is_control(k) or known.is_byte(k) or known.is_unknown(k))}
    return sorted({p for p in pieces if 1 < len(p) <= STRETCH + 1} | {bytes([b]) for b in range(256)})


def _tables(pieces: list[bytes]) -> list[Table | None]:
    """Per length, from one byte on, where to find the pieces of that length."""
    tables: list[Table | None] = []
    rng = np.random.default_rng(0)
    for length in range(1, max(map(len, pieces)) + 1):
        number = np.array([k + 1 for k, piece in enumerate(pieces) if len(piece) == length], dtype=np.int32)
        if not len(number):
            tables.append(None)
            continue
        text = np.frombuffer(b"".join(pieces[k - 1] for k in number), np.uint8).reshape(-1, length)
        code = ((text[:, ::-1].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[:length]).sum(axis=1, dtype=np.uint64)
        bits = max(8, 2 * len(number).bit_length() - 2)
        while True:
            factor, shift = rng.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1), np.uint64(64 - bits)
            slot = code * factor >> shift
            if len(np.unique(slot)) == len(slot):
                break
        slots, codes = np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.uint64)
        slots[slot], codes[slot] = number, code
        tables.append(Table(factor, shift, slots, codes))
    return tables


def _stretches(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes of each word, a blank first; their count; the word they belong to."""
    count = -(-(end - start) // STRETCH)
    owner = np.repeat(np.arange(len(start)), count)
    at = start[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    size = np.minimum(end[owner] - at, STRETCH)
    place = at[:, None] + np.arange(-1, STRETCH)
    text = np.where(place < (at + size)[:, None], raw[np.clip(place, 0, max(len(raw) - 1, 0))], 0).astype(np.int64)
    text[at == start[owner], 0] = 0x20
    return text, size + 1, owner


def _ending(text: np.ndarray, end: int, tables: list[Table | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces that end before byte ``end``, by length: the rows that have one, and its number."""
    code = np.zeros(len(text), np.uint64)
    for length, table in enumerate(tables[:end], 1):
        code = code + (text[:, end - length].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[length - 1]
        if table:
            slot = code * table.factor >> table.shift
            rows = np.flatnonzero(table.codes[slot] == code)
            yield length, rows, table.slots[slot[rows]]


def forward(text: np.ndarray, tables: list[Table | None], chances: np.ndarray) -> np.ndarray:
    """Probability of the first 0, 1, 2 ... bytes of each row, per language."""
    sums = np.zeros((text.shape[1] + 1, len(text), chances.shape[1]))
    sums[0] = 1
    for end in range(1, text.shape[1] + 1):
        for length, rows, number in _ending(text, end, tables):
            sums[end, rows] += sums[end - length, rows] * chances[number]
    return sums


def _expected(text: np.ndarray, size: np.ndarray, weight: np.ndarray, tables: list[Table | None], chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, over all their segmentations."""
    ahead = forward(text, tables, chance[:, None])[:, :, 0]
    rows = np.arange(len(text))
    back = np.zeros_like(ahead)
    back[size, rows] = weight / np.maximum(ahead[size, rows], 1e-300)
    found = np.zeros(len(chance))
    for end in range(text.shape[1], 0, -1):
        for length, at, number in _ending(text, end, tables):
            part = chance[number] * back[end, at]
            found += np.bincount(number, ahead[end - length, at] * part, minlength=len(chance))
            back[end - length, at] += part
    return found


def train(rows: pd.DataFrame, pieces: list[bytes], passes: int = 4) -> Model:
    """Piece probabilities of each ``lang`` from its ``text`` rows, by expectation maximisation."""
    tables = _tables(pieces)
    languages = sorted(rows["lang"].unique())
    chances = np.zeros((len(pieces) + 1, len(languages)))
    for k, language in enumerate(languages):
        words: Counter = Counter()
        for text in rows.loc[rows["lang"] == language, "text"]:
            words.update("".join(c.lower() if c.isascii() else c for c in text).split())
        raw, bounds = wb.utf8(pa.array(list(words), pa.string()))
        text, size, owner = _stretches(raw, bounds[:-1], bounds[1:])
        weight = np.array(list(words.values()), dtype=float)[owner]
        chance = np.append(0, np.full(len(pieces), 1 / len(pieces)))
        for _ in range(passes):
            found = np.zeros(len(chance))
            for at in range(0, len(text), 1 << 15):
                part = slice(at, at + (1 << 15))
                found += _expected(text[part], size[part], weight[part], tables, chance)
            chance = np.append(0, found[1:] + 0.5)
            chance /= chance.sum()
        chances[:, k] = chance
    return Model(languages, pieces, chances)


def fit(docs: DataFrame, learn: Column, model_file: str, key: str = "doc_id", labelled_rows: int = LABELLED_ROWS) -> Model:
    """Learns from at most ``labelled_rows`` documents with a language, chosen by hash among those where ``learn`` holds."""
    named = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = samples.by_hash(named.select(key, "lang"), key, labelled_rows).distinct()
    rows = samples.with_texts(docs, chosen, key)
    return train(rows.orderBy(F.xxhash64(key), key).limit(labelled_rows).select("text", "lang").toPandas(), vocabulary(model_file))


def score_texts(column: pa.Array, model: Model, tables: list[Table | None]) -> np.ndarray:
    """Log probability of each text in each language."""
    raw, offsets = wb.utf8(column)
    raw = wb.LOWER[raw]
    words = wb.find_words(raw, offsets)
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    text, size, owner = _stretches(raw, words.start[first], words.end[first])
    of_word = np.zeros((len(first), len(model.languages)))
    by_size = np.argsort(size, kind="stable")
    for at in range(0, len(text), 1 << 14):
        rows = by_size[at:at + (1 << 14)]
        sums = forward(text[rows, :size[rows].max()], tables, model.chances)
        np.add.at(of_word, owner[rows], np.log(np.maximum(sums[size[rows], np.arange(len(rows))], 1e-300)))
    scores = [np.bincount(words.text, of_word[which, k], minlength=len(column)) for k in range(len(model.languages))]
    return np.stack(scores, axis=1).astype(float) if scores else np.zeros((len(column), 0))


def identify(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``key``, the likeliest learned ``language`` of each row, and its ``score``, the probability of that choice.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if nothing was learned. Ties go to the first language in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        tables = _tables(model.pieces)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in wb.slices(batch, "text"):
                found = score_texts(part.column("text"), model, tables)
                letters = part.column("letters").to_numpy(zero_copy_only=False) & (found.shape[1] > 0)
                best = found.argmax(axis=1) if found.shape[1] else np.zeros(len(found), np.int64)
                chance = 1 / np.exp(found - found.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if found.shape[1] else np.zeros(len(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()), pa.array(np.where(letters, chance, 0.0))],
                    ["key", "language", "score"])

    rows = docs.select(F.col(key).alias("key"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, language string, score double").withColumnRenamed("key", key)
