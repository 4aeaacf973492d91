"""Packing token sequences: documents cut and joined into sequences of fixed length.

Which lengths go together is a cutting-stock problem over the histogram of
piece lengths. That histogram has as many entries as a sequence has tokens,
whatever the size of the corpus, so the linear program is solved on the driver;
documents take their places in its patterns by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.bytebpe import ByteEncoder
from skylark.llm.storage import saved

CAPACITY = 1024
# The last, shorter part of a document is cut at a multiple of this. Whole documents of 600 tokens
# would leave 400 free in each sequence; round pieces fit together and the short ends fill what is left.
GRAIN = 128
SEPARATOR = 0

PIECES = "part int, place long, key {kind}, start long, length int, doc_tokens long, rank long, tokens array<int>"


def cuts(tokens: int, capacity: int = CAPACITY, grain: int = GRAIN) -> list[tuple[int, int]]:
    """Start and length of each piece of a document."""
    whole, rest = tokens // capacity, tokens % capacity
    pieces = [(k * capacity, capacity) for k in range(whole)]
    short = rest % grain
    if rest - short:
        pieces.append((whole * capacity, rest - short))
    if short:
        pieces.append((tokens - short, short))
    return pieces


def cut_pieces(docs: DataFrame, ranks_file: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of at most ``capacity``: each document's ids and a separator.

    ``part`` and ``place`` identify a piece; ``rank`` numbers the pieces of one
    length within a part. Null and empty texts give the separator alone. The
    table is written, since the tokens are needed after the lengths are known.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place, ranks = ByteEncoder(ranks_file, marks=True), TaskContext.get().partitionId(), 0, Counter()
        names = ["part", "place", "key", "start", "length", "doc_tokens", "rank", "tokens"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids, owner, start, length, total, rank = [], [], [], [], [], []
                for row, text in enumerate(rows.column("text")):
                    tokens = encoder.encode(text.as_py() or "")
                    ids += [tokens, np.array([SEPARATOR], np.int32)]
                    for first, size in cuts(len(tokens) + 1, capacity):
                        owner.append(row)
                        start.append(first)
                        length.append(size)
                        total.append(len(tokens) + 1)
                        rank.append(ranks[size])
                        ranks[size] += 1
                bounds = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(owner), part, np.int32)), pa.array(np.arange(place, place + len(owner))),
                    rows.column("key").take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                    pa.array(total, pa.int64()), pa.array(rank, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))], names)
                place += len(owner)

    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return saved(rows.mapInArrow(cut, PIECES.format(kind=rows.schema["key"].dataType.simpleString())), "token-pieces")


def _best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of most value: an unbounded knapsack by dynamic programming over the space used."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        gain = best[space - lengths[:fitting[space]]] + values[:fitting[space]]
        top = int(gain.argmax())
        best[space], last[space] = (gain[top], top) if gain[top] > best[space - 1] else (best[space - 1], -1)
    pattern, space = np.zeros(len(lengths)), capacity
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= int(lengths[last[space]])
    return float(best[capacity]), pattern


def solve_patterns(histogram: dict[int, int], capacity: int = CAPACITY, gap: float = 0.002,
                   most_columns: int = 4000) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: pieces}, how often) that hold every piece of the histogram exactly once.

    Column generation: the simplex method over patterns, where a knapsack
    prices the next pattern, until the sequences used are within ``gap`` of the
    least possible. The solution is rounded down; the few pieces left, fewer
    than there are patterns times pieces in each, are packed best fit first.
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[n] for n in lengths], dtype=float)
    if not len(lengths):
        return []
    basis = np.diag((capacity // lengths).astype(float))  # patterns of one length each
    inverse, used = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    for _ in range(most_columns):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(lengths, np.maximum(prices, 0), capacity)
        if value <= 1 + gap:  # a bound: no packing uses less than sum(used) / value
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        used = np.maximum(used - ratio[leaves] * step, 0)
        used[leaves] = ratio[leaves]
        basis[:, leaves] = pattern
        inverse[leaves] /= step[leaves]
        others = np.arange(len(step)) != leaves
        inverse[others] -= np.outer(step[others], inverse[leaves])
    left = demand.astype(np.int64)
    found = []
    for pattern, times in zip(basis.T.astype(np.int64), np.floor(used + 1e-7).astype(np.int64)):
        taken = pattern > 0
        times = min(int(times), int((left[taken] // pattern[taken]).min()))
        if times:
            found.append(({int(n): int(k) for n, k in zip(lengths[taken], pattern[taken])}, times))
            left -= times * pattern
    # The rest, each sequence filled with the longest pieces that still fit.
    while left.any():
        pattern, space = Counter(), capacity
        while (fits := np.flatnonzero((left > 0) & (lengths <= space))).size:
            pattern[int(lengths[fits[-1]])] += 1
            left[fits[-1]] -= 1
            space -= int(lengths[fits[-1]])
        found.append((dict(pattern), 1))
    return found


def _slots(patterns: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, first sequence and offset of each slot, in order of rank."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            for _ in range(count):
                slots.setdefault(length, []).append((taken[length], sequence, offset))
                taken[length] += times
                offset += length
        sequence += times
    return {length: tuple(np.array(x, dtype=np.int64) for x in zip(*rows)) for length, rows in slots.items()}


def place_pieces(pieces: DataFrame, rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` (part, length, rank and any other columns of ``pieces``) with ``sequence_id`` and ``offset``."""
    counts = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = rows.sparkSession.sparkContext.broadcast(_slots(solve_patterns(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = rows.join(firsts, ["part", "length"])
    names = [c for c in ranked.columns if c != "first"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() + batch.column("first").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                first, sequences, offsets = slots.value[int(n)]
                here = length == n
                slot = np.searchsorted(first, rank[here], side="right") - 1
                sequence[here] = sequences[slot] + rank[here] - first[slot]
                offset[here] = offsets[slot]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, ranked.select(*names).schema.add("sequence_id", "long").add("offset", "long"))


def pack(docs: DataFrame, ranks_file: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Rows of one ``sequence_id`` ordered by ``offset`` are one training sequence
    of at most ``capacity`` tokens. Repeated rows and null keys are packed like any other row.
    """
    pieces = cut_pieces(docs, ranks_file, key, capacity)
    return place_pieces(pieces, pieces, capacity).drop("part", "place", "rank").withColumnRenamed("key", key)
