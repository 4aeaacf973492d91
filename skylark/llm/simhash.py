"""Near copies by fingerprint: documents whose SimHash values differ in a few bits.

A fingerprint is cut into segments, and the number of ones in each segment
makes it a point on a grid. One changed bit moves the point by one step along
one axis, so the Manhattan distance of two points is never more than the number
of bits in which the fingerprints differ. Two points at most two steps apart
have a point in common that is at most one step from either. Each fingerprint
is therefore entered at its own point and at the points one step away, and only
fingerprints that meet somewhere are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm import wordbytes as wb
from skylark.llm.components import connected
from skylark.llm.storage import saved

SHINGLE = 3
SEED = 42
# The grid finds fingerprints that are at most two steps apart.
MOST_BITS = 2
# Segment widths in bits. Points with more than MOST_AT_POINT fingerprints are divided by the next
# width; with segments of one bit no point can have more than 65.
WIDTHS = (4, 2, 1)
MOST_AT_POINT = 512
# Bytes of text and shingles of it that are handled at once.
PIECE_BYTES = 1 << 20
PIECE_SHINGLES = 1 << 16

_LOWER = wb.LOWER.tobytes()


def _words(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, lower-cased, in lists of bounded size."""
    at = 0
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        while end < len(raw) and not raw[end:end + 1].isspace():
            end += 1
        yield raw[at:end].translate(_LOWER).split()
        at = end


def fingerprint(text: str | None) -> int:
    """The SimHash of a text over its three-word shingles, repeats included.

    A bit is one if more than half of the shingles' hashes have it. A text with
    fewer words has all of them as its one shingle, a text without words the
    fingerprint zero.
    """
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in _words((text or "").encode()):
        words = last + words
        for at in range(0, len(words) - SHINGLE + 1, PIECE_SHINGLES):
            part = words[at:at + PIECE_SHINGLES + SHINGLE - 1]
            shingles = map(b" ".join, zip(*(part[k:] for k in range(SHINGLE))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        last = words[1 - SHINGLE:]
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint``, its 64 bits as a long, of every row; null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def grid_points(values: DataFrame, width: int) -> DataFrame:
    """Rows (point, fingerprint): each fingerprint's own point on the grid of ``width``-bit segments and all points one step away."""
    # A point is the sum of its coordinates, each times a random weight: one step adds or takes one weight.
    weight = wb.mix(np.arange(1, 64 // width + 1, dtype=np.uint64))[:, None]
    shift = np.arange(0, 64, width, dtype=np.uint64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("fingerprint").to_numpy().view(np.uint64)
            ones = np.bitwise_count(value >> shift & np.uint64((1 << width) - 1)).astype(np.uint64)
            own = (ones * weight).sum(axis=0, dtype=np.uint64)
            points = np.concatenate((own[None], own + weight, own - weight))
            on_grid = np.concatenate((own[None] == own, ones < width, ones > 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(points[on_grid].view(np.int64)), pa.array(np.broadcast_to(value, points.shape)[on_grid].view(np.int64))],
                ["point", "fingerprint"])

    return values.select("fingerprint").mapInArrow(run, "point long, fingerprint long")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` nodes that each node reaches through the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _links(point: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of each point, one less than there are in a connected set."""
    met_a, met_b = [], []
    rows = np.arange(len(point) - 1)
    apart = 1
    while len(rows):
        rows = rows[rows + apart < len(point)]
        rows = rows[point[rows] == point[rows + apart]]
        close = np.bitwise_count((value[rows] ^ value[rows + apart]).view(np.uint64)) <= MOST_BITS
        met_a.append(rows[close])
        met_b.append(rows[close] + apart)
        apart += 1
    if not met_a:
        return value[:0], value[:0]
    root = _forest(np.concatenate(met_a), np.concatenate(met_b), len(point))
    linked = np.flatnonzero(root != np.arange(len(point)))
    return value[linked], value[root[linked]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (point, fingerprint) in order of points to links (a, b).

    The fingerprints of an overfull point come back with a null ``b``.
    """
    def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)], ["a", "b"])

    point, value, overfull = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        point = np.concatenate((point, batch.column("point").to_numpy()))
        value = np.concatenate((value, batch.column("fingerprint").to_numpy()))
        if not len(point):
            continue
        start = np.flatnonzero(np.diff(point, prepend=point[0] - 1))
        size = np.diff(start, append=len(point))
        # The last point may go on in the next batch, unless it is overfull already.
        many = size > MOST_AT_POINT
        many[0] |= point[0] == overfull
        whole = len(size) - (not many[-1])
        done = np.repeat(many, size)
        if done.any():
            yield out(value[done], None)
        overfull = point[-1] if many[-1] else None
        upto = int(size[:whole].sum())
        rest = ~done[:upto]
        yield out(*_links(point[:upto][rest], value[:upto][rest]))
        point, value = point[upto:], value[upto:]
    if len(point):
        yield out(*_links(point, value))


def close_links(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values differing in at most two bits.

    Where many values are close to each other, the links form a tree over them
    instead of listing every pair.
    """
    links = None
    for width in WIDTHS:
        met = (grid_points(values, width).repartition("point").sortWithinPartitions("point")
               .mapInArrow(_compare, "a long, b long"))
        met = saved(met, "fingerprint-links")
        found = met.where("b is not null")
        links = found if links is None else links.unionByName(found)
        values = met.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
        if values.isEmpty():
            break
    return links.distinct()


def near_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Rows whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest key reachable by links. Equal fingerprints
    count once however many rows have them. Rows without words share the
    fingerprint zero and are linked like any others; repeated rows stay, and a
    null key names a component only if all its keys are null. An empty table
    gives an empty result.
    """
    rows = saved(fingerprints(docs, key).withColumnRenamed(key, "key"), "fingerprints")
    nodes = rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("key").alias("label"))
    links = close_links(nodes.select(F.col("node").alias("fingerprint")))
    found = connected(nodes, links)
    return (rows.join(found, rows["fingerprint"] == found["node"])
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("label").alias("component_id")))
