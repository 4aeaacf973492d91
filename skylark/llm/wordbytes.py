"""Words of whole text columns, found and hashed as arrays of bytes.

Arrow hands a text column over as one UTF-8 buffer. Splitting and hashing that
buffer with numpy costs a few nanoseconds per byte and makes no Python string,
so the operators that compare words work on 64-bit word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once. A single longer text is still taken whole.
SLICE_BYTES = 4 << 20


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# Words between blanks: every byte but space, tab, line feed ... carriage return.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words of letters and digits of lower-cased text; every non-ASCII byte counts as a letter.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
LINES = _table(lambda b: b != 0x0A)


class Words(NamedTuple):
    """Words of a slice of texts: text number, byte span within the slice, 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes, at least one row each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> Words:
    """Every maximal run of ``word_bytes`` within each text, with a hash of its bytes."""
    inside = word_bytes[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    length = end - start
    first = np.concatenate(([0], np.cumsum(length)[:-1]))
    place = np.arange(length.sum()) - np.repeat(first, length)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(length.max(), _BASE, dtype=np.uint64))
        total = np.add.reduceat(_BYTE_VALUES[raw[inside]] * power[place], first)
        hashed = mix(total + length.astype(np.uint64))
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashed)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that stays within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = words.hash[:n].copy()
        for k in range(1, size):
            total = mix(total * _BASE + words.hash[k:k + n])
    whole = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return whole, total[whole]


def shingle_sets(words: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: text numbers and hashes, sorted by both.

    A text with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    at, hashed = windows(words, size)
    owner = words.text[at]
    count = np.bincount(words.text, minlength=texts)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.searchsorted(words.text, short)
        extra = np.zeros(len(short), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(size - 1):
                here = count[short] > k
                extra[here] = mix(extra[here] * _BASE + words.hash[first[here] + k] + np.uint64(k + 1))
        owner, hashed = np.concatenate((owner, short)), np.concatenate((hashed, extra))
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    return owner[new], hashed[new]


def counted(owner: np.ndarray, keep: np.ndarray, texts: int) -> np.ndarray:
    """How many of the entries of each text are marked in ``keep``."""
    return np.bincount(owner[keep], minlength=texts)


def repeated(owner: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two marks per entry: equal to an earlier entry of its text; equal to any other one."""
    order = np.lexsort((np.arange(len(owner)), hashed, owner))
    same = np.zeros(len(owner) + 1, dtype=bool)
    same[1:-1] = (owner[order][1:] == owner[order][:-1]) & (hashed[order][1:] == hashed[order][:-1])
    later, some = np.zeros(len(owner), dtype=bool), np.zeros(len(owner), dtype=bool)
    later[order] = same[:-1]
    some[order] = same[:-1] | same[1:]
    return later, some


def arrays(owner: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """``values``, sorted by text, as one list per text."""
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=texts)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))
