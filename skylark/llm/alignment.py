"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which of the other.

Tokens of both that overlap belong together. Every token points to the token
that overlaps it and reaches farthest to the right; following two pointers at
once, again and again, brings all tokens of a group to its last one in a few
steps over whole arrays. Groups end where tokens of both tokenizers end.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm import wordbytes as wb
from skylark.llm.bytebpe import ByteEncoder

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
ALIGNED = "a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>"
# Texts that are held as tokens at once, in bytes; a longer text is taken whole.
SLICE_BYTES = 1 << 20
_ENDS = 1 << 20  # more than either vocabulary has ids


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each piece stands for: its text with blanks for marks, or the byte it names."""
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(pieces.id_to_piece(i) for i in range(pieces.vocab_size()))]


@cache
def _vocabularies(tokenizers: str) -> tuple[ByteEncoder, list[bytes], sentencepiece.SentencePieceProcessor, list[bytes]]:
    encoder = ByteEncoder(os.path.join(tokenizers, RANKS))
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, PIECES))
    return encoder, encoder.token_bytes(), pieces, piece_bytes(pieces)


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For every token of both lists, first all of ``a``, the last token of its group.

    Both lists cover the same bytes without gaps; their ends are given. Where
    two tokens end together, the one of ``b`` counts as the last.
    """
    at_a, at_b = np.arange(len(a_end)), np.arange(len(b_end))
    over_a = np.searchsorted(b_end, a_end)  # the token of b with the last byte of each token of a
    over_b = np.searchsorted(a_end, b_end)
    farther = a_end[over_b] > b_end
    points_to = np.concatenate((len(at_a) + over_a, np.where(farther, at_a[over_b], len(at_a) + at_b)))
    while True:
        jumped = points_to[points_to]
        if np.array_equal(jumped, points_to):
            return points_to
        points_to = jumped


def align(docs: DataFrame, tokenizers: str, key: str = "doc_id",
          each: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, columns: str = ALIGNED) -> DataFrame:
    """Token ids of every row's text by both tokenizers, and the group of each token.

    Returns ``key``, ``a_ids``, ``b_ids``, ``a_groups`` and ``b_groups``; groups
    count from 0 in each text. A text is encoded with a blank before it, as the
    second tokenizer demands. Null and empty texts, and texts whose bytes one
    of the tokenizers changes, have no tokens. Repeated rows and null keys are
    rows like any others.

    ``each`` may turn these lists into other ``columns`` where they are made, so
    that a job that only sums them up doesn't pass them on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, a_bytes, pieces, b_bytes = _vocabularies(tokenizers)
        a_size, b_size = (np.array([len(t) for t in known]) for known in (a_bytes, b_bytes))
        none = np.zeros(0, np.int32)
        for batch in batches:
            for rows in wb.slices(batch, "text", SLICE_BYTES):
                a_ids, b_ids = [], []
                for text in rows.column("text").to_pylist():
                    a = encoder.encode(" " + text) if text else none
                    b = pieces.encode(text) if text else []
                    whole = (" " + (text or "")).encode()
                    same = all(b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((a_bytes, a.tolist()), (b_bytes, b)))
                    a_ids.append(a if same else none)
                    b_ids.append(np.array(b, np.int32) if same else none)
                a, b = np.concatenate(a_ids), np.concatenate(b_ids)
                last = last_of_group(np.cumsum(a_size[a]), np.cumsum(b_size[b])) - len(a)
                ends, group = np.unique(last, return_inverse=True)
                a_offsets, b_offsets = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
                before = np.searchsorted(ends, b_offsets[:-1])  # groups in earlier texts
                lists = [(a, a_offsets), (b, b_offsets), (group[:len(a)] - np.repeat(before, np.diff(a_offsets)), a_offsets),
                         (group[len(a):] - np.repeat(before, np.diff(b_offsets)), b_offsets)]
                found = pa.RecordBatch.from_arrays(
                    [rows.column("key")] + [pa.ListArray.from_arrays(pa.array(o.astype(np.int32)), pa.array(v.astype(np.int32))) for v, o in lists],
                    ["key", "a_ids", "b_ids", "a_groups", "b_groups"])
                yield each(found) if each else found

    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)


@cache
def _decimals(bits: int) -> np.ndarray:
    """The numbers of up to ``bits`` bits in digits, a row of bytes each, with room for a mark behind them."""
    width = len(str(1 << bits)) + 1
    return np.array([str(i) for i in range(1 << bits)], f"S{width}").view(np.uint8).reshape(-1, width)


def written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                   n_a: np.ndarray, n_b: np.ndarray) -> tuple[bytes, list[int], tuple[np.ndarray, np.ndarray]]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``, where each text's part ends, and groups counted through all texts.

    ``a`` to ``b_group`` are the lists of :func:`align` joined up, ``n_a`` and ``n_b`` their lengths.
    """
    per_text = np.zeros(len(n_a), np.int64)
    per_text[n_a > 0] = a_group[np.cumsum(n_a)[n_a > 0] - 1] + 1
    first = np.cumsum(per_text) - per_text
    a_group, b_group = a_group + np.repeat(first, n_a), b_group + np.repeat(first, n_b)
    # In each group the tokens of the first tokenizer come first; the others wait for them.
    up_to = [np.concatenate(([0], np.cumsum(np.bincount(g, minlength=int(per_text.sum()))))) for g in (a_group, b_group)]
    at_a, at_b = np.arange(len(a)) + up_to[1][a_group], np.arange(len(b)) + up_to[0][b_group + 1]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    for at, of, group, end in ((at_a, a, a_group, "|"), (at_b, b, b_group, ";")):
        ids[at] = of
        marks[at] = np.where(np.diff(group, append=-1) != 0, ord(end), ord(","))
    written = _decimals(int(ids.max(initial=0)).bit_length())[ids]
    size = np.count_nonzero(written, axis=1)
    written[np.arange(len(ids)), size] = marks
    ends = np.concatenate(([0], np.cumsum(size + 1)))[np.cumsum(n_a + n_b)]
    return written[written > 0].tobytes(), ends.tolist(), (a_group, b_group)


def possible_links(tokenizers: str) -> np.ndarray:
    """All pairs of ids whose tokens can end together, as sorted numbers; see :func:`link_numbers`.

    Of two tokens that end together, one is the end of the other. So there are
    never more such pairs than the vocabularies' tokens have endings, however
    large the corpus.
    """
    _, a_bytes, _, b_bytes = _vocabularies(tokenizers)
    found = set()
    for longer, shorter, of_a, of_b in ((a_bytes, b_bytes, _ENDS, 1), (b_bytes, a_bytes, 1, _ENDS)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            ids.setdefault(token, []).append(i)
        found |= {i * of_a + j * of_b for i, token in enumerate(longer) for k in range(len(token)) for j in ids.get(token[k:], ())}
    return np.array(sorted(found), np.int64)


def link_numbers(a: np.ndarray, b: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """The place of each pair (a, b) of ids among the possible links."""
    return np.searchsorted(possible, a.astype(np.int64) * _ENDS + b).astype(np.int32)


def link_counts(rows: DataFrame, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible link occurs in the ``links`` of all rows, and whether it is its piece's most frequent one.

    Each task sends one count for each link it has seen, so what reaches the
    driver is bounded by the vocabularies.
    """
    size = len(possible)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten().to_numpy(), minlength=size)
        link = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(total[link])], ["link", "n"])

    found = rows.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["link"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    most = np.zeros(_ENDS, np.int64)
    np.maximum.at(most, possible % _ENDS, counts)
    return counts, counts == most[possible % _ENDS]


def with_link_counts(rows: DataFrame, possible: np.ndarray) -> DataFrame:
    """``rows`` with its ``links`` replaced by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that are their piece's most frequent one in all
    rows, ties included; ``count_sum`` adds up how often each link occurs in
    all rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(link_counts(rows, possible))
    added = ["n_links", "n_best", "count_sum"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            link, ends = links.flatten().to_numpy(), np.cumsum(links.value_lengths().to_numpy())
            sums = [np.diff(np.concatenate(([0], np.cumsum(v, dtype=np.int64)))[ends], prepend=0) for v in (np.ones(len(link)), best[link], counts[link])]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["links"]).columns, *map(pa.array, sums)],
                                             [c for c in batch.schema.names if c != "links"] + added)

    schema = rows.drop("links").schema
    for name in added:
        schema = schema.add(name, "long")
    return rows.mapInArrow(look_up, schema)
