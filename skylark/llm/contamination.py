"""Benchmark passages inside training documents, found with suffix arrays.

A task sorts the suffixes of the documents it holds, a shard of a few megabytes
at a time, and looks every benchmark suffix up in them by binary search. The
shards need no shuffle, and the benchmark travels to them in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm import wordbytes as wb
from skylark.llm.storage import saved

WINDOW = 10
# Benchmark text that is sent to every task at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
# Text that is searched at once; the search takes about 30 times as much memory.
SEARCHED_BYTES = 1 << 20

REPORT = ("key {kind}, n_words long, hits array<struct<start: int, length: int>>, items array<string>, "
          "longest struct<item: string, item_start: int, start: int, length: int>")


class Benchmark(NamedTuple):
    """One block of benchmark items as numbers of a sorted word vocabulary, 0 after each item."""

    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray        # item number of each word
    place: np.ndarray       # its place in the item
    suffix: np.ndarray      # where each suffix that holds a window starts
    window: np.ndarray      # words in that window
    names: list[str | None]


class Shard(NamedTuple):
    text: np.ndarray        # text number, per word
    place: np.ndarray       # place in the text, per word
    words: np.ndarray       # known words as vocabulary numbers, 0 where a match must end
    at: np.ndarray          # word of the shard at each entry of ``words``
    suffixes: np.ndarray    # entries of ``words`` in the order of the text that follows


def _words(column: pa.Array) -> wb.Words:
    raw, offsets = wb.utf8(column)
    return wb.find_words(wb.LOWER[raw], offsets, wb.ALPHANUMERIC)


def _places(text: np.ndarray) -> np.ndarray:
    return np.arange(len(text)) - np.searchsorted(text, text)


def index_benchmark(names: list[str | None], texts: list[str | None], window: int = WINDOW) -> Benchmark:
    found = _words(pa.array(texts, pa.string()))
    vocabulary, numbers = np.unique(found.hash, return_inverse=True)
    size = np.bincount(found.text, minlength=len(texts))
    entry = np.arange(len(found.text)) + found.text  # one free entry after each item
    words = np.zeros(len(found.text) + len(texts) + 1, dtype=np.int64)
    item, place = np.zeros_like(words), np.zeros_like(words)
    words[entry], item[entry], place[entry] = numbers + 1, found.text, _places(found.text)
    length = np.minimum(size[found.text], window)
    whole = place[entry] + length <= size[found.text]
    return Benchmark(vocabulary, words, item, place, entry[whole], length[whole], names)


def sort_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Entries other than 0 in the order of the next ``depth`` words, each suffix ending at a 0.

    Prefix doubling: ranks by the first 1, 2, 4 ... words.
    """
    rank, known, step = words.copy(), np.flatnonzero(words), 1
    while step < depth and len(known):
        follows = np.zeros_like(rank)
        follows[:-step] = rank[step:]
        values, order = np.unique(rank[known] * (rank.max() + 1) + follows[known], return_inverse=True)
        rank[known] = order + 1
        step *= 2
        if len(values) == len(known):
            break
    return known[np.argsort(rank[known], kind="stable")]


def shard_of(column: pa.Array, benchmark: Benchmark) -> Shard:
    """The suffixes that can hold a match: runs of benchmark words no shorter than a window."""
    found = _words(column)
    numbers = np.zeros(len(found.hash), dtype=np.int64)
    if len(benchmark.vocabulary) and len(found.hash):
        near = np.minimum(np.searchsorted(benchmark.vocabulary, found.hash), len(benchmark.vocabulary) - 1)
        numbers = np.where(benchmark.vocabulary[near] == found.hash, near + 1, 0)
    shortest = benchmark.window.min() if len(benchmark.window) else 1
    known = numbers > 0
    begins = np.flatnonzero(known & np.concatenate(([True], ~known[:-1] | (np.diff(found.text) > 0)))[:len(known)])
    ends = np.flatnonzero(known & np.concatenate((~known[1:] | (np.diff(found.text) > 0), [True]))[:len(known)]) + 1
    long = ends - begins >= shortest
    begins, length = begins[long], (ends - begins)[long] + 1  # one entry more: the 0 that ends the run
    first = np.cumsum(length) - length
    at = np.arange(length.sum()) - np.repeat(first - begins, length)
    words = np.append(numbers, 0)[np.minimum(at, len(numbers))]
    words[first + length - 1] = 0
    depth = int(benchmark.place.max()) + 1 if len(benchmark.place) else 1
    return Shard(found.text, _places(found.text), words, at, sort_suffixes(words, depth))


def _agree(shard: Shard, benchmark: Benchmark, entry: np.ndarray, suffix: np.ndarray,
           depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common words of shard entries and benchmark suffixes, up to ``depth``; the sign of the first difference."""
    common, sign = np.zeros(len(entry), np.int64), np.zeros(len(entry), np.int64)
    open_ = np.flatnonzero(depth > 0)
    while len(open_):
        k = common[open_]
        here, there = shard.words[entry[open_] + k], benchmark.words[suffix[open_] + k]
        same = (here == there) & (here > 0)
        sign[open_[~same]] = np.sign(here[~same] - there[~same])
        open_ = open_[same]
        common[open_] += 1
        open_ = open_[common[open_] < depth[open_]]
    return common, sign


def _search(shard: Shard, benchmark: Benchmark, suffix: np.ndarray, depth: np.ndarray, after: bool) -> np.ndarray:
    """Where each benchmark suffix, cut to ``depth`` words, belongs among the sorted suffixes: before or after its equals."""
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(shard.suffixes))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        _, sign = _agree(shard, benchmark, shard.suffixes[middle], suffix[open_], depth[open_])
        right = sign <= 0 if after else sign < 0
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range, and the number of its range."""
    size = high - low
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size), np.repeat(np.arange(len(size)), size)


def find_matches(column: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, list, list, list]:
    """Per text: words, spans of hit words, item names, longest match."""
    shard, texts = shard_of(column, benchmark), len(column)
    n_words = np.bincount(shard.text, minlength=texts)
    hits, items, longest = [[] for _ in range(texts)], [[] for _ in range(texts)], [None] * texts
    low = _search(shard, benchmark, benchmark.suffix, benchmark.window, after=False)
    high = _search(shard, benchmark, benchmark.suffix, benchmark.window, after=True)
    found = np.flatnonzero(high > low)
    if not len(found):
        return n_words, hits, items, longest
    entry, which = _spread(low[found], high[found])
    word, suffix = shard.at[shard.suffixes[entry]], benchmark.suffix[found[which]]
    edge = np.zeros(len(shard.text) + 1, dtype=np.int64)
    np.add.at(edge, word, 1)
    np.add.at(edge, word + benchmark.window[found[which]], -1)
    hit = np.cumsum(edge)[:-1] > 0
    change = np.concatenate(([True], hit[1:] != hit[:-1])) | np.concatenate(([True], np.diff(shard.text) > 0))
    first = np.flatnonzero(change)
    for a, b in zip(first, np.append(first[1:], len(hit))):
        if hit[a]:
            hits[shard.text[a]].append({"start": int(shard.place[a]), "length": int(b - a)})
    pairs = np.unique(np.stack((shard.text[word], benchmark.item[suffix])), axis=1)
    for text, item in pairs.T:
        items[text].append(benchmark.names[item])
    # Every match of a window is part of a longer one, which begins where the words before it differ.
    entry = shard.suffixes[entry]
    before = shard.words[entry - 1]
    begins = (before != benchmark.words[suffix - 1]) | (before == 0)
    entry, suffix = entry[begins], suffix[begins]
    common, _ = _agree(shard, benchmark, entry, suffix, np.full(len(suffix), len(benchmark.words)))
    word = shard.at[entry]
    order = np.lexsort((suffix, word, -common, shard.text[word]))
    for k in order[np.unique(shard.text[word][order], return_index=True)[1]]:
        longest[shard.text[word[k]]] = {
            "item": benchmark.names[benchmark.item[suffix[k]]], "item_start": int(benchmark.place[suffix[k]]),
            "start": int(shard.place[word[k]]), "length": int(common[k])}
    return n_words, hits, items, longest


def blocks(items: DataFrame, key: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[list, list]]:
    """The benchmark in blocks of at most ``block_bytes`` of text (or one item)."""
    names, texts, size = [], [], 0
    for name, text in items.select(F.col(key).cast("string"), F.col("text").cast("string")).toLocalIterator():
        if names and size + len(text or "") > block_bytes:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len((text or "").encode())
    yield names, texts


def _each_block(df: DataFrame, items: DataFrame, key: str, block_bytes: int,
                step: Callable[[DataFrame, Benchmark], DataFrame]) -> DataFrame:
    waiting = None
    for names, texts in blocks(items, key, block_bytes):
        if waiting is not None:
            df = saved(step(df, waiting), "contamination")
        waiting = index_benchmark(names, texts)
    return step(df, waiting)


def _shared(df: DataFrame, benchmark: Benchmark):
    return df.sparkSession.sparkContext.broadcast(tuple(benchmark))


def _merge(a: list, b: list) -> list:
    spans: list[dict] = []
    for span in sorted([*a, *b], key=lambda s: s["start"]):
        end = spans[-1]["start"] + spans[-1]["length"] if spans else -1
        if span["start"] <= end:
            spans[-1]["length"] = max(end, span["start"] + span["length"]) - spans[-1]["start"]
        else:
            spans.append(dict(span))
    return spans


def contamination_report(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim benchmark passages in each document, one row per input row.

    Words are runs of letters and digits, case aside. A passage is ten words in
    a row of one item, or a whole item of fewer words. Returns ``key``,
    ``n_words``, ``hits`` (spans of words inside passages), ``items`` (ids of
    the items they come from, sorted) and the first of its ``longest`` matches. Null and empty
    texts have no words and no hits, empty items match nothing, and an item
    without an id counts in ``hits`` only.
    """
    def step(df: DataFrame, benchmark: Benchmark) -> DataFrame:
        shared = _shared(df, benchmark)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in wb.slices(batch, "text", SEARCHED_BYTES):
                    n_words, hits, names, longest = find_matches(part.column("text"), Benchmark(*shared.value))
                    before = part.select(["hits", "items", "longest"]).to_pylist()
                    hits = [_merge(b["hits"], h) for b, h in zip(before, hits)]
                    names = [sorted({*b["items"], *(n for n in new if n is not None)}) for b, new in zip(before, names)]
                    longest = [max((x for x in (b["longest"], new) if x), key=lambda x: x["length"], default=None)
                               for b, new in zip(before, longest)]
                    columns = [part.column("key"), part.column("text"), pa.array(n_words),
                               *(pa.array(v, part.schema.field(n).type) for n, v in (("hits", hits), ("items", names), ("longest", longest)))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "text", "n_words", "hits", "items", "longest"])

        return df.mapInArrow(search, schema.replace("n_words", "text string, n_words", 1))

    schema = REPORT.format(kind=docs.schema[key].dataType.simpleString())
    empty = {c: F.expr(f"cast({v} as {t})") for c, v, t in (
        ("n_words", "0", "long"), ("hits", "array()", "array<struct<start: int, length: int>>"), ("items", "array()", "array<string>"),
        ("longest", "null", "struct<item: string, item_start: int, start: int, length: int>"))}
    start = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).withColumns(empty)
    return _each_block(start, items, item_key, block_bytes, step).drop("text").withColumnRenamed("key", key)


def clean_rows(batch: pa.RecordBatch, benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` without a benchmark passage."""
    for part in wb.slices(batch, "text", SEARCHED_BYTES):
        _, hits, _, _ = find_matches(part.column("text"), benchmark)
        yield part.filter(pa.array([not h for h in hits], pa.bool_()))


def remove_contaminated(docs: DataFrame, items: DataFrame, item_key: str = "item_id",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns stay as they are."""
    def step(df: DataFrame, benchmark: Benchmark) -> DataFrame:
        shared = _shared(df, benchmark)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from clean_rows(batch, Benchmark(*shared.value))

        return df.mapInArrow(search, df.schema)

    return _each_block(docs, items, item_key, block_bytes, step)
