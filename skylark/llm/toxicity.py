"""Toxicity: a support vector machine over gapped letter subsequences.

Two words are alike if they share letter triples in the same order, each triple
counting less the wider it is spread. So an insult still resembles itself with
letters, stars or blanks put in between. The machine is trained on sentences of
labelled documents in the space that a few landmark words span (Nyström), and
its weights fold into one table of letter triples, so scoring is a table look-up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm import samples
from skylark.llm import wordbytes as wb

DECAY = 0.6
SPREAD = 7                  # bytes that a triple may span
PIECE, STEP = 24, 16        # longer words are scored in overlapping pieces
LANDMARKS = 256
LABELLED_ROWS = 3_000
SCORED_BYTES = 1 << 20      # text that is scored at once; its words take about 40 times as much memory
CLEAN_WORDS = 20_000        # clean words that a machine is trained on, the hardest ones and others by hash

# Numbers of a to z, then 13 more for the last byte of letters with accents or of other scripts; other bytes are 0.
LETTER = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 13 if 0x80 <= b < 0xC0 else 0 for b in range(256)], dtype=np.int64)
BEGIN = 40                  # stands before the first letter of a word
KINDS = 41
GAPS = [(i, j) for i in range(1, SPREAD - 1) for j in range(i + 1, SPREAD)]


class Model(NamedTuple):
    triples: np.ndarray     # weight of each letter triple
    bias: float
    verdict: np.ndarray     # turns the word scores of a text into log odds


def _overlapping(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count = np.maximum(1, -(-(end - start - (PIECE - STEP)) // STEP))
    which = np.repeat(np.arange(len(count)), count)
    at = start[which] + STEP * (np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count))
    return owner[which], at, np.minimum(at + PIECE, end[which])


def pieces_of(words: wb.Words, spaced: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of what is scored: each word or, if ``spaced``, each run of three or
    more single characters set apart by blanks. Long ones give several overlapping pieces."""
    if not spaced:
        return _overlapping(words.text, words.start, words.end)
    single = words.end - words.start == 1
    joined = np.concatenate(([False], single[1:] & single[:-1] & (np.diff(words.text) == 0), [False])).astype(np.int8)
    first, last = np.flatnonzero(np.diff(joined) == 1), np.flatnonzero(np.diff(joined) == -1)
    first, last = first[last - first > 1], last[last - first > 1]
    return _overlapping(words.text[first], words.start[first], words.end[last])


def letters_of(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One row of letter numbers per piece, 0 for other characters and behind the end."""
    place = start[:, None] + np.arange(-1, PIECE + SPREAD)
    letters = np.where(place < end[:, None], LETTER[raw[np.clip(place, 0, max(len(raw) - 1, 0))]], 0)
    letters[:, 0] = BEGIN
    return letters


def triple_sums(letters: np.ndarray, table: np.ndarray, row_of: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``table`` over each row's triples, weighted by spread, over the length of its weights.

    ``row_of``: the row of each triple, for a table that does not have them all.
    """
    total, square = np.zeros((len(letters), *table.shape[1:]), table.dtype), np.zeros(len(letters), table.dtype)
    for at in range(PIECE - 1):
        first = letters[:, at]
        rows = np.flatnonzero(first)
        if not len(rows):
            continue
        for i, j in GAPS:
            second, third = letters[rows, at + i], letters[rows, at + j]
            full = (second > 0) & (third > 0)
            here = rows[full]
            weight = DECAY ** (j - 2)
            code = (first[here] * KINDS + second[full]) * KINDS + third[full]
            total[here] += weight * table[code if row_of is None else row_of[code]]
            square[here] += weight * weight
    scale = np.sqrt(np.maximum(square, 1e-12))
    return total / (scale[:, None] if total.ndim > 1 else scale)


def word_scores(raw: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray, row_of: np.ndarray | None = None) -> np.ndarray:
    step = (1 << 18) // max(16, table[0].size)  # a wide table takes fewer words at once
    return np.concatenate([triple_sums(letters_of(raw, start[k:k + step], end[k:k + step]), table, row_of)
                           for k in range(0, len(start), step)] or [np.zeros((0, *table.shape[1:]))])


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last column of ``x`` is 1."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        left, right = ridge.copy(), np.zeros(len(w))
        for k in range(0, len(x), 2048):  # in portions, as the table is large
            here = inside[k:k + 2048]
            xs = x[k:k + 2048][here]
            weighted = cost * weight[k:k + 2048][here, None] * xs
            left += weighted.T @ xs
            right += weighted.T @ y[k:k + 2048][here]
        new = np.linalg.solve(left, right)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _triples_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalised triple vectors, one column per word, and the row of each triple; those in no word share the last row."""
    found: dict[tuple[int, int], float] = {}
    for k, word in enumerate(words):
        row = letters_of(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word.encode())]))[0]
        for at in range(PIECE - 1):
            for i, j in GAPS:
                if row[at] and row[at + i] and row[at + j]:
                    place = int((row[at] * KINDS + row[at + i]) * KINDS + row[at + j]), k
                    found[place] = found.get(place, 0.0) + DECAY ** (j - 2)
    code, column = np.array(list(found), dtype=np.int64).reshape(-1, 2).T
    used = np.unique(code)
    row_of = np.full(KINDS ** 3, len(used))
    row_of[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(words)), np.float32)
    table[row_of[code], column] = list(found.values())
    return table / np.maximum(np.linalg.norm(table, axis=0), 1e-12), row_of


def train(rows: pd.DataFrame, landmarks: int = LANDMARKS, passes: int = 3) -> Model:
    """Learns from ``text`` and ``toxic`` (0 or 1).

    The label belongs to a document, but one sentence makes it toxic. So each
    toxic document is stood for by the sentence, and in it the word, that the
    machine of the pass before finds worst; sentences of clean documents all
    count as clean. Without both labels, every score is the share of toxic rows.
    """
    toxic = rows["toxic"].to_numpy() == 1
    if not len(rows) or toxic.all() or not toxic.any():
        share = min(max(toxic.mean() if len(rows) else 0.0, 1e-3), 1 - 1e-3)
        return Model(np.zeros(KINDS ** 3), 0.0, np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    bags = [sorted({w for sentence in re.split(r"[.!?\n]+", text.lower()) for w in re.findall(r"[^\W\d_]{3,20}", sentence)}) for text in rows["text"]]
    bad, good = Counter(w for b, t in zip(bags, toxic) if t for w in b), Counter(w for b, t in zip(bags, toxic) if not t for w in b)
    odds = {w: np.log((bad[w] + 0.1) / toxic.sum()) - np.log((good[w] + 0.5) / (~toxic).sum()) for w in bad.keys() | good.keys()}
    worth = {w: odds[w] * bad[w] for w in bad if bad[w] > 1}
    marks = sorted(worth, key=lambda w: (-worth[w], w))[:landmarks // 2]
    marks += [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if w not in set(marks)][:landmarks - len(marks)]
    basis, row_of = _triples_of(marks)
    values, vectors = np.linalg.eigh(basis.T @ basis)
    kept = values > 1e-3
    project = basis @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    del basis
    known = sorted(odds)
    raw, bounds = wb.utf8(pa.array(known, pa.string()))
    number = {w: k for k, w in enumerate(known)}
    suspects = [np.array([number[w] for w in b], dtype=np.int64) for b, t in zip(bags, toxic) if t and b]
    clean = np.array([number[w] for w in good], dtype=np.int64)
    clean = clean[np.argsort(wb.mix(clean.astype(np.uint64)), kind="stable")]
    score = np.array([odds[w] * (bad[w] > 2) for w in known])
    for done in range(passes):
        worst = np.array([b[score[b].argmax()] for b in suspects if score[b].max() > 0], dtype=np.int64)
        if not len(worst):
            break
        hard = clean[np.argsort(-score[clean], kind="stable")][:CLEAN_WORDS // 2] if done else clean[:0]
        others = np.unique(np.concatenate((hard, clean[:CLEAN_WORDS - len(hard)])))
        # Each word enters once, with the weight of all the sentences it stands for.
        worst, times = np.unique(worst, return_counts=True)
        chosen = np.concatenate((worst, others))
        x = np.ones((len(chosen), project.shape[1] + 1))
        x[:, :-1] = word_scores(raw, bounds[chosen], bounds[chosen + 1], project, row_of)
        y = np.concatenate((np.ones(len(worst)), -np.ones(len(others))))
        # There are far more clean words, and one mistaken for an insult spoils a document: they weigh more in all.
        w = _support_vectors(x, y, np.concatenate((times / times.sum(), np.full(len(others), 30 / len(others)))) * 1000)
        score = word_scores(raw, bounds[:-1], bounds[1:], (project @ w[:-1])[row_of]) + w[-1]
    model = Model((project @ w[:-1])[row_of], float(w[-1]), np.zeros(4))
    texts = pa.RecordBatch.from_arrays([pa.array(rows["text"], pa.string())], ["text"])
    x = np.concatenate([text_features(part.column("text"), model) for part in wb.slices(texts, "text", 1 << 20)])
    return model._replace(verdict=_logistic(x, toxic.astype(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model; those of all columns but the last may not be negative, so that a
    worse word never makes a text look better."""
    used = np.ones(x.shape[1], dtype=bool)
    while True:
        w, part = np.zeros(used.sum()), x[:, used]
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            w += np.linalg.solve((part * (p * (1 - p))[:, None]).T @ part + 1e-2 * np.eye(len(w)), part.T @ (y - p) - 1e-2 * w)
        full = np.zeros(x.shape[1])
        full[used] = w
        if (full[:-1] >= 0).all():
            return full
        used[full[:-1].argmin()] = False


def text_features(column: pa.Array, model: Model) -> np.ndarray:
    """Per text: its highest word score, how much of it and how large a share is on the bad side, and 1."""
    raw, offsets = wb.utf8(column)
    raw = wb.LOWER[raw]
    words = wb.find_words(raw, offsets)
    # Each distinct word is scored once.
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    distinct = wb.Words(np.arange(len(first)), words.start[first], words.end[first], words.hash[first])
    owner, start, end = pieces_of(distinct, spaced=False)
    scores = np.full(len(first), -np.inf)
    np.maximum.at(scores, owner, word_scores(raw, start, end, model.triples) + model.bias)
    apart, start, end = pieces_of(words, spaced=True)
    owner = np.concatenate((words.text, apart))
    scores = np.concatenate((scores[which], word_scores(raw, start, end, model.triples) + model.bias))
    highest = np.full(len(column), -1.0)
    np.maximum.at(highest, owner, scores)
    bad = np.bincount(owner, np.maximum(scores, 0), minlength=len(column))
    size = np.bincount(owner, minlength=len(column)) + 20  # a short text is not condemned by half a word
    return np.stack((np.clip(highest, -1, 3), np.log1p(bad), np.sqrt(bad / size), np.ones(len(column))), axis=1)


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic."""
    return 1 / (1 + np.exp(-np.clip(text_features(column, model) @ model.verdict, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", labelled_rows: int = LABELLED_ROWS) -> Model:
    """Trains on at most ``labelled_rows`` labelled documents, chosen by hash among those where ``learn`` holds.

    ``learn`` is a condition on ``_key``, the document's key.
    """
    marked = labels.where(F.col("toxic").isNotNull()).select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic"))
    chosen = samples.by_hash(marked.where(learn), "_key", labelled_rows)
    rows = samples.with_texts(docs.select(F.col(key).alias("_key"), "text"), chosen, "_key")
    model = train(rows.orderBy(F.xxhash64("_key"), "_key", "toxic").limit(labelled_rows).select("text", "toxic").toPandas())
    pa.default_memory_pool().release_unused()  # or the driver holds the memory of the texts as long as the session lasts
    return model


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability ``name``; null and empty texts get that of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wb.slices(batch, "text", SCORED_BYTES):
                found = score_texts(part.column("text"), Model(*shared.value))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, name])

    return docs.mapInArrow(score, docs.select("*").schema.add(name, "double"))


def remove_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows scored ``threshold`` or more; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wb.slices(batch, "text", SCORED_BYTES):
                yield part.filter(pa.array(score_texts(part.column("text"), Model(*shared.value)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
