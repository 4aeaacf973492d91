"""Quality filter: word statistics of a text and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm import wordbytes as wb
from skylark.llm.storage import saved

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_digits", "n_capitals", "n_distinct_words", "n_sentence_ends"]
# What the rules may test: shares and means, so that length alone decides little.
FEATURES = {
    "n_words": lambda c: c("n_words"),
    "mean_word": lambda c: _ratio(c("word_chars"), c("n_words")),
    "symbol_share": lambda c: _ratio(c("n_symbols"), c("n_words")),
    "dup_line_share": lambda c: _ratio(c("n_dup_lines"), c("n_lines")),
    "repeat_share": lambda c: _ratio(c("n_repeat_words"), c("n_words")),
    "digit_share": lambda c: _ratio(c("n_digits"), c("word_chars")),
    "capital_share": lambda c: _ratio(c("n_capitals"), c("n_words")),
    "distinct_share": lambda c: _ratio(c("n_distinct_words"), c("n_words")),
    "sentence_share": lambda c: _ratio(c("n_sentence_ends"), c("n_words")),
}
LABELLED_ROWS = 50_000


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        v = values[self.feature].to_numpy()
        return v >= self.threshold if self.at_least else v < self.threshold

    def column(self) -> Column:
        c = F.col(self.feature)
        return c >= self.threshold if self.at_least else c < self.threshold


Rule = tuple[Condition, ...]


def _counts(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    texts = batch.num_rows
    raw, offsets = wb.utf8(batch.column("text"))
    words = wb.find_words(raw, offsets)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    code_point = (raw & 0xC0) != 0x80
    lines = wb.find_words(raw, offsets, wb.LINES)
    # A line counts if it has a word: the first word at or after its start lies inside it.
    next_word = np.append(words.start, len(raw) + 1)[np.searchsorted(words.start, lines.start)]
    filled = next_word < lines.end
    line_text, line_hash = lines.text[filled], lines.hash[filled]
    duplicate, _ = wb.repeated(line_text, line_hash)
    at, hashed = wb.windows(words, 5)
    _, again = wb.repeated(words.text[at], hashed)
    in_window = np.zeros(len(words.text) + 5, dtype=np.int64)
    np.add.at(in_window, at[again], 1)
    np.add.at(in_window, at[again] + 5, -1)
    covered = np.cumsum(in_window)[:len(words.text)] > 0
    earlier, _ = wb.repeated(words.text, words.hash)
    last = raw[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
    first = raw[words.start] if len(words.start) else np.zeros(0, np.uint8)
    count = lambda who, keep: wb.counted(who, keep, texts)
    return {
        "n_words": np.bincount(words.text, minlength=texts),
        "word_chars": count(owner, wb.SPACED[raw] & code_point),
        "n_symbols": count(owner, np.isin(raw, np.frombuffer(SYMBOLS.encode(), np.uint8))),
        "n_dup_lines": count(line_text, duplicate),
        "n_repeat_words": count(words.text, covered),
        "n_lines": np.bincount(line_text, minlength=texts),
        "n_digits": count(owner, (raw >= 0x30) & (raw <= 0x39)),
        "n_capitals": count(words.text, (first >= 0x41) & (first <= 0x5A)),
        "n_distinct_words": count(words.text, ~earlier),
        "n_sentence_ends": count(words.text, np.isin(last, np.frombuffer(b".!?", np.uint8))),
    }


def text_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the counts of ``COUNTS`` for each row; a null or empty text counts zero
    throughout. Repeated rows give repeated results."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wb.slices(batch, "text"):
                found = _counts(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["key", *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{c} long" for c in COUNTS)])
    narrow = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(count, schema).withColumnRenamed("key", key)


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({k: make(F.col).cast("double") for k, make in FEATURES.items() if k not in COUNTS})


def _grow(values: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    """Adds the condition of the highest information gain until no good row is covered."""
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while len(rule) < longest and (covered & ~bad).any():
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        best, gain = None, 1e-9
        for feature in FEATURES:
            v = values[feature].to_numpy()
            for threshold in np.unique(np.quantile(v[covered & bad], np.linspace(0, 1, 33))):
                for at_least in (True, False):
                    now = covered & (v >= threshold if at_least else v < threshold)
                    p1, n1 = (now & bad).sum(), (now & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(feature, at_least, float(threshold)), g
        if best is None:
            break
        rule, covered = (*rule, best), covered & best.holds(values)
    return rule


def _covers(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(len(values), dtype=bool))


def learn_rules(rows: pd.DataFrame, min_precision: float = 0.8, min_support: int = 5,
                longest: int = 4, most: int = 12) -> list[Rule]:
    """Sequential covering over labelled feature rows (``good`` 0 or 1).

    Each rule is grown on two thirds of the rows left, cut back on the other
    third, and kept if at least ``min_precision`` of the rows it covers are
    bad; the rows it covers are then set aside. Without rows of both labels
    there are no rules.
    """
    rules: list[Rule] = []
    left = rows.reset_index(drop=True)
    while len(rules) < most:
        bad = left["good"].to_numpy() == 0
        part = np.arange(len(left)) % 3 == 2
        if bad[~part].sum() < min_support or bad.all():
            break
        rule = _grow(left[~part], bad[~part], longest)
        worth = lambda r: ((c := _covers(r, left[part])) & bad[part]).sum() - (c & ~bad[part]).sum()
        while len(rule) > 1 and worth(rule[:-1]) > worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, left)
        if not rule or (covered & bad).sum() < min_support or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left = left[~covered].reset_index(drop=True)
    return rules


def keep_expression(rules: list[Rule]) -> Column:
    """The decision list as one conditional: the first rule that holds rejects the row."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), False)
    return verdict.otherwise(True)


def filter_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                   labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics of each document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated five-word windows. ``kept``: not so, and no learned rule rejects
    it. Rules are learned from at most ``labelled_rows`` labelled documents,
    chosen by hash; with no labels, only the fixed conditions decide. A label
    row with a null key or label is unused; contradictory labels all count.
    """
    stats = saved(with_features(text_statistics(docs, key)), "text-statistics")
    marked = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("good"))
    rows = (stats.join(marked, stats[key] == marked["_key"])
            .orderBy(F.xxhash64("_key"), "_key", "good").limit(labelled_rows)
            .select("good", *FEATURES).toPandas())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = keep_expression(learn_rules(rows))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict)
