"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of a labelled text that are learned from.
LEARNED_CHARS = 20_000


def by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of ``rows``, those whose ``key`` has the smallest hashes.

    Rows are counted first, and a bound on the hash leaves little more than
    needed, so the rows that are put in order don't grow with the table.
    """
    total = rows.count()
    share = min(1.0, (1.2 * most + 300) / max(total, 1))
    digest = F.xxhash64(key)
    near = rows if share == 1.0 else rows.where(digest < F.lit(int((2 * share - 1) * 2**63)))
    return near.orderBy(digest, *sorted(rows.columns)).limit(most)


def with_texts(docs: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``chosen`` with the texts of its documents; a long text gives its first ``LEARNED_CHARS`` characters.

    ``chosen`` is a bounded sample, so every task gets it and ``docs`` is not shuffled.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.col(key), F.left(F.col("text"), F.lit(LEARNED_CHARS)).alias("text"))
    return texts.join(F.broadcast(chosen), key)
