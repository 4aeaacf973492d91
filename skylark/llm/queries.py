"""One function per corpus query: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm import alignment, chat, contamination, html, jaccard, language, packing, quality, repair, secrets, simhash, toxicity
from skylark.llm.storage import saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its direct and indirect near copies."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among those it is linked with through close fingerprints."""
    return simhash.near_copies(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    found = quality.filter_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["length"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation in ``turns`` and describes what can be read back from the result."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        row = None

        def done() -> pa.RecordBatch:
            values = {**row, "turns_sha256": row["turns_sha256"].hexdigest(), "loss_sha256": row["loss_sha256"].hexdigest()}
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array([values[n]], k) for n, k in zip(names, kinds)], names)

        for batch in batches:
            for turn in batch.to_pylist():
                if row is None or turn["position"] == 0:
                    if row is not None:
                        yield done()
                    row = dict(zip(names, (turn["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True)))
                formatted = "".join(s["text"] for s in turn["segments"])
                for role, text in chat.read_back(formatted):
                    row["n_turns"] += 1
                    row["turns_sha256"].update(f"{role}\n{text}\n".encode())
                learned = chat.unescape("".join(s["text"] for s in turn["segments"] if s["loss"]))
                row["loss_chars"] += len(learned)
                row["loss_sha256"].update(learned.encode())
                row["formatted_chars"] += len(formatted)
                row["in_order"] &= turn["in_order"]
        if row is not None:
            yield done()

    return chat.format_turns(turns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    found = secrets.secret_spans(table(spark, folder, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "named")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_pieces(table(spark, folder, "documents"), ranks)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(tokens.values.to_numpy().astype("<u4").tobytes()) for tokens in batch.column("tokens")]
            rest = [c for c in batch.schema.names if c != "tokens"]
            yield batch.select(rest).append_column("ids_crc32", pa.array(sums, pa.int64()))

    # The tokens are summed up where they lie, so that only narrow rows are matched with their places.
    narrow = pieces.mapInArrow(check, pieces.drop("tokens").schema.add("ids_crc32", "long"))
    return packing.place_pieces(pieces, narrow).select(
        F.col("key").alias("doc_id"), "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a third of the labels is held out to test the scores."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    fold = lambda key: F.crc32(F.col(key).cast("string")) % 3
    model = toxicity.fit(docs, table(spark, folder, "labels"), learn=fold("_key") != 1)
    scored = toxicity.with_toxicity(docs, model, "score")
    return scored.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document; a fifth of them is held out to test the choice."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs, ~held_out, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document, and how usual that is in all documents."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    possible = alignment.possible_links(tokenizers)
    shared = spark.sparkContext.broadcast(possible)

    def digest(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b, a_group, b_group = (rows.column(c).flatten().to_numpy() for c in ("a_ids", "b_ids", "a_groups", "b_groups"))
        n_a, n_b = (rows.column(c).value_lengths().to_numpy() for c in ("a_ids", "b_ids"))
        text, ends, groups = alignment.written_groups(a, b, a_group, b_group, n_a, n_b)
        hashes = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]
        a_last, b_last = (np.diff(g, append=-1) != 0 for g in groups)
        links = alignment.link_numbers(a[a_last], b[b_last], shared.value)
        n_groups = np.diff(np.concatenate(([0], np.cumsum(a_last)))[np.cumsum(n_a)], prepend=0)
        return pa.RecordBatch.from_arrays(
            [rows.column("key"), *(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups)), pa.array(hashes, pa.string()),
             pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_groups]).astype(np.int32)), pa.array(links))],
            ["key", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    rows = saved(alignment.align(table(spark, folder, "documents"), tokenizers, each=digest,
                                 columns="n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"), "token-links")
    return alignment.with_link_counts(rows, possible).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation in ``turns``."""
    plans = repair.plan_repairs(turns)
    edits = repair.repair(turns, plans)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, now, sha, separator = [], [], object(), None, b""
        for batch in batches:
            for key, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text"))):
                if key != now:
                    if sha:
                        ids.append(now)
                        hashes.append(sha.hexdigest())
                    now, sha, separator = key, hashlib.sha256(), b""
                if edit != "delete":
                    sha.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
            ids, hashes = [], []
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([sha.hexdigest()], pa.string())], ["conv_id", "repaired_sha256"])

    texts = edits.mapInArrow(digest, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "_id")
    return plans.join(texts, plans["conv_id"].eqNullSafe(texts["_id"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
