"""Fingerprints and their links against plain versions, on small made-up texts."""

import random
import re

import numpy as np
import xxhash

from skylark.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(keys, values):
    """The smallest key that each row reaches through values that differ in at most two bits."""
    label = list(keys)
    for _ in keys:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprints_match_a_plain_version(monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one two", "a b c", "A b C D", "x " * 50, "é İ ß ı K",
             " ".join(rng.choice("AbcdeF") for _ in range(500)), " a b c\x0bd\x0ce\x1cf"]
    want = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t) for t in texts] == want
    # Long texts are taken in pieces.
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    monkeypatch.setattr(simhash, "PIECE_SHINGLES", 3)
    assert [simhash.fingerprint(t) for t in texts] == want


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(120)) for _ in range(4)]
    texts = [None, "", "one", "one", "one two", *base]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, label long")
    got = {r["doc_id"]: r for r in simhash.near_copies(docs).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i]["component_id"] for i in range(len(texts))] == roots(range(len(texts)), values)
    assert len(set(roots(range(len(texts)), values))) < len(texts) - 8


def linked(spark, values):
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    links = [(int(np.int64(r["a"]).view(np.uint64)), int(np.int64(r["b"]).view(np.uint64))) for r in simhash.close_links(frame).collect()]
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return [label[v] for v in values], links


def test_links_also_where_many_values_are_alike(spark, monkeypatch):
    rng = random.Random(2)
    values = {0, 1, 3, 7, 2**64 - 1, 2**63, 2**63 + 1}
    for _ in range(5):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(50)}
    values = sorted(values)
    want = roots(values, values)
    got, links = linked(spark, values)
    assert got == want
    # With little room at each point, the finer grids take over.
    monkeypatch.setattr(simhash, "MOST_AT_POINT", 3)
    assert linked(spark, values)[0] == want


def test_empty_table_and_null_or_repeated_keys(spark):
    schema = "doc_id long, text string"
    assert simhash.near_copies(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "d e f")], schema)
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_copies(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5)]
