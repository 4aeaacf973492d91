"""Aligned tokenizers against a plain version that compares byte ranges, on small made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from skylark.llm import alignment, queries
from skylark.llm.bytebpe import ByteEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "a", "Hello world, this is unbelievable!", "Hello world, this is unbelievable!", "tab\tand\r\nline\x00end",
         "漢字 かな ١٢٣ é 🙂", "<|endoftext|> <s> </s> <unk>", "a▁b", "  two   blanks  ", "straße ÄÖÜ naïve",
         "def f(x):\n    return x ** 2  # comment", "x" * 500, "ﬁ ligature", "0x1F 3.14159 1,000,000"]


def plain(texts):
    """What each text's row must hold, from the byte ranges of all tokens."""
    a_tokens = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    a_bytes = ByteEncoder(RANKS).token_bytes()
    rows, counts = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        a_parts = [a_bytes[i] for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
                   for p in map(b_tokens.id_to_piece, b)]
        if not text or {b"".join(a_parts), b"".join(b_parts)} != {(" " + text).encode()}:
            rows.append(([], [], [], []))
            continue
        a_end, b_end = np.cumsum([*map(len, a_parts)]).tolist(), np.cumsum([*map(len, b_parts)]).tolist()
        links = [(a[i], b[j]) for i, x in enumerate(a_end) for j, y in enumerate(b_end) if x == y]
        groups, at = [], 0
        for end in sorted(set(a_end) & set(b_end)):
            groups.append(tuple(",".join(str(i) for i, e in zip(ids, ends) if at < e <= end) for ids, ends in ((a, a_end), (b, b_end))))
            at = end
        counts.update(links)
        rows.append((a, b, groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for a, b, groups, links in rows:
        text = ";".join("|".join(g) for g in groups)
        yield (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_alignment_matches_byte_ranges(spark, tmp_path):
    want = list(plain(TEXTS))
    assert sum(w[0] > 0 for w in want) > 8 and any(w[0] == 0 for w in want[3:])
    spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(queries.tokenizer_alignment(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in got] == want
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.tokenizer_alignment(spark, f"{tmp_path}/none").collect() == []


def test_pointers_reach_the_last_token_of_long_groups():
    # Tokens of two bytes, one side shifted by one: all but the ends is one long group.
    a, b = np.arange(2, 2001, 2), np.concatenate((np.arange(1, 2000, 2), [2000]))
    assert set(alignment.last_of_group(a, b)) == {len(a) + len(b) - 1}


def test_groups_of_many_texts_are_written_at_once():
    # Made-up token ids: a text with two groups, one without tokens, one with a single group.
    text, ends, (a_group, b_group) = alignment.written_groups(
        np.array([7, 40_000, 5, 0]), np.array([12, 3, 31_999, 10]), np.array([0, 0, 1, 0]), np.array([0, 1, 1, 0]),
        np.array([3, 0, 1]), np.array([3, 0, 1]))
    assert text == b"7,40000|12;5|3,31999;0|10;" and ends == [21, 21, 26]
    assert a_group.tolist() == [0, 0, 1, 2] and b_group.tolist() == [0, 1, 1, 2]


def test_long_runs_of_blanks_keep_their_ids():
    text = "a" + " " * 1_500_000 + "b\n"
    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert ByteEncoder(RANKS).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
