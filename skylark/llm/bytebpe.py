"""The byte-level vocabulary as a fast encoder that takes any text."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteEncoder:
    """Token ids of texts, from the file of merge ranks of a byte-level vocabulary.

    With ``marks``, the end-of-text mark in a text is that one token, else it is
    plain text. The ranks give the same ids as the whole tokenizer, a ``.json``
    file of the same name, several times faster. But their splitting pattern
    gives up on very long runs of blanks; such texts go through the whole one.
    """

    def __init__(self, ranks_file: str, marks: bool = False) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding(ranks_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._special = {END_OF_TEXT} if marks else set()
        self._whole_file = ranks_file.removesuffix(".tiktoken") + ".json"
        self._whole: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._ranks.encode_to_numpy(text, allowed_special=self._special, disallowed_special=()).astype(np.int32)
        except ValueError:
            if self._whole is None:
                self._whole = Tokenizer.from_file(self._whole_file)
                self._whole.encode_special_tokens = not self._special
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.int32)

    def token_bytes(self) -> list[bytes]:
        return [self._ranks.decode_single_token_bytes(i) for i in range(self._ranks.n_vocab)]
