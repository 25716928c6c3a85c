"""Byte-pair encoding with a vocabulary that travels to the tasks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary's texts are cut into words before pairs are merged.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern looks back over a run of spaces, which the matcher gives up on after a million steps. Such runs are cut out first.
LONG_SPACES = re.compile(f"[{SPACES}]{{100000,}}")
TEXT_END = "<|endoftext|>"


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Encoder:
    """Encodes texts to ids of a vocabulary given as the content of a rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        # The mark of a text's end has the id after those of the vocabulary.
        special = {TEXT_END: len(table)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens=special)
        self.word = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.token_bytes = np.zeros(len(table) + 1, dtype=np.int64)
        for word, rank in [*table.items(), (TEXT_END.encode(), len(table))]:
            self.token_bytes[rank] = len(word)

    def encode(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for spaces in LONG_SPACES.finditer(text) if len(text) >= 100_000 else ():
            # The last space before other characters belongs to the word they begin.
            end = spaces.end() - (spaces.end() < len(text) and not text.startswith(TEXT_END, spaces.end()))
            ids += self.encoding.encode(text[start : spaces.start()], allowed_special="all")
            ids += self.word.encode_ordinary(text[spaces.start() : end])
            start = end
        ids += self.encoding.encode(text[start:], allowed_special="all")
        return np.array(ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for a Python worker, kept between its tasks."""
    return Encoder(ranks)
