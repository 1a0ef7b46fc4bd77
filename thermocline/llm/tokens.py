"""Byte-level BPE token ids of whole texts, fast on natural text.

The vocabulary's split pattern never joins a word to what stands before its
leading blank.  A text can therefore be encoded word by word, and frequent words
come from a bounded cache.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS, CACHED_LENGTH = 1 << 18, 32


class _Unclean(Exception):
    """A word that starts or ends with white space: its text has runs of it."""


class _Words(dict):
    """Encoded words by their text; a word led by a line break carries it."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        led = word.startswith("\n")
        bare = word[1:] if led else word
        if not bare or bare[0].isspace() or bare[-1].isspace():
            raise _Unclean
        ids = self.encoding.encode_ordinary(word if led else " " + word)
        found = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = found
        return found


class Encoder:
    """Ids as unsigned little-endian 32-bit integers, the same that the
    ``tokenizers`` library gives for the vocabulary ``folder/name.json``."""

    def __init__(self, folder: str, name: str):
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = _Words(self.encoding)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if first and first[-1].isspace():
                raise _Unclean
            start = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
            return start + b"".join(map(self.words.__getitem__, rest))
        except _Unclean:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(folder: str | None = None, name: str = "byte_bpe_50k") -> Encoder:
    """One per worker process; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"], name)
