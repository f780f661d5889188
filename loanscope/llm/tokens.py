"""Byte-level BPE tokens from a vocabulary of ranks."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: The split pattern of the vocabulary: contractions, letters, digits, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text spells this out, it is read as one token, the one after all ranks.
END = "<|endoftext|>"


class Encoder:
    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END: len(ranks)})

    def encode(self, text: str) -> np.ndarray:
        ids = self.encoding.encode(text, allowed_special="all") if END in text else self.encoding.encode_ordinary(text)
        return np.array(ids, np.int32)
