"""Token ids of texts in a byte-level vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = 50_257
SPECIAL = {"<|endoftext|>": VOCABULARY - 1}
_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(folder: str) -> tiktoken.Encoding:
    """The worker's encoder for the vocabulary ``byte_bpe_50k`` in ``folder``.

    Its ids equal those of ``byte_bpe_50k.json`` there.
    """
    if folder not in _ENCODINGS:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        _ENCODINGS[folder] = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _ENCODINGS[folder]


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of ``text`` as 16-bit integers; a special token's string in it is that token."""
    return np.array(encoding(folder).encode(text, allowed_special="all"), dtype=np.uint16)
