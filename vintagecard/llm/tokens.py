"""Tokenizer files and byte-level BPE encoding inside tasks."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import tiktoken

END_OF_TEXT = 50256
#: Split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level encoder of a rank file; ``<|endoftext|>`` in a text is its special token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": END_OF_TEXT}
    )


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers."""
    return byte_bpe(path).encode_to_numpy(text, allowed_special="all")
