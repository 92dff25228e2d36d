"""A public byte-level BPE vocabulary, loaded once per Python process."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary's makers split text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _json_path(path: str) -> str:
    return os.path.splitext(path)[0] + ".json"


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, with the added tokens of the JSON file of the same name beside it."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(_json_path(path), encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _load_slow(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(_json_path(path))


def encode(text: str, path: str) -> np.ndarray:
    """The ids of a text, in which the string of an added token is that one token.

    The fast encoder gives up on texts with about a million blanks in a row; the slower one that takes its place gives
    the same ids.
    """
    try:
        return load(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_load_slow(path).encode(text, add_special_tokens=False).ids, np.uint32)
