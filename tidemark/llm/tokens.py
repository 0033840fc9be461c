"""Token ids of a byte-level BPE vocabulary kept in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The file writes printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary at ``path``; a string of one of its special tokens becomes that token.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a third of the time.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(map(byte.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _slow_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(vocabulary: tiktoken.Encoding, text: str | None) -> np.ndarray:
    try:
        return vocabulary.encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        # Half a million white-space characters in a row are too many for its pattern engine.
        return np.array(_slow_tokenizer(vocabulary.name).encode(text, add_special_tokens=False).ids, np.uint32)
