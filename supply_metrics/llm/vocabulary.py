"""Byte-level BPE vocabularies from tokenizer files, loaded once in each Python process."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Contractions, then runs of letters, digits or other signs with the space before them, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """The file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE in a tokenizers JSON file whose ids follow its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    ranks = {bytes(byte[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> np.ndarray:
    """The ids (uint32) of ``text``; strings of special tokens in it become those tokens."""
    try:
        return byte_bpe(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern engine gives up on very long white space; this one is slower
        return np.array(tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
