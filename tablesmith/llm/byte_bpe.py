"""Fast encoding with the byte-level BPE vocabulary of a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken's pattern engine gives up on white space of about a million characters. A pattern
# that counts so far itself would take over 100 MB in every worker, so lengths are compared instead.
LONG_SPACE_CHARS = 500_000
SPACE = regex.compile(r"\s+")


def _has_long_space(text: str) -> bool:
    return len(text) >= LONG_SPACE_CHARS and any(s.end() - s.start() >= LONG_SPACE_CHARS for s in SPACE.finditer(text))


def _byte_letters() -> dict[str, int]:
    """The vocabulary writes printable Latin-1 characters as themselves and the other bytes as U+0100 onwards."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_bpe_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Return a function from text to the ids that the file's tokenizer gives without added special tokens.

    The strings of special tokens in a text become their ids, as with that library, which
    itself encodes the few texts with white space too long for the faster one.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        described = json.load(file)
    letters, vocabulary = _byte_letters(), described["model"]["vocab"]
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in merges]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_json}: ids must follow the order of merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    names = set(special)

    def encode(text: str) -> np.ndarray:
        if _has_long_space(text):
            return np.array(Tokenizer.from_file(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(encoding.encode_to_numpy(text, allowed_special=names, disallowed_special=()))

    return encode
