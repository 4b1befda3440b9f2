"""Byte-level BPE token ids, made inside Spark tasks from a tokenizer file that every machine has."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{100000}")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of() -> dict[str, int]:
    """The byte that each character of the file stands for: printable ones themselves, others in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids as the tokenizers library gives them for the file, several times as fast."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        byte = _bytes_of()
        ranks = {bytes(byte[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        ranks = ranks | {token.encode(): i for token, i in special.items()}
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text; the string of a special token gives that token."""
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            plain = Tokenizer.from_file(self.path)  # the faster library fails on such long runs
            return np.array(plain.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(self.fast.encode(text, allowed_special="all"), dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path)
