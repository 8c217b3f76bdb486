"""Token ids of a byte-level BPE vocabulary, packed as bytes."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pre-tokenizer's split: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in the sense of the pattern, in runs too long for its look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
ID_BYTES = 4  # ids are packed as little-endian unsigned 32-bit integers


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if packed.itemsize != ID_BYTES or array("H", [1]).tobytes() != b"\1\0":
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)
    return packed.tobytes()


class SpecialTokens:
    """Splits a text at the vocabulary's special tokens."""

    def __init__(self, added_tokens: list[dict]):
        self.ids = {t["content"]: pack_ids([t["id"]]) for t in added_tokens}
        names = sorted(map(re.escape, self.ids), key=len, reverse=True)
        self._pattern = re.compile(f"({'|'.join(names)})") if names else None

    def encode(self, text: str, ordinary) -> bytes:
        """Packed ids of ``text``; ``ordinary`` encodes what lies between special tokens."""
        if self._pattern is None or not self._pattern.search(text):
            return ordinary(text)
        parts = enumerate(self._pattern.split(text))
        return b"".join(self.ids[part] if i % 2 else ordinary(part) for i, part in parts)


class ByteLevelEncoder:
    """Encodes texts with the vocabulary of a byte-level BPE ``tokenizer.json`` file.

    ``special``: whether the strings of special tokens become their ids;
    otherwise they are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {c: b for b, c in byte_alphabet().items()}
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._special = SpecialTokens(spec["added_tokens"] if special else [])

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``."""
        return self._special.encode(text, self._ordinary)

    def _ordinary(self, text: str) -> bytes:
        """Packed ids of a text without special tokens.

        The pattern takes a run of white space as one piece, but for its last
        character if more text follows. Long runs are cut out by that rule, as
        the pattern itself would run out of stack.
        """
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._bpe.encode_ordinary(text[start : run.start()]) + self._piece.encode_ordinary(text[run.start() : end])
            start = end
        return pack_ids(ids + self._bpe.encode_ordinary(text[start:]))


@lru_cache(maxsize=4)
def encoder(path: str, special: bool = True) -> ByteLevelEncoder:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    return ByteLevelEncoder(path, special)


def token_ids(text: Column, tokenizer: str, special: bool = True) -> Column:
    """Packed token ids of a text column; a null text counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(tokenizer, special).encode)

    return encode(F.coalesce(text, F.lit("")))
