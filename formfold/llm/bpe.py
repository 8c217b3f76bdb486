"""Byte-pair encoding and decoding in linear time.

A word's tokens are found without replaying its merges. An Aho-Corasick
automaton gives the longest token that starts at each character. The encoder
takes these greedily, but keeps a token only if its pair with the token
before could stand side by side after all merges; otherwise it tries the
next shorter token, and steps back when none is left. Positions that proved
to be dead ends are never tried again, which bounds the work.

Decoding copies each token's characters from one long string by an offset
table.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from formfold.llm.encoding import SpecialTokens, byte_alphabet, pack_ids

# The pre-tokenizer's words: contractions, letters, single numbers, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = " "  # stands for the end-of-word mark; the byte alphabet has no space
KEPT_WORDS = 500_000
UNMERGED = -1
NEVER = 1 << 60
ALL_CHARACTERS = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)


def _ranges(points: list[int]) -> str:
    """Sorted code points as the ranges of a character class."""
    starts = [p for p, q in zip(points, [None, *points], strict=False) if q != p - 1]
    ends = [p for p, q in zip(points, [*points[1:], None], strict=True) if q != p + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))


class WordBpe:
    """Encoder and decoder of a BPE ``tokenizer.json`` with word ends, lower case and no white space."""

    def __init__(self, path: str):
        import ahocorasick
        import regex
        from tokenizers import Regex
        from tokenizers.normalizers import Lowercase
        from tokenizers.pre_tokenizers import Split

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        names = model["vocab"]
        self._special = SpecialTokens(spec["added_tokens"])
        self._words = regex.compile(WORD_PATTERN)
        # The pattern library knows letters of later Unicode versions than the
        # tokenizers do; there they are signs.
        new = "".join(c for c in regex.findall(r"[\p{L}\p{N}]", ALL_CHARACTERS) if unicodedata.category(c) == "Cn")
        letters = Split(Regex(r"[\p{L}\p{N}]"), "removed", invert=True)
        known = {c for part, _ in letters.pre_tokenize_str(new) for c in part}
        later = _ranges([ord(c) for c in new if c not in known])
        self._later = regex.compile(f"[{later}]" if later else r"(?!)")
        letter, number = rf"(?:(?![{later}])\p{{L}})", rf"(?:(?![{later}])\p{{N}})"
        capitals = [c for c in regex.findall(r"\p{Lu}", new) if c in known]
        self._capitals = {ord(c): Lowercase().normalize_str(c) for c in capitals}
        self._new_capital = regex.compile(f"[{_ranges([*self._capitals])}]" if capitals else r"(?!)")
        strict = WORD_PATTERN.replace(r"[\p{L}]", letter).replace(r"[\p{N}]", number)
        self._strict_words = regex.compile(strict.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{later}])"))
        self._alphabet = byte_alphabet()

        names |= {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(names.values()) + 1
        self._rank = [UNMERGED] * size
        self._left, self._right = list(range(size)), list(range(size))
        self._merge: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            made = names[a + b]
            if self._rank[made] != UNMERGED:
                raise ValueError(f"two merges make the token {a + b!r}")
            self._rank[made], self._left[made], self._right[made] = rank, names[a], names[b]
            self._merge[names[a], names[b]] = rank

        # Tokens that no text ends up with are left out of the search.
        marked = {t[: -len(suffix)] + END if t.endswith(suffix) else t: i for t, i in names.items()}
        usable = {t: i for t, i in marked.items() if t not in self._special.ids and self._survives(i)}
        self._length = {i: len(t) for t, i in usable.items()}
        self._shorter = {i: next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None) for t, i in usable.items()}
        self._automaton = ahocorasick.Automaton()
        for t, i in usable.items():
            self._automaton.add_word(t, (len(t), i))
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

        # Decoding joins token strings by spaces, so each entry ends with one.
        strings = [b""] * size
        for t, i in names.items():
            strings[i] = t.encode() + b" "
        self._bytes = np.frombuffer(b"".join(strings), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def _survives(self, token: int) -> bool:
        """Whether the token's own characters merge to the token."""
        if self._rank[token] == UNMERGED:
            return True
        return self._stay_apart(self._left[token], self._right[token], self._rank[token])

    def _stay_apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge joins ``a`` and ``b`` across their border before rank ``before``.

        Undoes their merges, latest first, and looks whether the parts that
        met at the border at that time had an earlier merge. Of equal merges
        the left one comes first.
        """
        rank = self._rank
        while True:
            if self._merge.get((a, b), NEVER) < before:
                return False
            if rank[a] == rank[b] == UNMERGED:
                return True
            if rank[a] > rank[b]:
                before, a = rank[a], self._right[a]
            else:
                before, b = rank[b] + 1, self._left[b]

    def _pair(self, a: int, b: int) -> bool:
        found = self._compatible.get((a, b))
        if found is None:
            if len(self._compatible) >= KEPT_WORDS:
                self._compatible.clear()
            found = self._compatible[a, b] = self._stay_apart(a, b)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the byte alphabet with the end mark."""
        # Mostly the greedy matches are the answer already.
        greedy = [match for _, match in self._automaton.iter_long(word)]
        tokens = [token for _, token in greedy]
        if sum(n for n, _ in greedy) == len(word) and all(map(self._pair, tokens, tokens[1:])):
            return tokens
        longest, reach = [None] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (n, token) in self._automaton.iter(word):
            start = end + 1 - n
            if n > reach[start]:
                longest[start], reach[start] = token, n
        tokens = []
        at, token, dead = 0, longest[0], set()
        while at < len(word):
            while token is not None:
                end = at + self._length[token]
                if end not in dead and (not tokens or self._pair(tokens[-1], token)):
                    break
                token = self._shorter[token]
            if token is not None:
                tokens.append(token)
                at, token = end, longest[end]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= self._length[token]
        return tokens

    def _word_ids(self, word: str) -> bytes:
        if len(self._known) >= KEPT_WORDS:
            self._known.clear()
        letters = "".join(map(self._alphabet.__getitem__, word.encode())) + END
        ids = self._known[word] = pack_ids(self.encode_word(letters))
        return ids

    def _ordinary(self, text: str) -> bytes:
        # Letters are lowered one by one: a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not text.isascii() and self._new_capital.search(text):
            text = text.translate(self._capitals)
        words = self._strict_words if not text.isascii() and self._later.search(text) else self._words
        known = self._known
        return b"".join([known.get(word) or self._word_ids(word) for word in words.findall(text)])

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``."""
        return self._special.encode(text, self._ordinary)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids: their token strings, special ones included, joined by spaces."""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        if not len(ids):
            return ""
        first, lengths = self._offsets[ids], self._offsets[ids + 1] - self._offsets[ids]
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)
        return self._bytes[source[:-1]].tobytes().decode()


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The tables of a vocabulary file, kept for the life of a Python worker."""
    return WordBpe(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Packed ids (little-endian unsigned 32-bit) of a text column; a null text counts as empty."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(word_bpe(tokenizer).encode)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer: str) -> Column:
    """Decoded text of a column of packed ids; null ids give null."""

    @F.pandas_udf("string")
    def text(packed: pd.Series) -> pd.Series:
        return packed.map(word_bpe(tokenizer).decode, na_action="ignore")

    return text(ids)
