"""Byte-level BPE encoding and decoding with a published vocabulary.

Words are merged many at a time: the symbols of all new words of a batch lie in
one flat array, and each round merges the lowest-ranked pair of every word.
Pairs are looked up by binary search in a sorted array of pair keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from farelake.llm.texts import WordMemo, text_slices

# Unicode white space, which the split pattern sets apart.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# How byte-level BPE vocabularies split text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

# A word with the white space before it; no split reaches across two of them.
SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_NEVER = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = _byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._at_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.n_ids = 1 + max([*vocab.values(), *special.values()])
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)

        spelled = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        spelled |= {i: t.encode() for t, i in special.items()}
        pieces = [spelled.get(i, b"") for i in range(self.n_ids)]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_size = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size

        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(left * self.n_ids + right)
        self.pair_keys = (left * self.n_ids + right)[order]
        self.pair_rank, self.pair_makes = order.astype(np.int32), made[order]
        # A merge can be done everywhere in a word at once unless the symbol it
        # makes takes part in a pair of a lower rank.
        lowest = np.full(self.n_ids, _NEVER, np.int64)
        np.minimum.at(lowest, left, np.arange(len(left)))
        np.minimum.at(lowest, right, np.arange(len(left)))
        self.one_by_one = lowest[made] < np.arange(len(made))
        self.makes_by_rank = made
        self.memo = WordMemo(self._encode_words)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_rank[at], _NEVER)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; `word` numbers each symbol's word, ascending.

        Returns the remaining symbols and their word numbers, in order.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        inner = word[1:] == word[:-1]
        rank = np.full(len(symbols), _NEVER, np.int32)
        rank[:-1][inner] = self._ranks(symbols[:-1][inner], symbols[1:][inner])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            open_ = lowest < _NEVER
            if not open_.all():
                done.append((symbols[~open_], word[~open_]))
                symbols, word, rank, lowest = (x[open_] for x in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # Of touching pairs ("aaa"), take every other one from the left.
            first = np.diff(hit, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            single = self.one_by_one[rank[hit]]
            if single.any():
                hit = hit[~single | (np.diff(word[hit], prepend=-1) != 0)]
            symbols[hit] = self.makes_by_rank[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at = place[hit]
            changed = np.concatenate([at, at[at > 0] - 1])
            nxt = np.minimum(changed + 1, len(symbols) - 1)
            same = (word[changed] == word[nxt]) & (nxt > changed)
            rank[changed] = np.where(same, self._ranks(symbols[changed], symbols[nxt]), _NEVER)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        pieces, owner = [], []
        for k, w in enumerate(words):
            found = [] if w in self.special else SPLIT.findall(w)
            pieces += found
            owner += [k] * len(found)
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in raw], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ids, piece = self.merge(symbols, np.repeat(np.arange(len(raw)), sizes))
        counts = np.bincount(np.array(owner, np.int64)[piece], minlength=len(words))
        flat, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        return (
            self.special.get(w) or flat[e - 4 * n : e]
            for w, e, n in zip(words, ends.tolist(), counts.tolist())
        )

    def _words(self, text: str) -> list[str]:
        segments = self._at_special.split(text)
        words = SPACED_WORD.findall(segments[0])
        for mark, segment in zip(self._at_special.findall(text), segments[1:]):
            words += [mark, *SPACED_WORD.findall(segment)]
        return words

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; the strings of special tokens become their ids."""
        words = [self._words(t) for t in texts]
        self.memo.learn(chain.from_iterable(words))
        for text in words:
            yield np.frombuffer(b"".join(map(self.memo.__getitem__, text)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` spell; bytes that are not UTF-8 become U+FFFD."""
        size = self.piece_size[ids]
        ends = np.cumsum(size)
        shift = np.repeat(self.piece_start[ids] - ends + size, size)
        return self.piece_bytes[shift + np.arange(len(shift))].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> ByteBpe:
    """The codec of a vocabulary, built once in each Python worker."""
    return ByteBpe(tokenizer_json)
