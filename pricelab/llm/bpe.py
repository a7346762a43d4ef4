"""Byte-pair encoding of many words at once with NumPy.

A ``Vocabulary`` holds one tokenizer file's merges. ``merge_words`` applies
them to a list of distinct words: words of one length form a matrix with a
column per word, and every step merges the best-ranked, leftmost pair of all
columns together, which is exactly the order in which the merges apply to a
single word.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# Words longer than this go through the tokenizer library one by one: a matrix
# step costs their whole length, so the bulk way would be quadratic in it.
BULK_LENGTH = 128
NO_MERGE = np.int32(2**23 - 1)

# How byte-level tokenizers split; the most frequent kind of word stands first.
BYTE_LEVEL_PATTERN = (r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


class KeyIndex:
    """Open-addressing hash index from distinct uint32 keys to their positions."""

    def __init__(self, slots: np.ndarray, positions: np.ndarray):
        self.slots, self.positions = slots, positions
        self.shift = np.uint32(32 - int(slots.size).bit_length() + 1)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        size = 1 << max(4, int(keys.size * 4).bit_length())
        index = cls(np.zeros(size, np.uint32), np.full(size, -1, np.int32))
        at = index._start(keys.astype(np.uint32))
        left = np.arange(keys.size)
        while left.size:
            free = index.positions[at[left]] < 0
            # Of several keys that want one free slot, the last one written gets it.
            index.positions[at[left[free]]] = left[free]
            placed = index.positions[at[left]] == left
            index.slots[at[left[placed]]] = keys[left[placed]]
            left = left[~placed]
            at[left] = (at[left] + 1) & (size - 1)
        return index

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(2654435769)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is absent."""
        at = self._start(keys)
        found = self.positions[at]
        left = np.flatnonzero((found >= 0) & (self.slots[at] != keys))
        while left.size:
            at[left] = (at[left] + 1) & (self.slots.size - 1)
            found[left] = self.positions[at[left]]
            left = left[(found[left] >= 0) & (self.slots[at[left]] != keys[left])]
        return found


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE tokenizer file, prepared for encoding in bulk."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in [*ids.items(), *self.added.items()]:
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int32)
        self.last = np.array([ids[c + suffix] for c in characters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.uint32)
        right = np.array([ids[b] for _, b in pairs], np.uint32)
        self.product = np.array([ids[a + b] for a, b in pairs] + [-1], np.int32)
        self.ranks = KeyIndex.build(left << np.uint32(16) | right)
        # Only a vocabulary with word ends normalises: NFC and lower case.
        self.normalises = spec["normalizer"] is not None
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        split = next((p["pattern"]["Regex"] for p in steps if p["type"] == "Split"),
                     BYTE_LEVEL_PATTERN)
        self.find_words = regex.compile(split).findall
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, self.added)) + ")").split
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = characters

    def words(self, text: str) -> list[str]:
        """The pieces of ``text`` that merges never cross; added tokens stay whole."""
        if any(token in text for token in self.added):
            out = []
            for part in self.split_added(text):
                out += [part] if part in self.added else self.find_words(self._normal(part))
            return out
        return self.find_words(self._normal(text))

    def _normal(self, text: str) -> str:
        if not self.normalises:
            return text
        # Lower case goes character by character, so no sigma becomes a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        found = self.ranks.find(keys.ravel()).reshape(keys.shape)
        return np.where(found < 0, NO_MERGE, found)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each word has."""
        done: list[tuple[np.ndarray, np.ndarray]] = []  # word positions, ids (one column a word)
        added = [i for i, word in enumerate(words) if word in self.added]
        for i in added:
            done.append((np.array([i]), np.array([[self.added[words[i]]]], np.int32)))
        own = ["" if word in self.added else word for word in words] if added else words
        for rows, matrix in by_length(own):
            if matrix.shape[0] > BULK_LENGTH:
                for row in rows:
                    mapped = "".join(self.characters[b] for b in own[row].encode())
                    ids = [token.id for token in self.model.tokenize(mapped)]
                    done.append((np.array([row]), np.array(ids, np.int32)[:, None]))
            else:
                done += self._merge(rows, matrix)
        return ragged(len(words), done)

    def _merge(self, rows: np.ndarray, matrix: np.ndarray):
        """Merge equally long words; yields (rows, ids) groups as words are finished."""
        symbols = self.inner[matrix]
        symbols[-1] = self.last[matrix[-1]]
        ranks = self._rank(symbols[:-1], symbols[1:])
        while symbols.shape[0] > 1:
            places = np.arange(symbols.shape[0], dtype=np.int32)[:, None]
            best = ((ranks << 8) | places[:-1]).min(axis=0)
            rank, place = best >> 8, best & 255
            over = rank == NO_MERGE
            if over.any():
                yield rows[over], symbols[:, over]
                rows, symbols, ranks, rank, place = (
                    rows[~over], symbols[:, ~over], ranks[:, ~over], rank[~over], place[~over])
                if not rows.size:
                    return
            # The merged pair becomes one symbol; all behind it move up by one place.
            column = np.arange(rows.size)
            symbols = np.where(places[:-1] > place, symbols[1:], symbols[:-1])
            symbols[place, column] = self.product[rank]
            ranks = np.where(places[:-2] >= place, ranks[1:], ranks[:-1])
            before = np.flatnonzero(place > 0)
            ranks[place[before] - 1, before] = self._rank(
                symbols[place[before] - 1, before], symbols[place[before], before])
            behind = np.flatnonzero(place < symbols.shape[0] - 1)
            ranks[place[behind], behind] = self._rank(
                symbols[place[behind], behind], symbols[place[behind] + 1, behind])
        yield rows, symbols


def by_length(words: list[str]):
    """Non-empty words as byte matrices, one for each length: (positions, bytes x words)."""
    encoded = [word.encode() for word in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for rows in np.split(order, cuts[1:]):
        if rows.size and lengths[rows[0]]:
            yield rows, flat[starts[rows] + np.arange(lengths[rows[0]])[:, None]]


def ragged(n: int, groups: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join (rows, values) groups into all values in row order and a count for each row."""
    counts = np.zeros(n, np.int64)
    for rows, values in groups:
        counts[rows] = values.shape[0]
    starts = np.cumsum(counts) - counts
    flat = np.empty(int(counts.sum()), np.int32)
    for rows, values in groups:
        flat[starts[rows] + np.arange(values.shape[0])[:, None]] = values
    return flat, counts


def gather(flat: np.ndarray, counts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ragged rows ``picks``; returns the values and each pick's count."""
    starts = np.cumsum(counts) - counts
    sizes = counts[picks]
    ends = np.cumsum(sizes)
    shift = np.repeat(starts[picks] - (ends - sizes), sizes)
    return flat[shift + np.arange(shift.size)], sizes


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, read once per process."""
    return Vocabulary(path)
