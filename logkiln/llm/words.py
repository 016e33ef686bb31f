"""Vectorized tokenization and word and n-gram hashing over texts stored as one flat array of lowercase code points."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from logkiln.llm.batches import sizes_to_offsets

SPACE = ord(" ")

# Major Unicode categories that count as word characters.
LETTER_CATEGORIES = "LM"
ALPHANUMERIC_CATEGORIES = "LMN"

# Odd 64-bit constants of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LETTER_CODE_POINT_LIMIT = 0x34000


@cache
def alphabet(categories: str) -> np.ndarray:
    """Build a lookup table that maps code points in `categories` to lowercase and all others to a space."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    lowercased = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    ]
    return np.array(lowercased, np.uint32)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit `hashes`, so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_CONSTANTS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_CONSTANTS[1]
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length numeric sequence per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    def grams(self, gram_offsets: tuple[int, ...] | range) -> RaggedArray:
        """Hash the n-gram at `gram_offsets` from each position, skipping those that cross a sequence boundary.

        The hashes are 64-bit, and the high bits are the best mixed.
        """
        max_offset = gram_offsets[-1]
        num_windows = max(len(self.values) - max_offset, 0)
        values = self.values.astype(np.uint64, copy=False)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in gram_offsets:
            hashes += values[offset : offset + num_windows]
            hashes *= HASH_MULTIPLIER
        is_valid = np.ones(num_windows, bool)
        invalid_starts = (self.offsets[1:, None] - np.arange(1, max_offset + 1)).ravel()
        is_valid[
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < num_windows)]
        ] = False
        return RaggedArray(
            hashes[is_valid], sizes_to_offsets(np.maximum(self.sizes - max_offset, 0))
        )


def _map_code_points(texts: pa.Array, char_table: np.ndarray) -> RaggedArray:
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        char_table.take(code_points, mode="clip"),
        sizes_to_offsets(list(map(len, padded))),
    )


def normalize_texts(texts: pa.Array, char_table: np.ndarray) -> RaggedArray:
    """Map each text's code points through an `alphabet` table, leaving one space before, between and after words."""
    characters = _map_code_points(texts, char_table)
    in_word = characters.values != SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[characters.offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), characters.offsets)
    return RaggedArray(
        characters.values[keep_mask], characters.offsets - dropped_before
    )


class TokenizedTexts:
    """A batch of texts split into words, where a word is a run of `alphabet` characters."""

    def __init__(self, texts: pa.Array, char_table: np.ndarray) -> None:
        characters = _map_code_points(texts, char_table)
        in_word = characters.values != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._before = boundaries[0::2]
        self._last = boundaries[1::2]
        self._offsets = np.searchsorted(self._before, characters.offsets)
        self._powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(in_word)))
        self._sums = np.cumsum(characters.values * self._powers)

    def hashes(self, stem: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first `stem` characters."""
        ends = (
            self._last if stem is None else np.minimum(self._last, self._before + stem)
        )
        # The modular inverse of the power at a word's start makes its polynomial hash independent of position.
        inverse_powers = self._powers[::-1][self._before] * np.uint64(
            pow(int(HASH_MULTIPLIER), -len(self._powers), 2**64)
        )
        return RaggedArray(
            mix_hashes((self._sums[ends] - self._sums[self._before]) * inverse_powers),
            self._offsets,
        )
