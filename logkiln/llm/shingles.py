"""Word shingle sets, their MinHash signatures, and exact intersection sizes between blocks of sets."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logkiln.llm.batches import sizes_to_offsets, parent_indices, run_start_mask
from logkiln.llm.words import RaggedArray, TokenizedTexts, mix_hashes

NUM_MINHASHES = 128
MINHASH_BYTES = 4
SIGNATURE_SCHEMA = "set_key binary, samples binary, sketch binary"

_SKETCH_BITS = 4
_PERMUTATIONS = mix_hashes(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Shingler:
    """Splits texts into `length`-word shingles using the alphabet `letters`. A shorter text forms a single shingle."""

    length: int
    letters: np.ndarray

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = TokenizedTexts(texts, self.letters).hashes()
        shingles = words.grams(range(self.length))
        sets = []
        for index, size in enumerate(words.sizes):
            if 0 < size < self.length:
                sets.append(
                    RaggedArray(words[index], np.array([0, size]))
                    .grams(range(size))
                    .values
                )
            else:
                sorted_hashes = np.sort(shingles[index])
                sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        return RaggedArray(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))

    def summaries(self, texts: pa.Array) -> tuple[list, list, list]:
        """Compute the `SIGNATURE_SCHEMA` columns, which are null for texts with no words.

        The columns are a 128-bit digest of the shingle set, a signature of `NUM_MINHASHES` MinHash values, and a b-bit
        MinHash sketch that `count_matching_minhashes` uses to estimate similarity.
        """
        sets = self.sets(texts)
        non_empty_indices = np.flatnonzero(sets.sizes)
        starts = sets.offsets[non_empty_indices]
        minhashes = [
            np.minimum.reduceat(sets.values * permutation, starts)
            for permutation in _PERMUTATIONS
        ]
        signatures = mix_hashes(np.stack(minhashes, axis=1)).astype(
            f"<u{MINHASH_BYTES}"
        )
        sketches = np.hstack(
            [np.packbits(signatures & 1 << bit, axis=1) for bit in range(_SKETCH_BITS)]
        )
        rows = [(None, None, None)] * len(sets)
        for index, signature, sketch in zip(non_empty_indices, signatures, sketches):
            rows[index] = (
                hashlib.sha256(sets[index]).digest()[:16],
                signature.tobytes(),
                sketch.tobytes(),
            )
        return tuple(map(list, zip(*rows)))


def sketches_to_words(sketches: pa.Array) -> np.ndarray:
    """Convert binary `sketches` to 64-bit words, indexed by (bit position, group of 64 MinHash values, sketch)."""
    words = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, _SKETCH_BITS, NUM_MINHASHES // 64
    )
    return np.ascontiguousarray(words.transpose(1, 2, 0))


def count_matching_minhashes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of equal MinHash values for each sketch pair from `sketches_to_words`."""
    mismatch_bits = np.bitwise_or.reduce(
        words.take(left, axis=2) ^ words.take(right, axis=2)
    )
    return NUM_MINHASHES - np.bitwise_count(mismatch_bits).sum(axis=0, dtype=np.int64)


def count_shared_shingles(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each set in `left` shares with every other set in `right`, using matrix multiplication."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = parent_indices(sets.sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    shared_counts = np.zeros((len(left), len(right)))
    num_columns = int(is_first[is_shared].sum())
    block_width = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence_matrix = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence_matrix[set_indices[block], columns[block] - start] = 1
        shared_counts += incidence_matrix[left] @ incidence_matrix[right].T
    return shared_counts
