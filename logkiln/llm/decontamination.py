"""Benchmark decontamination by approximate matching of benchmark passages against documents.

By the q-gram lemma, a match within k edits of a passage of m characters shares at least m + 1 - (k + 1) q of its
q-grams, and they lie within k + 1 adjacent diagonals of the alignment. Counting shared q-grams in every such band
therefore filters out nearly all of a text with no false negatives. A second filter slides a window along each remaining
band, one item character at a time, and counts again. Only passages that pass both filters are aligned.
See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    with_computed_columns,
)
from logkiln.llm.corpus import row_key, sanitise_text
from logkiln.llm.words import (
    ALPHANUMERIC_CATEGORIES,
    RaggedArray,
    TokenizedTexts,
    alphabet,
    normalize_texts,
)
from logkiln.operators.evaluation import materialize

_MATCHES_SCHEMA = (
    "matches array<struct<item_id bigint, item_start int, item_end int, edits int>>"
)
_SLICE_BYTES = 2**19
_HITS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 2**10
_ALIGNMENT_BATCH_SIZE = 2**11
_STARTS_PER_SECTION = 128
_DIAGONAL_BITS = 40
_MAX_SLOT_BITS = 23


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria. Texts are compared in lower case, with separators between words collapsed to one space.

    A passage is any substring of a benchmark item with at least `passage_chars` characters, or the whole of a shorter
    item. Its maximum edit distance is `edit_share` times its length, capped so that at least one q-gram stays intact.
    An item shorter than `min_chars` must match exactly, on word boundaries.
    """

    edit_share: float = 0.1
    q: int = 8
    passage_chars: int = 64
    min_chars: int = 32

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 1
            and 1 <= self.q <= min(self.min_chars, self.passage_chars)
        ):
            raise ValueError(
                f"edit_share must be from 0 to under 1, and every passage must have a q-gram: {self}"
            )

    @property
    def longest(self) -> int:
        """The maximum passage length to align. Any longer passage has a half with an equal or lower edit rate."""
        return 2 * self.passage_chars - 1

    @property
    def budgets(self) -> np.ndarray:
        """The maximum edit distance for each passage length from 0 to `longest`."""
        lengths = np.arange(self.longest + 1)
        return np.minimum(
            (lengths * self.edit_share + 1e-9).astype(np.int64), lengths // self.q - 1
        )

    def kept_grams(self, size: int) -> np.ndarray:
        """Return, for each passage length, the minimum number of q-grams of length `size` that a match must share."""
        return np.arange(self.longest + 1) + 1 - (self.budgets + 1) * size


class PassageIndex:
    """An inverted q-gram index over a block of benchmark items (`item_id`, `text`).

    To bound the work per band, items are indexed in sections that overlap enough for every passage to fit within one.
    """

    def __init__(self, items: pa.Table, rule: MatchRule, letters: np.ndarray) -> None:
        self._rule, self._letters = rule, letters
        self._section_chars = _STARTS_PER_SECTION + rule.longest - 1
        padded = normalize_texts(items["text"], self._letters)
        self._item_ids = items["item_id"].combine_chunks()
        self._item_sizes = padded.sizes - 2
        is_short = self._item_sizes < rule.min_chars
        counts = np.where(
            is_short,
            0,
            np.maximum(self._item_sizes - rule.passage_chars, 0) // _STARTS_PER_SECTION
            + 1,
        )
        self._items = parent_indices(counts)
        self._item_starts = concat_ranges(0, counts) * _STARTS_PER_SECTION
        sizes = np.minimum(
            self._item_sizes[self._items] - self._item_starts, self._section_chars
        )
        characters = padded.values[
            concat_ranges(padded.offsets[self._items] + 1 + self._item_starts, sizes)
        ]
        self._sections = RaggedArray(characters, sizes_to_offsets(sizes))
        # Each section uses the widest band and the lowest hit threshold of any passage it contains.
        min_hits = rule.kept_grams(rule.q)
        max_lengths = np.minimum(sizes, rule.longest)
        min_hits[rule.passage_chars :] = np.minimum.accumulate(
            min_hits[rule.passage_chars :]
        )
        self._budgets = rule.budgets[max_lengths]
        self._needed = min_hits[max_lengths]
        self._slot_bits = min((16 * len(characters) + 1).bit_length(), _MAX_SLOT_BITS)
        self._phrases = list(
            self._phrases_of(items, np.flatnonzero(is_short & (self._item_sizes > 0)))
        )

    def _phrases_of(
        self, items: pa.Table, short_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group the short items by word count and yield (word count, sorted hashes, item indices) for each group."""
        word_hashes = TokenizedTexts(
            items["text"].take(short_indices), self._letters
        ).hashes()
        for word_count in np.unique(word_hashes.sizes):
            grams = word_hashes.grams(range(word_count))
            selected = np.flatnonzero(word_hashes.sizes == word_count)
            hashes = grams.values[grams.offsets[selected]]
            yield word_count, np.sort(hashes), short_indices[
                selected[np.argsort(hashes)]
            ]

    def _slots(self, grams: RaggedArray) -> np.ndarray:
        return (grams.values >> (64 - self._slot_bits)).view(np.int64)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mask of occupied hash slots, each slot's posting list offset, and the postings. Built once per task.

        A posting is a section index in the high bits minus the q-gram's offset, so adding a text position encodes the
        section and diagonal. Hash collisions can only add false positives, which the alignment rejects.
        """
        grams = self._sections.grams(range(self._rule.q))
        slots = self._slots(grams)
        postings = (parent_indices(grams.sizes) << _DIAGONAL_BITS) - concat_ranges(
            0, grams.sizes
        )
        counts = np.bincount(slots, minlength=2**self._slot_bits)
        return (
            counts > 0,
            sizes_to_offsets(counts).astype(np.int32),
            postings[np.argsort(slots)],
        )

    def matches(self, texts: pa.Array) -> list[pa.Array]:
        """Return the item spans matched by each text, with the minimum edit distance among each span's passages."""
        characters = normalize_texts(texts, self._letters)
        text_indices, sections, diagonals = self._bands(characters)
        spans = [np.zeros((5, 0), np.int64), *self._short_items(texts)]
        for chunk in slice_by_size(np.ones_like(text_indices), _BAND_BATCH_SIZE):
            spans += self._passages(
                characters, text_indices[chunk], sections[chunk], diagonals[chunk]
            )
        text_indices, item_indices, *fields = _merge_overlapping_matches(
            np.concatenate(spans, axis=1)
        )
        names = ["item_id", "item_start", "item_end", "edits"]
        records = pa.StructArray.from_arrays(
            [self._item_ids.take(item_indices), *fields], names
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), records
            )
        ]

    def _short_items(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Match short items by a 64-bit hash of their words. Yields spans in `_merge_overlapping_matches` format."""
        if not self._phrases:
            return
        word_hashes = TokenizedTexts(texts, self._letters).hashes()
        for word_count, hashes, short_indices in self._phrases:
            grams = word_hashes.grams(range(word_count))
            starts = np.searchsorted(hashes, grams.values)
            counts = np.searchsorted(hashes, grams.values, "right") - starts
            text_indices = np.repeat(parent_indices(grams.sizes), counts)
            item_indices = short_indices[concat_ranges(starts, counts)]
            zeros = np.zeros_like(item_indices)
            yield _merge_overlapping_matches(
                np.stack(
                    [
                        text_indices,
                        item_indices,
                        zeros,
                        self._item_sizes[item_indices],
                        zeros,
                    ]
                )
            )

    def _bands(
        self, characters: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate bands, those with enough q-gram hits to contain a match.

        Returns the text index, section and first diagonal of each bin of k + 1 diagonals in which such a band starts.
        """
        is_occupied, posting_offsets, postings = self._postings
        grams = characters.grams(range(self._rule.q))
        slots = self._slots(grams)
        positions = np.flatnonzero(is_occupied.take(slots))
        starts = posting_offsets[slots[positions]]
        counts = posting_offsets[slots[positions] + 1] - starts
        # Leave a gap between the positions of consecutive texts so that no band contains hits from both.
        margin = 2 * self._section_chars
        shifts = 2 * margin * np.arange(1, len(grams) + 1)
        positions = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, grams.offsets))
        )

        candidates = [np.zeros(0, np.int64)]
        max_match_length = self._rule.longest + self._rule.budgets[-1]
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            extended_chunk = slice(chunk.start, chunk.stop + max_match_length)
            hits = postings[
                concat_ranges(starts[extended_chunk], counts[extended_chunk])
            ]
            hits = np.sort(
                hits + np.repeat(positions[extended_chunk], counts[extended_chunk])
            )
            # With hits sorted, a band meets its threshold if its last required hit is within k diagonals of its first.
            sections = hits >> _DIAGONAL_BITS
            last = np.arange(len(hits)) + self._needed[sections] - 1
            hits = hits[
                (hits.take(last, mode="clip") - hits <= self._budgets[sections])
                & (last < len(hits))
            ]
            candidates.append(
                np.unique(hits - hits % (self._budgets[hits >> _DIAGONAL_BITS] + 1))
            )
        sections, diagonals = np.divmod(
            np.unique(np.concatenate(candidates)), 2**_DIAGONAL_BITS
        )
        text_starts = grams.offsets[:-1] + shifts
        text_indices = np.searchsorted(text_starts, diagonals + margin, "right") - 1
        return text_indices, sections, diagonals - text_starts[text_indices]

    def _passages(
        self,
        texts: RaggedArray,
        text_indices: np.ndarray,
        sections: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Verify candidate bands by alignment. Yields matching spans in `_merge_overlapping_matches` format."""
        max_edits = self._budgets[sections].max()
        sizes = self._sections.sizes[sections]
        rows = np.arange(self._section_chars + 3 * max_edits)[:, None]
        positions = diagonals - max_edits + rows
        # Exclude the padding spaces at either end of each text.
        in_bounds = (positions > 0) & (positions < texts.sizes[text_indices] - 1)
        text_windows = (
            texts.values.take(positions + texts.offsets[text_indices], mode="clip")
            * in_bounds
        )
        patterns = self._sections.values.take(
            self._sections.offsets[sections] + rows[: self._section_chars], mode="clip"
        )

        candidates = np.argwhere(self._likely_starts(patterns, text_windows, sizes))
        max_length = self._rule.longest
        for chunk in slice_by_size(
            np.ones(len(candidates), np.int64), _ALIGNMENT_BATCH_SIZE
        ):
            starts, bands = candidates[chunk].T
            flat_indices = (starts + rows[: max_length + 3 * max_edits]) * len(
                sections
            ) + bands
            lengths, edits = self._align(
                patterns.take(flat_indices[:max_length]),
                text_windows.take(flat_indices),
                sizes[bands] - starts,
            )
            starts = starts + self._item_starts[sections[bands]]
            spans = np.stack(
                [
                    text_indices[bands],
                    self._items[sections[bands]],
                    starts,
                    starts + lengths,
                    edits,
                ]
            )
            yield _merge_overlapping_matches(spans[:, lengths > 0])

    def _likely_starts(
        self, patterns: np.ndarray, text_windows: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a (start, band) mask of the passages that share enough q-grams with the band's text window.

        The lemma holds for any q. Halving q filters out bands that only qualified because of one common phrase.
        """
        rule = self._rule
        gram_size = max(self._rule.q // 2, 1)
        pattern_grams = _hash_qgrams(patterns, gram_size)
        text_grams = _hash_qgrams(text_windows, gram_size)
        # Count q-grams past the end as shared, so items shorter than the sliding window are not penalised.
        is_shared = np.arange(len(pattern_grams))[:, None] + gram_size > sizes
        for diagonal in range(len(text_grams) - len(pattern_grams) + 1):
            is_shared |= (
                text_grams[diagonal : diagonal + len(pattern_grams)] == pattern_grams
            )
        prefix_sums = np.pad(is_shared, ((1, 0), (0, 0))).cumsum(axis=0, dtype=np.int32)

        starts = np.arange(_STARTS_PER_SECTION)
        min_hits = rule.kept_grams(gram_size)
        remaining_chars = np.maximum(sizes, rule.passage_chars) - starts[:, None]
        is_candidate = np.zeros(remaining_chars.shape, bool)
        # Check only the shortest length per edit budget: if a longer passage matches, so does that prefix.
        for length in rule.passage_chars + np.flatnonzero(
            run_start_mask(rule.budgets[rule.passage_chars :])
        ):
            is_candidate |= (
                prefix_sums[starts + length - gram_size + 1] - prefix_sums[starts]
                >= min_hits[length]
            ) & (remaining_chars >= length)
        return is_candidate

    def _align(
        self,
        patterns: np.ndarray,
        text_windows: np.ndarray,
        remaining_chars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute banded edit distances between `patterns` and `text_windows`, row by row for all columns at once.

        A passage matches if it is a prefix of a pattern, fits in `remaining_chars` and is within its edit budget.
        Returns each column's longest match length (0 if there is none) and the minimum edit distance of its matches.
        """
        band_width = len(text_windows) - len(patterns) + 1
        budgets = self._rule.budgets
        min_lengths = np.minimum(remaining_chars, self._rule.passage_chars)
        costs = np.zeros(
            (band_width, len(remaining_chars)),
            np.min_scalar_type(len(text_windows) + 1),
        )
        lengths = np.zeros(len(remaining_chars), np.int64)
        edits = np.full(len(remaining_chars), len(patterns))
        for row in range(min(remaining_chars.max(), len(patterns))):
            next_costs = costs + (
                text_windows[row : row + band_width] != patterns[row]
            ).view(np.uint8)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Power-of-two steps combine to cover any run of insertions within the edit budget.
            for step in (2**bit for bit in range((band_width // 3).bit_length())):
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs = next_costs
            min_costs = next_costs.min(axis=0)
            is_match = (
                (min_costs <= budgets[row + 1])
                & (min_lengths <= row + 1)
                & (row < remaining_chars)
            )
            lengths[is_match] = row + 1
            np.minimum(edits, min_costs, out=edits, where=is_match)
        return lengths, edits


def _hash_qgrams(columns: np.ndarray, size: int) -> np.ndarray:
    """Hash every q-gram of length `size` in each column to 16 bits. Collisions can only add false positives."""
    values = columns.astype(np.uint16)
    count = len(columns) - size + 1
    return reduce(
        lambda hashes, row: hashes * 31 + values[row : row + count],
        range(1, size),
        values[:count],
    )


def _merge_overlapping_matches(spans: np.ndarray) -> np.ndarray:
    """Sort `spans` and merge those that overlap or are adjacent for the same text and item.

    Input and output have one column per span, with rows for text index, item index, start, end and edit distance.
    """
    text_indices, item_indices, starts, ends, edits = spans[:, np.lexsort(spans[2::-1])]
    group_offsets = np.cumsum(
        run_start_mask(text_indices) | run_start_mask(item_indices)
    ) * (ends.max(initial=0) + 1)
    prev_max_ends = np.maximum.accumulate(np.append(0, ends + group_offsets))[:-1]
    first_indices = np.flatnonzero(starts + group_offsets > prev_max_ends)
    ends = np.maximum.reduceat(ends, first_indices)
    edits = np.minimum.reduceat(edits, first_indices)
    return np.stack(
        [
            text_indices[first_indices],
            item_indices[first_indices],
            starts[first_indices],
            ends,
            edits,
        ]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return each row's `doc_id` and its `matches` against the passages of `benchmark` (`item_id`, `text`).

    Overlapping or adjacent passages are merged into one match, which holds the `item_id`, the `item_start` and
    `item_end` offsets in the normalised item, and the minimum `edits` among its passages.

    The benchmark is sent to the tasks in blocks of about `block_bytes`, with one pass over the documents per block.
    A single block requires no shuffle.

    Null and empty texts on either side match nothing, as does an empty benchmark. Duplicate documents get identical
    results, duplicate items count once, null ids are reported as null, and other columns are ignored.
    """
    return _with_matches(
        docs.select("doc_id", "text"), benchmark, rule, block_bytes
    ).select("doc_id", "matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, with all columns unchanged."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        _with_matches(rows, benchmark, rule, block_bytes)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    rows: DataFrame, benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("bigint"), sanitise_text().alias("text")
        ).distinct()
    )
    num_blocks = max(1, math.ceil(items.size / block_bytes))

    def match_block(block: int) -> DataFrame:
        block_items = items.frame.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        )
        index = PassageIndex(
            block_items.toArrow(), rule, alphabet(ALPHANUMERIC_CATEGORIES)
        )
        return with_computed_columns(
            rows, sanitise_text(), index.matches, _MATCHES_SCHEMA, _SLICE_BYTES
        ).withColumn("key", row_key())

    result = match_block(0)
    if num_blocks > 1:
        match_dfs = (
            match_block(block).selectExpr("key", "explode(matches) AS match")
            for block in range(1, num_blocks)
        )
        extra_matches = reduce(
            DataFrame.union, (materialize(df).frame for df in match_dfs)
        )
        matches_by_key = materialize(
            extra_matches.groupBy("key").agg(F.collect_set("match").alias("further"))
        )
        result = result.join(matches_by_key.join_side, "key", "left")
        result = result.withColumn(
            "matches", F.expr("concat(matches, coalesce(further, array()))")
        )
    return result.withColumn("matches", F.sort_array("matches"))
