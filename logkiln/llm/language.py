"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so a few lookups test an n-gram against all languages.
Each text is assigned the language with the highest n-gram hit rate, corrected for that filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm.batches import (
    limit_arrow_batch_size,
    parent_indices,
    slice_by_size,
    with_computed_columns,
)
from logkiln.llm.corpus import sample_per_label, sanitise_text
from logkiln.llm.words import (
    LETTER_CATEGORIES,
    HASH_MULTIPLIER,
    alphabet,
    normalize_texts,
)
from logkiln.operators.evaluation import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_GRAM_LENGTHS = (1, 3, 5)
_SLOT_BITS = 20
_NUM_HASHES = 2
_COUNTED_BYTES = 2**20

# Minimum relative frequency of an n-gram within its language. This caps each filter at 100,000 n-grams.
_MIN_SHARE = 1e-5
# Exclude n-grams that are more frequent in another language by more than this factor, such as those from quotations.
_MAX_FOREIGN_RATIO = 4


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most frequent first. Each 1 MiB row of `masks` packs eight filters."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    letters: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        hits, totals = self._popcounts(texts)
        scores = (hits / np.maximum(totals, 1)[:, None] - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = scores.clip(0, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores.max(axis=1) * has_letter,
        )

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        characters = normalize_texts(texts, self.letters)
        mask_counts = np.zeros((len(self.masks), len(texts) * 256))
        totals = np.zeros(len(texts))
        for length in _GRAM_LENGTHS:
            ngrams = characters.grams(range(length))
            slots, bin_offsets = (
                list(_slots(ngrams.values)),
                parent_indices(ngrams.sizes) << 8,
            )
            for counts, masks in zip(mask_counts, self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                counts += np.bincount(bin_offsets + hit_masks, minlength=len(counts))
            totals += ngrams.sizes
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack([counts.reshape(-1, 256) @ bits for counts in mask_counts])
        return hits[:, : len(self.languages)], totals


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for _ in range(_NUM_HASHES):
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
        yield (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def train_language_filters(
    docs: DataFrame, rows_per_language: int = 5_000
) -> LanguageFilters:
    """Train the filters on `text` and `lang`, deterministically sampling up to `rows_per_language` rows per language.

    Rows with no language or no letters are ignored, and duplicate rows count once. Raises `ValueError` for more than
    `MAX_LANGUAGES` languages, which bounds the size of the model sent to the executors.
    """
    limit_arrow_batch_size(docs.sparkSession)
    letters = alphabet(LETTER_CATEGORIES)
    labelled = docs.filter(F.col("lang") != UNDETERMINED).select(
        "lang", sanitise_text().alias("text")
    )
    sample = sample_per_label(labelled, "lang", rows_per_language)
    partitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    ).select("lang", "text")
    partial_counts = partitioned.mapInArrow(
        partial(_count_grams, letters), "lang string, gram bigint, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    ).frame
    totals = materialize(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    if totals.rows > MAX_LANGUAGES:
        raise ValueError(
            f"column lang has {totals.rows} values, and at most {MAX_LANGUAGES} can be learned"
        )

    frequencies = counts.join(totals.join_side, "lang").withColumn(
        "share", F.expr("uses / total")
    )
    frequent = frequencies.filter(F.col("share") >= _MIN_SHARE)
    is_typical = F.col("share") * _MAX_FOREIGN_RATIO >= F.max("share").over(
        Window.partitionBy("gram")
    )
    profiles = frequent.select(
        "lang", "total", "gram", is_typical.alias("is_typical")
    ).groupBy("lang", "total")
    filters = profiles.applyInArrow(
        _build_bloom_filter, "lang string, total bigint, bits binary"
    ).collect()
    filters.sort(key=lambda row: (-row.total, row.lang))

    masks = np.zeros((-(-len(filters) // 8), 2**_SLOT_BITS), np.uint8)
    fp_rates = np.zeros(len(filters))
    for index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** _NUM_HASHES
    return LanguageFilters(tuple(row.lang for row in filters), masks, fp_rates, letters)


def _count_grams(
    letters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid_rows = batch.filter(pc.match_substring_regex(batch["text"], r"\pL"))
        for language in valid_rows["lang"].unique():
            texts = valid_rows["text"].filter(pc.equal(valid_rows["lang"], language))
            for chunk in slice_by_size(
                pc.binary_length(texts).to_numpy(), _COUNTED_BYTES
            ):
                characters = normalize_texts(texts[chunk], letters)
                for length in _GRAM_LENGTHS:
                    ngrams, counts = np.unique(
                        characters.grams(range(length)).values.view(np.int64),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "uses": counts,
                        }
                    )


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(2**_SLOT_BITS, bool)
    for slots in _slots(
        profile["gram"].filter(profile["is_typical"]).to_numpy().view(np.uint64)
    ):
        bits[slots] = True
    return profile.select(["lang", "total"])[:1].append_column(
        "bits", [[np.packbits(bits).tobytes()]]
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as `lang_pred` and its n-gram hit rate as `score`, without a shuffle.

    Only `text` is read, so duplicate rows get identical results and nulls in other columns have no effect. Texts that
    are null or have no letters get `und` with score 0, as do all texts if the model has no languages. Ties go to the
    language with more training text.
    """
    return with_computed_columns(
        docs, sanitise_text(), filters.predict, "lang_pred string, score double"
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Return the unmodified rows for which `identify_languages` detects a language scoring at least `min_score`.

    If the model has no languages, texts cannot be scored, so only those with no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(sanitise_text().rlike(r"\p{L}"))
    scored = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), filters
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
