"""Byte-pair encoding (BPE) and decoding for a given vocabulary, with merge rounds vectorized across words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logkiln.functions.text import WHITESPACE
from logkiln.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    run_start_mask,
    with_computed_columns,
)
from logkiln.llm.corpus import sanitise_text

_NO_MERGE = np.iinfo(np.int32).max
_CACHE_MISS = -1
_SLICE_BYTES = 2 * 2**20
_CACHE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules stored as arrays: sorted pair keys, their ranks, and the merged token id for each rank."""

    pair_keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    longest_token: int

    @classmethod
    def of(cls, pairs: Sequence[Sequence[str]], vocab: dict[str, int]) -> MergeTable:
        """Build a table from token `pairs` in rank order. As in any trained BPE, tokens must be produced before use."""
        rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, pair in enumerate(pairs)
            for token in pair
        ):
            raise ValueError("a merge uses a token that a later merge makes")
        # Append a sentinel greater than every pair key so that binary searches stay in bounds.
        keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in pairs),
                np.iinfo(np.int64).max,
            ]
        )
        order = np.argsort(keys).astype(np.int32)
        merged_ids = np.array([vocab[left + right] for left, right in pairs], np.int32)
        return cls(keys[order], order, merged_ids, max(map(len, vocab)))

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge `symbols` within each word and return them with their word ids. `word_ids` must be sorted ascending."""
        finished = [(symbols[:0], word_ids[:0])]
        symbols, ranks = symbols.copy(), np.full(len(symbols), _CACHE_MISS, np.int32)
        while len(symbols):
            is_word_start = run_start_mask(word_ids)
            ranks[np.roll(is_word_start, -1)] = _NO_MERGE
            uncached = np.flatnonzero(ranks == _CACHE_MISS)
            ranks[uncached] = self._rank_of(symbols[uncached], symbols[uncached + 1])
            merge_positions = self._due_pairs(ranks, is_word_start)
            is_active = (
                np.minimum.reduceat(ranks, np.flatnonzero(is_word_start)) != _NO_MERGE
            )[np.cumsum(is_word_start) - 1]
            finished.append((symbols[~is_active], word_ids[~is_active]))
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = _CACHE_MISS
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[indices] == keys, self.ranks[indices], _NO_MERGE)

    def _due_pairs(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the positions of the pairs to merge in this round: those with the lowest rank in their word.

        No merge spans more than the maximum token length, so in a longer word a pair only needs the lowest rank within
        that distance. This keeps the number of rounds independent of word length.
        """
        positions = np.arange(len(ranks))
        is_block_start = (
            positions - np.maximum.accumulate(positions * is_word_start)
        ) % self.longest_token == 0
        block_min = np.minimum.reduceat(ranks, np.flatnonzero(is_block_start))
        same_word = ~is_word_start[is_block_start][1:]
        window_min = block_min.copy()
        np.minimum(window_min[1:], block_min[:-1], out=window_min[1:], where=same_word)
        np.minimum(window_min[:-1], block_min[1:], out=window_min[:-1], where=same_word)
        is_local_min = (ranks == window_min[np.cumsum(is_block_start) - 1]) & (
            ranks != _NO_MERGE
        )
        # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
        run_start = np.maximum.accumulate(positions * run_start_mask(ranks))
        return np.flatnonzero(
            is_local_min & is_local_min[run_start] & ((positions - run_start) % 2 == 0)
        )


class BytePairCodec:
    """Encodes text to token ids and decodes it back, using a byte-level BPE file from the `tokenizers` library.

    The library is used only to normalise and pre-tokenize distinct chunks of text, since those rules depend on its
    Unicode tables. The rules must never join a word to its trailing whitespace. Special tokens are recognised in the
    input but never added, and there is no truncation or padding. The codec's size is proportional to the vocabulary.
    """

    def __init__(self, path: str | Path) -> None:
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(spec_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Represent each special token as a single-symbol word, using a code point above the byte-level alphabet.
        self._special_symbols = {
            token: chr(512 + i) for i, token in enumerate(special_ids)
        }

        vocab = model["vocab"]
        char_to_byte = _byte_symbols()
        self._inner_ids, self._final_ids = (
            np.int32(
                [
                    *(
                        vocab[char + suffix] if char in char_to_byte else 0
                        for char in map(chr, range(512))
                    ),
                    *special_ids.values(),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._merges = MergeTable.of(
            [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ],
            vocab,
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            id: (
                bytes(map(char_to_byte.get, token))
                if self._restores_bytes
                else token.encode()
            )
            for token, id in vocab.items()
        }
        id_to_bytes |= {id: token.encode() for token, id in special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes[id] for id in range(len(id_to_bytes))], pa.binary()
        )

        self._may_end_space = np.isin(
            np.arange(256), [space.encode()[-1] for space in WHITESPACE]
        )
        self._forget()

    @classmethod
    def named(
        cls, file_name: str, directory: str | Path | None = None
    ) -> BytePairCodec:
        """Load a codec from `file_name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], file_name))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct chunk is encoded once and stored in a size-bounded cache."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        chunks, chunk_offsets = self._cut_before_spaces(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        dict_indices = (
            pc.index_in(self._known_pieces, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(uncached)
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, uncached])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(uncached.to_pylist())]
        )
        ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer file defines no decoder, join the tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids[in_vocab])
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                data.decode(errors="replace")
                for data in pc.binary_join(tokens, b"").to_pylist()
            ]
        )

    def _forget(self) -> None:
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _cut_before_spaces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at unambiguous starts of whitespace runs. Return the chunks and each text's offset into them."""
        encoded = texts.cast(pa.binary()).to_pylist()
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary[space_positions] = ~self._may_end_space[data[space_positions - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, text_offsets)

    def _encode_pieces(self, chunks: list[str]) -> pa.ListArray:
        words_by_chunk = list(map(self._words, chunks))
        words = list(chain.from_iterable(words_by_chunk))
        word_lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        word_ends = np.cumsum(word_lengths) - 1
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        ids, word_ids = self._merges.apply(symbols, parent_indices(word_lengths))
        return pa.ListArray.from_arrays(
            np.searchsorted(word_ids, sizes_to_offsets(list(map(len, words_by_chunk)))),
            ids,
        )

    def _words(self, chunk: str) -> list[str]:
        """Normalise and pre-tokenize `chunk` into words, with one character per unmerged symbol."""
        words = []
        for part in self._special.split(chunk):
            if part in self._special_symbols:
                words.append(self._special_symbols[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _byte_symbols() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    component_types = (
        model["type"],
        last_step.get("type"),
        (spec["decoder"] or last_step).get("type"),
    )
    if component_types != ("BPE", "ByteLevel", "ByteLevel"):
        raise ValueError("only byte-level BPE is supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [name for name in ("add_prefix_space",) if last_step[name]]
    for token in spec["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize `text` into an `ids` column, without a shuffle.

    Each row, including duplicates, is encoded independently of other rows and columns. Null or empty text produces no
    tokens.
    """
    return with_computed_columns(
        docs,
        sanitise_text(),
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        _SLICE_BYTES,
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids` into `decoded`, keeping special tokens. Null and unknown ids are skipped; a null array gives ''."""
    ids = F.coalesce("ids", F.array()).cast("array<bigint>")
    return with_computed_columns(
        df, ids, lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )


def encode_and_decode(
    docs: DataFrame,
    codec: BytePairCodec,
    summary_fn: Callable[[pa.ListArray, pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Encode and decode `text` in one pass, and add the columns in `schema` computed by `summary_fn(ids, decoded)`.

    The outputs of `encode_texts` and `decode_ids` are several times the size of the corpus, so this lets a caller keep
    only what it needs.
    """

    def round_trip(texts: pa.Array) -> Sequence:
        ids = codec.encode(texts)
        return summary_fn(ids, codec.decode(ids))

    return with_computed_columns(
        docs, sanitise_text(), round_trip, schema, _SLICE_BYTES
    )
