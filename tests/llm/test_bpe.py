"""Tests for byte-pair encoding, using the Hugging Face `tokenizers` library as the reference."""

from __future__ import annotations

import hashlib
import json
import os
import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logkiln.llm.bpe import BytePairCodec, MergeTable, decode_ids, encode_texts
from logkiln.llm.jobs import TOKENIZER_FILE, token_digests
from logkiln.schemas import create_small_df
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpora import assert_input_columns_preserved, create_documents_df

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "ΑΣ",
]
EDGE_CASE_FRAGMENTS += [
    "İ",
    "e\u0301",
    "\u0301",
    "é",
    "à",
    "aaaa",
    "12",
    "!!",
    "日本",
    "🙂",
    "\0",
    "\u1c89",
    "\u0898",
    "the",
]


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec.named(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_LEVEL_FILE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_LEVEL_FILE])
def test_very_long_words(name):
    rng = random.Random(1)
    assert_matches_reference_tokenizer(
        name,
        ["a" * 50_001, "-" * 9_999 + ">", "".join(rng.choices("aeinrst", k=60_000))],
    )


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    merges = MergeTable.of([("a", "a"), ("aa", "a")], {"a": 0, "aa": 1, "aaa": 2})
    ids, word_indices = merges.apply(
        np.zeros(8, np.int32), np.array([0, 0, 0, 0, 0, 1, 2, 2])
    )
    assert (ids.tolist(), word_indices.tolist()) == ([1, 2, 0, 1], [0, 0, 1, 2])


def test_rejects_unsupported_tokenizer_files(tmp_path):
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([("aa", "a"), ("a", "a")], {"a": 0, "aa": 1, "aaa": 2})
    spec = json.loads(both(BYTE_LEVEL_FILE)[1].to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="add_prefix_space"):
        BytePairCodec.named("spaced.json", tmp_path)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Grüße 🙂\n"),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 300_000),
    ]
    docs_df = create_documents_df(spark, rows)
    codec = BytePairCodec.named(BYTE_LEVEL_FILE)
    decoded_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert_same_rows(
        decoded_df.select("doc_id", "decoded").collect(),
        [(id, text or "") for id, text in rows],
    )
    assert_input_columns_preserved(decoded_df.filter("doc_id < 4"), docs_df)
    assert "Exchange" not in get_query_plan(decoded_df)
    assert (
        encode_texts(create_documents_df(spark, [], "ids string"), codec)
        .select("ids")
        .collect()
        == []
    )


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert [
        row.decoded
        for row in decode_ids(ids_df, BytePairCodec.named(BYTE_LEVEL_FILE)).collect()
    ] == ["", "", "ab"]


def test_token_digests_match_reference_on_sample_data(spark, sample_data):
    reference, expected = both(TOKENIZER_FILE)[1], []
    for row in pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in outputs),
            )
        )
    assert_same_rows(
        token_digests(spark, str(sample_data / "sf0.001")).collect(), expected
    )
