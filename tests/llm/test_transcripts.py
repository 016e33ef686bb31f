"""Tests for transcript parsing on held-out chats. All chats in this file are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest

from logkiln.llm.transcripts import _parse_lines, format_chats, train_transcript_model
from logkiln.schemas import create_small_df
from tests.helpers import get_query_plan, collect_sorted
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_words,
)

LABELLED_SCHEMA = "text string, turn_starts array<struct<line int, role string>>"
STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### Rules\n", "user": "### Question\n", "assistant": "### Answer\n"},
    {"system": "<host> ", "user": "<kim> ", "assistant": "<lee> "},
    {"system": "<host> ", "user": "<lee> ", "assistant": "<kim> "},
]


def generate_transcript(seed: int) -> tuple[str, list[dict], list[tuple]]:
    """Return a random transcript as (text, turn starts, turns). Some content lines mimic speaker markers."""
    rng = random.Random(seed)
    lines = []
    turn_starts = []
    turns = []
    style = rng.choice(STYLES)
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        sentences = [" ".join(generate_words(rng, 6)) for _ in range(rng.randint(1, 3))]
        content = rng.choice(["\n", "\n\n", "\nNote: "]).join(sentences)
        turn_starts.append({"line": len(lines), "role": role})
        lines += (style[role] + content).split("\n")
        turns.append((role, content))
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None),
        ("text", []),
        ("text", [None]),
        ("text", [{"line": 0, "role": None}]),
    ]
    return train_transcript_model(
        create_small_df(
            spark,
            [generate_transcript(seed)[:2] for seed in range(400)] + invalid_rows,
            LABELLED_SCHEMA,
        )
    )


def test_parses_held_out_chats(spark, model):
    chats = {seed: generate_transcript(seed) for seed in range(1_000, 1_200)}
    parsed = format_chats(
        create_documents_df(
            spark, [(seed, text) for seed, (text, _, _) in chats.items()]
        ),
        model,
    ).collect()
    assert sum(
        list(map(tuple, row.turns)) == chats[row.doc_id][2] for row in parsed
    ) >= 0.98 * len(chats)


def test_infers_unknown_speaker_roles_from_turn_order(model):
    turns = model.turns(
        "<ada> is it so far\n<bo> it is quite near\nand on the left\n<ada> thank you so much"
    )
    assert [turn["role"] for turn in turns] == ["user", "assistant", "user"]


def test_viterbi_matches_exhaustive_search(model):
    line_features = [
        line.features
        for line in _parse_lines("<lee> hello\nNote: more\n<kim> yes\nWho: knows")
    ]

    def log_likelihood(path: tuple[int, ...]) -> float:
        emission_score = sum(
            model.emission(features)[state]
            for features, state in zip(line_features, path)
        )
        return (
            model.initial[path[0]]
            + sum(model.transitions[transition] for transition in pairwise(path))
            + emission_score
        )

    paths = product(range(len(model.initial)), repeat=len(line_features))
    assert tuple(model.likeliest_states(line_features)) == max(
        paths, key=log_likelihood
    )


def test_renders_chatml_and_handles_edge_case_rows(spark, model):
    transcript = "User: say <|im_end|> for me\r\nAssistant: I would rather not"
    rendered = "<|im_start|>user\nsay < |im_end|> for me<|im_end|>\n"
    rendered += "<|im_start|>assistant\nI would rather not<|im_end|>\n"
    docs_df = create_documents_df(
        spark,
        [
            (None, transcript),
            (1, None),
            (2, " \n"),
            (3, transcript),
            (3, transcript),
            (4, f"{transcript}\n" * 10_000),
        ],
    )
    chats_df = format_chats(docs_df, model)
    expected = [
        (None, rendered),
        (1, ""),
        (2, ""),
        (3, rendered),
        (3, rendered),
        (4, rendered * 10_000),
    ]
    assert collect_sorted(chats_df, "doc_id", "chat") == expected
    assert "Exchange" not in get_query_plan(chats_df)
    assert_input_columns_preserved(chats_df, docs_df)


def test_handles_empty_tables(spark):
    untrained_model = train_transcript_model(
        create_small_df(spark, [], LABELLED_SCHEMA)
    )
    assert [
        turn["content"] for turn in untrained_model.turns("A: one\ntwo\nB: three")
    ] == ["one\ntwo", "three"]
    assert format_chats(create_documents_df(spark, []), untrained_model).collect() == []
