"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from logkiln.llm.line_runs import remove_repeated_lines
from logkiln.llm.suffix_array import longest_previous_factors, suffix_array
from logkiln.operators.evaluation import materialize
from logkiln.schemas import create_small_df
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, settings
from tests.llm.corpora import assert_input_columns_preserved, create_documents_df


def longest_earlier_match(suffixes: list[list], position: int) -> int:
    suffix = suffixes[position]
    return max(
        (
            len(commonprefix([suffix, other]))
            for other in suffixes[:position]
            if other[0] == suffix[0]
        ),
        default=0,
    )


def reference_deduplicate(
    rows: list[tuple], min_chars: int, min_documents: int = 3
) -> list[tuple]:
    suffixes, cleaned = [], {}
    doc_frequency = Counter(
        line for _, text in set(rows) for line in set((text or "").split("\n"))
    )
    for id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            suffixes.append([lines[index] for index in nonblank_indices[start:]])
            match_length = longest_earlier_match(suffixes, len(suffixes) - 1)
            if len("".join(suffixes[-1][:match_length])) < min_chars:
                match_length = len(
                    list(
                        takewhile(
                            lambda line: doc_frequency[line] >= min_documents,
                            suffixes[-1][:match_length],
                        )
                    )
                )
            if match_length:
                removed.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + match_length - 1] + 1,
                    )
                )
        cleaned[id, text] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return [(row[0], cleaned[row]) for row in rows]


def test_suffix_array_lcp_and_longest_previous_factors_match_reference(spark):
    rng = random.Random(6)
    sequences = [
        rng.choices(range(3), k=rng.choice([1, 2, 4, 5, 16, 17, 30])) for _ in range(40)
    ]
    sequences += [[0] * 64, [0, 1] * 20, *rng.choices(sequences, k=15), *[[2, 1]] * 100]
    rng.shuffle(sequences)
    rows, suffixes = [], []
    for sequence in sequences:
        rows += [
            (len(rows) + offset, symbol, len(rows), len(sequence))
            for offset, symbol in enumerate(sequence)
        ]
        suffixes += [sequence[offset:] for offset in range(len(sequence))]
    symbols_df = create_small_df(
        spark, rows, "position long, symbol long, sequence long, size long"
    )
    suffix_array_df = materialize(suffix_array(symbols_df, 64)).frame

    sorted_rows = sorted(suffix_array_df.collect())
    ranked_suffixes = [suffixes[row.position] for row in sorted_rows]
    assert ranked_suffixes == sorted(suffixes)
    assert [row.lcp for row in sorted_rows] == [
        len(commonprefix(pair)) for pair in zip([[], *ranked_suffixes], ranked_suffixes)
    ]
    expected = [
        (position, longest_earlier_match(suffixes, position))
        for position in range(len(rows))
    ]
    assert_same_rows(
        longest_previous_factors(suffix_array_df, len(rows)).collect(), expected
    )


def test_line_deduplication_matches_reference(spark):
    rng = random.Random(7)
    pool = ["a", "bb", "ccc", "dddd", "é🙂é🙂é", "a long enough line", "", " \t"]
    rows = [
        (id, "\n".join(rng.choices([*pool, f"once {id}"], k=rng.randint(1, 16))))
        for id in range(80)
    ]
    rows += [(100 + id, rows[id % 3][1]) for id in range(40)]
    rows += [
        (200 + id, "\n".join(rng.choices([*pool[3:7], f"r{id // 2}"], k=12)))
        for id in range(40)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        cleaned = (
            remove_repeated_lines(create_documents_df(spark, rows), min_chars=12)
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(cleaned, reference_deduplicate(rows, 12))


def test_removes_short_lines_at_document_frequency_threshold(spark):
    long_line = "n" * 50
    rows = [(id, f"top {id}\nShare this\nend {id}") for id in range(3)]
    rows += [(3, "Yes.\nthree\nYes."), (4, "four\nYes."), (4, "four\nYes.")]
    rows += [
        (5, f"{long_line}\nShare this\nrare\nShare this"),
        (6, f"{long_line}\nShare this\nrare\nShare this\nsix"),
    ]
    cleaned = remove_repeated_lines(create_documents_df(spark, rows)).collect()
    expected_changes = {id: (f"top {id}\nend {id}", ((1, 1),)) for id in (1, 2)}
    expected_changes |= {
        5: (f"{long_line}\nrare", ((1, 1), (3, 3))),
        6: ("six", ((0, 3),)),
    }
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.removed_runs))) for row in cleaned
    ]
    assert_same_rows(
        actual, [(id, *expected_changes.get(id, (text, ()))) for id, text in rows]
    )


def test_handles_edge_case_rows(spark):
    notice, long_line = "n" * 50, "long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{notice}\nok"),
        (3, f"{notice}\nok"),
        (None, f"top\n{notice}\n\nok\n"),
    ]
    rows += [
        (4, "ok\n" + "m" * 49),
        (5, "m" * 49),
        (6, f"{long_line}\n{long_line}\n{long_line}."),
        (7, notice),
        (7, "reused id"),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = remove_repeated_lines(docs_df)
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.removed_runs)))
        for row in cleaned_df.collect()
    ]
    expected_changes = {
        4: (None, "top\n", ((1, 3),)),
        7: (6, f"{long_line}\n{long_line}.", ((1, 1),)),
        8: (7, "", ((0, 0),)),
    }
    expected_changes[5] = (4, "m" * 49, ((0, 0),))
    assert_same_rows(
        actual,
        [
            expected_changes.get(index, (id, text or "", ()))
            for index, (id, text) in enumerate(rows)
        ],
    )
    assert_input_columns_preserved(cleaned_df, docs_df)


def test_handles_documents_with_many_lines(spark):
    numbered_lines = "\n".join(map(str, range(15_000)))
    docs_df = create_documents_df(
        spark,
        [
            (1, "\n".join(["again"] * 15_000)),
            (2, numbered_lines),
            (3, f"{numbered_lines}\nthe end"),
        ],
    )
    cleaned = remove_repeated_lines(docs_df).select("doc_id", "text").collect()
    assert_same_rows(cleaned, [(1, "again"), (2, numbered_lines), (3, "the end")])


@pytest.mark.parametrize("rows", [[], [(1, "no line\nis repeated")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        remove_repeated_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
        == rows
    )
