"""Tests for license scanning on a synthetic file tree, and for cosine similarity against a pure Python reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from logkiln.llm.license_templates import LICENSE_TEMPLATES
from logkiln.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from logkiln.schemas import create_small_df
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, settings
from tests.llm.corpora import create_documents_df, generate_words

LOCATION_SCHEMA = "repository string, path string"
MIT_FILE = (
    "Copyright (c) 2024 A. Person. All rights reserved.\n\n"
    + LICENSE_TEMPLATES["MIT"][-1]
)
GPL_FILE = (
    "\n  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n"
    + "Many further terms follow.\n" * 400
)
LGPL_HEADER = "\n".join(
    f"# {line.strip()}" for line in LICENSE_TEMPLATES["LGPL-3.0"][-1].splitlines()
)
NO_LICENSE = (None, None, None)

# Each case is a file's repository, path and text, followed by its expected license, origin and license path.
FILE_TREE_CASES = [
    ("one", "LICENSE", MIT_FILE, "MIT", "own", "LICENSE"),
    ("one", "main.py", "print()", "MIT", "inherited", "LICENSE"),
    ("one", "main.py", "print()", "MIT", "inherited", "LICENSE"),
    ("one", "./src//deep/er/a.py", None, "MIT", "inherited", "LICENSE"),
    ("one", "lib/COPYING", GPL_FILE, "GPL-2.0", "own", "lib/COPYING"),
    ("one", "lib/x/b.py", "", "GPL-2.0", "inherited", "lib/COPYING"),
    (
        "one",
        "library/license.py",
        "They lost their driving license in May.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    ("one", "lib/c.py", LGPL_HEADER + "\ncode", "LGPL-3.0", "own", "lib/c.py"),
    (
        "one",
        "lib/d.c",
        "x\n" * 200_000 + "// SPDX-License-Identifier: BSD-3-Clause",
        "BSD-3-Clause",
        "own",
        "lib/d.c",
    ),
    ("one", "odd/LICENSE.txt", "Ask me first.", UNRECOGNISED, "own", "odd/LICENSE.txt"),
    ("one", "odd/e.py", "code", UNRECOGNISED, "inherited", "odd/LICENSE.txt"),
    (
        "one",
        "tie/LICENSE-a",
        "Licensed under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "own",
        "tie/LICENSE-a",
    ),
    (
        "one",
        "tie/LICENSE-b",
        "Licensed under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "own",
        "tie/LICENSE-b",
    ),
    ("one", "tie/f.py", "code", "CC-BY-SA-4.0", "inherited", "tie/LICENSE-b"),
    ("one", None, "code", *NO_LICENSE),
    ("two", "lib/g.py", "code", *NO_LICENSE),
    (None, "LICENSE", None, UNRECOGNISED, "own", "LICENSE"),
    (None, "h.py", "code", *NO_LICENSE),
]


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_SETTINGS])
def test_resolves_license_from_own_notice_or_nearest_license_file(spark, plan):
    files_df = create_documents_df(
        spark,
        [
            (None, text, repository, path)
            for repository, path, text, *_ in FILE_TREE_CASES
        ],
        LOCATION_SCHEMA,
    )
    with settings(spark, plan):
        actual = scan_licenses(files_df).drop("doc_id", "similarity").collect()
    assert_same_rows(
        actual,
        [
            (repository, path, *expected)
            for repository, path, _, *expected in FILE_TREE_CASES
        ],
    )


def test_license_title_takes_precedence_over_bundled_terms(spark):
    apache_title = LICENSE_TEMPLATES["Apache-2.0"][-1]
    bsd = LICENSE_TEMPLATES["BSD-3-Clause"][-1]
    cases = [
        ("LICENSE", f"{apache_title}\n\nBundled parts:\n\n{MIT_FILE}", "Apache-2.0"),
        (
            "LICENSE",
            "Creative Commons Legal Code\r\n\r\nCC0 1.0 Universal\r\n\r\n"
            + "More terms.\r\n" * 90,
            "CC0-1.0",
        ),
        (
            "COPYING",
            f"\n GNU Free Documentation License\n Version 1.3, 3 November 2008\n\n{LGPL_HEADER}",
            "GFDL-1.3",
        ),
        ("LICENSE", f"All rights reserved.\n\n{bsd}", "BSD-3-Clause"),
        (
            "notes.txt",
            "Mozilla Public License Version 2.0" + "\n" * 9 + MIT_FILE,
            "MIT",
        ),
    ]
    files_df = create_documents_df(
        spark,
        [(id, text, str(id), path) for id, (path, text, _) in enumerate(cases)],
        LOCATION_SCHEMA,
    )
    actual = scan_licenses(files_df).select("doc_id", "license").collect()
    assert_same_rows(
        actual, [(id, expected) for id, (*_, expected) in enumerate(cases)]
    )


def test_detects_notice_inside_long_line(spark):
    words = generate_words(random.Random(3), 300)
    prose, code = " ".join(words), "();".join(words)
    cases = [
        (f"{prose}. Released under the MIT License. {prose}.", "MIT"),
        (
            f"{prose}! Licensed under the Apache License, Version 2.0. {prose}.",
            "Apache-2.0",
        ),
        (f"{code}/*! SPDX-License-Identifier: BSD-3-Clause */{code}", "BSD-3-Clause"),
        (f"{prose}. {' '.join(MIT_FILE.split())} {prose}.", "MIT"),
        (f"{prose}. They lost their driving license in May. {prose}.", None),
    ]
    files_df = create_documents_df(
        spark,
        [(id, text, "one", f"{id}.txt") for id, (text, _) in enumerate(cases)],
        LOCATION_SCHEMA,
    )
    actual = scan_licenses(files_df).select("doc_id", "license").collect()
    assert_same_rows(actual, [(id, expected) for id, (_, expected) in enumerate(cases)])


def test_every_template_matches_its_own_license(spark):
    texts = [
        (name, text)
        for name, variants in LICENSE_TEMPLATES.items()
        for text in variants
    ]
    notices_df = create_small_df(
        spark,
        [(id, text) for id, (_, text) in enumerate(texts)],
        "notice int, text string",
    )
    actual = (
        match_templates(notices_df, LICENSE_TEMPLATES, 0.99)
        .select("notice", "license")
        .collect()
    )
    assert_same_rows(actual, [(id, name) for id, (name, _) in enumerate(texts)])


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {
        "a": ["free to use and free to copy"],
        "b": ["not free to sell"],
        "c": ["keep out"],
    }
    notice = "it is free to use and to copy"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text: str) -> dict:
        doc_freq = {
            term: sum(
                term in count_terms(variants[0]) for variants in templates.values()
            )
            for term in count_terms(text)
        }
        return {
            term: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[term] or 3)))
            for term, n in count_terms(text).items()
        }

    notice_vector = compute_tf_idf(notice)
    template_vector = compute_tf_idf(templates["a"][0])
    norm_product = math.hypot(*notice_vector.values()) * math.hypot(
        *template_vector.values()
    )
    cosine = (
        sum(
            notice_vector[term] * template_vector.get(term, 0) for term in notice_vector
        )
        / norm_product
    )
    notices_df = create_small_df(
        spark, [(1, notice), (2, "something else")], "notice int, text string"
    )
    assert [
        row[:3] for row in match_templates(notices_df, templates, 0.5).collect()
    ] == [(1, round(cosine, 6), "a")]


def test_empty_table(spark):
    assert (
        scan_licenses(create_documents_df(spark, [], LOCATION_SCHEMA)).collect() == []
    )
