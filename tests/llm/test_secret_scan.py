"""Tests for secret scanning against a Python regex reference. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

from logkiln.llm.jobs import secret_spans
from logkiln.llm.secret_scan import scan_secrets
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, settings
from tests.llm.corpora import create_documents_df

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
OWNER_SCHEMA = "repo string, owner string"


def reference_scan(text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_chars) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(REFERENCE_RULES))
    ]
    return (
        *counts,
        hashlib.sha256(
            ",".join(span[2] for span in sorted(spans)).encode()
        ).hexdigest(),
    )


def test_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "token",
        "PassWord=",
        "api_key: ",
        "APIKEY'='",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "\n",
    ]
    fragments += ["🙂", "é", "to\u212aen="]
    fragments += ["AKIA", "QWERTZ12", "0123456789ab", "abc", "x", "/+.-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "AKIA" + "Q" * 15,
        "AKIA" + "Q" * 16,
        "f" * 23,
        "f" * 300_000,
    ]
    texts += ["🙂 token=k3y4u2b " * 20_000]
    create_documents_df(
        spark, [(id, text, "one") for id, text in enumerate(texts)], "source string"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_spans(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(id, *reference_scan(text)) for id, text in enumerate(texts)],
    )
    for row in actual:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            hashlib.sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_Zq81mKd04LpXw7Ve2Rt5"
    private_token = "ghp_Bn63hYs95JcUa1Go8Fi4"
    rows = [
        (id, f"token=d0c5-s4mp1e {example_token}", f"repo{id}", f"owner{id % 3}")
        for id in range(30)
    ]
    rows += [
        (30 + id, f"token=pr1v4te-k3y {private_token}", f"fork{id}", "owner0")
        for id in range(12)
    ]
    rows += [
        (50, "token=l3nt-0ut-k3y", "a", "owner1"),
        (51, "token=l3nt-0ut-k3y", "a", None),
    ]
    rows += [(52, "password: changeme1", None, None), (53, None, "a", "owner1")]
    rows += [(None, "db://app:n0t-r3al-pw@host", "a", "owner1")] * 2
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = scan_secrets(
            create_documents_df(spark, rows, OWNER_SCHEMA), "repo", "owner"
        ).collect()
    secrets = {row.doc_id: [tuple(secret) for secret in row.secrets] for row in actual}
    assert len(actual) == len(rows)
    assert secrets[0] == [
        ("assign", 0, 17, 30, 3, "example"),
        ("vendor", 18, 42, 30, 3, "example"),
    ]
    assert secrets[30] == [
        ("assign", 0, 17, 12, 1, "live"),
        ("vendor", 18, 42, 12, 1, "live"),
    ]
    assert secrets[51] == [("assign", 0, 18, 2, 2, "shared")]
    assert secrets[52] == [("assign", 0, 19, 1, 1, "placeholder")]
    assert secrets[53] == []
    assert secrets[None] == [("url", 9, 20, 1, 1, "live")]


def test_reports_credentials_shared_by_two_owners(spark, tmp_path):
    # All three credentials are fake.
    text = "ghp_Zq81mKd04LpXw7Ve2Rt5 db://app:n0t-r3al-pw@host Bn63hYs95JcUa1Go8Fi4Zq81mKd04LpX"
    docs_df = create_documents_df(
        spark, [(1, text, "one"), (2, text, "two")], "source string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        secret_spans(spark, str(tmp_path))
        .select("spans", "n_shared", "base_sha256")
        .collect()
    )
    assert (
        actual
        == [("vendor:0:24,url:34:45,random:51:83", 3, reference_scan(text)[-1])] * 2
    )


def test_assignment_span_includes_name_and_is_classified_by_value(spark, tmp_path):
    # This key is fake.
    key = "0f9e8d7c6b5a" * 2
    docs_df = create_documents_df(
        spark,
        [(1, f'🙂 Token = "{key}"', "one"), (2, f"secret:{key} token=short", "two")],
        "source string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        secret_spans(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256", "n_shared")
        .collect()
    )
    expected = ["assign:2:35,hex:11:35", "assign:0:31,hex:7:31"]
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest(), 2) for spans in expected
    ]


def test_handles_empty_table(spark):
    assert (
        scan_secrets(
            create_documents_df(spark, [], OWNER_SCHEMA), "repo", "owner"
        ).collect()
        == []
    )
