"""Tests for file discovery and line reading. The corrupt files and malformed lines are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.errors import PythonException

from logkiln.operators.running import ID_BLOCK_BITS
from logkiln.sources.envelopes import clean_lines, unwrap
from logkiln.sources.files import list_files
from logkiln.sources.lines import LineScan
from tests.helpers import collect_by_id, collect_sorted, create_text_df


def test_unwraps_json_envelopes(spark):
    cases = {
        "\t plain ": ("plain", "plain"),
        ' {"raw":"a","raw_text":"b","message":"c"}\t': ("raw", "a"),
        '{"raw":"","raw_text":"b"}': ("raw_text", "b"),
        '{"raw":0,"raw_text":null,"message":" c\\n"}': ("message", " c\n"),
        '{"raw":"a","raw":"0","n":NaN}': ("raw", "0"),
        '{"raw":[5, true]}': ("raw", "[5,true]"),
        '{"RAW":"a"}': ("no_key", '{"RAW":"a"}'),
        '[{"raw":"a"}]': ("plain", '[{"raw":"a"}]'),
    }
    for line in (
        '{"raw":"a"',
        "{'raw':'a'}",
        '{"raw":"a"} tail',
        '{"raw":"a",}',
        '{"raw":"a"},{"raw":"b"}',
    ):
        cases[line] = ("broken", line)
    lines_df = create_text_df(spark, [" \t", *cases, ""], "line")
    assert collect_by_id(
        unwrap(clean_lines(lines_df)), "taken_from", "raw_text"
    ) == list(cases.values())


def test_files_with_special_names_are_not_skipped(spark, tmp_path):
    names = [
        "_first.log",
        ".hidden",
        "a b+c%20.txt",
        "é.gz",
        "x[1].log",
        "deep/er/day=1/file",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    expected = sorted((name.split("/")[-1], name) for name in names)
    assert (
        collect_sorted(
            LineScan(list_files(spark, str(tmp_path))).lines("source"), "source", "line"
        )
        == expected
    )
    explicit_files_df = list_files(
        spark, [str(tmp_path / name) for name in names], "label"
    )
    assert collect_sorted(
        LineScan(explicit_files_df).lines("source"), "record_no", "source", "line"
    ) == [(record_no, "label", name) for record_no, name in enumerate(names, start=1)]


def test_globs_may_match_nothing_but_literal_paths_must_exist(spark, tmp_path):
    for name in ("a/1.log", "a/2.txt", "b/3.log"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    assert collect_sorted(list_files(spark, f"{tmp_path}/*/*.log"), "source") == [
        ("1.log",),
        ("3.log",),
    ]
    assert list_files(spark, f"{tmp_path}/*.none").isEmpty()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_files(spark, f"{tmp_path}/none").collect()


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**20])
def test_lines_do_not_depend_on_chunk_boundaries(spark, tmp_path, chunk_bytes):
    rng, expected, record_count = Random(4), [], 0
    for file_index in range(12):
        content = "".join(
            rng.choices(
                ["\r", "\n", "\r\n", "a", " ", "é", "😀", "\ufeff", "\x85"],
                k=file_index * 5,
            )
        )
        is_valid = file_index != 5
        (tmp_path / f"{file_index:02}").write_bytes(
            content.encode() + (b"" if is_valid else b"\xc0\x80")
        )
        lines = re.split("\r\n|\r|\n", content) if is_valid else [""]
        for line_no, line in enumerate(lines if lines[-1] else lines[:-1], start=1):
            record_count += bool(line.strip())
            expected.append(
                (
                    f"{file_index:02}",
                    line_no,
                    record_count if line.strip() else None,
                    line,
                )
            )
    scan = LineScan(list_files(spark, str(tmp_path)), chunk_bytes)
    assert collect_sorted(scan.lines("source")) == expected
    assert (scan.file_count, scan.rejected_count, scan.record_count) == (
        12,
        1,
        record_count,
    )


def test_record_numbers_are_consecutive_when_chunks_span_multiple_id_blocks(
    spark, tmp_path
):
    (tmp_path / "log").write_text("".join(f"{number}\n" for number in range(1, 14_001)))
    assert (tmp_path / "log").stat().st_size > 2**ID_BLOCK_BITS
    lines_df = LineScan(list_files(spark, str(tmp_path)), chunk_bytes=1).lines()
    assert collect_sorted(lines_df) == [
        (number, number, str(number)) for number in range(1, 14_001)
    ]


def test_skips_checksum_files_but_reads_logs_with_crc_suffix(spark, tmp_path):
    create_text_df(spark, ["written by Spark"]).select("raw_text").write.text(
        str(tmp_path / "out")
    )
    (tmp_path / "out" / ".odd.crc").write_text("a real log")
    lines_df = LineScan(list_files(spark, str(tmp_path))).lines()
    assert collect_sorted(lines_df, "line") == [("a real log",), ("written by Spark",)]


def test_scan_fails_if_file_changes_between_passes(spark, tmp_path):
    (tmp_path / "log").write_text("one\ntwo\n")
    scan = LineScan(list_files(spark, str(tmp_path)))
    (tmp_path / "log").write_text("one two\n")
    with pytest.raises(PythonException, match="changed while"):
        scan.lines().collect()
