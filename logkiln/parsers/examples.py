"""Two plain Python parsers, to use directly or as templates for your own."""

from __future__ import annotations

import re

from logkiln.parsers.user import BatchParser, Fields, RecordParser
from logkiln.schemas import FIELDS

# The lookbehind stops the regex from retrying a long word as a key at every character.
_KEY_VALUE_PATTERN = re.compile(
    r'(?<![a-z])([a-z]+)=(?:"((?:[^"\\]|\\[^\n])*)"|([^ ]*))'
)
_ESCAPE_PATTERN = re.compile(r'\\(["\\])')
_PAIR_KEYS = ("ts", "level", "service", "msg")


def read_pairs(record: str) -> Fields:
    """Parse `ts=... level=... service=... msg="..."`. Duplicate keys use the last value; missing keys give None."""
    values = {
        key: _ESCAPE_PATTERN.sub(r"\1", quoted) if quoted else unquoted
        for key, quoted, unquoted in _KEY_VALUE_PATTERN.findall(record)
    }
    return {field: values.get(key) for field, key in zip(FIELDS, _PAIR_KEYS)}


def read_bars(records: list[str]) -> list[Fields]:
    """Parse `timestamp | level | service | message`. With too few delimiters, the whole record becomes the message."""
    results = []
    for record in records:
        parts = [part.strip(" ") for part in record.split(" | ", len(FIELDS) - 1)]
        results.append(
            dict(
                zip(
                    FIELDS,
                    parts if len(parts) == len(FIELDS) else (None, None, None, record),
                )
            )
        )
    return results


KEY_VALUE_PARSER = RecordParser("pairs", read_pairs)
PIPE_DELIMITED_PARSER = BatchParser("bars", read_bars)
