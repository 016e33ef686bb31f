"""SQL predicates and regex patterns for Silver rows: errors, parser fallbacks and fields embedded in messages."""

from __future__ import annotations

from logkiln.schemas import UNKNOWN_LEVEL, UNKNOWN_SERVICE

# SQL predicates on a Silver row. A fallback is the row a parser emits for a record it cannot parse.
IS_ERROR = "level IN ('ERROR', 'FATAL')"
IS_FALLBACK = f"(timestamp IS NULL AND level <=> '{UNKNOWN_LEVEL}' AND service <=> '{UNKNOWN_SERVICE}')"

# Patterns for fields embedded in messages. The first capture group is the value.
REQUEST_PATTERN = "req=([0-9a-f]+)"
PARENT_PATTERN = "parent=([0-9a-f]+)"
PEER_PATTERN = "peer=([^ ]+)"
RELEASE_PATTERN = "release=([0-9.]+)"
DURATION_PATTERN = " in ([0-9]{1,9})ms"
JOB_PATTERN = "job=([0-9]+) state=(started|finished|failed)"


def is_valid_request_id(id_col: str) -> str:
    """Return a SQL predicate checking that the request id in `id_col` is neither empty nor the all-zero placeholder."""
    return f"trim(LEADING '0' FROM {id_col}) != ''"
