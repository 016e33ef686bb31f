"""Parsers that extract timestamp, level, service and message from the `raw_text` of log records."""

from logkiln.parsers.base import Cascade, Parser
from logkiln.parsers.clients import (
    HttpModel,
    ModelClient,
    RecordedReplies,
    RememberedReplies,
)
from logkiln.parsers.layouts import (
    MIXED_LAYOUTS,
    BarLayout,
    FirstMatch,
    JsonLayout,
    Layout,
    RegexLayout,
)
from logkiln.parsers.model import ModelParser
from logkiln.parsers.registry import UnknownParserError, select_parser
from logkiln.parsers.user import BatchParser, RecordParser

__all__ = [
    "MIXED_LAYOUTS",
    "BarLayout",
    "BatchParser",
    "Cascade",
    "FirstMatch",
    "HttpModel",
    "JsonLayout",
    "Layout",
    "ModelClient",
    "ModelParser",
    "Parser",
    "RecordParser",
    "RecordedReplies",
    "RegexLayout",
    "RememberedReplies",
    "UnknownParserError",
    "select_parser",
]
