"""The parser interface and fallback chaining."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from logkiln.functions.text import strip_whitespace
from logkiln.schemas import UNKNOWN_LEVEL, UNKNOWN_SERVICE

# SQL defaults for the fields of an unparseable record. Its full text becomes the message, so nothing is lost.
FALLBACK_FIELDS = {
    "timestamp": "string(NULL)",
    "level": f"'{UNKNOWN_LEVEL}'",
    "service": f"'{UNKNOWN_SERVICE}'",
    "message": strip_whitespace("coalesce(raw_text, '')"),
}


class Parser(ABC):
    """A named DataFrame transformation that extracts the four log fields from records."""

    name: str

    @abstractmethod
    def parse(self, df: DataFrame) -> DataFrame:
        """Add the four fields parsed from `raw_text`, plus `matched` and `parsed_by`.

        An unparseable record is kept, with `matched` false. A record is omitted only when the parser has no result
        for it yet; it then stays pending.
        """

    def attempt(self, df: DataFrame) -> DataFrame:
        """Like `parse`, for use when a fallback parser will handle the records that are not `matched`."""
        return self.parse(df)


class Cascade(Parser):
    """Runs a cheap parser first and falls back to an expensive one for the unmatched records only.

    The primary parser is evaluated twice, which costs less than materializing its output. It must be deterministic.
    """

    def __init__(self, primary: Parser, fallback: Parser) -> None:
        self.name = f"{primary.name}+{fallback.name}"
        self._cheap = primary
        self._costly = fallback

    def parse(self, df: DataFrame) -> DataFrame:
        parsed_df = self._cheap.attempt(df)
        unmatched_df = parsed_df.filter("NOT matched").select(*df.columns)
        return parsed_df.filter("matched").unionByName(self._costly.parse(unmatched_df))
