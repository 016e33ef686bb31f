"""Parser lookup by name."""

from __future__ import annotations

from collections.abc import Iterable

from logkiln.parsers.base import Parser
from logkiln.parsers.clients import DEFAULT_MODEL, ModelClient
from logkiln.parsers.layouts import RegexLayout
from logkiln.parsers.model import ModelParser

# Names that select the language model parser.
MODEL_ALIASES = ("dspy", "gemma", "llm")
BUILT_IN_NAMES = (None, RegexLayout.name, *MODEL_ALIASES)


class UnknownParserError(ValueError):
    """Raised when no parser has the requested name."""


def select_parser(
    name: str | None = None,
    model: str | None = None,
    client: ModelClient | None = None,
    extra: Iterable[Parser] = (),
) -> Parser:
    """Return the parser for `name`: the regex parser (the default), a language model parser, or one of `extra`.

    An unknown name raises `UnknownParserError`. Rows are parsed only once, so a typo that fell back to the default
    could not be corrected by a rerun.
    """
    if name in MODEL_ALIASES:
        return ModelParser(client, DEFAULT_MODEL if model is None else model)
    parsers_by_name = {parser.name: parser for parser in (RegexLayout(), *extra)}
    try:
        return parsers_by_name[RegexLayout.name if name is None else name]
    except KeyError:
        choices = ", ".join([*parsers_by_name, *MODEL_ALIASES])
        raise UnknownParserError(
            f"unknown parser {name!r}; choose from {choices}"
        ) from None
