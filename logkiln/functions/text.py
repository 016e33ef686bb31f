"""Whitespace trimming, tokenization, masking and hashing for log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C-U+001F, as characters and as a regex class. Spark's `trim` and Java's `\s` cover less.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"[\x1c-\x20\t-\r\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TOKEN_PATTERN = "[A-Za-z0-9]+"
WILDCARD = "<*>"


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from expression `text`."""
    return f"btrim({text}, '{WHITESPACE}')"


def tokenize(text: Column | str) -> Column:
    """Split `text` into lowercase ASCII alphanumeric tokens."""
    # Replace separators first, because lowercasing maps a few non-ASCII letters, such as the Kelvin sign, to ASCII.
    # Writing the character class as three negated ranges causes thread contention on Java 17 and runs 20x slower.
    normalized = F.lower(F.regexp_replace(text, r"\P{Alnum}+", " "))
    return F.array_remove(F.split(normalized, " "), "")


def has_token(text: Column | str, token: str) -> Column:
    """Check whether `token` would appear in `tokenize(text)`, without splitting the text."""
    return F.regexp_like(text, F.lit(f"(?i){token}(?<![a-z0-9]{token})(?![a-z0-9])"))


def template(text: Column | str) -> Column:
    """Replace every ASCII alphanumeric token in `text` that contains a digit with `WILDCARD`."""
    return F.regexp_replace(text, r"(?<!\p{Alnum})\p{Alpha}*+\d\p{Alnum}*", WILDCARD)


def punctuation_shape(text: Column | str) -> Column:
    """Return the ASCII punctuation characters of `text`, in order."""
    return F.regexp_replace(text, r"\P{Punct}+", "")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, used as a fixed-size key in shuffles and persisted state."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the given string columns for equality checks. Null and empty hash differently."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("low"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
    )
