"""Column helpers for tab-separated lines and padded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def split_fields(line: Column) -> Column:
    """All tab-separated fields of a line, empty trailing fields kept."""
    return F.split(line, TAB, -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line is too short."""
    return F.get(fields, index)


def clean(value: Column) -> Column:
    """Trim spaces (only spaces, never tabs); an empty result becomes null."""
    return F.nullif(F.trim(value), F.lit(""))


def null_placeholder(value: Column, token: str = "-") -> Column:
    """Trimmed text with ``token`` (such as '-') read as null."""
    return F.nullif(clean(value), F.lit(token))


def normalized_header(line: Column) -> Column:
    """Header fields trimmed of spaces and lower-cased."""
    return F.transform(split_fields(line), lambda x: F.lower(F.trim(x)))


def matches(value: Column, pattern: str) -> Column:
    """Trimmed value matches an anchored pattern; null input is null."""
    return F.trim(value).rlike(pattern)


def parses_as_double(value: Column) -> Column:
    """Trimmed text parses as a double (NaN passes; '-', '' and null fail)."""
    return F.trim(value).try_cast("double").isNotNull()


def to_bigint_truncated(value: Column) -> Column:
    """Text read as a double and truncated toward zero ('123.0', '1.2e+08')."""
    return F.trim(value).try_cast("double").try_cast("bigint")


def substr(value: Column, pos: int, length: int) -> Column:
    """1-based slice of a string."""
    return F.substring(value, pos, length)


def decode_key(value: Column, parts: dict[str, tuple[int, int]]) -> dict[str, Column]:
    """Split a fixed-width key into named codes ``{name: (start, length)}``."""
    return {name: substr(value, start, length) for name, (start, length) in parts.items()}
