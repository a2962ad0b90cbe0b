"""Version tokens in landed file names.

Every landed file version is stored as ``<logical name>_<yyyyMMdd_HHmmss>``,
optionally followed by one extension (``population_20250101_120000.json``).
The token is the last such stamp in the name; it orders versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Logical name, then the last _yyyyMMdd_HHmmss stamp, then at most one extension.
VERSIONED_NAME = r"^(.*)_([0-9]{8}_[0-9]{6})(\.[^._/]+)?$"
TOKEN_FORMAT = "yyyyMMdd_HHmmss"


class UnversionedFileError(ValueError):
    """A landed file name carries no valid version token."""


def version_token(name: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` token, or '' when the name has none."""
    return F.regexp_extract(name, VERSIONED_NAME, 2)


def logical_name(name: Column) -> Column:
    """The file name without its version token and extension."""
    return F.regexp_extract(name, VERSIONED_NAME, 1)


def token_time(token: Column) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` token into a zone-less timestamp.

    Built from its digits with ``try_make_timestamp_ntz`` so that it never
    depends on the session time zone; an impossible date gives null.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(token, pos, length).cast("int")

    return F.when(F.length(token) == 15, F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
        F.substring(token, 14, 2).cast("decimal(8,6)")))


def file_version(name: Column) -> Column:
    """Version time of a landed file name (null when it has no valid token)."""
    return token_time(version_token(name))


def version_name(logical: Column, ts: Column) -> Column:
    """``<logical>_<yyyyMMdd_HHmmss>`` for a zone-less version time."""
    return F.concat(logical, F.lit("_"), F.date_format(ts, TOKEN_FORMAT))


def utc_token(ts: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of an instant, rendered in UTC whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TOKEN_FORMAT)


def require_versions(files: DataFrame, name_col: str = "source_file") -> None:
    """Fail naming every file whose name has no valid version token.

    ``files`` should already be reduced to distinct names (it is collected only
    when offenders exist, and then only the offending names).
    """
    bad = files.filter(file_version(F.col(name_col)).isNull()).select(name_col)
    offenders = [r[0] for r in bad.collect()]
    if offenders:
        raise UnversionedFileError(
            "file names without a version token: " + ", ".join(map(str, offenders)))
