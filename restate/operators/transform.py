"""Row-level transforms: typed cleansing, record explosion and key restriction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restate.operators.joins import join_small

NUMERIC = {"int", "integer", "bigint", "long", "smallint", "double", "float"}


def cleanse(df: DataFrame, spec: Mapping[str, str],
            placeholders: Mapping[str, str] | None = None) -> DataFrame:
    """One ``select``: trim each listed column, cast it to its type, drop the rest.

    ``spec`` maps output column to type (``string`` keeps text, codes keep
    their zeros); numbers that do not parse become null.  ``placeholders``
    maps a column to a token read as null (such as '-').  Trimming removes
    spaces only, and an empty string stays an empty string.
    """
    placeholders = placeholders or {}
    cols: list[Column] = []
    for name, typ in spec.items():
        c = F.trim(F.col(name))
        if name in placeholders:
            c = F.nullif(c, F.lit(placeholders[name]))
        if typ != "string":
            c = c.try_cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols)


def explode_records(df: DataFrame, array_col: str, fields: Mapping[str, tuple[str, str]],
                    keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per map in an array of maps.

    ``fields`` maps output name to ``(map key, type)``; keys may contain
    spaces; a missing key gives null.  Integer types are read through a
    double and truncated toward zero, so '123.0' and '1.2e+08' are accepted.
    """
    rec = df.select(*keep, F.explode(array_col).alias("__r"))
    out = []
    for name, (key, typ) in fields.items():
        v = F.trim(F.col("__r")[key])
        if typ in ("bigint", "long"):
            v = v.try_cast("double").try_cast("bigint")
        elif typ != "string":
            v = v.try_cast(typ)
        out.append(v.alias(name))
    return rec.select(*keep, *out)


def restrict_to(df: DataFrame, selected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys appear in ``selected`` (a semi join, broadcast when small)."""
    return join_small(df, selected.select(*keys).distinct(), list(keys), "left_semi")
