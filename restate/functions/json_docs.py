"""Strict reading of JSON API responses.

Spark's JSON functions are lenient in two ways that matter for landing
responses: ``try_parse_json`` accepts text after the first document, and
``from_json`` re-renders numbers read into string fields (``1.2e+08`` becomes
``1.2E8``).  This helper, applied in Arrow batches, checks that a body is
exactly one JSON document and rewrites every number as a JSON string holding
its text as written.  Spark's own ``from_json`` then types the rewritten
document, so each scalar comes out as the text the publisher sent.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The population envelope, as typed by the raw table.
ENVELOPE_FIELDS = ["annotations", "columns", "data", "page"]
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("annotations", T.MapType(T.StringType(), T.StringType())),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("page", T.MapType(T.StringType(), T.StringType())),
])

CHECKED_SCHEMA = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("doc", T.StringType()),
])


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _numbers_as_text(value):
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return {k: _numbers_as_text(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_numbers_as_text(v) for v in value]
    return value


def check_document(body: str | None) -> tuple[bool, str | None, str | None]:
    """``(ok, error, rewritten document)`` for one response body."""
    if body is None:
        return False, "no body received", None
    try:
        parsed = json.loads(body, parse_float=_Number, parse_int=_Number,
                            parse_constant=_reject_constant)
        # Escapes keep half surrogate pairs, which no UTF-8 text can hold.
        return True, None, json.dumps(_numbers_as_text(parsed))
    except (ValueError, RecursionError) as exc:
        return False, f"not a JSON document: {exc}", None


@F.pandas_udf(CHECKED_SCHEMA)
def _check_documents(bodies: pd.Series) -> pd.DataFrame:
    out = [check_document(b) for b in bodies]
    return pd.DataFrame(out, columns=["ok", "error", "doc"])


def checked_json(body: Column) -> Column:
    """Struct ``(ok, error, doc)``: strict validity and the number-preserving rewrite."""
    return _check_documents(body)


def envelope(doc: Column) -> Column:
    """Type a rewritten document as the population envelope."""
    return F.from_json(doc, ENVELOPE_SCHEMA)


def top_level_keys(doc: Column) -> Column:
    """Keys of a JSON object (null for any other value)."""
    return F.json_object_keys(doc)
