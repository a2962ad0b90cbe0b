"""Keep one row per key: the newest version, or the best-scoring row.

Both operators are a single aggregate of ``max(struct(order..., payload))``.
Struct ordering compares fields left to right, puts null below any value and
NaN above every number, which is exactly the tie-break order the cleaned
tables need.  Unlike ``row_number`` over a window, the aggregate combines
partially before the shuffle and never sorts a whole key group, so a hot key
costs no more than a cold one; copies of a row collapse for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` lists the ranking columns, most significant first (for example
    the version, then the value, then the footnotes).  ``columns`` are the
    non-key columns to keep (default: every other column).  The ranking tuple
    is compared whole, so equal ``order`` values fall back to ``columns`` and
    the result never depends on row order or partitioning.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    ranked = [_col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ranked, F.struct(*columns).alias("__row"))).alias("__best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in columns]))


def best_per_group(df: DataFrame, keys: Sequence[str], score: Sequence[ColumnOrName],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per group with the greatest ``score`` tuple (top-1 per group).

    To break ties toward the smallest value of a column, put its negation in
    ``score`` (for example ``-F.col("year")`` for the earliest year).
    """
    return latest_per_key(df, keys, score, columns)
