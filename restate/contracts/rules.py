"""Named data rules: count violations in one pass and gate publishing on them.

A rule is a boolean Column; a row breaks it when the predicate is false *or
null* (a missing field must not slip through).  All rules of a table are
counted in one aggregate, so checking 5 or 50 rules costs a single scan, and
the counts are partial-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ContractViolation(RuntimeError):
    """An update broke named rules; nothing was published."""

    def __init__(self, what: str, counts: Mapping[str, int]):
        self.counts = dict(counts)
        detail = ", ".join(f"{rule} ({n} rows)" for rule, n in self.counts.items())
        super().__init__(f"{what} failed rules: {detail}")


def broken(predicate: Column) -> Column:
    """True when a row breaks the rule (false or null)."""
    return ~F.coalesce(predicate, F.lit(False))


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row with a ``failed_rows`` count per rule, as columns named by rule."""
    return df.agg(*[F.count_if(broken(p)).alias(name) for name, p in rules.items()])


def violations(df: DataFrame, rules: Mapping[str, Column], by: list[str] | None = None,
               count_name: str = "failed_rows") -> DataFrame:
    """Long form ``(*by, rule, failed_rows)``, every rule listed even at zero."""
    by = by or []
    agg = df.groupBy(*by).agg(*[F.count_if(broken(p)).alias(f"r{i}")
                                for i, p in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return agg.select(*by, F.expr(f"stack({len(rules)}, {pairs}) as (rule, {count_name})"))


def failed_rules(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, int]:
    """Evaluate every rule over the whole DataFrame; return the broken ones."""
    row = violation_counts(df, rules).first()
    return {name: int(row[name]) for name in rules if row[name]}


def expect(df: DataFrame, rules: Mapping[str, Column], what: str) -> None:
    """Raise :class:`ContractViolation` naming each broken rule with its count."""
    bad = failed_rules(df, rules)
    if bad:
        raise ContractViolation(what, bad)


def require_not_null(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Guard key columns in flight: a null key fails the job that computes ``df``.

    No extra pass over the data: each key is replaced by
    ``CASE WHEN key IS NULL THEN raise_error(...) ELSE key END``, so a write
    of ``df`` fails before its output is published, naming the column.
    """
    guarded = {k: F.when(F.col(k).isNull(), F.raise_error(F.lit(f"{what}: null {k}")))
               .otherwise(F.col(k)) for k in keys}
    return df.withColumns(guarded)
