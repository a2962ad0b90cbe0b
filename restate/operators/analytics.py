"""Aggregations and joins used by the analytical tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal that holds usual values exactly, so that sums don't depend on the order of rows.
EXACT = "decimal(38,12)"


def exact_decimal(value: Column) -> Column:
    """The value as a decimal; null where that would change it (too large, too fine, not finite)."""
    decimal = value.try_cast(EXACT)
    return F.when(decimal.cast("double") == value, decimal)


def exact_total(value: Column) -> Column:
    """Aggregate: the decimal sum of a group, or null if a value or the sum has no exact decimal."""
    decimal = exact_decimal(value)
    return F.when(F.count(decimal) == F.count(value), F.try_sum(decimal))


def total(value: Column) -> Column:
    """Aggregate: the sum as a double, from exact decimals where possible.

    NaN when any value is NaN; infinite and very large values are added as doubles.
    """
    return F.when(F.max(F.isnan(value)), F.lit(float("nan"))).otherwise(
        F.coalesce(exact_total(value).cast("double"), F.sum(value)))


def difference(a: Column, b: Column) -> Column:
    """``a - b`` as a double, from exact decimals where possible."""
    return F.coalesce(F.try_subtract(exact_decimal(a), exact_decimal(b)).cast("double"), a - b)


def period_totals(obs: DataFrame, keys: Sequence[str], periods: Sequence[str] | None = None,
                  value: str = "value") -> DataFrame:
    """Sum of ``value`` per key over the given periods (all when ``None``).

    Returns ``total`` (see :func:`total`), ``exact_total`` (its decimal, null
    when there is none) and ``n`` (rows summed).  Partial years are included
    as they are.  A plain hash aggregate: partial sums are combined before
    the shuffle.
    """
    df = obs if periods is None else obs.filter(F.col("period").isin(list(periods)))
    v = F.col(value)
    return df.groupBy(*keys).agg(
        total(v).alias("total"), exact_total(v).alias("exact_total"), F.count(v).alias("n"))


def total_rank(year_col: str = "year") -> list[Column]:
    """Ranking tuple: the greatest total (NaN above all, then infinity), then the earliest year.

    Totals that are one double are told apart by their decimals.
    """
    return [F.col("total"), F.col("exact_total"), -F.col(year_col)]


def attach_labels(df: DataFrame, lookups: DataFrame,
                  labels: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Left-join labels: ``(lookup name, code column, label column)`` each.

    A code with no entry keeps its row with a null label.  The lookup table
    is bounded by its code formats (see ``LOOKUP_CODE_BOUND``), so it is
    broadcast.  Every join uses the same broadcast side keyed on
    ``(lookup, code)``, so Spark builds and ships that side once and reuses
    it for all labels; the large side is never shuffled.
    """
    side = F.broadcast(lookups.select("lookup", "code", "text"))
    out = df
    for name, code_col, label in labels:
        cols = [c for c in out.columns]
        # A data-dependent (not constant) key keeps the optimizer from pushing a
        # per-lookup filter into the broadcast side, so all joins share it.
        key = F.when(F.col(code_col).isNotNull(), F.lit(name))
        left = out.withColumn("__lookup", key).alias("l")
        right = side.alias("r")
        cond = ((F.col("l.__lookup") == F.col("r.lookup"))
                & (F.col(f"l.{code_col}") == F.col("r.code")))
        out = left.join(right, cond, "left").select(
            *[F.col(f"l.{c}") for c in cols], F.col("r.text").alias(label))
    return out


def range_stats(df: DataFrame, value: str, by: Sequence[str] = (),
                count_name: str | None = None, mean_name: str = "mean",
                stddev_name: str = "stddev") -> DataFrame:
    """Mean and sample standard deviation (n-1); one row per group.

    Without ``by`` it is a global aggregate: one row even for empty input,
    with null statistics; one row gives a null deviation.
    """
    aggs = []
    if count_name:
        aggs.append(F.count(F.col(value)).alias(count_name))
    aggs += [F.avg(F.col(value)).cast("double").alias(mean_name),
             F.stddev_samp(F.col(value)).cast("double").alias(stddev_name)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def align_by(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join: every left row kept, a missing match gives nulls (no carry-forward)."""
    return left.join(right, list(on), "left")


def ols_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, from sums.

    ``regr_slope``/``regr_intercept`` are algebraic aggregates (sums of x, y,
    x*y, x*x), so they combine partially and a group of any size fits in
    constant memory.
    """
    return df.groupBy(*keys).agg(
        F.count(F.col(y)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )
