"""The daily refresh: rebuild and publish the cleaned and analytical tables in order.

Cleaned tables are published first, each only after its key rules pass; the
analytical tables are then built from the *published* copies, so each raw
line is parsed once per refresh instead of once per report.  A table whose
rules fail keeps its previous generation; the refresh publishes everything
else it can and then fails naming the broken rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.contracts.layouts import ALL_PERIODS, QUARTERS
from restate.contracts.rules import ContractViolation
from restate.plans import gold, population, silver
from restate.tables import publish


def _not_null(*cols: str) -> dict:
    return {f"{c}_not_null": F.col(c).isNotNull() for c in cols}


def refresh_tables(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Publish every cleaned and analytical table under ``target``; one summary row each."""
    target = target.rstrip("/")
    summary: list[tuple[str, int, str]] = []
    failures: list[ContractViolation] = []

    def put(name: str, df: DataFrame, rules: dict | None = None) -> DataFrame | None:
        try:
            path = publish(df, f"{target}/{name}", rules, what=name)
        except ContractViolation as exc:
            failures.append(exc)
            return None
        stored = spark.read.parquet(path)
        summary.append((name, stored.count(), path))
        return stored

    key = ["series_id", "year", "period"]
    all_data = put("silver/all_data", silver.silver_all_data(spark, tables_dir), _not_null(*key))
    put("silver/current_data", silver.silver_current_data(spark, tables_dir), _not_null(*key))
    put("silver/series", silver.silver_series(spark, tables_dir), _not_null("series_id"))
    lookups = put("silver/lookups", silver.silver_lookups(spark, tables_dir),
                  _not_null("lookup", "code"))
    pop = put("silver/population", population.population_candidates(spark, tables_dir),
              population.population_gate_rules())
    if all_data is not None and lookups is not None:
        put("gold/productivity_costs_index", gold.best_year(all_data, lookups, QUARTERS))
        put("gold/best_year_all_periods", gold.best_year(all_data, lookups, ALL_PERIODS))
    if pop is not None:
        put("gold/population_stats_2013_2018", gold.population_stats_of(pop))
        if all_data is not None:
            put("gold/series_population", gold.series_with_population_of(all_data, pop))
    if failures:
        raise ContractViolation("refresh", {k: v for f in failures for k, v in f.counts.items()})
    return spark.createDataFrame(summary, "table string, rows bigint, generation string")
