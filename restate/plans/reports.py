"""Analytical reports over the cleaned observations, catalogue and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restate.contracts.layouts import ANNUAL_PERIOD, ALL_PERIODS, QUARTERS, SERIES_ID_PARTS
from restate.operators.analytics import (
    exact_decimal, exact_total, ols_fit, period_totals, range_stats, total,
)
from restate.plans.population import valid_population
from restate.plans.silver import (
    silver_all_data, silver_current_data, silver_lookups, silver_series, silver_sql,
)

KEY = ["series_id", "year", "period"]


def exact_mean(value: Column) -> Column:
    """Mean of a group: its total (see ``analytics.total``), divided once as a double."""
    return total(value) / F.count(value)


def annual_figures(spark: SparkSession, root: str, drop_nan: bool = False) -> DataFrame:
    """Annual (Q05) rows of the cleaned full history."""
    df = silver_all_data(spark, root).filter(F.col("period") == ANNUAL_PERIOD)
    return df.filter(~F.isnan("value")) if drop_nan else df


def annual_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the quarterly values per series and year, with the number of quarters present."""
    totals = period_totals(silver_all_data(spark, root), ["series_id", "year"], QUARTERS)
    return totals.select("series_id", "year", "total", F.col("n").cast("int").alias("quarters"))


def incomplete_years(spark: SparkSession, root: str) -> DataFrame:
    """Series-years missing a quarter or the annual figure, with the absent periods."""
    present = (silver_all_data(spark, root).groupBy("series_id", "year")
               .agg(F.collect_set("period").alias("present")))
    expected = F.array(*[F.lit(p) for p in ALL_PERIODS])
    missing = F.array_sort(F.array_except(expected, F.col("present")))
    return (present.select("series_id", "year", missing.alias("missing"))
            .filter(F.size("missing") > 0))


def annual_average_check(spark: SparkSession, root: str) -> DataFrame:
    """Annual figure against the mean of its four quarters, for complete years."""
    obs = silver_all_data(spark, root).filter(F.col("period").isin(ALL_PERIODS))
    quarter = F.when(F.col("period").isin(QUARTERS), F.col("value"))
    annual = F.when(~F.col("period").isin(QUARTERS), F.col("value"))
    agg = obs.groupBy("series_id", "year").agg(
        F.count(quarter).alias("quarters"), F.count(annual).alias("annuals"),
        F.max(F.isnan("value")).alias("has_nan"),
        (total(quarter) / 4).alias("mean"), (exact_total(quarter) / 4).alias("exact_mean"),
        F.max(annual).alias("annual"),
    ).filter((F.col("quarters") == 4) & (F.col("annuals") == 1))
    nan = F.lit(float("nan"))
    exact = F.try_subtract(exact_decimal(F.col("annual")), F.col("exact_mean")).cast("double")
    return agg.select(
        "series_id", "year",
        F.when(F.col("has_nan"), nan).otherwise(F.col("mean")).alias("quarter_mean"),
        "annual",
        F.when(F.col("has_nan"), nan)
         .otherwise(F.coalesce(exact, F.col("annual") - F.col("mean"))).alias("diff"),
    )


def series_range_stats(spark: SparkSession, root: str, series_id: str = "PRS30006032",
                       period: str = ANNUAL_PERIOD, first_year: int = 2000,
                       last_year: int = 2020) -> DataFrame:
    """Count, mean and sample deviation of one series and period over a year range."""
    obs = silver_all_data(spark, root).filter(
        (F.col("series_id") == series_id) & (F.col("period") == period)
        & F.col("year").between(first_year, last_year))
    return range_stats(obs, "value", count_name="n", mean_name="mean_value",
                       stddev_name="stddev_value")


def range_stats_by_nation(spark: SparkSession, root: str, first_year: int = 2013,
                          last_year: int = 2018) -> DataFrame:
    """Population mean and sample deviation per nation over an inclusive year range."""
    pop = valid_population(spark, root).filter(F.col("year").between(first_year, last_year))
    return range_stats(pop, "population", by=["nation_id"], count_name="years",
                       mean_name="mean_population", stddev_name="stddev_population")


def yoy_change_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Change of each series' annual figure from the year before (no carry-forward)."""
    cur = annual_figures(spark, root).select("series_id", "year", "value")
    prev = cur.select("series_id", (F.col("year") + 1).alias("year"),
                      F.col("value").alias("prior_value"))
    j = cur.join(prev, ["series_id", "year"])
    change = F.col("value") - F.col("prior_value")
    return j.select(
        "series_id", "year", "value", "prior_value", change.alias("change"),
        F.when(F.col("prior_value") != 0, F.lit(100.0) * change / F.col("prior_value"))
         .alias("pct_change"),
    )


def top_growth_series(spark: SparkSession, root: str, first_year: int = 2019,
                      last_year: int = 2024, top: int = 10) -> DataFrame:
    """The series whose annual figure rose most between two years (top-k report)."""
    ann = annual_figures(spark, root).filter(F.col("year").isin(first_year, last_year))
    wide = ann.groupBy("series_id").agg(
        F.max(F.when(F.col("year") == first_year, F.col("value"))).alias("v0"),
        F.max(F.when(F.col("year") == last_year, F.col("value"))).alias("v1"),
    ).filter(F.col("v0").isNotNull() & F.col("v1").isNotNull()
             & ~F.isnan("v0") & ~F.isnan("v1"))
    ranked = wide.select("series_id", F.col("v0").alias(f"value_{first_year}"),
                         F.col("v1").alias(f"value_{last_year}"),
                         (F.col("v1") - F.col("v0")).alias("change"))
    order = [F.col("change").desc(), F.col("series_id").asc()]
    best = ranked.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "series_id", f"value_{first_year}", f"value_{last_year}", "change")


def with_codes(df: DataFrame, *names: str) -> DataFrame:
    """Add codes sliced out of ``series_id``."""
    return df.withColumns({n: F.substring("series_id", *SERIES_ID_PARTS[n]) for n in names})


def labels_of(spark: SparkSession, root: str, lookup: str, label: str,
              code: str = "code") -> DataFrame:
    """``(code, label)`` of one lookup; bounded by its code format, so broadcastable."""
    lk = silver_lookups(spark, root).filter(F.col("lookup") == lookup)
    return F.broadcast(lk.select(F.col("code").alias(code), F.col("text").alias(label)))


def sector_annual_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean annual figure per sector, measure and year, with the sector's name."""
    ann = with_codes(annual_figures(spark, root, drop_nan=True), "sector_code", "measure_code")
    agg = ann.groupBy("sector_code", "measure_code", "year").agg(
        F.count("value").alias("series"), exact_mean(F.col("value")).alias("mean_value"))
    return agg.join(labels_of(spark, root, "sector", "sector_name", "sector_code"),
                    "sector_code", "left")


def coverage_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Series and observations per measure code, with its label and year span."""
    obs = with_codes(silver_all_data(spark, root), "measure_code")
    agg = obs.groupBy("measure_code").agg(
        F.count_distinct("series_id").alias("series"),
        F.count(F.lit(1)).alias("observations"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return agg.join(labels_of(spark, root, "measure", "measure_text", "measure_code"),
                    "measure_code", "left")


def series_trend_slope(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Least-squares trend of each series' annual figure over its years."""
    ann = annual_figures(spark, root, drop_nan=True).withColumn("x", F.col("year").cast("double"))
    return ols_fit(ann, ["series_id"], "x", "value").filter(F.col("n") >= min_years)


def approx_value_quantiles_by_measure(spark: SparkSession, root: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of annual figures per measure.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a measure holding most rows costs no more memory than another;
    with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    ann = with_codes(annual_figures(spark, root, drop_nan=True), "measure_code")
    return ann.groupBy("measure_code").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"))


def footnote_usage(spark: SparkSession, root: str) -> DataFrame:
    """Observations carrying each footnote code (counted once per observation), with its text."""
    obs = silver_all_data(spark, root).filter(F.col("footnote_codes").isNotNull())
    codes = F.array_distinct(F.filter(F.transform(F.split("footnote_codes", ","), F.trim),
                                      lambda c: c != ""))
    used = obs.select(F.explode(codes).alias("footnote_code"))
    agg = used.groupBy("footnote_code").agg(F.count(F.lit(1)).alias("observations"))
    return agg.join(labels_of(spark, root, "footnote", "footnote_text", "footnote_code"),
                    "footnote_code", "left")


def current_vs_all_data_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Keys in both cleaned observation tables whose values disagree (NaN equals NaN).

    Both sides are aggregated on the same key, so the join reuses their hash
    partitioning instead of shuffling again.
    """
    cur = silver_current_data(spark, root).select(*KEY, F.col("value").alias("current_value"))
    full = silver_all_data(spark, root).select(*KEY, F.col("value").alias("all_value"))
    return (cur.join(full, KEY)
            .filter(~F.col("current_value").eqNullSafe(F.col("all_value"))))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Series with observations but no catalogue entry, and the reverse."""
    data = silver_all_data(spark, root).select("series_id").withColumn("s", F.lit(1))
    cat = silver_series(spark, root).select("series_id").withColumn("s", F.lit(2))
    both = data.unionByName(cat).groupBy("series_id").agg(
        F.min("s").alias("lo"), F.max("s").alias("hi"))
    return both.filter(F.col("lo") == F.col("hi")).select(
        "series_id", F.when(F.col("lo") == 1, "data_only").otherwise("catalog_only").alias("side"))


# Catalogue columns compared with the codes packed into the series id.
CATALOG_CODE_COLUMNS = [
    ("seasonal", "season_code"), ("sector_code", "sector_code"), ("class_code", "class_code"),
    ("measure_code", "measure_code"), ("duration_code", "duration_code"),
]


def series_code_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows whose stated codes differ from the codes in their series id."""
    s = silver_series(spark, root)
    diffs = [F.when(~F.col(col).eqNullSafe(F.substring("series_id", *SERIES_ID_PARTS[part])),
                    F.lit(col)) for col, part in CATALOG_CODE_COLUMNS]
    out = s.select("series_id", F.array_compact(F.array(*diffs)).alias("mismatched"))
    return out.filter(F.size("mismatched") > 0)


# Dimensions packed into a series id and the lookups labelling them.
ID_DIMENSIONS = [("seasonal", "season_code"), ("sector", "sector_code"),
                 ("class", "class_code"), ("measure", "measure_code"),
                 ("duration", "duration_code")]


def orphan_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes in observed series ids with no label in their lookup, and how many series use them."""
    ids = silver_all_data(spark, root).select("series_id").distinct()
    pairs = ", ".join(f"'{dim}', substring(series_id, {SERIES_ID_PARTS[part][0]}, "
                      f"{SERIES_ID_PARTS[part][1]})" for dim, part in ID_DIMENSIONS)
    codes = ids.select("series_id",
                       F.expr(f"stack({len(ID_DIMENSIONS)}, {pairs}) as (dimension, code)"))
    known = F.broadcast(silver_lookups(spark, root).select(
        F.col("lookup").alias("dimension"), "code"))
    orphans = codes.join(known, ["dimension", "code"], "left_anti")
    return orphans.groupBy("dimension", "code").agg(F.count_distinct("series_id").alias("series"))


# --- result SQL (DuckDB dialect) -----------------------------------------


EXACT_SQL = "DECIMAL(38, 12)"

ANNUAL_TOTALS_SQL = silver_sql(f"""
SELECT series_id, year,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(value AS {EXACT_SQL})) AS DOUBLE) END AS total,
       CAST(count(*) AS INTEGER) AS quarters
FROM silver WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id, year""")

INCOMPLETE_YEARS_SQL = silver_sql("""
SELECT series_id, year, missing FROM (
  SELECT series_id, year,
         list_filter(['Q01', 'Q02', 'Q03', 'Q04', 'Q05'], lambda p: NOT list_contains(ps, p))
           AS missing
  FROM (SELECT series_id, year, list(period) AS ps FROM silver GROUP BY series_id, year))
WHERE len(missing) > 0""")

ANNUAL_AVERAGE_CHECK_SQL = silver_sql(f"""
SELECT series_id, year,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE CAST(q_sum * 0.25 AS DOUBLE) END AS quarter_mean,
       annual,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE
            ELSE CAST(annual_exact - q_sum * 0.25 AS DOUBLE) END AS diff
FROM (
  SELECT series_id, year,
         count(*) FILTER (WHERE period <> 'Q05') AS q, count(*) FILTER (WHERE period = 'Q05') AS a,
         bool_or(isnan(value)) AS has_nan,
         sum(TRY_CAST(value AS {EXACT_SQL})) FILTER (WHERE period <> 'Q05') AS q_sum,
         max(value) FILTER (WHERE period = 'Q05') AS annual,
         max(TRY_CAST(value AS {EXACT_SQL})) FILTER (WHERE period = 'Q05') AS annual_exact
  FROM silver GROUP BY series_id, year)
WHERE q = 4 AND a = 1""")

SERIES_RANGE_STATS_SQL = silver_sql("""
SELECT count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM silver WHERE series_id = 'PRS30006032' AND period = 'Q05' AND year BETWEEN 2000 AND 2020""")

YOY_CHANGE_BY_SERIES_SQL = silver_sql("""
SELECT c.series_id, c.year, c.value, p.value AS prior_value, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100.0::DOUBLE * (c.value - p.value) / p.value END AS pct_change
FROM silver c JOIN silver p
  ON p.series_id = c.series_id AND p.year = c.year - 1 AND p.period = 'Q05'
WHERE c.period = 'Q05'""")

TOP_GROWTH_SERIES_SQL = silver_sql("""
SELECT CAST(row_number() OVER (ORDER BY change DESC, series_id) AS INTEGER) AS rank,
       series_id, value_2019, value_2024, change
FROM (
  SELECT series_id, value_2019, value_2024, value_2024 - value_2019 AS change FROM (
    SELECT series_id, max(value) FILTER (WHERE year = 2019) AS value_2019,
           max(value) FILTER (WHERE year = 2024) AS value_2024
    FROM silver WHERE period = 'Q05' AND year IN (2019, 2024) GROUP BY series_id)
  WHERE value_2019 IS NOT NULL AND value_2024 IS NOT NULL
    AND NOT isnan(value_2019) AND NOT isnan(value_2024))
QUALIFY rank <= 10""")

SECTOR_ANNUAL_MEAN_SQL = silver_sql(f"""
SELECT a.sector_code, a.measure_code, a.year, a.series, a.mean_value, l.text AS sector_name
FROM (
  SELECT substr(series_id, 4, 4) AS sector_code, substr(series_id, 9, 2) AS measure_code, year,
         count(*) AS series,
         CAST(sum(TRY_CAST(value AS {EXACT_SQL})) AS DOUBLE) / count(*) AS mean_value
  FROM silver WHERE period = 'Q05' AND NOT isnan(value) GROUP BY 1, 2, 3) a
LEFT JOIN lookups l ON l.lookup = 'sector' AND l.code = a.sector_code""", lookups=True)

COVERAGE_BY_DIMENSION_SQL = silver_sql("""
SELECT a.measure_code, a.series, a.observations, a.first_year, a.last_year,
       l.text AS measure_text
FROM (
  SELECT substr(series_id, 9, 2) AS measure_code, count(DISTINCT series_id) AS series,
         count(*) AS observations, min(year) AS first_year, max(year) AS last_year
  FROM silver GROUP BY 1) a
LEFT JOIN lookups l ON l.lookup = 'measure' AND l.code = a.measure_code""", lookups=True)

FOOTNOTE_USAGE_SQL = silver_sql("""
SELECT c.footnote_code, count(*) AS observations, any_value(l.text) AS footnote_text
FROM (
  SELECT DISTINCT series_id, year, period, trim(code) AS footnote_code
  FROM silver, unnest(string_split(footnote_codes, ',')) AS t(code)
  WHERE footnote_codes IS NOT NULL AND trim(code) <> '') c
LEFT JOIN lookups l ON l.lookup = 'footnote' AND l.code = c.footnote_code
GROUP BY c.footnote_code""", lookups=True)

CURRENT_VS_ALL_DATA_MISMATCH_SQL = silver_sql("""
SELECT c.series_id, c.year, c.period, c.value AS current_value, a.value AS all_value
FROM silver_current c JOIN silver a USING (series_id, year, period)
WHERE c.value IS DISTINCT FROM a.value""", current=True)

CATALOG_COVERAGE_SQL = silver_sql("""
SELECT series_id, CASE WHEN d.series_id IS NOT NULL THEN 'data_only' ELSE 'catalog_only' END AS side
FROM (SELECT DISTINCT series_id FROM silver) d
FULL JOIN (SELECT series_id FROM silver_series) c USING (series_id)
WHERE d.series_id IS NULL OR c.series_id IS NULL""", series=True)

SERIES_CODE_MISMATCH_SQL = silver_sql("""
SELECT series_id, mismatched FROM (
  SELECT series_id, list_filter([
      CASE WHEN seasonal IS DISTINCT FROM substr(series_id, 3, 1) THEN 'seasonal' END,
      CASE WHEN sector_code IS DISTINCT FROM substr(series_id, 4, 4) THEN 'sector_code' END,
      CASE WHEN class_code IS DISTINCT FROM substr(series_id, 8, 1) THEN 'class_code' END,
      CASE WHEN measure_code IS DISTINCT FROM substr(series_id, 9, 2) THEN 'measure_code' END,
      CASE WHEN duration_code IS DISTINCT FROM substr(series_id, 11, 1) THEN 'duration_code' END
    ], lambda x: x IS NOT NULL) AS mismatched
  FROM silver_series)
WHERE len(mismatched) > 0""", series=True)

ORPHAN_CODES_REPORT_SQL = silver_sql("""
SELECT dimension, code, count(DISTINCT series_id) AS series FROM (
  SELECT series_id, 'seasonal' AS dimension, substr(series_id, 3, 1) AS code FROM silver
  UNION ALL SELECT series_id, 'sector', substr(series_id, 4, 4) FROM silver
  UNION ALL SELECT series_id, 'class', substr(series_id, 8, 1) FROM silver
  UNION ALL SELECT series_id, 'measure', substr(series_id, 9, 2) FROM silver
  UNION ALL SELECT series_id, 'duration', substr(series_id, 11, 1) FROM silver) x
WHERE NOT EXISTS (SELECT 1 FROM lookups l WHERE l.lookup = x.dimension AND l.code = x.code)
GROUP BY dimension, code""", lookups=True)


SERIES_TREND_SLOPE_SQL = silver_sql("""
SELECT series_id, count(value) AS n, regr_slope(value, CAST(year AS DOUBLE)) AS slope,
       regr_intercept(value, CAST(year AS DOUBLE)) AS intercept
FROM silver WHERE period = 'Q05' AND NOT isnan(value)
GROUP BY series_id HAVING count(value) >= 3""")
