"""Cleaned (silver) tables: trimmed, typed, one row per key from the newest version.

Input is every landed version of a file: only files whose header matches the
declared columns and, inside them, only lines passing every row rule.  The
version of a line is the time token in its file name, so a version that lands
late never overrides a newer one, and a key missing from newer versions keeps
its older row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.contracts.layouts import LAYOUT_BY_DATASET
from restate.contracts.rules import require_not_null
from restate.functions.text import clean, field, null_placeholder
from restate.operators.latest import latest_per_key
from restate.sources.lines import accepted_lines, observation_values, read_lines

OBSERVATION_KEY = ["series_id", "year", "period"]
OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]


def observation_lines(spark: SparkSession, root: str, dataset: str,
                      *extra: str) -> DataFrame:
    """Raw lines of one observation dataset (pushed down as a name prefix)."""
    prefix = LAYOUT_BY_DATASET[dataset].logical_name + "_"
    return read_lines(spark, root, "observation", *extra).filter(
        F.col("source_file").startswith(prefix))


def accepted_observations(spark: SparkSession, root: str, dataset: str = "all_data",
                          lines: DataFrame | None = None) -> DataFrame:
    """Typed accepted lines with their version (copies not removed)."""
    lines = lines if lines is not None else observation_lines(spark, root, dataset)
    return observation_values(accepted_lines(lines, "observation"))


def latest_observations(typed: DataFrame) -> DataFrame:
    """Newest row per (series_id, year, period); ties to greatest value, then footnotes."""
    return latest_per_key(typed, OBSERVATION_KEY,
                          ["version", "value", "footnote_codes"], ["value", "footnote_codes"])


def silver_observations(spark: SparkSession, root: str, dataset: str = "all_data") -> DataFrame:
    """Cleaned observations of ``all_data`` or ``current_data`` (a null key fails the job)."""
    typed = require_not_null(accepted_observations(spark, root, dataset), OBSERVATION_KEY,
                             f"silver {dataset}")
    return latest_observations(typed)


def silver_all_data(spark: SparkSession, root: str) -> DataFrame:
    """Full-history observations, newest version per (series_id, year, period)."""
    return silver_observations(spark, root, "all_data")


def silver_current_data(spark: SparkSession, root: str) -> DataFrame:
    """Recent observations from the current-data file versions."""
    return silver_observations(spark, root, "current_data")


# --- series catalogue -------------------------------------------------------

SERIES_TEXT = ["sector_code", "class_code", "measure_code", "duration_code", "seasonal",
               "base_year", "footnote_codes", "begin_year", "begin_period", "end_year",
               "end_period"]


def series_fields(lines: DataFrame) -> DataFrame:
    """Trimmed text fields of accepted catalogue lines, with version and line number."""
    acc = accepted_lines(lines, "series")
    f = F.col("fields")
    return acc.select(
        "source_file", "line_no", "version",
        F.trim(field(f, 0)).alias("series_id"),
        *[clean(field(f, i + 1)).alias(name) for i, name in enumerate(SERIES_TEXT)],
    )


def type_series(df: DataFrame) -> DataFrame:
    """Apply the catalogue types: '-' base year is null, years are integers."""
    return df.withColumns({
        "base_year": null_placeholder(F.col("base_year")),
        "begin_year": F.col("begin_year").try_cast("int"),
        "end_year": F.col("end_year").try_cast("int"),
    })


def cleanse_series_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalogue rows of every accepted line of every version."""
    lines = read_lines(spark, root, "series").dropDuplicates(["source_file", "line_no", "line"])
    return type_series(series_fields(lines)).select(
        "source_file", "line_no", "series_id", *SERIES_TEXT)


def silver_series(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per series id from the newest catalogue version listing it."""
    return latest_series(read_lines(spark, root, "series"))


def latest_series(lines: DataFrame) -> DataFrame:
    """The cleaned catalogue from the lines of its file versions (a null id fails the job)."""
    rows = require_not_null(series_fields(lines), ["series_id"], "silver series")
    latest = latest_per_key(rows, ["series_id"], ["version", *SERIES_TEXT], SERIES_TEXT)
    return type_series(latest).select("series_id", *SERIES_TEXT)


# --- code lookups -----------------------------------------------------------

LOOKUP_TEXT = ["text", "detail", "display_level", "selectable", "sort_sequence"]


def lookup_fields(lines: DataFrame) -> DataFrame:
    """The raw lookup row shape: lookup, code, text, detail, levels as text."""
    acc = accepted_lines(lines, "lookup")
    f = F.col("fields")
    is_period = F.col("dataset") == "period"
    five = F.col("n_declared") == 5
    return acc.select(
        "source_file", "line_no",
        F.col("dataset").alias("lookup"), "version",
        clean(field(f, 0)).alias("code"),
        clean(field(f, 1)).alias("text"),
        F.when(is_period, clean(field(f, 2))).alias("detail"),
        F.when(five, clean(field(f, 2))).alias("display_level"),
        F.when(five, clean(field(f, 3))).alias("selectable"),
        F.when(five, clean(field(f, 4))).alias("sort_sequence"),
    )


def silver_lookups(spark: SparkSession, root: str) -> DataFrame:
    """One row per (lookup, code) from the newest version listing the code.

    The result is bounded by the code formats (at most 10,153 rows over all
    seven lookups), which is why label joins may broadcast it.
    """
    return latest_lookups(lookup_fields(read_lines(spark, root, "lookup")))


def latest_lookups(rows: DataFrame) -> DataFrame:
    """Typed lookup rows, the newest version of each code (a null code fails the job)."""
    rows = require_not_null(rows, ["lookup", "code"], "silver lookups")
    latest = latest_per_key(rows, ["lookup", "code"], ["version", *LOOKUP_TEXT], LOOKUP_TEXT)
    return latest.select(
        "lookup", "code", "text", "detail",
        F.col("display_level").try_cast("int").alias("display_level"),
        "selectable",
        F.col("sort_sequence").try_cast("int").alias("sort_sequence"),
    )


# --- result SQL (DuckDB dialect, line tables registered as views) --------

# Accepted observation lines of both observation files, typed, with version.
ACCEPTED_OBSERVATIONS_CTE = r"""
obs_lines AS (
  SELECT DISTINCT source_file, line_no, line FROM data_lines
  WHERE source_file LIKE 'pr.data.0.Current\_%' ESCAPE '\'
     OR source_file LIKE 'pr.data.1.AllData\_%' ESCAPE '\'
),
obs_ok_files AS (
  SELECT DISTINCT source_file FROM obs_lines WHERE line_no = 1
    AND list_transform(string_split(line, chr(9)), lambda x: lower(trim(x)))
        = ['series_id', 'year', 'period', 'value', 'footnote_codes']
),
obs_fields AS (
  SELECT l.source_file, l.line_no, string_split(l.line, chr(9)) AS f,
         regexp_extract(l.source_file, '^(.*)_[0-9]{8}_[0-9]{6}$', 1) AS logical_name,
         strptime(regexp_extract(l.source_file, '_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S')
           AS version
  FROM obs_lines l WHERE l.line_no > 1 AND l.line <> ''
    AND l.source_file IN (SELECT source_file FROM obs_ok_files)
),
obs_accepted AS (
  SELECT source_file, line_no, logical_name, version,
         trim(f[1]) AS series_id, TRY_CAST(trim(f[2]) AS INTEGER) AS year, trim(f[3]) AS period,
         TRY_CAST(trim(f[4]) AS DOUBLE) AS value, nullif(trim(f[5]), '') AS footnote_codes
  FROM obs_fields
  WHERE len(f) = 5 AND regexp_full_match(trim(f[1]), 'PR[SU][0-9]{8}')
    AND regexp_full_match(trim(f[2]), '[0-9]{4}') AND regexp_full_match(trim(f[3]), 'Q0[1-5]')
    AND TRY_CAST(trim(f[4]) AS DOUBLE) IS NOT NULL
)"""


def silver_cte(logical: str, name: str = "silver") -> str:
    """CTE ``name`` over one observation file (needs ``obs_accepted``).

    Keeps ``version``, ``source_file`` and ``line_no`` of the winning line;
    tied lines of the winning version go to the smallest line number.
    """
    return f"""
{name} AS (
  SELECT series_id, year, period, value, footnote_codes, version, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, year, period
      ORDER BY version DESC, value DESC, footnote_codes DESC NULLS LAST, line_no ASC) AS rn
    FROM obs_accepted WHERE logical_name = '{logical}') WHERE rn = 1
)"""


def latest_observations_sql(logical: str) -> str:
    """Accepted observations plus CTE ``silver`` over one observation file."""
    return ACCEPTED_OBSERVATIONS_CTE + "," + silver_cte(logical)


def silver_sql(body: str, *, lookups: bool = False, series: bool = False,
               current: bool = False) -> str:
    """``WITH`` accepted observations, ``silver`` (full history) and optional extras."""
    parts = [ACCEPTED_OBSERVATIONS_CTE, silver_cte("pr.data.1.AllData")]
    if current:
        parts.append(silver_cte("pr.data.0.Current", "silver_current"))
    if lookups:
        parts.append(SILVER_LOOKUPS_CTE)
    if series:
        parts.append(SILVER_SERIES_CTE)
    return "WITH " + ",".join(parts) + "\n" + body


OBS_COLS = "series_id, year, period, value, footnote_codes"
SILVER_ALL_DATA_SQL = ("WITH " + latest_observations_sql("pr.data.1.AllData")
                       + f"\nSELECT {OBS_COLS} FROM silver")
SILVER_CURRENT_DATA_SQL = ("WITH " + latest_observations_sql("pr.data.0.Current")
                           + f"\nSELECT {OBS_COLS} FROM silver")

# Accepted lookup lines and the newest row per (lookup, code).
SILVER_LOOKUPS_CTE = r"""
decl(lookup, cols, pat) AS (VALUES
  ('class', ['class_code', 'class_text', 'display_level', 'selectable', 'sort_sequence'], '[0-9]'),
  ('measure', ['measure_code', 'measure_text', 'display_level', 'selectable', 'sort_sequence'], '[0-9]{2}'),
  ('sector', ['sector_code', 'sector_name', 'display_level', 'selectable', 'sort_sequence'], '[0-9]{4}'),
  ('duration', ['duration_code', 'duration_text', 'display_level', 'selectable', 'sort_sequence'], '[0-9]'),
  ('period', ['period', 'period_abbr', 'period_name'], 'Q0[1-5]'),
  ('seasonal', ['seasonal_code', 'seasonal_text'], '[SU]'),
  ('footnote', ['footnote_code', 'footnote_text'], '[A-Z]')
),
code_l AS (
  SELECT DISTINCT source_file, line_no, line,
         regexp_extract(source_file, '^pr\.(.*)_[0-9]{8}_[0-9]{6}$', 1) AS lookup,
         strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S')
           AS version
  FROM code_lines
),
code_ok AS (
  SELECT DISTINCT c.source_file FROM code_l c JOIN decl d USING (lookup)
  WHERE c.line_no = 1 AND list_transform(string_split(c.line, chr(9)), lambda x: lower(trim(x))) = d.cols
),
code_rows AS (
  SELECT c.lookup, c.version, c.source_file, c.line_no, string_split(c.line, chr(9)) AS f, d.cols, d.pat
  FROM code_l c JOIN decl d USING (lookup)
  WHERE c.line_no > 1 AND c.line <> '' AND c.source_file IN (SELECT source_file FROM code_ok)
),
code_accepted AS (
  SELECT lookup, version, source_file, line_no,
         nullif(trim(f[1]), '') AS code, nullif(trim(f[2]), '') AS text,
         CASE WHEN lookup = 'period' THEN nullif(trim(f[3]), '') END AS detail,
         CASE WHEN len(cols) = 5 THEN nullif(trim(f[3]), '') END AS display_level,
         CASE WHEN len(cols) = 5 THEN nullif(trim(f[4]), '') END AS selectable,
         CASE WHEN len(cols) = 5 THEN nullif(trim(f[5]), '') END AS sort_sequence
  FROM code_rows WHERE len(f) = len(cols) AND regexp_full_match(trim(f[1]), pat)
),
lookups AS (
  SELECT lookup, code, text, detail, TRY_CAST(display_level AS INTEGER) AS display_level,
         selectable, TRY_CAST(sort_sequence AS INTEGER) AS sort_sequence FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup, code ORDER BY version DESC,
      text DESC NULLS LAST, detail DESC NULLS LAST, display_level DESC NULLS LAST,
      selectable DESC NULLS LAST, sort_sequence DESC NULLS LAST) AS rn
    FROM code_accepted) WHERE rn = 1
)"""

SILVER_LOOKUPS_SQL = "WITH " + SILVER_LOOKUPS_CTE + "\nSELECT * FROM lookups"


# Accepted catalogue lines and the newest row per series id.
SERIES_ACCEPTED_CTE = r"""
series_l AS (
  SELECT DISTINCT source_file, line_no, line FROM series_lines
  WHERE source_file LIKE 'pr.series\_%' ESCAPE '\'
),
series_ok AS (
  SELECT DISTINCT source_file FROM series_l WHERE line_no = 1
    AND list_transform(string_split(line, chr(9)), lambda x: lower(trim(x))) = ['series_id',
      'sector_code', 'class_code', 'measure_code', 'duration_code', 'seasonal', 'base_year',
      'footnote_codes', 'begin_year', 'begin_period', 'end_year', 'end_period']
),
series_f AS (
  SELECT source_file, line_no, string_split(line, chr(9)) AS f,
         strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S')
           AS version
  FROM series_l WHERE line_no > 1 AND line <> ''
    AND source_file IN (SELECT source_file FROM series_ok)
),
series_acc AS (
  SELECT source_file, line_no, version, trim(f[1]) AS series_id,
         nullif(trim(f[2]), '') AS sector_code, nullif(trim(f[3]), '') AS class_code,
         nullif(trim(f[4]), '') AS measure_code, nullif(trim(f[5]), '') AS duration_code,
         nullif(trim(f[6]), '') AS seasonal, nullif(trim(f[7]), '') AS base_year,
         nullif(trim(f[8]), '') AS footnote_codes, nullif(trim(f[9]), '') AS begin_year,
         nullif(trim(f[10]), '') AS begin_period, nullif(trim(f[11]), '') AS end_year,
         nullif(trim(f[12]), '') AS end_period
  FROM series_f WHERE len(f) = 12 AND regexp_full_match(trim(f[1]), 'PR[SU][0-9]{8}')
    AND regexp_full_match(trim(f[4]), '[0-9]{2}')
)"""

SERIES_TYPED = """series_id, sector_code, class_code, measure_code, duration_code, seasonal,
  CASE WHEN base_year = '-' THEN NULL ELSE base_year END AS base_year, footnote_codes,
  TRY_CAST(begin_year AS INTEGER) AS begin_year, begin_period,
  TRY_CAST(end_year AS INTEGER) AS end_year, end_period"""

SILVER_SERIES_CTE = SERIES_ACCEPTED_CTE + f""",
silver_series AS (
  SELECT {SERIES_TYPED} FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY version DESC,
      sector_code DESC NULLS LAST, class_code DESC NULLS LAST, measure_code DESC NULLS LAST,
      duration_code DESC NULLS LAST, seasonal DESC NULLS LAST, base_year DESC NULLS LAST,
      footnote_codes DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
      end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn
    FROM series_acc) WHERE rn = 1
)"""

SILVER_SERIES_SQL = "WITH " + SILVER_SERIES_CTE + "\nSELECT * FROM silver_series"
CLEANSE_SERIES_LINES_SQL = ("WITH " + SERIES_ACCEPTED_CTE
                            + f"\nSELECT source_file, line_no, {SERIES_TYPED} FROM series_acc")
