"""Version history of the landed files: revisions, diffs, lateness and retention.

The per-file tables here (one row per landed version) are small next to the
lines, so windows over them are cheap; anything per line or per key is a
group-by that combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restate.functions.versions import file_version, logical_name
from restate.operators.analytics import difference, total
from restate.operators.joins import join_small
from restate.operators.latest import latest_per_key
from restate.plans.quality import file_list
from restate.plans.silver import (
    ACCEPTED_OBSERVATIONS_CTE, OBSERVATION_KEY, SERIES_ACCEPTED_CTE, SERIES_TEXT,
    SILVER_LOOKUPS_CTE, accepted_observations, lookup_fields, observation_lines, series_fields,
    silver_sql,
)
from restate.sources.lines import accepted_files, read_all_lines, read_lines

KEY = OBSERVATION_KEY


def key_values_per_version(typed: DataFrame) -> DataFrame:
    """One value per (file, key): the greatest when a key repeats inside a version."""
    return typed.groupBy("source_file", "version", *KEY).agg(F.max("value").alias("value"))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Per observation key: versions carrying it, distinct values, first and latest print."""
    per_version = key_values_per_version(accepted_observations(spark, root, "all_data"))
    agg = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.struct("version", "value")).alias("first"),
        F.max(F.struct("version", "value")).alias("latest"))
    return agg.select(*KEY, "versions", "distinct_values",
                      F.col("first.version").alias("first_version"),
                      F.col("first.value").alias("first_value"),
                      F.col("latest.version").alias("latest_version"),
                      F.col("latest.value").alias("latest_value"))


def revision_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """How far the latest print moved from the first, per year and period.

    Over keys printed by two or more versions (NaN prints left out):
    ``keys``, ``revised_keys`` (latest differs from first), and the mean and
    largest absolute revision.
    """
    hist = revision_history(spark, root).filter(
        (F.col("versions") > 1) & ~F.isnan("first_value") & ~F.isnan("latest_value"))
    rev = F.abs(difference(F.col("latest_value"), F.col("first_value")))
    return hist.groupBy("year", "period").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("latest_value") != F.col("first_value"), 1)).alias("revised_keys"),
        (total(rev) / F.count(F.lit(1))).alias("mean_abs_revision"),
        F.max(rev).alias("max_abs_revision"))


def consecutive_versions(files: DataFrame, group: list[str]) -> DataFrame:
    """Add ``prev_file``/``next_file`` and their versions within each group, by version."""
    w = Window.partitionBy(*group).orderBy("version", "source_file")
    return files.select("*",
                        F.lag("source_file").over(w).alias("prev_file"),
                        F.lag("version").over(w).alias("previous_version"),
                        F.lead("source_file").over(w).alias("next_file"))


def pair_sides(values: DataFrame, order: DataFrame, keys: list[str],
               payload: list[str]) -> DataFrame:
    """Emit each (file, key) row as the newer side of its own comparison and the
    older side of the next file's, grouped per (comparison, key).

    Returns ``cmp`` (the newer file), ``keys``, ``in_new``, ``in_old`` and the
    payload columns prefixed ``new_``/``old_``.  One shuffle, no join between
    versions.
    """
    tagged = join_small(values, order.select("source_file", "prev_file", "next_file"),
                        "source_file")
    none = {c: F.lit(None).cast(values.schema[c].dataType) for c in payload}
    newer = tagged.filter(F.col("prev_file").isNotNull()).select(
        F.col("source_file").alias("cmp"), *keys, F.lit(1).alias("n_new"), F.lit(0).alias("n_old"),
        *[F.col(c).alias(f"new_{c}") for c in payload], *[none[c].alias(f"old_{c}") for c in payload])
    older = tagged.filter(F.col("next_file").isNotNull()).select(
        F.col("next_file").alias("cmp"), *keys, F.lit(0).alias("n_new"), F.lit(1).alias("n_old"),
        *[none[c].alias(f"new_{c}") for c in payload], *[F.col(c).alias(f"old_{c}") for c in payload])
    return newer.unionByName(older).groupBy("cmp", *keys).agg(
        (F.max("n_new") == 1).alias("in_new"), (F.max("n_old") == 1).alias("in_old"),
        *[F.max(F.when(F.col("n_new") == 1, F.col(f"new_{c}"))).alias(f"new_{c}") for c in payload],
        *[F.max(F.when(F.col("n_old") == 1, F.col(f"old_{c}"))).alias(f"old_{c}") for c in payload])


def observation_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Header-passing observation files (with neighbours) and their per-key values."""
    lines = read_lines(spark, root, "observation")
    files = accepted_files(lines, "observation").select(
        "source_file", logical_name(F.col("source_file")).alias("logical_name"),
        file_version(F.col("source_file")).alias("version"))
    order = consecutive_versions(files, ["logical_name"])
    typed = accepted_observations(spark, root, lines=lines)
    return order, key_values_per_version(typed)


def version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed and revised between consecutive versions of each observation file."""
    order, values = observation_versions(spark, root)
    sides = pair_sides(values.drop("version"), order, KEY, ["value"])
    counts = sides.groupBy("cmp").agg(
        F.count(F.when(F.col("in_new") & ~F.col("in_old"), 1)).alias("added"),
        F.count(F.when(F.col("in_old") & ~F.col("in_new"), 1)).alias("removed"),
        F.count(F.when(F.col("in_new") & F.col("in_old")
                       & ~F.col("new_value").eqNullSafe(F.col("old_value")), 1)).alias("changed"))
    compared = order.filter(F.col("prev_file").isNotNull())
    out = compared.join(counts, compared["source_file"] == counts["cmp"], "left")
    return out.select("logical_name", "version", "previous_version",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("added", "removed", "changed")])


def silver_with_origin(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Cleaned full history with the winning version, file and line of each key.

    Among lines of the winning version that tie on value and footnotes, the
    smallest line number supplies the row.
    """
    typed = accepted_observations(spark, root, "all_data", lines)
    return latest_per_key(typed, KEY,
                          ["version", "value", "footnote_codes", -F.col("line_no")],
                          ["value", "footnote_codes", "version", "source_file", "line_no"])


def observation_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The file version and line that supplied each cleaned full-history observation."""
    return silver_with_origin(spark, root).select(*KEY, "source_file", "line_no")


def deleted_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned keys absent from the newest full-history version, kept from older ones."""
    lines = observation_lines(spark, root, "all_data")
    newest = accepted_files(lines, "observation").agg(
        F.max(file_version(F.col("source_file"))).alias("newest"))
    # The newest version holds a key exactly when it supplies the cleaned row.
    gone = silver_with_origin(spark, root, lines).join(F.broadcast(newest), F.col("version") < F.col("newest"))
    return gone.select(*KEY, F.col("version").alias("last_version"), "value")


def repeated_keys_within_version(spark: SparkSession, root: str) -> DataFrame:
    """Per observation file, keys on more than one line and how many disagree in value."""
    typed = accepted_observations(spark, root, "all_data",
                                  read_lines(spark, root, "observation"))
    # Brought together by key once; stored copies of a line and then the lines of a key are combined there.
    lines = (typed.select("source_file", *KEY, "line_no", "value").repartition("source_file", *KEY)
             .groupBy("source_file", *KEY, "line_no").agg(F.min("value").alias("least"), F.max("value").alias("greatest")))
    per_key = lines.groupBy("source_file", *KEY).agg(
        F.count("*").alias("lines"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    rep = per_key.filter(F.col("lines") > 1)
    return rep.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("repeated_keys"),
        F.count(F.when(F.col("least") != F.col("greatest"), 1)).alias("conflicting_keys"),
        F.sum(F.col("lines") - 1).cast("bigint").alias("extra_lines"))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed tab-separated file with logical name, version and landing time."""
    return file_list(read_all_lines(spark, root, "landed_at"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Versions that landed after a newer version of the same file had landed."""
    files = landed_files(spark, root).withColumn("t", F.unix_micros("landed_at"))
    w = (Window.partitionBy("logical_name").orderBy("t")
         .rangeBetween(Window.unboundedPreceding, -1))
    df = files.withColumn("newest_before", F.max("version").over(w))
    return (df.filter(F.col("newest_before") > F.col("version"))
            .select("source_file", "logical_name", "landed_at", "newest_before"))


def version_expiry_candidates(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Versions beyond the newest ``keep`` of each logical file."""
    files = landed_files(spark, root)
    w = Window.partitionBy("logical_name").orderBy(F.col("version").desc(), F.col("source_file"))
    ranked = files.withColumn("version_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("version_rank") > keep).select(
        "source_file", "logical_name", "version_rank")


def freshness_report(spark: SparkSession, root: str, as_of: str = "2027-01-01 00:00:00",
                     max_age_days: int = 120) -> DataFrame:
    """Newest version and landing time per logical file, flagged stale past ``max_age_days``."""
    files = landed_files(spark, root)
    agg = files.groupBy("logical_name").agg(
        F.count_distinct("version").alias("versions"),
        F.max("version").alias("latest_version"),
        F.max("landed_at").alias("latest_landed_at"))
    limit: Column = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(max_age_days))
    return agg.withColumn("stale", F.col("latest_version") < limit)


def label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes whose text was revised or that were dropped between consecutive versions."""
    lines = read_lines(spark, root, "lookup")
    rows = lookup_fields(lines)
    files = accepted_files(lines, "lookup").select(
        "source_file", F.regexp_extract(logical_name(F.col("source_file")), r"^pr\.(.*)$", 1)
        .alias("lookup"), file_version(F.col("source_file")).alias("version"))
    order = consecutive_versions(files, ["lookup"])
    values = rows.groupBy("source_file", "lookup", "code").agg(F.max("text").alias("text"))
    sides = pair_sides(values, order, ["lookup", "code"], ["text"])
    changed = sides.filter(F.col("in_old") & (~F.col("in_new")
                           | ~F.col("new_text").eqNullSafe(F.col("old_text"))))
    versions = order.select(F.col("source_file").alias("cmp"), "version")
    return changed.join(versions, "cmp").select(
        "lookup", "code", "version",
        F.when(F.col("in_new"), "revised").otherwise("dropped").alias("change"),
        F.col("old_text"), F.when(F.col("in_new"), F.col("new_text")).alias("new_text"))


# --- result SQL (DuckDB dialect) -----------------------------------------


# Per observation file and key, one value (the greatest when a key repeats).
KEY_VALUES_CTE = ACCEPTED_OBSERVATIONS_CTE + """,
kv AS (
  SELECT logical_name, source_file, version, series_id, year, period, max(value) AS value
  FROM obs_accepted GROUP BY ALL
),
obs_files AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)_[0-9]{8}_[0-9]{6}$', 1) AS logical_name,
         strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S') AS version
  FROM obs_ok_files
),
ordered AS (
  SELECT *, lag(source_file) OVER w AS prev_file, lag(version) OVER w AS previous_version
  FROM obs_files WINDOW w AS (PARTITION BY logical_name ORDER BY version, source_file)
)"""

REVISION_HISTORY_SQL = "WITH " + KEY_VALUES_CTE + """
SELECT series_id, year, period, count(*) AS versions, count(DISTINCT value) AS distinct_values,
       min(version) AS first_version, arg_min(value, version) AS first_value,
       max(version) AS latest_version, arg_max(value, version) AS latest_value
FROM kv WHERE logical_name = 'pr.data.1.AllData' GROUP BY series_id, year, period"""

REVISION_MAGNITUDE_SQL = "WITH " + KEY_VALUES_CTE + """,
hist AS (
  SELECT series_id, year, period, count(*) AS versions,
         arg_min(value, version) AS first_value, arg_max(value, version) AS latest_value
  FROM kv WHERE logical_name = 'pr.data.1.AllData' GROUP BY series_id, year, period
)
SELECT year, period, count(*) AS keys, count_if(latest_value <> first_value) AS revised_keys,
       CAST(sum(abs(CAST(latest_value AS DECIMAL(38, 12)) - CAST(first_value AS DECIMAL(38, 12))))
            AS DOUBLE) / count(*) AS mean_abs_revision,
       CAST(max(abs(CAST(latest_value AS DECIMAL(38, 12)) - CAST(first_value AS DECIMAL(38, 12))))
            AS DOUBLE) AS max_abs_revision
FROM hist WHERE versions > 1 AND NOT isnan(first_value) AND NOT isnan(latest_value)
GROUP BY year, period"""

VERSION_DIFF_SQL = "WITH " + KEY_VALUES_CTE + """
SELECT o.logical_name, o.version, o.previous_version,
  (SELECT count(*) FROM kv n WHERE n.source_file = o.source_file AND NOT EXISTS (
     SELECT 1 FROM kv p WHERE p.source_file = o.prev_file AND p.series_id = n.series_id
       AND p.year = n.year AND p.period = n.period)) AS added,
  (SELECT count(*) FROM kv p WHERE p.source_file = o.prev_file AND NOT EXISTS (
     SELECT 1 FROM kv n WHERE n.source_file = o.source_file AND p.series_id = n.series_id
       AND p.year = n.year AND p.period = n.period)) AS removed,
  (SELECT count(*) FROM kv n JOIN kv p ON p.source_file = o.prev_file
     AND p.series_id = n.series_id AND p.year = n.year AND p.period = n.period
   WHERE n.source_file = o.source_file AND n.value IS DISTINCT FROM p.value) AS changed
FROM ordered o WHERE o.prev_file IS NOT NULL"""

OBSERVATION_LINEAGE_SQL = silver_sql(
    "SELECT series_id, year, period, source_file, line_no FROM silver")

DELETED_KEYS_REPORT_SQL = silver_sql(r"""
SELECT s.series_id, s.year, s.period, s.version AS last_version, s.value FROM silver s
WHERE NOT EXISTS (
  SELECT 1 FROM obs_accepted a WHERE a.source_file = (
      SELECT max(source_file) FROM obs_ok_files
      WHERE source_file LIKE 'pr.data.1.AllData\_%' ESCAPE '\')
    AND a.series_id = s.series_id AND a.year = s.year AND a.period = s.period)""")

REPEATED_KEYS_WITHIN_VERSION_SQL = "WITH " + ACCEPTED_OBSERVATIONS_CTE + """
SELECT source_file, count(*) AS repeated_keys, count_if(vals > 1) AS conflicting_keys,
       CAST(sum(n - 1) AS BIGINT) AS extra_lines
FROM (SELECT source_file, series_id, year, period, count(DISTINCT line_no) AS n,
             count(DISTINCT value) AS vals
      FROM obs_accepted GROUP BY ALL)
WHERE n > 1 GROUP BY source_file"""

FILES_CTE = """
files AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)_[0-9]{8}_[0-9]{6}$', 1) AS logical_name,
         strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S') AS version,
         min(landed_at) AS landed_at
  FROM (SELECT source_file, landed_at FROM data_lines
        UNION ALL SELECT source_file, landed_at FROM series_lines
        UNION ALL SELECT source_file, landed_at FROM code_lines)
  GROUP BY source_file
)"""

LATE_ARRIVALS_REPORT_SQL = "WITH " + FILES_CTE + """
SELECT f.source_file, f.logical_name, f.landed_at, nb.newest_before
FROM files f, LATERAL (SELECT max(g.version) AS newest_before FROM files g
                       WHERE g.logical_name = f.logical_name AND g.landed_at < f.landed_at) nb
WHERE nb.newest_before > f.version"""

VERSION_EXPIRY_CANDIDATES_SQL = "WITH " + FILES_CTE + """
SELECT source_file, logical_name, version_rank FROM (
  SELECT source_file, logical_name, CAST(row_number() OVER (PARTITION BY logical_name
           ORDER BY version DESC, source_file) AS INTEGER) AS version_rank FROM files)
WHERE version_rank > 3"""

FRESHNESS_REPORT_SQL = "WITH " + FILES_CTE + """
SELECT logical_name, count(DISTINCT version) AS versions, max(version) AS latest_version,
       max(landed_at) AS latest_landed_at,
       max(version) < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 120 DAY AS stale
FROM files GROUP BY logical_name"""

LABEL_CHANGES_SQL = "WITH " + SILVER_LOOKUPS_CTE + """,
lv AS (SELECT lookup, source_file, version, code, max(text) AS text FROM code_accepted GROUP BY ALL),
lf AS (
  SELECT c.source_file, any_value(c.lookup) AS lookup, any_value(c.version) AS version
  FROM code_l c WHERE c.source_file IN (SELECT source_file FROM code_ok) GROUP BY c.source_file
),
lo AS (SELECT *, lag(source_file) OVER (PARTITION BY lookup ORDER BY version, source_file) AS prev_file
       FROM lf)
SELECT o.lookup, p.code, o.version,
       CASE WHEN n.code IS NULL THEN 'dropped' ELSE 'revised' END AS change,
       p.text AS old_text, n.text AS new_text
FROM lo o JOIN lv p ON p.source_file = o.prev_file
LEFT JOIN lv n ON n.source_file = o.source_file AND n.code = p.code
WHERE n.code IS NULL OR n.text IS DISTINCT FROM p.text"""


def series_catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows added, removed or revised between consecutive series-file versions.

    For a revised series, ``changed`` lists the catalogue columns whose text
    differs, in column order.  Within one version a repeated series id takes
    the line with the greatest fields, as the cleaned catalogue does.
    """
    lines = read_lines(spark, root, "series")
    files = accepted_files(lines, "series").select(
        "source_file", F.lit("pr.series").alias("logical_name"),
        file_version(F.col("source_file")).alias("version"))
    order = consecutive_versions(files, ["logical_name"])
    rows = series_fields(lines)
    best = latest_per_key(rows, ["source_file", "series_id"], SERIES_TEXT, SERIES_TEXT)
    sides = pair_sides(best, order, ["series_id"], SERIES_TEXT)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in SERIES_TEXT]))
    out = sides.withColumn("changed", F.when(F.col("in_new") & F.col("in_old"), changed)
                           .otherwise(F.array().cast("array<string>")))
    out = out.withColumn("change", F.when(~F.col("in_old"), "added")
                         .when(~F.col("in_new"), "removed").otherwise("revised"))
    out = out.filter((F.col("change") != "revised") | (F.size("changed") > 0))
    versions = order.select(F.col("source_file").alias("cmp"), "version", "previous_version")
    return join_small(out, versions, "cmp").select(
        "series_id", "version", "previous_version", "change", "changed")


SERIES_CATALOG_DIFF_SQL = "WITH " + SERIES_ACCEPTED_CTE + r""",
sv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, series_id ORDER BY
      sector_code DESC NULLS LAST, class_code DESC NULLS LAST, measure_code DESC NULLS LAST,
      duration_code DESC NULLS LAST, seasonal DESC NULLS LAST, base_year DESC NULLS LAST,
      footnote_codes DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
      end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn FROM series_acc) WHERE rn = 1
),
so AS (
  SELECT source_file, version, lag(source_file) OVER w AS prev_file,
         lag(version) OVER w AS previous_version
  FROM (SELECT source_file, strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})$', 1),
                                     '%Y%m%d_%H%M%S') AS version FROM series_ok)
  WINDOW w AS (ORDER BY version, source_file)
),
nw AS (SELECT o.source_file AS cmp, s.* FROM so o JOIN sv s ON s.source_file = o.source_file
       WHERE o.prev_file IS NOT NULL),
od AS (SELECT o.source_file AS cmp, s.* FROM so o JOIN sv s ON s.source_file = o.prev_file),
pairs AS (
  SELECT coalesce(n.cmp, p.cmp) AS cmp, coalesce(n.series_id, p.series_id) AS series_id,
         n.series_id AS n_id, p.series_id AS p_id,
         list_filter([
           CASE WHEN n.sector_code IS DISTINCT FROM p.sector_code THEN 'sector_code' END,
           CASE WHEN n.class_code IS DISTINCT FROM p.class_code THEN 'class_code' END,
           CASE WHEN n.measure_code IS DISTINCT FROM p.measure_code THEN 'measure_code' END,
           CASE WHEN n.duration_code IS DISTINCT FROM p.duration_code THEN 'duration_code' END,
           CASE WHEN n.seasonal IS DISTINCT FROM p.seasonal THEN 'seasonal' END,
           CASE WHEN n.base_year IS DISTINCT FROM p.base_year THEN 'base_year' END,
           CASE WHEN n.footnote_codes IS DISTINCT FROM p.footnote_codes THEN 'footnote_codes' END,
           CASE WHEN n.begin_year IS DISTINCT FROM p.begin_year THEN 'begin_year' END,
           CASE WHEN n.begin_period IS DISTINCT FROM p.begin_period THEN 'begin_period' END,
           CASE WHEN n.end_year IS DISTINCT FROM p.end_year THEN 'end_year' END,
           CASE WHEN n.end_period IS DISTINCT FROM p.end_period THEN 'end_period' END
         ], lambda x: x IS NOT NULL) AS diff
  FROM nw n FULL JOIN od p ON n.cmp = p.cmp AND n.series_id = p.series_id
)
SELECT x.series_id, o.version, o.previous_version,
       CASE WHEN x.p_id IS NULL THEN 'added' WHEN x.n_id IS NULL THEN 'removed' ELSE 'revised' END
         AS change,
       CASE WHEN x.p_id IS NULL OR x.n_id IS NULL THEN []::VARCHAR[] ELSE x.diff END AS changed
FROM pairs x JOIN so o ON o.source_file = x.cmp
WHERE x.p_id IS NULL OR x.n_id IS NULL OR len(x.diff) > 0"""
