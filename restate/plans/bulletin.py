"""The bulletin that accompanies a new release of the full-history file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.contracts.layouts import SERIES_ID_PARTS
from restate.functions.text import decode_key
from restate.operators.analytics import attach_labels
from restate.operators.latest import latest_per_key
from restate.plans.gold import BEST_YEAR_LABELS
from restate.plans.silver import accepted_observations, observation_lines, silver_lookups, silver_sql
from restate.sources.lines import file_table

FIGURES = ["value", "prior_value", "year_ago_value", "prior_as_published"]
# How many quarters after its own a figure is needed: as itself, as the quarter before, as the year before.
OWN, PRIOR, YEAR_AGO = 0, 1, 4


def release_bulletin(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest quarter in the newest release, with its changes and the latest revision.

    ``change`` is against the quarter before, ``year_change`` against the same quarter a year earlier, and
    ``revision`` is how the quarter before differs from what the previous release gave for it. Missing
    figures are null; older releases fill no gaps.

    Only the lines of two releases are read. Each figure is sent to the quarters that need it, so the table
    isn't joined with itself.
    """
    lines = observation_lines(spark, root, "all_data")
    releases = [r.source_file for r in file_table(lines, "observation").filter("header_ok")
                .orderBy(F.desc("version")).limit(2).collect()]
    typed = accepted_observations(spark, root, lines=lines.filter(F.col("source_file").isin(releases)))
    newest = F.col("source_file") == F.lit(releases[0] if releases else None)
    quarter = F.when(F.col("period").between("Q01", "Q04"), F.col("year") * 4 + F.substring("period", 3, 1).cast("int") - 1)
    needed = F.when(newest, F.array(F.lit(OWN), F.lit(PRIOR), F.lit(YEAR_AGO))).otherwise(F.array(F.lit(PRIOR)))
    sent = typed.select("series_id", "value", newest.alias("newest"), quarter.alias("quarter"), F.explode(needed).alias("later"))

    def figure(later: int, of_newest: bool = True):
        return F.max(F.when((F.col("newest") == of_newest) & (F.col("later") == later), F.col("value")))

    quarters = (sent.filter("quarter IS NOT NULL").groupBy("series_id", (F.col("quarter") + F.col("later")).alias("quarter"))
                .agg(figure(OWN).alias("value"), figure(PRIOR).alias("prior_value"), figure(YEAR_AGO).alias("year_ago_value"),
                     figure(PRIOR, of_newest=False).alias("prior_as_published"))
                .filter(F.col("value").isNotNull()))
    latest = latest_per_key(quarters, ["series_id"], ["quarter"], ["quarter", *FIGURES])
    labelled = attach_labels(latest.withColumns(decode_key(F.col("series_id"), SERIES_ID_PARTS)), silver_lookups(spark, root), BEST_YEAR_LABELS)
    return labelled.select(
        "series_id", *[label for _, _, label in BEST_YEAR_LABELS], F.floor(F.col("quarter") / 4).cast("int").alias("year"),
        F.concat(F.lit("Q0"), F.col("quarter") % 4 + 1).alias("period"), "value", "prior_value",
        (F.col("value") - F.col("prior_value")).alias("change"), "year_ago_value",
        (F.col("value") - F.col("year_ago_value")).alias("year_change"), "prior_as_published",
        (F.col("prior_value") - F.col("prior_as_published")).alias("revision"))


RELEASE_BULLETIN_SQL = silver_sql(r"""
, releases AS (
  SELECT source_file, row_number() OVER (ORDER BY right(source_file, 15) DESC) AS age
  FROM obs_ok_files WHERE source_file LIKE 'pr.data.1.AllData\_%' ESCAPE '\'
),
figures AS (
  SELECT age, series_id, year * 4 + CAST(right(period, 1) AS INTEGER) - 1 AS quarter, max(value) AS value
  FROM obs_accepted JOIN releases USING (source_file) WHERE age <= 2 AND period <> 'Q05' GROUP BY ALL
),
latest AS (SELECT series_id, max(quarter) AS quarter FROM figures WHERE age = 1 GROUP BY series_id)
SELECT l.series_id, s.text AS seasonal_text, se.text AS sector_name, c.text AS class_text, m.text AS measure_text,
       d.text AS duration_text, CAST(l.quarter // 4 AS INTEGER) AS year, 'Q0' || (l.quarter % 4 + 1) AS period, v.value,
       p.value AS prior_value, v.value - p.value AS change, y.value AS year_ago_value, v.value - y.value AS year_change,
       b.value AS prior_as_published, p.value - b.value AS revision
FROM latest l JOIN figures v ON v.age = 1 AND v.series_id = l.series_id AND v.quarter = l.quarter
LEFT JOIN figures p ON p.age = 1 AND p.series_id = l.series_id AND p.quarter = l.quarter - 1
LEFT JOIN figures y ON y.age = 1 AND y.series_id = l.series_id AND y.quarter = l.quarter - 4
LEFT JOIN figures b ON b.age = 2 AND b.series_id = l.series_id AND b.quarter = l.quarter - 1
LEFT JOIN lookups s ON s.lookup = 'seasonal' AND s.code = substr(l.series_id, 3, 1)
LEFT JOIN lookups se ON se.lookup = 'sector' AND se.code = substr(l.series_id, 4, 4)
LEFT JOIN lookups c ON c.lookup = 'class' AND c.code = substr(l.series_id, 8, 1)
LEFT JOIN lookups m ON m.lookup = 'measure' AND m.code = substr(l.series_id, 9, 2)
LEFT JOIN lookups d ON d.lookup = 'duration' AND d.code = substr(l.series_id, 11, 1)""", lookups=True)
