"""Profiles of published values over time, from stored summaries that combine.

Each observation file is read once, when it is new. Its summary has counts, mean, squared deviations
and two sketches. Summaries of any set of files add up to a profile without touching the files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.files import path_exists, qualified
from restate.operators.joins import join_small
from restate.session import run_dir
from restate.sources.lines import distinct_lines, file_table, observation_values, parse_fields, read_lines

# Sizes of the sketches: ranks are off by about 0.2 % and distinct counts by 0.8 % (one standard error).
QUANTILE_SIZE, DISTINCT_SIZE = 2000, 14


def summarise_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One summary for each file of ``files`` (rows of ``file_table``) from its accepted lines.

    Lines are spread by file and line number, and partly summed before they meet, so a file that holds
    most lines isn't summed in one task. A file without accepted lines has zero counts.
    """
    rows = observation_values(parse_fields(distinct_lines(lines), "observation", files).filter("row_ok"))
    finite = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    sums = rows.withColumn("finite", finite).groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count("finite").alias("n"), F.avg("finite").alias("mean"),
        (F.var_pop("finite") * F.count("finite")).alias("squares"),
        F.kll_sketch_agg_double("finite", F.lit(QUANTILE_SIZE)).alias("quantiles"),
        F.hll_sketch_agg("series_id", F.lit(DISTINCT_SIZE)).alias("series"))
    return (files.select("source_file", "logical_name", "version").join(sums, "source_file", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("lines", "n")}))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame | None:
    """The summaries in a store, one for each file, or None if it has none yet."""
    return spark.read.parquet(store).dropDuplicates(["source_file"]) if path_exists(qualified(spark, store)) else None


def add_new_files(lines: DataFrame, store: str) -> int:
    """Summarise the observation files that ``store`` doesn't know yet; return how many there were.

    Files whose header fails are left out. Without new files only header lines are read. Every stored row
    is a whole summary of its file, so a run that stops halfway is completed by the next one.
    """
    spark = lines.sparkSession
    files = file_table(lines, "observation").filter("header_ok")
    known = stored_summaries(spark, store)
    if known is not None:
        files = files.join(known.select("source_file"), "source_file", "left_anti")
    new = files.count()
    if new:
        unseen = join_small(lines, files.select("source_file"), "source_file", "left_semi")
        summarise_files(unseen, files).write.mode("append").parquet(store)
    return new


def combine(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Add up summaries by ``keys`` (null is a key): counts, mean, deviation, median and distinct series.

    Squared deviations are moved to the common mean before they are added, so no digits are lost as
    with sums of squares.
    """
    means = summaries.groupBy(*keys).agg((F.sum(F.col("mean") * F.col("n")) / F.sum(F.when(F.col("n") > 0, F.col("n")))).alias("mean_value"))
    same = None
    for key in keys:
        equal = F.col(f"s.{key}").eqNullSafe(F.col(f"m.{key}"))
        same = equal if same is None else same & equal
    moved = join_small(summaries.alias("s"), means.alias("m"), same).select("s.*", "mean_value")
    off = F.col("mean") - F.col("mean_value")
    total = moved.groupBy(*keys, "mean_value").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.sum("n").alias("n"),
        F.sum(F.col("squares") + F.col("n") * off * off).alias("squares"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("quantiles"))).alias("quantiles"),
        F.hll_union_agg("series").alias("series"))
    some = F.col("n") > 0
    return total.select(
        *keys, "files", "lines", (F.col("lines") - F.col("n")).alias("not_finite"), "mean_value",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("stddev_value"),
        F.when(some, F.kll_sketch_get_quantile_double(F.when(some, F.col("quantiles")), F.lit(0.5))).alias("median"),
        F.coalesce(F.hll_sketch_estimate("series"), F.lit(0)).cast("double").alias("series"))


def version_profiles(summaries: DataFrame) -> DataFrame:
    """Profiles of each file's versions by calendar year, and over all years (``version_year`` null)."""
    years = F.explode(F.array(F.year("version"), F.lit(None).cast("int")))
    return combine(summaries.withColumn("version_year", years), ["logical_name", "version_year"])


def version_profile_rollup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Watch published values for drift: how each year's file versions are distributed.

    Summarises the files that ``store`` (by default a new folder) lacks, then combines all summaries.
    """
    store = store or run_dir(spark, "profiles") + "/summaries"
    lines = read_lines(spark, root, "observation")
    add_new_files(lines, store)
    summaries = stored_summaries(spark, store)
    if summaries is None:  # no file has passed yet
        summaries = summarise_files(lines, file_table(lines, "observation").filter("header_ok"))
    return version_profiles(summaries)
