"""Landed tab-separated files held as line tables.

A line table has one row per line of one landed file version:
``(source_file, line_no, landed_at, line)``; line 1 is the header.  The same
line may be stored more than once (equal ``source_file`` and ``line_no`` mean
a copy).  Everything here is a column expression or a partial-aggregated
group-by, so a file holding a third of all lines still spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restate.contracts.layouts import (
    LAYOUTS, LOOKUP_CODE_PATTERNS, MEASURE_CODE_PATTERN, PERIOD_PATTERN, SERIES_ID_PATTERN,
    YEAR_PATTERN, Layout, layouts_of,
)
from restate.contracts.rules import broken
from restate.functions.text import (
    clean, field, matches, normalized_header, parses_as_double, split_fields,
)
from restate.functions.versions import file_version
from restate.operators.joins import join_small
from restate.session import session_key
from restate.sources.tables import read_table

# Line table holding each kind of file.
LINE_TABLES = {"observation": "data_lines", "series": "series_lines", "lookup": "code_lines"}


def read_lines(spark: SparkSession, root: str, kind: str, *extra: str, table: str | None = None) -> DataFrame:
    """Lines of one kind of file (pruned to the line columns plus ``extra``).

    They come from the line table of that kind, or from ``table`` if all kinds are stored together.
    A ``startswith`` filter on the declared logical names reaches the Parquet
    scan as a pushed filter, so other files sharing the table are skipped early.
    """
    df = read_table(spark, root, table or LINE_TABLES[kind], "source_file", "line_no", "line", *extra)
    names = [lay.logical_name + "_" for lay in layouts_of(kind)]
    cond = None
    for name in names:
        c = F.col("source_file").startswith(name)
        cond = c if cond is None else cond | c
    return df.filter(cond)


# Names of all observation files, those without a dataset included.
OBSERVATION_FILES = "pr.data."


def read_observation_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every observation file, declared or not."""
    return (read_table(spark, root, LINE_TABLES["observation"], "source_file", "line_no", "line")
            .filter(F.col("source_file").startswith(OBSERVATION_FILES)))


def read_all_lines(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Lines of the three line tables together."""
    out = None
    for table in LINE_TABLES.values():
        df = read_table(spark, root, table, "source_file", "line_no", "line", *extra)
        out = df if out is None else out.unionByName(df)
    return out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop stored copies: one row per ``(source_file, line_no, line)``.

    Copies have the same number, so they follow each other in its order.  Few lines have any: a table
    of all lines seen, as a grouping keeps before and after its shuffle, would only take memory.
    """
    before = F.lag(F.struct("line")).over(Window.partitionBy("line_no", "source_file").orderBy("line"))
    return (lines.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.struct("line")))
            .drop("before"))


def body_lines(lines: DataFrame) -> DataFrame:
    """Data lines: after the header and not empty."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


_DECLARATIONS: dict[tuple[str, int, tuple[str, ...]], DataFrame] = {}


def declarations(spark: SparkSession, layouts: list[Layout] | None = None) -> DataFrame:
    """The declared datasets as a tiny literal table (one row per layout).

    Built from literals so it plans as a local relation on the JVM (no
    Python worker is needed to scan it); built once per session and reused,
    since it never changes.
    """
    layouts = layouts or LAYOUTS
    key = (session_key(spark), id(spark), tuple(lay.logical_name for lay in layouts))
    if key not in _DECLARATIONS:
        rows = [F.struct(F.lit(lay.logical_name).alias("logical_name"),
                         F.lit(lay.dataset).alias("dataset"), F.lit(lay.kind).alias("kind"),
                         F.array(*[F.lit(c) for c in lay.columns]).alias("declared"),
                         F.lit(len(lay.columns)).alias("n_declared"))
                for lay in layouts]
        _DECLARATIONS[key] = spark.range(1).select(F.inline(F.array(*rows)))
    return _DECLARATIONS[key]


def declared_logical_name(name: Column) -> Column:
    """The declared logical name a file name starts with (``<logical>_``), else null.

    Matching by prefix (longest first) keeps a declared file whose version
    token is missing or malformed attached to its dataset, so the version
    check can reject it by name instead of silently dropping it.
    """
    out = None
    for lay in sorted(LAYOUTS, key=lambda x: -len(x.logical_name)):
        cond = name.startswith(lay.logical_name + "_")
        out = (F.when(cond, F.lit(lay.logical_name)) if out is None
               else out.when(cond, F.lit(lay.logical_name)))
    return out


def with_layout(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Attach the dataset declaration of each line's file (inner join).

    The declaration side is a code constant of at most ten rows, so it is
    broadcast; files of undeclared logical names drop out.
    """
    spark = lines.sparkSession
    decl = declarations(spark, layouts_of(kind) if kind else None)
    return (lines.withColumn("logical_name", declared_logical_name(F.col("source_file")))
            .join(F.broadcast(decl), "logical_name"))


def file_table(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per file (from its header line): layout, version and header check.

    A file name without a valid version token fails the job, naming the file.

    Columns: ``source_file, logical_name, dataset, kind, declared, n_declared,
    actual, version, header_ok``.  Only header lines are read (a pushed-down
    ``line_no = 1`` filter), stored copies collapse in a hash aggregate, and
    everything per file is computed once here instead of once per line.
    """
    heads = lines.filter(F.col("line_no") == 1).select("source_file", "line").distinct()
    version = file_version(F.col("source_file"))
    checked_version = F.when(version.isNull(), F.raise_error(F.concat(
        F.lit("file name without a version token: "), F.col("source_file")))).otherwise(version)
    table = with_layout(heads, kind).select(
        "source_file", "logical_name", "dataset", "kind", "declared", "n_declared",
        normalized_header(F.col("line")).alias("actual"), checked_version.alias("version"))
    return table.withColumn("header_ok", F.col("actual") == F.col("declared"))


def named_files(lines: DataFrame, kind: str) -> DataFrame:
    """One row per file from its name alone, for lines whose header may come later.

    Same columns as :func:`file_table`, with ``header_ok`` null.
    """
    files = with_layout(lines.select("source_file").distinct(), kind)
    return files.select("source_file", "dataset", "n_declared", file_version(F.col("source_file")).alias("version"),
                        F.lit(None).cast("boolean").alias("header_ok"))


def accepted_files(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Files whose header equals the declared list (``source_file`` only)."""
    return file_table(lines, kind).filter("header_ok").select("source_file")


FILE_COLUMNS = ["source_file", "dataset", "n_declared", "version", "header_ok"]


def parse_fields(lines: DataFrame, kind: str, files: DataFrame | None = None) -> DataFrame:
    """Split body lines of one kind into fields and evaluate the row rules.

    Each line gets its file's ``dataset``, ``n_declared``, ``version`` and
    ``header_ok`` through a join with the per-file table (broadcast when
    the number of files allows), then ``fields``, ``n_fields``, one boolean
    column per rule (``rule_<name>``, true when broken) and ``row_ok``.
    """
    files = (files if files is not None else file_table(lines, kind)).select(*FILE_COLUMNS)
    body = body_lines(lines).select("source_file", "line_no", "line")
    return with_row_rules(join_small(body, files, "source_file"), kind)


def with_row_rules(lines: DataFrame, kind: str) -> DataFrame:
    """``fields``, ``n_fields``, the outcome of each row rule and ``row_ok`` for lines with ``dataset`` and ``n_declared``."""
    df = lines.withColumn("fields", split_fields(F.col("line"))).withColumn("n_fields", F.size("fields"))
    rules = row_rules(kind)
    df = df.withColumns({f"rule_{name}": broken(pred) for name, pred in rules.items()})
    ok = None
    for name in rules:
        c = ~F.col(f"rule_{name}")
        ok = c if ok is None else ok & c
    return df.withColumn("row_ok", ok)


def row_rules(kind: str) -> dict[str, Column]:
    """Row rules of a kind of file, as predicates over ``fields``."""
    f = F.col("fields")
    if kind == "observation":
        return {
            "no_rescued_data": F.size(f) == 5,
            "series_id_format": matches(field(f, 0), SERIES_ID_PATTERN),
            "year_format": matches(field(f, 1), YEAR_PATTERN),
            "period_format": matches(field(f, 2), PERIOD_PATTERN),
            "value_numeric": parses_as_double(field(f, 3)),
        }
    if kind == "series":
        return {
            "no_rescued_data": F.size(f) == 12,
            "series_id_format": matches(field(f, 0), SERIES_ID_PATTERN),
            "measure_code_format": matches(field(f, 3), MEASURE_CODE_PATTERN),
        }
    if kind == "lookup":
        code_ok = None
        for name, pattern in LOOKUP_CODE_PATTERNS.items():
            code_ok = (F.when(F.col("dataset") == name, matches(field(f, 0), pattern))
                       if code_ok is None
                       else code_ok.when(F.col("dataset") == name, matches(field(f, 0), pattern)))
        return {
            "no_rescued_data": F.size(f) == F.col("n_declared"),
            "code_format": code_ok,
        }
    raise ValueError(f"unknown kind of file: {kind}")


def accepted_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Body lines of header-checked files that pass every row rule.

    Copies are *not* removed here: callers that resolve keys with ``max`` are
    insensitive to them, and callers that count apply :func:`distinct_lines`.
    """
    files = file_table(lines, kind).filter("header_ok")
    return parse_fields(lines, kind, files).filter("row_ok")


def observation_values(df: DataFrame) -> DataFrame:
    """Typed observation fields from parsed lines."""
    f = F.col("fields")
    return df.select(
        "dataset", "source_file", "line_no", "version",
        F.trim(field(f, 0)).alias("series_id"),
        F.trim(field(f, 1)).cast("int").alias("year"),
        F.trim(field(f, 2)).alias("period"),
        F.trim(field(f, 3)).try_cast("double").alias("value"),
        clean(field(f, 4)).alias("footnote_codes"),
    )

