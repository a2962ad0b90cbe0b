"""Population API responses: landed snapshots, envelope rules and the cleaned table.

A response is landed when the status is 200 and the body is exactly one JSON
document; it is stored unchanged as ``population/population_<UTC fetch
time>.json``.  The raw table has one row per landed document; the cleaned
table explodes the records, types them, and keeps each (nation, year) from
the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restate.contracts.rules import broken, expect
from restate.functions.json_docs import ENVELOPE_FIELDS, checked_json, envelope, top_level_keys
from restate.functions.text import to_bigint_truncated
from restate.functions.versions import file_version, utc_token
from restate.operators.latest import latest_per_key
from restate.sources.tables import read_table

# Column names the records of a population document must declare.
EXPECTED_COLUMNS = ["Nation ID", "Nation", "Year", "Population"]
SNAPSHOT_FOLDER = "population"


def snapshot_name(fetched_at: Column) -> Column:
    return F.concat(F.lit("population_"), utc_token(fetched_at), F.lit(".json"))


def checked_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch with its landing decision: ``landed``, ``file_name``, ``error``.

    Snapshots are named by second. Of several good responses in one second only the first is
    landed, as no file is overwritten.
    """
    p = read_table(spark, root, "api_payloads", "fetch_id", "fetched_at", "http_status", "body")
    p = p.withColumn("chk", checked_json(F.col("body")))
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    good = status_ok & F.coalesce(F.col("chk.ok"), F.lit(False))
    same_second = Window.partitionBy(good, snapshot_name(F.col("fetched_at"))).orderBy("fetched_at", "fetch_id")
    p = p.withColumn("first", F.row_number().over(same_second) == 1)
    landed = good & F.col("first")
    error = (F.when(F.col("http_status").isNull(), F.lit("no response received"))
             .when(~status_ok, F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
             .when(~good, F.col("chk.error"))
             .otherwise(F.lit("another response was landed in the same second")))
    return p.select(
        "fetch_id", "fetched_at", "body",
        landed.alias("landed"),
        F.when(landed, snapshot_name(F.col("fetched_at"))).alias("file_name"),
        F.when(landed, F.col("chk.doc")).alias("doc"),
        F.when(~landed, error).alias("error"),
    )


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshots: ``source_file``, ``version``, original ``body``, rewritten ``doc``."""
    return (checked_payloads(spark, root).filter("landed")
            .select(F.col("file_name").alias("source_file"),
                    file_version(F.col("file_name")).alias("version"),
                    "fetch_id", "fetched_at", "body", "doc"))


def envelope_rules() -> dict[str, Column]:
    """The three envelope rules over a typed document row."""
    expected = F.array_sort(F.array(*[F.lit(c) for c in EXPECTED_COLUMNS]))
    return {
        "no_rescued_data": F.size(F.col("unknown_keys")) == 0,
        "has_data": F.size(F.col("data")) > 0,
        "expected_columns": F.array_sort(F.col("columns")) == expected,
    }


def typed_documents(docs: DataFrame) -> DataFrame:
    """Envelope fields, unknown top-level keys and the rule outcomes per document."""
    known = F.array(*[F.lit(k) for k in ENVELOPE_FIELDS])
    keys = top_level_keys(F.col("doc"))
    df = docs.withColumn("env", envelope(F.col("doc"))).select(
        "*",
        *[F.col(f"env.{k}").alias(k) for k in ENVELOPE_FIELDS],
        F.array_sort(F.array_except(keys, known)).alias("unknown_keys"),
    ).drop("env")
    rules = envelope_rules()
    df = df.withColumns({f"rule_{n}": broken(p) for n, p in rules.items()})
    ok = None
    for n in rules:
        ok = ~F.col(f"rule_{n}") if ok is None else ok & ~F.col(f"rule_{n}")
    return df.withColumn("doc_ok", ok)


def accepted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that pass every envelope rule."""
    return typed_documents(landed_documents(spark, root)).filter("doc_ok")


def bronze_population_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw population rows (one per landed document) with rule columns."""
    return typed_documents(landed_documents(spark, root))


def records(docs: DataFrame) -> DataFrame:
    """One typed row per record of each document, repeated records kept."""
    rec = docs.select("source_file", "version", F.explode("data").alias("r"))
    return rec.select(
        "source_file", "version",
        F.trim(F.col("r")["Nation"]).alias("nation"),
        F.trim(F.col("r")["Nation ID"]).alias("nation_id"),
        to_bigint_truncated(F.col("r")["Population"]).alias("population"),
        F.trim(F.col("r")["Year"]).try_cast("int").alias("year"),
    )


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed population records of every accepted snapshot, with their source file."""
    return records(accepted_documents(spark, root)).select(
        "source_file", "nation", "nation_id", "population", "year")


def population_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned population before the gate: newest snapshot per (nation_id, year)."""
    return latest_population(records(accepted_documents(spark, root)))


def latest_population(rec: DataFrame) -> DataFrame:
    """The record of each (nation_id, year) in the newest snapshot that has it."""
    return latest_per_key(rec, ["nation_id", "year"], ["version", "population"],
                          ["nation", "population"]).select(
        "nation", "nation_id", "population", "year")


def population_gate_rules() -> dict[str, Column]:
    return {
        "nation_id_not_null": F.col("nation_id").isNotNull(),
        "year_not_null": F.col("year").isNotNull(),
        "population_positive": F.col("population") > 0,
    }


def valid_population(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned population rows that meet the gate's rules (for downstream reports)."""
    cond = None
    for pred in population_gate_rules().values():
        ok = F.coalesce(pred, F.lit(False))
        cond = ok if cond is None else cond & ok
    return population_candidates(spark, root).filter(cond)


def silver_population(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned population table; fails naming each broken rule before publishing."""
    df = population_candidates(spark, root)
    expect(df, population_gate_rules(), "silver population")
    return df
