"""Keeping the cleaned observations current as new file versions arrive.

The stored table keeps, per key, the winning row *with its version*.  Merging
a batch is ``latest_per_key(stored ∪ batch rows)``: the same max-by-version
rule as a full rebuild, so a late, older version never replaces a newer one,
and merging a batch twice changes nothing (replays are harmless).  Each merge
writes a complete new generation and then switches to it, so readers always
see one consistent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from restate.plans.silver import OBSERVATION_COLUMNS, OBSERVATION_KEY
from restate.operators.latest import latest_per_key
from restate.sources.lines import accepted_lines, observation_values
from restate.streaming.bronze import LINE_SCHEMA
from restate.files import path_exists, qualified
from restate.tables import current_generation, publish, read_published

STATE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("footnote_codes", T.StringType()),
    T.StructField("version", T.TimestampNTZType()),
])


def merge_winners(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The best of the stored and incoming rows of each key: newer version, then greater value, then footnotes.

    ``incoming`` may have a key many times, so that one grouping serves both.
    """
    both = stored.select(*STATE_SCHEMA.fieldNames()).unionByName(
        incoming.select(*STATE_SCHEMA.fieldNames()))
    return latest_per_key(both, OBSERVATION_KEY, ["version", "value", "footnote_codes"],
                          ["value", "footnote_codes", "version"])


def stored_state(spark: SparkSession, table: str) -> DataFrame:
    if current_generation(qualified(spark, table)) is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return read_published(spark, table)


def merge_lines(spark: SparkSession, table: str, lines: DataFrame) -> str:
    """Merge a batch of landed lines into the stored table and publish the result."""
    typed = observation_values(accepted_lines(lines, "observation"))
    return publish(merge_winners(stored_state(spark, table), typed), table, what="merge")


def published_observations(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table without the version column."""
    return stored_state(spark, table).select(*OBSERVATION_COLUMNS)


def merge_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start an ``availableNow`` stream of landed line parts that merges each batch.

    The lines of a file may come in several batches: headers are kept beside
    the table, and lines wait there until their file's header has come.
    Progress lives in the checkpoint; the merge is idempotent, so a batch
    replayed after a failure publishes the same table.
    """
    beside = f"{qualified(spark, table).rstrip('/')}"
    reader = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFileAge", "36500d").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("source_file").distinct()
        heads = batch.filter("line_no = 1")
        heads.write.mode("overwrite").parquet(f"{beside}/_headers/batch_id={batch_id}")
        known = spark.read.schema(LINE_SCHEMA).parquet(f"{beside}/_headers").select(*LINE_SCHEMA.names)
        (batch.join(known.select("source_file").distinct(), "source_file", "left_anti").select(*LINE_SCHEMA.names)
         .write.mode("overwrite").parquet(f"{beside}/_waiting/batch_id={batch_id}"))
        waiting = spark.read.schema(LINE_SCHEMA).parquet(f"{beside}/_waiting").select(*LINE_SCHEMA.names)
        merge_lines(spark, table, batch.select(*LINE_SCHEMA.names).unionByName(known.join(files, "source_file", "left_semi"))
                    .unionByName(waiting.join(heads, "source_file", "left_semi")))

    return (reader.parquet(source).writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_new_files(spark: SparkSession, table: str, lines: DataFrame) -> str | None:
    """Batch variant: merge only files not merged before, then record them.

    Merged file names are kept in ``<table>/_merged`` (written after the new
    generation is published; a crash in between only means the same files
    are merged again, which changes nothing).
    """
    table = qualified(spark, table).rstrip("/")
    merged_log = f"{table}/_merged"
    if path_exists(merged_log):
        done = spark.read.parquet(merged_log).select("source_file")
        lines = lines.join(done, "source_file", "left_anti")
    files = lines.select("source_file").distinct()
    if files.isEmpty():
        return current_generation(table)
    path = merge_lines(spark, table, lines)
    files.write.mode("append").parquet(merged_log)
    return path
