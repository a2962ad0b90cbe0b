"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept. All but
the last return the columns of ``documents``; ``n_chars`` follows the text. Every stage keeps rows
with nulls, empty texts and repeated ids as its operator describes, and an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.llm.decontamination import remove_benchmark_words
from restate.llm.mixing import mix_sources
from restate.llm.near_duplicates import near_duplicates
from restate.llm.quality import fit_quality, keep_good
from restate.llm.queries import held_out
from restate.llm.repeated_passages import MEASURES, remove_repeats
from restate.llm.tables import read, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, read(spark, tables_dir, "labels").where(~held_out())), least=0.3)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with one id stay or go together. A row without id stays only in a group without any.
    """
    groups = near_duplicates(docs, shingle_words=4, radius=4)
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")


def without_emptied(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows that had a text and have none left; bring ``n_chars`` up to date."""
    left = docs.where(~((F.coalesce("had", F.lit(0)) > 0) & (F.octet_length("text") == 0)))
    kind = docs.schema["n_chars"].dataType
    return left.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars")).select(*columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out 50-byte passages that an earlier document has."""
    return without_emptied(remove_repeats(docs.withColumn("had", F.octet_length("text")), length=50).drop(*MEASURES),
                           docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of ten or more words that the benchmark has."""
    return without_emptied(remove_benchmark_words(docs.withColumn("had", F.octet_length("text")),
                                                  read(spark, tables_dir, "benchmark"), window=10), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``: how many of their words, repeats counted."""
    taken = (mix_sources(docs).where(F.col("taken") > 0).groupBy(F.col("doc_id").alias("of"))
             .agg(F.max("taken").alias("taken")))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("of"))).select(*docs.columns, "taken")


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table that the next one reads."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
