"""Corpus jobs over a folder of tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.llm.chat import rotate_perspectives
from restate.llm.decontamination import find_benchmark_words
from restate.llm.fingerprints import compare_with_neighbours
from restate.llm.mixing import mix_sources
from restate.llm.near_duplicates import near_duplicates
from restate.llm.page_text import extract_main_text
from restate.llm.quality import fit_quality, score_quality
from restate.llm.ranked_search import rank_documents
from restate.llm.repeated_passages import remove_repeats
from restate.llm.sequence_files import read_documents, write_sequences
from restate.llm.tables import read
from restate.llm.token_counts import count_tokens
from restate.session import run_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one fifth, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def compared_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited forms, and how near their neighbours are."""
    return compare_with_neighbours(read(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, flagging those that exceed a 4,096-token context."""
    return count_tokens(read(spark, tables_dir, "documents"), limit=4096)


def benchmark_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 10-word phrases of the benchmark."""
    found = find_benchmark_words(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte passages that earlier documents have."""
    left = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, tables_dir, "pages"))


def rotated_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its participants."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are nearest to each benchmark item by shared terms."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), top=10)


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as files of 2,048-token sequences, and what the files hold of each document."""
    return read_documents(write_sequences(read(spark, tables_dir, "documents"), run_dir(spark, "token-sequences"), length=2048))
