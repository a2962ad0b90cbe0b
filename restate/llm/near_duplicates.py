"""Near-duplicate documents: SimHash fingerprints, linked where they differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm import bit_slices
from restate.llm.components import connected_components
from restate.llm.tables import lean, utf8, written
from restate.operators.joins import join_small

HASH_SEED = 42
# Rows of one bucket that are compared in one piece; larger buckets are split.
BUCKET_ROWS = 16_384
# Runs of at most so many fingerprints are compared all at once.
SHORT_RUN = 24
SIGN = np.uint64(1 << 63)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set where more than half of the shingles' hashes have it. Repeated shingles count
    each time; a text with fewer words than a shingle is one shingle, and one without words has
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 15):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + (1 << 15)], last[at:at + (1 << 15)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of each row; the fingerprint is a 64-bit integer."""
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lean(run), f"id {kind}, fingerprint long")


def bucket_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree on all bits of one mask at least.

    The 64 bits form ``radius + 2`` blocks. At most ``radius`` of them can differ, so two blocks
    always agree; each pair of blocks is a mask.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints differing in ``radius`` bits or fewer.

    Every fingerprint goes to one bucket for each mask. Inside a bucket close pairs are found on
    bit slices, and only one link for each fingerprint leaves it: to the first one that it reaches
    there. A bucket beyond ``BUCKET_ROWS`` is cut into chunks, and each pair of chunks becomes a
    bucket of its own, so that a huge group of near copies spreads over many tasks.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in bucket_masks(radius)]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(signed)])).alias("bucket"))
    large = (keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    split = (join_small(keyed, large, "bucket", "left")
             .select("fingerprint", "bucket", "chunks", chunk.alias("chunk"),
                     F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)).alias("other"))
             .select("fingerprint", F.when(F.col("chunks").isNull(), F.col("bucket")).otherwise(
                 F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")))
                 .alias("bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in whole_runs(batches):
            a, b = links_in_buckets(buckets, values, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (split.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(lean(run), "a long, b long"))


def whole_runs(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17,
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted ``(fingerprint, bucket)`` batches so that no bucket is divided."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy()))
        size += batch.num_rows
        if size >= rows:
            buckets, values = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut:
                yield buckets[:cut], values[:cut]
            held, size = [(buckets[cut:], values[cut:])], len(buckets) - cut
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held))


def links_in_buckets(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each fingerprint that has a close one before it in its bucket."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(buckets)])
    unsigned = values.view(np.uint64)
    size_of_row = np.repeat(sizes, sizes)
    short = np.flatnonzero((size_of_row > 1) & (size_of_row <= SHORT_RUN))
    left, right = bit_slices.neighbours_in_runs(unsigned[short], buckets[short], radius)
    labels = bit_slices.merged_labels(len(short), left, right)
    tail = np.flatnonzero(labels != np.arange(len(short)))
    a, b = [values[short[tail]]], [values[short[labels[tail]]]]
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        own = values[start:start + size]
        labels = bit_slices.clusters(own.view(np.uint64), radius)
        tail = np.flatnonzero(labels != np.arange(size))
        a.append(own[tail])
        b.append(own[labels[tail]])
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``radius`` differing bits or fewer.

    Returns one row for each input row: the id under its own name, ``fingerprint`` (16 lowercase
    hexadecimal digits) and ``component_id``, the smallest id that is reachable over such links,
    the row's own included. Comparison is exact: no link between different fingerprints is lost.

    A null text counts as empty, and texts without words share fingerprint zero. Repeated ids keep
    all their rows. Rows with a null id are grouped too, but never name a component unless it has
    no other id. Other columns are ignored; an empty table gives an empty result.
    """
    prints = written(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    reached = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    members = distinct.join(
        reached.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
