"""Tables that cut a job's lineage, and reading the corpus tables."""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.session import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    Later steps read the table instead of running the plan again, and an executor that is
    lost afterwards takes nothing with it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """A text's UTF-8 bytes; a null text has none."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 21,
           ) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices that hold about ``max_bytes`` of ``column``.

    Rows are never divided: a value beyond the limit forms a slice of its own. Array work whose
    memory is a multiple of the bytes at hand stays bounded this way, whatever the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)


def give_back() -> None:
    """Return freed memory to the system. Python workers are reused, and would keep each task's peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, that leaves no freed memory behind."""
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            give_back()
    return wrapped


def lean_group(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``work``, a function for ``applyInArrow``, that leaves no freed memory behind."""
    if len(inspect.signature(work).parameters) == 1:
        def single(rows: pa.Table) -> pa.Table:
            result = work(rows)
            give_back()
            return result
        return single

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        result = work(left, right)
        give_back()
        return result
    return pair
