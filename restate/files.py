"""Small files beside Spark's tables, in the file system that Spark itself would use.

Copies, pointers and progress logs are written with pyarrow, on the driver or on executors. Spark
reads a path without a scheme from its default file system, which pyarrow doesn't know, so paths are
first made absolute with :func:`qualified`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import SparkSession

# Names that Hadoop gives to object stores, and pyarrow's.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an absolute path and the path inside it."""
    scheme, found, rest = path.partition(":")
    if not found or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")


def path_exists(path: str) -> bool:
    store, inside = filesystem(path)
    return store.get_file_info(inside).type != fs.FileType.NotFound


def read_bytes(path: str) -> bytes:
    store, inside = filesystem(path)
    with store.open_input_stream(inside) as source:
        return source.read()


def write_file(path: str, chunks: Iterable[bytes], replace: bool = False) -> bool:
    """Write ``chunks`` to a hidden name beside ``path``, then rename.

    Readers and file streams skip names with a leading dot, so a partial file is never seen. Unless
    ``replace`` is set, an existing file stays and the result is False.
    """
    store, inside = filesystem(path)

    def taken() -> bool:
        return not replace and store.get_file_info(inside).type != fs.FileType.NotFound

    if taken():
        return False
    folder, name = inside.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    try:
        with store.open_output_stream(hidden) as out:
            for chunk in chunks:
                out.write(chunk)
        if not taken():
            store.move(hidden, inside)
            return True
    except BaseException:
        if store.get_file_info(hidden).type != fs.FileType.NotFound:
            store.delete_file(hidden)
        raise
    store.delete_file(hidden)
    return False
