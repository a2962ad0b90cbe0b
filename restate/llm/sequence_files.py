"""Token ids of a corpus in Arrow files of equal-length sequences.

The ids of all documents form one stream in order of id, cut into sequences of one length. Each file is an
Arrow IPC file, so a reader maps it into memory and takes any sequence as a view, without copying or
scanning. Its columns are

* ``ids``: a fixed-size list of unsigned integers, as narrow as the vocabulary allows,
* ``mask``: a fixed-size list of booleans, false where a file's last sequence is filled up,
* ``documents`` and ``ends``: the documents that end in the sequence, and where (end excluded).

All record batches but a file's last have ``BATCH_ROWS`` sequences. A document never spans two files.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restate.files import filesystem, qualified, write_file
from restate.llm.tables import lean, written

# Sequences of a record batch: a reader finds any sequence by division.
BATCH_ROWS = 256
# Bytes of text that are encoded together.
WINDOW_BYTES = 8 << 20
# Words whose ids a worker keeps, and the longest of them.
KEPT_WORDS, LONG_WORD = 800_000, 64
# What each byte is where texts are cut.
WHITE, SIGN, LETTER = 1, 2, 3
KINDS = np.array([WHITE if b in (10, 32) else LETTER if chr(b).isalnum() and b < 128 else SIGN if 32 < b < 127 else 0 for b in range(256)], np.uint8)
# White space after a visible ASCII character.
CUT = re.compile(rb"(?<=[!-~])[ \n]")


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins white space to what comes before it, nor a comma or full stop to a letter.
    So texts are cut there, and the ids of the parts in order are those of the whole text.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as source:
            made = json.load(source)
        before = made["pre_tokenizer"] or {}
        if (made["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"]) for t in made["added_tokens"])):
            raise ValueError(f"{tokenizer_file}: texts can be cut for byte-level vocabularies without normalisation only")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.known: dict[str, bytes] = {}

    def encode(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 bytes that hold several texts, and how many lie before each of ``ends``."""
        kind = KINDS[text]
        # Two-byte characters from U+00C0 to U+00FF are letters, but for two signs.
        kind[1:][(text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)] = LETTER
        cut = np.zeros(len(text) + 1, bool)
        cut[1:-1] = (kind[:-1] >= SIGN) & (kind[1:] == WHITE) | (kind[:-1] == LETTER) & (text[1:] == 44) | (kind[:-1] == LETTER) & (text[1:] == 46)
        cut[0] = cut[-1] = True
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)).dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = [w for w in different if w not in self.known]
        found = {w: array(self.code, e.ids).tobytes()
                 for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        coded = [self.known.get(w) or found.get(w, b"") for w in different]
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= LONG_WORD)

        ids = np.frombuffer(b"".join(coded), self.code)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // ids.itemsize
        order = words.indices.to_numpy()
        running = np.append(0, np.cumsum(sizes[order]))
        at = np.repeat((np.cumsum(sizes) - sizes)[order] - running[:-1], sizes[order])
        return ids[at + np.arange(running[-1])], running[np.searchsorted(bounds, ends)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
    return WordEncoder(tokenizer_file)


def encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Ids of a window of text, the documents that end in it, and the number of ids up to each end."""
    for batch in batches:
        ids, texts = batch.column("id"), batch.column("text")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        start, document = int(offsets[0]), 0
        while document < len(texts):
            cut = CUT.search(data, start + WINDOW_BYTES) if start + WINDOW_BYTES < len(data) else None
            stop = cut.start() if cut else len(data)
            done = len(texts) if stop == len(data) else int(np.searchsorted(offsets[1:], stop, "right"))
            tokens, before = encoder.encode(data[start:stop], offsets[document + 1:done + 1].astype(np.int64) - start)
            yield np.insert(tokens, before, end_id), ids[document:done], before + np.arange(1, done - document + 1)
            start, document = stop, done


class _Chunks(list):
    """A file object whose written bytes are taken away piece by piece."""

    closed = False

    def write(self, data: bytes) -> int:
        self.append(bytes(data))
        return len(data)

    def flush(self) -> None:
        pass

    def taken(self) -> Iterator[bytes]:
        yield from self
        self.clear()


class SequenceWriter:
    """Cuts a stream of ids into sequences and gives out the bytes of their Arrow file."""

    def __init__(self, length: int, kind: pa.DataType, id_kind: pa.DataType):
        self.length, self.id_kind = length, id_kind
        self.schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length),
                                 "documents": pa.list_(id_kind), "ends": pa.list_(pa.int32())})
        self.sequences = self.tokens = 0

    def batch(self, ids: np.ndarray, documents: pa.Array, ends: np.ndarray) -> pa.RecordBatch:
        rows = -(-len(ids) // self.length)
        mask = np.arange(rows * self.length) < len(ids)
        starts = pa.array(np.searchsorted((ends - 1) // self.length, np.arange(rows + 1)), pa.int32())
        self.sequences, self.tokens = self.sequences + rows, self.tokens + len(ids)
        return pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(np.append(ids, np.zeros(len(mask) - len(ids), ids.dtype))), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(starts, documents),
            pa.ListArray.from_arrays(starts, pa.array((ends - 1) % self.length + 1, pa.int32()))], schema=self.schema)

    def file(self, stream: Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]) -> Iterator[bytes]:
        out, size = _Chunks(), BATCH_ROWS * self.length
        ids, documents, ends = np.zeros(0, self.schema.field("ids").type.value_type.to_pandas_dtype()), pa.array([], self.id_kind), np.zeros(0, np.int64)
        with pa.ipc.new_file(pa.PythonFile(out, "w"), self.schema) as writer:
            for more, names, places in stream:
                documents, ends = pa.concat_arrays([documents, names]), np.append(ends, places + len(ids))
                ids = np.append(ids, more)
                while len(ids) >= size:
                    inside = int(np.searchsorted(ends, size, "right"))
                    writer.write_batch(self.batch(ids[:size], documents[:inside], ends[:inside]))
                    ids, documents, ends = ids[size:], documents[inside:], ends[inside:] - size
                    yield from out.taken()
            if len(ids):
                writer.write_batch(self.batch(ids, documents, ends))
        yield from out.taken()


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write all ids, with ``end_id`` after each document, below ``folder``.

    ``tokenizer_file`` is a byte-level vocabulary that each executor can open, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names there. Texts are encoded as its library
    does by default, without special tokens around them.

    Returns a row for each file, in order of ``part``: ``path``, ``sequences``, ``tokens`` and ``start``, the
    number of ids in all files before it. Documents are in order of id, those without one first, and rows of
    one id in order of a hash of their text. A null text is empty: just its end id is written. An empty
    table gives no files. A file of a task that failed or ran twice may stay behind; it is in no row.
    """
    folder = qualified(docs.sparkSession, folder).rstrip("/")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = word_encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        writer = SequenceWriter(length, pa.uint16() if encoder.code == "H" else pa.uint32(), first.column("id").type)

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from (b for b in batches if b.num_rows)

        write_file(path, writer.file(encoded(all_batches(), encoder, end_id)))
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": path, "sequences": writer.sequences, "tokens": writer.tokens}])

    files = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(lean(run), "part long, path string, sequences long, tokens long"), "sequence-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class SequenceFile:
    """Random access to the sequences of one file: ``file[i]`` gives views of its ids and mask."""

    def __init__(self, path: str):
        store, inside = filesystem(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inside) if local else store.open_input_file(inside))

    def __len__(self) -> int:
        last = self.reader.num_record_batches - 1
        return last * BATCH_ROWS + self.reader.get_batch(last).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch = self.reader.get_batch(i // BATCH_ROWS)
        return batch.column("ids")[i % BATCH_ROWS].values.to_numpy(), batch.column("mask")[i % BATCH_ROWS].values

    def documents(self) -> Iterator[tuple[object, int, int]]:
        """``id, tokens, checksum`` of each document: its ids, the end id included, as little-endian 32-bit integers."""
        size = checksum = 0
        for number in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(number)
            ids = pc.list_flatten(batch.column("ids")).to_numpy().astype("<u4")
            ids = ids[:pc.sum(pc.list_flatten(batch.column("mask"))).as_py()]
            row = pc.list_parent_indices(batch.column("ends")).to_numpy()
            ends = row * batch.column("ids").type.list_size + pc.list_flatten(batch.column("ends")).to_numpy()
            start = 0
            for name, end in zip(pc.list_flatten(batch.column("documents")).to_pylist(), ends.tolist()):
                yield name, size + end - start, zlib.crc32(ids[start:end], checksum)
                start, size, checksum = end, 0, 0
            size, checksum = size + len(ids) - start, zlib.crc32(ids[start:], checksum)


def read_documents(files: DataFrame, id_kind: str = "long", id_col: str = "doc_id") -> DataFrame:
    """What the files of :func:`write_sequences` hold of each document.

    Returns id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of
    its ids as little-endian 32-bit integers; both include the end id.
    """
    names = [id_col, "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, start = [], file["start"]
                for name, tokens, checksum in SequenceFile(file["path"]).documents():
                    rows.append((name, start, tokens, checksum))
                    start += tokens
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])

    return (files.select("part", "path", "start").repartitionByRange(max(1, files.count()), "part")
            .mapInArrow(lean(run), f"{id_col} {id_kind}, start long, n_tokens long, ids_crc32 long"))
