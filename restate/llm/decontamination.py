"""Finding and removing benchmark passages in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.fm_index import FMIndex
from restate.llm.tables import lean, pieces, utf8

# Letters A-Z become a-z; digits, a-z and bytes of other characters stay; all else divides words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PAIR_SLOTS = 1 << 22
# Text that one index covers.
SHARD_BYTES = 1 << 23


@dataclass
class Phrases:
    """The distinct phrases of a benchmark as rows of word numbers, and the items that hold each.

    A phrase is ``window`` consecutive words of an item, or the whole of a shorter one.
    """

    window: int = 10
    words: dict[bytes, int] = field(default_factory=dict)
    items: dict[tuple[int, ...], set[str]] = field(default_factory=dict)

    def add(self, item: str, text: bytes) -> None:
        numbers = [self.words.setdefault(w, len(self.words) + 1) for w in text.translate(FOLD).split()]
        for start in range(max(1, len(numbers) - self.window + 1) if numbers else 0):
            self.items.setdefault(tuple(numbers[start:start + self.window]), set()).add(item)

    def compile(self) -> None:
        self.rows = np.zeros((len(self.items), self.window), np.int64)
        for row, phrase in zip(self.rows, self.items):
            row[self.window - len(phrase):] = phrase
        self.lengths = (self.rows > 0).sum(axis=1)
        self.holders = list(self.items.values())
        pairs = self.rows[:, 1:] + self.rows[:, :-1] * (len(self.words) + 1)
        self.pairs = np.zeros(PAIR_SLOTS, bool)
        self.pairs[self.slot(pairs[self.rows[:, :-1] > 0])] = True
        self.alone = np.zeros(len(self.words) + 1, bool)
        self.alone[self.rows[self.lengths == 1, -1]] = True

    @staticmethod
    def slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 22)


def phrases_of(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10) -> Phrases:
    """Read a benchmark, which is a small table of test items, into memory.

    Items with a null id or without words hold no phrase; rows with one id form one item.
    """
    found = Phrases(window)
    rows = benchmark.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string"), utf8(text_col))
    for item, text in rows.toLocalIterator():
        found.add(item, bytes(text))
    found.compile()
    return found


def search_shard(texts: list[bytes], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Index one shard of documents and look all phrases up in it.

    Returns the first word of each document (and the end), which words are covered, and each
    document's items. Words that no phrase has next to their neighbours can't belong to an
    occurrence; every run of them enters the index as a single end mark.
    """
    number = phrases.words.get
    parts, starts = [], [0]
    for text in texts:
        words = text.translate(FOLD).split()
        parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        starts.append(starts[-1] + len(words))
    starts = np.array(starts)
    symbols = np.concatenate([np.zeros(0, np.int64), *parts])
    covered = np.zeros(len(symbols) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    if len(symbols) and len(phrases.rows):
        linked = phrases.pairs[phrases.slot(symbols[:-1] * (len(phrases.words) + 1) + symbols[1:])]
        linked &= (symbols[:-1] > 0) & (symbols[1:] > 0)
        edges = starts[1:-1]
        linked[edges[(edges > 0) & (edges < len(symbols))] - 1] = False
        kept = phrases.alone[symbols]
        kept[1:] |= linked
        kept[:-1] |= linked
        joined = np.r_[False, linked]
        at = np.flatnonzero(kept)
        # An end mark comes before each kept word that isn't linked to the word before it.
        place = np.arange(len(at)) + np.cumsum(~joined[at])
        text = np.zeros(len(at) + int((~joined[at]).sum()) + 1, np.int64)
        text[place] = symbols[at]
        origin = np.zeros(len(text), np.int64)
        origin[place] = at
        index = FMIndex(text, len(phrases.words))
        low, high = index.search(phrases.rows)
        times = high - low
        which = np.repeat(np.arange(len(low)), times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        first = origin[index.locate(rows)]
        np.add.at(covered, first, 1)
        np.add.at(covered, first + phrases.lengths[which], -1)
        docs = np.searchsorted(starts, first, side="right") - 1
        for doc, phrase in np.unique(np.column_stack([docs, which]), axis=0).tolist():
            items[doc] |= phrases.holders[phrase]
    return starts, np.cumsum(covered)[:-1] > 0, items


def cut_words(text: bytes, hit: np.ndarray) -> bytes:
    """Remove the runs of covered words, with what stands between them."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.r_[0, hit.astype(np.int8), 0]))
    rest, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        rest.append(text[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*rest, text[at:]])


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window: int = 10) -> DataFrame:
    """Count, for each document, the words that lie in benchmark phrases.

    Returns for each row: id, ``n_words``, ``n_hit`` and ``items``, the sorted ids of items with a
    phrase in the text. Case is ignored for A to Z, and only words count, not what divides them.
    Null and empty texts have no words. Repeated rows are searched each; other columns are ignored.
    """
    phrases = phrases_of(benchmark, window=window)
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SHARD_BYTES):
            starts, hit, items = search_shard(batch.column("text").to_pylist(), phrases)
            hits = np.diff(np.r_[0, np.cumsum(hit)][starts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(starts)), pa.array(hits),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string()))], ["id", "n_words", "n_hit", "items"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lean(run), f"id {kind}, n_words long, n_hit long, items array<string>").withColumnRenamed("id", id_col)


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; all columns and rows stay.

    A text without such a passage is left exactly as it is, null included.
    """
    phrases = phrases_of(benchmark, window=window)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col, SHARD_BYTES):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            starts, hit, _ = search_shard([t or b"" for t in texts], phrases)
            for row in np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit)][starts])):
                texts[row] = cut_words(texts[row], hit[starts[row]:starts[row + 1]])
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if i == at else c
                       for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(lean(run), docs.schema)
