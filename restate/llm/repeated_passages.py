"""Removing passages that earlier documents already have, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restate.llm.tables import lean, lean_group, pieces, written

BLOCK_BYTES = 1 << 21
# Text bytes for each group of anchors; sets how finely the comparison is divided.
GROUP_BYTES = 6 << 20
# Compression of the blocks' rows, which are stored once and shuffled once.
ROWS_LEVEL = 6
ANCHOR = 20
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
LAST = np.iinfo(np.int64).max
MEASURES = ("n_bytes", "n_removed", "n_spans", "kept_sha256")


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, which give the hash of any part at once."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        terms = self.sums[1:]
        np.add(text, np.uint64(1), out=terms)
        terms *= powers(BASE, len(text))
        np.cumsum(terms, out=terms)
        self.down = powers(UNBASE, len(text) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + BLOCK_BYTES // 2)
        made = np.full(size, base, np.uint64)
        made[0] = 1
        known = np.cumprod(made)
        if size <= 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ (values >> np.uint64(32))) * MIX


def segments(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the start positions of all ``length``-byte strings into segments with a common anchor.

    The anchor of a string is the place inside it whose next ``ANCHOR`` bytes have the least hash.
    Equal strings have equal anchors, wherever they stand. Returns each segment's first start, the
    number of starts and the anchor's place; strings never cross ``offsets``, the documents' bounds.
    """
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none
    hashes = PrefixHashes(text).of(slice(None, len(text) - ANCHOR + 1), slice(ANCHOR, None))
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - ANCHOR + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(place) + 1, np.int8)  # one more document that a string at this start would lie in
    lengths = np.diff(offsets)
    whole = lengths >= length
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - length + 1, -1)
    valid = np.cumsum(change[:-1], dtype=np.int8) > 0
    new = valid.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-1]
    new[offsets[:-1][whole]] = True
    starts = np.flatnonzero(new)
    upto = np.cumsum(valid)
    counts = np.diff(np.r_[upto[starts] - 1, upto[-1]])
    return starts, counts, place[starts]


def packed(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(np.ascontiguousarray(a).tobytes(), 3) for a in arrays]


def unpacked(blob: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), kind)


class Block:
    """Some documents of the corpus: their rows, joined texts, ids and segments."""

    SCHEMA = "block long, rows binary, n_bytes long, starts binary, counts binary, anchors binary"

    def __init__(self, rows: bytes, starts: bytes, counts: bytes, anchors: bytes, id_at: int, text_at: int):
        self.rows = pa.ipc.open_stream(rows).read_next_batch()
        self.text, self.offsets = joined_text(self.rows.column(text_at))
        self.ids = self.rows.column(id_at).cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        self.starts = np.cumsum(unpacked(starts, np.int32), dtype=np.int64)
        self.counts = unpacked(counts, np.uint8).astype(np.int64)
        self.anchors = self.starts + unpacked(anchors, np.uint8)
        self.docs = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.hashes = PrefixHashes(self.text)

    def anchor_hashes(self) -> np.ndarray:
        return self.hashes.of(self.anchors, self.anchors + ANCHOR)

    def segment_hashes(self, length: int) -> np.ndarray:
        return self.hashes.of(self.starts, self.starts + self.counts + length - 1) + self.counts.astype(np.uint64)


def joined_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and len(data) else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks_of(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """Pack the rows into blocks of about ``BLOCK_BYTES`` of text, with their segments."""
    text_at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for number, rows in enumerate(pieces(batches, text_col, BLOCK_BYTES)):
            text, offsets = joined_text(rows.column(text_at))
            starts, counts, anchors = segments(text, offsets, length)
            sink = pa.BufferOutputStream()
            packing = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=ROWS_LEVEL))
            with pa.ipc.new_stream(sink, rows.schema, options=packing) as out:
                out.write_batch(rows)
            arrays = packed(np.diff(starts, prepend=0).astype(np.int32), counts.astype(np.uint8),
                            (anchors - starts).astype(np.uint8))
            yield pa.RecordBatch.from_pylist([dict(zip(
                ("block", "rows", "n_bytes", "starts", "counts", "anchors"),
                (first + number, sink.getvalue().to_pybytes(), len(text), *arrays)))],
                pa.schema([("block", pa.int64()), ("rows", pa.binary()), ("n_bytes", pa.int64()),
                           ("starts", pa.binary()), ("counts", pa.binary()), ("anchors", pa.binary())]))

    return docs.mapInArrow(lean(run), Block.SCHEMA)


def group_numbers(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(groups)).astype(np.int64)


def by_group(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(numbers, kind="stable")
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(numbers[part[0]]), part


def table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)


def repeated_strings(texts: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte strings at ``starts`` so that equal ones stand together.

    Returns the order and where a string differs from the one before. Strings are ordered by hash,
    and neighbours with equal hashes are compared byte by byte; should any differ, the bytes
    themselves decide the order.
    """
    padded = np.r_[texts, np.zeros(8, np.uint8)]
    words = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(texts) + 1,), (1,))
    parts = [*range(0, length - 8, 8), length - 8]
    hashes = PrefixHashes(texts).of(starts, starts + length)
    order = np.argsort(hashes)
    differ = np.r_[True, np.diff(hashes[order]) != 0]
    same = np.flatnonzero(~differ)
    here, before = starts[order[same]], starts[order[same - 1]]
    if any((words[here + p] != words[before + p]).any() for p in parts):
        keys = [words[starts + p] for p in parts]
        order = np.lexsort(keys)
        differ = np.r_[True, np.any([np.diff(k[order]) != 0 for k in keys], axis=0)]
    return order, differ


def earliest_holders(texts: list[np.ndarray], counts: list[np.ndarray], first_ids: list[np.ndarray],
                     spreads: list[np.ndarray], length: int) -> tuple[np.ndarray, ...]:
    """For runs of starts in segments, the smallest id whose document has the strings there.

    A segment comes with the smallest id of its holders in a block and how far their ids spread.
    Returns segment number, first start, end and id, only where some holder of the segment has a
    larger id.
    """
    text, count = np.concatenate(texts), np.concatenate(counts).astype(np.int64)
    first = np.concatenate(first_ids)
    last = first + np.concatenate(spreads)
    sizes = count + length - 1
    base = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    order, differ = repeated_strings(text, base[segment] + within, length)
    least = np.minimum.reduceat(first[segment[order]], np.flatnonzero(differ))
    holder = np.empty(len(order), np.int64)
    holder[order] = least[np.cumsum(differ) - 1]
    later = holder < last[segment]
    goes_on = later[:-1] & (segment[1:] == segment[:-1]) & (holder[1:] == holder[:-1])
    begins = later & ~np.r_[False, goes_on]
    ends = later & np.r_[begins[1:] | ~later[1:], True]
    at, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return segment[at], within[at], within[end] + 1, holder[at]


LOW = 5  # bytes of an anchor's hash that are sent; its group holds the rest


def low_bytes(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW]).tobytes()


def from_low_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // LOW, 8), np.uint8)
    wide[:, :LOW] = np.frombuffer(data, np.uint8).reshape(-1, LOW)
    return wide.view("<u8").ravel()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte out of the texts that an earlier document's ``length`` bytes cover.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
    smaller id. Whole UTF-8 texts are compared as they come in, and matches never cross documents.

    Returns all columns of ``docs``, with the text that is left, and ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs that were cut out) and ``kept_sha256`` of the bytes left; input columns of
    these names are replaced. Bytes of a character that was cut in two are left out of the text, not
    of the digest. The id is an integer; rows with one id never remove each other's text, and a
    null id comes after all others. A null text is empty and stays null.

    How it works. The starts of all strings are cut into segments with a common anchor, a place
    that depends on the string alone. Blocks of documents exchange the anchors' hashes first. Only
    segments whose anchor another document has too send their text, once for each block, to be sorted
    with the others of that anchor. So a passage that very many documents share meets itself once for
    each block, not for each document. Back come the smallest ids that hold each string.
    """
    if length <= ANCHOR or length - ANCHOR > 250:
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 250} bytes")
    docs = docs.drop(*MEASURES)
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    blocks = written(blocks_of(docs, text_col, length), "repeats")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    groups = -(-total // GROUP_BYTES) or 1

    def block_of(row: dict) -> Block:
        return Block(row["rows"], row["starts"], row["counts"], row["anchors"], id_at, text_at)

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = block_of(row)
                hashes = block.anchor_hashes()
                order = np.argsort(hashes, kind="stable")
                hashes, holder = hashes[order], block.docs[order]
                first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
                if not len(first):
                    continue
                several = holder[first] != holder[np.r_[first[1:], len(holder)] - 1]
                hashes = hashes[first]
                rows = [(group, row["block"], low_bytes(hashes[part]), np.packbits(several[part]).tobytes())
                        for group, part in by_group(group_numbers(hashes, groups))]
                yield from table(rows, ["part", "block", "hashes", "several"],
                                 [pa.int64(), pa.int64(), pa.binary(), pa.binary()]).to_batches()

    def find_shared(messages: pa.Table) -> pa.Table:
        lists = [from_low_bytes(h) for h in messages["hashes"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(h)).astype(bool)
                   for s, h in zip(messages["several"].to_pylist(), lists)]
        hashes, shared = np.concatenate(lists), np.concatenate(several)
        order = np.argsort(hashes, kind="stable")
        first = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        starts = np.flatnonzero(first)
        known = (np.diff(np.r_[starts, len(order)]) > 1) | np.logical_or.reduceat(shared[order], starts)
        shared[order] = known[np.cumsum(first) - 1]
        ends = np.cumsum([len(h) for h in lists])[:-1]
        rows = [(part, block, low_bytes(h[s])) for part, block, h, s in zip(
            messages["part"].to_pylist(), messages["block"].to_pylist(), lists, np.split(shared, ends)) if s.any()]
        return table(rows, ["part", "block", "hashes"], [pa.int64(), pa.int64(), pa.binary()])

    def send_segments(left: pa.Table, right: pa.Table) -> pa.Table:
        names, kinds = ["part", "block", "texts", "counts", "first", "spread"], [pa.int64()] * 2 + [pa.binary()] * 4
        if not right.num_rows:
            return table([], names, kinds)
        row = left.to_pylist()[0]
        block = block_of(row)
        hashes = block.anchor_hashes()
        numbers = group_numbers(hashes, groups)
        low = hashes & np.uint64((1 << 8 * LOW) - 1)
        rows = []
        wanted = dict(zip(right["part"].to_pylist(), right["hashes"].to_pylist()))
        own = block.segment_hashes(length)
        for group, part in by_group(numbers):
            if group not in wanted:
                continue
            part = part[np.isin(low[part], from_low_bytes(wanted[group]))]
            order = part[np.lexsort((block.ids[block.docs[part]], own[part]))]
            first = np.flatnonzero(np.r_[True, own[order][1:] != own[order][:-1]])
            ids = block.ids[block.docs[order]]
            some = order[first]
            sizes = block.counts[some] + length - 1
            take = np.repeat(block.starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            rows.append((group, row["block"], *packed(
                block.text[take], block.counts[some].astype(np.uint8), ids[first],
                ids[np.r_[first[1:], len(ids)] - 1] - ids[first])))
        return table(rows, names, kinds)

    def find_holders(messages: pa.Table) -> pa.Table:
        fields = [[unpacked(b, kind) for b in messages[name].to_pylist()] for name, kind in
                  (("texts", np.uint8), ("counts", np.uint8), ("first", np.int64), ("spread", np.int64))]
        segment, begin, end, holder = earliest_holders(*fields, length)
        text, count = np.concatenate(fields[0]), np.concatenate(fields[1]).astype(np.int64)
        ends = np.cumsum(count + length - 1)
        hashes = PrefixHashes(text).of(ends - count - length + 1, ends) + count.astype(np.uint64)
        cuts = np.searchsorted(segment, np.cumsum([0, *map(len, fields[1])]))
        rows = [(block, *packed(hashes[segment[a:b]], begin[a:b].astype(np.uint8), end[a:b].astype(np.uint8), holder[a:b]))
                for block, a, b in zip(messages["block"].to_pylist(), cuts, cuts[1:]) if b > a]
        return table(rows, ["block", "hashes", "begin", "end", "holder"], [pa.int64()] + [pa.binary()] * 4)

    def cut_out(left: pa.Table, right: pa.Table) -> pa.Table:
        block = block_of(left.to_pylist()[0])
        change = np.zeros(len(block.text) + 1, np.int32)
        if right.num_rows:
            hashes, begin, end, holder = (np.concatenate([unpacked(b, kind) for b in right[name].to_pylist()]) for name, kind in (
                ("hashes", np.uint64), ("begin", np.uint8), ("end", np.uint8), ("holder", np.int64)))
            own = block.segment_hashes(length)
            order = np.argsort(own, kind="stable")
            low, high = np.searchsorted(own[order], hashes), np.searchsorted(own[order], hashes, "right")
            times = high - low
            run = np.repeat(np.arange(len(hashes)), times)
            segment = order[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[run]]
            later = holder[run] < block.ids[block.docs[segment]]
            run, segment = run[later], segment[later]
            np.add.at(change, block.starts[segment] + begin[run], 1)
            np.add.at(change, block.starts[segment] + end[run] + length - 1, -1)
        return without(block, np.cumsum(change[:-1]) > 0, text_at)

    sent = blocks.mapInArrow(lean(send_anchors), "part long, block long, hashes binary, several binary")
    shared = sent.groupBy("part").applyInArrow(lean_group(find_shared), "part long, block long, hashes binary")
    texts = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        lean_group(send_segments), "part long, block long, texts binary, counts binary, first binary, spread binary")
    holders = texts.groupBy("part").applyInArrow(
        lean_group(find_holders), "block long, hashes binary, begin binary, end binary, holder binary")
    measures = [T.StructField(n, T.LongType()) for n in MEASURES[:3]] + [T.StructField(MEASURES[3], T.StringType())]
    return blocks.groupBy("block").cogroup(holders.groupBy("block")).applyInArrow(
        lean_group(cut_out), T.StructType([*docs.schema.fields, *measures]))


def without(block: Block, removed: np.ndarray, text_at: int) -> pa.Table:
    """The block's rows without the removed bytes, and what was removed."""
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    first = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[first] = removed[first]
    count, spans = (np.diff(np.r_[0, np.cumsum(x)][block.offsets]) for x in (removed, begins))
    texts, digests = block.rows.column(text_at).to_pylist(), []
    for row, (a, b) in enumerate(zip(block.offsets, block.offsets[1:])):
        kept = (block.text[a:b] if not count[row] else block.text[a:b][~removed[a:b]]).tobytes()
        digests.append(hashlib.sha256(kept).hexdigest())
        if count[row]:
            texts[row] = kept.decode("utf-8", "ignore")
    columns = [pa.array(texts, pa.string()) if i == text_at else c for i, c in enumerate(block.rows.columns)]
    return pa.table([*columns, pa.array(np.diff(block.offsets)), pa.array(count), pa.array(spans), pa.array(digests)],
                    [*block.rows.schema.names, *MEASURES])
