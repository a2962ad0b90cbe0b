"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of first turns. Conversations are sorted by their turns' digests, so each subtree is
one stretch of them, and a shard holds a stretch. All nodes but those on a shard's two edges are complete
in it. The edges of all shards, a few nodes for each, are joined to one small trie at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.tables import lean, written
from restate.operators.joins import join_small

# Turns of different conversations that a task holds at once.
SHARD_TURNS = 500_000
# Text of ids that is hashed in one go.
PACK_IDS = 50_000
ROOT = bytes(16)
NO_ID = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256().hexdigest()

NODES = ("open boolean, node binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string")
COUNTED = ["n_children", "n_leaves", "saved_tokens"]


class NodeTable:
    """A minimal perfect hash of digests: each has a slot of its own, without gaps.

    On each level, digests that are alone in their place of a table stay, and the others go on to the next.
    A lookup compares the digest that holds a slot, so another one is never taken for it.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` has a row of two 64-bit integers for each different digest."""
        self.levels: list[np.ndarray] = []
        placed, left = [], digests
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left))[place] == 1
            slots = np.full(2 * len(left), -1, np.int64)
            slots[place[alone]] = np.arange(alone.sum()) + sum(map(len, placed))
            self.levels.append(slots)
            placed.append(left[alone])
            left = left[~alone]
        self.digests = np.concatenate([digests[:0], *placed])

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(digests[left], level, len(slots))]
            own = (slot >= 0) & (self.digests[slot] == digests[left]).all(axis=1)
            found[left[own]] = slot[own]
            left = left[~own]
        if len(left):
            raise KeyError(f"{len(left)} digests are not in the table")
        return found


def as_numbers(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def count_nodes(digests: np.ndarray, parents: np.ndarray, rows: dict[str, np.ndarray], open_: np.ndarray) -> dict[str, np.ndarray]:
    """Merge rows by digest and add up each subtree, from the deepest nodes to the root.

    ``parents`` has the number of each row's parent row, -1 for the root. ``rows`` has the columns of
    ``NODES``: depth, size, members and smallest id of each row, and what is known of its subtree
    already. Where a row is ``open_``, its node is not complete here: it neither counts nor adds to its parent.
    """
    table = NodeTable(np.unique(digests, axis=0))
    slot, size = table.slots(digests), len(table.digests)
    nodes = {c: np.zeros(size, np.int64) for c in ("depth", "size", "n_convs", *COUNTED)}
    for c in ("depth", "size"):
        nodes[c][slot] = rows[c]
    for c in ("n_convs", *(c for c in COUNTED if c in rows)):
        np.add.at(nodes[c], slot, rows[c])
    nodes["conv_id"] = np.full(size, NO_ID)
    np.minimum.at(nodes["conv_id"], slot, rows["conv_id"])
    nodes["open"] = np.zeros(size, bool)
    nodes["open"][slot[open_]] = True
    nodes["parent"] = np.full(size, -1, np.int64)
    inner = parents >= 0
    nodes["parent"][slot[inner]] = slot[parents[inner]]
    nodes["digests"], nodes["slot"] = table.digests, slot

    whole, parent = ~nodes["open"], nodes["parent"]
    np.add.at(nodes["n_children"], parent[whole & (parent >= 0)], 1)
    nodes["n_leaves"] += whole & (nodes["n_children"] == 0)
    nodes["saved_tokens"] += whole * (nodes["n_convs"] - 1) * nodes["size"]
    order = np.argsort(-nodes["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(nodes["depth"][order])) + 1):
        level = level[whole[level] & (parent[level] >= 0)]
        for c in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[c], parent[level], nodes[c][level])
    return nodes


def node_rows(nodes: dict[str, np.ndarray], ends: pa.Array) -> pa.RecordBatch:
    def binary(digests: np.ndarray, null: np.ndarray) -> pa.Array:
        return pa.array(np.ascontiguousarray(digests).view("V16").ravel().tolist(), pa.binary(), mask=null) if len(digests) else pa.array([], pa.binary())

    parent = nodes["parent"]
    above = nodes["conv_id"][parent]
    return pa.RecordBatch.from_arrays([
        pa.array(nodes["open"]), binary(nodes["digests"], np.zeros(len(parent), bool)),
        binary(nodes["digests"][parent], (parent < 0) | ~nodes["open"][parent] & ~nodes["open"]),
        pa.array(nodes["depth"]), pa.array(nodes["size"]), pa.array(nodes["conv_id"], mask=nodes["conv_id"] == NO_ID),
        pa.array(above, mask=(parent < 0) | (above == NO_ID)), *(pa.array(nodes[c]) for c in ("n_convs", *COUNTED)), ends],
        [c.split()[0] for c in NODES.split(", ")])


def shard_nodes(paths: pa.Table) -> pa.RecordBatch:
    """The nodes of a stretch of sorted conversations, those on its edges open."""
    made = []
    for steps in paths["steps"].to_pylist():
        digest = ROOT
        made.append(digest)
        for step in steps:
            digest = hashlib.md5(digest + step).digest()
            made.append(digest)
    turns = pc.list_value_length(paths["steps"]).to_numpy()
    first = np.cumsum(turns + 1) - turns - 1
    path = np.repeat(np.arange(len(turns)), turns + 1)
    depth = np.arange(len(path)) - first[path]
    size = np.zeros(len(path), np.int64)
    size[depth > 0] = pc.list_flatten(paths["sizes"]).to_numpy()
    counted = {"depth": depth, "size": size, "n_convs": paths["members"].to_numpy()[path],
               "conv_id": paths["conv_id"].fill_null(NO_ID).to_numpy()[path]}
    nodes = count_nodes(as_numbers(b"".join(made)), np.where(depth > 0, np.arange(len(path)) - 1, -1), counted,
                        (path == 0) | (path == len(turns) - 1))
    last = np.full(len(nodes["depth"]), -1, np.int64)
    last[nodes["slot"][first + turns]] = np.arange(len(turns))
    return node_rows(nodes, paths["ends"].combine_chunks().take(pa.array(last, mask=last < 0)))


def edge_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes on the edges of all shards, merged and complete."""
    digests = as_numbers(b"".join(rows["node"].to_pylist()))
    number = {node: i for i, node in enumerate(rows["node"].to_pylist())}
    parents = np.array([-1 if p is None else number[p] for p in rows["parent"].to_pylist()])
    counted = {c: rows[c].to_numpy() for c in ("depth", "size", "n_convs", *COUNTED)}
    counted["conv_id"] = rows["conv_id"].fill_null(NO_ID).to_numpy()
    nodes = count_nodes(digests, parents, counted, np.zeros(len(digests), bool))
    known = rows["ends"].is_valid().to_numpy()
    holder = np.full(len(nodes["depth"]), -1, np.int64)
    holder[nodes["slot"][known]] = np.flatnonzero(known)
    return node_rows(nodes, rows["ends"].combine_chunks().take(pa.array(holder, mask=holder < 0)))


def hashed_members(members: DataFrame) -> DataFrame:
    """``path, ends``: SHA-256 of the ids of each path's conversations, ascending and joined by commas.

    Ids are sorted and written out in parallel; one task then only hashes a path's text, piece by piece.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, PACK_IDS) for i in range(0, batch.num_rows, PACK_IDS)):
                path = part.column("path").dictionary_encode().indices.to_numpy()
                starts = np.append(np.flatnonzero(np.diff(path, prepend=-1)), len(path))
                ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), part.column("conv_id").cast(pa.string()))
                heads = part.take(pa.array(starts[:-1]))
                yield pa.RecordBatch.from_arrays([*heads.columns, pc.binary_join(ids, ",")], ["path", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, hashed = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if now != path:
                    done += [(path, hashed.hexdigest())] * (path is not None)
                    path, hashed = now, hashlib.sha256(ids.encode())
                else:
                    hashed.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path", "ends"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([hashed.hexdigest()])], ["path", "ends"])

    packed = (members.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(lean(pack), "path string, conv_id long, ids string"))
    return packed.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(lean(digest), "path string, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every different sequence of first turns, with its conversations and its subtree.

    ``turns`` has a row for each turn; ids are integers. ``conversations`` may name further conversations,
    which have no turns. Two turns are alike if role and text are; a null role or text is empty. Turns are in
    order of number, those without one first; turns of one number, repeated rows too, follow each other in a
    fixed order. A turn without a conversation id is a conversation by itself, which counts but isn't named.

    Returns ``conv_id`` (the smallest member's), ``depth`` (0 for the root, which all start with),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (characters that needn't be read again if members share what they have
    in common, summed over the subtree) and ``ends_sha256``, the SHA-256 of the ids of all members that end at
    the node, ascending and joined by commas. Without conversations there are no nodes.

    Texts are only read to take their digest and length. Of one conversation, 20 bytes for each turn
    must fit in a task.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    step = F.struct(F.col(turn_col).alias("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("step"),
                    F.length(text).alias("size"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), step.alias("at"))
    named = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("path"))
    paths = named.unionByName(rows.where(F.col("conv_id").isNull()).select("conv_id", F.array("at").alias("path")))
    if conversations is not None:
        others = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct()
        paths = paths.unionByName(others.join(named.select("conv_id"), "conv_id", "left_anti")
                                  .withColumn("path", F.array().cast(named.schema["path"].dataType)))
    steps = F.col("path.step")
    paths = written(paths.select("conv_id", steps.alias("steps"), F.col("path.size").alias("sizes"),
                                 F.md5(F.array_join(F.transform(steps, F.hex), "")).alias("path")), "conversation-paths")
    ends = hashed_members(paths.where(F.col("conv_id").isNotNull()).select("path", "conv_id"))
    different = (paths.groupBy("path", "steps", "sizes").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
                 .join(ends, "path", "left").select("steps", "sizes", "members", "conv_id", "ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns_held = [], 0
        for batch in batches:
            held.append(batch)
            turns_held += batch.num_rows + len(batch.column("steps").flatten())
            if turns_held > SHARD_TURNS:
                yield shard_nodes(pa.Table.from_batches(held))
                held, turns_held = [], 0
        if sum(b.num_rows for b in held):
            yield shard_nodes(pa.Table.from_batches(held))

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield edge_nodes(pa.Table.from_batches(held))

    nodes = written(different.repartitionByRange("steps").sortWithinPartitions("steps").mapInArrow(lean(run), NODES), "trie-nodes")
    edges = written(nodes.where("open").repartition(1).mapInArrow(lean(join_edges), NODES), "trie-edges")
    above = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (nodes.where("not open and parent is null")
             .unionByName(join_small(nodes.where("not open and parent is not null").drop("parent_conv_id"), above, "parent")
                          .withColumnRenamed("above", "parent_conv_id")))
    return inner.unionByName(edges).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *COUNTED, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
