from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from restate.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, size string, path int, depth string, node int"


def plain_trie(conversations: list[tuple[int | None, list[tuple[str, str]]]]) -> list[tuple]:
    """Every node with its members and all nodes below it, compared one by one."""
    nodes = {tuple(turns[:d]) for _, turns in conversations for d in range(len(turns) + 1)}
    members = {n: [(c, len(turns)) for c, turns in conversations if tuple(turns[:len(n)]) == n] for n in nodes}
    least = {n: min((c for c, _ in m if c is not None), default=None) for n, m in members.items()}
    inner = {n[:-1] for n in nodes if n}
    out = []
    for n in nodes:
        below = [x for x in nodes if x[:len(n)] == n]
        ends = ",".join(str(c) for c in sorted(c for c, size in members[n] if size == len(n) and c is not None))
        out.append((least[n], len(n), least[n[:-1]] if n else None, len(members[n]), sum(len(x) == len(n) + 1 for x in below),
                    sum(x not in inner for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns, pack", [(500_000, 50_000), (5, 2)])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns, pack):
    monkeypatch.setattr(pt, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(pt, "PACK_IDS", pack)
    # Made-up dialogues: few different turns, so that many openings are shared.
    made = random.Random(3)
    turns = {c: [(made.choice("ua"), made.choice(["", "x", "yes é", "no" * 40])) for _ in range(made.choice([1, 2, 3, 6]))]
             for c in range(150)}
    turns |= {c: [("u", "same")] for c in range(200, 260)} | {300: [("u", f"long {i}") for i in range(40)], 301: [("u", "long 0")]}
    rows = [(c, i if i else None, role if role != "a" or i else None, text or None) for c, t in turns.items() for i, (role, text) in enumerate(t)]
    turns = {c: [("" if role == "a" and not i else role, text) for i, (role, text) in enumerate(t)] for c, t in turns.items()}
    # Repeated rows are further turns; turns without a conversation stand alone.
    rows += [(400, 1, "u", "x"), (400, 1, "u", "x"), (None, 1, "u", "same"), (None, 1, "u", "same"), (None, 7, "u", "alone")]
    everyone = [*turns.items(), (400, [("u", "x")] * 2), (None, [("u", "same")]), (None, [("u", "same")]), (None, [("u", "alone")]), (500, [])]
    named = spark.createDataFrame([(500,), (3,), (500,), (None,)], "conv_id long")
    frame = spark.createDataFrame([(*r, "s", 1, "d", 2) for r in rows], SCHEMA).repartition(4)
    got = pt.prefix_trie(frame, named)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_trie(everyone)))


def test_empty_table(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_perfect_and_verified():
    digests = np.random.default_rng(0).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = pt.NodeTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000)) and (table.digests[table.slots(digests)] == digests).all()
    with pytest.raises(KeyError):
        table.slots(digests[:1] + np.uint64(1))
