from __future__ import annotations

import numpy as np
import pytest
import xxhash

from restate.llm import bit_slices, near_duplicates as nd
from restate.llm.components import connected_components


def plain_fingerprint(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, prints, radius):
    labels = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                low = min((x for x in (labels[i], labels[j]) if x is not None), default=None)
                if (a ^ b).bit_count() <= radius and (labels[i] != low or labels[j] != low):
                    labels[i] = labels[j] = low
                    changed = True
    return labels


@pytest.mark.parametrize("bucket_rows", [16_384, 5])
def test_groups_equal_brute_force(odd_documents, odd_rows, monkeypatch, bucket_rows):
    monkeypatch.setattr(nd, "BUCKET_ROWS", bucket_rows)
    got = nd.near_duplicates(odd_documents, shingle_words=4, radius=4).collect()
    prints = [plain_fingerprint(r[1], 4) for r in odd_rows]
    want = zip([r[0] for r in odd_rows], (f"{p:016x}" for p in prints), reachable([r[0] for r in odd_rows], prints, 4))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(no_documents):
    assert nd.near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_slices_equal_pairwise_distances(radius):
    made = np.random.default_rng(radius)
    values = made.integers(0, 1 << 63, 20, dtype=np.uint64)[made.integers(0, 20, 400)]
    for _ in range(4):
        values = values ^ (np.uint64(1) << made.integers(0, 64, 400).astype(np.uint64))
    close = np.bitwise_count(values[:, None] ^ values[None]) <= radius
    left, right = np.nonzero(np.triu(close, 1))
    assert (bit_slices.clusters(values, radius) == bit_slices.merged_labels(400, left, right)).all()
    runs = np.sort(made.integers(0, 25, 400))
    got = bit_slices.neighbours_in_runs(values, runs, radius)
    want = np.nonzero(np.triu(close & (runs[:, None] == runs[None]), 1))
    assert set(zip(*map(np.ndarray.tolist, got))) == set(zip(*map(np.ndarray.tolist, want)))


def test_every_close_pair_shares_a_mask():
    made = np.random.default_rng(0)
    for _ in range(500):
        change = sum(1 << int(b) for b in made.choice(64, 4, replace=False))
        assert any(change & m == 0 for m in nd.bucket_masks(4))


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 230)] + [(7, 7), (8, None), (210, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in (5, 300, *range(200, 230))}}
