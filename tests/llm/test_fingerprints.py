from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from restate.llm.fingerprints import compare_with_neighbours, find_within, simhash


@pytest.mark.parametrize("ranges", [1, 4, 40])
def test_edited_texts_equal_plain_python(odd_documents, odd_rows, ranges):
    rows = sorted(((i, t or "") for i, t, *_ in odd_rows), key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    want = []
    for at, (doc, text) in enumerate(rows):
        after, half = rows[(at + 1) % len(rows)][1], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = compare_with_neighbours(odd_documents, ranges=ranges).collect()
    assert sorted(repr(tuple(r)[:3]) for r in got) == sorted(map(repr, want))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert len({r.fingerprint for r in got if r.doc_id in (0, 1)}) == 1


def test_empty_table(no_documents):
    assert compare_with_neighbours(no_documents).collect() == []


def test_simhash_equals_signed_votes(spark, odd_rows):
    texts = [(i, r[1]) for i, r in enumerate(odd_rows)]
    table = spark.createDataFrame(texts, "n int, text string")
    words = (table.select("n", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("w")).where("w <> ''")
             .select("n", F.xxhash64("w").alias("h"), F.length("w").alias("size")).collect())
    votes = np.zeros((len(texts), 64), np.int64)
    for n, h, size in words:
        votes[n] += np.array([1 if h >> b & 1 else -1 for b in range(64)]) * min(15, max(1, 4 * (size - 3)))
    want = {n: sum(1 << b for b in range(64) if v[b] > 0) for n, v in enumerate(votes)}
    assert {r.n: r.fingerprint % (1 << 64) for r in simhash(table, ["n"], "text").collect()} == want


@pytest.mark.parametrize("radius, blocks", [(0, None), (3, None), (3, 4), (5, None)])
def test_search_finds_all_within_radius(spark, radius, blocks):
    made = np.random.default_rng(radius)
    base = made.integers(-(1 << 63), (1 << 63) - 1, 6)
    values = [int(b) for b in base] + [int(b) ^ int(sum(1 << int(k) for k in made.choice(62, n, replace=False)))
                                       for b in base for n in range(1, 8)]
    prints = spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint long")
    got = {tuple(r) for r in find_within(prints.limit(6), prints, radius, blocks).collect()}
    assert got == {(a, b, d) for a in values[:6] for b in values if (d := ((a ^ b) % (1 << 64)).bit_count()) <= radius}
