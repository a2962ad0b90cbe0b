from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from restate.llm import ranked_search as rs

# Columns of the last names are also used inside.
ITEMS = "item_id long, text string, score int, shard int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    """Every document scored for every query."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for i, c in held:
            m = 100 - 90 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            if score:
                scored.append((-score, i is not None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("shard, bundle, round_bytes, top", [(8192, 256, 1 << 25, 10), (3, 2, 1 << 25, 3), (4, 3, 4000, 2)])
def test_ranking_equals_brute_force(spark, odd_documents, odd_rows, monkeypatch, shard, bundle, round_bytes, top):
    monkeypatch.setattr(rs, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(rs, "BUNDLE_QUERIES", bundle)
    monkeypatch.setattr(rs, "ROUND_BYTES", round_bytes)
    queries = [(1, odd_rows[0][1]), (2, "WORD"), (3, odd_rows[3][1] + " tail"), (4, None), (5, "?!"), (6, "absentword"),
               (None, "日本語"), (7, odd_rows[9][1][:9000]), (7, "word word"), (8, "ÀÉ é"), (8, "ÀÉ é")]
    got = rs.rank_documents(odd_documents, spark.createDataFrame([(*q, 1, 2) for q in queries], ITEMS), top=top)
    want = plain_ranking([(r[0], r[1]) for r in odd_rows], queries, top)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rs.rank_documents(no_documents, items).collect() == []
    assert rs.rank_documents(odd_documents, items.limit(0)).collect() == []
