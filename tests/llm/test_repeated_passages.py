from __future__ import annotations

import hashlib

import pytest

from restate.llm import repeated_passages as rp
from tests.llm.conftest import prose


def plain_removal(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, float] = {}
    for doc, text in texts:
        for at in range(len(text) - length + 1):
            first[text[at:at + length]] = min(doc, first.get(text[at:at + length], doc))
    out = []
    for (doc, _), (place, text) in zip(rows, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < place:
                gone[at:at + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length, block, group", [(50, 1 << 21, 6 << 20), (50, 3000, 20_000), (33, 500, 5000)])
def test_removal_equals_brute_force(odd_documents, odd_rows, monkeypatch, length, block, group):
    monkeypatch.setattr(rp, "BLOCK_BYTES", block)
    monkeypatch.setattr(rp, "GROUP_BYTES", group)
    left = rp.remove_repeats(odd_documents, length=length)
    assert left.columns == [c for c in odd_documents.columns if c != "n_bytes"] + list(rp.MEASURES)
    got = [tuple(r) for r in left.select("doc_id", *rp.MEASURES).collect()]
    assert sorted(got, key=repr) == sorted(plain_removal([r[:2] for r in odd_rows], length), key=repr)


def test_text_left_and_untouched_columns(spark):
    shared = prose(7, 30)
    rows = [(3, "x" + shared + "end"), (1, shared), (2, None)]
    got = {r.doc_id: r for r in rp.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].text, got[2].text, got[3].text) == (shared, None, "xend")


def test_equal_hashes_are_told_apart(monkeypatch):
    import numpy as np
    monkeypatch.setattr(rp.PrefixHashes, "of", lambda self, a, b: np.zeros(len(a), np.uint64))
    text = np.frombuffer(b"abcdefghijabcdefghijabcdefghiX", np.uint8)
    order, differ = rp.repeated_strings(text, np.array([0, 10, 20]), 10)
    assert differ.sum() == 2 and set(order[:2]) | set(order[1:]) == {0, 1, 2}


def test_empty_table(no_documents):
    assert rp.remove_repeats(no_documents).collect() == []
