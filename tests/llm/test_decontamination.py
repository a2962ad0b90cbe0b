from __future__ import annotations

import random
import re

import numpy as np
import pytest

from restate.llm import decontamination as dc
from restate.llm.fm_index import FMIndex

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, window):
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[at:at + window]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = plain_words(text), set(), set()
        for at in range(len(words)):
            for size in range(1, window + 1):
                if at + size <= len(words) and (holders := phrases.get(tuple(words[at:at + size]))):
                    hit |= set(range(at, at + size))
                    found |= holders
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_every_occurrence(seed):
    made = np.random.default_rng(seed)
    symbols = made.integers(0, 2 + seed, 30 * 3 ** seed)
    index = FMIndex(symbols, 1 + seed, sample=4)
    phrases = np.zeros((60, 5), np.int64)
    for row in phrases:
        size = made.integers(1, 6)
        row[5 - size:] = made.integers(1, 2 + seed, size)
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = phrase[phrase > 0]
        places = [i for i in range(len(symbols) - len(wanted) + 1) if (symbols[i:i + len(wanted)] == wanted).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


def test_search_equals_brute_force():
    made = random.Random(1)
    pieces = "a b c d é A,B.c-d 1".split()
    for _ in range(150):
        texts = [" ".join(made.choices(pieces, k=made.randint(0, 40))) for _ in range(made.randint(0, 6))]
        items = [(str(i), " ".join(made.choices(pieces, k=made.randint(0, 9)))) for i in range(made.randint(0, 5))]
        phrases = dc.Phrases(4)
        for item, text in items:
            phrases.add(item, text.encode())
        phrases.compile()
        starts, hit, found = dc.search_shard([t.encode() for t in texts], phrases)
        hits = np.diff(np.r_[0, np.cumsum(hit)][starts])
        got = [(int(n), int(h), sorted(f)) for n, h, f in zip(np.diff(starts), hits, found)]
        assert got == plain_search(texts, items, 4)


def test_odd_documents(spark, odd_documents, odd_rows, no_documents):
    passage = " ".join(odd_rows[3][1].split()[20:45])
    items = [("7", passage), ("7", "word"), (None, odd_rows[0][1]), ("8", None), ("9", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = dc.find_benchmark_words(odd_documents, benchmark).collect()
    want = plain_search([r[1] for r in odd_rows], [i for i in items if i[0]], 10)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((r[0], *w)) for r, w in zip(odd_rows, want))
    assert dc.find_benchmark_words(no_documents, benchmark).collect() == []
    assert sum(r.n_hit for r in dc.find_benchmark_words(odd_documents, benchmark.limit(0)).collect()) == 0


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.upper()}!  After."), (2, "clean  text"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.doc_id: r.text for r in dc.remove_benchmark_words(docs, benchmark).collect()} == {
        1: "Before, !  After.", 2: "clean  text", 3: None}
