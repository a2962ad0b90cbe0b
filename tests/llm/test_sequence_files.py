from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from restate.llm import sequence_files as sf
from restate.session import run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


AWKWARD = ["a  b\n\n c\t\td", " x", "x ", "it's  they'll go 　 no", "é è\u0085 é", "<|endoftext|> a<|endoftext|>", "\n", "été la  ",
           "1 2  3", "a" * 90 + " " + "b" * 90, "\x00 \x7f !", "🙂 🙂🙂 ", "…  — x",
           "a.b,c..d é.×.÷,ß,1.5 x,. 's.it's,"]


def test_words_give_the_ids_of_whole_texts(tokenizer, odd_rows):
    encoder = sf.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made = np.random.default_rng(0)
    signs = list("ab1 .\n\t'sé ") + [" "] * 6
    texts = AWKWARD + [r[1] or "" for r in odd_rows] + ["".join(made.choice(signs, 40)) for _ in range(400)]
    data = [t.encode() for t in texts]
    ids, before = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]))
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, before)[:-1]] == want


@pytest.mark.parametrize("length, window", [(2048, 4 << 20), (7, 1000)])
def test_files_hold_every_document_in_order(spark, tokenizer, odd_documents, odd_rows, monkeypatch, length, window):
    monkeypatch.setattr(sf, "WINDOW_BYTES", window)
    files = sf.write_sequences(odd_documents, run_dir(spark, "test_sequences"), length=length)
    want = {}
    for i, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.setdefault(i, []).append((len(ids), zlib.crc32(ids)))
    start = 0
    got = sorted(sf.read_documents(files).collect(), key=lambda r: r.start)
    for r in got:
        assert r.start == start
        want[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        start += r.n_tokens
    assert not any(want.values())
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i))


def test_sequences_are_views_of_one_length(spark, tokenizer, odd_documents, odd_rows):
    found = sf.write_sequences(odd_documents.where("doc_id = 9"), run_dir(spark, "test_sequences"), length=16).first()
    file = sf.SequenceFile(found.path)
    want = [*tokenizer.encode(odd_rows[9][1], add_special_tokens=False).ids, 0]
    assert len(file) == found.sequences == -(-len(want) // 16) > sf.BATCH_ROWS
    for i in (0, 300, len(file) - 1):
        ids, mask = file[i]
        part = want[16 * i:16 * i + 16]
        assert ids.tolist() == part + [0] * (16 - len(part)) and not ids.flags.owndata
        assert mask.to_pylist() == [True] * len(part) + [False] * (16 - len(part))


def test_empty_table(spark, no_documents):
    files = sf.write_sequences(no_documents, run_dir(spark, "test_sequences"))
    assert files.count() == 0 and sf.read_documents(files).collect() == []
