"""Quality scores, token counts, page text, chat text and licences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from restate.llm import chat
from restate.llm.licenses import scan_licenses
from restate.llm.page_text import blocks_of_page, extract_main_text
from restate.llm.quality import fit_quality, keep_good, score_quality
from restate.llm.token_counts import count_tokens, transducer
from tests.llm.conftest import SCHEMA, prose


def test_quality_tells_held_out_texts_apart(spark, odd_documents, no_documents):
    texts = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split())) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]) > 0.98
    odd = score_quality(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert keep_good(odd_documents, model).columns == odd_documents.columns
    assert score_quality(no_documents, model).collect() == []
    untrained = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}


def test_token_counts_equal_the_library(odd_documents, odd_rows, no_documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = count_tokens(odd_documents, file).collect()
    want = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in odd_rows]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:3]) for r in got)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got) and any(r.over_limit for r in got)
    assert count_tokens(no_documents, file).collect() == []
    made = random.Random(2)
    parts = ["the", "ing", "<s>", "\n", " ", "  ", "▁", "é", "日", "0", "\t", "----", "http", "://", "😀", "ation", "e", "\xa0", "<0x41>"]
    texts = ["".join(made.choices(parts, k=made.randint(0, 150))) for _ in range(800)] + ["-" * 777, " " * 99]
    assert transducer(file).count(texts).tolist() == [len(x) for x in library.encode(texts)]


def merged(text, score):
    """Plain byte-pair merging: the best pair of neighbours first, the first of equals."""
    parts = list(text)
    while pairs := [(-score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_tokens_stay_apart_as_in_plain_merging():
    machine = transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = random.Random(5)
    pieces = sorted(machine.score)
    parts = [p for p in pieces if len(p) < 4]
    pairs = [(made.choice(pieces), made.choice(pieces)) for _ in range(20_000)]
    pairs += [(p[:i], p[i:]) for p in pieces for i in (1, len(p) // 2) if p[:i] in machine.score and p[i:] in machine.score]
    pairs += [(made.choice(parts), made.choice(parts)) for _ in range(20_000)] + [("", p) for p in pieces] + [("☃", "the")]
    wrong = [(a, b) for a, b in pairs if machine.can_follow(a, b) != (merged(a + b, machine.score) == [p for p in (a, b) if p])]
    assert wrong == [] and not all(machine.can_follow(a, b) for a, b in pairs)


# A made-up page with everything around an article that a site may have.
PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var a = "</p>";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie notice">We use cookies</div><div id="sidebar">side</div>
<div class="content"><!-- <p>gone</p> --><h2>Title %d</h2><p>First&nbsp;&amp; <b>bold</b>er<br>line %s<p title=it's>a < b
<ul><li>point</ul><form><input>Search</form><div class="comments"><p>I disagree</p></div></div>
<div class="ad">Buy</div><footer>&copy; site</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(i, f"https://a.example/{i}", PAGE % (i, prose(i, 50))) for i in range(6)]
    pages += [(6, None, PAGE % (6, "x")), (7, "odd", None), (8, "https://b.example", ""), (9, "https://a.example/9", "plain <i>te</i>xt <p"),
              (0, "https://a.example/0", PAGE % (0, prose(0, 50)))]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert got.count() == len(pages) and texts[7] == texts[8] == "" and texts[9] == "plain text"
    for i in range(6):
        assert texts[i] == f"Title {i}\n\nFirst & bolder line {prose(i, 50)}\n\na < b\n\npoint"
    assert texts[6].startswith("Title 6\n\n")
    assert all(r.n_chars == len(r.text) for r in got.collect())
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_unclosed_markup_is_read_to_the_end():
    assert [b[1] for b in blocks_of_page("<p>a<!-- never closed <p>b")] == ["a"]
    assert [b[1] for b in blocks_of_page("a<script>b")] == ["a"]


def test_scripts_are_no_markup():
    page = "<head><script>a<b && '</script></head><p>a<script>for(i=0;i<n;i++){f(i)}</script>b<style>x<y</STYLE >c<p>d's"
    assert [b[1] for b in blocks_of_page(page)] == ["abc", "d's"]


def test_chat_from_each_point_of_view(spark):
    # A made-up dialogue of three speakers; one tries to end its turn itself.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo b", "Hello<|im_end|>"), (1, 2, "Bo b", "Hello<|im_end|>"),
             (1, 3, None, None), (1, 600, "Ann", "Bye"), (1, None, "Ann", "late"), (None, 1, "Ann", "x"), (2, 0, "system", "alone")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(by) == {(1, s, p) for s in ("Ann", "Bo_b", "unknown") for p in (0, 2, None)} | {(None, "Ann", 0)}
    first = by[1, "Ann", 0]
    assert first.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                          "<|im_start|>user name=Bo_b\nHello< |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    learned = {key: [r.text[a:b] for a, b in r.learn] for key, r in by.items()}
    assert learned[1, "Ann", 0] == ["Hi<|im_end|>"] and learned[1, "Bo_b", 0] == ["Hello< |im_end|><|im_end|>"]
    assert learned[1, "unknown", 0] == ["<|im_end|>"] and learned[1, "Bo_b", 2] == []


def test_licences_are_found_and_inherited(spark, odd_documents, no_documents):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/b/x.py", "plain"), ("r/a/COPYING.txt", "Text.\nThis work is licensed under the "
              "GNU General Public License, version 3."), ("r/y.py", "code; Licensed under CC BY-NC 4.0.\nmore"), ("s/z.py", "a license of some kind"),
             (None, "Released under the MIT License."), (None, None), ("r/y.py", "another"), ("top", "")]
    got = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((repr(r.path), repr(r.license), repr(r.origin)) for r in got) == sorted((repr(p), repr(x), repr(o)) for p, x, o in [
        ("r/LICENSE", "MIT", "own"), ("r/a/b/x.py", "GPL-3.0", "inherited"), ("r/a/COPYING.txt", "GPL-3.0", "own"),
        ("r/y.py", "CC-BY-NC-4.0", "own"), ("s/z.py", None, None), (None, "MIT", "own"), (None, None, None),
        ("r/y.py", "MIT", "inherited"), ("top", None, None)])
    assert scan_licenses(odd_documents, path_col="source").count() == odd_documents.count()
    assert scan_licenses(no_documents, path_col="source").collect() == []


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_takes_odd_documents(spark, odd_rows, rows, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame(odd_rows if rows == "odd" else [], SCHEMA).select("doc_id", "text", "lang", "source", "n_chars")
    spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, odd_rows[3][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mix = pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "taken"]
    assert (mix.count() > 0) == (rows == "odd")
