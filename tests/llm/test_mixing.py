from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from restate.llm.mixing import mix_sources, source_targets, word_count


def plain_targets(sizes: list[int], most: int) -> list[float]:
    weights, total, full = [i % 3 + 1 for i in range(len(sizes))], sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full) or 1
        targets = [most * s if i in full else rest * weights[i] / free for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and targets[i] > most * s}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[5], [100, 1, 1], [7, 700, 3, 90, 0, 12], [0, 0], [10, 10, 10, 10], [1, 2, 3, 1000]])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, 3).collect()}
    assert [got[n] for n in names] == pytest.approx(plain_targets(sizes, 3))


def test_mix_of_odd_documents(odd_documents, odd_rows, no_documents):
    mix = mix_sources(odd_documents, quality=F.lit(1.0)).persist()
    rows = mix.collect()
    assert len(rows) == len(odd_rows)
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows)
    assert sorted(r["size"] for r in rows) == sizes
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].source_size == sum(r["size"] for r in own)
    again = mix_sources(odd_documents.repartition(5), quality=F.lit(1.0)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert mix_sources(no_documents).collect() == []


def test_better_documents_are_taken_first(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("one two three "), "id").alias("text"),
        F.when(F.col("id") % 8 == 0, "a").otherwise("b").alias("source"), (F.col("id") % 2).alias("good"))
    quality = F.when(F.col("doc_id") % 4 < 2, 1.0).otherwise(0.1)
    taken = mix_sources(docs, quality=quality).where("source = 'b'").groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(
        (F.sum("taken") / F.sum("size")).alias("share")).collect()
    share = {r.good: r.share for r in taken}
    assert share[True] > share[False]


def test_words_are_divided_by_ascii_space_only(spark):
    text = spark.createDataFrame([("a\xa0b c\x0bd e",), (None,), ("  ",)], "text string")
    assert [r[0] for r in text.select(word_count("text")).collect()] == [3, 0, 0]
