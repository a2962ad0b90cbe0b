"""Small made-up documents that hold the awkward cases every operator must take."""

from __future__ import annotations

import random

import pytest

# Columns that operators use inside or return, to see that input columns of these names do no harm.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, id string, fingerprint int, "
          "size string, block int, n_bytes string, key int, score string, copies int")


def prose(seed: int, words: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choice("aeiounrstlé") for _ in range(made.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    texts = [prose(1, 300), prose(1, 300), prose(1, 150) + " " + prose(2, 150), prose(3, 80), "", None, " \n\t ", "word",
             "日本語 のテキスト " * 20, prose(4, 40_000), prose(3, 80) + " tail", "a" * 3000, "ÀÉ é\x00\x7f" * 30, prose(3, 80)]
    rows = [(i, t, None if i == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (2, prose(9, 60), "en", "s0", 0), (None, prose(1, 300), None, None, None),
             (None, prose(5, 90), None, "s1", None)]
    return [(*r, "x", 1, None, 2, "n", None, "s", 3) for r in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
