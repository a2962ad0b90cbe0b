"""Landing, streaming and ranking where something goes wrong. All names and contents are made up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from restate.functions.json_docs import check_document, checked_json
from restate.operators.analytics import difference, period_totals, total, total_rank
from restate.operators.latest import best_per_group

PAGE = """<pre><A HREF="/pub/">[To Parent Directory]</A><br>
 1/2/2025  8:30 AM       10 <A HREF="a.txt">a.txt</A><br>
 1/3/2025 12:05 PM       20 <A HREF="/pub/b.txt">b.txt</A><br></pre>"""


@pytest.mark.parametrize("values, year, best", [
    ({2001: [5.0], 2002: [math.inf], 2003: [1e27]}, 2002, math.inf),
    ({2001: [5.0], 2003: [1e27]}, 2003, 1e27),
    ({2001: [9e25, 9e25], 2002: [1.0]}, 2001, 1.8e26),
    ({2001: [0.1, 0.2], 2002: [0.3]}, 2001, 0.3),
    ({2001: [1.0000000000001], 2002: [1.0000000000002]}, 2002, 1.0000000000002),
    ({2001: [1e27], 2002: [math.nan, 1.0]}, 2002, math.nan),
])
def test_greatest_total_of_any_size(spark, values, year, best):
    rows = [("s", y, f"Q0{i}", v) for y, vs in values.items() for i, v in enumerate(vs, 1)]
    obs = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    got = best_per_group(period_totals(obs, ["series_id", "year"]), ["series_id"], total_rank(), ["year", "total"]).first()
    assert got.year == year and got.total == pytest.approx(best, nan_ok=True)


def test_means_and_differences_of_large_values(spark):
    rows = spark.createDataFrame([(10.0,), (1e27,)], "v double")
    assert rows.agg((total(F.col("v")) / F.count("v")).alias("m")).first().m == pytest.approx(5e26)
    pair = spark.createDataFrame([(0.3, 0.1), (1e27, 1.0)], "a double, b double")
    assert [r[0] for r in pair.select(difference(F.col("a"), F.col("b"))).collect()] == [0.2, 1e27]


def test_half_surrogates_and_deep_nesting(spark):
    assert check_document('{"a":"\\ud800"}')[0]
    ok, error, doc = check_document("[" * 100_000)
    assert not ok and error and doc is None
    rows = spark.createDataFrame([('{"a":"\\ud800"}',), ("{}",)], "body string")
    assert [r.c.ok for r in rows.select(checked_json(F.col("body")).alias("c")).collect()] == [True, True]
