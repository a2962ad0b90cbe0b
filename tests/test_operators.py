"""Operators on small inputs built here, odd rows included.

All file contents, names and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from restate.operators.latest import latest_per_key
from restate.plans import silver
from restate.sources.lines import accepted_lines, observation_values
from restate.streaming.latest import merge_new_files, published_observations

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
HEADER = "series_id   \tYear\tperiod\t value\tfootnote_codes  "


def lines_df(spark, files: dict[str, list[str]], landed: dict[str, dt.datetime] | None = None,
             copies: int = 1):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            for _ in range(copies):
                rows.append((name, i, (landed or {}).get(name, T0), line))
    return spark.createDataFrame(rows, "source_file string, line_no int, landed_at timestamp, line string")


def obs_line(sid, year, period, value, foot=""):
    return f"{sid:<17}\t{year}\t{period}\t{value:>12}\t{foot}"


V1 = "pr.data.1.AllData_20250101_083000"
V2 = "pr.data.1.AllData_20250401_083000"
GOLDEN = {
    V1: [HEADER, obs_line("PRS30006032", 2013, "Q01", "1.0"), obs_line("PRS30006032", 2013, "Q02", "2.0"),
         obs_line("PRS30006032", 2013, "Q05", "1.5"), obs_line("PRS30006032", 2014, "Q01", "4.0"),
         obs_line("PRU84006011", 2013, "Q01", "-2.0"), obs_line("PRU84006011", 2014, "Q01", "-2.0"), ""],
    V2: [HEADER, obs_line("PRS30006032", 2013, "Q01", "1.0"), obs_line("PRS30006032", 2013, "Q05", "1.5"),
         obs_line("PRS30006032", 2014, "Q01", "3.5"), obs_line("PRS30006032", 2020, "Q01", "0.5"),
         obs_line("PRU84006011", 2013, "Q01", "-2.0"), obs_line("PRU84006011", 2014, "Q01", "-2.0")],
}


def cleaned(spark, files, **kw):
    typed = observation_values(accepted_lines(lines_df(spark, files, **kw), "observation"))
    return {(r["series_id"], r["year"], r["period"]): (r["value"], r["footnote_codes"])
            for r in silver.latest_observations(typed).collect()}


def test_newest_version_wins_and_dropped_keys_survive(spark):
    got = cleaned(spark, GOLDEN, copies=2)
    assert len(got) == 7
    assert got[("PRS30006032", 2014, "Q01")] == (3.5, None)
    assert got[("PRS30006032", 2013, "Q02")] == (2.0, None)
    assert got[("PRS30006032", 2020, "Q01")] == (0.5, None)


def test_late_arrival_does_not_win(spark):
    late = {V2: T0, V1: T0 + dt.timedelta(days=30)}
    assert cleaned(spark, GOLDEN, landed=late) == cleaned(spark, GOLDEN)


def test_repeated_keys_resolve_to_greatest_value_nan_highest(spark):
    f = {V1: [HEADER, obs_line("PRS30006032", 2013, "Q01", "1.0", "A"),
              obs_line("PRS30006032", 2013, "Q01", "NaN"), obs_line("PRS30006032", 2013, "Q02", "2.0"),
              obs_line("PRS30006032", 2013, "Q02", "2.0", "B"), obs_line("PRS30006032", 2013, "Q03", "5"),
              obs_line("PRS30006032", 2013, "Q03", "7")]}
    got = cleaned(spark, f)
    assert math.isnan(got[("PRS30006032", 2013, "Q01")][0])
    assert got[("PRS30006032", 2013, "Q02")] == (2.0, "B")
    assert got[("PRS30006032", 2013, "Q03")] == (7.0, None)


def _tmp(spark, name):
    from restate.session import run_dir
    return run_dir(spark, f"test_{name}")


def test_unversioned_file_name_fails(spark):
    with pytest.raises(Exception, match="without a version token"):
        cleaned(spark, {"pr.data.1.AllData_latest": GOLDEN[V1]})


def test_latest_per_key_ignores_order_and_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 20), rng.randint(0, 5), rng.choice([1.0, 2.0, float("nan"), None]),
             rng.choice(["a", "b", None])) for _ in range(400)]
    schema = "k int, v int, x double, s string"
    base = latest_per_key(spark.createDataFrame(rows, schema), ["k"], ["v", "x", "s"]).collect()
    rng.shuffle(rows)
    again = latest_per_key(spark.createDataFrame(rows, schema).repartition(7), ["k"],
                           ["v", "x", "s"]).collect()
    def key(r):
        return (r["k"], r["v"], repr(r["x"]), repr(r["s"]))
    assert sorted(map(key, base)) == sorted(map(key, again))


PAGE = """<html><body><pre><A HREF="/pub/">[To Parent Directory]</A><br><br>
 9/3/2026  8:30 AM      102 <A HREF="/pub/pr/pr.class">pr.class</A><br>
12/15/2025 12:05 PM 1500000 <a href="pr.series">pr.series</a><br>
 1/2/2026 12:00 AM    77 <A HREF="https://other.example/x/pr.period">pr.period</A><br>
 6/18/2024  2:46 PM        &lt;dir&gt; <A HREF="/pub/pr/archive/">archive</A><br>
 6/18/2024  2:46 PM        <dir> <A HREF="/pub/pr/old/">old</A><br>
</pre><pre> 3/1/2025  1:00 AM 12 <A HREF="x">x</A></pre></body></html>"""


def _manifest(spark, rows):
    return spark.createDataFrame(
        rows, "file_name string, last_modified timestamp_ntz, size_bytes long, url string")


def test_merge_is_order_free_and_idempotent(spark):
    table = _tmp(spark, "merge")
    newer = lines_df(spark, {V2: GOLDEN[V2]})
    older = lines_df(spark, {V1: GOLDEN[V1]})
    merge_new_files(spark, table, newer)
    merge_new_files(spark, table, older)
    merge_new_files(spark, table, older.unionByName(newer))
    got = {(r["series_id"], r["year"], r["period"]): (r["value"], r["footnote_codes"])
           for r in published_observations(spark, table).collect()}
    assert got == cleaned(spark, GOLDEN)


def test_cleanse_explode_and_restrict(spark):
    from restate.operators.transform import cleanse, explode_records, restrict_to

    df = spark.createDataFrame([(" 007 ", " 12 ", " - ", "x"), ("8", "n/a", "2017", "y")],
                               "code string, year string, base string, junk string")
    got = cleanse(df, {"code": "string", "year": "int", "base": "string"}, {"base": "-"}).collect()
    assert [tuple(r) for r in got] == [("007", 12, None), ("8", None, "2017")]
    docs = spark.createDataFrame(
        [("f1", [{"Nation ID": " 01 ", "Population": "1.2e+08", "Year": "2014"},
                 {"Population": "123.0"}])],
        "source_file string, data array<map<string,string>>")
    rec = explode_records(docs, "data", {"nation_id": ("Nation ID", "string"),
                                         "population": ("Population", "bigint"),
                                         "year": ("Year", "int")}, keep=["source_file"]).collect()
    assert [tuple(r) for r in rec] == [("f1", "01", 120000000, 2014), ("f1", None, 123, None)]
    keep = spark.createDataFrame([("8",)], "code string")
    assert [r["code"] for r in restrict_to(df, keep, ["code"]).collect()] == ["8"]


def _write(path, text):
    from restate.files import write_file
    assert write_file(path, [text.encode()])


def test_null_key_guard_fails_the_job(spark):
    from restate.contracts.rules import require_not_null

    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert require_not_null(df.filter("k IS NOT NULL"), ["k"], "t").count() == 1
    with pytest.raises(Exception, match="null k"):
        require_not_null(df, ["k"], "t").collect()
