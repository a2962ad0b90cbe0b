"""Stored summaries of observation files against plain statistics over the files' lines."""

from __future__ import annotations

import numpy as np
import pytest

from restate.contracts.layouts import LAYOUT_BY_DATASET
from restate.plans import profiles
from restate.session import run_dir
from restate.sources.lines import accepted_lines, file_table, observation_values, read_lines

HEADER = "\t".join(LAYOUT_BY_DATASET["all_data"].columns)


def check(got, files, rows):
    """``files`` and ``rows`` are pandas tables of all files and of their distinct accepted lines."""
    got = {(r.logical_name, r.version_year): r for r in got.collect()}
    wanted = {(f.logical_name, year) for f in files.itertuples() for year in (f.version.year, None)}
    assert set(got) == wanted
    for name, year in wanted:
        here = files[(files.logical_name == name) & ((files.version.dt.year == year) | (year is None))]
        lines = rows[rows.source_file.isin(here.source_file)]
        finite = np.sort(lines.value[np.isfinite(lines.value)].to_numpy())
        r = got[name, year]
        assert (r.files, r.lines, r.not_finite) == (len(here), len(lines), len(lines) - len(finite))
        assert abs(r.series - lines.series_id.nunique()) <= 0.05 * lines.series_id.nunique()
        assert r.stddev_value == (pytest.approx(finite.std(ddof=1), rel=1e-9) if len(finite) > 1 else None)
        if len(finite) == 0:
            assert r.mean_value is None and r["median"] is None
            continue
        assert r.mean_value == pytest.approx(finite.mean(), rel=1e-9) and r["median"] in finite
        first, last = np.searchsorted(finite, r["median"], "left") + 1, np.searchsorted(finite, r["median"], "right")
        assert first - len(finite) / 2 <= 0.01 * len(finite) + 1 and len(finite) / 2 - last <= 0.01 * len(finite) + 1


def test_profiles_equal_plain_statistics(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = read_lines(spark, root, "observation")
    rows = observation_values(accepted_lines(lines, "observation")).dropDuplicates(["source_file", "line_no"])
    check(profiles.version_profile_rollup(spark, root), file_table(lines, "observation").filter("header_ok").toPandas(), rows.toPandas())


def test_only_new_files_are_summarised(spark):
    """Made-up files: values far from zero, some not finite, one file without lines and one with a bad header."""
    def file(name, values, header=HEADER):
        return [(name, 1, header), *[(name, i + 2, f"PRS{i % 7:08d}\t2020\tQ01\t{v}\t") for i, v in enumerate(values)]]

    name, store = "pr.data.1.AllData_%d0101_000000", run_dir(spark, "test_profiles") + "/summaries"
    old = file(name % 2020, [1e9 + i / 8 for i in range(50)] * 2 + ["NaN"]) + file(name % 2021, ["Infinity"]) + file(name % 2022, [])
    new = file(name % 2023, [1e9 - 5]) + file("pr.data.1.AllData_20200601_000000", range(30)) + file(name % 2024, [1], "other")
    table = spark.createDataFrame(old + old, "source_file string, line_no int, line string")
    assert (profiles.add_new_files(table, store), profiles.add_new_files(table, store)) == (3, 0)
    both = table.union(spark.createDataFrame(new, table.schema))
    assert profiles.add_new_files(both, store) == 2
    rows = observation_values(accepted_lines(both, "observation")).dropDuplicates(["source_file", "line_no"]).toPandas()
    check(profiles.version_profiles(profiles.stored_summaries(spark, store)), file_table(both, "observation").filter("header_ok").toPandas(), rows)


def test_no_files_no_profiles(spark):
    none = spark.createDataFrame([], "source_file string, line_no int, line string")
    store = run_dir(spark, "test_profiles") + "/none"
    assert profiles.add_new_files(none, store) == 0 and profiles.stored_summaries(spark, store) is None
