"""A small end-to-end scenario: two file versions, two snapshots, every cleaned and gold table.

All rows, names and numbers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pandas as pd
import pytest

from restate.plans import population, silver

UTC = dt.timezone.utc
HEADER = " Series_ID \tyear\tperiod\tvalue\tfootnote_codes"
V1, V2 = "pr.data.1.AllData_20260101_083000", "pr.data.1.AllData_20260401_083000"


def obs(sid, year, period, value):
    return f"{sid:<17}\t{year}\t{period}\t{value:>10}\t "


DATA = {
    V1: [HEADER, obs("PRS30006032", 2013, "Q01", "1.0"), obs("PRS30006032", 2013, "Q02", "2.0"),
         obs("PRS30006032", 2013, "Q05", "1.5"), obs("PRS30006032", 2014, "Q01", "4.0"),
         obs("PRU84006011", 2013, "Q01", "-2.0"), obs("PRU84006011", 2014, "Q01", "-2.0")],
    V2: [HEADER, obs("PRS30006032", 2013, "Q01", "1.0"), obs("PRS30006032", 2013, "Q05", "1.5"),
         obs("PRS30006032", 2014, "Q01", "3.5"), obs("PRS30006032", 2020, "Q01", "0.5"),
         obs("PRU84006011", 2013, "Q01", "-2.0"), obs("PRU84006011", 2014, "Q01", "-2.0")],
}
CODES = {
    "pr.seasonal_20260101_000000": ["seasonal_code\tseasonal_text", "S\tSeasonally adjusted",
                                    "U\tNot seasonally adjusted"],
    "pr.sector_20260101_000000": ["sector_code\tsector_name\tdisplay_level\tselectable\tsort_sequence",
                                  "3000\tManufacturing\t0\tT\t1"],
    "pr.class_20260101_000000": ["class_code\tclass_text\tdisplay_level\tselectable\tsort_sequence",
                                 "6\tEmployees\t0\tT\t1"],
    "pr.measure_20260101_000000": ["measure_code\tmeasure_text\tdisplay_level\tselectable\tsort_sequence",
                                   "01\tOutput\t0\tT\t1", "03\tLabor productivity\t0\tT\t2"],
    "pr.duration_20260101_000000": ["duration_code\tduration_text\tdisplay_level\tselectable\tsort_sequence",
                                    "1\tIndex\t0\tT\t1", "2\tPercent change\t0\tT\t2"],
}


def envelope(pops):
    return json.dumps({"annotations": {"source_name": "test"},
                       "columns": ["Nation ID", "Nation", "Year", "Population"],
                       "data": [{"Nation ID": "01000US", "Nation": "United States", "Year": y,
                                 "Population": float(p)} for y, p in pops],
                       "page": {"limit": 0}}, indent=2)


@pytest.fixture(scope="module")
def root():
    folder = tempfile.mkdtemp(prefix="restate-golden-")
    t = pd.Timestamp("2026-05-01", tz=UTC)

    def lines(files, late=None):
        rows = [(name, i, late.get(name, t) if late else t, line)
                for name, ls in files.items() for i, line in enumerate(ls, start=1)]
        return pd.DataFrame(rows, columns=["source_file", "line_no", "landed_at", "line"]).astype(
            {"line_no": "int32"})

    # v2 lands before v1: the late, older version must not win.
    lines(DATA, {V1: t + pd.Timedelta(days=9), V2: t}).to_parquet(f"{folder}/data_lines.parquet", coerce_timestamps="us")
    lines(CODES).to_parquet(f"{folder}/code_lines.parquet", coerce_timestamps="us")
    lines({"pr.series_20260101_000000": ["series_id"]}).to_parquet(f"{folder}/series_lines.parquet", coerce_timestamps="us")
    payloads = pd.DataFrame({
        "fetch_id": [1, 2, 3],
        "fetched_at": [pd.Timestamp("2026-01-01 10:00:00", tz=UTC),
                       pd.Timestamp("2026-04-01 10:00:00", tz=UTC),
                       pd.Timestamp("2026-04-02 10:00:00", tz=UTC)],
        "http_status": pd.array([200, 200, 502], dtype="Int32"),
        "body": [envelope([(2012, 90), (2013, 100), (2014, 105), (2018, 120), (2019, 140)]),
                 envelope([(2014, 110)]), "<html>502</html>"],
    })
    payloads.to_parquet(f"{folder}/api_payloads.parquet", coerce_timestamps="us")
    return folder


def test_cleaned_tables(spark, root):
    assert silver.silver_all_data(spark, root).count() == 7
    assert population.population_candidates(spark, root).count() == 5
