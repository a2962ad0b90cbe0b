"""Statistics without an exact SQL statement, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from restate.plans import reports, silver


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def annual(spark, root):
    df = silver.silver_all_data(spark, root).filter("period = 'Q05'").toPandas()
    return df[~df["value"].apply(math.isnan)]


def test_trend_slope_matches_least_squares(spark, root):
    ann = annual(spark, root)
    got = {r["series_id"]: r for r in reports.series_trend_slope(spark, root).collect()}
    want = {}
    for sid, g in ann.groupby("series_id"):
        if len(g) >= 3:
            slope, intercept = np.polyfit(g["year"].astype(float), g["value"], 1)
            want[sid] = (len(g), slope, intercept)
    assert set(got) == set(want)
    for sid, (n, slope, intercept) in want.items():
        assert got[sid]["n"] == n
        assert got[sid]["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got[sid]["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)


def test_quantiles_rank_within_one_percent(spark, root):
    ann = annual(spark, root)
    ann = ann.assign(measure_code=ann["series_id"].str.slice(8, 10))
    got = {r["measure_code"]: r for r in reports.approx_value_quantiles_by_measure(spark, root).collect()}
    assert set(got) == set(ann["measure_code"])
    for code, g in ann.groupby("measure_code"):
        values = np.sort(g["value"].to_numpy())
        n = len(values)
        assert got[code]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[code][col]
            assert v in set(values)
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= max(0.01 * n, 1)
