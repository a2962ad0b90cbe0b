"""Correlations of quarterly changes against SQL and plain statistics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from restate.plans import co_movement
from tests.compare import duck


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_co_movement_matches_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    got = {tuple(r)[:5]: r.correlation for r in co_movement.sector_co_movement(spark, root).collect()}
    want = {r[:5]: r[5] for r in duck(root).execute(co_movement.SECTOR_CO_MOVEMENT_SQL).fetchall()}
    assert want and got == pytest.approx(want, abs=1e-9)


def test_pairs_in_any_number_of_blocks(spark):
    """Made-up series: one that follows another, one that rises evenly, one with gaps and one too short."""
    made = np.random.default_rng(3)
    base = made.normal(size=40).cumsum()
    series = {"a": base, "b": 1000 + 5 * base, "c": 0.1 * np.arange(40), "d": made.normal(size=40), "e": base[:20], "f": made.normal(size=40)}
    rows = [(name, 2000 + i // 4, f"Q0{i % 4 + 1}", float(v)) for name, values in series.items() for i, v in enumerate(values)
            if not (name == "d" and i == 9)] + [("f", 2010, "Q01", float("nan")), ("a", 2003, "Q05", 7.0)]
    obs = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    changes = co_movement.quarterly_changes(obs).withColumn("sector_code", F.lit("x"))
    for block in (1, 2, 100):
        got = {(r.series_a, r.series_b): (r.quarters, r.correlation) for r in co_movement.correlations(changes, block=block).collect()}
        assert set(got) == {(a, b) for a in "abcdf" for b in "abcdf" if a < b}
        assert got["a", "b"] == (39, pytest.approx(1)) and got["a", "c"] == (39, None) and got["c", "d"] == (37, None)
        kept = [i for i in range(39) if i not in (8, 9)]
        assert got["a", "d"] == (37, pytest.approx(np.corrcoef(np.diff(base)[kept], np.diff(series["d"])[kept])[0, 1]))
    assert co_movement.correlations(changes.limit(0)).collect() == []
