"""Series that move together, from the correlation of their quarterly changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restate.operators.joins import join_small
from restate.plans.silver import silver_all_data, silver_lookups, silver_sql

# Series of a sector that are compared with as many others in one task.
BLOCK_SERIES = 400
# Changes that differ by less than this share of the series' largest value differ by rounding alone.
ROUNDING = 1e-12
PAIRS = "sector_code string, series_a string, series_b string, quarters long, correlation double"


def quarterly_changes(obs: DataFrame) -> DataFrame:
    """``series_id, quarter, change, size``: each value less that of the quarter before, where both are finite.

    ``size`` is the larger of the two values, sign aside. Values are sent to the quarter after their own
    instead of joining the table with itself.
    """
    finite = obs.filter(F.col("period").between("Q01", "Q04") & ~F.isnan("value") & (F.abs("value") < float("inf")))
    quarter = F.col("year") * 4 + F.substring("period", 3, 1).cast("int")
    sent = finite.select("series_id", quarter.alias("quarter"), "value", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    own, before = (F.max(F.when(F.col("later") == n, F.col("value"))) for n in (0, 1))
    return (sent.groupBy("series_id", (F.col("quarter") + F.col("later")).alias("quarter"))
            .agg(own.alias("own"), before.alias("before")).filter("own IS NOT NULL AND before IS NOT NULL")
            .select("series_id", "quarter", (F.col("own") - F.col("before")).alias("change"),
                    F.greatest(F.abs("own"), F.abs("before")).alias("size")))


def correlations(changes: DataFrame, least: int = 20, block: int = BLOCK_SERIES) -> DataFrame:
    """Correlation of each pair of series of one sector that have changes in ``least`` common quarters.

    A sector's series are dealt into blocks of about ``block``, and each pair of blocks is one task's
    work, so a large sector is spread and no task holds more than two blocks. Needs ``sector_code`` beside
    the columns of :func:`quarterly_changes`.
    """
    blocks = changes.groupBy("sector_code").agg(F.ceil(F.count_distinct("series_id") / block).cast("int").alias("blocks"))
    dealt = join_small(changes, blocks, "sector_code").withColumn("own", F.pmod(F.xxhash64("series_id"), "blocks").cast("int"))
    sent = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sector, low, high = key
        table = rows.pivot(index="series_id", columns="quarter", values="change").sort_index()
        names, moves, known = table.index.to_numpy(), table.to_numpy(), table.notna().to_numpy()
        noise = rows.groupby("series_id")["size"].max().reindex(names).to_numpy() * ROUNDING
        home = rows.groupby("series_id")["own"].first().reindex(names).to_numpy()
        found = []
        for a in range(len(names) - 1):
            later = np.arange(a + 1, len(names))
            if low != high:
                later = later[home[later] != home[a]]
            common = known[later] & known[a]
            quarters = common.sum(axis=1)
            later, common, quarters = (x[quarters >= least] for x in (later, common, quarters))
            if not len(later):
                continue
            sides, flat = [], np.zeros(len(later), bool)
            for values, limit in ((np.broadcast_to(moves[a], common.shape), noise[a]), (moves[later], noise[later])):
                flat |= (np.where(common, values, -np.inf).max(axis=1) - np.where(common, values, np.inf).min(axis=1)) <= limit
                mean = np.where(common, values, 0).sum(axis=1) / quarters
                off = np.where(common, values - mean[:, None], 0)
                sides.append(off / np.maximum(np.sqrt((off * off).sum(axis=1)), np.finfo(float).tiny)[:, None])
            together = np.clip((sides[0] * sides[1]).sum(axis=1), -1, 1)
            together[flat] = np.nan  # becomes null
            found.append(pd.DataFrame({"sector_code": sector, "series_a": names[a], "series_b": names[later],
                                       "quarters": quarters, "correlation": together}))
        return pd.concat(found) if found else pd.DataFrame(columns=[name.split()[0] for name in PAIRS.split(", ")])

    return sent.groupBy("sector_code", "low", "high").applyInPandas(compare, PAIRS)


def sector_co_movement(spark: SparkSession, root: str) -> DataFrame:
    """Which series of a sector move together, such as output and hours worked.

    One row for each pair with at least 20 common quarters. The correlation is null if either series
    changes by the same amount in all of them.
    """
    changes = quarterly_changes(silver_all_data(spark, root)).withColumn("sector_code", F.substring("series_id", 4, 4))
    names = silver_lookups(spark, root).filter("lookup = 'sector'").select(F.col("code").alias("sector_code"), F.col("text").alias("sector_name"))
    # Sector codes have four digits, so there are at most 10,000 names.
    return (correlations(changes).join(F.broadcast(names), "sector_code", "left")
            .select("sector_code", "sector_name", "series_a", "series_b", "quarters", "correlation"))


SECTOR_CO_MOVEMENT_SQL = silver_sql("""
, quarterly AS (
  SELECT series_id, substr(series_id, 4, 4) AS sector_code, year * 4 + CAST(right(period, 1) AS INTEGER) AS quarter, value
  FROM silver WHERE period <> 'Q05' AND isfinite(value)
),
changes AS (
  SELECT n.series_id, n.sector_code, n.quarter, n.value - o.value AS change
  FROM quarterly n JOIN quarterly o ON o.series_id = n.series_id AND o.quarter = n.quarter - 1
)
SELECT a.sector_code, any_value(l.text) AS sector_name, a.series_id AS series_a, b.series_id AS series_b, count(*) AS quarters,
       CASE WHEN max(a.change) - min(a.change) > 1e-9 AND max(b.change) - min(b.change) > 1e-9 THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON b.sector_code = a.sector_code AND b.quarter = a.quarter AND a.series_id < b.series_id
LEFT JOIN lookups l ON l.lookup = 'sector' AND l.code = a.sector_code
GROUP BY a.sector_code, a.series_id, b.series_id HAVING count(*) >= 20""", lookups=True)
