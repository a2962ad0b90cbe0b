"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without a proven bound (about 20 MB of file rows).
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column,
               how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    ``small`` is counted first (one cheap job over an already-reduced table);
    above ``max_rows`` the join stays a shuffle join, where adaptive
    execution still splits skewed partitions.  Without the check a wrongly
    estimated side could either be broadcast while huge or force a full
    shuffle of ``big`` while tiny.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
