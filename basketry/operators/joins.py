"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be shipped to every
# executor. Lookup rows here are a few numeric columns (< 32 bytes), so the
# bound keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap however
    large the table is.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when its row count is within bounds.

    Beyond the bound the frame is returned unchanged, and Spark plans a
    shuffle join (sort-merge) instead.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
