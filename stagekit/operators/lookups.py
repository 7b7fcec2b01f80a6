"""Joining against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is copied to every task instead of being shuffled.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger table is returned unmarked and the
    planner shuffles it like any other join side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
