"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.session import work_dir

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, known_rows: int | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is taken from ``known_rows`` when the caller built the
    table itself; otherwise at most ``max_rows + 1`` rows are counted.  A
    larger side is returned unmarked, so the join shuffles both sides (and
    adaptive execution may still pick a broadcast from runtime sizes).
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_side(df: DataFrame) -> DataFrame:
    """An aggregate to look values up in: computed once, and broadcast if it turns out small."""
    work_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint())
