"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root

# Dimension tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the
    small tables it is meant for and stops early on a large one, which is
    then left to a shuffle join (and adaptive execution).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stored_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Compute a join side once, store it in the shared checkpoint folder, and mark it
    for broadcast if it turned out small.

    For a side that is expected to shrink to a few rows but whose size no
    estimate tells beforehand: the other side then need not be shuffled.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return broadcast_if_small(df.checkpoint(), max_rows)
