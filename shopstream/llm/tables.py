"""Helpers the text operators share: table paths, lineage cuts, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root, path_join

# A join side of up to this many rows (all columns fixed-width or short) is
# shipped to every task; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000
BATCH_BYTES = 4 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``, with all its columns."""
    return spark.read.parquet(path_join(root, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Cuts the lineage so that a lost executor costs one reread, not a
    recomputation of everything before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python some megabytes at a time.

    By default Arrow gathers up to 64 MB for each task, twice, beside what Python makes of them.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored ``df`` for broadcast if it has at most ``max_rows`` rows.

    Beyond that the plain frame is returned and Spark joins by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
