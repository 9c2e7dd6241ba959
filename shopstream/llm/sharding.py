"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a key.  Keys are sampled with a chance in proportion to the
record's size, and quantiles of the sample split the key range into many small ranges
of about equal bytes.  Ranges that turn out overfull are split again in the same way.
The ranges, largest first, then each go to the emptiest shard.  Only the sample and
one line per range ever reach Spark's driver; both have a fixed size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import read, stored

SHARDS = 40
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
ROUNDS = 4
SEED = 11


def _sampled_keys(rows: DataFrame, chance) -> np.ndarray:
    """Sorted positions (key, serial) of records drawn with the given chance, as one record array."""
    drawn = rows.where(F.rand(SEED) < chance).select("key", "serial").collect()
    return np.sort(np.array([(r.key, r.serial) for r in drawn], dtype="i8,i8"))


def _with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``range``: the number of splitters at or below the record's (key, serial)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.empty(batch.num_rows, "i8,i8")
            at["f0"], at["f1"] = batch.column("key").to_numpy(), batch.column("serial").to_numpy()
            where = np.searchsorted(splitters, at, side="right").astype("i8")
            yield batch.append_column("range", pa.array(where))

    return rows.mapInArrow(run, rows.schema.simpleString()[7:-1] + ", range: bigint")


def balanced_shards(records: DataFrame, key_col: str, size_col: str, shards: int = SHARDS) -> DataFrame:
    """Put every record into one of ``shards`` shards with nearly equal total sizes.

    ``key_col`` is a long that gives the order (null: first), ``size_col`` a long of at
    least 0.  Returns all columns of ``records`` with ``shard`` (from 0) and ``slot`` (the
    record's place in its shard, from 0 without gaps).  Records with equal keys may go
    to different shards.  A record is never split, so a shard can exceed the mean by
    about its largest record.  The result holds for this run's input; ``records`` should
    be narrow, as it is stored once.
    """
    names = records.columns
    # The serial number, fixed once stored, tells records with equal keys apart.
    rows = stored(records.select(F.struct(*names).alias("record"), F.coalesce(key_col, F.lit(-2 ** 63)).alias("key"),
                                 F.monotonically_increasing_id().alias("serial"), F.col(size_col).alias("size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    target = max(1.0, total / ranges)
    wanted = ranges * SAMPLES_PER_RANGE
    sample = _sampled_keys(rows, F.col("size") * (wanted / max(1, total)))
    splitters = np.unique(sample[::max(1, len(sample) // ranges)])
    for _ in range(ROUNDS):
        placed = _with_range(rows, splitters)
        filled = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        overfull = [r["range"] for r in filled if r["size"] > 2 * target and r["rows"] > 1]
        if not overfull:
            break
        inside = placed.where(F.col("range").isin(overfull))
        more = _sampled_keys(inside, F.col("size") * (SAMPLES_PER_RANGE / target))
        splitters = np.unique(np.concatenate([splitters, more[::SAMPLES_PER_RANGE // 2]]))
    placed = _with_range(rows, splitters)
    filled = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    emptiest = [(0, shard, 0) for shard in range(shards)]
    places = []
    for r in sorted(filled, key=lambda r: (-r["size"], r["range"])):
        size, shard, used = heapq.heappop(emptiest)
        places.append((r["range"], shard, used))
        heapq.heappush(emptiest, (size + r["size"], shard, used + r["rows"]))
    plan = records.sparkSession.createDataFrame(places, "range long, shard int, first_slot long")
    order = Window.partitionBy("range").orderBy("key", "serial")
    return placed.withColumn("nth", F.row_number().over(order)).join(F.broadcast(plan), "range") \
        .select("record.*", "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sizes = read(spark, root, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(sizes, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
