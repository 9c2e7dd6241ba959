"""Parquet tables keyed by micro-batch id, used as stream state.

A state table is a log: each micro-batch writes its rows under its own id,
so a retried micro-batch overwrites exactly what its first attempt wrote.
Reading the state means reading the log up to some id.  To keep that read
bounded on a long-running stream, a table with a ``merge`` rule can be
compacted at id N: the merged rows of every partition (a day, as a rule) that
changed since the compaction before are written as a snapshot under N in a
separate folder.  Later reads take each partition's newest snapshot below their
bound and the log after the last compaction.  Days that no line touches any
more are thus never read or written again by a compaction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.session import path_join
from shopstream.sinks.files import write_partitioned

BATCH_ID = "batch_id"


class StateTable:
    """A Parquet log under ``root/name`` partitioned by ``partition_by`` and
    the micro-batch id, with optional snapshots under ``root/name_snapshots``.

    ``merge`` turns rows of several micro-batches (with their ``batch_id``)
    into equivalent rows, for example by summing counters or keeping the
    latest value per key.
    """

    def __init__(self, root: str, name: str, ddl: str, partition_by: tuple[str, ...] = (),
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path_join(root, name)
        self.snapshot_path = path_join(root, f"{name}_snapshots")
        self.ddl = ddl
        self.partition_by = list(partition_by)
        self.merge = merge
        self._snapshots: dict[tuple, set[int]] | None = None
        self._own_logs: set[int] = set()
        self._own_snapshots: set[int] = set()

    @property
    def schema(self):
        return schemas.struct_of(f"{self.ddl}, {BATCH_ID} BIGINT")

    def _columns(self) -> list[str]:
        return [f.name for f in schemas.struct_of(self.ddl).fields]

    def _read_path(self, spark: SparkSession, path: str) -> DataFrame:
        try:
            return spark.read.schema(self.schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return schemas.empty_frame(spark, self.schema)

    def snapshots(self, spark: SparkSession) -> dict[tuple, set[int]]:
        """Ids of the snapshots of each partition (read once, then kept up to date)."""
        if self._snapshots is None:
            self._snapshots = {}
            found = self._read_path(spark, self.snapshot_path).select(*self.partition_by, BATCH_ID)
            for *partition, batch_id in found.distinct().collect():
                self._snapshots.setdefault(tuple(partition), set()).add(batch_id)
        return self._snapshots

    def _within(self, partitions: Iterable[tuple]) -> Column:
        """Whether a row lies in one of the partitions, given by their values."""
        return reduce(Column.__or__, [
            reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(self.partition_by, p, strict=True)],
                   F.lit(True)) for p in partitions], F.lit(False))

    def read_log(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Only the rows micro-batch ``batch_id`` wrote to the log."""
        return self._read_path(spark, self.path).where(F.col(BATCH_ID) == F.lit(batch_id))

    def read(self, spark: SparkSession, before: int | None = None,
             upto: int | None = None) -> DataFrame:
        """The state as of earlier micro-batches (``before``) or up to one (``upto``)."""
        bound = before - 1 if before is not None else upto
        log = self._read_path(spark, self.path)
        if bound is not None:
            log = log.where(F.col(BATCH_ID) <= F.lit(bound))
        if self.merge is None:
            return log
        # A crash can leave the snapshot of the micro-batch in progress incomplete, so only
        # those of earlier ones are read.  Without a bound, the newest log tells which it was.
        known = self.snapshots(spark)
        ids = sorted(set().union(*known.values()))
        limit = before if before is not None else upto
        if limit is None and ids:
            limit = log.agg(F.max(BATCH_ID)).first()[0]
            base = [s for s in ids if limit is not None and s < limit] or ids[:-1]
        else:
            base = [s for s in ids if s < limit] if ids else []
        if not base:
            return log
        newest: dict[int, list[tuple]] = {}
        for partition, made in known.items():
            if usable := [s for s in made if s <= base[-1]]:
                newest.setdefault(max(usable), []).append(partition)
        chosen = [(F.col(BATCH_ID) == F.lit(s)) & self._within(p) for s, p in newest.items()]
        snapshot = self._read_path(spark, self.snapshot_path).where(reduce(Column.__or__, chosen))
        return snapshot.unionByName(log.where(F.col(BATCH_ID) > F.lit(base[-1])))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this micro-batch's log rows with ``df``."""
        write_partitioned(df.select(*self._columns()), self.path, self.partition_by, "parquet",
                          batch_id)
        self._own_logs.add(batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write a snapshot of the partitions that changed since the last one, then remove
        snapshots and log partitions of this run that no read can need any more.
        A retry of this micro-batch still reads from the previous snapshots.  One
        goes as a whole, once each of its partitions has a newer snapshot among them."""
        if self.merge is None:
            return
        known = self.snapshots(spark)
        previous = max((s for made in known.values() for s in made if s < batch_id), default=None)
        log = self._read_path(spark, self.path).where(F.col(BATCH_ID) <= F.lit(batch_id))
        if previous is not None:
            log = log.where(F.col(BATCH_ID) > F.lit(previous))
        changed = [tuple(r) for r in log.select(*self.partition_by).distinct().collect()] if self.partition_by else [()]
        if not changed:
            return
        merged = self.merge(self.read(spark, upto=batch_id).where(self._within(changed)))
        write_partitioned(merged.select(*self._columns()), self.snapshot_path, self.partition_by, "parquet", batch_id)
        for partition in changed:
            known.setdefault(partition, set()).add(batch_id)
        self._own_snapshots.add(batch_id)
        if previous is not None:
            needed = {max(s for s in made if s <= previous) for made in known.values() if min(made) <= previous}
            old_snapshots = {s for s in self._own_snapshots if s < previous} - needed
            old_logs = {b for b in self._own_logs if b <= previous}
            self.drop_batches(spark, self.snapshot_path, old_snapshots)
            self.drop_batches(spark, self.path, old_logs)
            self._own_snapshots -= old_snapshots
            self._own_logs -= old_logs
            for made in known.values():
                made -= old_snapshots

    def drop_batches(self, spark: SparkSession, folder: str, ids: set[int]) -> None:
        """Delete the micro-batch folders ``ids`` under every partition of ``folder``."""
        if not ids:
            return
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        levels = "/".join(["*"] * len(self.partition_by) + [""])
        for batch_id in sorted(ids):
            pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{levels}{BATCH_ID}={batch_id}")
            fs = pattern.getFileSystem(conf)
            for status in fs.globStatus(pattern) or []:
                fs.delete(status.getPath(), True)

    def latest(self, spark: SparkSession, keys: list[str], values: list[str],
               upto: int | None = None, before: int | None = None,
               where: Column | None = None) -> DataFrame:
        """The most recent row per key: an upsert log read as a keyed table."""
        df = self.read(spark, before=before, upto=upto)
        if where is not None:
            df = df.where(where)
        picked = df.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_per_key(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule of an upsert log: the row of the newest micro-batch per key."""

    def merge(df: DataFrame) -> DataFrame:
        picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    return merge
