"""A keyed table updated by upserts: the latest row per key.

An upsert writes only its own rows, under its batch id.  Repeating a batch id replaces
them, so an upsert that is run again after a failure adds nothing.  Reading picks the
newest row of each key.  Every ``compact_every`` upserts the newest rows of the partitions
that changed are written together, so that neither reads nor writes grow with the number
of upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.streaming.state import BATCH_ID, StateTable


class KeyedTable:
    """The table under ``path``.  Null is a key value like any other.

    The newest row of a key is the one with the highest ``version``, a column of the table,
    whatever order the rows came in; without ``version`` it is the one upserted last.

    ``deleted`` names a column that is true in rows that delete their key.  Such a row stays
    stored, unseen, so that an older one that comes in later does not bring the key back.
    """

    def __init__(self, path: str, keys: list[str], ddl: str, partition_by: tuple[str, ...] = (),
                 version: str | None = None, deleted: str | None = None, compact_every: int = 10):
        self.keys = list(keys)
        self.columns = schemas.column_names(ddl)
        self.version = version or BATCH_ID
        self.deleted = deleted
        self.rows = StateTable(path, "rows", ddl, partition_by, self._newest)
        self.compact_every = compact_every

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.columns if c not in self.keys]
        # Of rows with equal versions the largest wins, so that the order of upserts plays no part.
        order = F.struct(self.version, *values)
        picked = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("newest"))
        return picked.select(*self.keys, "newest.*").select(*self.columns)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of each key (among upserts with a batch id below ``before``, if given,
        which must not lie before the last compaction but one)."""
        newest = self._newest(self.rows.read(spark, before=before))
        return newest.where(~F.coalesce(self.deleted, F.lit(False))).drop(self.deleted) if self.deleted else newest

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Keys in ``updates`` take its values; other keys keep theirs."""
        self.rows.write(updates, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.rows.compact(updates.sparkSession, batch_id)
