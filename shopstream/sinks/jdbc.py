"""Storing report rows in an external relational database over JDBC.

Two ways: replace the table (definition included), or empty it and insert
the rows in batches while keeping its definition (indexes, grants, column
types chosen by the database owner).  Both use Spark's JDBC writer, which
writes each partition over its own connection in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc_overwrite(df: DataFrame, url: str, table: str,
                         properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table`` from ``df``'s schema, then insert the rows."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def write_jdbc_truncate_load(df: DataFrame, url: str, table: str,
                             properties: dict[str, str] | None = None,
                             batch_size: int = 1000) -> None:
    """Empty ``table`` (keeping its definition) and insert the rows in batches."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
