"""Bulk-load files for a search index: an action line, then the document.

Each document is written as two lines, ``{"index":{"_id":"<id>"}}`` and the
document itself, by ordinary parallel text writes.  An export replaces its
folder as a whole, so re-running it never duplicates documents or leaves old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, id_col: str, doc_col: str) -> DataFrame:
    action = F.to_json(F.struct(F.struct(F.col(id_col).alias("_id")).alias("index")))
    return docs.withColumn("value", F.concat_ws("\n", action, F.col(doc_col)))


def write_bulk_documents(docs: DataFrame, path: str, id_col: str, doc_col: str,
                         partition_by: str | None = None) -> None:
    """Write ``docs`` as bulk-load text under ``path``."""
    lines = bulk_lines(docs, id_col, doc_col)
    writer = lines.select("value", *([partition_by] if partition_by else [])).write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)

