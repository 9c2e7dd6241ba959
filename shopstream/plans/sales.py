"""Sale-detail jobs over the loosely typed daily sale table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import sales
from shopstream.session import job_folder, path_join
from shopstream.sinks.bulk import write_bulk_documents
from shopstream.sources.tables import read_table

DEFAULT_DT = "2025-11-09"


def sale_detail_day(spark: SparkSession, root: str, dt: str = DEFAULT_DT) -> DataFrame:
    """One day of the sale-detail table."""
    return sales.sale_detail_day(read_table(spark, root, "sale_detail_raw"), dt)


def sale_detail_conform(spark: SparkSession, root: str) -> DataFrame:
    """All sale details cast to fixed types."""
    return sales.conform(read_table(spark, root, "sale_detail_raw"))


def sale_detail_export(spark: SparkSession, root: str, dt: str = DEFAULT_DT,
                       out_dir: str | None = None) -> DataFrame:
    """Export one day as bulk-load documents with stable ids; return the rows.

    Only the requested day is read.  The day's folder of the export is replaced as a
    whole, also by a day without rows, so a re-run leaves one copy of today's state.
    """
    day = sales.conform(sales.sale_detail_day(read_table(spark, root, "sale_detail_raw"), dt))
    docs = sales.sale_documents(day)
    out_dir = out_dir or job_folder(spark, "sale_export")
    write_bulk_documents(docs, path_join(out_dir, f"dt={dt}"), "doc_id", "document")
    return docs.select("doc_id", *sales.SALE_COLUMNS)


def sales_by_buyer_group(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per top category, gender and decade of age."""
    return sales.buyer_groups(read_table(spark, root, "sale_detail_raw"))
