"""Reading the warehouse tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Columns are
bound by name to the fixed schemas in :mod:`shopstream.schemas`, so only the
columns a query selects reach the scan (column pruning) and filters on them
are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas
from shopstream.session import path_join


def table_path(root: str, name: str) -> str:
    return path_join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table and bind it to its fixed schema by column name."""
    df = spark.read.parquet(table_path(root, name))
    ddl = schemas.TABLES.get(name)
    return df if ddl is None else df.to(schemas.struct_of(ddl))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
