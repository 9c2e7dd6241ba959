"""Catalog tables: replacing, and emptying-then-loading with a kept definition."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream.session import path_join


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Replace ``table`` (definition and rows) with ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def attach_tables(spark: SparkSession, database: str, location: str, names: Iterable[str]) -> None:
    """Make tables that an earlier run stored under ``location`` known to this catalog.

    For a new process whose catalog does not outlive its session.
    """
    ensure_database(spark, database, location)
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path_join(location, name)}'")


def truncate_and_load(df: DataFrame, table: str, schema: StructType,
                      path: str | None = None) -> None:
    """Empty ``table`` and insert ``df``, keeping the table's definition.

    The table is created with ``schema`` the first time; later loads insert
    by position into the existing definition.
    """
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{where}")
    df.select(*[f.name for f in schema.fields]).write.insertInto(table, overwrite=True)


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, failing on a missing column
    or a type that differs; extra columns are left out."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])
