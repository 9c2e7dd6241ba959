"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb_views(root)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame, sample: int = 5) -> None:
    columns = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    exp = rows_of(expected.rename(columns=str.lower), columns)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:sample]
        extra = [r for r in got if r not in set(exp)][:sample]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(exp)}; "
            f"missing {missing}; extra {extra}")
