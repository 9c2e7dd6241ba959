"""Colon-joined composite keys, the layout of a key-value store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def colon_key(*cols: str | Column) -> Column:
    """Join key parts with ``:`` and no escaping (a ``:`` inside a part is kept)."""
    return F.concat_ws(":", *[F.col(c) if isinstance(c, str) else c for c in cols])


def split_colon_key(key: str | Column, parts: int) -> list[Column]:
    """Split a colon-joined key back into ``parts`` columns.

    The last part takes the rest of the key, so a ``:`` inside the last part
    survives; a ``:`` inside an earlier part cannot be told apart from a
    separator, which is why tables here keep key parts as separate columns.
    """
    c = F.col(key) if isinstance(key, str) else key
    pieces = F.split(c, ":", parts)
    return [F.get(pieces, i) for i in range(parts)]
