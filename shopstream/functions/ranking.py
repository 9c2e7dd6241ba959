"""Rendering rankings as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranking_json(entries: Column | str, name_field: str, value_field: str) -> Column:
    """An ordered array of structs as ``[{"<name>":<value>},...]``.

    Each element becomes a one-member object whose name is ``name_field`` and
    whose value is ``value_field`` as a JSON number; names are JSON-escaped.
    """
    arr = F.col(entries) if isinstance(entries, str) else entries
    return F.to_json(F.transform(arr, lambda e: F.create_map(e[name_field], e[value_field])))
