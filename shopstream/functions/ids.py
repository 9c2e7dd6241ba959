"""Comma-joined id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ids(col: Column | str) -> Column:
    """Split a comma-joined id list into its non-empty pieces.

    Pieces are kept exactly as written (no trimming, so ``' 4'`` differs from
    ``'4'``); a repeated piece stays repeated; empty pieces, such as those of a
    trailing comma or ``,,``, are dropped.  A null list gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, ",", -1), lambda piece: piece != F.lit(""))
