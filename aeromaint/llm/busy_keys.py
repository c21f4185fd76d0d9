"""Lookups in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BUSY_KEYS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """``rows`` that have a match in ``table``, with its columns.

    ``table`` has one row per key, with the number of ``rows`` of that key in
    ``count``; ``total`` is their sum.  A plain join sends all rows of a key to
    one task.  Keys with more than one row in 1000 are fewer than 1000, so these
    are broadcast, and their rows stay spread as they are.  Null keys match none.
    """
    is_busy = F.col(count) * MOST_BUSY_KEYS > total
    busy = table.where(is_busy)
    others = rows.join(F.broadcast(busy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(busy), key).unionByName(others.join(table.where(~is_busy), key))
