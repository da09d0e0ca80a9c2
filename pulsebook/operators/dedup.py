"""Exact de-duplication and upserts that keep one current row per key.

Both are single grouped aggregations: ``distinct`` combines repeats map-side before the
shuffle, and the upsert keeps the greatest ordering struct per key with a partial ``max``,
so a key delivered many times never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pulsebook.functions import latest_version


def dedup_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, all columns compared, NULL equal to NULL."""
    return df.distinct()


def upsert(stored: DataFrame | None, batch: DataFrame, key: str, order: Column) -> DataFrame:
    """Merge ``batch`` into ``stored``: per ``key`` the row with the greatest ``order`` wins,
    taken whole; keys not yet stored are inserted.

    Because the pick is a maximum, merging batches one after another gives the same table as
    merging all rows at once.
    """
    rows = batch if stored is None else stored.unionByName(batch)
    return latest_version(rows, key, order, batch.columns)
