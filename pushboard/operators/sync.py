"""Comparing a table with its source, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.functions.columns import column, unused_prefix


def compare_rows(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of either frame: ``change`` and the source's other columns.

    ``change`` is ``added`` (only in the source), ``removed`` (only stored; its
    columns are null), ``updated`` (some column differs) or ``unchanged``. Nulls
    equal nulls and NaN equals NaN. Both frames have the same columns, and no key twice.
    """
    own = unused_prefix(source.columns)
    old = stored.select(column(key).alias(f"{own}key"), F.struct(*(column(name) for name in source.columns)).alias(f"{own}old"))
    new = source.select(F.struct(*(column(name) for name in source.columns)).alias(f"{own}new"))
    was, now = F.col(f"{own}old"), F.col(f"{own}new")
    joined = old.join(new, F.col(f"{own}key").eqNullSafe(now[key]), "full")
    change = F.when(was.isNull(), "added").when(now.isNull(), "removed").when(was.eqNullSafe(now), "unchanged").otherwise("updated")
    others = [now[name].alias(name) for name in source.columns if name != key]
    return joined.select(F.when(now.isNull(), F.col(f"{own}key")).otherwise(now[key]).alias(key), change.alias("change"), *others)
