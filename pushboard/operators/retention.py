"""First-in-first-out retention: keep only the newest N rows of a table.

Spark tables have no arrival order, so the caller names the order (newest
first) and a tie-break. Rows tying on every order column at the cut are
interchangeable. Rows are ranked in parallel, so no task receives the newest
rows of all others, however many rows are kept.

If the order begins with a column whose largest values are newest, the cut is
found by selection: two quantiles of that column enclose it, rows are counted
above, between and below them, and the range that holds the cut is narrowed the
same way if it still has many. Rows above the last range are kept and those below it left out by a plain filter; only the few
within it are moved and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.columns import column, unused_prefix
from pushboard.functions.datetimes import ntz_unix_micros
from pushboard.operators.batching import lane_positions

#: Quantiles to choose from, and rounds of counting at most.
RANGES, ROUNDS = 100, 5
#: A range with no more rows is sorted in one task.
FEW_ROWS = 10_000


def _cut(df: DataFrame, n: int, group: Column, order: list[Column], max_groups: int | None) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    own = unused_prefix(df.columns)
    ranked = lane_positions(df, group, order, max_groups, lane_name=f"{own}lane", pos_name=f"{own}pos")
    return ranked.where(F.col(f"{own}pos") < n).select([column(name) for name in df.columns])


def _as_number(df: DataFrame, value: Column) -> Column:
    """``value`` as a number of the same order, so that it compares alike in every session time zone."""
    kind = df.select(value).schema[0].dataType
    if isinstance(kind, T.TimestampNTZType):
        return ntz_unix_micros(value)
    return F.unix_micros(value) if isinstance(kind, T.TimestampType) else F.unix_date(value) if isinstance(kind, T.DateType) else value


def _range_of_cut(df: DataFrame, n: int, newest: Column) -> tuple[Column, Column, int, int]:
    """Which rows are certainly among the ``n`` newest, which of the others may be, and the numbers of both."""
    above, within, n_above = F.lit(False), F.lit(True), 0
    for _ in range(ROUNDS):
        values = df.where(within).select(newest.alias("value"))
        shares = [i / RANGES for i in range(RANGES + 1)]
        found, known = values.agg(F.percentile_approx("value", shares, 100 * RANGES), F.count("value")).first()
        near = int(RANGES * max(1 - (n - n_above) / known, 0)) if known else 0
        found = [found[max(near - 1, 0)], found[min(near + 2, RANGES)]] if found else []
        bounds = sorted({bound for bound in found if bound == bound})  # without NaN, which is above all
        # Range i is from bound i - 1 up to, but without, bound i. Nulls are oldest.
        passed = sum(((F.col("value") >= bound).cast("int") for bound in bounds), F.lit(0))
        counts = dict(values.groupBy(F.when(F.col("value").isNull(), -1).otherwise(passed).alias("range")).count().collect())
        cut = None
        for i in sorted(counts, reverse=True):
            if n_above + counts[i] > n:
                cut = i
                break
            n_above += counts[i]
        if cut is None:
            return above | within, F.lit(False), n_above, 0
        if cut == -1:
            higher, lower = newest.isNotNull(), F.lit(False)
        else:
            higher = newest >= bounds[cut] if cut < len(bounds) else F.lit(False)
            lower = newest.isNull() | (newest < bounds[cut - 1]) if cut else newest.isNull()
        higher, lower = F.coalesce(higher, F.lit(False)), F.coalesce(lower, F.lit(False))
        above, within = above | (within & higher), within & ~higher & ~lower
        if counts[cut] <= FEW_ROWS or len(counts) == 1:
            break
    return above, within, n_above, counts[cut]


def keep_newest(df: DataFrame, n: int, order: list[Column], newest: Column | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (all rows if fewer).

    ``newest`` is the number or time by which ``order`` begins, in descending
    order with nulls last. With it, only rows near the cut are ranked.
    """
    if newest is None or n <= 0:
        return _cut(df, n, F.lit(0), order, 1)
    above, within, n_above, n_within = _range_of_cut(df, n, _as_number(df, newest))
    if not n_within:
        return df.where(above)
    near, left = df.where(within), n - n_above
    return df.where(above).union(near.orderBy(*order).limit(left) if n_within <= FEW_ROWS else _cut(near, left, F.lit(0), order, 1))


def keep_newest_per(df: DataFrame, n: int, by: str, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` of every group of column ``by``; null is a group too."""
    return _cut(df, n, column(by), order, None)
