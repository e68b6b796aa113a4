"""Write lanes and batches: the shape of a delivery.

The service accepts at most ``max_partitions`` concurrent add-rows calls and at
most ``batch_size`` rows per call. Two forms are offered:

* :func:`cap_partitions` narrows a frame to the lane cap with ``coalesce`` (no
  shuffle, never widens); each remaining partition is one lane and is cut into
  consecutive batches as it streams past, so nothing is repeatable across runs
  but nothing moves between machines either.
* :func:`lane_positions` and :func:`cut_batches` give repeatable, keyed
  batches: a row's lane comes from its key, and its position within the lane
  is its rank in key order. Ranks are computed without a single-task window:
  rows are range-partitioned on (lane, key), each partition counts its rows per
  lane, a tiny prefix sum over those counts gives every partition its starting
  offset, and a row's position is that offset plus its index in the partition.
  A lane holding a third of all rows is therefore spread over many tasks.
  The ranged rows are stored in the shared folder before counting:
  Spark samples range bounds afresh for every evaluation of a plan, so the
  counts and the rows must come from one stored copy to agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pushboard.functions.columns import column, unused_prefix
from pushboard.session import staged

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_MAX_PARTITIONS = 5

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def cap_partitions(df: DataFrame, max_partitions: int = DEFAULT_MAX_PARTITIONS, shuffle: bool = False) -> DataFrame:
    """At most ``max_partitions`` partitions; ``coalesce`` unless a shuffle is asked for.

    ``coalesce`` never widens and moves no rows between machines, but it also
    narrows the stage feeding it; pass ``shuffle=True`` for heavy inputs so the
    upstream work keeps its parallelism and only the writers are capped.
    """
    if max_partitions < 1:
        raise ValueError("max_partitions must be at least 1")
    return df.repartition(max_partitions) if shuffle else df.coalesce(max_partitions)


def check_batch_size(batch_size: int | None) -> int:
    size = DEFAULT_BATCH_SIZE if batch_size is None else batch_size
    if size < 1:
        raise ValueError("batch size must be at least 1")
    return size


def key_lane(key: Column, lanes: int) -> Column:
    """Lane of a key: ``key`` modulo ``lanes``, never negative."""
    return F.pmod(key, F.lit(lanes)).cast("int")


def lane_positions(
    df: DataFrame,
    lane: Column,
    order: list[Column],
    max_lanes: int | None,
    partitions: int | None = None,
    lane_name: str = "lane",
    pos_name: str = "pos",
) -> DataFrame:
    """Add ``lane`` and ``pos``, the 0-based rank of each row within its lane in ``order``.

    Rows equal in every ``order`` column are ranked by a hash of the whole row,
    so ranks are repeatable; rows equal in every column are interchangeable and
    are told apart by their input position, so that even a group of copies
    holding a third of all rows is split across partitions.
    ``max_lanes`` bounds the number of lanes: the per-partition counts then hold
    at most ``partitions + max_lanes`` rows and are broadcast back. Without a
    bound (None) they are joined like any other table.
    """
    own = unused_prefix(df.columns)
    data_cols = [column(c) for c in df.columns]
    # Identical rows tie on everything above; their input position splits them so
    # that a group of copies holding a large share of the rows still spreads over
    # several range partitions. Which copy takes which position does not change
    # any batch's content.
    keyed = df.select(
        *data_cols,
        lane.alias(f"{own}lane"),
        (F.xxhash64(*data_cols) if data_cols else F.lit(0)).alias(f"{own}tie"),
        F.monotonically_increasing_id().alias(f"{own}copy"),
    )
    sort_keys = [F.col(f"{own}lane"), *order, F.col(f"{own}tie"), F.col(f"{own}copy")]
    # Without an explicit count, adaptive execution may merge small adjacent
    # ranges; the count of shuffle partitions stays an upper bound.
    spread = keyed.repartitionByRange(partitions, *sort_keys) if partitions else keyed.repartitionByRange(*sort_keys)
    mid = F.monotonically_increasing_id()
    ranged = staged(
        spread
        .sortWithinPartitions(*sort_keys)
        .drop(f"{own}tie", f"{own}copy")
        .withColumn(f"{own}pid", F.shiftright(mid, _LOCAL_BITS))
        .withColumn(f"{own}local", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = ranged.groupBy(F.col(f"{own}pid").alias("pid"), F.col(f"{own}lane").alias("lane")).agg(
        F.count(F.lit(1)).alias("n"), F.min(f"{own}local").alias("first")
    )
    before = Window.partitionBy("lane").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    offsets = counts.select(F.col("pid").alias(f"{own}of_pid"), F.col("lane").alias(f"{own}of_lane"), shift.alias(f"{own}shift"))
    if max_lanes is not None:
        offsets = F.broadcast(offsets)
    same = (F.col(f"{own}pid") == F.col(f"{own}of_pid")) & F.col(f"{own}lane").eqNullSafe(F.col(f"{own}of_lane"))
    return ranged.join(offsets, same).select(
        *data_cols, F.col(f"{own}lane").alias(lane_name), (F.col(f"{own}local") + F.col(f"{own}shift")).alias(pos_name)
    )


def batch_numbers(positioned: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no``: batch k of a lane holds positions ``k*size`` to ``k*size + size - 1``."""
    size = check_batch_size(batch_size)
    return positioned.withColumn("batch_no", F.floor(F.col("pos") / F.lit(size)).cast("int"))


def cut_batches(
    encoded: DataFrame,
    key: str,
    lanes: int = DEFAULT_MAX_PARTITIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    json_col: str = "json",
) -> DataFrame:
    """Repeatable batches of encoded rows: one row per (lane, batch_no).

    ``encoded`` holds the key column and one JSON object per row in
    ``json_col``. Lane is the key modulo ``lanes``; within a lane rows go in
    ascending key order. Columns: lane, batch_no, n_rows, min_key, max_key and
    body, the request body ``{"rows":[...]}`` with the objects in order. Each
    group holds at most ``batch_size`` rows, so no task gathers more than one
    batch per group.
    """
    size = check_batch_size(batch_size)
    positioned = lane_positions(encoded, key_lane(F.col(key), lanes), [F.col(key)], max_lanes=lanes)
    numbered = batch_numbers(positioned, size)
    return numbered.groupBy("lane", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.concat(
            F.lit('{"rows":['),
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("pos", json_col))), lambda s: s[json_col]),
                ",",
            ),
            F.lit("]}"),
        ).alias("body"),
    )
