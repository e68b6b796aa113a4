"""The next row of a table in key order, without sorting it in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each shuffle partition; many small ones even out what lands in a partition.
RANGES_PER_PARTITION = 16


def with_next(frame: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``frame`` with ``next_<column>`` for each of ``columns``, from the next row by ascending ``key``; the last row gets the first's.

    The keys are cut into ranges at keys that occur. A row on such a boundary
    is also copied to the range before, and the first row to the last range, so
    each range finds all its rows' successors by itself. Rows that share a key
    follow each other in any order; a null key counts as the smallest.
    """
    spark = frame.sparkSession
    n = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = frame.withColumn("_key", F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("bigint"))
    points = [i / n for i in range(1, n)]
    first, cuts = keyed.agg(F.min("_key"), F.percentile_approx("_key", points, 10 * n)).first()
    cuts = np.array(sorted({*(cuts or ())} - {first}), np.int64)

    @F.arrow_udf("array<int>")
    def ranges(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, keys, "right")
        at_cut = (own > 0) & np.isin(keys, cuts)
        # Twice the range's number, and 1 more for a copy that only serves as a successor.
        copied = [[2 * at] + [2 * at - 1] * cut + [2 * len(cuts) + 1] * last for at, cut, last in zip(own.tolist(), at_cut.tolist(), (keys == first).tolist())]
        return pa.array(copied, pa.list_(pa.int32()))

    dealt = keyed.withColumn("_at", F.explode(ranges("_key"))).withColumn("_copy", F.col("_at") % 2 != 0)
    window = Window.partitionBy("_range").orderBy("_copy", "_key")
    following = {f"next_{name}": F.lead(name).over(window) for name in columns}
    return dealt.withColumn("_range", F.shiftright("_at", 1)).withColumns(following).where(~F.col("_copy")).drop("_key", "_at", "_copy", "_range")
