"""Column profile of a frame before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.columns import column
from pushboard.functions.types import check_schema


def _distinct_key(name: str, dt: T.DataType):
    c = column(name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # All NaNs are one value and -0.0 equals 0.0.
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: destination type, rows, nulls, non-finite values and distinct values.

    All counts come from one aggregation over the frame; exact distinct
    counts are planned by Spark as one expanded aggregate.
    """
    dest = dict(check_schema(df.schema))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = column(f.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            bad = F.isnan(c) | c.isin(float("inf"), float("-inf"))
            aggs.append(F.sum(F.when(bad, 1).otherwise(0)).alias(f"_nf{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_nf{i}"))
        aggs.append(F.count_distinct(_distinct_key(f.name, f.dataType)).alias(f"_nd{i}"))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(dest[f.name]).alias("dest_type"),
                F.col("_rows").alias("n_rows"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("n_null"),
                F.coalesce(F.col(f"_nf{i}"), F.lit(0)).cast("bigint").alias("n_nonfinite"),
                F.col(f"_nd{i}").alias("n_distinct"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return totals.select(F.inline(rows))
