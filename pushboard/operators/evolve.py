"""Changing a table's column list and rewriting its stored rows to match.

Kept columns are converted to their new type, new columns are null and dropped
columns disappear. The rewrite is staged as a new table version, so a value
that cannot be converted without loss fails the job and the old rows stay current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.columns import column
from pushboard.functions.datetimes import WIRE_PATTERN
from pushboard.functions.types import STORED_SPARK_TYPE, parse_dest_type
from pushboard.sinks.table_target import TableTarget


_TEXT_OR_TIME = (T.StringType, T.TimestampNTZType)


def _strict_convert(c: Column, src: T.DataType, dst: T.DataType, name: str) -> Column:
    if src == dst:
        return c
    if isinstance(dst, T.TimestampNTZType) and isinstance(src, T.StringType):
        converted = F.try_to_timestamp(c, F.lit(WIRE_PATTERN)).cast(dst)
        converted = F.when(converted.isNotNull(), F.to_timestamp_ntz(c, F.lit(WIRE_PATTERN)))
    else:
        converted = c.try_cast(dst)
        if not isinstance(src, _TEXT_OR_TIME) and not isinstance(dst, _TEXT_OR_TIME):
            converted = F.when(converted.cast(src) == c, converted)  # a number that changes is not converted
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert column {name} value "), c.cast("string"))),
    ).otherwise(converted)


def evolve(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``df`` reshaped to the column list of (name, destination type), in that order."""
    have = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, dest in columns:
        dst = STORED_SPARK_TYPE[parse_dest_type(dest)]
        if name in have:
            out.append(_strict_convert(column(name), have[name], dst, name).cast(dst).alias(name))
        else:
            out.append(F.lit(None).cast(dst).alias(name))
    return df.select(out)


def evolve_table(
    spark: SparkSession, target: TableTarget, dataset: str, table: str, columns: list[tuple[str, str]],
    group: str | None = None,
) -> None:
    """Rewrite a stored table to a new column list as a new version (stage, then swap)."""
    stored = target.read(spark, dataset, table, group)
    target.write_version(evolve(stored, columns), dataset, table, group)
