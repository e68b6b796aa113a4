"""Publishing frames and typed records to the table target under a save mode.

Every write is validated first (column types, repeated names, the save mode and
the stored column list), so a bad frame fails before anything is written or
removed. Existence is judged per table. The table is created by its first
write, also when the frame is empty. Save modes:

============  ===============  =========================================
mode          table absent     table present
============  ===============  =========================================
append        create           add the rows, duplicates kept
overwrite     create           stage the rows as a new version, then swap
errorifexists create           fail: ``table <t> already exists``
ignore        create           write nothing
============  ===============  =========================================

``error`` is a synonym of ``errorifexists``; ``default`` or no mode means
``errorifexists`` for frames and ``append`` for records and streams.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import decimal
import types
import typing
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.columns import column
from pushboard.operators.conform import conform
from pushboard.session import ship_package
from pushboard.sinks.table_target import TableExistsError, TableTarget

SAVE_MODES = ("append", "overwrite", "errorifexists", "ignore")


class SchemaMismatchError(ValueError):
    """The frame's columns differ from the stored columns of the table."""


class Outcome(str):
    """What a write did: ``create``, ``append``, ``overwrite`` or ``skip``; ``n_rows`` is the number of rows it wrote."""

    n_rows: int = 0


def _written(action: str, df: DataFrame, write: Callable[[DataFrame], object]) -> Outcome:
    """Run ``write`` on ``df`` and count its rows as they pass."""
    passing = Observation()
    write(df.observe(passing, F.count(F.lit(1)).alias("n_rows")))
    outcome = Outcome(action)
    outcome.n_rows = passing.get["n_rows"]
    return outcome


def normalize_mode(mode: str | None, source: str = "dataframe") -> str:
    """The save mode a request means, following the rules above."""
    if mode is None or mode.lower() == "default":
        return "errorifexists" if source == "dataframe" else "append"
    m = mode.lower()
    if m == "error":
        return "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode}")
    return m


def align_to_stored(df: DataFrame, stored: T.StructType, table: str) -> DataFrame:
    """Select the frame's columns by name in the stored order, or fail listing the differences."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in stored.fields}
    issues = [f"missing {n}" for n in want if n not in have]
    issues += [f"extra {n}" for n in have if n not in want]
    issues += [f"type {n}" for n in want if n in have and have[n] != want[n]]
    if issues:
        raise SchemaMismatchError(f"columns of table {table} differ: " + ", ".join(issues))
    return df.select([column(f.name) for f in stored.fields])


def publish(
    df: DataFrame,
    target: TableTarget,
    dataset: str,
    table: str,
    mode: str | None = "errorifexists",
    group: str | None = None,
) -> Outcome:
    """Publish ``df`` as ``dataset.table``; returns the action taken, with the number of rows written.

    A present table under ``errorifexists`` raises :class:`TableExistsError`.
    """
    spark = df.sparkSession
    m = normalize_mode(mode)
    conformed = conform(df)
    target.check_group(spark, group)
    if not target.exists(spark, dataset, table, group):
        return _written("create", conformed, lambda rows: target.write_version(rows, dataset, table, group))
    if m == "errorifexists":
        raise TableExistsError(f"table {table} already exists")
    if m == "ignore":
        return Outcome("skip")
    aligned = align_to_stored(conformed, target.schema(spark, dataset, table, group), table)
    if m == "append":
        return _written("append", aligned, lambda rows: target.append(rows, dataset, table, group))
    return _written("overwrite", aligned, lambda rows: target.write_version(rows, dataset, table, group))


def publish_new_rows(
    df: DataFrame, target: TableTarget, dataset: str, table: str, key: list[str], group: str | None = None
) -> Outcome:
    """Append the rows of ``df`` whose ``key`` the table doesn't hold yet; returns the action taken.

    The table is created by its first load. Stored rows are never changed, and
    only their key columns are read. Rows of ``df`` that share a new key are all added.
    """
    spark = df.sparkSession
    target.check_group(spark, group)
    if target.exists(spark, dataset, table, group):
        stored = target.read(spark, dataset, table, group).select(*(column(name).alias(f"_key{i}") for i, name in enumerate(key)))
        df = conform(df)
        same = [column(name).eqNullSafe(F.col(f"_key{i}")) for i, name in enumerate(key)]
        df = df.join(stored, same, "left_anti")
    return publish(df, target, dataset, table, "append", group)


def apply_retention(
    spark: SparkSession, target: TableTarget, dataset: str, table: str, n: int, order, group: str | None = None, newest: Column | None = None
) -> None:
    """First-in-first-out retention: rewrite the table to its newest ``n`` rows in ``order``.

    ``newest`` spares ranking all rows (see :func:`pushboard.operators.retention.keep_newest`).

    The kept rows are written as a new version, so the table is never
    rewritten in place and a failed trim leaves every row readable.
    """
    from pushboard.operators.retention import keep_newest

    stored = target.read(spark, dataset, table, group)
    target.write_version(keep_newest(stored, n, order, newest), dataset, table, group)


def truncate(spark: SparkSession, target: TableTarget, dataset: str, table: str, group: str | None = None) -> None:
    """Remove every row of a table, keeping its column list (a new, empty version)."""
    stored = target.schema(spark, dataset, table, group)
    target.write_version(spark.createDataFrame([], stored), dataset, table, group)


def declare(
    spark: SparkSession,
    target: TableTarget,
    dataset: str,
    schemas: dict[str, T.StructType],
    group: str | None = None,
) -> list[str]:
    """Create every absent table of a dataset, empty, with its conformed columns.

    Returns the names of the tables it created.
    """
    created = []
    for table, schema in schemas.items():
        if not target.exists(spark, dataset, table, group):
            target.write_version(conform(spark.createDataFrame([], schema)), dataset, table, group)
            created.append(table)
    return created


def publish_dataset(
    frames: dict[str, DataFrame],
    target: TableTarget,
    dataset: str,
    mode: str | None = "errorifexists",
    group: str | None = None,
) -> dict[str, Outcome]:
    """Publish several tables into one dataset: validate all, declare all, then write one by one.

    Nothing is written when any table has an unsupported column, a repeated
    name, or (under ``errorifexists``) already exists.
    """
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    m = normalize_mode(mode)
    conformed = {name: conform(df) for name, df in frames.items()}
    target.check_group(spark, group)
    present = {name for name in conformed if target.exists(spark, dataset, name, group)}
    if m == "errorifexists" and present:
        raise TableExistsError(f"table {sorted(present)[0]} already exists")
    for name in present:
        align_to_stored(conformed[name], target.schema(spark, dataset, name, group), name)
    declare(spark, target, dataset, {n: df.schema for n, df in conformed.items()}, group)
    actions = {}
    for name, df in conformed.items():
        if name not in present:
            actions[name] = _written("create", df, lambda rows, name=name: target.append(rows, dataset, name, group))
        elif m == "ignore":
            actions[name] = Outcome("skip")
        else:
            actions[name] = publish(df, target, dataset, name, m, group)
    return actions


# -- typed records --------------------------------------------------------------

_RECORD_TYPES = [
    (bool, T.BooleanType()),
    (int, T.LongType()),
    (float, T.DoubleType()),
    (decimal.Decimal, T.DoubleType()),
    (str, T.StringType()),
    (_dt.datetime, T.TimestampNTZType()),
    (_dt.date, T.DateType()),
]


def _spark_type_of_hint(hint) -> T.DataType:
    args = typing.get_args(hint)
    if typing.get_origin(hint) in (typing.Union, types.UnionType):
        inner = [a for a in args if a is not type(None)]
        if len(inner) == 1:
            return _spark_type_of_hint(inner[0])
    for py, spark_type in _RECORD_TYPES:
        if hint is py:
            return spark_type
    raise TypeError(f"Unsupported type {getattr(hint, '__name__', hint)}")


def record_schema(record_type) -> T.StructType:
    """Columns of a dataclass or NamedTuple record type, in declaration order.

    ``int`` is Int64, ``float`` and ``Decimal`` are Double, ``str`` String,
    ``bool`` Boolean, and ``date`` and ``datetime`` are Datetime (wall-clock
    values; those with a time zone in UTC). ``Optional`` fields are allowed; every column is nullable.
    """
    hints = typing.get_type_hints(record_type)
    if dataclasses.is_dataclass(record_type):
        names = [f.name for f in dataclasses.fields(record_type)]
    elif hasattr(record_type, "_fields"):
        names = list(record_type._fields)
    else:
        raise TypeError("records must be dataclasses or NamedTuples")
    return T.StructType([T.StructField(n, _spark_type_of_hint(hints[n]), True) for n in names])


def records_frame(spark: SparkSession, records, record_type) -> DataFrame:
    """A frame of typed records (an RDD or a local list) with columns from the record type."""
    schema = record_schema(record_type)
    ship_package(spark)
    names = schema.fieldNames()

    def row(record) -> tuple:
        return tuple(_stored_value(getattr(record, name)) for name in names)

    return spark.createDataFrame(records.map(row) if hasattr(records, "map") else [row(record) for record in records], schema)


def _stored_value(value):
    """A decimal as the nearest float and a zoned datetime in UTC; anything else as it is."""
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, _dt.datetime) and value.tzinfo is not None:
        return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value


def publish_records(
    spark: SparkSession,
    records,
    record_type,
    target: TableTarget,
    dataset: str,
    table: str,
    append: bool = True,
    group: str | None = None,
) -> str:
    """Publish typed records; ``append=False`` clears the table once before loading."""
    df = records_frame(spark, records, record_type)
    if append:
        return publish(df, target, dataset, table, "append", group)
    return publish(df, target, dataset, table, "overwrite", group)
