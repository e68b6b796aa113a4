"""Conform a frame to the dashboard's five column types, and describe it.

Conforming is one ``select`` of casts built from the frame's schema, so it runs
inside whole-stage codegen with no Python: integers widen to ``bigint``, floats
and decimals become ``double`` (the nearest double), char and varchar become
``string``, and dates and timestamps become ``timestamp_ntz`` at the whole
second (zoned values as UTC wall-clock, dates at midnight). Names, order and
nulls are kept; NaN and infinities are kept too (the JSON encoder nulls them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions import types as dt
from pushboard.functions.columns import column
from pushboard.functions.datetimes import to_wall_seconds


def conformed_column(c: Column, spark_type: T.DataType) -> Column:
    """The conformed value of one column."""
    dest = dt.dest_type_of(spark_type)
    if dest is None:
        raise dt.UnsupportedTypeError(f"Unsupported type {spark_type.simpleString()}")
    if dest == dt.DATETIME:
        return to_wall_seconds(c, spark_type)
    return c.cast(dt.STORED_SPARK_TYPE[dest])


def conform(df: DataFrame) -> DataFrame:
    """Cast every column to its stored type; raises before any job on a bad column."""
    dt.check_schema(df.schema)
    places = [f"_{i}" for i in range(len(df.columns))]  # Spark can't tell names apart that differ only by case
    return df.toDF(*places).select([conformed_column(F.col(at), f.dataType).alias(f.name) for at, f in zip(places, df.schema.fields)])


def conformed_schema(schema: T.StructType) -> T.StructType:
    """The schema a frame with ``schema`` has after :func:`conform`."""
    return T.StructType(
        [T.StructField(name, dt.STORED_SPARK_TYPE[dest], True) for name, dest in dt.check_schema(schema)]
    )


def describe(df_or_schema) -> list[tuple[int, str, str, str]]:
    """The dashboard column list: (ordinal, column name, Spark type name, destination type)."""
    schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    pairs = dt.check_schema(schema)
    return [
        (i, name, field.dataType.simpleString(), dest)
        for i, ((name, dest), field) in enumerate(zip(pairs, schema.fields))
    ]


def column_list(df_or_schema) -> list[tuple[str, str]]:
    """(name, destination type) per column, in order."""
    schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    return dt.check_schema(schema)


def schema_of_columns(columns: list[tuple[str, str]]) -> T.StructType:
    """The stored Spark schema for a dashboard column list of (name, destination type)."""
    return T.StructType(
        [T.StructField(name, dt.STORED_SPARK_TYPE[dt.parse_dest_type(dest)], True) for name, dest in columns]
    )


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """Make a frame publishable: struct fields become ``parent_child`` columns, and
    arrays and maps become their JSON text. Other columns are kept as they are."""
    out = []

    def visit(prefix: str, path: Column, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                visit(f"{prefix}{sep}{f.name}", path.getField(f.name), f.dataType)
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            out.append(F.to_json(path).alias(prefix))
        else:
            out.append(path.alias(prefix))

    df = distinct_names(df)
    for f in df.schema.fields:
        visit(f.name, column(f.name), f.dataType)
    return df.select(out)


def distinct_names(df: DataFrame) -> DataFrame:
    """Rename columns whose names repeat ignoring case (``name``, ``Name``).

    Files written by Spark and most dashboards compare column names without
    case, so such columns cannot be stored side by side. Within each group the
    all-lower-case name (else the first) is kept and the others get ``_2``,
    ``_3`` and so on. Renaming is by position, which needs no name resolution.
    """
    groups: dict[str, list[int]] = {}
    for i, name in enumerate(df.columns):
        groups.setdefault(name.lower(), []).append(i)
    names = list(df.columns)
    for key, idxs in groups.items():
        if len(idxs) == 1:
            continue
        keep = next((i for i in idxs if df.columns[i] == key), idxs[0])
        n = 1
        for i in idxs:
            if i != keep:
                n += 1
                names[i] = f"{df.columns[i]}_{n}"
    return df.toDF(*names) if names != df.columns else df
