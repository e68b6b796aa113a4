"""Row encoding to the service's JSON, and decoding of stored batch bodies.

A row is one JSON object keyed by column name, every key present: integers
exactly, doubles as numbers (NaN and infinities as ``null``), text escaped,
booleans, datetimes as ``yyyy-MM-dd HH:mm:ss`` text and nulls as ``null``. A
batch body is ``{"rows":[...]}``. Both directions are built-in expressions
(``to_json`` and ``from_json``), so they stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.columns import quoted
from pushboard.functions.datetimes import WIRE_PATTERN
from pushboard.operators.conform import conform, schema_of_columns

_TO_JSON_OPTIONS = {"ignoreNullFields": "false"}


def finite_or_null(c: Column) -> Column:
    """A double column with NaN and both infinities replaced by null."""
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def _wire_value(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.DoubleType):
        return finite_or_null(c)
    return F.date_format(c, WIRE_PATTERN) if isinstance(dt, T.TimestampNTZType) else c


def encode_rows(df: DataFrame, keep: list[str] | None = None, json_col: str = "json") -> DataFrame:
    """Conform ``df`` and encode each row; ``keep`` names conformed columns carried alongside.

    Columns are taken by position, so names that differ only by case (``age``, ``Age``) each get their key.
    """
    conformed = conform(df)
    places = {f.name: f"_{i}" for i, f in enumerate(conformed.schema.fields)}
    values = [_wire_value(F.col(places[f.name]), f.dataType).alias(f.name) for f in conformed.schema.fields]
    kept = [F.col(places[name]).alias(name) for name in keep or []]
    return conformed.toDF(*places.values()).select(*kept, F.to_json(F.struct(*values), _TO_JSON_OPTIONS).alias(json_col))


def _wire_schema(columns: list[tuple[str, str]]) -> T.StructType:
    stored = schema_of_columns(columns)
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
            for f in stored.fields
        ]
    )


def decode_bodies(batches: DataFrame, columns: list[tuple[str, str]], body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One typed row per object of every stored body, typed by the column list.

    ``columns`` is the destination column list of (name, type); ``keep`` names
    columns of ``batches`` repeated after them on each row. Datetimes are
    parsed from the wire pattern. Malformed bodies and unparsable datetimes
    fail the job rather than turning into nulls.
    """
    wire = _wire_schema(columns)
    body_schema = T.StructType([T.StructField("rows", T.ArrayType(wire, True), True)])
    kept = F.struct(*keep) if keep else F.lit(None)
    parsed = batches.select(F.from_json(F.col(body_col), body_schema, {"mode": "FAILFAST"}).alias("_b"), kept.alias("_k"))
    rows = parsed.select("_k", F.explode("_b.rows").alias("_r"))
    stored = schema_of_columns(columns)
    out = []
    for f in stored.fields:
        c = F.col(f"_r.{quoted(f.name)}")
        if isinstance(f.dataType, T.TimestampNTZType):
            parsed_ts = F.try_to_timestamp(c, F.lit(WIRE_PATTERN)).cast(T.TimestampNTZType())
            c = F.when(
                c.isNotNull() & parsed_ts.isNull(),
                F.raise_error(F.concat(F.lit("unparsable datetime text: "), c)),
            ).otherwise(F.to_timestamp_ntz(c, F.lit(WIRE_PATTERN)))
        out.append(c.alias(f.name))
    return rows.select(*out, *(F.col(f"_k.{quoted(name)}") for name in keep or []))
