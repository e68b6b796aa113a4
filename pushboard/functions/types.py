"""The five dashboard column types and how Spark types map onto them.

A dashboard table stores Int64, Double, String, Boolean and Datetime columns
only. Every Spark column is mapped to one of them (or rejected) by its type;
declared type names, as they appear in request logs, are mapped by name with
the same rules so that a log can be checked without the original frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT64 = "Int64"
DOUBLE = "Double"
STRING = "String"
BOOLEAN = "Boolean"
DATETIME = "Datetime"

# The destination type names, in the order the service documents them.
DEST_TYPES = (INT64, DOUBLE, STRING, BOOLEAN, DATETIME)

# The Spark type each destination type is stored as after conforming.
STORED_SPARK_TYPE = {
    INT64: T.LongType(),
    DOUBLE: T.DoubleType(),
    STRING: T.StringType(),
    BOOLEAN: T.BooleanType(),
    DATETIME: T.TimestampNTZType(),
}


class UnsupportedTypeError(ValueError):
    """A column whose type a dashboard table cannot store, or a repeated name."""


def dest_type_of(dt: T.DataType) -> str | None:
    """Destination type for a Spark data type, or None when it has none."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INT64
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return DOUBLE
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return STRING
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    return None


def check_schema(schema: T.StructType) -> list[tuple[str, str]]:
    """(name, destination type) per column; raises on an unsupported type or a repeated name."""
    seen: set[str] = set()
    out = []
    for field in schema.fields:
        if field.name in seen:
            raise UnsupportedTypeError(f"repeated column {field.name}")
        seen.add(field.name)
        dest = dest_type_of(field.dataType)
        if dest is None:
            raise UnsupportedTypeError(f"Unsupported type {field.dataType.simpleString()}")
        out.append((field.name, dest))
    return out


def parse_dest_type(name: str) -> str:
    """Canonical destination type for a stored type name, compared ignoring case."""
    for dest in DEST_TYPES:
        if dest.lower() == name.strip().lower():
            return dest
    raise UnsupportedTypeError(f"Unsupported type {name}")


# Declared Spark type names (trimmed, lower-cased) per destination type; decimal,
# char and varchar are matched by pattern below.
_INT_NAMES = ["tinyint", "smallint", "int", "integer", "bigint"]
_DOUBLE_NAMES = ["float", "double"]
_DATETIME_NAMES = ["date", "timestamp", "timestamp_ntz"]
_DECIMAL_PATTERN = r"^decimal(\(\s*[0-9]+\s*(,\s*[0-9]+\s*)?\))?$"
_CHAR_PATTERN = r"^(var)?char\(\s*[0-9]+\s*\)$"


def dest_type_of_name(type_name: Column) -> Column:
    """Column expression: destination type for a declared Spark type name, else null."""
    t = F.lower(F.trim(type_name))
    return (
        F.when(t.isin(_INT_NAMES), F.lit(INT64))
        .when(t.isin(_DOUBLE_NAMES) | t.rlike(_DECIMAL_PATTERN), F.lit(DOUBLE))
        .when((t == "string") | t.rlike(_CHAR_PATTERN), F.lit(STRING))
        .when(t == "boolean", F.lit(BOOLEAN))
        .when(t.isin(_DATETIME_NAMES), F.lit(DATETIME))
    )
