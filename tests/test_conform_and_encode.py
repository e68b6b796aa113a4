"""Conforming, describing, encoding and decoding, on a frame with one column of every type."""

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.json_rows import decode_bodies, encode_rows
from pushboard.functions.types import UnsupportedTypeError
from pushboard.operators.batching import cut_batches
from pushboard.operators.conform import column_list, conform, describe

ALL_TYPES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("t8", T.ByteType()),
        T.StructField("t16", T.ShortType()),
        T.StructField("t32", T.IntegerType()),
        T.StructField("t64", T.LongType()),
        T.StructField("f32", T.FloatType()),
        T.StructField("f64", T.DoubleType()),
        T.StructField("dec", T.DecimalType(22, 2)),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("d", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ntz", T.TimestampNTZType()),
        T.StructField("odd name.with dot", T.StringType()),
    ]
)

UTC = dt.timezone.utc
ROWS = [
    (1, 127, 32767, 2147483647, 2**53 + 1, 0.1, float("nan"), Decimal("99999999999999999999.99"),
     'quote " newline \n tab \t é 字', True, dt.date(1900, 1, 1),
     dt.datetime(2024, 5, 6, 7, 8, 9, 987000, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 500000), "x"),
    (2, -128, -32768, -2147483648, -(2**63), float("inf"), float("-inf"), Decimal("-0.01"),
     "", False, dt.date(2100, 12, 31), dt.datetime(1970, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 1), None),
    (3, None, None, None, None, None, -0.0, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, ALL_TYPES)


def test_describe_maps_every_type(frame):
    assert [(n, t) for _, n, _, t in describe(frame)] == [
        ("id", "Int64"), ("t8", "Int64"), ("t16", "Int64"), ("t32", "Int64"), ("t64", "Int64"),
        ("f32", "Double"), ("f64", "Double"), ("dec", "Double"), ("s", "String"), ("b", "Boolean"),
        ("d", "Datetime"), ("ts", "Datetime"), ("ntz", "Datetime"), ("odd name.with dot", "String"),
    ]


def test_conform_values(frame):
    out = {r["id"]: r for r in conform(frame).collect()}
    first = out[1]
    assert first["t64"] == 2**53 + 1
    assert first["f32"] == float(np.float32(0.1))
    assert math.isnan(first["f64"])
    assert first["dec"] == 1e20
    assert first["ts"] == dt.datetime(2024, 5, 6, 7, 8, 9)
    assert first["ntz"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert first["d"] == dt.datetime(1900, 1, 1)
    assert out[2]["f32"] == float("inf") and out[2]["ts"] == dt.datetime(1970, 1, 1)
    assert all(out[3][c] is None for c in ["t8", "t16", "t32", "t64", "f32", "dec", "s", "b", "d", "ts", "ntz"])
    assert [f.dataType for f in conform(frame).schema.fields][:5] == [T.LongType()] * 5


def test_conform_has_no_python(frame):
    plan = conform(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "ddl",
    ["a array<int>", "a map<string,int>", "a struct<x:int>", "a binary", "a interval day to second", "a void"],
)
def test_unsupported_types_fail_before_any_job(spark, ddl):
    df = spark.createDataFrame([], ddl)
    with pytest.raises(UnsupportedTypeError, match="Unsupported type"):
        conform(df)


def test_repeated_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "a")
    with pytest.raises(UnsupportedTypeError, match="repeated column a"):
        conform(df)


def test_encode_rows_wire_format(frame):
    out = {r["id"]: json.loads(r["json"]) for r in encode_rows(frame, keep=["id"]).collect()}
    first, second, third = out[1], out[2], out[3]
    assert list(first) == [f.name for f in ALL_TYPES.fields]
    assert first["t64"] == 2**53 + 1
    assert first["f64"] is None and second["f32"] is None and second["f64"] is None
    assert first["s"] == 'quote " newline \n tab \t é 字'
    assert first["ts"] == "2024-05-06 07:08:09" and first["ntz"] == "1969-12-31 23:59:59"
    assert first["d"] == "1900-01-01 00:00:00" and second["d"] == "2100-12-31 00:00:00"
    assert all(k in third for k in first) and third["s"] is None


def test_round_trip_through_batches(spark, frame):
    encoded = encode_rows(frame, keep=["id"])
    batches = cut_batches(encoded, "id", lanes=2, batch_size=2)
    decoded = decode_bodies(batches, column_list(frame))
    want = conform(frame).select(
        *[
            F.when(F.isnan(c) | F.col(c).isin(float("inf"), float("-inf")), None).otherwise(F.col(c)).alias(c)
            if c in ("f32", "f64", "dec") else F.col(f"`{c}`")
            for c in frame.columns
        ]
    )
    assert sorted(decoded.collect(), key=lambda r: r["id"]) == sorted(want.collect(), key=lambda r: r["id"])


def test_decode_fails_on_bad_datetime_text(spark):
    bad = spark.createDataFrame([('{"rows":[{"when":"yesterday"}]}',)], "body string")
    with pytest.raises(Exception):
        decode_bodies(bad, [("when", "Datetime")]).collect()


def test_encoding_has_no_python(frame):
    plan = encode_rows(frame, keep=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flatten_nested_makes_frames_publishable(spark):
    from pushboard.operators.conform import flatten_nested

    df = spark.createDataFrame(
        [(1, ("a", 2), [1, 2], {"k": 1}, "x", "y")],
        "id long, address struct<city:string,zip:int>, tags array<int>, m map<string,int>, Name string, name string",
    )
    flat = flatten_nested(df)
    assert flat.columns == ["id", "address_city", "address_zip", "tags", "m", "Name_2", "name"]
    row = flat.first()
    assert (row["address_city"], row["address_zip"], row["tags"], row["m"]) == ("a", 2, "[1,2]", '{"k":1}')
    assert conform(flat).columns == flat.columns
