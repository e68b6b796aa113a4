"""Values that must arrive unchanged: odd numbers, deep nesting, clock changes and lossy conversions."""

import dataclasses
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from pushboard.functions.datetimes import wire_text
from pushboard.operators.evolve import evolve
from pushboard.operators.messages import keyword_matches
from pushboard.sinks.publish import records_frame
from pushboard.sources.people_files import parse_person_json


def test_long_numbers_and_deep_nesting_are_valid_json():
    assert parse_person_json('{"name":"A","age":' + "9" * 5000 + "}") == ("ok", "A", None, None)
    deep = '{"name":"B","x":' + "[" * 20000 + "]" * 20000 + ',"age":3}'
    assert parse_person_json(deep) == ("ok", "B", 3, None)
    assert parse_person_json(deep.replace("]]", "],]", 1))[0] == "rejected"


@pytest.mark.parametrize("zone", ["America/New_York", "America/Sao_Paulo", "UTC"])
def test_wire_text_ignores_clock_changes_of_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00.9' AS t, DATE'2018-11-04' AS d")
        types = {f.name: f.dataType for f in df.schema.fields}
        row = df.select(wire_text(F.col("t"), types["t"]), wire_text(F.col("d"), types["d"])).first()
        assert tuple(row) == ("2026-03-08 02:30:00", "2018-11-04 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@dataclasses.dataclass
class Reading:
    amount: decimal.Decimal
    at: dt.datetime


def test_records_keep_small_decimals_and_move_zoned_times_to_utc(spark):
    at = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    row = records_frame(spark, [Reading(decimal.Decimal("0.000000000012"), at)], Reading).first()
    assert tuple(row) == (1.2e-11, dt.datetime(2026, 5, 1, 10))


@pytest.mark.parametrize(("value", "to"), [(1.7, "Int64"), (5.0, "Boolean")])
def test_evolve_fails_on_a_lossy_conversion(spark, value, to):
    df = spark.createDataFrame([(value,)], "x double")
    with pytest.raises(Exception, match="cannot convert column x"):
        evolve(df, [("x", to)]).collect()
    assert evolve(spark.createDataFrame([(7.0,), (None,)], "x double"), [("x", "Int64")]).collect() == [(7,), (None,)]


def test_a_hundred_keywords(spark):
    words = [f"word{i:03d}" for i in range(100)]
    messages = spark.sql("SELECT 1L AS msg_id, TIMESTAMP'2026-11-02' AS received_at, 'late Word007' AS text UNION ALL SELECT 1L, TIMESTAMP'2026-11-01', 'WORD000 word099'")
    assert sorted(r["keyword"] for r in keyword_matches(messages, words).collect()) == ["word000", "word099"]
