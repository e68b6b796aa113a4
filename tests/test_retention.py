"""Retention by selection: equal to sorting, for all kinds of values, and without moving most rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pushboard.operators import retention
from pushboard.operators.retention import keep_newest


def _values(kind, rng):
    drawn = [rng.choice([None, rng.randint(0, 40), rng.randint(0, 10**6)]) for _ in range(700)]
    if kind == "double":
        return [rng.choice([None, math.nan, math.inf, -math.inf, rng.random()]) for _ in drawn]
    if kind == "date":
        return [None if v is None else dt.date(1960, 1, 1) + dt.timedelta(days=v % 30_000) for v in drawn]
    if kind == "timestamp_ntz":
        return [None if v is None else dt.datetime(1969, 12, 31, 23) + dt.timedelta(seconds=v / 7) for v in drawn]
    return drawn


def _newest_first(row):
    value = row[0]
    if value is None:
        return (2, 0, -row[1])
    if isinstance(value, float):
        return (0, 0, -row[1]) if math.isnan(value) else (1, -value, -row[1])
    return (1, -(value - type(value)(1900, 1, 1)).total_seconds() if isinstance(value, dt.date) else -value, -row[1])


@pytest.mark.parametrize("kind", ["long", "double", "date", "timestamp_ntz"])
def test_kept_rows_equal_those_of_a_sort(spark, monkeypatch, kind):
    monkeypatch.setattr(retention, "FEW_ROWS", 5)
    monkeypatch.setattr(retention, "RANGES", 8)
    rows = [(value, i) for i, value in enumerate(_values(kind, random.Random(kind)))]
    frame = spark.createDataFrame(rows, f"at {kind}, id long").repartition(4).cache()
    for n in (0, 1, 37, 350, 699, 700, 9000):
        kept = keep_newest(frame, n, [F.col("at").desc_nulls_last(), F.col("id").desc()], newest=F.col("at"))
        assert sorted(row["id"] for row in kept.collect()) == sorted(i for _, i in sorted(rows, key=_newest_first)[:n])


def test_few_rows_near_the_cut_are_sorted_and_no_others_are_moved(spark):
    frame = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("at"), "id")
    kept = keep_newest(frame, 30_000, [F.col("at").desc(), F.col("id").desc()], newest=F.col("at"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 30_000 and "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_columns_named_like_helpers_survive(spark):
    names = ["_tie", "_lane", "_copy", "_first", "__pos", "lane", "pos"]
    frame = spark.createDataFrame([tuple(range(i, i + 7)) for i in range(30)], ", ".join(f"{name} long" for name in names))
    for newest in (None, F.col("_tie")):
        kept = keep_newest(frame, 3, [F.col("_tie").desc()], newest=newest)
        assert kept.columns == names and sorted(map(tuple, kept.collect())) == [tuple(range(i, i + 7)) for i in (27, 28, 29)]
