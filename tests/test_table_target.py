"""Save modes, staged rewrites, truncation, schema changes and retention on the table target."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pushboard.operators.evolve import evolve_table
from pushboard.operators.retention import keep_newest, keep_newest_per
from pushboard.sinks.publish import  normalize_mode, publish_dataset, publish_new_rows


def _people(spark, ids, name="Joe"):
    return spark.createDataFrame([(i, name, 24) for i in ids], "id long, name string, age int")


def test_modes_are_read_ignoring_case_and_unknown_modes_fail():
    assert normalize_mode("OVERWRITE") == "overwrite"
    assert normalize_mode("error") == "errorifexists"
    assert normalize_mode(None) == "errorifexists"
    assert normalize_mode("default", source="records") == "append"
    with pytest.raises(ValueError, match="unknown save mode upsert"):
        normalize_mode("upsert")


def test_keep_newest_ranks_in_parallel(spark):
    df = spark.createDataFrame([(i % 50, i) for i in range(400)] + [(None, 999)], "ts long, id long")
    order = [F.col("ts").desc_nulls_last(), F.col("id").desc()]
    kept = keep_newest(df, 120, order)
    assert "TakeOrdered" not in kept._jdf.queryExecution().toString() and "SinglePartition" not in kept._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    want = sorted(sorted(((t, i) for t, i in [(i % 50, i) for i in range(400)]), reverse=True)[:120])
    assert sorted(tuple(r) for r in kept.collect()) == want


def test_keep_newest_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(30)] + [("b", i) for i in range(3)] + [(None, 7)], "g string, id long")
    kept = keep_newest_per(df, 5, "g", [F.col("id").desc()]).collect()
    assert sorted((r["g"] or "", r["id"]) for r in kept) == [("", 7)] + [("a", i) for i in range(25, 30)] + [("b", i) for i in range(3)]


def test_cuts_per_group_keep_user_columns(spark):
    df = spark.createDataFrame(
        [("a", i, i % 3) for i in range(20)] + [("b", i, 7) for i in range(4)], "g string, id long, lane int"
    )
    kept = keep_newest_per(df, 5, "g", [F.col("id").desc()]).collect()
    assert sorted((r["g"], r["id"], r["lane"]) for r in kept) == (
        [("a", i, i % 3) for i in range(15, 20)] + [("b", i, 7) for i in range(4)]
    )
