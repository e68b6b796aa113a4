"""Lanes, positions and batches: bounds, order, repeatability and the partition cap."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import cap_partitions, cut_batches, key_lane, lane_positions


def _frame(spark, keys):
    return spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")


@pytest.mark.parametrize("n", [0, 1, 6, 7, 8, 14])
def test_batch_edges(spark, n):
    size = 7
    df = _frame(spark, range(n))
    batches = cut_batches(encode_rows(df, keep=["k"]), "k", lanes=1, batch_size=size).collect()
    assert len(batches) == math.ceil(n / size)
    assert sorted(b["n_rows"] for b in batches) == sorted(
        [size] * (n // size) + ([n % size] if n % size else [])
    )
    for b in batches:
        rows = json.loads(b["body"])["rows"]
        assert len(rows) == b["n_rows"] and 0 < len(rows) <= size
        assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_positions_match_brute_force_with_repeats_and_negatives(spark):
    rng = random.Random(7)
    keys = [rng.randint(-50, 50) for _ in range(500)] + [13] * 40  # a hot key
    df = _frame(spark, keys).repartition(6)
    got = lane_positions(df, key_lane(F.col("k"), 3), [F.col("k")], max_lanes=3, partitions=5).collect()
    by_lane = {}
    for r in got:
        by_lane.setdefault(r["lane"], []).append((r["pos"], r["k"]))
    for lane, items in by_lane.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        want = sorted(k for k in keys if k % 3 == lane)
        assert [k for _, k in items] == want


def test_batches_are_repeatable(spark):
    df = _frame(spark, [random.Random(3).randint(0, 10**9) for _ in range(300)])
    enc = encode_rows(df, keep=["k"])
    a = sorted(tuple(r) for r in cut_batches(enc, "k", 4, 25).collect())
    b = sorted(tuple(r) for r in cut_batches(enc.repartition(3), "k", 4, 25).collect())
    assert a == b


def test_cap_partitions_narrows_without_shuffle_and_never_widens(spark):
    df = _frame(spark, range(100)).repartition(8)
    capped = cap_partitions(df, 5)
    assert capped.rdd.getNumPartitions() == 5
    assert "Exchange" not in capped._jdf.queryExecution().executedPlan().toString().split("Coalesce")[0]
    assert sorted(r["k"] for r in capped.collect()) == list(range(100))
    small = spark.range(10, numPartitions=2)
    assert cap_partitions(small, 5).rdd.getNumPartitions() == 2


def test_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="batch size must be at least 1"):
        cut_batches(encode_rows(_frame(spark, [1]), keep=["k"]), "k", 1, 0)


def test_a_large_group_of_copies_is_split_across_partitions(spark):
    df = spark.createDataFrame([(7, "same")] * 300 + [(i, "x") for i in range(100)], "k long, v string").repartition(4)
    positioned = lane_positions(df, F.lit(0), [F.col("k")], max_lanes=1, partitions=4)
    per_partition = positioned.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_partition) < 300
    assert sorted(r["pos"] for r in positioned.collect()) == list(range(400))
