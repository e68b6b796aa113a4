"""The classic sink cases: one record, more partitions than lanes, more rows than a batch, and save modes."""

import dataclasses
import datetime as dt
import json
import os
from typing import Optional

import pytest

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import cap_partitions
from pushboard.operators.delivery import deliver_partitions
from pushboard.sinks.publish import records_frame
from pushboard.sinks.push import PushTarget
from pushboard.sinks.push_publish import publish_push_partitions
from tests.fakes import SpoolService

URI = "https://dashboards.invalid/v1.0/myorg"
# A fixed time stands in for "now" so that results are repeatable.
FIXED_NOW = dt.datetime(2015, 1, 1, 5, 0, 0)


@dataclasses.dataclass
class Person:
    name: Optional[str]
    age: Optional[int]
    birthday: Optional[dt.date]
    timestamp: Optional[dt.datetime]


def _people(spark, n, partitions=1):
    rows = [Person(f"Person{i}", i, dt.date(2015, 1, 1), FIXED_NOW) for i in range(n)]
    return records_frame(spark, spark.sparkContext.parallelize(rows, partitions), Person)


def _row_calls(service):
    return [c for c in service.calls() if c["method"] == "POST" and c["url"].endswith("/rows")]


def _push(spark, df, workdir, batch_size=10_000):
    service = SpoolService(os.path.join(workdir, "spool"))
    receipts = publish_push_partitions(
        df, PushTarget(URI, service), "Test", "People", os.path.join(workdir, "receipts"), batch_size=batch_size
    ).collect()
    return service, receipts


def test_single_record(spark, workdir):
    df = records_frame(spark, [Person("Joe", 24, dt.date(2015, 1, 1), FIXED_NOW)], Person)
    service, receipts = _push(spark, df, workdir)
    assert [r["n_rows"] for r in receipts] == [1]
    row = json.loads(_row_calls(service)[0]["body"])["rows"][0]
    assert row == {"name": "Joe", "age": 24, "birthday": "2015-01-01 00:00:00", "timestamp": "2015-01-01 05:00:00"}


def test_more_partitions_than_lanes(spark, workdir):
    service, receipts = _push(spark, _people(spark, 6, partitions=6), workdir)
    assert len({r["lane"] for r in receipts}) <= 5
    assert sum(r["n_rows"] for r in receipts) == 6


def test_more_rows_than_a_batch(spark, workdir):
    service, receipts = _push(spark, _people(spark, 10_001), workdir)
    assert sorted(r["n_rows"] for r in receipts) == [1, 10_000]
    sent = sorted(row["age"] for c in _row_calls(service) for row in json.loads(c["body"])["rows"])
    assert sent == list(range(10_001))


def test_an_empty_partition_between_full_ones_gives_no_batch(spark, workdir):
    parts = spark.sparkContext.parallelize([[0, 1], [], [2, 3]], 3).flatMap(lambda p: [(x,) for x in p])
    df = spark.createDataFrame(parts, "k long")
    service = SpoolService(os.path.join(workdir, "spool"))
    receipts = deliver_partitions(
        cap_partitions(encode_rows(df), 5), PushTarget(URI, service), URI + "/rows",
        os.path.join(workdir, "receipts"), batch_size=2,
    ).collect()
    assert sorted((r["lane"], r["n_rows"]) for r in receipts) == [(0, 2), (2, 2)]
