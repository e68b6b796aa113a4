"""Stream publishing: replayed micro-batches, restarts from the checkpoint, clearing once, retention."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pushboard.streaming import feeds
from pushboard.streaming.stream_sink import  read_file_stream


def _write_part(spark, source, rows, name):
    df = spark.createDataFrame(rows, "msg_id long, received_at timestamp, created_at timestamp, text string")
    df.coalesce(1).write.parquet(os.path.join(source, name))


SCHEMA_DDL = "msg_id long, received_at timestamp, created_at timestamp, text string"


def _rows(lo, hi):
    import datetime as dt

    base = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    return [(i, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i), f"post {i}") for i in range(lo, hi)]


def _feed(batch):
    return batch.select(F.col("msg_id").alias("id"), "created_at", "text")


def test_push_stream_sends_every_row_once_across_a_restart(spark, workdir):
    import json

    from pushboard.sinks.push import PushTarget
    from pushboard.streaming.push_stream import push_stream
    from tests.fakes import SpoolService

    stage = os.path.join(workdir, "stage")
    _write_part(spark, stage, _rows(0, 12), "a")
    _write_part(spark, stage, _rows(12, 30), "b")
    source = os.path.join(workdir, "source")
    os.makedirs(source)
    schema = spark.read.parquet(os.path.join(stage, "a")).schema
    service = SpoolService(os.path.join(workdir, "spool"))
    target = PushTarget("https://dashboards.invalid/v1.0", service)

    def arrive(name):
        for f in os.listdir(os.path.join(stage, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(stage, name, f), os.path.join(source, f"{name}-{f}"))

    def run():
        q = push_stream(
            read_file_stream(spark, source, schema), target, "Social", "Messages",
            os.path.join(workdir, "receipts"), os.path.join(workdir, "ckpt"), key="msg_id", lanes=2, batch_size=5,
        )
        q.awaitTermination()

    arrive("a")
    run()
    arrive("b")
    run()
    sent = sorted(
        row["msg_id"]
        for c in service.calls() if c["method"] == "POST" and c["url"].endswith("/rows")
        for row in json.loads(c["body"])["rows"]
    )
    assert sent == list(range(30))


@pytest.mark.parametrize("key", [None, "msg_id"])
@pytest.mark.parametrize("before", [0, 3])
def test_push_stream_resumes_after_an_outage(spark, workdir, key, before):
    import json

    from pushboard.sinks.push import PushTarget
    from pushboard.streaming.push_stream import push_stream
    from tests.fakes import OutageService

    source = os.path.join(workdir, "source")
    _write_part(spark, workdir, _rows(0, 100), "source")
    schema = spark.read.parquet(source).schema
    service = OutageService(os.path.join(workdir, "spool"), before)
    open(service.folder + ".down", "w").close()
    os.makedirs(service.folder)

    def run():
        push_stream(
            read_file_stream(spark, source, schema), PushTarget("https://dashboards.invalid/v1.0", service), "Social", "Messages",
            os.path.join(workdir, "receipts"), os.path.join(workdir, "ckpt"), key=key, lanes=1, batch_size=10,
        ).awaitTermination()

    def held():
        calls = (call for call in service.calls() if call["url"].endswith("/rows"))
        return sorted(row["msg_id"] for call in calls for row in json.loads(call["body"])["rows"])

    for _ in range(2):  # a restart during the outage fails again and loses nothing
        with pytest.raises(StreamingQueryException):
            run()
        assert len(held()) == 10 * before
    os.rename(service.folder + ".down", service.folder + ".up")
    run()
    run()
    assert held() == list(range(100))
