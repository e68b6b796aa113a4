"""Delivery from the executors against a made-up service that spools every call."""

import json
import os

import pytest

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import cut_batches
from pushboard.operators.delivery import deliver
from pushboard.sinks.format_sink import register
from pushboard.sinks.push import PushTarget
from pushboard.sinks.push_publish import publish_push, publish_push_partitions
from tests.fakes import SpoolService

URI = "https://dashboards.invalid/v1.0/myorg"


def _events(spark, n, parts=6):
    return spark.createDataFrame(
        [(i, f"e{i}", float(i) / 3) for i in range(n)], "event_id long, kind string, value double"
    ).repartition(parts)


def _row_calls(service):
    return [c for c in service.calls() if c["method"] == "POST" and c["url"].endswith("/rows")]


def test_keyed_publish_sends_every_row_once_in_lane_order(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"))
    receipts = publish_push(
        _events(spark, 103), PushTarget(URI, service), "Events", "events", "event_id",
        os.path.join(workdir, "receipts"), lanes=3, batch_size=10,
    ).collect()
    calls = _row_calls(service)
    assert len(calls) == len(receipts) == sum(-(-n // 10) for n in (35, 34, 34))
    assert all(r["status"] == 200 for r in receipts)
    sent = [row["event_id"] for c in calls for row in json.loads(c["body"])["rows"]]
    assert sorted(sent) == list(range(103))
    by_lane = {}
    for c in calls:
        keys = [row["event_id"] for row in json.loads(c["body"])["rows"]]
        assert len(keys) <= 10 and keys == sorted(keys)
        by_lane.setdefault(keys[0] % 3, []).append(keys[0])
    for firsts in by_lane.values():
        assert firsts == sorted(firsts)
    creates = [c for c in service.calls() if "/datasets?" in c["url"]]
    assert len(creates) == 1 and creates[0]["t"] < calls[0]["t"]


def test_first_failure_stops_its_lane_only(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"), refuse='"event_id":20,')
    encoded = encode_rows(_events(spark, 60), keep=["event_id"])
    batches = cut_batches(encoded, "event_id", lanes=2, batch_size=5)
    receipts = deliver(
        batches, PushTarget(URI, service), URI + "/rows", os.path.join(workdir, "r"), max_lanes=2, on_error="record"
    ).collect()
    lane0 = sorted((r["batch_no"], r["status"]) for r in receipts if r["lane"] == 0)
    lane1 = sorted((r["batch_no"], r["status"]) for r in receipts if r["lane"] == 1)
    assert lane0 == [(0, 200), (1, 200), (2, 400)]
    assert lane1 == [(b, 200) for b in range(6)]


def test_raise_mode_fails_the_job(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"), refuse='"event_id":3,')
    with pytest.raises(Exception, match="bad row"):
        publish_push(_events(spark, 10), PushTarget(URI, service), "Events", "events", "event_id",
                     os.path.join(workdir, "receipts"), lanes=1, batch_size=2)


def test_unkeyed_publish_caps_lanes(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"))
    receipts = publish_push_partitions(
        _events(spark, 77, parts=8), PushTarget(URI, service), "Events", "events",
        os.path.join(workdir, "receipts"), max_partitions=5, batch_size=10,
    ).collect()
    assert len({r["lane"] for r in receipts}) <= 5
    assert sum(r["n_rows"] for r in receipts) == 77
    assert all(0 < r["n_rows"] <= 10 for r in receipts)


def test_format_writer_checks_options_before_any_call(spark, workdir):
    register(spark)
    spool = os.path.join(workdir, "spool")
    df = _events(spark, 25, parts=2)

    def base():
        return df.write.format("pushboard").option("uri", URI).option("send_factory", "tests.fakes:spool_factory")

    with pytest.raises(Exception, match="'dataset' must be specified"):
        base().option("table", "t").option("spool", spool).mode("append").save()
    with pytest.raises(Exception, match="'table' must be specified"):
        base().option("dataset", "d").option("spool", spool).mode("append").save()
    assert not os.path.exists(spool)
    base().option("dataset", "d").option("table", "t").option("spool", spool).option("batchSize", 10).mode(
        "append"
    ).save()
    calls = _row_calls(SpoolService(spool))
    sent = sorted(row["event_id"] for c in calls for row in json.loads(c["body"])["rows"])
    assert sent == list(range(25)) and all(len(json.loads(c["body"])["rows"]) <= 10 for c in calls)
    with pytest.raises(Exception):
        df.write.format("pushboard").option("dataset", "d").option("table", "t").mode("ignore").save()


def test_redeliver_rounds_until_accepted_or_limit(spark, workdir):
    from pushboard.operators.delivery import redeliver

    service = SpoolService(os.path.join(workdir, "spool"), refuse="never")
    # Batches made up for the test: lane 0 has a batch that is always refused.
    rows = [
        (1, 0, 0, 3, URI + "/rows", '{"rows":[1,2,3],"note":"never"}'),
        (1, 0, 1, 2, URI + "/rows", '{"rows":[4,5]}'),
        (1, 1, 0, 1, URI + "/rows", '{"rows":[6]}'),
        (2, 0, 0, 1, URI + "/rows", '{"rows":[7]}'),
    ]
    batches = spark.createDataFrame(rows, "request_id long, lane int, batch_no int, n_rows int, url string, body string")
    receipts = redeliver(batches, PushTarget(URI, service), os.path.join(workdir, "r"), max_rounds=3).collect()
    got = sorted((r["round"], r["request_id"], r["lane"], r["batch_no"], r["status"] or 0, r["status_text"] == "not sent") for r in receipts)
    assert got == [
        (1, 1, 0, 0, 400, False), (1, 1, 1, 0, 200, False), (1, 2, 0, 0, 200, False),
        (2, 1, 0, 0, 400, False), (3, 1, 0, 0, 400, False), (3, 1, 0, 1, 0, True),
    ]


def test_a_refusal_is_raised_after_all_receipts_are_stored(spark, workdir):
    from pushboard.operators.delivery import DeliveryError, deliver

    service = SpoolService(os.path.join(workdir, "spool"), refuse="never")
    # Batches made up for the test: the second one of lane 0 is refused.
    rows = [(0, 0, 1, '{"rows":[1]}'), (0, 1, 1, '{"rows":[2],"note":"never"}'), (0, 2, 1, '{"rows":[3]}'), *((1, n, 1, '{"rows":[4]}') for n in range(5))]
    batches = spark.createDataFrame(rows, "lane int, batch_no int, n_rows int, body string")
    path = os.path.join(workdir, "r")
    with pytest.raises(DeliveryError, match="lane 0 batch 1"):
        deliver(batches, PushTarget(URI, service), URI + "/rows", path, max_lanes=2)
    stored = sorted((r["lane"], r["batch_no"], r["status"]) for r in spark.read.parquet(path).collect())
    assert stored == [(0, 0, 200), (0, 1, 400), *((1, n, 200) for n in range(5))]
    assert len(_row_calls(service)) == 7


def test_stream_form_of_the_format_writer(spark, workdir):
    register(spark)
    source = os.path.join(workdir, "source")
    _events(spark, 40, parts=4).write.parquet(source)
    spool = os.path.join(workdir, "spool")
    stream = spark.readStream.schema("event_id long, kind string, value double").option(
        "maxFilesPerTrigger", 2
    ).parquet(source)
    query = (
        stream.writeStream.format("pushboard")
        .option("dataset", "d").option("table", "t").option("uri", URI)
        .option("send_factory", "tests.fakes:spool_factory").option("spool", spool).option("batchSize", 7)
        .option("checkpointLocation", os.path.join(workdir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    calls = _row_calls(SpoolService(spool))
    sent = sorted(row["event_id"] for c in calls for row in json.loads(c["body"])["rows"])
    assert sent == list(range(40)) and all(len(json.loads(c["body"])["rows"]) <= 7 for c in calls)
    assert not [c for c in SpoolService(spool).calls() if c["method"] == "DELETE"]


def test_catalog_calls_follow_the_rest_layout(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"))
    target = PushTarget(URI, service)
    gid, did, _ = target.prepare("Sales", {"Orders": [("id", "Int64"), ("when", "Datetime")]}, "append")
    target.replace_columns(did, "Orders items", [("id", "Int64")], group_id="g 1")
    target.clear(did, "Orders")
    calls = [(c["method"], c["url"]) for c in service.calls()]
    assert calls == [
        ("GET", URI + "/datasets"),
        ("POST", URI + "/datasets?retentionPolicy=basicFIFO"),
        ("PUT", URI + "/groups/g%201/datasets/ds-1/tables/Orders%20items"),
        ("DELETE", URI + "/datasets/ds-1/tables/Orders/rows"),
    ]
    created = json.loads(service.calls()[1]["body"])
    assert created == {
        "name": "Sales",
        "tables": [{"name": "Orders", "columns": [{"name": "id", "dataType": "Int64"}, {"name": "when", "dataType": "Datetime"}]}],
    }


def test_receipts_are_classified_like_replies(spark, workdir):
    from pushboard.operators.replies import with_outcome

    service = SpoolService(os.path.join(workdir, "spool"), refuse='"event_id":4,')
    encoded = encode_rows(_events(spark, 10), keep=["event_id"])
    receipts = deliver(
        cut_batches(encoded, "event_id", lanes=1, batch_size=3), PushTarget(URI, service), URI + "/rows",
        os.path.join(workdir, "r"), max_lanes=1, on_error="record",
    )
    got = sorted((r["batch_no"], r["ok"], r["error"]) for r in with_outcome(receipts).collect())
    assert got == [(0, True, None), (1, False, "bad row")]


def test_calls_are_bounded_in_bytes_and_wide_rows_travel_alone(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"))
    texts = ["é" * (i % 97) for i in range(3000)] + ["w" * 5000, "", None, "日" * 1000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string").repartition(3)
    publish_push_partitions(
        rows, PushTarget("https://dashboards.invalid/v1.0", service), "Library", "documents", os.path.join(workdir, "receipts"), max_bytes=2000
    )
    bodies = [call["body"] for call in service.calls() if call["url"].endswith("/rows")]
    sent = [json.loads(body)["rows"] for body in bodies]
    assert all(len(body.encode()) <= 2000 or len(rows) == 1 for body, rows in zip(bodies, sent))
    assert sorted((row["id"], row["text"]) for rows in sent for row in rows) == sorted(enumerate(texts))
    assert len(bodies) <= 2 * sum(len(body.encode()) for body in bodies) / 2000 + 3


def test_a_refusal_fails_the_format_writer_without_repeating_calls(spark, workdir):
    register(spark)
    spool = os.path.join(workdir, "spool")
    writer = _events(spark, 40, parts=4).write.format("pushboard").option("uri", URI).option("send_factory", "tests.fakes:refusing_factory")
    with pytest.raises(Exception, match="bad row"):
        writer.options(dataset="d", table="t", spool=spool, refuse='"event_id": 17,', batchSize=3).mode("append").save()
    sent = [row["event_id"] for call in _row_calls(SpoolService(spool)) for row in json.loads(call["body"])["rows"]]
    assert len(sent) == len(set(sent)) and 17 in sent and len(sent) > 30  # only the calls after the refused one are missing
