"""Pushing to datasets that exist already, several tables at once, and the capped format writer."""

import decimal
import json
import os

import pytest

from pushboard.sinks import format_sink
from pushboard.sinks.format_sink import capped_writer, register
from pushboard.sinks.push import PushTarget, ServiceError
from pushboard.sinks.push_publish import publish_push_partitions, push_dataset
from tests.fakes import ListingService, SpoolService

URI = "https://dashboards.invalid/v1.0/myorg"
TABLE = "/groups/g%201/datasets/d1/tables/Orders/rows"


@pytest.fixture()
def service(workdir):
    return ListingService(os.path.join(workdir, "spool"))


def _changes(service):
    return [(c["method"], c["url"].removeprefix(URI)) for c in service.calls() if c["method"] != "GET"]


@pytest.mark.parametrize("mode,calls", [("append", [("POST", TABLE)]), ("overwrite", [("DELETE", TABLE), ("POST", TABLE)]), ("ignore", [])])
def test_save_modes_on_an_existing_table(spark, workdir, service, mode, calls):
    rows = spark.range(3).coalesce(1)
    receipts = publish_push_partitions(rows, PushTarget(URI, service), "Sales", "Orders", os.path.join(workdir, "r"), mode, "Finance")
    assert _changes(service) == calls and receipts.count() == calls.count(("POST", TABLE))


@pytest.mark.parametrize("table,mode,group,message", [
    ("Orders", "errorifexists", "Finance", "table Orders already exists"),
    ("Refunds", "append", "Finance", "table Refunds is not declared in dataset Sales"),
    ("Orders", "append", "finance", "group finance not found"),
])
def test_refused_before_any_change(spark, workdir, service, table, mode, group, message):
    with pytest.raises(ServiceError, match=message):
        publish_push_partitions(spark.range(3), PushTarget(URI, service), "Sales", table, os.path.join(workdir, "r"), mode, group)
    assert _changes(service) == []


def test_all_tables_are_checked_and_declared_before_rows_are_sent(spark, workdir):
    service = SpoolService(os.path.join(workdir, "spool"))
    target = PushTarget(URI, service)
    frames = {"A": spark.range(5).coalesce(1), "B": spark.createDataFrame([(1, [2])], "id long, list array<int>")}
    with pytest.raises(Exception, match="Unsupported type"):
        push_dataset(frames, target, "New", os.path.join(workdir, "r"))
    assert not os.path.exists(service.folder)
    with pytest.raises(ValueError, match="retention"):
        push_dataset({"A": frames["A"]}, target, "New", os.path.join(workdir, "r"), retention="forever")
    receipts = push_dataset({"A": frames["A"], "B": frames["B"].select("id")}, target, "New", os.path.join(workdir, "r"), retention="none")
    assert sorted((r["table_name"], r["n_rows"]) for r in receipts.collect()) == [("A", 5), ("B", 1)]
    create, first, second = (c for c in service.calls() if c["method"] == "POST")
    assert create["url"].endswith("/datasets?retentionPolicy=none") and [t["name"] for t in json.loads(create["body"])["tables"]] == ["A", "B"]
    assert first["url"].endswith("/A/rows") and second["url"].endswith("/B/rows")


@pytest.mark.parametrize("capped", [True, False])
def test_written_decimals_are_the_nearest_doubles(spark, workdir, capped):
    service = SpoolService(os.path.join(workdir, "spool"))
    amounts = [decimal.Decimal(n * 7919**4 + 1) / 100 for n in range(1, 400)]
    frame = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id long, amount decimal(22,2)").repartition(9)
    register(spark)
    writer = capped_writer(frame, 2) if capped else frame.write.format("pushboard")
    writer.options(dataset="Sales", table="New", uri=URI, send_factory="tests.fakes:spool_factory", spool=service.folder).mode("append").save()
    calls = [c for c in service.calls() if c["url"].endswith("/rows")]
    rows = {row["id"]: row["amount"] for c in calls for row in json.loads(c["body"])["rows"]}
    assert rows == {i: float(a) for i, a in enumerate(amounts)} and (len(calls) == 2) == capped


def test_a_capped_writer_sends_a_large_frame_in_passes_and_clears_once(spark, workdir, monkeypatch):
    monkeypatch.setattr(format_sink, "FILE_ROWS", 10)
    monkeypatch.setattr(format_sink, "LANE_BYTES", 1)
    service = SpoolService(os.path.join(workdir, "spool"))
    register(spark)
    writer = capped_writer(spark.range(0, 95, 1, 3), 2)
    writer.options(dataset="Sales", table="New", uri=URI, send_factory="tests.fakes:spool_factory", spool=service.folder).mode("overwrite").save()
    calls = service.calls()
    sent = [[row["id"] for row in json.loads(c["body"])["rows"]] for c in calls if c["method"] == "POST" and c["url"].endswith("/rows")]
    assert sorted(i for ids in sent for i in ids) == list(range(95)) and max(map(len, sent)) == 10
    assert sum(c["method"] == "DELETE" for c in calls) <= 1
