"""Catalog resolution on a small made-up catalog with the awkward cases spelled out."""

import json

import pytest
from pyspark.sql import functions as F

from pushboard.operators import catalog

REQUEST_DDL = (
    "request_id long, group_name string, dataset_name string, table_name string, mode string, source string, "
    "batch_size int, max_partitions int, n_partitions int, n_rows long, "
    "column_names array<string>, column_types array<string>"
)


@pytest.fixture(scope="module")
def catalog_frames(spark):
    # Workspaces, datasets and requests made up for the test.
    workspaces = spark.createDataFrame(
        [("g-ops", "Ops", 0), ("g-fin-1", "Finance", 1), ("g-fin-2", "Finance", 2), ("g-ops-lower", "ops", 3),
         ("g-sup", "support ", 4)],
        "group_id string, group_name string, listed_pos int",
    )
    destinations = spark.createDataFrame(
        [
            ("d-own", None, None, "sales", 0, "Orders", "id", "Int64", 0),
            ("d-own", None, None, "sales", 0, "Orders", "id", "Int64", 0),
            ("d-own", None, None, "sales", 0, "Orders", "amount", "double", 1),
            ("d-own", None, None, "sales", 0, "Orders", "Age", "STRING", 2),
            ("d-own-2", None, None, "sales", 5, "Other", "x", "String", 0),
            ("d-fin", "g-fin-1", "Finance", "sales", 0, "Orders", "id", "Int64", 0),
        ],
        "dataset_id string, group_id string, group_name string, dataset_name string, listed_pos int, "
        "table_name string, column_name string, data_type string, ordinal int",
    )
    requests = spark.createDataFrame(
        [
            (1, None, "sales", "Orders", "append", "dataframe", None, None, 8, 10,
             ["id", "amount", "age", "id"], ["bigint", "decimal(10,2)", "int", "string"]),
            (2, "Finance", "sales", "Orders", "APPEND", "records", 10, 5, 8, 10, ["id"], ["int"]),
            (3, "finance", "sales", "Orders", "append", "records", 10, 5, 8, 10, ["id"], ["int"]),
            (4, "support", "sales", "Orders", "append", "records", 10, 5, 8, 10, ["id"], ["int"]),
            (5, None, "sales", "Missing", None, "dataframe", 10, 5, 8, 10, ["a b", "c/d"], ["VARCHAR(5)", " Date "]),
            (6, None, "sales", "Orders", None, "dataframe", 0, 5, 8, 10, ["id"], ["int"]),
            (7, None, "sales", "Orders", "upsert", "stream", 0, 5, 8, 10, ["id"], ["int"]),
            (8, None, "sales", "Orders", "ignore", "stream", 10, 5, 8, 10, ["id"], ["int"]),
            (9, None, "new set", "T", "default", "stream", 10, 5, 8, 10, ["x", "y"], ["map<string,int>", "int"]),
            (10, None, "new set", "T", "error", "dataframe", 10, 5, 2, 25, ["x"], ["struct<a:int>"]),
        ],
        REQUEST_DDL,
    )
    return requests, workspaces, destinations


def _by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_groups_match_exactly_and_the_first_listed_wins(catalog_frames):
    requests, workspaces, _ = catalog_frames
    got = _by_id(catalog.resolve_groups(requests, workspaces))
    assert (got[1]["group_id"], got[1]["error"]) == (None, None)
    assert got[2]["group_id"] == "g-fin-1"
    assert got[3]["error"] == "group finance not found"
    assert got[4]["error"] == "group support not found"


def test_datasets_resolve_per_workspace_and_tables_per_table(catalog_frames):
    got = _by_id(catalog.resolve_datasets(*catalog_frames))
    assert (got[1]["dataset_id"], got[1]["table_exists"]) == ("d-own", True)
    assert (got[2]["dataset_id"], got[2]["table_exists"]) == ("d-fin", True)
    assert 3 not in got and 4 not in got
    assert (got[5]["dataset_id"], got[5]["table_exists"]) == ("d-own", False)
    assert (got[9]["dataset_id"], got[9]["table_exists"]) == (None, False)


def test_save_mode_rules_in_order(catalog_frames):
    got = {k: (r["action"], r["error"]) for k, r in _by_id(catalog.save_mode_actions(*catalog_frames)).items()}
    assert got[1] == ("append", None)
    assert got[3] == ("fail", "group finance not found")
    assert got[5] == ("create", None)
    assert got[6] == ("fail", "batch size must be at least 1")
    assert got[7] == ("fail", "unknown save mode upsert")
    assert got[8] == ("skip", None)
    assert got[9] == ("create", None)
    assert got[10] == ("create", None)


def test_declared_types(catalog_frames):
    requests = catalog_frames[0]
    rows = {(r["request_id"], r["ordinal"]): r for r in catalog.map_declared_types(requests).collect()}
    assert rows[(1, 1)]["dest_type"] == "Double"
    assert (rows[(1, 3)]["dest_type"], rows[(1, 3)]["error"]) == ("String", "repeated column id")
    assert rows[(5, 0)]["dest_type"] == "String" and rows[(5, 1)]["dest_type"] == "Datetime"
    assert (rows[(9, 0)]["dest_type"], rows[(9, 0)]["error"]) == (None, "Unsupported type map<string,int>")


def test_schema_differences(catalog_frames):
    got = sorted(
        (r["request_id"], r["column_name"], r["issue"], r["stored_type"], r["input_type"])
        for r in catalog.schema_check(*catalog_frames).collect()
    )
    assert [g for g in got if g[0] == 1] == [
        (1, "Age", "missing", "STRING", None),
        (1, "age", "extra", None, "Int64"),
    ]
    assert [g for g in got if g[0] == 2] == []


def test_create_bodies_only_for_clean_new_datasets(catalog_frames):
    got = _by_id(catalog.dataset_definitions(*catalog_frames))
    assert set(got) == set()
    requests, workspaces, destinations = catalog_frames
    clean = requests.where("request_id = 9").selectExpr(
        "*", "array('x', 'y') AS _n", "array('bigint', 'timestamp') AS _t"
    ).drop("column_names", "column_types").withColumnRenamed("_n", "column_names").withColumnRenamed(
        "_t", "column_types"
    )
    body = json.loads(catalog.dataset_definitions(clean, workspaces, destinations).first()["body"])
    assert body == {
        "name": "new set",
        "tables": [{"name": "T", "columns": [{"name": "x", "dataType": "Int64"}, {"name": "y", "dataType": "Datetime"}]}],
    }


def test_paths_are_percent_encoded(catalog_frames):
    requests, workspaces, destinations = catalog_frames
    odd = destinations.where("dataset_id = 'd-own'").selectExpr(
        "'d own/1' AS dataset_id", "group_id", "group_name", "dataset_name", "listed_pos",
        "'Ventes été' AS table_name", "column_name", "data_type", "ordinal",
    )
    req = requests.where("request_id = 1").withColumn("table_name", F.lit("Ventes été"))
    got = catalog.request_paths(req, workspaces, odd).collect()
    assert [r["path"] for r in got] == ["/datasets/d%20own%2F1/tables/Ventes%20%C3%A9t%C3%A9/rows"]


def test_delivery_plan(catalog_frames):
    got = _by_id(catalog.delivery_plan(catalog_frames[0]))
    assert (got[1]["batch_size"], got[1]["max_partitions"], got[1]["lanes"], got[1]["min_calls"]) == (10000, 5, 5, 1)
    assert (got[10]["lanes"], got[10]["min_calls"]) == (2, 3)
    assert (got[6]["batch_size_ok"], got[6]["min_calls"]) == (False, None)
