"""JSON lines read with a schema that Spark infers from them."""

from pyspark.sql import functions as F

from pushboard.sources.people_files import infer_json, infer_schema

# Lines made up for the test: good ones, then some that can't be read.
LINES = [
    '{"name":"a","Name":"b","x y":1,"n":{"c`d":1.5,"VOID":[1,2]},"z":null,"OBJECT<":2}',
    '{"age":31.0,"name":"é"}', '{"age":5}', '{"name":3}', ' {"name":"c","name":"d"} ', "", "  ", None,
    '{"age":7} trailing', '[{"age":5}]', '{"age":', "NaN",
]


def test_types_of_all_lines_are_merged(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "doc string").repartition(5)
    kinds = {field.name: field.dataType.simpleString() for field in infer_schema(lines)}
    assert kinds == {
        "Name": "string", "OBJECT<": "bigint", "age": "double", "n": "struct<VOID:array<bigint>,c`d:double>", "name": "string", "x y": "bigint", "z": "string",
    }


def test_objects_are_read_and_other_lines_kept_apart_without_python(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "doc string").repartition(5)
    read = infer_json(lines)
    assert "Python" not in read._jdf.queryExecution().executedPlan().toString()
    names = read.collect()
    at = {name: i for i, name in enumerate(read.columns)}
    assert sorted(row[at["_corrupt_record"]] for row in names if row[at["_corrupt_record"]]) == sorted(LINES[9:])
    good = [row for row in names if not row[at["_corrupt_record"]]]
    assert len(good) == 6 and {(row[at["name"]], row[at["Name"]]) for row in good} >= {("a", "b"), ("é", None), ("3", None)}


def test_no_objects_give_no_columns(spark):
    lines = spark.createDataFrame([("[1]",), ("",)], "doc string")
    assert infer_json(lines).collect() == [("[1]",)]
    assert infer_json(lines.where(F.lit(False))).collect() == []
