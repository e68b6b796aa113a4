"""Column names with unusual characters, and names that differ only by case."""

import json
import os

import pytest

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.conform import conform
from pushboard.operators.profile import column_profile


def test_rows_with_names_that_differ_by_case_are_encoded(spark):
    frame = spark.createDataFrame([(1, 2, 0.5)], "age int, Age int, x double")
    assert conform(frame).columns == ["age", "Age", "x"]
    row = encode_rows(frame, keep=["Age"]).first()
    assert row["Age"] == 2 and json.loads(row["json"]) == {"age": 1, "Age": 2, "x": 0.5}
