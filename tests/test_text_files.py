"""Reading text files line by line, then parsing them like the landed line tables."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pushboard.sources.people_files import parse_delimited
from pushboard.sources.text_files import read_lines


def test_lines_round_trip_through_files(spark, sf_small, workdir):
    table = pq.read_table(os.path.join(sf_small, "people_lines.parquet")).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file"], {})[r["line_no"]] = r["line"]
    for name, lines in files.items():
        path = os.path.join(workdir, "landing", name.replace("/", "_"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines[i] for i in sorted(lines)) + "\n")
    got = read_lines(spark, os.path.join(workdir, "landing")).withColumn(
        "file", F.regexp_extract("file", r"([^/]+)$", 1)
    )
    got_rows = sorted((r["file"], r["line_no"], r["line"]) for r in got.collect())
    want_rows = sorted(
        (name.replace("/", "_"), i, lines[i].removeprefix("\ufeff") if i == 1 else lines[i])
        for name, lines in files.items() for i in lines
    )
    assert got_rows == want_rows
    parsed_files = parse_delimited(got).where(F.col("reason").isNull()).select("name", "age")
    table_df = spark.read.parquet(os.path.join(sf_small, "people_lines.parquet"))
    parsed_table = parse_delimited(table_df).where(F.col("reason").isNull()).select("name", "age")
    assert sorted(parsed_files.collect()) == sorted(parsed_table.collect())


def test_lines_of_a_file_in_many_splits_are_numbered_in_order(spark, workdir):
    lines = {name: [f"{name} line {i}" for i in range(1, count + 1)] for name, count in (("a", 500), ("b", 3))}
    for name, own in lines.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(own))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_lines(spark, workdir)
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
        rows = sorted((os.path.basename(r["file"]), r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(name, i, line) for name, own in lines.items() for i, line in enumerate(own, 1)]
