"""Raw text files as rows of (file, line_no, line), the shape the file parsers take.

``spark.read.text`` splits large files across tasks and gives no line
numbers; a line's number is its rank within its split plus the lines of the
file's earlier splits, so even one huge file is numbered by many tasks. Lines end at ``\\n`` only, so a
trailing carriage return stays part of the line (the parsers trim it where the
format says so). The Hadoop line reader drops a UTF-8 byte-order mark at the
very start of a file; the parsers drop one there as well, so parsed results do
not depend on which reader produced the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: file, line_no (1-based), line."""
    raw = spark.read.option("lineSep", "\n").text(path)
    located = raw.select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    # Splits are cut the same way each time the files are read, so their lines can be counted by a read of their own.
    splits = located.groupBy("file", "_start").count()
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file", "_start", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("file", "_start").orderBy("_seq"))
    return located.join(before, ["file", "_start"]).select("file", (within + F.col("_before")).cast("long").alias("line_no"), "line")
