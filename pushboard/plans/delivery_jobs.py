"""Jobs that shape events for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import cut_batches as cut_keyed_batches
from pushboard.session import read_table


def cut_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events cut into repeatable batches: 5 lanes by event_id, 750 rows, ascending event_id.

    Bodies are built by the operator; the report keeps each batch's lane,
    number, size and key range.
    """
    encoded = encode_rows(read_table(spark, sf_dir, "events"), keep=["event_id"])
    batches = cut_keyed_batches(encoded, "event_id", lanes=5, batch_size=750)
    return batches.select(
        "lane", "batch_no", "n_rows", F.col("min_key").alias("min_event_id"), F.col("max_key").alias("max_event_id")
    )


CUT_BATCHES_SQL = """
SELECT lane, CAST(pos // 750 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_rows,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM (
  SELECT event_id, CAST(((event_id % 5) + 5) % 5 AS INTEGER) AS lane,
         row_number() OVER (PARTITION BY ((event_id % 5) + 5) % 5 ORDER BY event_id) - 1 AS pos
  FROM events
) GROUP BY 1, 2
"""
