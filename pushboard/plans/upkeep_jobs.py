"""Jobs that keep published tables right and fast to read as they grow."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.functions.datetimes import utc_wall
from pushboard.functions.json_rows import decode_bodies
from pushboard.operators.conform import conform, schema_of_columns
from pushboard.operators.sync import compare_rows
from pushboard.plans.publish_jobs import fresh_target
from pushboard.session import read_table, staged
from pushboard.sinks.publish import declare, publish
from pushboard.sinks.table_target import TableTarget

# -- merging small files -------------------------------------------------------------

#: Loads that the orders arrive in.
LOADS = 24

COMPACT_TABLE_SQL = """
SELECT * REPLACE (date_trunc('second', o_orderdate) AS o_orderdate), ((o_orderkey % 24) + 24) % 24 AS load_no FROM orders
"""


def compact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append orders in many small loads from two writers at once, and merge the table's small files meanwhile and afterwards."""
    orders = read_table(spark, sf_dir, "orders")
    loads = orders.withColumn("load_no", F.pmod("o_orderkey", F.lit(LOADS)).cast("bigint"))
    target = fresh_target(spark)
    declare(spark, target, "Sales", {"orders": loads.schema})

    def write(first: int) -> None:
        for number in range(first, LOADS, 2):
            publish(loads.where(F.col("load_no") == number), target, "Sales", "orders", "append")

    with ThreadPoolExecutor(2) as pool:
        writers = [pool.submit(write, first) for first in (0, 1)]
        while not all(writer.done() for writer in writers):
            target.merge_small_parts(spark, "Sales", "orders")
        for writer in writers:
            writer.result()
    target.merge_small_parts(spark, "Sales", "orders")
    return target.read(spark, "Sales", "orders")


# -- recomputing changed days ---------------------------------------------------------


def refresh_daily_activity(load: DataFrame, load_no: int, target: TableTarget) -> None:
    """Add ``load`` to the posts stored so far and recompute table DailyActivity for the days that it touches.

    Days are UTC dates of ``created_at``. Only their posts are read again, and
    only their rows are written. Loading the same rows again changes nothing.
    """
    spark = load.sparkSession
    posts = load.select("msg_id", F.col("user.id").alias("author_id"), F.to_date(utc_wall(F.col("created_at"))).alias("day"))
    days = [row["day"] for row in posts.select("day").distinct().collect()]
    if not days:
        return
    publish(posts, target, "Social", "Posts", "append")
    stored = target.read(spark, "Social", "Posts").where(F.col("day").isin(days))
    activity = stored.groupBy("day").agg(
        F.countDistinct("msg_id").alias("n_posts"), F.countDistinct("author_id").alias("n_authors"), F.lit(load_no).cast("bigint").alias("last_load")
    )
    declare(spark, target, "Social", {"DailyActivity": activity.schema})
    target.replace_days(conform(activity), F.col("day"), "Social", "DailyActivity")


REFRESH_CHANGED_DAYS_SQL = """
SELECT date_trunc('day', timezone('UTC', created_at)) AS day, count(DISTINCT msg_id) AS n_posts, count(DISTINCT "user".id) AS n_authors,
       max(CASE WHEN received_at < TIMESTAMPTZ '2026-11-11 00:00:00+00' THEN 1
                WHEN received_at < TIMESTAMPTZ '2026-11-21 00:00:00+00' THEN 2 ELSE 3 END) AS last_load
FROM messages GROUP BY 1
"""


def refresh_changed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load messages in three parts by arrival and keep the daily activity right after each."""
    messages = read_table(spark, sf_dir, "messages")
    arrived = utc_wall(F.col("received_at"))
    second, third = (F.lit(day).cast("timestamp_ntz") for day in ("2026-11-11", "2026-11-21"))
    target = fresh_target(spark)
    for number, part in enumerate((arrived < second, (arrived >= second) & (arrived < third), arrived >= third), start=1):
        refresh_daily_activity(messages.where(part), number, target)
    return target.read(spark, "Social", "DailyActivity")


# -- rebuilding lost tables -------------------------------------------------------------

RESTORE_TABLES_SQL = """
WITH objects AS (
  SELECT dataset_name, table_name, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS r FROM outbox WHERE last_status BETWEEN 200 AND 299
)
SELECT dataset_name, table_name, CAST(r ->> '$.id' AS BIGINT) AS id, CAST(r ->> '$.created_at' AS TIMESTAMP) AS created_at, r ->> '$.text' AS text,
       r ->> '$.author' AS author, r ->> '$.tag' AS tag, CAST(r ->> '$.ts' AS TIMESTAMP) AS ts, CAST(r ->> '$.value' AS DOUBLE) AS value,
       CAST(r ->> '$.count' AS BIGINT) AS count
FROM objects
"""

#: The columns that stored batches may hold.
KNOWN_COLUMNS = [
    ("id", "Int64"), ("created_at", "Datetime"), ("text", "String"), ("author", "String"),
    ("tag", "String"), ("ts", "Datetime"), ("value", "Double"), ("count", "Int64"),
]


def restore_from_batches(batches: DataFrame, target: TableTarget, columns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Publish the rows of stored batches (dataset_name, table_name, body) as tables; returns the tables' names.

    Each table gets those of ``columns`` that its rows have. All bodies are read
    before the first table is written, and one that can't be read is an error.
    """
    names = ["dataset_name", "table_name"]
    rows = staged(decode_bodies(batches, columns, keep=names), "restored")
    objects = batches.select(*names, F.explode(F.from_json("body", "rows array<string>")["rows"]).alias("row"))
    keys = objects.select(*names, F.explode(F.json_object_keys("row")).alias("key")).where(F.col("key").isin([name for name, _ in columns]))
    tables = keys.groupBy(*names).agg(F.collect_set("key").alias("keys")).collect()
    for table in tables:
        own = rows.where((F.col("dataset_name") == table["dataset_name"]) & (F.col("table_name") == table["table_name"]))
        publish(own.select([name for name, _ in columns if name in table["keys"]]), target, table["dataset_name"], table["table_name"])
    return [(table["dataset_name"], table["table_name"]) for table in tables]


def restore_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild every table from the batches that the service accepted, and read all of them back as one frame."""
    accepted = read_table(spark, sf_dir, "outbox").where(F.col("last_status").between(200, 299))
    target = fresh_target(spark)
    found = spark.createDataFrame([], schema_of_columns([("dataset_name", "String"), ("table_name", "String"), *KNOWN_COLUMNS]))
    for dataset, table in restore_from_batches(accepted, target, KNOWN_COLUMNS):
        rows = target.read(spark, dataset, table).withColumns({"dataset_name": F.lit(dataset), "table_name": F.lit(table)})
        found = found.unionByName(rows, allowMissingColumns=True)
    return found


# -- following a changed source ------------------------------------------------------------


def sync_table(source: DataFrame, target: TableTarget, dataset: str, table: str, key: str) -> DataFrame:
    """Bring a table in line with ``source``; returns what changed per ``key`` (see :func:`pushboard.operators.sync.compare_rows`).

    The source's rows become the table's new version, so a failed run leaves the
    old rows. Without any change nothing is written.
    """
    spark = source.sparkSession
    rows = staged(conform(source), "source")
    changes = staged(compare_rows(target.read(spark, dataset, table), rows, key), "changes")
    if not changes.where("change != 'unchanged'").isEmpty():
        publish(rows, target, dataset, table, "overwrite")
    return changes
