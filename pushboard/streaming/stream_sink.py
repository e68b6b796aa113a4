"""Publishing Structured Streaming queries to dashboard tables on the table target.

:class:`StreamPublisher` declares the destination tables once, before the
query starts, then applies every micro-batch from ``foreachBatch``:

* each micro-batch is read once (persisted) and fanned out to its tables one
  after another;
* every write is tagged with the micro-batch, so a batch that Spark replays
  after a failure is skipped or rewritten instead of being added twice, and a
  restart from the checkpoint neither loses nor repeats rows;
* ``mode="overwrite"`` clears the tables once, when the checkpoint is new,
  never again on a restart;
* an optional retention keeps only the newest N rows after every batch, and
  an optional key turns appends into upserts (for running aggregates that
  emit updated rows).

The tag is derived from the checkpoint location, which is what makes a query
the same query across restarts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pushboard.operators.conform import conform
from pushboard.operators.retention import keep_newest
from pushboard.session import session_setting
from pushboard.sinks.publish import align_to_stored, declare, normalize_mode
from pushboard.sinks.table_target import TableTarget, hadoop_path

# The declared schema of the message feed.
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("followers", T.IntegerType()),
                    T.StructField("verified", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField(
            "place",
            T.StructType([T.StructField("country_code", T.StringType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField("reply_to_id", T.LongType()),
    ]
)


# The declared schema of the event feed.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def read_file_stream(
    spark: SparkSession, path: str, schema: T.StructType = MESSAGES_SCHEMA, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of Parquet files arriving in ``path``, oldest first, read with a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


@dataclass
class TableFeed:
    """How one destination table is fed from a micro-batch.

    ``rows`` maps the micro-batch to the table's rows. ``keep_newest`` with
    ``order`` trims the table after every batch; ``key`` makes each batch
    replace the stored rows with the same key values (an upsert). ``day``, a date
    that follows from the key, limits the rewriting to the days that a batch
    touches, and ``newest`` the ranking to rows near the cut. ``merge``
    makes the table's new rows from the stored and the arriving ones, for
    anything else.
    """

    rows: Callable[[DataFrame], DataFrame]
    keep_newest: Optional[int] = None
    order: list[Column] = field(default_factory=list)
    newest: Optional[Column] = None
    key: Optional[list[str]] = None
    day: Optional[Column] = None
    merge: Optional[Callable[[DataFrame, DataFrame], DataFrame]] = None


class StreamPublisher:
    """Declares the tables of a dataset, then applies micro-batches to them exactly once."""

    def __init__(
        self,
        target: TableTarget,
        dataset: str,
        feeds: dict[str, TableFeed],
        checkpoint: str,
        mode: Optional[str] = "append",
        group: Optional[str] = None,
    ):
        self.target = target
        self.dataset = dataset
        self.feeds = feeds
        self.checkpoint = checkpoint.rstrip("/")
        self.mode = normalize_mode(mode, source="stream")
        self.group = group
        self.query_tag = hashlib.sha1(self.checkpoint.encode("utf-8")).hexdigest()[:16]
        self._stored: dict[str, T.StructType] = {}

    def _is_new_checkpoint(self, spark: SparkSession) -> bool:
        fs, p = hadoop_path(spark, f"{self.checkpoint}/offsets")
        return not fs.exists(p)

    def prepare(self, sdf: DataFrame) -> None:
        """Create absent tables with the conformed columns each feed produces; clear once if asked."""
        spark = sdf.sparkSession
        schemas = {}
        for name, feed in self.feeds.items():
            empty = spark.createDataFrame([], sdf.schema)
            schemas[name] = conform(feed.rows(empty)).schema
        created = declare(spark, self.target, self.dataset, schemas, self.group)
        if self.mode == "errorifexists" and len(created) < len(schemas) and self._is_new_checkpoint(spark):
            raise RuntimeError(f"table {next(n for n in schemas if n not in created)} already exists")
        if self.mode == "overwrite" and self._is_new_checkpoint(spark):
            for name, schema in schemas.items():
                if name not in created:
                    self.target.write_version(spark.createDataFrame([], schema), self.dataset, name, self.group)
        self._stored = {name: self.target.schema(spark, self.dataset, name, self.group) for name in schemas}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to every table, one after another; safe to call again for the same id."""
        spark = batch.sparkSession
        tag = f"{self.query_tag}-{batch_id}"
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            for name, feed in self.feeds.items():
                if self.target.batch_done(spark, self.dataset, name, tag, self.group):
                    continue
                stored = self._stored.get(name) or self.target.schema(spark, self.dataset, name, self.group)
                rows = align_to_stored(conform(feed.rows(batch)), stored, name)
                if feed.keep_newest is None and feed.key is None and feed.merge is None:
                    self.target.write_batch(rows, self.dataset, name, tag, self.group)
                    continue
                if feed.day is not None:
                    days = [row[0] for row in rows.select(feed.day).distinct().collect()]
                    current = self.target.read_days(spark, days, self.dataset, name, self.group)
                else:
                    current = self.target.read(spark, self.dataset, name, self.group)
                if feed.key is not None:
                    current = current.join(rows.select(*feed.key).distinct(), feed.key, "left_anti")
                merged = feed.merge(current, rows) if feed.merge else current.unionByName(rows)
                if feed.keep_newest is not None:
                    merged = keep_newest(merged, feed.keep_newest, feed.order, feed.newest)
                if feed.day is not None:
                    self.target.replace_days(merged, feed.day, self.dataset, name, self.group, tag=tag)
                else:
                    self.target.write_version(merged, self.dataset, name, self.group, tag=tag)
        finally:
            batch.unpersist()

    def start(self, sdf: DataFrame, available_now: bool = True, processing_time: Optional[str] = None,
              output_mode: str = "append", partitions: Optional[int] = None) -> StreamingQuery:
        """Prepare the tables, then start the query with its checkpoint.

        ``partitions`` is the number of partitions that a new query shuffles
        into and keeps its state in; by default the session's. A restarted query keeps its own.
        """
        self.prepare(sdf)
        writer = (
            sdf.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint)
            .outputMode(output_mode)
        )
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
            availableNow=available_now
        )
        if partitions is None:
            return writer.start()
        with session_setting(sdf.sparkSession, "spark.sql.shuffle.partitions", str(partitions)):
            return writer.start()


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a query with small state: two per core, but no more than the session shuffles into.

    Every micro-batch loads and stores the state of each partition, however few
    rows arrive, so the session's usual number can cost more time than the rows.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(16, 2 * spark.sparkContext.defaultParallelism))


# -- feeds of the message stream ----------------------------------------------------


def message_rows(batch: DataFrame) -> DataFrame:
    """Parent rows: id, created_at, text, author."""
    return batch.select(F.col("msg_id").alias("id"), "created_at", "text", F.col("user.screen_name").alias("author"))


def tag_rows(batch: DataFrame) -> DataFrame:
    """Child rows, one per hashtags element: id, tag, author."""
    return batch.select(
        F.col("msg_id").alias("id"), F.explode("hashtags").alias("tag"), F.col("user.screen_name").alias("author")
    )
