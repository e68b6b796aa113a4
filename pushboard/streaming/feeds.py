"""Ready-made stream publishers for the message feed.

Each function takes a streaming frame of messages (see
:func:`pushboard.streaming.stream_sink.read_file_stream`), a table target and a
checkpoint folder, and returns the running query. Start them with the
default ``availableNow`` trigger to drain what has arrived, or pass a
processing-time interval to keep them running.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushboard.functions.text import TRACKED_KEYWORDS, mentions_any
from pushboard.operators.events import newest_status, status_rows
from pushboard.operators.messages import keyword_window_counts
from pushboard.sinks.table_target import TableTarget
from pushboard.streaming.stream_sink import StreamPublisher, TableFeed, message_rows, state_partitions, tag_rows


def _start(publisher: StreamPublisher, sdf: DataFrame, processing_time: Optional[str], mode: str = "append", partitions: Optional[int] = None):
    return publisher.start(sdf, processing_time=processing_time, output_mode=mode, partitions=partitions)


def publish_messages(sdf, target: TableTarget, checkpoint: str, dataset="Social", table="Messages",
                     processing_time: Optional[str] = None) -> StreamingQuery:
    """Every message, flattened to id, created_at, text, author, appended to one table."""
    pub = StreamPublisher(target, dataset, {table: TableFeed(message_rows)}, checkpoint)
    return _start(pub, sdf, processing_time)


def publish_keyword_feed(sdf, target: TableTarget, checkpoint: str, keywords=TRACKED_KEYWORDS, dataset="Social",
                         table="Messages", processing_time: Optional[str] = None) -> StreamingQuery:
    """The messages that mention a tracked keyword (ignoring case), flattened and appended."""
    pub = StreamPublisher(target, dataset, {table: TableFeed(message_rows)}, checkpoint)
    return _start(pub, sdf.where(mentions_any(F.col("text"), keywords)), processing_time)


def publish_hashtag_feed(sdf, target: TableTarget, checkpoint: str, dataset="Social", table="Tags",
                         processing_time: Optional[str] = None) -> StreamingQuery:
    """One child row per hashtags element: id, tag, author."""
    pub = StreamPublisher(target, dataset, {table: TableFeed(tag_rows)}, checkpoint)
    return _start(pub, sdf, processing_time)


def publish_fanout(sdf, target: TableTarget, checkpoint: str, dataset="Social",
                   processing_time: Optional[str] = None) -> StreamingQuery:
    """Parent Messages and child Tags tables from one read of each micro-batch."""
    pub = StreamPublisher(
        target, dataset, {"Messages": TableFeed(message_rows), "Tags": TableFeed(tag_rows)}, checkpoint
    )
    return _start(pub, sdf, processing_time)


def publish_newest_messages(sdf, target: TableTarget, checkpoint: str, n: int = 10_000, dataset="Social",
                            table="Messages", processing_time: Optional[str] = None) -> StreamingQuery:
    """Messages appended to a table that keeps only its newest ``n`` rows after every batch."""
    feed = TableFeed(message_rows, keep_newest=n, order=[F.col("created_at").desc_nulls_last(), F.col("id").desc()], newest=F.col("created_at"))
    pub = StreamPublisher(target, dataset, {table: feed}, checkpoint)
    return _start(pub, sdf, processing_time)


def publish_keyword_counts(sdf, target: TableTarget, checkpoint: str, keywords=TRACKED_KEYWORDS,
                           dataset="Social", table="KeywordCounts",
                           processing_time: Optional[str] = None) -> StreamingQuery:
    """Five-minute keyword counts; each batch upserts the windows it updated and rewrites only their days."""
    counts = keyword_window_counts(sdf, keywords)
    feed = TableFeed(lambda b: b, key=["window_start", "keyword"], day=F.to_date("window_start"))
    pub = StreamPublisher(target, dataset, {table: feed}, checkpoint)
    return _start(pub, counts, processing_time, mode="update", partitions=state_partitions(sdf.sparkSession))


def publish_user_status(sdf, target: TableTarget, checkpoint: str, dataset="Live", table="UserStatus",
                        processing_time: Optional[str] = None) -> StreamingQuery:
    """What each user did last, one row per user, from a stream of events in any order."""
    feed = TableFeed(status_rows, merge=lambda stored, rows: newest_status(stored.unionByName(rows)))
    return _start(StreamPublisher(target, dataset, {table: feed}, checkpoint), sdf, processing_time)


def publish_timed_messages(sdf, target: TableTarget, checkpoint: str, dataset="Social", table="Messages",
                           processing_time: Optional[str] = None) -> StreamingQuery:
    """Every message with its arrival and its publishing time, to watch how far a stream lags behind."""
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("msg_id").alias("id"), "text", "received_at", F.current_timestamp().alias("published_at"))

    return _start(StreamPublisher(target, dataset, {table: TableFeed(rows)}, checkpoint), sdf, processing_time)
