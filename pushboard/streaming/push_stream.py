"""Publishing a Structured Streaming query to the push target.

The destination is resolved (and created if absent) once, before the query
starts. Every micro-batch is then encoded in the JVM and cut into batches (keyed
when a key is given, per partition otherwise), which are stored under
``receipts_root`` before the first call. The executors deliver the stored
batches, and their receipts are stored beside them.

A refused call fails the query once all receipts are stored. When Spark replays
the micro-batch after a restart, the stored batches are matched with the
receipts so far, and only those not yet accepted are sent. So an outage neither
loses nor repeats rows. Calls of a task that dies before its receipts are stored
are made again: the service can't tell a repeated call from a new one.
"""

from __future__ import annotations

import uuid
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import cap_partitions, check_batch_size, cut_batches
from pushboard.operators.conform import column_list
from pushboard.operators.delivery import cut_partitions, deliver
from pushboard.sinks.push import PushTarget
from pushboard.sinks.table_target import encode_name, hadoop_path


def _finished(spark: SparkSession, root: str, kind: str, batch_id: int) -> list[str]:
    """The completely written folders of one kind for a micro-batch, in the order of their names."""
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = (st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(f"{kind}-{batch_id:012d}-"))
    return sorted(path.toString() for path in found if fs.exists(Path(path, "_SUCCESS")))


def _deliver_stored(spark: SparkSession, root: str, batch_id: int, cut: Callable[[], DataFrame], target: PushTarget, url: str, lanes: int) -> None:
    """Store the micro-batch's batches unless that is done, then send those that no receipt shows as accepted."""
    stored = _finished(spark, root, "cut", batch_id)
    if not stored:
        stored = [f"{root}/cut-{batch_id:012d}-{uuid.uuid4().hex[:12]}"]
        cut().write.parquet(stored[0])
    batches = spark.read.parquet(stored[0])
    receipts = _finished(spark, root, "batch", batch_id)
    if receipts:
        accepted = spark.read.parquet(*receipts).where(F.col("status").between(200, 299)).select("lane", "batch_no")
        batches = batches.join(accepted, ["lane", "batch_no"], "left_anti")
    if not batches.select("lane").isEmpty():
        carry = [name for name in ("min_key", "max_key") if name in batches.columns]
        deliver(batches, target, url, f"{root}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}", lanes, carry=carry)


def push_stream(
    sdf: DataFrame,
    target: PushTarget,
    dataset: str,
    table: str,
    receipts_root: str,
    checkpoint: str,
    key: Optional[str] = None,
    lanes: int = 5,
    batch_size: int = 10_000,
    group: Optional[str] = None,
    processing_time: Optional[str] = None,
    append: bool = True,
    max_bytes: Optional[int] = None,
) -> StreamingQuery:
    """Start a query that sends every micro-batch of ``sdf`` to a pushed table.

    ``append=False`` clears the table once, when the checkpoint is new.
    ``max_bytes`` bounds the bodies of a query without ``key``.
    """
    feeds = {table: (lambda batch: batch, receipts_root.rstrip("/"))}
    return _start(sdf, target, dataset, feeds, checkpoint, key, lanes, batch_size, group, processing_time, append, max_bytes)


def push_stream_tables(
    sdf: DataFrame,
    target: PushTarget,
    dataset: str,
    feeds: dict[str, Callable[[DataFrame], DataFrame]],
    receipts_root: str,
    checkpoint: str,
    lanes: int = 5,
    batch_size: int = 10_000,
    group: Optional[str] = None,
    processing_time: Optional[str] = None,
    append: bool = True,
    max_bytes: Optional[int] = None,
) -> StreamingQuery:
    """Start a query that feeds several tables of one dataset from a single read of ``sdf``.

    ``feeds`` maps each table to the function that makes its rows from a
    micro-batch. All tables are declared together and sent one after another.
    ``append=False`` clears them once, when the checkpoint is new.
    """
    root = receipts_root.rstrip("/")
    rooted = {name: (rows, f"{root}/{encode_name(name)}") for name, rows in feeds.items()}
    return _start(sdf, target, dataset, rooted, checkpoint, None, lanes, batch_size, group, processing_time, append, max_bytes)


def _start(sdf, target, dataset, feeds, checkpoint, key, lanes, batch_size, group, processing_time, append, max_bytes) -> StreamingQuery:
    size = check_batch_size(batch_size)
    spark = sdf.sparkSession
    empty = spark.createDataFrame([], sdf.schema)
    fs, offsets = hadoop_path(spark, f"{checkpoint.rstrip('/')}/offsets")
    mode = "append" if append or fs.exists(offsets) else "overwrite"
    gid, did, _ = target.prepare(dataset, {name: column_list(rows(empty)) for name, (rows, _) in feeds.items()}, mode, group)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, (rows, root) in feeds.items():

                def cut(rows=rows) -> DataFrame:
                    if key is not None:
                        return cut_batches(encode_rows(rows(batch), keep=[key]), key, lanes, size)
                    return cut_partitions(cap_partitions(encode_rows(rows(batch)), lanes), size, max_bytes)

                _deliver_stored(spark, root, batch_id, cut, target, target.rows_url(did, name, gid), lanes)
        finally:
            batch.unpersist()

    writer = sdf.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
