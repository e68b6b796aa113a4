"""Publishing frames to the push target: conform, encode, batch, deliver, keep receipts.

Two shapes are offered. :func:`publish_push` is keyed and repeatable: lane =
key modulo ``lanes``, batches in ascending key order, so a rerun cuts the same
batches and the receipts can be compared. :func:`publish_push_partitions` has
no key: it narrows the frame to ``max_partitions`` and cuts each partition as
it streams, with no shuffle.

:func:`push_dataset` sends several tables into one dataset this way, and
:func:`push_records` sends typed records.

In all, the destination is resolved (and created if absent) once on the
driver before any batch is sent, encoding runs in the JVM (``to_json``), and
only the finished request bodies reach Python.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.functions.json_rows import encode_rows
from pushboard.operators.batching import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_MAX_PARTITIONS,
    cap_partitions,
    check_batch_size,
    cut_batches,
)
from pushboard.operators.conform import column_list
from pushboard.operators.delivery import deliver, deliver_partitions
from pushboard.sinks.publish import normalize_mode, records_frame
from pushboard.sinks.push import RECEIPT_FIELDS, PushTarget
from pushboard.sinks.table_target import encode_name


def publish_push(
    df: DataFrame,
    target: PushTarget,
    dataset: str,
    table: str,
    key: str,
    receipts_path: str,
    mode: Optional[str] = "append",
    group: Optional[str] = None,
    lanes: int = DEFAULT_MAX_PARTITIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    on_error: str = "raise",
) -> DataFrame:
    """Deliver ``df`` in repeatable batches keyed by ``key``; returns the stored receipts.

    Receipts carry lane, batch_no, n_rows, n_bytes, the reply, and the lowest
    and highest key of each batch (min_key, max_key).
    """
    size = check_batch_size(batch_size)
    m = normalize_mode(mode)
    columns = column_list(df)
    encoded = encode_rows(df, keep=[key])
    gid, did, send_rows = target.prepare(dataset, {table: columns}, m, group)
    if not send_rows:
        return df.sparkSession.createDataFrame(
            [], T.StructType(RECEIPT_FIELDS + [T.StructField("min_key", T.LongType()), T.StructField("max_key", T.LongType())])
        )
    batches = cut_batches(encoded, key, lanes, size)
    return deliver(
        batches, target, target.rows_url(did, table, gid), receipts_path, lanes, on_error, carry=["min_key", "max_key"]
    )


def publish_push_partitions(
    df: DataFrame,
    target: PushTarget,
    dataset: str,
    table: str,
    receipts_path: str,
    mode: Optional[str] = "append",
    group: Optional[str] = None,
    max_partitions: int = DEFAULT_MAX_PARTITIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    on_error: str = "raise",
    shuffle: bool = False,
    max_bytes: Optional[int] = None,
) -> DataFrame:
    """Deliver ``df`` over at most ``max_partitions`` lanes without a key; returns the stored receipts.

    A call holds at most ``batch_size`` rows and ``max_bytes`` bytes; a larger row travels alone.
    """
    size = check_batch_size(batch_size)
    m = normalize_mode(mode)
    columns = column_list(df)
    encoded = encode_rows(df)
    gid, did, send_rows = target.prepare(dataset, {table: columns}, m, group)
    if not send_rows:
        return df.sparkSession.createDataFrame([], T.StructType(RECEIPT_FIELDS))
    capped = cap_partitions(encoded, max_partitions, shuffle)
    return deliver_partitions(capped, target, target.rows_url(did, table, gid), receipts_path, size, on_error, max_bytes=max_bytes)


def push_dataset(
    frames: dict[str, DataFrame],
    target: PushTarget,
    dataset: str,
    receipts_root: str,
    mode: Optional[str] = "append",
    group: Optional[str] = None,
    retention: str = "basicFIFO",
    max_partitions: int = DEFAULT_MAX_PARTITIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    on_error: str = "raise",
) -> Optional[DataFrame]:
    """Deliver several tables into one dataset; returns their stored receipts with ``table_name``.

    Every table's columns are checked before the first call. An absent dataset
    is created by one call that declares all tables and the ``retention``
    policy. The tables are then sent one after another. Returns None if there
    is nothing to send: no tables, or existing ones under ``ignore``.
    """
    size = check_batch_size(batch_size)
    m = normalize_mode(mode)
    columns = {name: column_list(df) for name, df in frames.items()}
    if not frames:
        return None
    gid, did, send_rows = target.prepare(dataset, columns, m, group, retention)
    if not send_rows:
        return None
    receipts = None
    for name, df in frames.items():
        path = f"{receipts_root.rstrip('/')}/{encode_name(name)}"
        lanes = cap_partitions(encode_rows(df), max_partitions)
        sent = deliver_partitions(lanes, target, target.rows_url(did, name, gid), path, size, on_error)
        sent = sent.withColumn("table_name", F.lit(name))
        receipts = sent if receipts is None else receipts.unionByName(sent)
    return receipts


def push_records(
    spark: SparkSession,
    records,
    record_type,
    target: PushTarget,
    dataset: str,
    table: str,
    receipts_path: str,
    append: bool = True,
    group: Optional[str] = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Deliver typed records (an RDD or a local list); ``append=False`` clears the table once before.

    An absent dataset is created with the columns of the record type.
    """
    frame = records_frame(spark, records, record_type)
    mode = "append" if append else "overwrite"
    return publish_push_partitions(frame, target, dataset, table, receipts_path, mode, group, batch_size=batch_size)
