"""Delivering batches from the executors and keeping one receipt per call.

Each lane's batches are sent by one task, one call at a time and in batch
order; the next call goes only after the previous one succeeded, and the first
failure stops the lane. Lanes run in parallel, at most ``max_lanes`` at once,
because the batches are range-partitioned by lane into that many partitions
(with as many lanes as partitions, each lane gets its own task).

Sending is a side effect inside a lazy plan: every action on the result would
send again. :func:`deliver` therefore writes the receipts with a single
action and returns the stored copy. Delivery is at-least-once: the service has
no idempotency key, so a retried task resends the batches of its lanes.
"""

from __future__ import annotations

from typing import Iterator, Optional

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.session import checkpointed, session_setting, ship_package
from pushboard.sinks.push import RECEIPT_FIELDS, PushTarget, Reply, reply_error

ON_ERROR = ("raise", "record")

# Request bodies reach Python in Arrow batches of at most this many bodies, so a
# task holds a bounded number of (up to batch-size-row) bodies in memory.
BODIES_PER_ARROW_BATCH = 64


def _arrow_batch_records(spark, records: int):
    """Set the Arrow batch length for the actions inside, then restore the session's value."""
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(records))


class DeliveryError(RuntimeError):
    pass


#: The body of a call around its rows, and the bytes it takes.
_FRAME = '{{"rows":[{}]}}'
_FRAME_BYTES = len(_FRAME.format(""))


def _receipt_schema(batches: DataFrame, carry: list[str]) -> T.StructType:
    types = {f.name: f for f in batches.schema.fields}
    return T.StructType(RECEIPT_FIELDS + [T.StructField(c, types[c].dataType, True) for c in carry])


def _sender(
    url: Optional[str], send, timeout: float, carry: list[str], arrow_schema: pa.Schema,
    lane_cols: tuple[str, ...] = ("lane",),
):
    """The per-partition sending loop; ``url=None`` takes each batch's own ``url`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped: set = set()
        for rb in batches:
            cols = rb.to_pydict()
            out = {f.name: [] for f in RECEIPT_FIELDS}
            out.update({c: [] for c in carry})
            for i in range(rb.num_rows):
                lane = cols["lane"][i]
                lane_key = tuple(cols[c][i] for c in lane_cols)
                if lane_key in stopped:
                    continue
                body = cols["body"][i]
                try:
                    reply = send("POST", url if url is not None else cols["url"][i], body, timeout)
                except Exception as exc:  # the transport failed: no status
                    reply = Reply(None, f"{type(exc).__name__}: {exc}", None, None)
                if not reply.ok:
                    stopped.add(lane_key)
                out["lane"].append(lane)
                out["batch_no"].append(cols["batch_no"][i])
                out["n_rows"].append(cols["n_rows"][i])
                out["n_bytes"].append(len(body.encode("utf-8")))
                out["status"].append(reply.status)
                out["status_text"].append(reply.status_text)
                out["content_type"].append(reply.content_type)
                out["body"].append(reply.body)
                for c in carry:
                    out[c].append(cols[c][i])
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def deliver(
    batches: DataFrame,
    target: PushTarget,
    url: str,
    receipts_path: str,
    max_lanes: int = 5,
    on_error: str = "raise",
    carry: Optional[list[str]] = None,
) -> DataFrame:
    """Send every batch (lane, batch_no, n_rows, body) to ``url``; store and return the receipts.

    A refused call stops only its lane. All receipts are stored first; then
    ``on_error="raise"`` raises the first refusal, and ``"record"`` leaves it to
    the caller to read it from the receipts. Each lane has its own task.
    ``carry`` names batch columns copied onto the receipts.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    carry = list(carry or [])
    schema = _receipt_schema(batches, carry)
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    )
    run = _sender(url, target.send, target.timeout, carry, arrow_schema)
    ship_package(batches.sparkSession)
    lanes = (
        batches.select("lane", "batch_no", "n_rows", "body", *carry)
        .repartitionById(max_lanes, F.pmod(F.coalesce("lane", F.lit(0)), F.lit(max_lanes)))
        .sortWithinPartitions("lane", "batch_no")
    )
    with _arrow_batch_records(batches.sparkSession, BODIES_PER_ARROW_BATCH):
        lanes.mapInArrow(run, schema).write.mode("errorifexists").parquet(receipts_path)
    return _stored_receipts(batches.sparkSession, receipts_path, on_error)


def _stored_receipts(spark: SparkSession, receipts_path: str, on_error: str) -> DataFrame:
    """The stored receipts; with ``on_error="raise"`` a refused call among them raises an error here.

    A failing task would be retried and send its accepted batches again, so
    tasks only record a refusal.
    """
    receipts = spark.read.parquet(receipts_path)
    if on_error == "raise":
        refused = receipts.where(~F.coalesce(F.col("status").between(200, 299), F.lit(False))).orderBy("lane", "batch_no").first()
        if refused:
            reply = Reply(refused["status"], refused["status_text"], refused["content_type"], refused["body"])
            raise DeliveryError(f"lane {refused['lane']} batch {refused['batch_no']}: {reply_error(reply)}")
    return receipts


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.StringType: pa.string(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"receipt column type not supported: {dt.simpleString()}")


def cut_stream(rows: Iterator[str], lane: int, batch_size: int, max_bytes: Optional[int] = None) -> Iterator[pa.RecordBatch]:
    """Cut a stream of encoded rows into consecutive batches, holding one batch at a time.

    A batch holds at most ``batch_size`` rows, and its body at most ``max_bytes``
    bytes unless a single row takes more; such a row travels alone and whole.
    """
    pending: list[str] = []
    batch_no, n_bytes = 0, _FRAME_BYTES
    for value in rows:
        size = len(value.encode("utf-8")) + 1  # with the comma before the next row
        if pending and (len(pending) == batch_size or (max_bytes is not None and n_bytes + size - 1 > max_bytes)):
            yield _batch_record(lane, batch_no, pending)
            batch_no, n_bytes, pending = batch_no + 1, _FRAME_BYTES, []
        pending.append(value)
        n_bytes += size
    if pending:
        yield _batch_record(lane, batch_no, pending)


def cut_partitions(encoded: DataFrame, batch_size: int, max_bytes: Optional[int] = None, json_col: str = "json") -> DataFrame:
    """Batches (lane, batch_no, n_rows, body) of an encoded frame, each partition being one lane; nothing is shuffled."""

    def run(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = (v for rb in it for v in rb.column(0).to_pylist())
        yield from cut_stream(rows, TaskContext.get().partitionId(), batch_size, max_bytes)

    ship_package(encoded.sparkSession)
    return encoded.select(json_col).mapInArrow(run, "lane int, batch_no int, n_rows int, body string")


def _batch_record(lane: int, batch_no: int, rows: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "lane": pa.array([lane], pa.int32()),
            "batch_no": pa.array([batch_no], pa.int32()),
            "n_rows": pa.array([len(rows)], pa.int32()),
            "body": pa.array([_FRAME.format(",".join(rows))], pa.string()),
        }
    )


def deliver_partitions(
    encoded: DataFrame,
    target: PushTarget,
    url: str,
    receipts_path: str,
    batch_size: int = 10_000,
    on_error: str = "raise",
    json_col: str = "json",
    max_bytes: Optional[int] = None,
) -> DataFrame:
    """Deliver an encoded frame without a key: each partition is one lane.

    Cap the partitions first (:func:`pushboard.operators.batching.cap_partitions`).
    Rows are cut into batches as they stream through the task and each batch
    is sent before the next is built, so nothing is shuffled and a task holds
    one batch at a time. ``max_bytes`` also bounds the bodies (see
    :func:`cut_stream`). Receipts are stored with one action and returned.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    schema = T.StructType(RECEIPT_FIELDS)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    sender = _sender(url, target.send, target.timeout, [], arrow_schema)

    def run(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        lane = TaskContext.get().partitionId()
        rows = (v for rb in it for v in rb.column(0).to_pylist())
        yield from sender(cut_stream(rows, lane, batch_size, max_bytes))

    ship_package(encoded.sparkSession)
    encoded.select(json_col).mapInArrow(run, schema).write.mode("errorifexists").parquet(receipts_path)
    return _stored_receipts(encoded.sparkSession, receipts_path, on_error)


def redeliver(
    batches: DataFrame,
    target: PushTarget,
    receipts_root: str,
    max_rounds: int = 3,
    max_lanes: int = 5,
) -> DataFrame:
    """Resend batches in rounds until each is accepted or ``max_rounds`` rounds have run.

    ``batches`` holds request_id, lane, batch_no, n_rows, url and body. Each
    round sends the batches not yet accepted, lane by lane in batch order,
    stopping a lane at its first refusal (its later batches wait for the next
    round), and stores that round's receipts under ``receipts_root`` with one
    action. Returns every receipt with its round (1-based). A batch that stayed
    behind a refused one in every round is reported with a null status and the
    status text ``not sent``, under the last round.
    """
    spark = batches.sparkSession
    keys = ["request_id", "lane", "batch_no"]
    carry = ["request_id"]
    schema = T.StructType(RECEIPT_FIELDS + [T.StructField("request_id", T.LongType(), True)])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    run = _sender(None, target.send, target.timeout, carry, arrow_schema, ("request_id", "lane"))
    ship_package(spark)
    rounds = []
    remaining = batches
    for r in range(1, max_rounds + 1):
        path = f"{receipts_root.rstrip('/')}/round-{r:03d}"
        with _arrow_batch_records(spark, BODIES_PER_ARROW_BATCH):
            (
                remaining.select("request_id", "lane", "batch_no", "n_rows", "url", "body")
                .repartition(max_lanes, "request_id", "lane")
                .sortWithinPartitions("request_id", "lane", "batch_no")
                .mapInArrow(run, schema)
                .write.mode("errorifexists")
                .parquet(path)
            )
        receipts = spark.read.parquet(path).withColumn("round", F.lit(r))
        rounds.append(receipts)
        accepted = receipts.where(F.col("status").between(200, 299)).select(*keys)
        remaining = remaining.join(accepted, keys, "left_anti")
        remaining = checkpointed(remaining)
        if remaining.isEmpty():
            break
    out = rounds[0]
    for extra in rounds[1:]:
        out = out.unionByName(extra)
    unsent = remaining.join(out.select(*keys).distinct(), keys, "left_anti")
    nothing = {name: F.lit(None) for name in out.columns if name not in (*keys, "n_rows")}
    reported = unsent.select(*keys, "n_rows").withColumns(nothing | {"status_text": F.lit("not sent"), "round": F.lit(r)})
    return out.unionByName(reported.select(*(F.col(f.name).cast(f.dataType) for f in out.schema.fields)))
