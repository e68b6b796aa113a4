"""The push target as a Spark data format: ``df.write.format("pushboard")``.

Options (keys are case-insensitive):

* ``dataset`` and ``table`` (required), ``group`` (optional);
* ``uri``, the service root; ``batchSize`` (default 10,000); ``timeout``
  (seconds, default 30);
* ``send_factory``, ``module:function`` naming a callable that takes the
  option map and returns the picklable ``send`` (options are strings, so the
  function cannot be passed directly). Other options are passed through to it.

Only ``append`` and ``overwrite`` are accepted (Spark refuses other modes for
Python data sources before any call). ``writeStream.format("pushboard")``
delivers every micro-batch the same way and never clears the table. Options are checked and the destination
is resolved or created once, on the driver, before any row is sent. The
writer sees the frame's rows as Arrow batches, so it conforms and encodes
them in Python, and every task of the frame makes its calls at the same time. A
refused call stops its task's calls and fails the write once the other tasks are done.
:func:`capped_writer` avoids both: it encodes in the JVM and sends the rows in
passes, over as many tasks as the service takes calls at once.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import importlib
import json
import math
from dataclasses import dataclass
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

from pushboard.functions.json_rows import encode_rows
from pushboard.functions.types import check_schema
from pushboard.operators.batching import DEFAULT_MAX_PARTITIONS, cap_partitions
from pushboard.operators.delivery import DeliveryError, cut_stream
from pushboard.session import fresh_dir, ship_package
from pushboard.sinks.push import PushTarget, reply_error
from pushboard.sinks.table_target import hadoop_path

FORMAT_NAME = "pushboard"
#: Rows in a stored file, and about the bytes of such files that a task of a capped writer sends.
FILE_ROWS = 100_000
LANE_BYTES = 128 << 20


def _option(options: dict, key: str):
    for k, v in options.items():
        if k.lower() == key.lower():
            return v
    return None


def load_send(options: dict):
    spec = _option(options, "send_factory")
    if not spec or ":" not in spec:
        raise ValueError("'send_factory' must be specified as module:function")
    module, func = spec.split(":", 1)
    return getattr(importlib.import_module(module), func)(options)


def _wall(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc)
        v = value
    else:
        v = _dt.datetime(value.year, value.month, value.day)
    return f"{v.year:04d}-{v.month:02d}-{v.day:02d} {v.hour:02d}:{v.minute:02d}:{v.second:02d}"


def _number(value):
    if value is None:
        return None
    f = float(value)
    return None if math.isnan(f) or math.isinf(f) else f


def wire_value(value, dtype: T.DataType):
    """One conformed wire value, as the JVM encoder would write it."""
    if value is None:
        return None
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return _number(value)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return _wall(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def wire_column(arr: pa.Array, dtype: T.DataType) -> list:
    """One column of an Arrow batch as conformed wire values, converted column-wise."""
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        if isinstance(dtype, T.DecimalType):
            arr = pc.cast(arr, pa.string())  # text gives the nearest double
        as_double = pc.cast(arr, pa.float64())
        return pc.if_else(pc.is_finite(as_double), as_double, pa.scalar(None, pa.float64())).to_pylist()
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if pa.types.is_date(arr.type):
            seconds = pc.cast(pc.cast(arr, pa.date32()), pa.timestamp("s"))
        else:
            wall = pc.cast(arr, pa.timestamp(arr.type.unit))  # zoned values: UTC wall-clock
            seconds = pc.cast(pc.floor_temporal(wall, unit="second"), pa.timestamp("s"))
        return pc.strftime(seconds, format="%Y-%m-%d %H:%M:%S").to_pylist()
    return arr.to_pylist()


@dataclass
class _Commit(WriterCommitMessage):
    """What a task delivered, and the refusal that stopped it, if any."""

    calls: int
    rows: int
    refusal: str | None = None


def _raise_refusals(messages: list[WriterCommitMessage | None]) -> None:
    refusals = [message.refusal for message in messages if message is not None and message.refusal]
    if refusals:
        raise DeliveryError(refusals[0])


class PushWriter(DataSourceArrowWriter):
    def __init__(self, url: str, options: dict, schema: T.StructType, batch_size: int, timeout: float):
        self.url = url
        self.options = options
        self.schema = schema
        self.batch_size = batch_size
        self.timeout = timeout

    def _rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        if _option(self.options, "columns"):  # the rows are encoded already
            for rb in batches:
                yield from rb.column(0).to_pylist()
            return
        names = [f.name for f in self.schema.fields]
        types = [f.dataType for f in self.schema.fields]
        for rb in batches:
            columns = [wire_column(rb.column(i), t) for i, t in enumerate(types)]
            for values in zip(*columns):
                yield json.dumps(dict(zip(names, values)), ensure_ascii=False, allow_nan=False)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Commit:
        from pyspark import TaskContext

        send = load_send(self.options)
        lane = TaskContext.get().partitionId()
        calls = rows = 0
        for batch in cut_stream(self._rows(iterator), lane, self.batch_size):
            body = batch.column("body")[0].as_py()
            reply = send("POST", self.url, body, self.timeout)
            if not reply.ok:
                return _Commit(calls, rows, f"lane {lane} batch {calls}: {reply_error(reply)}")
            calls += 1
            rows += batch.column("n_rows")[0].as_py()
        return _Commit(calls, rows)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Fail the write if a call was refused. A task that failed itself would be tried again and repeat its accepted calls."""
        _raise_refusals(messages)


class PushStreamWriter(DataSourceStreamArrowWriter):
    """Delivers each micro-batch's rows like :class:`PushWriter`."""

    def __init__(self, batch_writer: PushWriter):
        self.batch_writer = batch_writer

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Commit:
        return self.batch_writer.write(iterator)

    def commit(self, messages, batchId) -> None:
        _raise_refusals(messages)

    def abort(self, messages, batchId) -> None:
        return None


class PushDataSource(DataSource):
    """Write-only data source that delivers rows to a dashboard service."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema: T.StructType, overwrite: bool) -> PushWriter:
        opts = dict(self.options)
        dataset = _option(opts, "dataset")
        table = _option(opts, "table")
        if not dataset:
            raise ValueError("'dataset' must be specified")
        if not table:
            raise ValueError("'table' must be specified")
        size = int(_option(opts, "batchSize") or 10_000)
        if size < 1:
            raise ValueError("batch size must be at least 1")
        uri = _option(opts, "uri")
        if not uri:
            raise ValueError("'uri' must be specified")
        timeout = float(_option(opts, "timeout") or 30)
        encoded = _option(opts, "columns")
        columns = [tuple(column) for column in json.loads(encoded)] if encoded else check_schema(schema)
        target = PushTarget(uri, load_send(opts), timeout)
        gid, did, _ = target.prepare(
            dataset, {table: columns}, "overwrite" if overwrite else "append", _option(opts, "group")
        )
        return PushWriter(target.rows_url(did, table, gid), opts, schema, size, timeout)

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> PushStreamWriter:
        """The stream form: every micro-batch is appended. Spark may call this more than
        once for one query, so it never clears; the destination is looked up or created."""
        return PushStreamWriter(self.writer(schema, False))


def register(spark: SparkSession) -> None:
    """Register the ``pushboard`` format with the session.

    The registration captures the Python files added to the session so far,
    so add the module holding the ``send`` factory (``addPyFile``) first.
    """
    ship_package(spark)
    spark.dataSource.register(PushDataSource)


class CappedWriter:
    """Writes a frame in the ``pushboard`` format over a few partitions at a time; made by :func:`capped_writer`."""

    def __init__(self, df: DataFrame, max_partitions: int):
        if max_partitions < 1:
            raise ValueError("max_partitions must be at least 1")
        self._df = df
        self._max_partitions = max_partitions
        self._options = {"columns": json.dumps(check_schema(df.schema))}
        self._mode = "errorifexists"

    def option(self, key: str, value) -> CappedWriter:
        self._options[key] = value
        return self

    def options(self, **options) -> CappedWriter:
        self._options |= options
        return self

    def mode(self, mode: str) -> CappedWriter:
        self._mode = mode
        return self

    def save(self) -> None:
        """Store the encoded rows, then send them pass by pass; a refused call fails its pass and none follows."""
        spark = self._df.sparkSession
        folder = fresh_dir(spark, "rows")
        encode_rows(self._df).write.option("maxRecordsPerFile", FILE_ROWS).parquet(folder)
        fs, path = hadoop_path(spark, folder)
        files = sorted((st.getPath().getName(), st.getLen()) for st in fs.listStatus(path) if st.getPath().getName().startswith("part-"))
        lanes = min(self._max_partitions, len({name.split("-")[1] for name, _ in files}))
        mode = self._mode
        for names in _passes(files, lanes * LANE_BYTES):
            rows = spark.read.schema("json string").parquet(*(f"{folder}/{name}" for name in names))
            cap_partitions(rows, lanes).write.format(FORMAT_NAME).options(**self._options).mode(mode).save()
            mode = "append"  # the table is cleared once


def _passes(files: list[tuple[str, int]], most: int) -> Iterator[list[str]]:
    """The files' names in order, in groups of at most ``most`` bytes or one file."""
    names: list[str] = []
    size = 0
    for name, n_bytes in files:
        if names and size + n_bytes > most:
            yield names
            names, size = [], 0
        names.append(name)
        size += n_bytes
    yield names


def capped_writer(df: DataFrame, max_partitions: int = DEFAULT_MAX_PARTITIONS) -> CappedWriter:
    """A writer of the ``pushboard`` format for ``df`` that makes at most ``max_partitions`` calls at once.

    Set the other options and save as usual. Rows are encoded in the JVM by all
    tasks of the frame and stored in the shared folder. They are sent from
    there in passes, so that few calls at once don't mean that few tasks read
    the whole frame. A frame with fewer partitions is sent over as many.
    """
    return CappedWriter(df, max_partitions)
