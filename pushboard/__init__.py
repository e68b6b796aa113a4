"""pushboard: publish Spark tables and streams to dashboard datasets.

A dataset is a named set of tables; a table is a list of typed columns. Every
frame is first conformed to the five column types a dashboard stores (Int64,
Double, String, Boolean, Datetime), then either stored as a Parquet table under
``<root>/<dataset>/<table>`` (the table target; shared workspaces below ``<root>/@groups``) or encoded as JSON and
handed in bounded, ordered batches to a caller-supplied ``send`` function on
the executors (the push target).

All data work is expressed with the DataFrame API so that Catalyst plans it;
Python runs on executors only where a service call or a strict JSON check has
to happen per batch or per line.
"""

from pushboard.functions.types import DEST_TYPES, UnsupportedTypeError
from pushboard.operators.conform import conform, describe
from pushboard.sinks.publish import publish, publish_dataset, publish_records, truncate
from pushboard.sinks.push import PushTarget, Reply
from pushboard.sinks.push_publish import publish_push, publish_push_partitions
from pushboard.streaming.stream_sink import StreamPublisher, TableFeed, read_file_stream

__all__ = [
    "DEST_TYPES",
    "UnsupportedTypeError",
    "conform",
    "describe",
    "publish",
    "publish_dataset",
    "publish_records",
    "truncate",
    "PushTarget",
    "Reply",
    "publish_push",
    "publish_push_partitions",
    "StreamPublisher",
    "TableFeed",
    "read_file_stream",
]
