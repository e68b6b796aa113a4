"""Token ids of a corpus in flat binary files that a trainer can map into memory.

A folder of token files holds, for each shard,

* ``<shard>.ids``: the token ids of its documents one after another, as
  little-endian unsigned integers of 2 or 4 bytes and nothing else;
* ``<shard>.offsets``: n + 1 signed 64-bit integers, where each of the n
  documents begins in the shard's ids, and the number of all its ids;
* ``<shard>.keys``: n signed 64-bit integers, the documents' keys. A null key
  is stored as the smallest such integer;

and ``index``, a Parquet table with one row for each shard: its number and
files, the bytes of one id, and how many documents and ids come before it.
A document's place in the whole corpus is that base plus its offset.

Shards hold the documents in ascending order of their keys. Every attempt of a
task writes files of its own, and the index names those of the attempts that
Spark committed, so a lost executor leaves nothing in the corpus but an unread file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushboard.functions.columns import column
from pushboard.llm.arrow_text import slices
from pushboard.llm.bpe import STREAM_BYTES, codec
from pushboard.session import ship_package

#: How a null key is stored.
NULL_KEY = -(1 << 63)
#: Ids that the reader hands on at once, unless a single document has more.
READ_IDS = 1 << 20


def _with_end(ids: pa.Array, end_id: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids with ``end_id`` after each document, and where each document ends among them."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat = np.insert(ids.values.to_numpy()[offsets[0] : offsets[-1]], offsets[1:] - offsets[0], end_id)
    return flat.astype(kind), offsets[1:] - offsets[0] + np.arange(1, len(offsets))


def write_token_files(frame: DataFrame, key: str, text: str, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Encode every whole text of ``frame`` and store the ids, with ``end_id`` after each document, in a new ``folder``.

    ``key`` is an integer column. Documents that share a key follow each other in any order; a null key comes first. A null
    text is empty: its document is the end id alone. An empty frame gives an index without shards. ``folder`` must be
    reachable by its path from every machine. Other columns are not read.
    """
    ship_package(frame.sparkSession)
    highest = max(codec(tokenizer_file).tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
    kind = "<u2" if highest < 1 << 16 else "<u4"

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return
        shard, documents, tokens = TaskContext.get().partitionId(), 0, 0
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        with (
            files.open_output_stream(f"{root}/{name}.ids") as all_ids,
            files.open_output_stream(f"{root}/{name}.offsets") as all_offsets,
            files.open_output_stream(f"{root}/{name}.keys") as all_keys,
        ):
            all_offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in chain([first], batches):
                all_keys.write(batch.column("key").fill_null(NULL_KEY).to_numpy().astype("<i8").tobytes())
                for part in slices(batch.column("text"), STREAM_BYTES):
                    ids, ends = _with_end(codec(tokenizer_file).encode(part), end_id, kind)
                    all_ids.write(ids.tobytes())
                    all_offsets.write((ends + tokens).astype("<i8").tobytes())
                    tokens += len(ids)
                documents += batch.num_rows
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "id_bytes": int(kind[-1]), "documents": documents, "tokens": tokens}])

    # The place in the input tells equal keys apart, so that even they spread over several shards.
    placed = frame.select(column(key).cast("bigint").alias("key"), column(text).alias("text"), F.monotonically_increasing_id().alias("place"))
    ordered = placed.repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("key", "text")
    written = f"{folder.rstrip('/')}/written"
    ordered.mapInArrow(store, "shard bigint, name string, id_bytes bigint, documents bigint, tokens bigint").write.parquet(written)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    bases = {f"{name}_before": F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("documents", "tokens")}
    frame.sparkSession.read.parquet(written).withColumns(bases).write.parquet(f"{folder.rstrip('/')}/index")


def _mapped(files: fs.FileSystem, path: str) -> pa.NativeFile:
    """The file mapped into memory, or opened where its file system can't do that."""
    return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)


def _numbers(source: pa.NativeFile, kind: str, start: int, count: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    source.seek(start * width)
    return np.frombuffer(source.read_buffer(count * width), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files.

    Columns: ``key``; ``start``, the ids of all documents before it; ``n_tokens``; and ``tokens``, its ids as little-endian
    unsigned 32-bit integers. Each shard is mapped into memory by one task, which touches it piece by piece.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path, n, kind = f"{root}/{shard['name']}", shard["documents"], f"<u{shard['id_bytes']}"
            with _mapped(files, f"{path}.ids") as ids, _mapped(files, f"{path}.offsets") as offsets, _mapped(files, f"{path}.keys") as keys:
                begin = 0
                while begin < n:
                    # As many documents as have READ_IDS ids between them, and one at least.
                    bounds = _numbers(offsets, "<i8", begin, min(n - begin, READ_IDS) + 1)
                    count = max(1, int(np.searchsorted(bounds, bounds[0] + READ_IDS, "right")) - 1)
                    bounds = bounds[: count + 1]
                    wide = _numbers(ids, kind, int(bounds[0]), int(bounds[-1] - bounds[0])).astype("<u4")
                    places = pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int64))
                    tokens = pa.Array.from_buffers(pa.large_binary(), count, [None, places, pa.py_buffer(wide)]).cast(pa.binary())
                    own = _numbers(keys, "<i8", begin, count)
                    columns = [pa.array(own, mask=own == NULL_KEY), pa.array(bounds[:-1] + shard["tokens_before"]), pa.array(np.diff(bounds)), tokens]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "tokens"])
                    begin += count

    spread = index.repartitionById(max(index.count(), 1), F.col("shard").cast("int"))
    return spread.mapInArrow(load, "key bigint, start bigint, n_tokens bigint, tokens binary")
