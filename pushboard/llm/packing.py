"""Packing of tokenised documents into fixed-length training sequences.

Bounded-space online best fit: each arriving piece goes into the open sequence
whose free space it fills best, and when too many sequences are open the
fullest one closes. The open sequences are found through a bitset keyed by free
space, so a piece costs the same however many are open. Each task takes its
pieces longest first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.session import ship_package

#: Sequences that may be open at once in one task.
OPEN_SEQUENCES = 1 << 20


class BestFit:
    """Places lengths one by one; ``place`` returns the number of the sequence and the offset in it."""

    def __init__(self, capacity: int, open_sequences: int = OPEN_SEQUENCES):
        self.capacity, self.most = capacity, open_sequences
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = self.open = self.opened = 0

    def _take(self, bit: int) -> tuple[int, int]:
        free = bit.bit_length() - 1
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= bit
        self.open -= 1
        return sequence, free

    def place(self, length: int) -> tuple[int, int]:
        if not 0 <= length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into {self.capacity}")
        fitting = self.free_bits >> length << length
        if fitting:
            sequence, free = self._take(fitting & -fitting)
        else:
            if length < self.capacity and self.open >= self.most:
                self._take(self.free_bits & -self.free_bits)
            sequence, free = self.opened, self.capacity
            self.opened += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def cut_pieces(documents: DataFrame, tokens: str, capacity: int) -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length`` and the piece's part of ``tokens`` (packed 32-bit ids).

    A document of up to ``capacity`` tokens is one piece. A longer one is cut
    into full pieces behind a first one that takes what is left over. A null
    counts as no tokens and gives one piece of length 0.
    """
    n = F.coalesce(F.octet_length(tokens) / 4, F.lit(0)).cast("bigint")
    first = F.when(n > 0, (n - 1) % capacity + 1).otherwise(0)
    pieces = documents.withColumns({"_first": first, "piece": F.explode(F.sequence(F.lit(0), (F.greatest(n - 1, F.lit(0)) / capacity).cast("int")))})
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * F.lit(capacity).cast("bigint"))
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity).cast("bigint")
    part = F.substring(tokens, (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.withColumns({"start": start.cast("bigint"), "length": length}).withColumn(tokens, part).drop("_first")


def pack(pieces: DataFrame, key: list[str], capacity: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by their ``length`` (at most ``capacity``; null counts as 0).

    Every sequence is filled without gaps from offset 0. Pieces are dealt to
    tasks by a hash of ``key``, and each task fills sequences of its own, so
    nothing is gathered in one place. Only the
    given columns are moved; leave texts and tokens out and join them back
    where they are needed.
    """
    ship_package(pieces.sparkSession)
    mixed = F.xxhash64(*key)
    schema = T.StructType([f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")])
    schema = schema.add("sequence_id", T.LongType()).add("offset", T.LongType())

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, task = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_pylist()
            found = np.array([fit.place(length) for length in lengths], np.int64).reshape(-1, 2)
            columns = [batch.column(name) for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 0] + task), pa.array(found[:, 1])], schema.names)

    dealt = pieces.drop("sequence_id", "offset").repartition(mixed).sortWithinPartitions(F.desc("length"), mixed, *key)
    return dealt.mapInArrow(placed, schema)
