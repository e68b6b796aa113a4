"""Near-duplicate documents by SimHash.

A fingerprint's bits are the majority bits of the hashes of a text's word
shingles, so similar texts differ in few bits. Pairs within a small distance
are found through an inverted index on byte positions: if at most ``d`` bits
differ, at least ``8 - d`` of the eight bytes are equal in place. The posting
lists are keyed by one byte less than that. In a list the equal bytes of each
pair are counted, and pairs that reach the minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushboard.operators.components import connected_components
from pushboard.session import checkpointed, ship_package

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_ROWS = np.arange(8) * 256


def simhash_of(text: str | None, words: int) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not tokens:
        return 0
    joined, sizes = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[start:end], SEED) for start, end in spans), np.uint64, n)
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_ROWS).ravel(), minlength=2048).reshape(8, 256)
    majority = (bytes_seen @ _BITS * 2 > n).ravel()
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, words: int) -> Column:
    """The SimHash of a text column over shingles of ``words`` words, as a (signed) long.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words is one shingle; a null or one without words gives 0.
    """

    @F.arrow_udf("long")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((simhash_of(text.as_py(), words) for text in texts), np.uint64, len(texts)).view(np.int64))

    return hashes.asNondeterministic()(text)


def link_run(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect each component of a posting list: its first fingerprint with each other one.

    Grows a component from one fingerprint at a time and compares only with
    those not reached yet, so a dense list costs little more than its length.
    """
    links, left = [], np.unique(prints)
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            differing = left ^ queue.pop()
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (equal_bytes >= 8 - most_bits) & (np.bitwise_count(differing) <= most_bits)
            queue.extend(left[near])
            links.extend((int(first), int(other)) for other in left[near])
            left = left[~near]
    return links


def posting_lists(least: int) -> list[int]:
    """Byte masks such that two fingerprints with ``least`` equal bytes agree under at least one of them.

    Each mask covers one byte less than ``least``, so far fewer of them do than
    there are choices of ``least`` bytes. The one that serves most choices is taken first.
    """
    unserved, masks = [set(choice) for choice in combinations(range(8), least)], []
    while unserved:
        best = max(combinations(range(8), least - 1), key=lambda places: sum(choice.issuperset(places) for choice in unserved))
        unserved = [choice for choice in unserved if not choice.issuperset(best)]
        masks.append(sum(0xFF << 8 * at for at in best))
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, most_bits: int, longest: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (a column ``print`` without repeats).

    Two fingerprints within ``most_bits`` (at most 6) bits are connected by links, directly or through others.
    A posting list of more than ``longest`` fingerprints is split by each further
    byte, for its pairs need one more equal byte; the parts go to tasks of their own.
    """
    spark = prints.sparkSession
    ship_package(spark)
    masks = posting_lists(8 - most_bits)
    wider = [[_signed(mask | 0xFF << 8 * at) for at in range(8) if not mask >> 8 * at & 1] for mask in masks]
    # The last six bits of a key tell its list.
    keys = [F.xxhash64(F.col("print").bitwiseAND(F.lit(_signed(mask)))).bitwiseAND(F.lit(-64)) + i for i, mask in enumerate(masks)]
    found = checkpointed(_compared(prints.select("print", F.explode(F.array(*keys)).alias("key")), most_bits, longest))

    further = F.array(*[F.array(*map(F.lit, of_list)) for of_list in wider])[F.col("key").bitwiseAND(F.lit(63)).cast("int")]
    split = F.transform(further, lambda mask: F.xxhash64(mask, F.col("print").bitwiseAND(mask)))
    parts = found.where("b is null").select(F.col("a").alias("print"), "key").select("print", F.explode(split).alias("key")).distinct()
    return found.where("b is not null").select("a", "b").union(_compared(parts, most_bits, None).select("a", "b")).distinct()


def _compared(index: DataFrame, most_bits: int, longest: int | None) -> DataFrame:
    """Links ``a``, ``b`` within the lists of ``index`` (print, key); members of lists over ``longest`` come back as ``a`` and ``key``."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, too_long = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches_or_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column("key").to_numpy()])
                values = np.concatenate([values, batch.column("print").to_numpy().view(np.uint64)])
            cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)
            sizes, links, done = np.diff(cuts), [], cuts[-1]
            for i in np.flatnonzero((sizes > 1) | (keys[cuts[:-1]] == too_long)).tolist():
                members, key = values[cuts[i] : cuts[i + 1]], keys[cuts[i]]
                if key == too_long or (longest and len(members) > longest):
                    too_long = key  # also for those of its members that the next batch brings
                    ids, of_list = pa.array(members.view(np.int64)), pa.array(np.full(len(members), key))
                    yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(members), pa.int64()), of_list], ["a", "b", "key"])
                elif i < len(sizes) - 1 or batch is None:
                    links += link_run(members, most_bits)
            if batch is not None and len(sizes) and keys[-1] != too_long:
                done = cuts[-2]  # the last list may go on in the next batch
            if links:
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1]), pa.nulls(len(ends), pa.int64())], ["a", "b", "key"])
            keys, values = keys[done:], values[done:]

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "a long, b long, key long")


def batches_or_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """All batches that have rows, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def near_duplicates(documents: DataFrame, words: int, most_bits: int) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``: the smallest doc_id that links lead to, the document's own included.

    ``documents`` has ``doc_id`` and ``text``. Documents link if their SimHashes
    differ in at most ``most_bits`` bits; texts without words have the
    fingerprint 0 and link like others. Equal fingerprints are looked up once,
    so a text that is copied very often costs no more than a single one.
    """
    ship_package(documents.sparkSession)
    printed = checkpointed(documents.select("doc_id", simhash("text", words).alias("print")))
    distinct = checkpointed(printed.groupBy("print").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(fingerprint_links(distinct.select("print"), most_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return printed.join(rooted.join(first, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
