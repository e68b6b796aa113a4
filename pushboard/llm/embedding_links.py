"""Near-duplicate embeddings through a neighbour graph.

NN-descent: every vector keeps a short list of near neighbours, which starts
from random blocks and is refined by comparing the neighbours of each vector
with one another. A list that is full of links hides further ones, so every
comparison also yields a tree of links that joins all it found to be linked.
Lists are then enlarged to the whole linked component, whose members are
compared in blocks. The recall is audited against brute force; more blocks
follow if it is low, and an error if it stays so.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushboard.llm.arrow_text import runs
from pushboard.operators.components import connected_components
from pushboard.session import checkpointed, ship_package

#: Neighbours in a list; vectors compared at once; random splits into blocks at once.
LIST, BLOCK, SPLITS = 10, 1024, 12
#: Vectors whose links are looked up by brute force, the recall asked for, and the most rounds to reach it.
AUDITED, RECALL, ROUNDS = 1024, 0.99, 4


def unit_vectors(vectors: pa.Array) -> pa.Array:
    """The vectors at length 1, as packed doubles. Null for null, empty and zero vectors and those with null or non-finite parts."""
    units = []
    for vector in vectors:
        parts = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.zeros(0)
        largest = np.abs(parts).max(initial=0)  # scaled first, so squares neither overflow nor vanish
        usable = 0 < largest < np.inf
        scaled = parts / largest if usable else parts
        units.append((scaled / np.linalg.norm(scaled)).tobytes() if usable else None)
    return pa.array(units, pa.binary())


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors of one size as rows."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _tree(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their parents in trees that join all rows that ``linked``, a square table, joins."""
    left = linked.any(1)
    rows, parents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while left.any():
        reached = [int(left.argmax())]
        left[reached] = False
        for parent in reached:  # grows on the way
            new = np.flatnonzero(linked[parent] & left)
            left[new] = False
            reached.extend(new.tolist())
            rows.append(new)
            parents.append(np.full(len(new), parent))
    return np.concatenate(rows), np.concatenate(parents)


def _nearest(ids: np.ndarray, units: np.ndarray, floor: float, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns (node, near, likeness, tree): each vector's nearest others, then the links of a tree."""
    linked = np.zeros((len(ids), len(ids)), bool)
    most = min(LIST, len(ids) - 1)
    for start in range(0, len(ids), BLOCK):
        like = units[start : start + BLOCK] @ units.T
        own = np.arange(start, start + len(like))
        like[own - start, own] = -2
        linked[own] = like >= least
        best = np.argpartition(like, len(ids) - most, axis=1)[:, len(ids) - most :].ravel()
        rows = np.repeat(own, most)
        found = like[rows - start, best]
        keep = found >= floor
        yield ids[rows][keep], ids[best][keep], found[keep], np.zeros(keep.sum(), bool)
    rows, parents = _tree(linked)
    yield ids[rows], ids[parents], np.full(len(rows), least), np.ones(len(rows), bool)


def _parted(blocks: DataFrame, turn: int) -> DataFrame:
    """``blocks`` with those of more than 2 * BLOCK vectors dealt into parts of about BLOCK, other ones in each turn.

    Vectors that all point nearly the same way share most blocks; no task has to hold them together.
    """
    large = blocks.groupBy("block").count().where(F.col("count") > 2 * BLOCK).select("block", F.ceil(F.col("count") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("node", "block", F.lit(turn)), "parts")
    key = F.when(F.col("parts").isNull(), F.col("block")).otherwise(F.xxhash64("block", part))
    return blocks.join(F.broadcast(large), "block", "left").withColumn("block", key).drop("parts")


def _compare(blocks: DataFrame, floor: float, least: float) -> DataFrame:
    """Nearest others of each ``node`` among the rows that share a ``block``, and trees of their links; ``blocks`` also has ``unit``."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "block"):
            ids, first = np.unique(run.column("node").to_numpy(), return_index=True)
            if len(ids) > 1:
                for columns in _nearest(ids, _matrix(run.column("unit").take(pa.array(first))), floor, least):
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["node", "near", "likeness", "tree"])

    dealt = blocks.select("block", "node", "unit").repartition("block").sortWithinPartitions("block", "node")
    return dealt.mapInArrow(compared, "node long, near long, likeness double, tree boolean")


def _shortened(lists: DataFrame) -> DataFrame:
    """Each node's LIST nearest neighbours, and all links of trees."""
    order = Window.partitionBy("node", "tree").orderBy(F.desc("likeness"), "near")
    once = lists.groupBy("node", "near", "tree").agg(F.max("likeness").alias("likeness"))
    return once.withColumn("_rank", F.row_number().over(order)).where(F.col("tree") | (F.col("_rank") <= LIST)).drop("_rank")


def _around(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Each node, as ``block``, with the nodes in its list and those that list it.

    Left out are blocks within one component: all their links are counted at the end.
    """
    both = lists.select("node", "near").union(lists.select("near", "node")).distinct().toDF("block", "node")
    members = both.unionByName(lists.select(F.col("node").alias("block"), "node").distinct())
    root = F.coalesce("root", "node")
    mixed = members.join(roots, "node", "left").groupBy("block").agg(F.min(root).alias("first"), F.max(root).alias("last")).where("first != last")
    return members.join(mixed.select("block"), "block", "left_semi")


def _random_blocks(nodes: DataFrame, splits: range, bits: int) -> DataFrame:
    """The nodes once for each split, with a ``block`` that vectors of similar direction tend to share."""

    @F.arrow_udf("array<long>")
    def blocks(units: pa.Array) -> pa.Array:
        sizes = np.array([len(unit.as_py()) // 8 for unit in units])
        keys = np.zeros((len(sizes), len(splits)), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            matrix = _matrix(units.take(pa.array(rows)))
            for at, split in enumerate(splits):
                sides = matrix @ np.random.default_rng([split, int(size)]).normal(size=(size, bits)) > 0
                keys[rows, at] = (sides @ (1 << np.arange(bits, dtype=np.int64)) * (1 << 14) + size) * (1 << 12) + split

        return pa.array(keys.tolist(), pa.list_(pa.int64()))

    return nodes.select("node", "unit", F.explode(blocks("unit")).alias("block"))


def _splits(bits: int, least: float) -> int:
    """How many random splits by ``bits`` planes give two vectors of cosine ``least`` a chance of RECALL to share a block, in whole SPLITS."""
    shared = (1 - math.acos(least) / math.pi) ** bits
    return SPLITS * math.ceil(math.log(1 - RECALL) / math.log1p(-shared) / SPLITS) if shared < 1 else SPLITS


def _recall(nodes: DataFrame, roots: DataFrame, least: float) -> float:
    """The share of links of AUDITED vectors, found by comparing them with all, that lie within a component."""
    asked = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "unit").toArrow()
    sizes = np.array([len(unit) for unit in asked["unit"].to_pylist()])
    queries = {int(size): (asked["node"].to_numpy()[sizes == size], _matrix(asked["unit"].filter(pa.array(sizes == size)))) for size in np.unique(sizes)}

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(unit) for unit in batch.column("unit").to_pylist()])
            for size in np.unique(sizes):
                if int(size) in queries:
                    rows = pa.array(np.flatnonzero(sizes == size))
                    ids, matrix = queries[int(size)]
                    row, query = np.nonzero(_matrix(batch.column("unit").take(rows)) @ matrix.T >= least)
                    yield pa.RecordBatch.from_arrays([batch.column("node").take(rows).take(pa.array(row)), pa.array(ids[query])], ["node", "near"])

    links = nodes.select("node", "unit").mapInArrow(looked_up, "node long, near long").where("node != near")
    near = roots.select(F.col("node").alias("near"), F.col("root").alias("near_root"))
    joined = links.join(roots, "node", "left").join(near, "near", "left")
    same = F.coalesce(F.coalesce("root", "node") == F.coalesce("near_root", "near"), F.lit(False))
    found = joined.agg(F.avg(same.cast("double"))).first()[0]
    return 1.0 if found is None else found  # None: there are no links to find


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``node`` and ``links``, how many vectors of other nodes of its component it links with.

    ``members`` has node, root, unit and copies. A component is cut into parts
    of about BLOCK vectors, and each pair of parts is compared by itself.
    """
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = members.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = placed.select("*", other).select(
        "node", "unit", "copies", "part",
        F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
    )

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "block"):
            ids, copies, part = (run.column(name).to_numpy() for name in ("node", "copies", "part"))
            units = _matrix(run.column("unit"))
            within = part.min() == part.max()
            links = np.zeros(len(ids), np.int64)
            for start in range(0, len(ids), BLOCK):
                near = units[start : start + BLOCK] @ units.T >= least
                if within:
                    near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                else:  # pairs within a part are counted in that part's own block
                    near &= part[start : start + BLOCK, None] != part
                links[start : start + BLOCK] = near @ copies
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["node", "links"])

    dealt = pairs.repartition("block").sortWithinPartitions("block", "node")
    return dealt.mapInArrow(counted, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def link_embeddings(vectors: DataFrame, least: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors`` (vec_id, embedding).

    Vectors link if their cosine, in double precision, is at least ``least``.
    ``component_id`` is the smallest vec_id that links lead to, the vector's own
    included. Vectors that are null, empty, zero or hold null or non-finite
    parts link with nothing, and neither do vectors of different sizes. Equal
    vectors are looked up once and counted for each copy. Rows that repeat a
    vec_id or have none are vectors like others; a component's id is null only
    if all its vec_ids are.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    unit = F.arrow_udf(unit_vectors, "binary")
    rows = checkpointed(vectors.select("vec_id", unit("embedding").alias("unit")))
    # Each different vector gets a number of its own: a vec_id may be null or repeat. Stored, so that it stays the same.
    different = rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = checkpointed(different.withColumn("node", F.monotonically_increasing_id()))
    n = nodes.count()
    bits = max(0, math.ceil(math.log2(max(n, 1) / (BLOCK / 2))))
    floor = 2 * least * least - 1  # twice the angle: what can lead from one end of a link to the other

    lists, roots, splits = None, None, _splits(bits, least)
    for rounds in range(ROUNDS):
        before = None
        # SPLITS at a time, so the vectors are not copied more often at once.
        starts = range(rounds * splits, (rounds + 1) * splits, SPLITS)
        for turn in itertools.count():
            if turn < len(starts):
                found = _compare(_parted(_random_blocks(nodes, range(starts[turn], starts[turn] + SPLITS), bits), turn), floor, least)
            else:
                around = _parted(_around(lists, roots), turn)
                found = _compare(around.join(nodes.select("node", "unit"), "node"), floor, least)
            stored = checkpointed(_shortened(found if lists is None else lists.unionByName(found)))
            lists, trees = stored.where("not tree"), stored.where("tree").select("node", "near")
            roots = connected_components(trees if roots is None else trees.union(roots))
            now = lists.where(F.col("likeness") >= least).count(), roots.count()
            if now == before and turn >= len(starts):
                break
            before = now
        recall = _recall(nodes, roots, least)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links of {AUDITED} audited vectors were found, less than {RECALL:.0%}")

    rooted = roots.union(roots.select("root", "root").distinct())
    members = checkpointed(nodes.join(rooted, "node"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.select("unit", "node", "copies", "root").join(_count_links(members, least), "node").join(smallest, "root")
    alone = nodes.join(rooted, "node", "left_anti").withColumn("links", F.lit(0)).withColumnRenamed("first_id", "component_id")
    n_links = (F.col("links") + F.col("copies") - 1).alias("n_links")
    of_unit = linked.select("unit", n_links, "component_id").union(alone.select("unit", n_links, "component_id"))
    usable = rows.where("unit is not null").join(of_unit, "unit").select("vec_id", "n_links", "component_id")
    return usable.unionByName(rows.where("unit is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
