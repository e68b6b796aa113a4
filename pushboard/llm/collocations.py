"""Phrases whose words occur together far more often than each part of the phrase would make likely.

Phrases are counted with weighted acyclic automata: a state stands for a
phrase, its transitions for the words that follow it, its weight for the
phrase's occurrences. Each slice of texts sorts the word sequences that begin
at its words and sums equal ones; these are the paths of its own automaton.
Paths with the same first two words then meet in one task, in order, where the
union is built state by state: once a sequence leaves a state behind, its weight
is final. So a task holds one path of the automaton, however many there are.

Words are known by 64-bit codes, which are checked to differ. Counts of words,
then of pairs, come first: no phrase is frequent that holds a rare one, so
sequences end there. Frequent words and pairs are kept in bitmaps of a fixed
size; a false hit costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushboard.functions.columns import column
from pushboard.llm.arrow_text import slices, text_bytes
from pushboard.session import ship_package, staged

#: Text whose word sequences are counted at once.
COUNTED_BYTES = 6 << 20
#: Language of texts without one.
UNKNOWN = "und"
#: Slots of a bitmap of frequent words or pairs (8 MB), and of one row that Spark makes of it.
SLOTS, ROW_SLOTS = 1 << 26, 1 << 15

_SPACE, _STOP = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\v\f\r")] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def pieces_of_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, with A to Z in lower case, and a number for each that changes between pieces."""
    raw, bounds = text_bytes(texts)
    kinds = _KINDS[raw]
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:-1] = (kinds[1:] == 0) != (kinds[:-1] == 0)
    ends[bounds] = True
    offsets = np.flatnonzero(ends)
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[raw])])
    are_words = kinds[offsets[:-1]] == 0
    starts = offsets[:-1][are_words]
    stops = np.flatnonzero(kinds == _STOP)
    return parts.filter(pa.array(are_words)), np.searchsorted(stops, starts) + np.searchsorted(bounds, starts, "right")


def _coded(texts: pa.Array, lang: str, seed: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' different words and their codes; each word's place among these, and its piece."""
    words, pieces = pieces_of_words(texts)
    words = words.dictionary_encode()
    own = xxhash.xxh64_intdigest(lang, seed)
    codes = [xxhash.xxh64_intdigest(word, own) or 1 for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
    return words.dictionary, np.array(codes, np.uint64).view(np.int64), words.indices.to_numpy(), pieces


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        start = 0
        for part in slices(batch.column("text"), COUNTED_BYTES):
            langs = batch.column("lang").slice(start, len(part))
            start += len(part)
            for lang in langs.unique().to_pylist():
                yield lang, part.filter(pc.equal(langs, lang))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A code for each pair of words."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _bitmap(codes: DataFrame) -> np.ndarray:
    """A bit for the slot of each ``code``; one of SLOTS, whatever the number of codes."""
    slot = F.col("code").bitwiseAND(F.lit(SLOTS - 1)) + 1
    rows = codes.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((SLOTS // ROW_SLOTS, ROW_SLOTS // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _among(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = codes & (SLOTS - 1)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def count_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``code`` and ``n`` of every word of ``texts``, and the seed with which all codes differ."""
    seed = 0
    while True:

        def counts(batches: Iterable[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for lang, part in _by_language(batches):
                words, codes, places, _ = _coded(part, lang, seed)
                columns = [pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), pa.array(codes), pa.array(np.bincount(places, minlength=len(words)))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "code", "n"])

        found = texts.mapInArrow(counts, "lang string, word string, code bigint, n bigint")
        words = staged(found.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("code").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def _sum_equal(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``paths`` in order, and the sum of the weights of each."""
    order = np.lexsort(paths.T[::-1])
    paths, weights = paths[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], (paths[1:] != paths[:-1]).any(axis=1)])[: len(paths)])
    return paths[starts], np.add.reduceat(weights, starts) if len(starts) else weights


class Union:
    """The union of automata whose paths arrive in order; gives each state of three words or more that has at least ``least`` occurrences."""

    def __init__(self, longest: int, least: int):
        self.least = least
        self.path, self.weights, self.lang = np.zeros(longest, np.int64), np.zeros(longest, np.int64), None

    def add(self, paths: np.ndarray, weights: np.ndarray, langs: pa.Array) -> Iterator[tuple]:
        """Take in one or more paths; yield lang, phrase and weight of the states that they leave behind."""
        paths = np.concatenate([self.path[None], paths])
        differs = np.zeros(len(paths) - 1, bool)
        for depth in range(paths.shape[1]):
            differs |= paths[1:, depth] != paths[:-1, depth]
            starts = np.concatenate([[0], np.flatnonzero(differs) + 1])
            totals = np.add.reduceat(np.concatenate([self.weights[depth : depth + 1], weights]), starts)
            self.weights[depth] = totals[-1]
            left = starts[:-1]
            for at in np.flatnonzero((totals[:-1] >= self.least) & (paths[left, depth] != 0)).tolist() if depth > 1 else []:
                lang = langs[int(left[at]) - 1].as_py() if left[at] else self.lang
                yield lang, paths[left[at], : depth + 1].tolist(), int(totals[at])
        self.path, self.lang = paths[-1], langs[-1].as_py()

    def close(self) -> Iterator[tuple]:
        """Leave the last path behind."""
        yield from self.add(np.zeros((1, len(self.path)), np.int64), np.zeros(1, np.int64), pa.array([""]))


def count_phrases(texts: DataFrame, words: DataFrame, seed: int, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` (its words' codes) and ``n`` of every phrase of 1 to ``longest`` words with at least ``least`` occurrences."""
    spark = texts.sparkSession
    frequent = words.where(F.col("n") >= least)
    known_words = spark.sparkContext.broadcast(_bitmap(frequent))

    def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Each slice's words in order, without rare ones, and whether a word is followed directly by the next."""
        for lang, part in _by_language(batches):
            _, codes, places, pieces = _coded(part, lang, seed)
            kept = _among(codes, known_words.value)[places]
            followed = kept[:-1] & kept[1:] & (pieces[1:] == pieces[:-1])
            yield lang, codes[places], followed

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, followed in sequences(batches):
            first, second = codes[:-1][followed], codes[1:][followed]
            found, n = _sum_equal(np.stack([first, second], axis=1), np.ones(len(first), np.int64))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), pa.array(n)], ["w0", "w1", "n"])

    @F.arrow_udf("bigint")
    def pair_code(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(_pair(first.to_numpy(), second.to_numpy()))

    counted = texts.mapInArrow(pairs, "w0 bigint, w1 bigint, n bigint").groupBy("w0", "w1").agg(F.sum("n").alias("n"))
    counted = staged(counted.where(F.col("n") >= least), "pairs")
    known_pairs = spark.sparkContext.broadcast(_bitmap(counted.select(pair_code("w0", "w1").alias("code"))))
    places = [f"w{i}" for i in range(longest)]

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, followed in sequences(batches):
            followed[followed] = _among(_pair(codes[:-1][followed], codes[1:][followed]), known_pairs.value)
            at = np.flatnonzero(followed[:-1] & followed[1:])  # pairs alone are counted already
            found, going = np.zeros((len(at), longest), np.int64), np.ones(len(at), bool)
            found[:, 0] = codes[at]
            followed = np.concatenate([followed, np.zeros(longest, bool)])
            for i in range(1, longest):
                going &= followed[at + i - 1]
                found[going, i] = codes[at[going] + i]
            found, n = _sum_equal(found, np.ones(len(found), np.int64))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), pa.array(n), pa.array([lang] * len(n), pa.string())], [*places, "n", "lang"])

    def union(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = Union(longest, least)

        def rows(states: Iterable[tuple]) -> pa.RecordBatch:
            langs, phrases, counts = zip(*found) if (found := list(states)) else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            if batch.num_rows:
                arrived = np.stack([batch.column(name).to_numpy() for name in places], axis=1)
                yield rows(joined.add(arrived, batch.column("n").to_numpy(), batch.column("lang")))
        yield rows(joined.close())

    all_paths = texts.mapInArrow(paths, ", ".join(f"{name} bigint" for name in [*places, "n"]) + ", lang string")
    met = all_paths.repartition("w0", "w1").sortWithinPartitions(*places)
    phrases = met.mapInArrow(union, "lang string, phrase array<bigint>, n bigint")
    single = frequent.select("lang", F.array("code").alias("phrase"), "n")
    double = counted.join(frequent.select("lang", F.col("code").alias("w0")), "w0").select("lang", F.array("w0", "w1").alias("phrase"), "n")
    return phrases.unionByName(single).unionByName(double)


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def find_collocations(frame: DataFrame, lang: str, text: str, top: int, longest: int = 5, least: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than by chance.

    Texts are split at ``.,;:!?`` and line ends into pieces and these at blanks and tabs into words, with A to Z in lower
    case. Phrases of 2 to ``longest`` words within a piece that occur at least ``least`` times are scored: the lowest
    ``1000 * a * n / (l * r)``, rounded down, over all ways to cut a phrase in two. Here a, l and r count the phrase and its
    parts and n the language's words. A phrase that always occurs within one longer phrase is left out for that.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Equal scores are ordered by
    ``a``, then by phrase. Null texts are empty, and texts without a language have ``UNKNOWN``.
    """
    ship_package(frame.sparkSession)
    texts = frame.select(F.coalesce(column(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), column(text).alias("text"))
    words, seed = count_words(texts)
    phrases = staged(count_phrases(texts, words, seed, longest, least), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    size = F.size("phrase")
    cuts = phrases.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
    cuts = cuts.join(phrases.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(phrases.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest").join(totals, "lang")
    cuts = cuts.withColumns({"above": _exact(1000 * F.col("a")) * _exact(F.col("n")), "below": _exact(F.col("l")) * _exact(F.col("r"))})
    cuts = staged(cuts.withColumn("score", F.expr("above div below")).drop("above", "below"), "cuts")

    # The only longer phrases to compare with have one word more: others can't occur more often than those.
    whole = F.size("phrase") - 1
    within = cuts.where((F.col("k") == whole) & (F.col("l") == F.col("a")) & (whole > 1)).select(F.col("first").alias("phrase"))
    within = within.union(cuts.where((F.col("k") == 1) & (F.col("r") == F.col("a")) & (whole > 1)).select("rest"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    scored = lowest.join(within.distinct(), "phrase", "left_anti")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = staged(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top), "chosen")
    spelt = chosen.select("phrase", F.posexplode("phrase").alias("at", "code")).join(words.select("code", "word"), "code")
    spelt = spelt.groupBy("phrase").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda part: part["word"]), " ").alias("text"))
    named = chosen.drop("rank", "k").join(spelt, "phrase").drop("phrase").withColumnRenamed("text", "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
