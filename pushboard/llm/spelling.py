"""Grouping of spelling variants: words that one letter inserted, deleted or replaced turns into a more frequent word.

Pairs of such words are found with asymmetric chunks. One edit leaves one half
of a word whole and moves it by one place at most. So the shorter word of a
pair contributes its two halves, the longer one its parts at all places where
a half of a word of its own length, or one letter shorter, can lie; the two
meet where half and part are equal. Many words share a half, such as a common
ending. The edit lies in the other half, where the same argument holds again:
one half of that half must be equal too. Each meeting is then verified. All
steps are Spark joins and aggregates. The joins sort and merge: both sides hold
a vocabulary, or several rows for each of its words, which no machine gets whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushboard.functions.columns import column
from pushboard.llm.arrow_text import slices, text_bytes
from pushboard.session import ship_package, staged

#: Text whose words are counted at once.
COUNTED_BYTES = 6 << 20
#: A form has at least this many times the occurrences of its variant.
FORM_TIMES = 2

#: In UTF-8 the characters U+00C0 to U+00FF, and no others, begin with this byte; one more follows.
_LATIN_LEAD = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), _LATIN_LEAD]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the byte in the texts where each begins.

    A word is a longest run of A to Z, a to z and U+00C0 to U+00FF. A to Z are in lower case, other letters as they are.
    """
    raw, bounds = text_bytes(texts)
    letters = _LETTER[raw]
    letters[1:] |= raw[:-1] == _LATIN_LEAD
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:-1] = letters[1:] != letters[:-1]
    ends[bounds] = True
    offsets = np.flatnonzero(ends)
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[raw])])
    are_words = letters[offsets[:-1]]
    return parts.filter(pa.array(are_words)), offsets[:-1][are_words]


def count_words(frame: DataFrame, text: str, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of the words with ``shortest`` letters and ``least`` occurrences or more.

    Whole texts are read in slices, and each slice counts its own words first. Null and empty texts have no words.
    """
    ship_package(frame.sparkSession)

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch.column(0), COUNTED_BYTES)):
            found = pc.value_counts(word_runs(part)[0])
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    counted = frame.select(column(text).alias("text")).mapInArrow(counts, "word string, n bigint")
    return counted.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _meetings(size: Column, short_size: Column) -> list[Column]:
    """Keys on which a word of ``size`` letters meets one of ``short_size``; these are equal or one apart.

    What lies before the edit keeps its distance from the word's beginning, what lies behind it that from its end.
    """
    half = F.floor(short_size / 2).cast("int")
    rest = short_size - half

    def first(length: Column) -> Column:
        return F.substring("word", F.lit(1), length)

    def last(length: Column) -> Column:
        return F.substring("word", size - length + 1, length)

    keys = []
    for name, length in (("edit in the last half", rest), ("edit in the first half", half)):
        begin = F.floor(length / 2).cast("int")  # of the half that holds the edit, its beginning or its end is whole
        before, behind = (half, F.lit(0)) if length is rest else (F.lit(0), rest)
        keys.append(F.xxhash64(F.lit(name + ", near its end"), short_size, first(before + begin), last(behind)))
        keys.append(F.xxhash64(F.lit(name + ", near its beginning"), short_size, first(before), last(behind + length - begin)))
    return keys


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of different words that one inserted, deleted or replaced letter turns into each other, once.

    ``words`` holds ``word``, each at most once. Columns: ``short`` and ``long``, of which the first is the shorter or,
    among equals, the smaller one.
    """
    size = F.length("word")
    short = words.select(F.col("word").alias("short"), F.explode(F.array(*_meetings(size, size))).alias("key"))
    long = words.select(F.col("word").alias("long"), F.explode(F.array(*_meetings(size, size), *_meetings(size, size - 1))).alias("key"))
    longer = F.length("long") - F.length("short")
    met = short.join(long.hint("merge"), "key").where((longer == 1) | ((longer == 0) & (F.col("short") < F.col("long"))))
    return met.where(F.levenshtein("short", "long", 1) == 1).select("short", "long").distinct()


def group_variants(counted: DataFrame) -> DataFrame:
    """The form and the root of every word of ``counted``, which holds ``word`` (each once) and its occurrences ``n``.

    A word's form is its near word of most occurrences (of equals, the smallest in code-point order) if that has at least
    ``FORM_TIMES`` as many; else null. Its root is found by going from form to form. Columns: ``word``, ``form``, ``root``,
    ``n``, ``n_near`` (how many words are near) and ``form_n`` (the form's occurrences). An empty frame gives an empty one.
    """
    counted = staged(counted.select("word", "n"), "words")
    pair = F.array(F.struct(F.col("short").alias("word"), F.col("long").alias("near")), F.struct(F.col("long").alias("word"), F.col("short").alias("near")))
    both = near_pairs(counted).select(F.inline(pair))
    of_near = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = both.join(of_near.hint("merge"), "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.less")
    is_form = form_n >= FORM_TIMES * F.col("n")
    formed = counted.join(found.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n"),
    )
    formed = staged(formed, "forms")
    return formed.join(_roots(formed.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word that has a form.

    Each round replaces the furthest form known of a word by the furthest one known of that, so the distance doubles. As
    occurrences grow ``FORM_TIMES`` from form to form, chains are short and there are few rounds.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = reached.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step = staged(step, "roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached
