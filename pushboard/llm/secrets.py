"""Secrets in texts: known patterns, and strings that look random.

A long run of letters and digits is tested for randomness under the encoding it
seems to have: is its alphabet used evenly (chi-squared), do its symbols change
sides as often as chance has it (runs), and does a symbol say something about
the next (serial correlation)? Short strings pass such tests easily, so the
least p-value that counts is set for each class of lengths, where the estimated
share of false discoveries stays below a limit. All work is done by built-in
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name, pattern and fewest characters of the known kinds. Group 3 of an assignment is its value, whose length counts.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = "AKIA[A-Z0-9]{12,}", "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
#: Whole runs of 20 or more signs that hold both letters and digits.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Encodings from the narrowest on: the alphabet in order. A run has the first that holds all its signs.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
#: Where the classes of lengths begin, steps of the p-values, and the share of false discoveries allowed.
LENGTHS, STEPS, FALSE_SHARE = (20, 24, 32, 48, 64, 128), 20, 0.1

#: Matches of a text that are put together at once.
BLOCK = 256

SPANS = "array<struct<start:int,kind:int,end:int>>"
RUNS = "array<struct<start:int,end:int,length_class:int,p:double>>"


def _matches(text: Column, pattern: str, value_group: int = 2) -> Column:
    r"""The non-overlapping matches from the left: ``start``, ``end`` and ``value`` of each.

    ``\G`` ties each match to the end of the one before, and what lies between
    them is matched too, so positions are sums of lengths.
    """
    whole = F.lit(rf"\G(?s:(.*?))({pattern})")
    found_type = "array<struct<start:int,end:int,value:string>>"
    parts = F.arrays_zip(*(F.regexp_extract_all(text, whole, F.lit(group)).alias(name) for group, name in ((1, "gap"), (2, "found"), (value_group, "value"))))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["gap"])
        end = begin + F.length(part["found"])
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("found"))

    def add_block(so_far: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(so_far["at"].alias("at"), F.array().cast(found_type).alias("found")), add)
        return _let(own, lambda own: F.struct(own["at"].alias("at"), F.concat(so_far["found"], F.array(own["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found_type}>").alias("found"))
    found = F.flatten(F.aggregate(_blocks(parts), start, add_block, lambda so_far: so_far["found"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(found_type))


def _blocks(values: Column) -> Column:
    """``values`` in arrays of BLOCK. Adding to an array copies it, so long ones are put together from blocks."""
    last = F.greatest(F.ceil(F.size(values) / BLOCK).cast("int") - 1, F.lit(0))
    return _let(values, lambda values: F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK))))


def base_spans(text: Column) -> Column:
    """Spans of the known kinds, by start and kind; ``kind`` is a place in KINDS, positions are code points from 0."""
    assign = F.filter(_matches(text, ASSIGN, 3), lambda match: F.length(match["value"]) >= 8)
    found = [_of_kind(matches, kind) for kind, matches in zip(KINDS, (assign, _matches(text, ACCESS), _matches(text, HEX)))]
    return F.sort_array(F.concat(*found))


def _of_kind(matches: Column, kind: str) -> Column:
    place = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda match: F.struct(match["start"].alias("start"), place.alias("kind"), match["end"].alias("end"))).cast(SPANS)


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind, as a long."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("bigint")


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least as far from 0, by the usual five-term approximation of erfc."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)  # terms of Abramowitz and Stegun, 7.1.26
    terms = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
    total = F.lit(0.0)
    for term in reversed(terms):
        total = (total + term) * t
    return total * F.exp(-x * x)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _with_next(values: Column, function: Callable[[Column, Column], Column]) -> Column:
    """``function`` of each value but the last and the one after it."""
    n = F.size(values) - 1
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), function)


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is worked out once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def randomness(text: Column) -> Column:
    """The p-value of a string being random: three times the least of the three tests' own, at most 1."""
    alphabet = F.coalesce(*(F.when(F.translate(text, signs, "") == "", F.lit(signs)) for signs in ENCODINGS), F.lit(ENCODINGS[-1]))
    places = _let(alphabet, lambda signs: F.struct(
        F.length(signs).cast("double").alias("k"),
        F.transform(F.split(text, ""), lambda sign: F.position(sign, signs).cast("double")).alias("values"),
    ))
    return _let(places, lambda of: F.least(F.lit(1.0), 3 * F.least(_even(of["values"], of["k"]), _runs(of["values"], of["k"]), _serial(of["values"]))))


def _even(values: Column, k: Column) -> Column:
    """Chi-squared test of all ``k`` signs being equally frequent, with the normal value for a small sample's variance."""
    n = F.size(values).cast("double")
    squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda total, value: total + F.pow(n - F.size(F.array_remove(values, value)), F.lit(2)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    return _let(uneven, lambda z: F.when(z > 0, _two_sided(z) / 2).otherwise(1 - _two_sided(z) / 2))


def _runs(values: Column, k: Column) -> Column:
    """Runs test of how often neighbouring signs lie in different halves of the alphabet."""
    n = F.size(values).cast("double")

    def test(above: Column) -> Column:
        changes = _sum(_with_next(above, lambda x, y: F.abs(x - y)))
        return _let(2 * _sum(above) * (n - _sum(above)), lambda both: F.when(
            both > n, _two_sided((changes - both / n) / F.sqrt(both * (both - n) / (n * n * (n - 1))))
        ).otherwise(0.0))

    return _let(F.transform(values, lambda value: (value > k / 2).cast("double")), test)


def _serial(values: Column) -> Column:
    """Test of the correlation between neighbouring signs."""
    n = F.size(values).cast("double")
    centred = _let(_sum(values) / n, lambda mean: F.transform(values, lambda value: value - mean))
    return _let(centred, lambda parts: _let(_sum(F.transform(parts, lambda x: x * x)), lambda spread: F.when(
        spread > 0, _two_sided((_sum(_with_next(parts, lambda x, y: x * y)) / spread + 1 / n) * F.sqrt(n))
    ).otherwise(0.0)))


def random_runs(text: Column) -> Column:
    """All runs of letters and digits with their length class and p-value."""
    def tested(match: Column) -> Column:
        n = match["end"] - match["start"]
        length_class = sum(((n >= least).cast("int") for least in LENGTHS[1:]), F.lit(0))
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), length_class.alias("length_class"), randomness(match["value"]).alias("p"))

    return F.transform(_matches(text, RUN), tested).cast(RUNS)


def least_p_values(runs: DataFrame) -> list[float]:
    """For each class of lengths the least p-value at which a run counts as random, from all ``runs`` (an array column of that name).

    Random strings spread evenly over the p-values, others gather near 0, so
    twice the number above one half estimates how many are random. What a limit
    lets through beyond their share is false. Only counts reach the driver.
    """
    step = F.least(F.floor(F.col("run.p") * STEPS), F.lit(STEPS - 1)).cast("int").alias("step")
    counts = runs.select(F.explode("runs").alias("run")).groupBy("run.length_class", step).count().collect()
    limits = []
    for length_class in range(len(LENGTHS)):
        own = [sum(row["count"] for row in counts if (row["length_class"], row["step"]) == (length_class, step)) for step in range(STEPS)]
        random = 2 * sum(own[STEPS // 2 :])
        for at in range(STEPS):
            passed = sum(own[at:])
            if passed and passed - random * (1 - at / STEPS) <= FALSE_SHARE * passed:
                break
        else:
            at = None
        limits.append(math.inf if at is None else max(at / STEPS, 0.001))
    return limits


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``base``, the spans of the known kinds, and ``runs``, the tested runs. Null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumns({"base": base_spans(whole), "runs": random_runs(whole)})


def all_spans(limits: list[float]) -> Column:
    """Of scanned documents: the base spans, and the runs outside them that count as random, by start and kind."""
    least = F.array(*(F.lit(float(limit)) for limit in limits))

    def meets(run: Column, span: Column) -> Column:
        return (span["start"] < run["end"]) & (run["start"] < span["end"])

    def bounded(spans: Column) -> Column:
        return F.struct(F.array_min(spans)["start"].alias("start"), F.array_max(F.transform(spans, lambda span: span["end"])).alias("end"), spans.alias("spans"))

    def outside(run: Column, blocks: Column) -> Column:
        return ~F.exists(blocks, lambda block: F.coalesce(meets(run, block), F.lit(False)) & F.exists(block["spans"], lambda span: meets(run, span)))

    random = _let(F.transform(_blocks(F.col("base")), bounded), lambda blocks: F.filter(
        "runs", lambda run: (run["p"] >= F.get(least, run["length_class"])) & outside(run, blocks)
    ))
    return F.sort_array(F.concat("base", _of_kind(random, "random")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or each group of overlapping ones, replaced by ``mark``."""
    def add_block(so_far: Column, block: Column) -> Column:
        """Takes the block's part out of the text once, as finding a place in a long text takes long."""
        begin = so_far["at"]
        end = F.greatest(begin, F.coalesce(F.array_max(F.transform(block, lambda span: span["end"])), F.lit(0)))
        return _let(F.substring(text, begin + 1, end - begin), lambda part: _let(
            F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("text")), lambda state, span: _replace(state, span, part, begin, mark)),
            lambda own: F.struct(own["at"].alias("at"), F.concat(so_far["texts"], F.array(own["text"])).alias("texts")),
        ))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    replaced = F.aggregate(
        _blocks(spans), start, add_block, lambda so_far: F.concat(F.array_join(so_far["texts"], ""), F.substring(text, so_far["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _replace(so_far: Column, span: Column, part: Column, begin: Column, mark: str) -> Column:
    """``part`` begins at place ``begin`` of the text. A span that overlaps the one before gets no mark of its own."""
    between = F.substring(part, so_far["at"] - begin + 1, span["start"] - so_far["at"])
    longer = F.when(span["start"] < so_far["at"], so_far["text"]).otherwise(F.concat(so_far["text"], between, F.lit(mark)))
    return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), longer.alias("text"))
