"""Filtering of web pages by their address.

Rules on hosts and paths decide first. Other pages are blocked if their
canonical address is listed. A blocked Bloom filter, whose size is fixed, lets
most pages pass at once; only possible hits are looked up in the list itself,
which removes false positives. All work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks in the Bloom filter (16 MB at most, with their numbers), and bits set for each address.
BLOCKS, BITS = 1 << 20, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A verdict ("allow" or "block"), a host and the start of a path.
Rule = tuple[str, str, str]


def _after_scheme(url: Column) -> Column:
    at = F.position(F.lit("://"), url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """An address without what doesn't change the page: scheme, ``www.``, default port, fragment, closing slash, tracking parameters."""
    site = F.regexp_replace(host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.array_sort(F.split(query, "&")), lambda part: (part != "") & ~part.rlike("^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"))
    return F.concat(site, F.regexp_replace(path(url), "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _fits(rule: Rule) -> Column:
    _, site, start = rule
    return ((F.col("host") == site) | F.endswith("host", F.lit("." + site))) & F.startswith("path", F.lit(start))


def _bloom(address: str) -> tuple[Column, Column]:
    """The block of an address and the bits it sets there."""
    block, spread = F.pmod(F.xxhash64(address), F.lit(BLOCKS)), F.xxhash64(address, F.lit(1))
    bits = F.lit(0).cast("bigint")
    for i in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return block, bits


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (with ``url``) with ``host``, ``path``, the deciding ``rule`` and the ``verdict``, allow or block.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest one decides, and of equally long ones the first given. Without a
    rule, a page is blocked if an address in ``listed`` (a column ``url``) has
    the same canonical form. Repeated and null list entries change nothing; a
    page with a null or malformed address is allowed.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    nothing = F.lit(None).cast("string")
    pages = pages.withColumns({
        "rule": F.coalesce(nothing, *(F.when(_fits(rule), F.lit(rule[1] + rule[2])) for rule in by_length)),
        "verdict": F.coalesce(nothing, *(F.when(_fits(rule), F.lit(rule[0])) for rule in by_length)),
        "_address": canonical(F.col("url")),
    })
    addresses = listed.select(canonical(F.col("url")).alias("_address")).where("_address != ''").distinct()
    block, bits = _bloom("_address")
    bloom = addresses.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_set"))

    # The filter has at most BLOCKS rows, however long the list is.
    asked = pages.withColumns({"_block": block, "_bits": bits}).join(F.broadcast(bloom), "_block", "left")
    possible = F.col("rule").isNull() & F.coalesce(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    asked = asked.withColumn("_possible", possible).drop("_block", "_bits", "_set")
    passed = asked.where(~F.col("_possible")).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    looked_up = asked.where("_possible").join(addresses.withColumn("_listed", F.lit(True)), "_address", "left")
    looked_up = looked_up.withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    return passed.unionByName(looked_up.drop("_listed")).drop("_address", "_possible")
