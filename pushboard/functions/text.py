"""Text expressions: keyword matching, hashtag patterns and URL path encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keywords the message feeds track.
TRACKED_KEYWORDS = ("outage", "launch", "storm")

# A hashtag: '#' followed by a maximal run of Unicode letters, combining marks,
# decimal digits or underscores (Java regular expression syntax).
HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{Nd}_]+)"


def mentions_any(text: Column, keywords=TRACKED_KEYWORDS) -> Column:
    """Whether ``text`` contains any keyword, ignoring case; false for null text."""
    lowered = F.lower(text)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | lowered.contains(k.lower())
    return F.coalesce(cond, F.lit(False))


def percent_encode(value: Column) -> Column:
    """RFC 3986 encoding of one path segment.

    Every UTF-8 byte outside ``A-Z a-z 0-9 - . _ ~`` becomes ``%`` and two
    upper-case hex digits, so a space is ``%20`` and ``/`` is ``%2F``.
    """
    form = F.url_encode(value)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )
