"""Shaping a social message feed for dashboard tables.

A feed delivers some posts more than once: exact repeated rows, and
redeliveries with a later ``received_at``. Most reports count each post once,
as its first arrival (earliest ``received_at``; rows tying there are copies).

Two ways to keep the first arrival are used, both aggregates that combine on
the map side, so even a post repeated a great many times never reaches one
task whole:

* in general, ``min`` over ``groupBy(msg_id)`` of a struct of (received_at,
  the needed columns) keeps one whole row, ties settled the same way every
  run (a sort-based aggregate, because the struct has variable width);
* when a report needs one small integer per post (a keyword bit mask), the
  arrival time and the value are packed into one long and ``min`` runs as a
  hash aggregate.

Only the columns a report needs are carried into the dedupe.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pushboard.functions.columns import column
from pushboard.functions.datetimes import ntz_micros, ntz_unix_micros, seconds_between, utc_date, utc_hour, utc_hour_ntz
from pushboard.functions.text import HASHTAG_PATTERN, TRACKED_KEYWORDS
from pushboard.operators.components import connected_components
from pushboard.operators.ranking import link_scores
from pushboard.session import checkpointed


def first_arrivals(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per msg_id: its first arrival, with ``columns`` (default: all columns).

    ``messages`` must hold msg_id and received_at. The row kept is the
    smallest by (received_at, then the requested columns, nulls first), taken
    as ``min`` of one struct per row: rows that tie on received_at are copies
    when the feed keeps its promise, and when they are not, the choice is
    still repeatable and every value comes from the same row. The aggregate
    is combined on the map side, so a post delivered a great many times is
    reduced to one row per partition before the shuffle. Output columns are
    msg_id followed by the requested columns in their order.
    """
    cols = [c for c in (columns or messages.columns) if c != "msg_id"]
    ties = [c for c in cols if c != "received_at"]
    first = F.min(
        F.struct(F.col("received_at").alias("_received_at"), *[column(c).alias(f"_c{i}") for i, c in enumerate(ties)])
    )
    picked = {c: F.col(f"_first._c{i}") for i, c in enumerate(ties)}
    picked["received_at"] = F.col("_first._received_at")
    return messages.groupBy("msg_id").agg(first.alias("_first")).select(
        "msg_id", *[picked[c].alias(c) for c in cols]
    )


def first_arrival_value(messages: DataFrame, value: str, bits: int) -> DataFrame:
    """msg_id and the small non-negative integer ``value`` of each post's first arrival.

    Arrival time and value are packed into one long, so the minimum per
    msg_id is a hash aggregate with a map-side step (no sort), and a tie on
    arrival time goes to the smallest value. ``value`` must fit in ``bits``
    bits; arrival times must fit in the remaining 63 - ``bits`` bits of
    microseconds (any date before 2262 with ``bits`` up to 3).
    """
    packed = F.unix_micros("received_at") * F.lit(1 << bits) + column(value).cast("long")
    return messages.groupBy("msg_id").agg(F.min(packed).alias("_p")).select(
        "msg_id", F.pmod(F.col("_p"), F.lit(1 << bits)).cast("int").alias(value)
    )


def dedupe(messages: DataFrame) -> DataFrame:
    """Every column of each post's first arrival, one row per msg_id."""
    return first_arrivals(messages).select(*messages.columns)


def late(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """Rows received more than ``minutes`` after posting, with the delay in whole seconds."""
    diff = F.unix_micros("received_at") - F.unix_micros("created_at")
    return messages.where(diff > minutes * 60 * 1_000_000).select(
        "msg_id", "created_at", "received_at", F.floor(diff / F.lit(1_000_000)).cast("bigint").alias("delay_s")
    )


def flatten(messages: DataFrame) -> DataFrame:
    """Nested message records as plain columns a dashboard table can hold."""
    return messages.select(
        "msg_id",
        "created_at",
        "received_at",
        F.col("user.id").alias("author_id"),
        F.col("user.screen_name").alias("author"),
        F.col("user.followers").alias("followers"),
        F.col("user.verified").alias("verified"),
        F.col("place.country_code").alias("country_code"),
        F.col("place.name").alias("place_name"),
        "text",
        "lang",
        F.when(F.col("hashtags").isNotNull(), F.size("hashtags")).cast("int").alias("n_hashtags"),
    )


def hashtag_entities(messages: DataFrame) -> DataFrame:
    """One row per hashtags element of each first arrival: msg_id, pos, tag, author_id."""
    first = first_arrivals(messages.select("msg_id", "received_at", "hashtags", F.col("user.id").alias("author_id")))
    return first.select(
        "msg_id", F.posexplode("hashtags").alias("pos", "tag"), "author_id"
    ).select("msg_id", F.col("pos").cast("int"), "tag", "author_id")


def text_hashtags(messages: DataFrame) -> DataFrame:
    """Hashtags found in the text of each first arrival: msg_id, pos, tag (case kept, no '#')."""
    first = first_arrivals(messages.select("msg_id", "received_at", "text"))
    return first.select(
        "msg_id", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(HASHTAG_PATTERN), 1)).alias("pos", "tag")
    ).select("msg_id", F.col("pos").cast("int"), "tag")


def _keyword_mask(text: Column, keywords) -> Column:
    lowered = F.lower(text)
    mask = F.lit(0)
    for i, k in enumerate(keywords):
        mask = mask + F.when(lowered.contains(k.lower()), F.lit(1 << i)).otherwise(F.lit(0))
    return F.coalesce(mask, F.lit(0))


def _keywords_of_mask(mask: Column, keywords) -> Column:
    hits = [F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(k.lower())) for i, k in enumerate(keywords)]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def keyword_matches(messages: DataFrame, keywords=TRACKED_KEYWORDS) -> DataFrame:
    """(msg_id, keyword) for each first arrival whose text contains a keyword, ignoring case.

    Any number of keywords: each eight share one packed minimum of the same hash aggregate.
    """
    groups = [keywords[i : i + 8] for i in range(0, len(keywords), 8)]
    arrival = F.unix_micros("received_at") * F.lit(1 << 8)
    packed = messages.select("msg_id", *((arrival + _keyword_mask(F.col("text"), group)).alias(f"_{i}") for i, group in enumerate(groups)))
    first = packed.groupBy("msg_id").agg(*(F.min(f"_{i}").alias(f"_{i}") for i in range(len(groups))))
    found = [_keywords_of_mask(F.pmod(F.col(f"_{i}"), F.lit(1 << 8)), group) for i, group in enumerate(groups)]
    return first.select("msg_id", F.explode(F.concat(*found)).alias("keyword"))


def folded_tags(hashtags: Column) -> Column:
    """The distinct lower-cased tags of one post (Unicode default lower-casing), nulls dropped."""
    return F.array_distinct(F.filter(F.transform(hashtags, lambda t: F.lower(t)), lambda t: t.isNotNull()))


def _post_tags(messages: DataFrame) -> DataFrame:
    first = first_arrivals(messages.select("msg_id", "received_at", "created_at", "hashtags"))
    return first.select("created_at", F.explode(folded_tags(F.col("hashtags"))).alias("tag"))


def hashtag_counts_hourly(messages: DataFrame) -> DataFrame:
    """Posts per UTC hour and folded tag: hour (timestamp_ntz), tag, n_posts."""
    return (
        _post_tags(messages)
        .groupBy(utc_hour_ntz(F.col("created_at")).alias("hour"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def top_hashtags_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used folded tags of each UTC day: day, rank, tag, n_posts.

    Ties in count go to the tag first in code-point order. The rank filter
    lets Spark keep only the top rows of each day per partition before the
    final shuffle.
    """
    counts = (
        _post_tags(messages)
        .groupBy(utc_date(F.col("created_at")).alias("day"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("tag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "tag", "n_posts")
    )


def author_daily_activity(messages: DataFrame) -> DataFrame:
    """Per author and UTC day: posts, replies, tagged posts, first and last post time.

    A prolific author only widens one group; the aggregate is combined on the
    map side, so no task receives all of an author's rows.
    """
    flags = messages.select(
        "msg_id",
        "received_at",
        F.col("user.id").alias("author_id"),
        "created_at",
        F.col("reply_to_id").isNotNull().alias("is_reply"),
        F.coalesce(F.size("hashtags") > 0, F.lit(False)).alias("is_tagged"),
    )
    first = first_arrivals(flags, ["author_id", "created_at", "is_reply", "is_tagged"])
    return first.groupBy("author_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.col("is_reply").cast("long")).alias("n_replies"),
        F.sum(F.col("is_tagged").cast("long")).alias("n_tagged"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """Threads of two or more posts: thread_id (the smallest msg_id), posts, authors, first and last post time.

    Posts and the posts they reply to belong together, at any distance. A
    post that is only replied to holds a thread together but isn't counted.
    Repeated rows change nothing. The counts combine on the map side, so a
    thread with very many posts never reaches one task whole.
    """
    root = connected_components(messages.select("msg_id", "reply_to_id"))
    posts = messages.select("msg_id", "created_at", F.col("user.id").alias("author_id"))
    threaded = posts.join(root, posts["msg_id"] == root["node"], "left").withColumn("thread", F.coalesce("root", "msg_id"))
    return (
        threaded.groupBy("thread")
        .agg(
            F.min("msg_id").alias("thread_id"),
            F.countDistinct("msg_id").alias("n_posts"),
            F.countDistinct("author_id").alias("n_authors"),
            F.min("created_at").alias("first_post"),
            F.max("created_at").alias("last_post"),
        )
        .where("n_posts > 1")
        .drop("thread")
    )


def rank_authors(messages: DataFrame) -> DataFrame:
    """author_id, n_replies and score of every author: replies drawn, those from highly scored authors counting for more.

    A reply counts once for each other author of the post it answers. Replies
    to oneself or to unknown posts don't count, and repeated rows change
    nothing. Rows are made distinct on the map side before the join, so a post
    or reply that was delivered very often is moved once per task.
    """
    rows = messages.select("msg_id", "reply_to_id", F.col("user.id").alias("author_id")).where("author_id is not null")
    posts = rows.select(F.col("msg_id").alias("reply_to_id"), F.col("author_id").alias("target")).distinct()
    replies = rows.where("reply_to_id is not null").select("msg_id", "reply_to_id", F.col("author_id").alias("source")).distinct()
    answered = replies.join(posts, "reply_to_id").where("source != target").select("msg_id", "source", "target").distinct()
    links = checkpointed(answered.groupBy("source", "target").agg(F.count("*").alias("weight")))
    drawn = links.groupBy("target").agg(F.sum("weight").alias("n_replies"))
    scores = link_scores(rows.select("author_id").distinct(), links)
    return scores.join(drawn, F.col("node") == F.col("target"), "left").select(
        F.col("node").alias("author_id"), F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"), "score"
    )


def ingest_delay_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: posts and approximate p50, p95 and p99 of the feed delay in seconds.

    ``percentile_approx`` keeps a mergeable sketch per hour, so memory per
    group is bounded whatever the hour's volume; ``accuracy`` 10,000 gives a
    rank error of at most 1/10,000.
    """
    first = first_arrivals(messages.select("msg_id", "received_at", "created_at"), ["created_at", "received_at"])
    delays = first.select(
        utc_hour(F.col("created_at")).alias("hour"),
        seconds_between(F.col("created_at"), F.col("received_at")).alias("delay_s"),
    )
    return delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    ).select("hour", "n_posts", F.col("_p")[0].alias("p50_s"), F.col("_p")[1].alias("p95_s"), F.col("_p")[2].alias("p99_s"))


def approx_distinct_authors(messages: DataFrame, keywords=TRACKED_KEYWORDS, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day and keyword: distinct posts (exact) and distinct authors (HyperLogLog).

    Rows are grouped once per (day, keyword, msg_id), each group keeping a
    small HLL sketch of its authors; the day-level step counts those groups
    (distinct posts, exactly) and unions their sketches. The shuffle after
    the map-side step carries one compact sketch per post, and the result
    needs no second scan of the text. ``lg_config_k`` 14 gives a relative
    standard error of about 0.8%.
    """
    masked = messages.select(
        "msg_id",
        F.col("user.id").alias("author_id"),
        utc_date(F.col("created_at")).alias("day"),
        _keyword_mask(F.col("text"), keywords).alias("_mask"),
    ).where(F.col("_mask") != 0)
    rows = masked.select(
        "msg_id", "author_id", "day", F.explode(_keywords_of_mask(F.col("_mask"), keywords)).alias("keyword")
    )
    per_post = rows.groupBy("day", "keyword", "msg_id").agg(
        F.hll_sketch_agg("author_id", lg_config_k).alias("_authors")
    )
    return per_post.groupBy("day", "keyword").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.hll_sketch_estimate(F.hll_union_agg("_authors")).alias("authors"),
    )


def publishing_lag(published: DataFrame) -> DataFrame:
    """Per minute of publishing: rows, and how many seconds after their arrival they were published.

    ``published`` holds received_at and published_at (timestamp_ntz). The percentiles are
    approximate and combine on the map side.
    """
    published_at = F.col("published_at")
    lag = F.floor((ntz_unix_micros(published_at) - ntz_unix_micros(F.col("received_at"))) / 1_000_000)
    minute = F.timestamp_add("MICROSECOND", -ntz_micros(published_at, 60), published_at)
    return published.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(lag, 0.5).alias("p50_lag_s"),
        F.percentile_approx(lag, 0.95).alias("p95_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def earliest_of_batch(posts: DataFrame) -> DataFrame:
    """Of ``posts`` (msg_id, received_at, ...) one row per msg_id: the first arrival in the frame or micro-batch.

    Works on streams without any state: each task first reduces the rows it
    reads, so a post repeated very often is moved once per task. Ties go to the
    smallest values of the other columns. Give narrow columns only: a task
    holds its share of a micro-batch's different posts.
    """
    order = [(name, "ascending") for name in ("msg_id", "received_at", *(c for c in posts.columns if c not in ("msg_id", "received_at")))]

    def earliest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        ids = rows["msg_id"].combine_chunks()
        fresh = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True)
        return rows.filter(pa.concat_arrays([pa.array([True] * min(len(ids), 1), pa.bool_()), fresh]))

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [earliest(pa.Table.from_batches([batch])) for batch in batches]
        if parts:
            yield from earliest(pa.concat_tables(parts)).to_batches()

    return posts.mapInArrow(reduced, posts.schema).repartition("msg_id").mapInArrow(reduced, posts.schema)


def keyword_window_counts(
    messages: DataFrame, keywords=TRACKED_KEYWORDS, window: str = "5 minutes", lateness: str = "3 days"
) -> DataFrame:
    """Posts per keyword per event-time window; works on streams and on batch frames.

    Each msg_id counts once, as its first arrival; a stream takes micro-batches
    in their order and the earliest row within each. Posts more than
    ``lateness`` behind the newest event time may be dropped, which bounds the
    state a stream keeps. Columns: window_start (timestamp), keyword, n_posts.
    """
    posts = messages.select("msg_id", "received_at", "created_at", _keyword_mask(F.col("text"), keywords).alias("_mask"))
    first = earliest_of_batch(posts)
    if messages.isStreaming:  # earlier micro-batches may have had the post already
        first = first.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["msg_id"])
    masked = first.where(F.col("_mask") != 0)
    hits = masked.select(
        F.window("created_at", window).alias("w"),
        F.explode(_keywords_of_mask(F.col("_mask"), keywords)).alias("keyword"),
    )
    return hits.groupBy("w", "keyword").agg(F.count(F.lit(1)).alias("n_posts")).select(
        F.col("w.start").alias("window_start"), "keyword", "n_posts"
    )
