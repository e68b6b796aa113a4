"""Delivery health from the log of service replies, one row per add-rows call.

The log may repeat a record (same ``reply_id``, same values); such copies are
removed with ``distinct`` on the columns a report needs, which Spark runs as a
hash aggregate with a map-side step. A batch is ``(request_id, lane,
batch_no)``; it may have several attempts, and a few batches were accepted more
than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.functions.replies import error_message, is_ok, status_class

_BATCH = ["request_id", "lane", "batch_no"]


def unique_replies(replies: DataFrame, columns: list[str]) -> DataFrame:
    """The replies with only ``columns`` (which must include reply_id), each reply once."""
    return replies.select(*columns).distinct()


def classified(replies: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """reply_id, status, ok, error, plus ``extra`` columns, each reply once."""
    base = ["reply_id", "status", "status_text", "content_type", "body"]
    cols = base + [c for c in (extra or []) if c not in base]
    u = unique_replies(replies, cols)
    return u.select(
        "reply_id",
        "status",
        is_ok(F.col("status")).alias("ok"),
        error_message(F.col("status"), F.col("status_text"), F.col("content_type"), F.col("body")).alias("error"),
        *[c for c in (extra or []) if c not in ("reply_id", "status")],
    )


def classify(replies: DataFrame) -> DataFrame:
    return classified(replies)


def with_outcome(receipts: DataFrame) -> DataFrame:
    """Any frame of replies (such as delivery receipts) with ``ok`` and ``error`` added."""
    return receipts.withColumn("ok", is_ok(F.col("status"))).withColumn(
        "error", error_message(F.col("status"), F.col("status_text"), F.col("content_type"), F.col("body"))
    )


def outcomes(replies: DataFrame) -> DataFrame:
    """Replies per (ok, error)."""
    return classified(replies).groupBy("ok", "error").agg(F.count(F.lit(1)).alias("n_replies"))


def _order_key():
    return F.struct(F.col("sent_at"), F.col("reply_id"))


def delivery_report(replies: DataFrame) -> DataFrame:
    """Per publish call and table: batches accepted and failed, rows delivered, attempts, first error."""
    c = classified(replies, ["request_id", "dataset_id", "table_name", "lane", "batch_no", "n_rows", "sent_at"])
    key = ["request_id", "dataset_id", "table_name"]
    per_batch = c.groupBy(*key, "lane", "batch_no").agg(
        F.max(F.col("ok").cast("int")).alias("has_ok"),
        F.min_by(F.col("n_rows"), F.when(F.col("ok"), _order_key())).alias("ok_rows"),
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(~F.col("ok"), F.struct(_order_key().alias("k"), F.col("error").alias("e")))).alias("first_bad"),
    )
    return per_batch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("has_ok").cast("bigint").alias("n_ok_batches"),
        (F.count(F.lit(1)) - F.sum("has_ok")).cast("bigint").alias("n_failed_batches"),
        F.coalesce(F.sum(F.when(F.col("has_ok") == 1, F.col("ok_rows"))), F.lit(0)).cast("bigint").alias("rows_delivered"),
        F.sum("attempts").cast("bigint").alias("n_attempts"),
        F.min("first_bad").getField("e").alias("first_error"),
    )


def duplicate_deliveries(replies: DataFrame) -> DataFrame:
    """Batches accepted two or more times, with the rows the extra acceptances added."""
    u = unique_replies(replies, ["reply_id", *_BATCH, "n_rows", "sent_at", "status"])
    ok = u.where(is_ok(F.col("status")))
    return (
        ok.groupBy(*_BATCH)
        .agg(
            F.count(F.lit(1)).alias("n_ok"),
            F.sum("n_rows").alias("_all_rows"),
            F.min_by(F.col("n_rows"), _order_key()).alias("_first_rows"),
        )
        .where(F.col("n_ok") >= 2)
        .select(*_BATCH, "n_ok", (F.col("_all_rows") - F.col("_first_rows")).cast("bigint").alias("extra_rows"))
    )


def failed_batches(replies: DataFrame) -> DataFrame:
    """Batches with no accepted reply: attempts and the status and error of the last attempt."""
    c = classified(replies, [*_BATCH, "attempt", "sent_at"])
    last_key = F.struct(F.col("attempt"), F.col("sent_at"), F.col("reply_id"))
    return (
        c.groupBy(*_BATCH)
        .agg(
            F.max(F.col("ok").cast("int")).alias("_any_ok"),
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct(last_key.alias("k"), F.col("status").alias("s"), F.col("error").alias("e"))).alias("_last"),
        )
        .where(F.col("_any_ok") == 0)
        .select(
            *_BATCH,
            "attempts",
            F.col("_last.s").alias("last_status"),
            F.col("_last.e").alias("last_error"),
        )
    )


def latency_percentiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per status class: replies and approximate p50, p90 and p99 of elapsed_ms."""
    u = unique_replies(replies, ["reply_id", "status", "elapsed_ms"]).where(
        F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull()
    )
    return (
        u.groupBy(status_class(F.col("status")).alias("status_class"))
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.percentile_approx(F.col("elapsed_ms").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
        .select(
            "status_class",
            "n_replies",
            F.col("_p")[0].alias("p50_ms"),
            F.col("_p")[1].alias("p90_ms"),
            F.col("_p")[2].alias("p99_ms"),
        )
    )


def retry_outcomes(replies: DataFrame) -> DataFrame:
    """Per attempt number: replies, accepted replies and the share accepted.

    Shows whether resending pays off: a falling share over attempts means
    failures are persistent rather than transient.
    """
    u = unique_replies(replies, ["reply_id", "attempt", "status"])
    return u.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.sum(is_ok(F.col("status")).cast("long")).alias("n_ok"),
    ).withColumn("ok_share", F.col("n_ok") / F.col("n_replies"))


def errors_hourly(replies: DataFrame) -> DataFrame:
    """Failed replies per UTC hour of sending and status class (``no reply`` for timeouts)."""
    from pushboard.functions.datetimes import utc_hour

    u = unique_replies(replies, ["reply_id", "sent_at", "status"]).where(~is_ok(F.col("status")))
    cls = F.coalesce(status_class(F.col("status")), F.lit("no reply"))
    return u.groupBy(utc_hour(F.col("sent_at")).alias("hour"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("n_failed")
    )


def _first_ok_per_batch(replies: DataFrame) -> DataFrame:
    """Each accepted batch once, with the columns of its earliest accepted reply."""
    u = unique_replies(
        replies, ["reply_id", *_BATCH, "dataset_id", "table_name", "n_rows", "sent_at", "status"]
    ).where(is_ok(F.col("status")))
    first = u.groupBy(*_BATCH).agg(
        F.min(F.struct(_order_key().alias("k"), "dataset_id", "table_name", "n_rows")).alias("f")
    )
    return first.select(*_BATCH, "f.k.sent_at", "f.dataset_id", "f.table_name", "f.n_rows")


def rows_delivered_daily(replies: DataFrame) -> DataFrame:
    """Rows and batches delivered per UTC day of acceptance, dataset and table (each batch once)."""
    from pushboard.functions.datetimes import utc_date

    first = _first_ok_per_batch(replies)
    return first.groupBy(utc_date(F.col("sent_at")).alias("day"), "dataset_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def lane_balance(replies: DataFrame) -> DataFrame:
    """Per publish call and lane: batches, batches accepted, rows accepted and attempts.

    Uneven lanes show a key that sends most rows through one lane, which then
    bounds the whole delivery.
    """
    c = classified(replies, [*_BATCH, "n_rows", "sent_at"])
    per_batch = c.groupBy(*_BATCH).agg(
        F.max(F.col("ok").cast("int")).alias("_ok"),
        F.min_by(F.col("n_rows"), F.when(F.col("ok"), _order_key())).alias("_rows"),
        F.count(F.lit(1)).alias("_attempts"),
    )
    return per_batch.groupBy("request_id", "lane").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("_ok").cast("bigint").alias("n_ok_batches"),
        F.coalesce(F.sum(F.when(F.col("_ok") == 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_delivered"),
        F.sum("_attempts").cast("bigint").alias("n_attempts"),
    )
