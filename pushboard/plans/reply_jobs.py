"""Jobs over the log of service replies: outcomes, delivery reports and resend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushboard.operators import replies as rp
from pushboard.session import read_table


def _replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "replies")


def classify_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reply once: status, success and the user-facing error text."""
    return rp.classify(_replies(spark, sf_dir))


def reply_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replies counted by outcome and error text."""
    return rp.outcomes(_replies(spark, sf_dir))


def delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per publish call and table: batches accepted and failed, rows delivered, attempts, first error."""
    return rp.delivery_report(_replies(spark, sf_dir))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches the service accepted more than once."""
    return rp.duplicate_deliveries(_replies(spark, sf_dir))


def failed_batches_to_resend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches never accepted, with their last attempt's status and error."""
    return rp.failed_batches(_replies(spark, sf_dir))


def reply_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate reply-time percentiles per status class."""
    return rp.latency_percentiles(_replies(spark, sf_dir))


# -- DuckDB statements of the same results ------------------------------------------

_CLASSIFIED = """
u AS (SELECT DISTINCT * FROM replies),
c AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299, false) AS ok,
    CASE WHEN status BETWEEN 200 AND 299 THEN NULL
         WHEN status IS NULL THEN 'no reply'
         WHEN starts_with(content_type, 'application/json') AND length(body) > 0
              THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.message') END, body)
         WHEN body IS NULL OR body = '' THEN status_text
         ELSE body END AS error
  FROM u
)
"""

CLASSIFY_REPLIES_SQL = "WITH " + _CLASSIFIED + "SELECT reply_id, status, ok, error FROM c"

REPLY_OUTCOMES_SQL = "WITH " + _CLASSIFIED + "SELECT ok, error, count(*) AS n_replies FROM c GROUP BY 1, 2"

DELIVERY_REPORT_SQL = "WITH " + _CLASSIFIED + """,
b AS (
  SELECT request_id, dataset_id, table_name, lane, batch_no,
         max(ok::INT) AS has_ok,
         arg_min(n_rows, (sent_at, reply_id)) FILTER (WHERE ok) AS ok_rows,
         count(*) AS attempts,
         arg_min(error, (sent_at, reply_id)) FILTER (WHERE NOT ok) AS first_bad,
         min((sent_at, reply_id)) FILTER (WHERE NOT ok) AS first_bad_key
  FROM c GROUP BY 1, 2, 3, 4, 5
)
SELECT request_id, dataset_id, table_name, count(*) AS n_batches, sum(has_ok) AS n_ok_batches,
       count(*) - sum(has_ok) AS n_failed_batches,
       coalesce(sum(ok_rows) FILTER (WHERE has_ok = 1), 0) AS rows_delivered,
       sum(attempts) AS n_attempts, arg_min(first_bad, first_bad_key) AS first_error
FROM b GROUP BY 1, 2, 3
"""

DUPLICATE_DELIVERIES_SQL = "WITH " + _CLASSIFIED + """
SELECT request_id, lane, batch_no, count(*) AS n_ok,
       sum(n_rows) - arg_min(n_rows, (sent_at, reply_id)) AS extra_rows
FROM c WHERE ok GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

FAILED_BATCHES_TO_RESEND_SQL = "WITH " + _CLASSIFIED + """
SELECT request_id, lane, batch_no, count(*) AS attempts,
       arg_max(status, (attempt, sent_at, reply_id)) AS last_status,
       arg_max(error, (attempt, sent_at, reply_id)) AS last_error
FROM c GROUP BY 1, 2, 3 HAVING NOT bool_or(ok)
"""


def retry_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replies and the share accepted per attempt number."""
    return rp.retry_outcomes(_replies(spark, sf_dir))


def errors_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failed replies per hour and status class."""
    return rp.errors_hourly(_replies(spark, sf_dir))


RETRY_OUTCOMES_SQL = """
WITH u AS (SELECT DISTINCT reply_id, attempt, status FROM replies)
SELECT attempt, count(*) AS n_replies,
       sum(CASE WHEN status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) AS n_ok,
       sum(CASE WHEN status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) / count(*) AS ok_share
FROM u GROUP BY 1
"""

ERRORS_HOURLY_SQL = """
WITH u AS (SELECT DISTINCT reply_id, sent_at, status FROM replies)
SELECT date_trunc('hour', sent_at) AS hour,
       coalesce(left(CAST(status AS VARCHAR), 1) || 'xx', 'no reply') AS status_class,
       count(*) AS n_failed
FROM u WHERE NOT coalesce(status BETWEEN 200 AND 299, false) GROUP BY 1, 2
"""


def rows_delivered_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and batches delivered per day, dataset and table."""
    return rp.rows_delivered_daily(_replies(spark, sf_dir))


def lane_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per publish call and lane: batches, accepted batches, rows delivered and attempts."""
    return rp.lane_balance(_replies(spark, sf_dir))


ROWS_DELIVERED_DAILY_SQL = """
WITH u AS (SELECT DISTINCT reply_id, request_id, lane, batch_no, dataset_id, table_name, n_rows, sent_at, status
           FROM replies WHERE status BETWEEN 200 AND 299),
f AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY request_id, lane, batch_no
                                                  ORDER BY sent_at, reply_id) = 1)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, dataset_id, table_name, count(*) AS n_batches,
       CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM f GROUP BY 1, 2, 3
"""

LANE_BALANCE_SQL = "WITH " + _CLASSIFIED + """,
b AS (
  SELECT request_id, lane, batch_no, max(ok::INT) AS ok_any,
         arg_min(n_rows, (sent_at, reply_id)) FILTER (WHERE ok) AS ok_rows, count(*) AS attempts
  FROM c GROUP BY 1, 2, 3
)
SELECT request_id, lane, count(*) AS n_batches, CAST(sum(ok_any) AS BIGINT) AS n_ok_batches,
       CAST(coalesce(sum(ok_rows) FILTER (WHERE ok_any = 1), 0) AS BIGINT) AS rows_delivered,
       CAST(sum(attempts) AS BIGINT) AS n_attempts
FROM b GROUP BY 1, 2
"""
