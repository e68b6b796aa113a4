"""Shaping an event feed: what each user did last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.functions.datetimes import ntz_floor_second, ntz_micros


def status_rows(events: DataFrame) -> DataFrame:
    """One row per user of ``events``: the newest by ``ts`` (timestamp_ntz), then by event id. Events without a user are left out.

    ``last_seen`` is cut to the whole second, as dashboards store it;
    ``last_seen_us`` keeps the rest, so that later events compare exactly.
    """
    return newest_status(events.where("user_id is not null").select(
        "user_id",
        ntz_floor_second(F.col("ts")).alias("last_seen"),
        ntz_micros(F.col("ts"), 1).alias("last_seen_us"),
        F.col("event_id").alias("last_event_id"),
        "event_type",
    ))


def newest_status(rows: DataFrame) -> DataFrame:
    """The newest of each user's status rows; no time counts as oldest. Combines on the map side."""
    newest = F.max(F.struct("last_seen", "last_seen_us", "last_event_id", "event_type")).alias("newest")
    return rows.groupBy("user_id").agg(newest).select("user_id", "newest.*")
