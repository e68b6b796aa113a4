"""Plan shapes that matter at scale: no Python in the reports, map-side combining, pruned scans."""

import re

import pytest

from pushboard.plans import catalog_jobs, message_jobs, reply_jobs

REPORTS = [
    message_jobs.dedupe_messages,
    message_jobs.hashtag_counts_hourly,
    message_jobs.top_hashtags_daily,
    message_jobs.author_daily_activity,
    message_jobs.match_keywords,
    message_jobs.approx_distinct_authors,
    reply_jobs.delivery_report,
    reply_jobs.failed_batches_to_resend,
    catalog_jobs.save_mode_actions,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm_and_combine_before_shuffling(spark, sf_small, job):
    df = job(spark, sf_small)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    if job is not message_jobs.hashtag_counts_hourly:
        assert "partial_" in plan


def test_scans_read_only_the_needed_columns(spark, sf_small):
    plan = _plan(message_jobs.author_daily_activity(spark, sf_small))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "text" not in schema and "place" not in schema and "lang" not in schema


def test_top_tags_are_cut_per_partition_before_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in _plan(message_jobs.top_hashtags_daily(spark, sf_small))


def test_conforming_for_a_table_target_adds_no_shuffle(spark, sf_small):
    import os

    from pushboard.functions.json_rows import encode_rows
    from pushboard.operators.conform import conform

    people = spark.read.parquet(os.path.join(sf_small, "people.parquet"))
    for df in (conform(people), encode_rows(people, keep=["person_id"])):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan
