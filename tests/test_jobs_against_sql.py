"""Every job with a DuckDB statement of its result, on the smallest tables and on the odd ones.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from pushboard.plans import catalog_jobs, delivery_jobs, message_jobs, people_jobs, publish_jobs, reply_jobs, upkeep_jobs
from tests.helpers import assert_same

CASES = [
    (publish_jobs.publish_revenue_by_nation, publish_jobs.REVENUE_BY_NATION_SQL),
    (publish_jobs.publish_table, publish_jobs.CONFORMED_PEOPLE_SQL),
    (publish_jobs.append_table, publish_jobs.APPEND_TABLE_SQL),
    (publish_jobs.overwrite_table, publish_jobs.OVERWRITE_TABLE_SQL),
    (publish_jobs.truncate_table, publish_jobs.TRUNCATE_TABLE_SQL),
    (publish_jobs.publish_records, publish_jobs.CONFORMED_PEOPLE_SQL),
    (publish_jobs.publish_dataset, publish_jobs.PUBLISH_DATASET_SQL),
    (publish_jobs.evolve_table, publish_jobs.EVOLVE_TABLE_SQL),
    (publish_jobs.publish_new_rows, publish_jobs.PUBLISH_NEW_ROWS_SQL),
    (publish_jobs.keep_newest, publish_jobs.KEEP_NEWEST_SQL),
    (publish_jobs.keep_newest_dataset, publish_jobs.KEEP_NEWEST_DATASET_SQL),
    (upkeep_jobs.compact_table, upkeep_jobs.COMPACT_TABLE_SQL),
    (upkeep_jobs.refresh_changed_days, upkeep_jobs.REFRESH_CHANGED_DAYS_SQL),
    (upkeep_jobs.restore_tables, upkeep_jobs.RESTORE_TABLES_SQL),
    (catalog_jobs.resolve_groups, catalog_jobs.RESOLVE_GROUPS_SQL),
    (catalog_jobs.resolve_datasets, catalog_jobs.RESOLVE_DATASETS_SQL),
    (catalog_jobs.save_mode_actions, catalog_jobs.SAVE_MODE_ACTIONS_SQL),
    (catalog_jobs.map_declared_types, catalog_jobs.MAP_DECLARED_TYPES_SQL),
    (catalog_jobs.schema_check, catalog_jobs.SCHEMA_CHECK_SQL),
    (catalog_jobs.replay_requests, catalog_jobs.REPLAY_REQUESTS_SQL),
    (catalog_jobs.describe_schema, catalog_jobs.DESCRIBE_SCHEMA_SQL),
    (catalog_jobs.delivery_plan, catalog_jobs.DELIVERY_PLAN_SQL),
    (catalog_jobs.dataset_inventory, catalog_jobs.DATASET_INVENTORY_SQL),
    (catalog_jobs.dataset_definitions, catalog_jobs.DATASET_DEFINITIONS_SQL),
    (catalog_jobs.request_paths, catalog_jobs.REQUEST_PATHS_SQL),
    (catalog_jobs.request_volume_daily, catalog_jobs.REQUEST_VOLUME_DAILY_SQL),
    (message_jobs.late_messages, message_jobs.LATE_MESSAGES_SQL),
    (message_jobs.flatten_messages, message_jobs.FLATTEN_MESSAGES_SQL),
    (message_jobs.dedupe_messages, message_jobs.DEDUPE_MESSAGES_SQL),
    (message_jobs.explode_hashtags, message_jobs.EXPLODE_HASHTAGS_SQL),
    (message_jobs.match_keywords, message_jobs.MATCH_KEYWORDS_SQL),
    (message_jobs.hashtag_counts_hourly, message_jobs.HASHTAG_COUNTS_HOURLY_SQL),
    (message_jobs.top_hashtags_daily, message_jobs.TOP_HASHTAGS_DAILY_SQL),
    (message_jobs.author_daily_activity, message_jobs.AUTHOR_DAILY_ACTIVITY_SQL),
    (reply_jobs.classify_replies, reply_jobs.CLASSIFY_REPLIES_SQL),
    (reply_jobs.reply_outcomes, reply_jobs.REPLY_OUTCOMES_SQL),
    (reply_jobs.delivery_report, reply_jobs.DELIVERY_REPORT_SQL),
    (reply_jobs.duplicate_deliveries, reply_jobs.DUPLICATE_DELIVERIES_SQL),
    (reply_jobs.failed_batches_to_resend, reply_jobs.FAILED_BATCHES_TO_RESEND_SQL),
    (reply_jobs.retry_outcomes, reply_jobs.RETRY_OUTCOMES_SQL),
    (reply_jobs.rows_delivered_daily, reply_jobs.ROWS_DELIVERED_DAILY_SQL),
    (reply_jobs.lane_balance, reply_jobs.LANE_BALANCE_SQL),
    (reply_jobs.errors_hourly, reply_jobs.ERRORS_HOURLY_SQL),
    (people_jobs.encode_datetimes, people_jobs.ENCODE_DATETIMES_SQL),
    (people_jobs.load_people_lines, people_jobs.LOAD_PEOPLE_LINES_SQL),
    (people_jobs.reject_people_lines, people_jobs.REJECT_PEOPLE_LINES_SQL),
    (delivery_jobs.cut_batches, delivery_jobs.CUT_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
