"""Jobs over the person records and person files: encoding, profiling and file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.functions.datetimes import wire_text
from pushboard.functions.json_rows import encode_rows as encode_frame_rows
from pushboard.operators.conform import flatten_nested
from pushboard.operators.profile import column_profile as profile_columns
from pushboard.plans.publish_jobs import fresh_target
from pushboard.session import checkpointed, read_table
from pushboard.sinks.publish import publish
from pushboard.sources import people_files


def encode_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each person as the JSON object the dashboard service receives."""
    return encode_frame_rows(read_table(spark, sf_dir, "people"), keep=["person_id"])


def encode_datetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The people's date and time columns as wire text ``yyyy-MM-dd HH:mm:ss``."""
    people = read_table(spark, sf_dir, "people")
    types = {f.name: f.dataType for f in people.schema.fields}
    return people.select(
        "person_id",
        wire_text(F.col("birthday"), types["birthday"]).alias("birthday_text"),
        wire_text(F.col("signed_up"), types["signed_up"]).alias("signed_up_text"),
        wire_text(F.col("last_seen_local"), types["last_seen_local"]).alias("last_seen_text"),
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per people column: destination type, nulls, non-finite values and distinct values."""
    return profile_columns(read_table(spark, sf_dir, "people"))


# -- comma-separated person files ------------------------------------------------------


def load_people_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse person lines, quarantine the bad ones, publish the rest to People.People and read it back."""
    parsed = checkpointed(people_files.parse_delimited(read_table(spark, sf_dir, "people_lines")))
    target = fresh_target(spark)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    publish(rejected, target, "People", "People_quarantine", "append")
    accepted = parsed.where(F.col("reason").isNull()).select("name", "age")
    publish(accepted, target, "People", "People", "append")
    return target.read(spark, "People", "People")


def reject_people_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The person lines that cannot be parsed, with file, line number and reason."""
    lines = people_files.unique_lines(read_table(spark, sf_dir, "people_lines"), ["file", "line_no"])
    return people_files.parse_delimited(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


# -- JSON-lines person files -----------------------------------------------------------


def load_people_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse JSON person lines strictly, quarantine unreadable ones, publish the rest and read back."""
    parsed = checkpointed(people_files.parse_json_lines(read_table(spark, sf_dir, "people_json")))
    target = fresh_target(spark)
    publish(
        parsed.where(F.col("status") == "rejected").select("file", "line_no", "doc"),
        target, "People", "People_quarantine", "append",
    )
    publish(parsed.where(F.col("status") == "ok").select("name", "age", "birthday"), target, "People", "People", "append")
    return target.read(spark, "People", "People")


def reject_people_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The JSON person lines that are not readable JSON objects."""
    lines = people_files.unique_lines(read_table(spark, sf_dir, "people_json"), ["file", "line_no"])
    return people_files.parse_json_lines(lines).where(F.col("status") == "rejected").select("file", "line_no", "doc")


def infer_json_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read JSON person lines with a schema Spark infers from all of them, and publish them.

    Lines Spark cannot read go to the quarantine table; nested objects become
    ``parent_child`` columns and lists their JSON text, so the table holds only
    dashboard types.
    """
    lines = people_files.unique_lines(read_table(spark, sf_dir, "people_json"), ["file", "line_no"])
    inferred = checkpointed(people_files.infer_json(lines))
    target = fresh_target(spark)
    bad = inferred.where(F.col("_corrupt_record").isNotNull()).select(F.col("_corrupt_record").alias("doc"))
    publish(bad, target, "People", "People_quarantine", "append")
    inferred = inferred.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    publish(flatten_nested(inferred), target, "People", "People", "append")
    return target.read(spark, "People", "People")


# -- DuckDB statements of the same results ------------------------------------------

ENCODE_DATETIMES_SQL = """
SELECT person_id,
       strftime(CAST(birthday AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS birthday_text,
       strftime(date_trunc('second', timezone('UTC', signed_up)), '%Y-%m-%d %H:%M:%S') AS signed_up_text,
       strftime(date_trunc('second', last_seen_local), '%Y-%m-%d %H:%M:%S') AS last_seen_text
FROM people
"""

# Completed by the common table "lines": every row for a load, each physical line once for the rejects.
_PARSED_LINES = """
p AS (
  SELECT *, regexp_replace(line, '^\\x{FEFF}', '') AS t FROM lines
),
q AS (
  SELECT *, string_split(t, ',') AS f,
         regexp_replace(coalesce(string_split(t, ',')[2], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS a
  FROM p
),
r AS (
  SELECT *, CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age,
         CASE WHEN NOT contains(t, ',') THEN 'no_comma'
              WHEN NOT regexp_full_match(a, '[+-]?[0-9]+') OR TRY_CAST(a AS INTEGER) IS NULL THEN 'bad_age' END AS reason
  FROM q
)
"""

LOAD_PEOPLE_LINES_SQL = "WITH lines AS (SELECT file, line_no, line FROM people_lines)," + _PARSED_LINES + """
SELECT f[1] AS name, CAST(age AS BIGINT) AS age FROM r WHERE reason IS NULL
"""

REJECT_PEOPLE_LINES_SQL = "WITH lines AS (SELECT DISTINCT file, line_no, line FROM people_lines)," + _PARSED_LINES + """
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""
