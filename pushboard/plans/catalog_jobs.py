"""Jobs over the publish request log and the service catalog.

They answer, for every logged publish call, where it writes and what the save
mode does there, before any row is sent: the workspace, the dataset and
whether the table exists, the action, the declared column types, the
differences from the stored columns, the create-dataset body and the add-rows
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushboard.operators import catalog
from pushboard.operators.conform import describe
from pushboard.session import read_table


def _inputs(spark: SparkSession, sf_dir: str):
    return (
        read_table(spark, sf_dir, "write_requests"),
        read_table(spark, sf_dir, "workspaces"),
        read_table(spark, sf_dir, "destinations"),
    )


def resolve_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request's shared workspace id, or a `group <name> not found` error."""
    requests, workspaces, _ = _inputs(spark, sf_dir)
    return catalog.resolve_groups(requests, workspaces)


def resolve_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each resolvable request's dataset id (first listed name wins) and whether its table exists."""
    return catalog.resolve_datasets(*_inputs(spark, sf_dir))


def save_mode_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each request's save mode does: create, append, overwrite, skip or fail with a message."""
    return catalog.save_mode_actions(*_inputs(spark, sf_dir))


def map_declared_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each declared column of each request with its destination type or an error."""
    return catalog.map_declared_types(read_table(spark, sf_dir, "write_requests"))


def schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between each request's columns and its existing table's stored columns."""
    return catalog.schema_check(*_inputs(spark, sf_dir))


def dataset_definitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The create-dataset body for every request that must create a new dataset."""
    return catalog.dataset_definitions(*_inputs(spark, sf_dir))


def request_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The percent-encoded add-rows path of every request whose table exists."""
    return catalog.request_paths(*_inputs(spark, sf_dir))


def replay_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every dashboard table would hold after all logged requests, played through in time order."""
    return catalog.replay_requests(*_inputs(spark, sf_dir))


def describe_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dashboard column list the people table would be published with."""
    people = read_table(spark, sf_dir, "people")
    return spark.createDataFrame(
        describe(people), "ordinal int, column_name string, spark_type string, dest_type string"
    )


# -- DuckDB statements of the same results ------------------------------------------

_GROUPS_SQL = """
groups AS (
  SELECT group_name AS gname, arg_min(group_id, (listed_pos, group_id)) AS gid FROM workspaces GROUP BY 1
),
resolved AS (
  SELECT r.*, g.gid AS group_id,
         CASE WHEN r.group_name IS NOT NULL AND g.gname IS NULL
              THEN 'group ' || r.group_name || ' not found' END AS group_error
  FROM write_requests r LEFT JOIN groups g ON r.group_name = g.gname
),
datasets AS (
  SELECT group_id AS dgid, dataset_name AS dname, arg_min(dataset_id, (listed_pos, dataset_id)) AS dsid
  FROM destinations GROUP BY 1, 2
),
with_ds AS (
  SELECT r.*, CASE WHEN r.group_error IS NULL THEN d.dsid END AS dataset_id
  FROM resolved r LEFT JOIN datasets d
    ON r.group_id IS NOT DISTINCT FROM d.dgid AND r.dataset_name = d.dname
),
tabs AS (SELECT DISTINCT dataset_id AS tds, table_name AS tname FROM destinations),
full_res AS (
  SELECT w.*, t.tds IS NOT NULL AS table_exists
  FROM with_ds w LEFT JOIN tabs t ON w.dataset_id = t.tds AND w.table_name = t.tname
)
"""

RESOLVE_GROUPS_SQL = "WITH " + _GROUPS_SQL + """
SELECT request_id, group_id, group_error AS error FROM full_res
"""

RESOLVE_DATASETS_SQL = "WITH " + _GROUPS_SQL + """
SELECT request_id, dataset_id, table_exists FROM full_res WHERE group_error IS NULL
"""

SAVE_MODE_ACTIONS_SQL = "WITH " + _GROUPS_SQL + """,
m AS (
  SELECT *, CASE WHEN mode IS NULL OR lower(mode) = 'default'
                      THEN CASE WHEN source = 'dataframe' THEN 'errorifexists' ELSE 'append' END
                 WHEN lower(mode) = 'error' THEN 'errorifexists'
                 ELSE lower(mode) END AS eff
  FROM full_res
)
SELECT request_id,
  CASE WHEN eff NOT IN ('append','overwrite','errorifexists','ignore') THEN 'fail'
       WHEN batch_size < 1 THEN 'fail'
       WHEN group_error IS NOT NULL THEN 'fail'
       WHEN NOT table_exists THEN 'create'
       WHEN eff = 'append' THEN 'append'
       WHEN eff = 'overwrite' THEN 'overwrite'
       WHEN eff = 'errorifexists' THEN 'fail'
       ELSE 'skip' END AS action,
  CASE WHEN eff NOT IN ('append','overwrite','errorifexists','ignore') THEN 'unknown save mode ' || mode
       WHEN batch_size < 1 THEN 'batch size must be at least 1'
       WHEN group_error IS NOT NULL THEN group_error
       WHEN NOT table_exists THEN NULL
       WHEN eff = 'errorifexists' THEN 'table ' || table_name || ' already exists'
       END AS error
FROM m
"""

_DECLARED_SQL = """
declared AS (
  SELECT request_id, CAST(i - 1 AS INTEGER) AS ordinal, column_names[i] AS column_name,
         column_types[i] AS spark_type,
         CASE WHEN lower(trim(column_types[i])) IN ('tinyint','smallint','int','integer','bigint') THEN 'Int64'
              WHEN lower(trim(column_types[i])) IN ('float','double')
                   OR regexp_matches(lower(trim(column_types[i])), '^decimal(\\(\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)?\\))?$')
                   THEN 'Double'
              WHEN lower(trim(column_types[i])) = 'string'
                   OR regexp_matches(lower(trim(column_types[i])), '^(var)?char\\(\\s*[0-9]+\\s*\\)$') THEN 'String'
              WHEN lower(trim(column_types[i])) = 'boolean' THEN 'Boolean'
              WHEN lower(trim(column_types[i])) IN ('date','timestamp','timestamp_ntz') THEN 'Datetime'
         END AS dest_type,
         list_position(column_names[1:i-1], column_names[i]) IS NOT NULL
           AND list_position(column_names[1:i-1], column_names[i]) > 0 AS repeated
  FROM write_requests, range(1, len(column_names) + 1) AS t(i)
)
"""

MAP_DECLARED_TYPES_SQL = "WITH " + _DECLARED_SQL + """
SELECT request_id, ordinal, column_name, spark_type, dest_type,
       CASE WHEN dest_type IS NULL THEN 'Unsupported type ' || spark_type
            WHEN repeated THEN 'repeated column ' || column_name END AS error
FROM declared
"""

SCHEMA_CHECK_SQL = "WITH " + _GROUPS_SQL + "," + _DECLARED_SQL + """,
targets AS (SELECT request_id, dataset_id, table_name FROM full_res WHERE table_exists),
stored AS (
  SELECT DISTINCT t.request_id, d.column_name, d.data_type AS stored_type
  FROM targets t JOIN destinations d ON d.dataset_id = t.dataset_id AND d.table_name = t.table_name
),
inp AS (
  SELECT request_id, column_name, dest_type AS input_type FROM declared
  WHERE NOT repeated AND request_id IN (SELECT request_id FROM targets)
)
SELECT coalesce(s.request_id, i.request_id) AS request_id, coalesce(s.column_name, i.column_name) AS column_name,
  CASE WHEN i.request_id IS NULL THEN 'missing' WHEN s.request_id IS NULL THEN 'extra' ELSE 'type' END AS issue,
  s.stored_type, i.input_type
FROM stored s FULL OUTER JOIN inp i ON s.request_id = i.request_id AND s.column_name = i.column_name
WHERE i.request_id IS NULL OR s.request_id IS NULL OR i.input_type IS NULL
   OR lower(i.input_type) <> lower(s.stored_type)
"""

DESCRIBE_SCHEMA_SQL = """
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, spark_type, dest_type FROM (VALUES
  (0, 'person_id', 'bigint', 'Int64'), (1, 'name', 'string', 'String'), (2, 'age', 'int', 'Int64'),
  (3, 'height_cm', 'float', 'Double'), (4, 'shoe_size', 'tinyint', 'Int64'), (5, 'floor_no', 'smallint', 'Int64'),
  (6, 'visits', 'bigint', 'Int64'), (7, 'balance', 'decimal(22,2)', 'Double'), (8, 'score', 'double', 'Double'),
  (9, 'active', 'boolean', 'Boolean'), (10, 'birthday', 'date', 'Datetime'), (11, 'signed_up', 'timestamp', 'Datetime'),
  (12, 'last_seen_local', 'timestamp_ntz', 'Datetime'), (13, 'note', 'string', 'String')
) AS t(ordinal, column_name, spark_type, dest_type)
"""


def delivery_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per publish request: batch size and lane cap in force, lanes used, fewest calls needed."""
    return catalog.delivery_plan(read_table(spark, sf_dir, "write_requests"))


def request_volume_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish calls and rows per day, source and effective save mode."""
    return catalog.request_volume_daily(read_table(spark, sf_dir, "write_requests"))


DELIVERY_PLAN_SQL = """
SELECT request_id, CAST(coalesce(batch_size, 10000) AS INTEGER) AS batch_size,
       CAST(coalesce(max_partitions, 5) AS INTEGER) AS max_partitions,
       CAST(least(coalesce(max_partitions, 5), n_partitions) AS INTEGER) AS lanes,
       CASE WHEN coalesce(batch_size, 10000) >= 1
            THEN CAST(ceil(n_rows / coalesce(batch_size, 10000)) AS BIGINT) END AS min_calls,
       coalesce(batch_size, 10000) >= 1 AS batch_size_ok
FROM write_requests
"""

REQUEST_VOLUME_DAILY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, source,
       CASE WHEN mode IS NULL OR lower(mode) = 'default'
                 THEN CASE WHEN source = 'dataframe' THEN 'errorifexists' ELSE 'append' END
            WHEN lower(mode) = 'error' THEN 'errorifexists'
            ELSE lower(mode) END AS mode,
       count(*) AS n_requests, sum(n_rows) AS n_rows
FROM write_requests GROUP BY 1, 2, 3
"""


def _dest_sql(t: str) -> str:
    """DuckDB: destination type of a declared type name, else NULL."""
    lt = f"lower(trim({t}))"
    return f"""(CASE WHEN {lt} IN ('tinyint','smallint','int','integer','bigint') THEN 'Int64'
              WHEN {lt} IN ('float','double')
                   OR regexp_matches({lt}, '^decimal(\\(\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)?\\))?$') THEN 'Double'
              WHEN {lt} = 'string' OR regexp_matches({lt}, '^(var)?char\\(\\s*[0-9]+\\s*\\)$') THEN 'String'
              WHEN {lt} = 'boolean' THEN 'Boolean'
              WHEN {lt} IN ('date','timestamp','timestamp_ntz') THEN 'Datetime' END)"""


DATASET_DEFINITIONS_SQL = SAVE_MODE_ACTIONS_SQL.replace(
    "SELECT request_id,\n  CASE WHEN eff NOT IN", "SELECT *,\n  CASE WHEN eff NOT IN", 1
).replace("FROM m\n", "FROM m\n", 1)
DATASET_DEFINITIONS_SQL = (
    "WITH acts AS (" + DATASET_DEFINITIONS_SQL + """)
SELECT request_id,
       to_json({'name': dataset_name,
                'tables': [{'name': table_name,
                            'columns': list_transform(range(1, len(column_names) + 1),
                                                      lambda i: {'name': column_names[i],
                                                            'dataType': """ + _dest_sql("column_types[i]") + """})}]}) AS body,
       'basicFIFO' AS retention
FROM acts
WHERE action = 'create' AND dataset_id IS NULL
  AND len(column_names) = len(column_types)
  AND len(list_distinct(column_names)) = len(column_names)
  AND list_bool_and(list_transform(column_types, lambda t: """ + _dest_sql("t") + """ IS NOT NULL))
"""
)

REQUEST_PATHS_SQL = "WITH " + _GROUPS_SQL + """
SELECT request_id,
       CASE WHEN group_id IS NOT NULL THEN '/groups/' || url_encode(group_id) ELSE '' END
       || '/datasets/' || url_encode(dataset_id) || '/tables/' || url_encode(table_name) || '/rows' AS path
FROM full_res WHERE table_exists
"""


def dataset_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored dataset: workspace, name, tables, columns, retention and creation time."""
    return catalog.dataset_inventory(read_table(spark, sf_dir, "destinations"))


DATASET_INVENTORY_SQL = """
WITH cols AS (
  SELECT * FROM destinations
  QUALIFY row_number() OVER (PARTITION BY dataset_id, table_name, column_name ORDER BY created_at) = 1
)
SELECT dataset_id, max(group_name) AS group_name, max(dataset_name) AS dataset_name,
       count(DISTINCT table_name) AS n_tables, count(*) AS n_columns,
       coalesce(max(retention), 'none') AS retention, min(created_at) AS created_at
FROM cols GROUP BY 1
"""

REPLAY_REQUESTS_SQL = "WITH " + _GROUPS_SQL + "," + _DECLARED_SQL + """,
unusable AS (SELECT DISTINCT request_id FROM declared WHERE dest_type IS NULL OR repeated),
calls AS (
  SELECT *, CASE WHEN mode IS NULL OR lower(mode) = 'default'
                      THEN CASE WHEN source = 'dataframe' THEN 'errorifexists' ELSE 'append' END
                 WHEN lower(mode) = 'error' THEN 'errorifexists'
                 ELSE lower(mode) END AS eff
  FROM full_res WHERE group_error IS NULL
),
valid AS (
  SELECT *, eff IN ('append','overwrite','errorifexists','ignore') AND coalesce(batch_size, 1) >= 1
            AND request_id NOT IN (SELECT request_id FROM unusable) AS ok
  FROM calls
),
states AS (
  SELECT *, table_exists OR coalesce(sum(CAST(ok AS INTEGER)) OVER (
              PARTITION BY group_id, dataset_name, table_name ORDER BY requested_at, request_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS there
  FROM valid
),
acts AS (
  SELECT *, CASE WHEN NOT ok THEN 'fail' WHEN NOT there THEN 'create' WHEN eff = 'errorifexists' THEN 'fail'
                 WHEN eff = 'ignore' THEN 'skip' ELSE eff END AS action
  FROM states
),
eras AS (
  SELECT *, sum(CAST(action = 'overwrite' AS INTEGER)) OVER (
              PARTITION BY group_id, dataset_name, table_name ORDER BY requested_at DESC, request_id DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_overwrites
  FROM acts
)
SELECT group_id, dataset_name, table_name, bool_or(table_exists OR action = 'create') AS present,
       CAST(coalesce(sum(n_rows) FILTER (WHERE action IN ('create','append','overwrite')
                                         AND coalesce(later_overwrites, 0) = 0), 0) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE action IN ('create','append','overwrite')) AS n_written,
       count(*) FILTER (WHERE action = 'fail') AS n_failed
FROM eras GROUP BY 1, 2, 3
"""
