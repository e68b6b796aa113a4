"""Jobs that publish to a table target and return what was stored, read back.

Each job writes below a fresh folder in the session's shared folder, so runs
never see each other's tables.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import decimal
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.operators.conform import column_list, conform
from pushboard.operators.evolve import evolve_table as evolve_stored_table
from pushboard.operators.retention import keep_newest_per
from pushboard.session import checkpointed, fresh_dir, read_table
from pushboard.sinks.publish import (
    apply_retention,
    publish,
    publish_dataset as publish_tables,
    publish_new_rows as publish_unseen_rows,
    publish_records as publish_typed_records,
    truncate,
)
from pushboard.sinks.table_target import TableTarget


def fresh_target(spark: SparkSession) -> TableTarget:
    return TableTarget(fresh_dir(spark, "target"))


# -- monthly revenue per nation --------------------------------------------------


def revenue_by_nation(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Order count and revenue per nation and order month.

    Customers are joined to nations first (both small next to orders), then
    orders to that; Spark picks broadcast or sort-merge joins from the measured
    sizes, and AQE splits a customer holding a large share of the orders.
    Revenue is the sum of each order's price rounded half-up to cents.
    """
    cust_nation = customer.select("c_custkey", "c_nationkey").join(
        nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey")
    )
    joined = orders.select("o_custkey", "o_orderdate", "o_totalprice").join(
        cust_nation, F.col("o_custkey") == F.col("c_custkey")
    )
    month = F.trunc(F.to_date("o_orderdate"), "month").cast("timestamp_ntz")
    return joined.groupBy(F.col("n_name").alias("nation"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("revenue"),
    )


REVENUE_BY_NATION_SQL = """
SELECT n.n_name AS nation,
       CAST(date_trunc('month', o.o_orderdate) AS TIMESTAMP) AS month,
       count(*) AS n_orders,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2
"""


def publish_revenue_by_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish monthly revenue per nation as Sales.revenue_by_nation and read it back."""
    result = revenue_by_nation(
        read_table(spark, sf_dir, "orders"), read_table(spark, sf_dir, "customer"), read_table(spark, sf_dir, "nation")
    )
    target = fresh_target(spark)
    publish(result, target, "Sales", "revenue_by_nation", "errorifexists")
    return target.read(spark, "Sales", "revenue_by_nation")


# -- people publishing -------------------------------------------------------------

# The people table after conforming: integers widened, floats and decimals as
# doubles, dates and timestamps as UTC wall-clock at the whole second.
CONFORMED_PEOPLE_SQL = """
SELECT person_id, name, CAST(age AS BIGINT) AS age, CAST(height_cm AS DOUBLE) AS height_cm,
       CAST(shoe_size AS BIGINT) AS shoe_size, CAST(floor_no AS BIGINT) AS floor_no, visits,
       CAST(balance AS DOUBLE) AS balance, score, active,
       CAST(birthday AS TIMESTAMP) AS birthday,
       date_trunc('second', timezone('UTC', signed_up)) AS signed_up,
       date_trunc('second', last_seen_local) AS last_seen_local,
       note
FROM people
"""


def publish_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish people to a fresh table target (errorifexists) and read the stored rows back."""
    target = fresh_target(spark)
    publish(read_table(spark, sf_dir, "people"), target, "People", "people", "errorifexists")
    return target.read(spark, "People", "people")


APPEND_TABLE_SQL = f"SELECT * FROM ({CONFORMED_PEOPLE_SQL}) UNION ALL SELECT * FROM ({CONFORMED_PEOPLE_SQL})"


def append_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish people twice with append; the table keeps both copies of every row."""
    people = read_table(spark, sf_dir, "people")
    target = fresh_target(spark)
    publish(people, target, "People", "people", "append")
    publish(people, target, "People", "people", "append")
    return target.read(spark, "People", "people")


OVERWRITE_TABLE_SQL = f"SELECT * FROM ({CONFORMED_PEOPLE_SQL}) WHERE active"


def overwrite_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace table people (inactive people) with the active people; sibling archive is kept."""
    people = read_table(spark, sf_dir, "people")
    target = fresh_target(spark)
    publish(people.where(~F.coalesce(F.col("active"), F.lit(False))), target, "People", "people", "append")
    publish(people, target, "People", "archive", "append")
    publish(people.where(F.col("active")), target, "People", "people", "overwrite")
    return target.read(spark, "People", "people")


TRUNCATE_TABLE_SQL = f"SELECT * FROM ({CONFORMED_PEOPLE_SQL}) WHERE false"


def truncate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish people, then truncate the table: no rows, same column list."""
    target = fresh_target(spark)
    publish(read_table(spark, sf_dir, "people"), target, "People", "people", "errorifexists")
    truncate(spark, target, "People", "people")
    return target.read(spark, "People", "people")


@dataclasses.dataclass
class Person:
    """A person record as a typed producer would build it."""

    person_id: Optional[int]
    name: Optional[str]
    age: Optional[int]
    height_cm: Optional[float]
    shoe_size: Optional[int]
    floor_no: Optional[int]
    visits: Optional[int]
    balance: Optional[decimal.Decimal]
    score: Optional[float]
    active: Optional[bool]
    birthday: Optional[_dt.date]
    signed_up: Optional[_dt.datetime]
    last_seen_local: Optional[_dt.datetime]
    note: Optional[str]


def people_records(spark: SparkSession, sf_dir: str):
    """The people table as an RDD of :class:`Person` records (datetimes as UTC wall-clock)."""
    from pushboard.functions.datetimes import utc_wall

    people = read_table(spark, sf_dir, "people").withColumn("signed_up", utc_wall(F.col("signed_up")))
    names = [f.name for f in dataclasses.fields(Person)]
    return people.select(*names).rdd.map(lambda row: Person(*row))


def publish_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish people as typed records (append) and read the table back."""
    target = fresh_target(spark)
    publish_typed_records(spark, people_records(spark, sf_dir), Person, target, "People", "people", append=True)
    return target.read(spark, "People", "people")


# -- several tables in one dataset --------------------------------------------------


def messages_for_table(messages: DataFrame) -> DataFrame:
    """Messages as the flat parent table: id, created_at, text, author."""
    return messages.select(
        F.col("msg_id").alias("id"), "created_at", "text", F.col("user.screen_name").alias("author")
    )


PUBLISH_DATASET_SQL = """
SELECT 'People' AS table_name, count(*) AS n_rows,
  'person_id:Int64,name:String,age:Int64,height_cm:Double,shoe_size:Int64,floor_no:Int64,visits:Int64,balance:Double,score:Double,active:Boolean,birthday:Datetime,signed_up:Datetime,last_seen_local:Datetime,note:String' AS columns
FROM people
UNION ALL
SELECT 'Messages', count(*), 'id:Int64,created_at:Datetime,text:String,author:String' FROM messages
"""


def publish_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish People and Messages into dataset Social; report rows and columns per stored table."""
    frames = {
        "People": read_table(spark, sf_dir, "people"),
        "Messages": messages_for_table(read_table(spark, sf_dir, "messages")),
    }
    target = fresh_target(spark)
    publish_tables(frames, target, "Social", "errorifexists")
    reports = []
    for name in frames:
        stored = target.read(spark, "Social", name)
        columns = ",".join(f"{n}:{t}" for n, t in column_list(stored))
        reports.append(
            stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(columns).alias("columns")
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# -- repeated loads ---------------------------------------------------------------------

PUBLISH_NEW_ROWS_SQL = """
SELECT * REPLACE (date_trunc('second', o_orderdate) AS o_orderdate),
       CASE WHEN o_orderdate < TIMESTAMP '1999-01-01' THEN 1 ELSE 2 END AS load_no
FROM orders
"""


def publish_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load early orders, then twice all orders; each load adds only orders that the table lacks."""
    orders = read_table(spark, sf_dir, "orders")
    target = fresh_target(spark)
    loads = (orders.where(F.col("o_orderdate") < F.lit("1999-01-01").cast("timestamp_ntz")), orders, orders)
    for number, offered in enumerate(loads, start=1):
        publish_unseen_rows(offered.withColumn("load_no", F.lit(number)), target, "Sales", "orders", ["o_orderkey"])
    return target.read(spark, "Sales", "orders").withColumn("load_no", F.col("load_no").cast("int"))


# -- schema change and retention ------------------------------------------------------

# The new column list of the people table: (name, destination type).
EVOLVED_PEOPLE_COLUMNS = [
    ("person_id", "Int64"),
    ("name", "String"),
    ("age", "String"),
    ("score", "Double"),
    ("birthday", "Datetime"),
    ("email", "String"),
]

EVOLVE_TABLE_SQL = """
SELECT person_id, name, CAST(age AS VARCHAR) AS age, score, CAST(birthday AS TIMESTAMP) AS birthday,
       CAST(NULL AS VARCHAR) AS email
FROM people
"""


def evolve_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish people, then change its column list and rewrite the stored rows to match."""
    target = fresh_target(spark)
    publish(read_table(spark, sf_dir, "people"), target, "People", "people", "errorifexists")
    evolve_stored_table(spark, target, "People", "people", EVOLVED_PEOPLE_COLUMNS)
    return target.read(spark, "People", "people")


KEEP_NEWEST_SQL = """
SELECT * FROM events ORDER BY ts DESC NULLS LAST, event_id DESC LIMIT 10000
"""


def keep_newest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the newest 10,000 events of a published table (FIFO retention) and read it back."""
    events = read_table(spark, sf_dir, "events")
    target = fresh_target(spark)
    target.write_version(events, "Events", "events")
    apply_retention(spark, target, "Events", "events", 10_000, [F.col("ts").desc_nulls_last(), F.col("event_id").desc()], newest=F.col("ts"))
    return target.read(spark, "Events", "events")


def fanout_rows(messages: DataFrame) -> DataFrame:
    """Messages and their hashtags as one frame of parent rows and child rows.

    Parent rows have table_name Messages and a null tag; child rows have
    table_name Tags, one per hashtags element, with the message's created_at
    and a null text.
    """
    parents = messages.select(
        F.lit("Messages").alias("table_name"),
        F.col("msg_id").alias("id"),
        "created_at",
        "text",
        F.col("user.screen_name").alias("author"),
        F.lit(None).cast("string").alias("tag"),
    )
    children = messages.select(
        F.lit("Tags").alias("table_name"),
        F.col("msg_id").alias("id"),
        "created_at",
        F.lit(None).cast("string").alias("text"),
        F.col("user.screen_name").alias("author"),
        F.explode("hashtags").alias("tag"),
    )
    return conform(parents.unionByName(children))


KEEP_NEWEST_DATASET_SQL = """
WITH rows AS (
  SELECT 'Messages' AS table_name, msg_id AS id, date_trunc('second', timezone('UTC', created_at)) AS created_at,
         text, "user".screen_name AS author, CAST(NULL AS VARCHAR) AS tag
  FROM messages
  UNION ALL
  SELECT 'Tags', msg_id, date_trunc('second', timezone('UTC', created_at)), NULL, "user".screen_name, unnest(hashtags)
  FROM messages
)
SELECT table_name, id, created_at, text, author, tag FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name
                               ORDER BY created_at DESC NULLS LAST, id DESC, tag ASC) AS rn
  FROM rows) WHERE rn <= 1000
"""


def keep_newest_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the newest 1,000 rows of each table of the Social dataset in one job.

    Messages and Tags are published as two tables; retention reads both as one
    frame keyed by table_name, ranks each table's rows once, stages the kept
    rows in the shared folder, and writes each table's rows as its new version.
    """
    rows = fanout_rows(read_table(spark, sf_dir, "messages"))
    tables = {
        "Messages": rows.where(F.col("table_name") == "Messages").select("id", "created_at", "text", "author"),
        "Tags": rows.where(F.col("table_name") == "Tags").select("id", "created_at", "author", "tag"),
    }
    target = fresh_target(spark)
    publish_tables(tables, target, "Social", "errorifexists")
    kept = keep_newest_dataset_tables(spark, target, "Social", list(tables), 1_000)
    return kept.select("table_name", "id", "created_at", "text", "author", "tag")


def keep_newest_dataset_tables(
    spark: SparkSession, target: TableTarget, dataset: str, tables: list[str], n: int
) -> DataFrame:
    """Apply keep-newest-``n`` to every listed table of a dataset; returns the kept rows of all tables."""
    stored = [target.read(spark, dataset, t).withColumn("table_name", F.lit(t)) for t in tables]
    union = stored[0]
    for s in stored[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc(), F.col("tag").asc()]
    kept = checkpointed(keep_newest_per(union, n, "table_name", order))
    for t, s in zip(tables, stored):
        target.write_version(kept.where(F.col("table_name") == t).select(*s.columns).drop("table_name"), dataset, t)
    out = [target.read(spark, dataset, t).withColumn("table_name", F.lit(t)) for t in tables]
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o, allowMissingColumns=True)
    return result
