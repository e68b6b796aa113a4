"""Resolving publish requests against the service's catalog, as joins over logged tables.

Inputs are the request log (one row per publish call, with the input's column
names and Spark type names), the listed workspaces and the stored
destinations (one row per dataset column). Names match exactly: no trimming
and no case folding. Among several workspaces or datasets with one name, the
first listed wins. Table existence is judged per table, not per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.functions.text import percent_encode
from pushboard.functions.types import dest_type_of_name


def first_listed_groups(workspaces: DataFrame) -> DataFrame:
    """One row per workspace name: the id listed first (lowest listed_pos)."""
    return workspaces.groupBy("group_name").agg(
        F.min_by("group_id", F.struct("listed_pos", "group_id")).alias("group_id")
    )


def with_groups(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """The requests with group_id (null for the own workspace or no match) and group_error."""
    groups = first_listed_groups(workspaces).withColumnRenamed("group_name", "_gname")
    joined = requests.join(groups, F.col("group_name") == F.col("_gname"), "left")
    missing = F.col("group_name").isNotNull() & F.col("_gname").isNull()
    return joined.withColumn(
        "group_error", F.when(missing, F.concat(F.lit("group "), F.col("group_name"), F.lit(" not found")))
    ).drop("_gname")


def resolve_groups(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """request_id, group_id (null for the own workspace or no match) and error."""
    return with_groups(requests.select("request_id", "group_name"), workspaces).select(
        "request_id", "group_id", F.col("group_error").alias("error")
    )


def first_listed_datasets(destinations: DataFrame) -> DataFrame:
    """One row per (workspace, dataset name): the dataset id listed first."""
    return destinations.groupBy("group_id", "dataset_name").agg(
        F.min_by("dataset_id", F.struct("listed_pos", "dataset_id")).alias("dataset_id")
    )


def resolve_destinations(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """Every request with its workspace, dataset and table existence.

    Columns: the request's columns, plus group_id, group_error (the group could
    not be found), dataset_id (null when no dataset matches) and table_exists.
    """
    with_group = with_groups(requests, workspaces)
    datasets = first_listed_datasets(destinations).select(
        F.col("group_id").alias("_dgid"), F.col("dataset_name").alias("_dname"), "dataset_id"
    )
    with_ds = with_group.join(
        datasets,
        F.col("group_id").eqNullSafe(F.col("_dgid")) & (F.col("dataset_name") == F.col("_dname")),
        "left",
    ).drop("_dgid", "_dname")
    with_ds = with_ds.withColumn(
        "dataset_id", F.when(F.col("group_error").isNull(), F.col("dataset_id"))
    )
    tables = destinations.select(F.col("dataset_id").alias("_tds"), F.col("table_name").alias("_tname")).distinct()
    out = with_ds.join(
        tables, (F.col("dataset_id") == F.col("_tds")) & (F.col("table_name") == F.col("_tname")), "left"
    )
    return out.withColumn("table_exists", F.col("_tds").isNotNull()).drop("_tds", "_tname")


def resolve_datasets(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """request_id, dataset_id and table_exists for requests whose workspace resolves."""
    resolved = resolve_destinations(requests, workspaces, destinations)
    return resolved.where(F.col("group_error").isNull()).select("request_id", "dataset_id", "table_exists")


def effective_mode(mode, source):
    """The save mode a request means: ``error`` is errorifexists; no mode or ``default``
    is errorifexists for frames and append for records and streams."""
    m = F.lower(mode)
    return (
        F.when(mode.isNull() | (m == "default"), F.when(source == "dataframe", "errorifexists").otherwise("append"))
        .when(m == "error", "errorifexists")
        .otherwise(m)
    )


def with_actions(resolved: DataFrame) -> DataFrame:
    """A resolved request frame with ``action`` and ``error``, the first matching rule winning."""
    mode = effective_mode(F.col("mode"), F.col("source"))
    known = mode.isin("append", "overwrite", "errorifexists", "ignore")
    unknown = F.concat(F.lit("unknown save mode "), F.col("mode"))
    exists_error = F.concat(F.lit("table "), F.col("table_name"), F.lit(" already exists"))
    action = (
        F.when(~known, "fail")
        .when(F.col("batch_size") < 1, "fail")
        .when(F.col("group_error").isNotNull(), "fail")
        .when(~F.col("table_exists"), "create")
        .when(mode == "append", "append")
        .when(mode == "overwrite", "overwrite")
        .when(mode == "errorifexists", "fail")
        .otherwise("skip")
    )
    error = (
        F.when(~known, unknown)
        .when(F.col("batch_size") < 1, F.lit("batch size must be at least 1"))
        .when(F.col("group_error").isNotNull(), F.col("group_error"))
        .when(~F.col("table_exists"), F.lit(None).cast("string"))
        .when(mode == "errorifexists", exists_error)
    )
    return resolved.withColumn("action", action).withColumn("error", error)


def save_mode_actions(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """request_id, action (create, append, overwrite, skip, fail) and error, first matching rule winning."""
    return with_actions(resolve_destinations(requests, workspaces, destinations)).select(
        "request_id", "action", "error"
    )


def declared_columns(requests: DataFrame) -> DataFrame:
    """One row per request and declared column: ordinal, name, type as given, destination type, error."""
    exploded = requests.select(
        "request_id", "column_names", "column_types", F.posexplode("column_names").alias("ordinal", "column_name")
    )
    spark_type = F.element_at(F.col("column_types"), F.col("ordinal") + 1)
    earlier = F.slice(F.col("column_names"), 1, F.col("ordinal"))
    repeated = F.coalesce(F.array_position(earlier, F.col("column_name")) > 0, F.lit(False))
    dest = dest_type_of_name(spark_type)
    error = F.when(dest.isNull(), F.concat(F.lit("Unsupported type "), F.coalesce(spark_type, F.lit("null")))).when(
        repeated, F.concat(F.lit("repeated column "), F.col("column_name"))
    )
    return exploded.select(
        "request_id",
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        spark_type.alias("spark_type"),
        dest.alias("dest_type"),
        error.alias("error"),
        repeated.alias("repeated"),
    )


def map_declared_types(requests: DataFrame) -> DataFrame:
    return declared_columns(requests).drop("repeated")


def has_unusable_column(names, types):
    """Whether a declared column has no destination type or repeats an earlier name (per row, no shuffle)."""
    unknown = F.exists(F.transform(names, lambda _, i: dest_type_of_name(F.get(types, i)).isNull()), lambda is_unknown: is_unknown)
    given = F.array_compact(names)
    return unknown | (F.size(F.array_distinct(given)) < F.size(given))


def replay_requests(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """What every table named by a request would hold after all requests, in order of requested_at and request_id.

    Tables start without rows. A request with an unusable column fails whatever
    its mode; the others do what their save mode says, and a table that an earlier
    request created is present. Requests whose workspace isn't found name no table.

    A table's fate follows from two of its requests: the first valid one, which
    creates it if it is absent, and the last overwrite, before which no row
    counts. So two aggregates do instead of a pass in order, and a table that
    draws very many requests never reaches one task whole.
    """
    resolved = resolve_destinations(requests, workspaces, destinations).where(F.col("group_error").isNull())
    mode = effective_mode(F.col("mode"), F.col("source"))
    known = mode.isin("append", "overwrite", "errorifexists", "ignore")
    usable = known & F.coalesce(F.col("batch_size") >= 1, F.lit(True)) & ~has_unusable_column(F.col("column_names"), F.col("column_types"))
    table = ["group_id", "dataset_name", "table_name"]
    calls = resolved.select(
        *table, "table_exists", "n_rows", mode.alias("mode"), usable.alias("usable"), F.struct("requested_at", "request_id").alias("turn")
    )
    turns = calls.groupBy(*table).agg(
        F.min(F.when(F.col("usable") & ~F.col("table_exists"), F.col("turn"))).alias("created"),
        F.max(F.when(F.col("usable") & (F.col("mode") == "overwrite"), F.col("turn"))).alias("cleared"),
    )
    turns = turns.select(F.struct(*table).alias("_table"), "created", "cleared")
    creates = F.col("turn").eqNullSafe(F.col("created"))
    writes = F.col("usable") & (creates | F.col("mode").isin("append", "overwrite"))
    counts = writes & (F.col("cleared").isNull() | (F.col("turn") >= F.col("cleared")))
    fails = ~F.col("usable") | ((F.col("mode") == "errorifexists") & ~creates)
    return calls.join(turns, F.struct(*table).eqNullSafe(F.col("_table"))).groupBy(*table).agg(
        F.max(F.col("table_exists") | F.col("created").isNotNull()).alias("present"),
        F.sum(F.when(counts, F.col("n_rows")).otherwise(0)).cast("long").alias("n_rows"),
        F.count_if(writes).alias("n_written"),
        F.count_if(fails).alias("n_failed"),
    )


def stored_columns(destinations: DataFrame) -> DataFrame:
    """One row per stored table: dataset_id, table_name and its columns as an array of (name, type)."""
    return (
        destinations.dropDuplicates(["dataset_id", "table_name", "column_name"])
        .groupBy("dataset_id", "table_name")
        .agg(F.collect_list(F.struct(F.col("column_name").alias("name"), F.col("data_type").alias("type"))).alias("stored"))
    )


def schema_check(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """Every difference between a request's columns and its existing table's stored columns.

    Each request meets its table's stored column list in one join against the
    (small) catalog; the differences are then found with array functions on
    the row itself, so requests are never shuffled by column.
    """
    resolved = resolve_destinations(requests, workspaces, destinations).where(F.col("table_exists"))
    rows = resolved.join(stored_columns(destinations), ["dataset_id", "table_name"])
    names, types, stored = F.col("column_names"), F.col("column_types"), F.col("stored")
    declared = F.transform(
        names,
        lambda n, i: F.struct(
            n.alias("name"), dest_type_of_name(F.element_at(types, i + 1)).alias("type"), i.alias("pos")
        ),
    )
    first = F.filter(declared, lambda d: F.array_position(names, d["name"]) == d["pos"] + 1)

    def issue(name, kind, stored_type, input_type):
        return F.struct(
            name.alias("column_name"),
            F.lit(kind).alias("issue"),
            stored_type.cast("string").alias("stored_type"),
            input_type.cast("string").alias("input_type"),
        )

    missing = F.transform(
        F.filter(stored, lambda st: ~F.exists(first, lambda d: d["name"] == st["name"])),
        lambda st: issue(st["name"], "missing", st["type"], F.lit(None)),
    )
    extra = F.transform(
        F.filter(first, lambda d: ~F.exists(stored, lambda st: st["name"] == d["name"])),
        lambda d: issue(d["name"], "extra", F.lit(None), d["type"]),
    )
    retyped = F.transform(
        F.filter(
            first,
            lambda d: F.exists(
                stored,
                lambda st: (st["name"] == d["name"])
                & (d["type"].isNull() | (F.lower(d["type"]) != F.lower(st["type"]))),
            ),
        ),
        lambda d: issue(
            d["name"], "type", F.element_at(F.filter(stored, lambda st: st["name"] == d["name"]), 1)["type"], d["type"]
        ),
    )
    return rows.select("request_id", F.inline(F.concat(missing, extra, retyped))).select(
        "request_id", "column_name", "issue", "stored_type", "input_type"
    )


def columns_map_cleanly(names, types):
    """Whether every declared type maps to a destination type and no name repeats (per row, no shuffle)."""
    all_known = F.forall(types, lambda t: dest_type_of_name(t).isNotNull())
    no_repeats = F.size(F.array_distinct(names)) == F.size(names)
    return all_known & no_repeats & (F.size(names) == F.size(types))


def dataset_definitions(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """The create-dataset body for every request that must create a new dataset."""
    resolved = with_actions(resolve_destinations(requests, workspaces, destinations))
    chosen = resolved.where(
        (F.col("action") == "create")
        & F.col("dataset_id").isNull()
        & columns_map_cleanly(F.col("column_names"), F.col("column_types"))
    )
    columns = F.transform(
        F.col("column_names"),
        lambda name, i: F.struct(
            name.alias("name"), dest_type_of_name(F.element_at(F.col("column_types"), i + 1)).alias("dataType")
        ),
    )
    body = F.to_json(
        F.struct(
            F.col("dataset_name").alias("name"),
            F.array(F.struct(F.col("table_name").alias("name"), columns.alias("columns"))).alias("tables"),
        )
    )
    return chosen.select("request_id", body.alias("body"), F.lit("basicFIFO").alias("retention"))


def request_paths(requests: DataFrame, workspaces: DataFrame, destinations: DataFrame) -> DataFrame:
    """The add-rows path for every request whose table exists, each name percent-encoded."""
    resolved = resolve_destinations(requests, workspaces, destinations).where(F.col("table_exists"))
    group_part = F.when(
        F.col("group_id").isNotNull(), F.concat(F.lit("/groups/"), percent_encode(F.col("group_id")))
    ).otherwise(F.lit(""))
    path = F.concat(
        group_part,
        F.lit("/datasets/"),
        percent_encode(F.col("dataset_id")),
        F.lit("/tables/"),
        percent_encode(F.col("table_name")),
        F.lit("/rows"),
    )
    return resolved.select("request_id", path.alias("path"))


def delivery_plan(requests: DataFrame, default_batch_size: int = 10_000, default_max_partitions: int = 5) -> DataFrame:
    """The delivery load each publish request asks for, before anything is sent.

    Per request: the batch size and lane cap in force (defaults for nulls),
    the lanes actually used (the cap never widens the input's partitions), the
    fewest add-rows calls that can carry its rows, and whether its batch size
    is usable at all.
    """
    size = F.coalesce(F.col("batch_size"), F.lit(default_batch_size))
    cap = F.coalesce(F.col("max_partitions"), F.lit(default_max_partitions))
    valid = size >= 1
    return requests.select(
        "request_id",
        size.cast("int").alias("batch_size"),
        cap.cast("int").alias("max_partitions"),
        F.least(cap, F.col("n_partitions")).cast("int").alias("lanes"),
        F.when(valid, F.ceil(F.col("n_rows") / size)).cast("bigint").alias("min_calls"),
        valid.alias("batch_size_ok"),
    )


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Publish calls and rows per UTC day, source and effective save mode."""
    from pushboard.functions.datetimes import utc_date

    return requests.groupBy(
        utc_date(F.col("requested_at")).alias("day"),
        "source",
        effective_mode(F.col("mode"), F.col("source")).alias("mode"),
    ).agg(F.count(F.lit(1)).alias("n_requests"), F.sum("n_rows").alias("n_rows"))


def dataset_inventory(destinations: DataFrame) -> DataFrame:
    """One row per stored dataset: where it lives, its tables and columns, retention and age.

    Logged copies of a column row count once. Retention is the policy the
    dataset declares (``none`` when it declares none).
    """
    cols = destinations.dropDuplicates(["dataset_id", "table_name", "column_name"])
    return cols.groupBy("dataset_id").agg(
        F.max("group_name").alias("group_name"),
        F.max("dataset_name").alias("dataset_name"),
        F.count_distinct("table_name").alias("n_tables"),
        F.count(F.lit(1)).alias("n_columns"),
        F.coalesce(F.max("retention"), F.lit("none")).alias("retention"),
        F.min("created_at").alias("created_at"),
    )
