"""Version history of staged resources: latest versions, name changes and stat changes.

A resource is identified by its entity and integer id. Versions are ordered by load time and then by feed
position, so late-arriving rows are ordered correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.model import CREATURE_STAT, STORAGE_TABLES, STORED_TABLES
from bestiary.operators.frames import repartition_small_scan, union_all
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import max_group_size, with_ordered_columns
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.staging.feed import (
    VALUE_COLUMNS,
    VERSION_ORDER,
    to_common_schema,
    offered_rows,
    read_inserts,
    filter_valid,
    with_id_and_name,
)
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import SnapshotTable


def compact_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact staging to the latest document per resource, preserving its content and lineage.

    Publishes one snapshot of ``compacted_staging``. ``section=documents`` is partitioned by entity, and ``versions``
    counts the rows that each document replaces. Documents without an id go to ``section=quarantine``.
    """
    documents = with_id_and_name(read_inserts(spark, data_dir)).selectExpr(
        "* EXCEPT (id, name, reason)",
        "id AS doc_id",
        "nvl2(id, NULL, reason) AS reason",
        "nvl2(id, 'documents', 'quarantine') AS section",
        # Fall back to change_id so that documents without an id aren't deduplicated against each other.
        "coalesce(id, change_id) AS resource",
    )
    latest = latest_per_key(
        documents, ["resource", "section", "entity"], VERSION_ORDER, versions="count(*)"
    ).drop("resource")
    table = SnapshotTable(resolve_output_folder(spark, output) / "compacted_staging")
    compacted = table.publish(latest, partition_by=["section", "entity"]).filter(
        "section = 'documents'"
    )
    # Spark reads an empty partition value back as null.
    entity_expr = "coalesce(entity, '') AS entity"
    return compacted.selectExpr(
        entity_expr, "doc_id", "change_id", "filename", "amnd_date", "data", "versions"
    )


def entity_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build ``name_history``, an SCD Type 2 table of each resource's names and their validity periods.

    A ``version`` is valid from the first load with its name until the next load with a different name; the current
    version is open-ended. If several documents share a load timestamp, only the last in the feed is used.
    """
    resource_key = ["entity", "id"]
    order_by = ["valid_from"]
    names = materialize(
        filter_valid(with_id_and_name(read_inserts(spark, data_dir)))
        .groupBy(*resource_key, F.col("amnd_date").alias("valid_from"))
        .agg(F.max_by("name", "change_id").alias("name"))
    )
    max_loads = max_group_size(names, resource_key)
    lagged_names = with_ordered_columns(
        names,
        resource_key,
        order_by,
        previous={"old_name": "name"},
        group_rows=max_loads,
    )
    periods = with_ordered_columns(
        lagged_names.filter("name IS DISTINCT FROM old_name").drop("old_name"),
        resource_key,
        order_by,
        following={"valid_to": "valid_from"},
        running={"version": "1"},
        group_rows=max_loads,
    )
    history = periods.selectExpr(
        *resource_key,
        "CAST(version AS int) AS version",
        "name",
        "valid_from",
        "valid_to",
    )
    return SnapshotTable(resolve_output_folder(spark, output) / "name_history").publish(
        history
    )


def stat_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a creature's base stat between consecutive staged documents that contain it.

    A stat's initial value is not reported as a change. If a document lists a stat twice, the later element is used.
    """
    stat_key = CREATURE_STAT.natural_key
    stat_versions = materialize(
        filter_valid(
            offered_rows(
                read_inserts(spark, data_dir, CREATURE_STAT.entity), CREATURE_STAT
            )
        )
        .groupBy(*stat_key, *VERSION_ORDER)
        .agg(F.max_by("base_stat", "position").alias("new_value"))
    )
    max_loads = max_group_size(stat_versions, stat_key)
    return (
        with_ordered_columns(
            stat_versions,
            stat_key,
            VERSION_ORDER,
            previous={"old_value": "new_value"},
            group_rows=max_loads,
        )
        .filter("old_value <> new_value")
        .selectExpr(
            "change_id",
            "stat_id",
            "creature_id",
            "amnd_date AS changed_at",
            "old_value",
            "new_value",
        )
    )


def retracted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows, already stored or appended by the loads, whose source documents were all deleted from staging.

    Loads ignore deletes, so these rows stay in the marts until removed manually. A delete cancels one previously
    stored or inserted copy, never a later one. Entity rows have ``id`` and ``name``; link rows have ``creature_id``,
    the other foreign key as ``linked_id``, and ``base_stat`` where applicable. ``copies`` is the number of times
    the row appears in storage after the feed is loaded.
    """
    row_expr = f"struct(table_name, {', '.join(VALUE_COLUMNS)}) AS row"
    feed = repartition_small_scan(
        read_input(spark, data_dir, "staged_docs").select(
            "change_id", "change_type", "entity", "data"
        )
    )
    changes = to_common_schema(
        filter_valid(offered_rows(feed, *STORAGE_TABLES)), "change_id", "change_type"
    )
    delta_expr = "decode(change_type, 'INSERT', 1, 'DELETE', -1, 0) AS step"
    changes = materialize(changes.selectExpr(row_expr, "change_id", delta_expr))
    deleted = materialize(changes.filter("step < 0").select("row").distinct())

    stored = union_all(
        read_input(spark, data_dir, table.name).selectExpr(
            f"'{table.name}' AS table_name", *table.columns
        )
        for table in STORED_TABLES
    )
    stored = to_common_schema(stored.withColumn("position", F.lit(0))).selectExpr(
        row_expr, "1 AS step"
    )
    deltas = skew_join(union_all([changes, stored]), deleted, ["row"], "left_semi")
    deltas = materialize(
        deltas.groupBy("row", "change_id").agg(F.sum("step").alias("step"))
    )
    # Stored rows have a null change_id and sort first. A row is fully retracted if its running total ends at its minimum.
    running_totals = with_ordered_columns(
        deltas,
        ["row"],
        ["change_id"],
        running={"balance": "step"},
        group_rows=max_group_size(deltas, ["row"]),
    )
    return (
        running_totals.groupBy("row")
        .agg(
            F.expr("sum(greatest(step, 0)) AS copies"),
            F.expr("sum(step) - least(min(balance), 0) AS remaining"),
        )
        .filter("copies > 0 AND remaining = 0")
        .selectExpr(
            "row.table_name",
            "nvl2(row.creature_id, NULL, row.ref_id) AS id",
            "row.name",
            "row.creature_id",
            "nvl2(row.creature_id, row.ref_id, NULL) AS linked_id",
            "row.base_stat",
            "copies",
        )
    )
