"""Append staged links with gapless surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bestiary.model import CREATURE_MOVE
from bestiary.operators.keys import next_free_key
from bestiary.operators.ordering import number_range_partitions
from bestiary.plans.staging.feed import inserts, offered_rows, filter_valid
from bestiary.plans.storage.tables import Storage
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import resolve_output_folder


def append_link_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged move links to a copy of ``creature_move``, continuing its surrogate keys without gaps.

    Keys are assigned by feed order and then array position, so they don't depend on input partitioning. Invalid
    elements don't consume a key. Reruns append only unprocessed changes. Returns the appended links.
    """
    storage = Storage(resolve_output_folder(spark, output))
    table = storage.table(CREATURE_MOVE)
    table.claim("append_link_keys")
    storage.seed(CREATURE_MOVE, read_input(spark, data_dir, CREATURE_MOVE.name))

    feed = inserts(read_input(spark, data_dir, "staged_docs"), CREATURE_MOVE.entity)
    documents = feed.select("change_id", "entity", "data")
    batch_id = table.next_batch()
    if batch_id > 1:
        documents = documents.join(
            table.read().select("change_id").distinct(), "change_id", "left_anti"
        )
    # Range-partition the documents before exploding them to avoid shuffling the much larger set of links.
    links = filter_valid(
        offered_rows(documents.repartitionByRange("change_id"), CREATURE_MOVE)
    )
    columns = ["change_id", "position", *CREATURE_MOVE.columns]
    table.append(
        number_range_partitions(
            links.select(*columns), columns[:2], "id", first=next_free_key(table.read())
        ),
        batch_id,
    )
    return table.read().filter("change_id IS NOT NULL").select("id", *columns)
