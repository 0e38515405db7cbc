"""Marts that are updated incrementally after each micro-batch of staged documents.

Each mart summarizes its input in a state table and applies the delta from each batch to the stored
result. No document is parsed twice, and no link is counted twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.functions.json_values import parse_integer, string
from bestiary.model import (
    CREATURE_GENERATION,
    CREATURE_MOVE,
    CREATURE_STAT,
    CREATURE_TYPE,
    DIM_CREATURE,
    DIM_GENERATION,
    DIM_MOVE,
    DIM_TYPE,
)
from bestiary.operators.frames import (
    create_empty_df,
    repartition_micro_batch,
    union_all,
)
from bestiary.operators.grid import zero_fill_grid
from bestiary.operators.joins import skew_join
from bestiary.operators.parsing import with_parsed_json
from bestiary.operators.ranking import latest_per_key
from bestiary.plans.marts.distinct_counts import count_by_type_and_generation_sets
from bestiary.plans.marts.views import build_move_mart
from bestiary.plans.staging.feed import (
    VERSION_ORDER,
    build_document_schema,
    inserts,
    offered_rows,
    filter_valid,
)
from bestiary.sources.folders import Folder
from bestiary.sources.inputs import read_input, read_input_stream
from bestiary.sources.scratch import materialize, resolve_output_folder
from bestiary.sources.tables import (
    AppendTable,
    BucketedTable,
    SnapshotTable,
    UpsertTable,
)
from bestiary.streaming.consumers import Consumer, run_consumers


class LiveMoveCounts:
    """The move mart, maintained from ``tallies``: link counts per move id and row counts per id and name.

    The first batch also aggregates the stored tables. Later batches recount only the ids they contain. One
    changed count can affect the gaps of any other move, so the mart itself is rewritten in full.
    """

    def __init__(self, root: Folder, dim_move: DataFrame, creature_move: DataFrame):
        tally_schema = "id bigint, name string, copies bigint, links bigint"
        self.tallies = BucketedTable(root / "state/move_tallies", tally_schema, "id")
        self.mart = SnapshotTable(root / "marts/move_counts")
        link_counts = creature_move.groupBy(F.col("move_id").alias("id")).agg(
            F.count("*").alias("links")
        )
        self._stored = union_all(
            [dim_move.selectExpr("id", "name", "1L AS copies"), link_counts]
        )

    def update(self, documents: DataFrame, batch_id: int) -> None:
        incoming = self._tally(documents)
        self.tallies.append(
            incoming.unionByName(self._stored) if batch_id == 1 else incoming, batch_id
        )
        if batch_id == 1:
            self.mart.publish(
                build_move_mart(self._counts(self.tallies.read())), batch_id
            )
        elif self.tallies.has(batch_id):
            affected_ids = self.tallies.read_batches([batch_id]).select("id")
            partial_counts = [
                self.mart.read().selectExpr("move_name AS name", "creature_count"),
                self._counts(self.tallies.read(scope=affected_ids)),
                self._counts(
                    self.tallies.read(before=batch_id, scope=affected_ids), sign=-1
                ),
            ]
            counts = (
                union_all(partial_counts)
                .groupBy("name")
                .agg(F.sum("creature_count").alias("creature_count"))
            )
            self.mart.publish(build_move_mart(counts), batch_id)

    def read(self) -> DataFrame:
        return (
            self.mart.read()
            if self.mart.batches()
            else build_move_mart(self._counts(self._stored))
        )

    @staticmethod
    def _tally(documents: DataFrame) -> DataFrame:
        link_count = f"array_size(filter(doc.learned_by_creature, learner -> {parse_integer('learner.id')} IS NOT NULL))"
        return (
            with_parsed_json(
                repartition_micro_batch(documents),
                "data",
                build_document_schema(DIM_MOVE, CREATURE_MOVE),
            )
            .selectExpr(
                f"{parse_integer('doc.id')} AS id",
                f"{string('doc.name')} AS name",
                f"{link_count} AS links",
            )
            .filter("id IS NOT NULL")
            .groupBy("id", "name")
            .agg(F.count("*").alias("copies"), F.sum("links").alias("links"))
        )

    @staticmethod
    def _counts(tallies: DataFrame, sign: int = 1) -> DataFrame:
        link_counts = (
            tallies.groupBy("id").agg(F.sum("links").alias("links")).filter("links > 0")
        )
        joined = skew_join(
            tallies.filter("name IS NOT NULL").drop("links"), link_counts, ["id"]
        )
        return joined.groupBy("name").agg(
            F.expr(f"{sign} * sum(copies * links) AS creature_count")
        )


class LiveStatTotals:
    """Stat totals per creature name. A newer document retracts the contribution of the previous version."""

    def __init__(self, root: Folder):
        state_schema = "id bigint, name string, stat_sum bigint, amnd_date timestamp_ntz, change_id bigint"
        self.creatures = UpsertTable(
            root / "state/creature_totals", state_schema, ["id"]
        )
        self.mart = UpsertTable(
            root / "marts/stat_totals",
            "name string, creatures bigint, stat_sum bigint",
            ["name"],
        )

    def update(self, documents: DataFrame, batch_id: int) -> None:
        stat_value = f"nvl2({parse_integer('entry.stat.id')}, {parse_integer('entry.base_stat', 'int')}, NULL)"
        stat_values = f"array_compact(transform(doc.stats, entry -> {stat_value}))"
        parsed = with_parsed_json(
            repartition_micro_batch(documents),
            "data",
            build_document_schema(DIM_CREATURE, CREATURE_STAT),
        ).selectExpr(
            f"{parse_integer('doc.id')} AS id",
            f"{string('doc.name')} AS name",
            f"aggregate({stat_values}, CAST(NULL AS bigint), (total, value) -> coalesce(total, 0) + value) AS stat_sum",
            *VERSION_ORDER,
        )
        incoming = materialize(parsed.filter("id IS NOT NULL AND name IS NOT NULL"))
        previous = self.creatures.read(before=batch_id, scope=incoming.select("id"))
        latest = latest_per_key(incoming.unionByName(previous), ["id"], VERSION_ORDER)
        deltas = union_all(
            [
                latest.selectExpr("name", "1L AS creatures", "stat_sum"),
                previous.selectExpr(
                    "name", "-1L AS creatures", "-stat_sum AS stat_sum"
                ),
            ]
        ).filter("stat_sum IS NOT NULL")
        merge_aggs = {"creatures": "sum", "stat_sum": "sum"}
        update_mart = partial(
            self.mart.accumulate,
            deltas,
            batch_id,
            merge=merge_aggs,
            derived={"deleted": "creatures = 0"},
        )
        run_concurrently(
            documents.sparkSession,
            [partial(self.creatures.upsert, latest, batch_id), update_mart],
        )


class LiveTypeGenerationCounts:
    """Distinct creature counts per type and generation, over the storage rows received so far.

    A batch only affects creatures with new facts and creatures linked to a type or generation id with a new name.
    Their counts are computed with and without the batch, and the delta is applied to the mart. Only the buckets
    of those creatures are read, except in the rare case of a new name, whose creatures are found by a full scan.
    """

    SOURCES = (
        DIM_CREATURE,
        DIM_GENERATION,
        DIM_TYPE,
        CREATURE_GENERATION,
        CREATURE_TYPE,
    )
    MART_SCHEMA = "type string, generation string, creature_count bigint"

    def __init__(self, root: Folder):
        fact_schema = "table_name string, creature_id bigint, ref_id bigint"
        self.facts = BucketedTable(
            root / "state/creature_facts", fact_schema, "creature_id"
        )
        self.names = AppendTable(
            root / "state/type_generation_names",
            "table_name string, id bigint, name string",
        )
        self.mart = SnapshotTable(root / "marts/type_generation_counts")

    def update(self, documents: DataFrame, batch_id: int) -> None:
        self._remember(
            materialize(
                filter_valid(
                    offered_rows(repartition_micro_batch(documents), *self.SOURCES)
                )
            ),
            batch_id,
        )
        if not (self.facts.has(batch_id) or self.names.has(batch_id)):
            return
        if self.mart.batches(before=batch_id):
            affected_ids = materialize(self._moved_creatures(batch_id))
            partial_counts = [
                self._cells(1, None, affected_ids),
                self._cells(-1, batch_id, affected_ids),
                self.read(before=batch_id),
            ]
        else:
            partial_counts = [self._cells(1)]
        names = self.names.read()
        axes = (
            _filter_by_table(names, f"dim_{dim}").selectExpr(f"name AS {dim}")
            for dim in ("type", "generation")
        )
        self.mart.publish(
            zero_fill_grid(union_all(partial_counts), *axes, "creature_count"), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.mart.read_or(
            create_empty_df(self.mart.spark, self.MART_SCHEMA), before
        )

    def _remember(self, rows: DataFrame, batch_id: int) -> None:
        """Append the dimension names and creature facts not seen in earlier batches to the state tables."""
        is_name_row = F.col("table_name").isin(DIM_GENERATION.name, DIM_TYPE.name)
        new_names = (
            rows.filter(is_name_row)
            .select("table_name", "id", "name")
            .subtract(self.names.read(before=batch_id))
        )
        facts = rows.filter(~is_name_row).selectExpr(
            "table_name",
            "coalesce(creature_id, id) AS creature_id",
            "coalesce(type_id, generation_id, id) AS ref_id",
        )
        new_facts = facts.distinct()
        if self.facts.batches(before=batch_id):
            new_facts = new_facts.join(
                self.facts.read(before=batch_id, scope=facts),
                facts.columns,
                "left_anti",
            )
        writes = [
            partial(self.names.append, new_names, batch_id),
            partial(self.facts.append, new_facts, batch_id),
        ]
        run_concurrently(rows.sparkSession, writes)

    def _moved_creatures(self, batch_id: int) -> DataFrame:
        affected_facts = (
            [self.facts.read_batches([batch_id])] if self.facts.has(batch_id) else []
        )
        if self.names.has(batch_id):
            key_exprs = (
                "replace(table_name, 'dim_', 'creature_') AS table_name",
                "id AS ref_id",
            )
            dim_keys = self.names.read_batches([batch_id]).selectExpr(*key_exprs)
            affected_facts.append(
                skew_join(
                    self.facts.read(before=batch_id),
                    dim_keys,
                    dim_keys.columns,
                    "left_semi",
                )
            )
        return union_all(affected_facts).select("creature_id").distinct()

    def _cells(
        self,
        sign: int,
        before: int | None = None,
        creature_ids: DataFrame | None = None,
    ) -> DataFrame:
        facts = self.facts.read(before, creature_ids)
        names = self.names.read(before)
        if creature_ids is not None:
            facts = materialize(facts)
        tables = {
            "dim_creature": _filter_by_table(facts, "dim_creature").selectExpr(
                "creature_id AS id"
            )
        }
        for dim in ("type", "generation"):
            links = _filter_by_table(facts, f"creature_{dim}").withColumnRenamed(
                "ref_id", f"{dim}_id"
            )
            tables |= {
                f"dim_{dim}": _filter_by_table(names, f"dim_{dim}"),
                f"creature_{dim}": links,
            }
        return (
            count_by_type_and_generation_sets(tables)
            .withColumn("type", F.explode("types"))
            .selectExpr(
                "type",
                "explode(generations) AS generation",
                f"{sign} * creature_count AS creature_count",
            )
        )


def _filter_by_table(df: DataFrame, table_name: str) -> DataFrame:
    return df.filter(F.col("table_name") == table_name).drop("table_name")


def _read_staged_inserts(
    spark: SparkSession, data_dir: str, *entities: str
) -> DataFrame:
    return inserts(read_input_stream(spark, data_dir, "staged_docs"), *entities).select(
        "entity", "data", *VERSION_ORDER
    )


def stream_move_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the move mart from staged move documents, starting from the stored tables.

    After every batch, ``marts/move_counts`` matches the move mart as if the batch had been loaded into storage,
    so a restaged move adds its row and its links again.
    """
    stored_tables = (
        read_input(spark, data_dir, table.name) for table in (DIM_MOVE, CREATURE_MOVE)
    )
    counts = LiveMoveCounts(resolve_output_folder(spark, output), *stored_tables)
    run_consumers(
        [
            Consumer(
                _read_staged_inserts(spark, data_dir, "move"),
                counts.update,
                counts.mart.folder,
            )
        ],
        every,
    )
    return counts.read()


def stream_stat_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the stat totals per creature name, using only each creature's latest document.

    For each name, ``marts/stat_totals`` has the number of ``creatures`` with valid stats and the sum of those stats.
    A name is deleted once no creature uses it, and late-arriving older versions of a document are ignored.
    """
    totals = LiveStatTotals(resolve_output_folder(spark, output))
    run_consumers(
        [
            Consumer(
                _read_staged_inserts(spark, data_dir, "creature"),
                totals.update,
                totals.mart.folder,
            )
        ],
        every,
    )
    return totals.mart.read()


def stream_type_generation_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the zero-filled type-by-generation mart from documents arriving in any order.

    ``marts/type_generation_counts`` counts distinct creatures using staged documents only. A creature is counted
    once it, its links and the referenced type and generation have all arrived, regardless of the delay between them.
    """
    counts = LiveTypeGenerationCounts(resolve_output_folder(spark, output))
    documents = _read_staged_inserts(
        spark, data_dir, *(table.entity for table in counts.SOURCES)
    )
    run_consumers([Consumer(documents, counts.update, counts.mart.folder)], every)
    return counts.read()
