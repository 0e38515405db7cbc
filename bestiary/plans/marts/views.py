"""The four data marts built on the storage tables.

The marts do not clean or deduplicate their input. They group by exact name, so ids that share a name are merged,
and they count matching rows, including duplicates. Ties are broken by name, in code point order. Links are
pre-aggregated by id before any join, so a popular move is never shuffled as more than one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.operators.frames import union_all
from bestiary.operators.gaps import with_adjacent_differences
from bestiary.operators.grid import zero_fill_grid
from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_row_number
from bestiary.plans.storage.current import Tables
from bestiary.sources.inputs import StoredTables


class Marts:
    """Mart aggregates over the storage ``tables``, optionally partitioned into warehouses by the ``within`` columns."""

    def __init__(self, tables: Tables, within: Sequence[str] = ()):
        self.tables = tables
        self.within = list(within)

    @cached_property
    def type_counts(self) -> DataFrame:
        """The ``creature_count`` per type ``name``, including types with no creatures."""
        return self._per_name(
            "type", "creature_type", "count(*)", "creature_count", how="left"
        )

    @cached_property
    def move_counts(self) -> DataFrame:
        """The ``creature_count`` per move ``name``, excluding moves that no creature learns."""
        return self._per_name("move", "creature_move", "count(*)", "creature_count")

    @cached_property
    def stat_totals(self) -> DataFrame:
        """The ``stat_sum`` per creature ``name``, excluding creatures with no stats."""
        return self._per_name("creature", "creature_stat", "sum(base_stat)", "stat_sum")

    @cached_property
    def type_generation_counts(self) -> DataFrame:
        """The ``creature_count`` per ``type`` and ``generation``, including empty combinations.

        The count equals the row count of the five-table join, but is computed by multiplying each table's duplicate
        counts. This avoids join fan-out: a creature loaded many times is still one row per type and generation.
        """
        creature_keys = [*self.within, "creature_id"]
        joined_df = (
            self._entities("creature")
            .groupBy(*creature_keys)
            .count()
            .join(self._named_links("generation"), creature_keys)
            .join(self._named_links("type"), creature_keys)
            .selectExpr(
                "*", "count * type_copies * generation_copies AS creature_count"
            )
        )
        dimensions = (
            self._entities(entity).select(*self.within, entity)
            for entity in ("type", "generation")
        )
        return zero_fill_grid(joined_df, *dimensions, "creature_count", self.within)

    def by_letter(self) -> dict[str, DataFrame]:
        """Return marts a to d in a common schema: ``mart``, ``name``, ``generation`` (empty outside d), ``amount``."""
        projections = {
            "a": (
                self.type_counts,
                "name",
                "'' AS generation",
                "creature_count AS amount",
            ),
            "b": (
                self.move_counts,
                "name",
                "'' AS generation",
                "creature_count AS amount",
            ),
            "c": (self.stat_totals, "name", "'' AS generation", "stat_sum AS amount"),
            "d": (
                self.type_generation_counts,
                "type AS name",
                "generation",
                "creature_count AS amount",
            ),
        }
        return {
            letter: df.selectExpr(*self.within, f"'{letter}' AS mart", *columns)
            for letter, (df, *columns) in projections.items()
        }

    def all_rows(self) -> DataFrame:
        """Union all four marts, adding the differences between adjacent rows for a and b."""
        marts = self.by_letter()
        diffs_df = with_adjacent_differences(
            marts["a"].unionByName(marts["b"]), "amount", "name", [*self.within, "mart"]
        )
        return union_all([diffs_df, marts["c"], marts["d"]])

    def create_view(self, name: str) -> DataFrame:
        """Register one of the :data:`VIEWS` as a temp view. Run ``REFRESH TABLE`` to pick up later loads."""
        view = VIEWS[name](self)
        view.createOrReplaceTempView(name)
        return view

    def _entities(self, entity: str) -> DataFrame:
        return self.tables[f"dim_{entity}"].selectExpr(
            *self.within, f"id AS {entity}_id", f"name AS {entity}"
        )

    def _per_name(
        self,
        entity: str,
        link_table: str,
        agg_expr: str,
        output_col: str,
        how: str = "inner",
    ) -> DataFrame:
        """Aggregate ``link_table`` by id with ``agg_expr``, then sum over the dimension rows of each name."""
        join_keys = [*self.within, f"{entity}_id"]
        per_id_df = (
            self.tables[link_table]
            .groupBy(*join_keys)
            .agg(F.expr(f"{agg_expr} AS {output_col}"))
        )
        # After pre-aggregation, neither side has a skewed key, and the join can reuse the links' partitioning.
        joined_df = (
            self._entities(entity)
            .groupBy(*join_keys, entity)
            .count()
            .join(per_id_df, join_keys, how)
        )
        grouped_by_name = joined_df.groupBy(*self.within, F.col(entity).alias("name"))
        return grouped_by_name.agg(
            F.expr(f"coalesce(sum({output_col} * count), 0) AS {output_col}")
        )

    def _named_links(self, entity: str) -> DataFrame:
        keys = [*self.within, f"{entity}_id"]
        links_df = skew_join(
            self.tables[f"creature_{entity}"],
            self._entities(entity).groupBy(*keys, entity).count(),
            keys,
        )
        return links_df.groupBy(*self.within, "creature_id", entity).agg(
            F.sum("count").alias(f"{entity}_copies")
        )


def build_move_mart(counts_df: DataFrame) -> DataFrame:
    """Build the move mart from the ``creature_count`` per move ``name``."""
    return with_adjacent_differences(
        counts_df.withColumnRenamed("name", "move_name"), "creature_count", "move_name"
    )


VIEWS: dict[str, Callable[[Marts], DataFrame]] = {
    "mart_type_counts": lambda marts: with_adjacent_differences(
        marts.type_counts, "creature_count", "name"
    ),
    "mart_move_counts": lambda marts: build_move_mart(marts.move_counts),
    "mart_stat_totals": lambda marts: marts.stat_totals.orderBy(
        F.desc("stat_sum"), "name"
    ),
    "mart_type_generation_counts": lambda marts: marts.type_generation_counts.orderBy(
        "type", "generation"
    ),
}


def mart_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per type, with the differences from the previous and next counts in ascending order.

    Types without links have a count of 0. Orphaned links (to creatures that aren't stored) are counted.
    ``difference_with_previous`` is null in the first row, and ``difference_with_next`` is null in the last.
    """
    return Marts(StoredTables(spark, data_dir)).create_view("mart_type_counts")


def mart_move_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per move, with the differences from the previous and next counts in ascending order.

    Moves that no creature learns are excluded. Orphaned links (to creatures that aren't stored) are counted.
    """
    return Marts(StoredTables(spark, data_dir)).create_view("mart_move_counts")


def mart_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored creatures that have stats by their stat total, in descending order.

    The view is sorted. The returned DataFrame has a ``position`` column instead, so the order survives a write.
    """
    marts = Marts(StoredTables(spark, data_dir))
    marts.create_view("mart_stat_totals")
    return with_row_number(marts.stat_totals, [F.desc("stat_sum"), "name"], "position")


def mart_type_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored creatures per type and generation, with zeros for empty combinations.

    The view is sorted by type and generation, and the returned DataFrame records that order in ``position``.
    Both dimensions have a fixed set of values, so an unpartitioned window is safe here.
    """
    marts = Marts(StoredTables(spark, data_dir))
    marts.create_view("mart_type_generation_counts")
    position = F.row_number().over(Window.orderBy("type", "generation"))
    return marts.type_generation_counts.withColumn("position", position.cast("bigint"))


def mart_top_ten(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the top ``rows`` records of each of the four marts, without a global sort.

    These are the rarest types (a) and moves (b), the creatures with the highest stat totals (c) and the first
    cells of the type-by-generation grid (d).
    """
    sort_keys_by_mart: dict[str, list[Column | str]] = {
        "a": ["amount", "name"],
        "b": ["amount", "name"],
        "c": [F.desc("amount"), "name"],
        "d": ["name", "generation"],
    }
    marts = Marts(StoredTables(spark, data_dir)).by_letter()
    return union_all(
        marts[letter]
        .orderBy(*keys)
        .limit(rows)
        .withColumn("position", F.row_number().over(Window.orderBy(*keys)))
        for letter, keys in sort_keys_by_mart.items()
    ).select("mart", "position", "name", "generation", "amount")
