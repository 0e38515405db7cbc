"""Current-state queries over the link tables that handle duplicates from repeated loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.frames import union_all
from bestiary.operators.joins import skew_join

Tables = Mapping[str, DataFrame]

# Number of consecutive stat ids packed into one row; must be a power of two. A creature's stats are loaded
# together, so partial aggregation can usually reduce them to a single row before the shuffle.
STATS_PER_ARRAY = 8


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Drop a link table's surrogate key and remove the duplicates left by reloads."""
    return links.drop("id").distinct()


def resolve_link_names(tables: Tables, entity: str) -> DataFrame:
    """Join ``type`` or ``generation`` links to their dimension table, returning ``creature_id`` and the name."""
    names = (
        tables[f"dim_{entity}"]
        .selectExpr(f"id AS {entity}_id", f"name AS {entity}")
        .distinct()
    )
    return skew_join(tables[f"creature_{entity}"], names, [f"{entity}_id"]).select(
        "creature_id", entity
    )


def collect_sets_per_creature(*link_dfs: DataFrame) -> DataFrame:
    """Group ``link_dfs`` by ``creature_id`` and collect each remaining column into a sorted set, in one shuffle.

    Use only for types and generations, whose fixed, low cardinality keeps the sets small.
    """
    links = union_all(link_dfs)
    columns = (column for column in links.columns if column != "creature_id")
    return links.groupBy("creature_id").agg(
        *(F.expr(f"sort_array(collect_set({name})) AS {name}s") for name in columns)
    )


def get_current_stat_arrays(creature_stat: DataFrame) -> DataFrame:
    """Return each creature's current stats as ``values`` arrays, indexed by offset from ``first_stat_id``.

    A stat's current value comes from its most recently loaded row. Missing stats are null.
    """
    slot_exprs = (
        f"max_by(base_stat, if(pmod(stat_id, {STATS_PER_ARRAY}) = {slot}, id, NULL))"
        for slot in range(STATS_PER_ARRAY)
    )
    grouped = creature_stat.groupBy(
        "creature_id", F.expr(f"stat_id & {-STATS_PER_ARRAY} AS first_stat_id")
    )
    return grouped.agg(F.expr(f"array({', '.join(slot_exprs)}) AS values"))


def explode_stat_arrays(stat_arrays: DataFrame) -> DataFrame:
    """Explode stat arrays into one ``stat_id`` and ``base_stat`` row per non-null value, keeping other columns."""
    exploded = stat_arrays.selectExpr(
        "*", "posexplode(values) AS (slot, base_stat)"
    ).filter("base_stat IS NOT NULL")
    return exploded.selectExpr(
        "* EXCEPT (first_stat_id, values, slot)", "first_stat_id + slot AS stat_id"
    )


def get_current_stat_totals(creature_stat: DataFrame) -> DataFrame:
    """Sum each creature's current stats into ``stat_total``, counting reloaded stats only once."""
    array_sum_expr = " + ".join(
        f"coalesce(values[{slot}], 0L)" for slot in range(STATS_PER_ARRAY)
    )
    return (
        get_current_stat_arrays(creature_stat)
        .groupBy("creature_id")
        .agg(F.expr(f"sum({array_sum_expr}) AS stat_total"))
    )
