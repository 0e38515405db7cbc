"""Profiles, ranks and distributions of creatures' current stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.joins import skew_join
from bestiary.operators.ordering import with_ordered_columns
from bestiary.operators.ranking import top_per_group
from bestiary.plans.storage.current import (
    get_current_stat_arrays,
    get_current_stat_totals,
    deduplicate_links,
    resolve_link_names,
    collect_sets_per_creature,
    explode_stat_arrays,
)
from bestiary.sources.inputs import StoredTables, read_input
from bestiary.sources.scratch import materialize_and_measure, resolve_output_folder
from bestiary.sources.tables import SnapshotTable

# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def _max_cardinality_sql(column: str) -> str:
    """Build SQL for an upper bound on the cardinality of an integer column."""
    return f"coalesce(bigint(max({column})) - min({column}) + 1, 0)"


def creature_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ``creature_profiles`` table: each creature's name, types, generations, move count and stat total.

    Types and generations are sorted arrays of names from fixed vocabularies. Every link table is aggregated
    to one row per creature before the join, so duplicate links cause no fan-out.
    """
    tables = StoredTables(spark, data_dir)
    linked_names = collect_sets_per_creature(
        resolve_link_names(tables, "type"), resolve_link_names(tables, "generation")
    )
    move_counts = (
        tables["creature_move"]
        .groupBy("creature_id")
        .agg(F.count_distinct("move_id").alias("move_count"))
    )
    profiles = (
        tables["dim_creature"]
        .groupBy(F.col("id").alias("creature_id"))
        .agg(F.min("name").alias("name"))
    )
    for attributes in (
        linked_names,
        move_counts,
        get_current_stat_totals(tables["creature_stat"]),
    ):
        profiles = profiles.join(attributes, "creature_id", "left")
    return SnapshotTable(
        resolve_output_folder(spark, output) / "creature_profiles"
    ).publish(
        profiles.selectExpr(
            "creature_id",
            "name",
            "coalesce(types, array()) AS types",
            "coalesce(generations, array()) AS generations",
            "coalesce(move_count, 0) AS move_count",
            "stat_total",
        )
    )


def strongest_per_type_generation(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top creatures by current stat total for each type and generation.

    Each group has up to ``places`` rows, ranked in ``place``, with ties broken by ascending creature id.
    """
    tables = StoredTables(spark, data_dir)
    creature_totals = (
        get_current_stat_totals(tables["creature_stat"])
        .join(deduplicate_links(tables["creature_generation"]), "creature_id")
        .join(deduplicate_links(tables["creature_type"]), "creature_id")
    )
    top_creatures = top_per_group(
        creature_totals,
        ["type_id", "generation_id"],
        [F.desc("stat_total"), "creature_id"],
        places,
    )
    return top_creatures.select(
        "type_id", "generation_id", "place", "creature_id", "stat_total"
    )


def stat_total_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every creature by its stat total, with its percentile and the gap to the next higher total.

    Tied creatures share a rank and leave a gap after it, as in SQL ``RANK``. All three metrics are equal for
    tied creatures, so only the histogram of totals needs sorting.
    """
    totals, metrics = materialize_and_measure(
        get_current_stat_totals(read_input(spark, data_dir, "creature_stat")),
        creatures="count(*)",
        span=_max_cardinality_sql("stat_total"),
    )
    histogram = with_ordered_columns(
        totals.groupBy("stat_total").agg(F.count("*").alias("tied")),
        [],
        ["stat_total"],
        following={"stronger_total": "stat_total"},
        running={"at_or_below": "tied"},
        group_rows=metrics["span"],
    )
    return skew_join(totals, histogram, ["stat_total"]).selectExpr(
        "creature_id",
        "stat_total",
        f"{metrics['creatures']} - at_or_below + 1 AS stat_rank",
        f"try_divide(at_or_below, {metrics['creatures']}) AS share_at_or_below",
        "stronger_total - stat_total AS gap_to_stronger",
    )


def stat_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every stat, by creature type.

    The result has the count, minimum, maximum, mean, median and sample standard deviation.
    All are derived from a histogram, so a common type costs no more than a rare one.
    """
    tables = StoredTables(spark, data_dir)
    group_keys = ["type_id", "stat_id"]
    stat_arrays = get_current_stat_arrays(tables["creature_stat"])
    type_links = deduplicate_links(tables["creature_type"])
    stat_values = explode_stat_arrays(
        skew_join(stat_arrays, type_links, ["creature_id"])
    )
    value_counts, metrics = materialize_and_measure(
        stat_values.groupBy(*group_keys, "base_stat").agg(F.count("*").alias("n")),
        span=_max_cardinality_sql("base_stat"),
    )
    cumulative_counts = with_ordered_columns(
        value_counts,
        group_keys,
        ["base_stat"],
        running={"up_to": "n"},
        group_rows=metrics["span"],
    )
    mean_sql = "double(sum(CAST(base_stat AS decimal(10, 0)) * n)) / sum(n) AS mean"
    histogram = skew_join(
        cumulative_counts,
        value_counts.groupBy(*group_keys).agg(
            F.sum("n").alias("total"), F.expr(mean_sql)
        ),
        group_keys,
    )
    lower_median_sql = "min(base_stat) FILTER (WHERE 2 * up_to >= total)"
    upper_median_sql = "min(base_stat) FILTER (WHERE 2 * up_to > total)"
    return histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("creatures"),
        F.min("base_stat").alias("min_value"),
        F.max("base_stat").alias("max_value"),
        F.max("mean").alias("mean_value"),
        F.expr(f"{lower_median_sql} / 2 + {upper_median_sql} / 2 AS median_value"),
        F.expr(
            "sqrt(try_divide(sum(n * pow(base_stat - mean, 2)), sum(n) - 1)) AS stddev_value"
        ),
    )


def approx_stat_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the stat totals in each generation, using mergeable sketches.

    ``p50``, ``p90`` and ``p99`` are observed totals, with a rank error of at most 0.05 percent of the
    generation's ``creatures`` count, which is exact.
    """
    tables = StoredTables(spark, data_dir)
    quantiles = F.percentile_approx("stat_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_current_stat_totals(tables["creature_stat"])
        .join(deduplicate_links(tables["creature_generation"]), "creature_id")
        .groupBy("generation_id")
        .agg(F.count("*").alias("creatures"), quantiles.alias("q"))
        .selectExpr(
            "generation_id", "creatures", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
