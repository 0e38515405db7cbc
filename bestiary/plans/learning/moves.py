"""Move recommendations based on what a creature's peers learn.

A creature has three kinds of peer group: all creatures, one group for each of its types, and its kin group
(creatures with the same rarest shared move). A move's score is the highest fraction of members that learn it in
any of these groups. Each link is counted in only a few groups, which avoids pairwise comparison of creatures or moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators import ordering
from bestiary.operators.frames import (
    repartition_small_scan,
    union_all,
    with_opaque_column,
)
from bestiary.operators.joins import skew_join
from bestiary.operators.ranking import top_per_group
from bestiary.plans.storage.current import deduplicate_links
from bestiary.session import limit_task_size
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, materialize_and_measure

# Links held out for evaluation: those whose two ids differ by a multiple of 10.
HOLDOUT_LINK_CONDITION = "pmod(creature_id, 10) = pmod(move_id, 10)"

# Pseudo-count added to each group's member count, which shrinks the scores of small groups.
SMOOTHING = 1

# Group rankings are split into pages of this many moves, so a skewed creature joins only the pages it needs.
MOVES_PER_PAGE = 24

_GROUP_KEY = ["kind", "group_id"]
_ALL, _TYPE, _KIN = range(3)

# The peer groups determined by a creature's types alone: one per type, plus the global group.
_TYPE_GROUPS = f"""array_append(
    transform(types, id -> struct({_TYPE} AS kind, id AS group_id)), struct({_ALL} AS kind, 0L AS group_id))"""


def recommend(links: DataFrame, type_links: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring moves that each creature doesn't learn yet. ``links`` must be distinct.

    The result is exact: for a creature with n moves, the best candidates are in the top n + ``top_k`` of its groups.
    These rankings are merged within the creature's row, so its candidates are never shuffled. Links and candidates
    stay as separate rows only for skewed creatures, which have too many moves for one task.
    """
    links = materialize(links)
    learner_counts, metrics = materialize_and_measure(
        _count_learners(links), moves="count(*)"
    )
    creatures = materialize(
        _summarize_creatures(links, learner_counts, type_links)
    ).withColumn("depth", F.array_size("moves") + top_k)
    memberships = _explode_peer_groups(creatures)
    skewed_memberships = materialize(
        memberships.filter("moves IS NULL").select("creature_id", "links", *_GROUP_KEY)
    )
    large_groups = materialize(
        _aggregate_per_group(memberships, F.sum("links").alias("links")).filter(
            _exceeds_window_limit("links")
        )
    )

    exploded_moves = skew_join(
        memberships, large_groups, _GROUP_KEY, "left_semi"
    ).selectExpr(*_GROUP_KEY, "explode(moves) AS move_id")
    group_moves = union_all(
        [exploded_moves, skew_join(links, skewed_memberships, ["creature_id"])]
    )
    ranked_moves = _rank_large_groups(group_moves, large_groups, metrics["moves"])
    large_rankings = (
        ranked_moves.filter("rank <= depth")
        .groupBy(*_GROUP_KEY)
        .agg(F.expr("sort_array(collect_list(entry)) AS ranking"))
    )
    rankings = materialize(
        union_all(
            [
                large_rankings,
                _rank_small_groups(
                    skew_join(memberships, large_groups, _GROUP_KEY, "left_anti")
                ),
            ]
        )
    )
    regular_top_moves = _top_moves_from_arrays(
        creatures.filter("moves IS NOT NULL"), rankings, top_k
    )
    return union_all(
        [
            regular_top_moves,
            _top_moves_from_rows(skewed_memberships, links, ranked_moves, top_k),
        ]
    )


def _exceeds_window_limit(count_col: str) -> Column:
    return F.col(count_col) > ordering.WINDOW_ROWS


def _count_learners(links: DataFrame, *group_cols: str) -> DataFrame:
    return links.groupBy(*group_cols, "move_id").agg(F.count("*").alias("learners"))


def _summarize_creatures(
    links: DataFrame, learner_counts: DataFrame, type_links: DataFrame
) -> DataFrame:
    """Return each creature's ``links`` count, ``types``, ``rarest`` shared move and ``moves`` (null if skewed)."""
    skewed_creatures = materialize(
        links.groupBy("creature_id").count().filter(_exceeds_window_limit("count"))
    )

    def select_links(how: str) -> DataFrame:
        move_rows, type_rows = (
            skew_join(df, skewed_creatures, ["creature_id"], how)
            for df in (links, type_links)
        )
        return union_all([skew_join(move_rows, learner_counts, ["move_id"]), type_rows])

    aggregates = [
        F.count("move_id").alias("links"),
        F.expr("sort_array(collect_list(type_id)) AS types"),
        F.expr(
            "min(if(learners > 1, struct(learners, move_id), NULL)).move_id AS rarest"
        ),
    ]
    # A creature's links are spread across partitions, so partial aggregation before the shuffle would not help.
    regular_creatures = (
        select_links("left_anti").repartition("creature_id").groupBy("creature_id")
    )
    regular_creatures = regular_creatures.agg(
        *aggregates, F.collect_list("move_id").alias("moves")
    )
    return union_all(
        [
            regular_creatures,
            select_links("left_semi").groupBy("creature_id").agg(*aggregates),
        ]
    ).filter("links > 0")


def _explode_peer_groups(creatures: DataFrame) -> DataFrame:
    """Return one row per creature and peer group."""
    groups_sql = f"inline(array_append({_TYPE_GROUPS}, struct({_KIN} AS kind, rarest AS group_id)))"
    return creatures.selectExpr("* EXCEPT (types, rarest)", groups_sql).filter(
        "group_id IS NOT NULL"
    )


def _aggregate_per_group(memberships: DataFrame, aggregate: Column) -> DataFrame:
    """Compute each group's ``members`` count, the maximum ranking ``depth`` they need, and the given ``aggregate``."""
    return memberships.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("members"), F.max("depth").alias("depth"), aggregate
    )


def _entry(learner_count_sql: str, move_id_sql: str) -> str:
    """Build the SQL for a ranking entry. The score is negated so that the best entry sorts first."""
    return f"struct(-({learner_count_sql}) / (members + {SMOOTHING}) AS minus_score, {move_id_sql} AS move_id)"


def _rank_large_groups(
    group_moves: DataFrame, groups: DataFrame, num_moves: int
) -> DataFrame:
    """Compute each move's ``rank`` and ``entry`` per large group. ``num_moves`` bounds the size of any ranking."""
    counts = materialize(_count_learners(group_moves, *_GROUP_KEY))
    order_by = [F.desc("learners"), "move_id"]
    ranked_moves = ordering.with_ordered_columns(
        counts, _GROUP_KEY, order_by, running={"rank": "1"}, group_rows=num_moves
    )
    return skew_join(ranked_moves, groups, _GROUP_KEY).withColumn(
        "entry", F.expr(_entry("learners", "move_id"))
    )


def _rank_small_groups(memberships: DataFrame) -> DataFrame:
    """Compute each small group's ``ranking``, counting learners by run-length encoding its sorted move ids."""
    group_moves = _aggregate_per_group(
        memberships.repartition(*_GROUP_KEY),
        F.expr("sort_array(flatten(collect_list(moves))) AS pool"),
    )
    run_ends_sql = "filter(sequence(1, size(pool)), stop -> NOT pool[stop - 1] <=> get(pool, stop))"
    entries_sql = f"transform(ends, (stop, run) -> {_entry('stop - nvl(get(ends, run - 1), 0)', 'pool[stop - 1]')})"
    ranking_sql = f"slice(sort_array({entries_sql}), 1, depth) AS ranking"
    return with_opaque_column(group_moves, "ends", run_ends_sql).selectExpr(
        *_GROUP_KEY, ranking_sql
    )


def _merge_rankings_by_types(creatures: DataFrame, rankings: DataFrame) -> DataFrame:
    """Merge the per-type rankings and the global ranking into ``by_types`` for each distinct set of ``types``."""
    required_groups = (
        creatures.groupBy("types")
        .agg(F.max("depth").alias("depth"))
        .selectExpr("*", f"inline({_TYPE_GROUPS})")
    )
    return (
        skew_join(required_groups, rankings.filter(f"kind <> {_KIN}"), _GROUP_KEY)
        .selectExpr("types", "inline(slice(ranking, 1, depth))")
        .groupBy("types", "move_id")
        .agg(F.min("minus_score").alias("minus_score"))
        .groupBy("types")
        .agg(
            F.expr("sort_array(collect_list(struct(minus_score, move_id))) AS by_types")
        )
    )


def _top_moves_from_arrays(
    creatures: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    kin_rankings = rankings.filter(f"kind = {_KIN}").selectExpr(
        "group_id AS rarest", "ranking AS by_kin"
    )
    df = skew_join(creatures, kin_rankings, ["rarest"], "left").withColumn(
        "by_kin", F.slice("by_kin", 1, "depth")
    )
    df = skew_join(
        df, materialize(_merge_rankings_by_types(creatures, rankings)), ["types"]
    )
    df = with_opaque_column(
        df,
        "ranking",
        "sort_array(concat(slice(by_types, 1, depth), nvl(by_kin, array())))",
    )
    df = with_opaque_column(df, "candidates", "ranking.move_id")
    # A move in both rankings is deduplicated to its first occurrence, which has the higher score.
    top_moves = df.selectExpr(
        "*",
        f"posexplode(slice(array_except(candidates, moves), 1, {top_k})) AS (index, move_id)",
    )
    score_sql = "-ranking[array_position(candidates, move_id) - 1].minus_score AS score"
    return top_moves.selectExpr(
        "creature_id", "index + 1 AS place", "move_id", score_sql
    )


def _top_moves_from_rows(
    memberships: DataFrame, links: DataFrame, ranked_moves: DataFrame, top_k: int
) -> DataFrame:
    last_page_sql = f"(links + {top_k - 1}) DIV {MOVES_PER_PAGE}"
    required_pages = repartition_small_scan(memberships).selectExpr(
        "*", f"explode(sequence(0L, {last_page_sql})) AS page"
    )
    pages = ranked_moves.selectExpr(
        *_GROUP_KEY,
        f"(rank - 1) DIV {MOVES_PER_PAGE} AS page",
        "move_id",
        "-entry.minus_score AS score",
    )
    candidates = skew_join(materialize(required_pages), pages, [*_GROUP_KEY, "page"])
    unlearned_moves = (
        union_all(
            [candidates, skew_join(links, memberships, ["creature_id"], "left_semi")]
        )
        .groupBy("creature_id", "move_id")
        .agg(F.max("score").alias("score"), F.expr("any(score IS NULL) AS is_learned"))
        .filter("NOT is_learned")
    )
    top_moves = top_per_group(
        unlearned_moves, ["creature_id"], [F.desc("score"), "move_id"], top_k
    )
    return top_moves.select("creature_id", "place", "move_id", "score")


def suggest_moves(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Recommend additional moves that each creature is likely to learn, to detect links that a crawl missed.

    A tenth of the links are held out from the model, so a run can be evaluated by its recall on them.
    Each creature with a training link gets its top ``places`` moves, ranked by descending ``score``.
    """
    links = read_input(spark, data_dir, "creature_move")
    training_links = deduplicate_links(links.filter(f"NOT ({HOLDOUT_LINK_CONDITION})"))
    with limit_task_size(spark, links.count()):
        return recommend(
            training_links,
            deduplicate_links(read_input(spark, data_dir, "creature_type")),
            places,
        )
