"""Reference queries for the analysis jobs, written in DuckDB SQL over the input tables."""

from __future__ import annotations

from bestiary.plans.sql_fragments import CURRENT_STATS, DISTINCT_LINKS, statement

CREATURE_PROFILES = statement(
    CURRENT_STATS,
    """SELECT c.id AS creature_id, c.name,
              (SELECT coalesce(list(DISTINCT t.name ORDER BY t.name), []) FROM creature_type l
               JOIN dim_type t ON t.id = type_id WHERE l.creature_id = c.id) AS types,
              (SELECT coalesce(list(DISTINCT g.name ORDER BY g.name), []) FROM creature_generation l
               JOIN dim_generation g ON g.id = generation_id WHERE l.creature_id = c.id) AS generations,
              (SELECT count(DISTINCT move_id) FROM creature_move l WHERE l.creature_id = c.id) AS move_count,
              (SELECT stat_total FROM totals l WHERE l.creature_id = c.id) AS stat_total
       FROM (SELECT id, min(name) AS name FROM dim_creature GROUP BY ALL) c""",
)

STRONGEST_PER_TYPE_GENERATION = statement(
    CURRENT_STATS,
    DISTINCT_LINKS,
    """SELECT type_id, generation_id, CAST(row_number() OVER (
                  PARTITION BY type_id, generation_id ORDER BY stat_total DESC, creature_id) AS INTEGER) AS place,
              creature_id, stat_total
       FROM totals JOIN has_type USING (creature_id) JOIN has_generation USING (creature_id) QUALIFY place <= 3""",
)

STAT_TOTAL_RANKS = statement(
    CURRENT_STATS,
    """SELECT *, rank() OVER (ORDER BY stat_total DESC) AS stat_rank,
              cume_dist() OVER (ORDER BY stat_total) AS share_at_or_below,
              min(stat_total) OVER (ORDER BY stat_total RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                  - stat_total AS gap_to_stronger
       FROM totals""",
)

STAT_SUMMARY_BY_TYPE = statement(
    CURRENT_STATS,
    DISTINCT_LINKS,
    """SELECT type_id, stat_id, count(*) AS creatures, min(base_stat) AS min_value, max(base_stat) AS max_value,
              avg(base_stat) AS mean_value, median(CAST(base_stat AS DOUBLE)) AS median_value,
              stddev_samp(base_stat) AS stddev_value
       FROM current_stats JOIN has_type USING (creature_id) GROUP BY ALL""",
)

TYPICAL_MOVES_BY_TYPE = statement(
    DISTINCT_LINKS,
    """facts AS (SELECT * FROM learns JOIN has_type USING (creature_id)),
    pairs AS (SELECT type_id, move_id, count(*) AS shared FROM facts GROUP BY ALL HAVING shared >= 10),
    per_type AS (SELECT type_id, count(DISTINCT creature_id) AS members FROM facts GROUP BY ALL),
    per_move AS (SELECT move_id, count(DISTINCT creature_id) AS learners FROM facts GROUP BY ALL)""",
    """SELECT type_id, CAST(row_number() OVER (
                  PARTITION BY type_id ORDER BY shared / learners DESC, shared DESC, move_id) AS INTEGER) AS place,
              move_id, shared, shared * (SELECT count(DISTINCT creature_id) FROM facts) / (members * learners) AS lift
       FROM pairs JOIN per_type USING (type_id) JOIN per_move USING (move_id) QUALIFY place <= 10""",
)

MOVE_PAIR_COUNTS = statement(
    DISTINCT_LINKS,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY move_id) AS learners FROM learns)",
    """SELECT a.move_id AS move_a, b.move_id AS move_b, count(*) AS shared,
              count(*) / (a.learners + b.learners - count(*)) AS jaccard
       FROM sized a JOIN sized b ON a.creature_id = b.creature_id AND a.move_id < b.move_id
       GROUP BY a.move_id, b.move_id, a.learners, b.learners HAVING count(*) >= 10""",
)

# Similar sets share at least four moves, so at least one shared move is outside each set's three most frequent.
SIMILAR_MOVE_SETS = statement(
    DISTINCT_LINKS,
    """ranked AS (
        SELECT creature_id, move_id FROM (SELECT *, count(*) OVER (PARTITION BY move_id) AS learners FROM learns)
        QUALIFY row_number() OVER (PARTITION BY creature_id ORDER BY learners DESC, move_id) > 3),
    owned AS (SELECT creature_id, list(move_id) AS moves FROM learns GROUP BY ALL HAVING count(*) >= 5),
    compared AS (
        SELECT creature_a, creature_b, len(list_intersect(x.moves, y.moves)) AS shared,
               len(x.moves) + len(y.moves) - shared AS either
        FROM (SELECT DISTINCT a.creature_id AS creature_a, b.creature_id AS creature_b
              FROM ranked a JOIN ranked b ON a.move_id = b.move_id AND a.creature_id < b.creature_id)
        JOIN owned x ON x.creature_id = creature_a JOIN owned y ON y.creature_id = creature_b)""",
    "SELECT creature_a, creature_b, shared / either AS similarity FROM compared WHERE 5 * shared >= 4 * either",
)

RARE_MOVE_FAMILIES = statement(
    DISTINCT_LINKS,
    """rare AS (SELECT * FROM learns QUALIFY count(*) OVER (PARTITION BY move_id) <= 10),
    related AS (SELECT DISTINCT a.creature_id AS a, b.creature_id AS b FROM rare a JOIN rare b USING (move_id)),
    reach AS (
        SELECT * FROM (SELECT a AS creature_id, a AS origin FROM related GROUP BY a HAVING a = min(b))
        UNION SELECT b, origin FROM reach JOIN related ON a = creature_id)""",
    """SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
       FROM (SELECT creature_id, min(origin) AS family_id FROM reach GROUP BY ALL)""",
    recursive=True,
)

MOVE_CENTRALITY = statement(
    DISTINCT_LINKS,
    """arcs AS (
        SELECT 'creature' AS kind, creature_id AS id, 'move' AS to_kind, move_id AS to_id FROM learns
        UNION ALL SELECT 'move', move_id, 'creature', creature_id FROM learns),
    nodes AS (SELECT kind, id, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY kind, id),
    scores AS (
        SELECT 0 AS step, kind, id, degree, n, 1 / n AS score FROM nodes
        UNION ALL
        SELECT step + 1, to_kind, to_id, count(*), n, CAST(0.15 AS DOUBLE) / n + 0.85 * sum(score / degree)
        FROM scores JOIN arcs USING (kind, id) WHERE step < 10 GROUP BY step, to_kind, to_id, n)""",
    "SELECT id AS move_id, degree AS learners, score FROM scores WHERE step = 10 AND kind = 'move'",
    recursive=True,
)

# Exact baselines for validating the approximate jobs.
EXACT_MOVE_VARIETY = statement(
    DISTINCT_LINKS,
    """SELECT type_id, generation_id, count(DISTINCT creature_id) AS creatures, count(DISTINCT move_id) AS moves
       FROM learns JOIN has_type USING (creature_id) JOIN has_generation USING (creature_id) GROUP BY ALL""",
)

STAT_TOTALS_BY_GENERATION = statement(
    CURRENT_STATS,
    DISTINCT_LINKS,
    "SELECT generation_id, list(stat_total) AS totals FROM totals JOIN has_generation USING (creature_id) GROUP BY ALL",
)

LINKS_PER_MOVE = "SELECT move_id, count(*) AS links FROM creature_move GROUP BY ALL"
