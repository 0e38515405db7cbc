"""Reference DuckDB SQL queries that compute the marts from the input tables."""

from __future__ import annotations

from bestiary.plans.sql_fragments import gaps_sql, statement

_CHAINS = """
    dim_type t JOIN creature_type ct ON ct.type_id = t.id JOIN dim_creature c ON c.id = ct.creature_id
    JOIN creature_generation cg ON cg.creature_id = c.id JOIN dim_generation g ON g.id = cg.generation_id"""

MART_AMOUNTS = f"""amounts AS (
    SELECT 'a' AS mart, name, '' AS generation, count(type_id) AS amount
    FROM dim_type d LEFT JOIN creature_type ON type_id = d.id GROUP BY name
    UNION ALL
    SELECT 'b', name, '', count(*) FROM dim_move d JOIN creature_move ON move_id = d.id GROUP BY name
    UNION ALL
    SELECT 'c', name, '', CAST(sum(base_stat) AS BIGINT) FROM dim_creature d JOIN creature_stat ON creature_id = d.id
    GROUP BY name
    UNION ALL
    SELECT 'd', name, generation, count(chain)
    FROM (SELECT DISTINCT t.name, g.name AS generation FROM dim_type t, dim_generation g)
    LEFT JOIN (SELECT t.name, g.name AS generation, true AS chain FROM {_CHAINS}) USING (name, generation)
    GROUP BY name, generation)"""

MART_TYPE_COUNTS = statement(
    MART_AMOUNTS,
    f"SELECT name, amount AS creature_count, {gaps_sql('amount', 'name')} FROM amounts WHERE mart = 'a'",
)

MART_MOVE_COUNTS = statement(
    MART_AMOUNTS,
    f"SELECT name AS move_name, amount AS creature_count, {gaps_sql('amount', 'name')} FROM amounts WHERE mart = 'b'",
)

MART_STAT_TOTALS = statement(
    MART_AMOUNTS,
    """SELECT name, amount AS stat_sum, row_number() OVER (ORDER BY amount DESC, name) AS position
       FROM amounts WHERE mart = 'c'""",
)

MART_TYPE_GENERATION_COUNTS = statement(
    MART_AMOUNTS,
    """SELECT name AS type, generation, amount AS creature_count,
              row_number() OVER (ORDER BY name, generation) AS position
       FROM amounts WHERE mart = 'd'""",
)

MART_TOP_TEN = statement(
    MART_AMOUNTS,
    """SELECT mart, CAST(row_number() OVER (
                  PARTITION BY mart
                  ORDER BY CASE mart WHEN 'c' THEN -amount WHEN 'd' THEN 0 ELSE amount END, name, generation
              ) AS INTEGER) AS position, name, generation, amount
       FROM amounts QUALIFY position <= 10""",
)

MOVE_COUNTS_DEDUPLICATED = """
SELECT *, mart_count - creature_count AS inflation FROM (
    SELECT name AS move_name, count(*) AS mart_count,
           count(DISTINCT creature_id) FILTER (creature_id IN (SELECT id FROM dim_creature)) AS creature_count
    FROM dim_move m JOIN creature_move ON move_id = m.id GROUP BY name)"""

TYPE_GENERATION_SUBTOTALS = statement(
    f"members AS (SELECT t.name AS type, g.name AS generation, c.id FROM {_CHAINS})",
    """SELECT 'cell' AS level, type, generation, count(DISTINCT id) AS creature_count FROM members
       GROUP BY type, generation
       UNION ALL SELECT 'type', type, NULL, count(DISTINCT id) FROM members GROUP BY type
       UNION ALL SELECT 'generation', NULL, generation, count(DISTINCT id) FROM members GROUP BY generation
       UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT id) FROM members""",
)

MOVE_GENERATION_COUNTS = """
SELECT move_name, generation, count(DISTINCT creature_id) AS creature_count
FROM (SELECT DISTINCT m.name AS move_name, g.name AS generation FROM dim_move m, dim_generation g)
LEFT JOIN (
    SELECT m.name AS move_name, g.name AS generation, creature_id
    FROM creature_move JOIN creature_generation USING (creature_id)
    JOIN dim_move m ON m.id = move_id JOIN dim_generation g ON g.id = generation_id) USING (move_name, generation)
GROUP BY ALL"""

MOVE_GAPS_BY_GENERATION = f"""
SELECT *, {gaps_sql("creature_count", "move_id", "generation_id")} FROM (
    SELECT generation_id, move_id, count(DISTINCT creature_id) AS creature_count
    FROM creature_move JOIN creature_generation USING (creature_id) GROUP BY ALL)"""

TYPE_PAIR_COUNTS = statement(
    "typed AS (SELECT creature_id, name FROM creature_type JOIN dim_type t ON t.id = type_id)",
    """SELECT type_a, type_b, count(DISTINCT creature_id) AS creature_count
       FROM (SELECT DISTINCT a.name AS type_a, b.name AS type_b FROM dim_type a JOIN dim_type b ON a.name < b.name)
       LEFT JOIN (SELECT a.name AS type_a, b.name AS type_b, creature_id FROM typed a JOIN typed b USING (creature_id))
           USING (type_a, type_b)
       GROUP BY ALL""",
)
