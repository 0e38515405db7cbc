"""The four marts as Spark SQL over the ``storage`` schema, since a catalog stores view definitions as text.

The query plans mirror those in :mod:`bestiary.plans.marts.views`: links are aggregated before any join, and
unpartitioned windows run only over distinct amounts.
"""

from __future__ import annotations


def _per_name(
    dimension: str, link_table: str, measure: str, join_type: str = "JOIN"
) -> str:
    """Build the ``amounts`` CTE: ``measure`` over ``link_table`` per id, summed over each name's dimension rows."""
    return f"""
        WITH amounts AS (
            SELECT name, coalesce(sum(amount * copies), 0) AS amount
            FROM (SELECT id, name, count(*) AS copies FROM storage.dim_{dimension} GROUP BY id, name)
            {join_type} (SELECT {dimension}_id AS id, {measure} AS amount FROM storage.{link_table} GROUP BY {dimension}_id) USING (id)
            GROUP BY name)"""


def _with_gaps_sql(amounts_cte: str, name_alias: str) -> str:
    return f"""{amounts_cte},
        levels AS (
            SELECT amount, min(name) AS first_name, max(name) AS last_name,
                   lag(amount) OVER (ORDER BY amount) AS below, lead(amount) OVER (ORDER BY amount) AS above
            FROM amounts GROUP BY amount)
        SELECT name AS {name_alias}, amount AS creature_count,
               if(name = first_name, amount - below, 0) AS difference_with_previous,
               if(name = last_name, above - amount, 0) AS difference_with_next
        FROM amounts JOIN levels USING (amount)"""


def _named_links(dimension: str) -> str:
    return f"""(
        SELECT creature_id, name AS {dimension}, sum(copies) AS {dimension}_copies
        FROM storage.creature_{dimension}
        JOIN (SELECT id AS {dimension}_id, name, count(*) AS copies FROM storage.dim_{dimension} GROUP BY ALL) USING ({dimension}_id)
        GROUP BY ALL)"""


_STAT_TOTALS = f"""{_per_name("creature", "creature_stat", "sum(base_stat)")},
    levels AS (
        SELECT amount, sum(count(*)) OVER (ORDER BY amount DESC) - count(*) AS stronger FROM amounts GROUP BY amount)
    SELECT name, amount AS stat_sum, stronger + row_number() OVER (PARTITION BY amount ORDER BY name) AS position
    FROM amounts JOIN levels USING (amount)
    ORDER BY position"""

_TYPE_GENERATION_COUNTS = f"""
    WITH cells AS (
        SELECT type, generation, copies * type_copies * generation_copies AS chains
        FROM (SELECT id AS creature_id, count(*) AS copies FROM storage.dim_creature GROUP BY id)
        JOIN {_named_links("type")} USING (creature_id)
        JOIN {_named_links("generation")} USING (creature_id)
        UNION ALL
        SELECT name, explode((SELECT collect_set(name) FROM storage.dim_generation)), 0 FROM storage.dim_type)
    SELECT type, generation, sum(chains) AS creature_count,
           bigint(row_number() OVER (ORDER BY type, generation)) AS position
    FROM cells GROUP BY type, generation
    ORDER BY position"""

CATALOG_VIEWS = {
    "question_a": _with_gaps_sql(
        _per_name("type", "creature_type", "count(*)", "LEFT JOIN"), "name"
    ),
    "question_b": _with_gaps_sql(
        _per_name("move", "creature_move", "count(*)"), "move_name"
    ),
    "question_c": _STAT_TOTALS,
    "question_d": _TYPE_GENERATION_COUNTS,
}
