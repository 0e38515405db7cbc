"""DuckDB SQL equivalents of the storage jobs, run against the input tables."""

from __future__ import annotations

from bestiary.plans.sql_fragments import (
    CURRENT_STATS,
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    newest,
    statement,
)

STRICT_LOAD_BATCHES = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    """SELECT table_name, time_bucket(INTERVAL 5 MINUTES, amnd_date) AS batch_start, count(*) AS offered_rows,
              count(*) FILTER (NOT ok) AS violations, if(bool_and(ok), count(*), 0) AS loaded_rows
       FROM offered GROUP BY ALL""",
)

APPEND_LINK_KEYS = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    """SELECT (SELECT coalesce(max(id), 0) FROM creature_move) + row_number() OVER (ORDER BY change_id, position) AS id,
              change_id, position, creature_id, other_id AS move_id
       FROM loaded WHERE table_name = 'creature_move'""",
)

UPSERT_ENTITIES = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    f"""kept AS (
        SELECT entity, id, min(name) AS old_name FROM (
            SELECT 'creature' AS entity, * FROM dim_creature UNION ALL SELECT 'generation', * FROM dim_generation
            UNION ALL SELECT 'move', * FROM dim_move UNION ALL SELECT 'type', * FROM dim_type)
        GROUP BY ALL),
    fresh AS (
        SELECT entity, id, name AS new_name FROM loaded WHERE table_name LIKE 'dim%'
        {newest("entity, id", "amnd_date", "change_id")})""",
    """SELECT entity, id, coalesce(new_name, old_name) AS name,
              CASE WHEN old_name IS NULL THEN 'inserted' WHEN new_name <> old_name THEN 'updated'
                   ELSE 'unchanged' END AS action
       FROM kept FULL JOIN fresh USING (entity, id)""",
)

MERGE_CREATURE_STATS = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    CURRENT_STATS,
    f"""fresh AS (
        SELECT creature_id, other_id AS stat_id, base_stat FROM loaded WHERE table_name = 'creature_stat'
        {newest("creature_id, other_id", "amnd_date", "change_id", "position")})""",
    """SELECT creature_id, stat_id, coalesce(f.base_stat, s.base_stat) AS base_stat, s.base_stat AS old_base_stat,
              CASE WHEN s.base_stat IS NULL THEN 'inserted' WHEN f.base_stat <> s.base_stat THEN 'updated'
                   ELSE 'unchanged' END AS action
       FROM current_stats s FULL JOIN fresh f USING (creature_id, stat_id)""",
)

SYNC_CREATURE_MOVES = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    f"""restaged AS (
        SELECT id AS move_id, change_id FROM named
        WHERE entity = 'move' AND id IS NOT NULL
          AND change_id IN (SELECT change_id FROM docs WHERE json_type(doc, '$.learned_by_creature') = 'ARRAY')
        {newest("id", "amnd_date", "change_id")}),
    wanted AS (
        SELECT move_id, creature_id FROM restaged JOIN loaded USING (change_id) WHERE table_name = 'creature_move'),
    present AS (SELECT move_id, creature_id FROM creature_move JOIN restaged USING (move_id))""",
    """SELECT *, 'added' AS action FROM (FROM wanted EXCEPT FROM present)
       UNION ALL SELECT *, 'removed' FROM (FROM present EXCEPT FROM wanted)""",
)

DEDUPLICATE_CREATURE_MOVES = """
SELECT creature_id, move_id, min(id) AS id, count(*) AS copies FROM creature_move GROUP BY ALL"""

EXPORT_CREATURE_DOCUMENTS = statement(
    CURRENT_STATS,
    """nested AS (
        SELECT creature_id AS id, list({base_stat: base_stat, stat: {id: stat_id}} ORDER BY stat_id) AS stats
        FROM current_stats GROUP BY creature_id)""",
    """SELECT id, name, coalesce(stats, []) AS stats
       FROM (SELECT DISTINCT * FROM dim_creature) LEFT JOIN nested USING (id)""",
)

ORPHAN_LINKS = "\nUNION ALL\n".join(
    f"""SELECT 'creature_{link}' AS table_name, '{entity}_id' AS column_name, {entity}_id AS missing_id, count(*) AS links,
               min(id) AS first_link_id
        FROM creature_{link} WHERE {entity}_id NOT IN (SELECT id FROM dim_{entity}) GROUP BY ALL"""
    for link in ("move", "type", "stat", "generation")
    for entity in ("creature", link)
    if entity != "stat"
)

INCOMPLETE_CREATURES = """
SELECT * FROM (
    SELECT id AS creature_id, name,
           id IN (SELECT creature_id FROM creature_move) AS has_moves,
           id IN (SELECT creature_id FROM creature_type) AS has_types,
           id IN (SELECT creature_id FROM creature_stat) AS has_stats,
           id IN (SELECT creature_id FROM creature_generation) AS has_generation
    FROM (SELECT id, min(name) AS name FROM dim_creature GROUP BY ALL))
WHERE NOT (has_moves AND has_types AND has_stats AND has_generation)"""

STORAGE_REPEATS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS key_count,
               count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_copies,
               count(*) FILTER (variants > 1) AS conflicting_keys
        FROM (SELECT count(*) AS n, count(DISTINCT {value}) AS variants FROM {table} GROUP BY {key})"""
    for table, key, value in (
        ("dim_creature", "id", "name"),
        ("dim_generation", "id", "name"),
        ("dim_move", "id", "name"),
        ("dim_type", "id", "name"),
        ("creature_generation", "creature_id, generation_id", "0"),
        ("creature_move", "creature_id, move_id", "0"),
        ("creature_stat", "creature_id, stat_id", "base_stat"),
        ("creature_type", "creature_id, type_id", "0"),
    )
)
