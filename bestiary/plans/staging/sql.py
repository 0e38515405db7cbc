"""DuckDB SQL equivalents of the staging jobs, run against the input tables."""

from __future__ import annotations

from bestiary.plans.sql_fragments import (
    FILE_WRITES,
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    elements,
    json_integer_sql,
    newest,
    parse_json_sql,
    statement,
)


def _integer_class_sql(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    type_expr = f"coalesce(json_type({json_expr}, '$.{path}'), 'NULL')"
    return f"""CASE WHEN {type_expr} = 'NULL' THEN 'absent' WHEN {json_integer_sql(json_expr, path, sql_type)} IS NULL THEN 'invalid'
                    WHEN {type_expr} = 'VARCHAR' THEN 'converted' ELSE 'native' END"""


def _element_classes_sql(
    entity: str, array_field: str, path: str, sql_type: str = "BIGINT"
) -> str:
    source = elements("docs", array_field, f"entity = '{entity}'")
    return f"SELECT entity, '{array_field}.{path}', {_integer_class_sql('element', path, sql_type)} FROM {source}"


FILE_LOAD_HISTORY = statement(
    FILE_WRITES,
    """SELECT w.file_id, w.path, w.entity,
              CASE WHEN w.entity IS NULL THEN 'unrouted' WHEN w.file_id <> w.first_id THEN 'skipped'
                   WHEN w.items IS NULL THEN 'broken' ELSE 'loaded' END AS outcome,
              CAST(if(outcome = 'loaded', json_array_length(w.items), 0) AS BIGINT) AS documents,
              outcome = 'skipped' AND w.content IS DISTINCT FROM f.content AS lost_update
       FROM writes w JOIN writes f ON f.file_id = w.first_id""",
)

FILE_LOAD_PREVIEW = statement(
    FILE_WRITES,
    """docs AS (
        SELECT path, entity, unnest(json_extract(items, '$[*]')) AS doc,
               CAST(generate_subscripts(json_extract(items, '$[*]'), 1) - 1 AS INTEGER) AS document
        FROM writes WHERE file_id = first_id)""",
    STORAGE_ROWS,
    """SELECT path, table_name, count(*) FILTER (ok) AS valid_rows, count(*) FILTER (NOT ok) AS rejected_rows,
              min(document) FILTER (NOT ok) AS first_faulty_document
       FROM offered GROUP BY ALL""",
)

RETRACTED_ROWS = statement(
    f"docs AS (SELECT change_id, change_type, entity, {parse_json_sql('data')} AS doc FROM staged_docs)",
    STORAGE_ROWS,
    """steps AS (
        SELECT table_name, id, name, creature_id, other_id, base_stat, change_id, change_type = 'DELETE' AS deletes
        FROM loaded
        UNION ALL BY NAME SELECT 'dim_creature' AS table_name, * FROM dim_creature
        UNION ALL BY NAME SELECT 'dim_generation' AS table_name, * FROM dim_generation
        UNION ALL BY NAME SELECT 'dim_move' AS table_name, * FROM dim_move
        UNION ALL BY NAME SELECT 'dim_type' AS table_name, * FROM dim_type
        UNION ALL BY NAME SELECT 'creature_move' AS table_name, creature_id, move_id AS other_id FROM creature_move
        UNION ALL BY NAME SELECT 'creature_type' AS table_name, creature_id, type_id AS other_id FROM creature_type
        UNION ALL BY NAME SELECT 'creature_generation' AS table_name, creature_id, generation_id AS other_id
            FROM creature_generation
        UNION ALL BY NAME SELECT 'creature_stat' AS table_name, creature_id, stat_id AS other_id, base_stat
            FROM creature_stat)""",
    """SELECT table_name, id, name, creature_id, other_id AS linked_id,
              if(table_name = 'creature_stat', base_stat, NULL) AS base_stat,
              count(*) FILTER (deletes IS NOT TRUE) AS copies
       FROM steps GROUP BY ALL
       HAVING copies > 0 AND 0 = list_reduce(list(if(deletes, -1, 1) ORDER BY change_id NULLS FIRST),
                                             lambda held, step: greatest(held + step, 0), 0)""",
)

CAST_AUDIT = statement(
    STAGED_DOCUMENTS,
    f"""classes AS (
        SELECT entity, 'id' AS field, {_integer_class_sql("doc", "id")} AS class FROM docs
        UNION ALL SELECT entity, 'name', CASE coalesce(json_type(doc, '$.name'), 'NULL')
            WHEN 'NULL' THEN 'absent' WHEN 'VARCHAR' THEN 'native' ELSE 'invalid' END FROM docs
        UNION ALL SELECT entity, 'generation.id', {_integer_class_sql("doc", "generation.id")} FROM docs
            WHERE entity = 'creature-species'
        UNION ALL {_element_classes_sql("creature", "stats", "base_stat", "INTEGER")}
        UNION ALL {_element_classes_sql("creature", "stats", "stat.id")}
        UNION ALL {_element_classes_sql("type", "creature", "creature.id")}
        UNION ALL {_element_classes_sql("move", "learned_by_creature", "id")}
        UNION ALL {_element_classes_sql("creature-species", "varieties", "creature.id")})""",
    """SELECT entity, field, count(*) FILTER (class = 'native') AS native,
              count(*) FILTER (class = 'converted') AS converted, count(*) FILTER (class = 'absent') AS absent,
              count(*) FILTER (class = 'invalid') AS invalid
       FROM classes GROUP BY ALL""",
)

LINKLESS_DOCUMENTS = statement(
    STAGED_DOCUMENTS,
    """lists(entity, place) AS (VALUES
        ('creature', '$.stats'), ('type', '$.creature'), ('move', '$.learned_by_creature'),
        ('creature-species', '$.varieties'))""",
    f"""SELECT change_id, entity, {json_integer_sql("doc", "id")} AS doc_id,
               CASE WHEN doc IS NULL THEN 'unreadable' WHEN json_type(doc, place) IS NULL THEN 'missing'
                    WHEN json_type(doc, place) = 'NULL' THEN 'null'
                    WHEN json_type(doc, place) <> 'ARRAY' THEN 'not_array'
                    WHEN json_array_length(doc, place) = 0 THEN 'empty' END AS reason
        FROM docs JOIN lists USING (entity) WHERE reason IS NOT NULL""",
)

FILE_LINEAGE = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    """SELECT filename, count(*) AS documents, count(*) FILTER (id IS NULL) AS unidentified,
              count(id) FILTER (age = 1) AS current_documents, count(id) FILTER (age > 1) AS superseded,
              min(amnd_date) AS loaded_at
       FROM (SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY amnd_date DESC, change_id DESC) AS age
             FROM named)
       WHERE filename IS NOT NULL GROUP BY ALL""",
)

ENTITY_COUNT_MONITOR = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    """kept AS (
        SELECT 'creature' AS entity, id FROM dim_creature UNION ALL SELECT 'generation', id FROM dim_generation
        UNION ALL SELECT 'move', id FROM dim_move UNION ALL SELECT 'type', id FROM dim_type)""",
    """SELECT entity,
              (SELECT count(*) FROM kept WHERE entity = e.entity) AS stored_rows,
              (SELECT count(DISTINCT id) FROM kept WHERE entity = e.entity) AS stored_ids,
              (SELECT count(*) FROM named WHERE entity = e.entity) AS staged_rows,
              (SELECT count(DISTINCT id) FROM named WHERE entity = e.entity) AS staged_ids,
              (SELECT count(id) FROM (SELECT entity, id FROM named EXCEPT SELECT * FROM kept)
               WHERE entity = e.entity) AS new_ids
       FROM (VALUES ('creature'), ('generation'), ('move'), ('stat'), ('type')) e(entity)""",
)

CATALOG_GROWTH = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    """dated AS (SELECT entity, id, CAST(amnd_date AS DATE) AS day FROM named WHERE id IS NOT NULL),
    calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
    grid AS (SELECT * FROM (SELECT DISTINCT entity FROM dated), calendar)""",
    """SELECT entity, day, count(id) AS new_resources,
              CAST(sum(count(id)) OVER (PARTITION BY entity ORDER BY day) AS BIGINT) AS total_resources
       FROM grid LEFT JOIN (SELECT entity, id, min(day) AS day FROM dated GROUP BY ALL) USING (entity, day)
       GROUP BY entity, day""",
)

COMPACT_STAGING = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    f"""SELECT entity, id AS doc_id, change_id, filename, amnd_date, data,
               count(*) OVER (PARTITION BY entity, id) AS versions
        FROM named JOIN (SELECT change_id, data FROM staged_docs) USING (change_id) WHERE id IS NOT NULL
        {newest("entity, id", "amnd_date", "change_id")}""",
)

ENTITY_NAME_HISTORY = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    f"""renamings AS (
        SELECT * FROM (
            SELECT * FROM named WHERE id IS NOT NULL AND name IS NOT NULL
            {newest("entity, id, amnd_date", "change_id")})
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY entity, id ORDER BY amnd_date))""",
    """SELECT entity, id, CAST(row_number() OVER life AS INTEGER) AS version, name, amnd_date AS valid_from,
              lead(amnd_date) OVER life AS valid_to
       FROM renamings WINDOW life AS (PARTITION BY entity, id ORDER BY amnd_date)""",
)

STAT_CHANGE_LOG = statement(
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    f"""SELECT change_id, other_id AS stat_id, creature_id, amnd_date AS changed_at,
               lag(base_stat) OVER (PARTITION BY creature_id, other_id ORDER BY amnd_date, change_id) AS old_value,
               base_stat AS new_value
        FROM (SELECT * FROM loaded WHERE table_name = 'creature_stat' {newest("change_id, other_id", "position")})
        QUALIFY old_value <> new_value""",
)
