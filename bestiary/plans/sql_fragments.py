"""Shared fragments for the ``sql`` modules, which define each job's expected result in plain DuckDB SQL.

The queries are deliberately simple and share no code with the jobs, so the tests can use them as an
independent reference. No job runs them.
"""

from __future__ import annotations


def statement(*parts: str, recursive: bool = False) -> str:
    """Build a query from CTEs and a final SELECT."""
    return (
        ("WITH RECURSIVE " if recursive else "WITH ")
        + ",\n".join(parts[:-1])
        + "\n"
        + parts[-1]
    )


def parse_json_sql(text_expr: str, json_type: str = "OBJECT") -> str:
    """Return SQL that parses ``text_expr`` as JSON, or yields NULL if it is not valid JSON of type ``json_type``."""
    return f"CASE WHEN json_type(TRY_CAST({text_expr} AS JSON)) = '{json_type}' THEN TRY_CAST({text_expr} AS JSON) END"


def json_integer_sql(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    type_expr = f"json_type({json_expr}, '$.{path}')"
    text_expr = f"json_extract_string({json_expr}, '$.{path}')"
    is_integer = f"{type_expr} IN ('BIGINT', 'UBIGINT') OR ({type_expr} = 'VARCHAR' AND regexp_full_match({text_expr}, '[0-9]+'))"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({text_expr} AS {sql_type}) END"


def string(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '$.{path}') END"


def parse_digits_sql(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '[0-9]+') THEN TRY_CAST({text_expr} AS BIGINT) END"


def elements(source: str, key: str, condition: str = "true") -> str:
    """Return a subquery over ``source`` that explodes the array at ``key`` in ``doc`` into one row per ``element``."""
    array_expr = f"json_extract(doc, '$.{key}[*]')"
    return f"""(SELECT * EXCLUDE (doc), json_object('id', doc -> 'id', 'generation', doc -> 'generation') AS doc,
                       unnest({array_expr}) AS element, CAST(generate_subscripts({array_expr}, 1) - 1 AS INTEGER) AS position
                FROM {source} WHERE {condition})"""


def gaps_sql(value_col: str, tiebreaker_col: str, partition_by: str = "true") -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY {value_col}, {tiebreaker_col})"
    return f"""{value_col} - lag({value_col}) OVER {window} AS difference_with_previous,
               lead({value_col}) OVER {window} - {value_col} AS difference_with_next"""


def newest(key: str, *order_by: str) -> str:
    """Return a QUALIFY clause that keeps the latest row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {' DESC, '.join(order_by)} DESC) = 1"


USABLE_PAGES = f"""usable AS (
    SELECT *, {json_integer_sql("doc", "count")} AS declared, CAST(json_array_length(doc, '$.results') AS BIGINT) AS length,
           coalesce(json_type(doc, '$.next'), 'NULL') = 'NULL' AS is_last
    FROM (SELECT DISTINCT * EXCLUDE (body), {parse_json_sql("body")} AS doc FROM listing_pages WHERE http_status = 200)
    WHERE declared IS NOT NULL AND json_type(doc, '$.results') = 'ARRAY')"""

LATEST_RESPONSES = f"""answers AS (
    SELECT run_id, url, endpoint, response_id, {parse_json_sql("body")} AS doc FROM api_responses WHERE http_status = 200
    {newest("run_id, url", "fetched_at", "response_id")})"""

FILE_WRITES = f"""writes AS (
    SELECT *, {parse_json_sql("content", "ARRAY")} AS items, min(file_id) OVER (PARTITION BY path) AS first_id,
           nullif(regexp_extract(path, '(creature|creature-species|generation|move|stat|type)[.]json$', 1), '')
               AS entity
    FROM (SELECT DISTINCT * FROM landed_files))"""

STAGED_DOCUMENTS = f"""docs AS (
    SELECT change_id, entity, filename, amnd_date, {parse_json_sql("data")} AS doc FROM staged_docs
    WHERE change_type = 'INSERT')"""

# CTEs derived from ``docs``: ``named`` has the document ids and names, and ``offered`` the candidate storage rows.
STORAGE_ROWS = f"""
named AS (SELECT * EXCLUDE (doc), {json_integer_sql("doc", "id")} AS id, {string("doc", "name")} AS name FROM docs),
links AS (
    SELECT * EXCLUDE (doc, element), 'creature_move' AS table_name,
           {json_integer_sql("element", "id")} AS creature_id, {json_integer_sql("doc", "id")} AS other_id, 0 AS base_stat
    FROM {elements("docs", "learned_by_creature", "entity = 'move'")}
    UNION ALL
    SELECT * EXCLUDE (doc, element), 'creature_type', {json_integer_sql("element", "creature.id")}, {json_integer_sql("doc", "id")}, 0
    FROM {elements("docs", "creature", "entity = 'type'")}
    UNION ALL
    SELECT * EXCLUDE (doc, element), 'creature_stat', {json_integer_sql("doc", "id")}, {json_integer_sql("element", "stat.id")},
           {json_integer_sql("element", "base_stat", "INTEGER")}
    FROM {elements("docs", "stats", "entity = 'creature'")}
    UNION ALL
    SELECT * EXCLUDE (doc, element), 'creature_generation', {json_integer_sql("element", "creature.id")},
           {json_integer_sql("doc", "generation.id")}, 0
    FROM {elements("docs", "varieties", "entity = 'creature-species'")}),
offered AS (
    SELECT *, 'dim_' || entity AS table_name, id IS NOT NULL AND name IS NOT NULL AS ok FROM named
    WHERE entity IN ('creature', 'generation', 'move', 'stat', 'type')
    UNION ALL BY NAME
    SELECT *, creature_id IS NOT NULL AND other_id IS NOT NULL AND base_stat IS NOT NULL AS ok FROM links),
loaded AS (SELECT * FROM offered WHERE ok)"""

CURRENT_STATS = f"""
current_stats AS (SELECT * FROM creature_stat {newest("creature_id, stat_id", "id")}),
totals AS (SELECT creature_id, CAST(sum(base_stat) AS BIGINT) AS stat_total FROM current_stats GROUP BY ALL)"""

DISTINCT_LINKS = """
learns AS (SELECT DISTINCT creature_id, move_id FROM creature_move),
has_type AS (SELECT DISTINCT creature_id, type_id FROM creature_type),
has_generation AS (SELECT DISTINCT creature_id, generation_id FROM creature_generation)"""
