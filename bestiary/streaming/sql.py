"""DuckDB reference queries over the input tables for each streaming job's output once all input is processed."""

from __future__ import annotations

from bestiary.plans.sql_fragments import (
    STAGED_DOCUMENTS,
    STORAGE_ROWS,
    USABLE_PAGES,
    elements,
    gaps_sql,
    statement,
    string,
)

_REQUESTS = """requests AS (
    SELECT DISTINCT response_id, run_id, endpoint, fetched_at, http_status IS DISTINCT FROM 200 AS failed
    FROM api_responses)"""


def _feed_query(*parts: str) -> str:
    return statement(STAGED_DOCUMENTS, STORAGE_ROWS, *parts)


def _loaded_rows_sql(table: str) -> str:
    return f"(SELECT * FROM loaded WHERE table_name = '{table}')"


def _loaded_links_query(table: str, columns: str) -> str:
    return _feed_query(
        f"SELECT change_id, position, creature_id, {columns} FROM {_loaded_rows_sql(table)}"
    )


LOAD_ENTITIES = _feed_query(
    "SELECT change_id, entity, id, name FROM loaded WHERE table_name LIKE 'dim%'"
)

# The rows that each link load appends, excluding their surrogate keys.
LOAD_CREATURE_GENERATIONS = _loaded_links_query(
    "creature_generation", "other_id AS generation_id"
)
LOAD_CREATURE_MOVES = _loaded_links_query("creature_move", "other_id AS move_id")
LOAD_CREATURE_STATS = _loaded_links_query(
    "creature_stat", "other_id AS stat_id, base_stat"
)
LOAD_CREATURE_TYPES = _loaded_links_query("creature_type", "other_id AS type_id")

REFRESH_STORAGE = _feed_query(
    """everything AS (
        SELECT table_name, [id, creature_id, other_id] AS key, if(ok, 'added', 'rejected') AS fate FROM offered
        UNION ALL SELECT 'dim_creature', [id, NULL, NULL], 'kept' FROM dim_creature
        UNION ALL SELECT 'dim_generation', [id, NULL, NULL], 'kept' FROM dim_generation
        UNION ALL SELECT 'dim_move', [id, NULL, NULL], 'kept' FROM dim_move
        UNION ALL SELECT 'dim_type', [id, NULL, NULL], 'kept' FROM dim_type
        UNION ALL SELECT 'creature_generation', [NULL, creature_id, generation_id], 'kept' FROM creature_generation
        UNION ALL SELECT 'creature_move', [NULL, creature_id, move_id], 'kept' FROM creature_move
        UNION ALL SELECT 'creature_stat', [NULL, creature_id, stat_id], 'kept' FROM creature_stat
        UNION ALL SELECT 'creature_type', [NULL, creature_id, type_id], 'kept' FROM creature_type),
    names(table_name) AS (VALUES
        ('dim_creature'), ('dim_generation'), ('dim_move'), ('dim_stat'), ('dim_type'),
        ('creature_generation'), ('creature_move'), ('creature_stat'), ('creature_type'))""",
    """SELECT table_name, count(*) FILTER (fate = 'kept') AS rows_before,
              count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate = 'rejected') AS rows_rejected,
              count(*) FILTER (fate <> 'rejected') AS rows_after,
              count(DISTINCT key) FILTER (fate <> 'rejected') AS distinct_keys
       FROM names LEFT JOIN everything USING (table_name) GROUP BY ALL""",
)

STREAM_MOVE_COUNTS = _feed_query(
    f"""counts AS (
        SELECT name AS move_name, count(*) AS creature_count
        FROM (SELECT id, name FROM dim_move UNION ALL SELECT id, name FROM {_loaded_rows_sql("dim_move")})
        JOIN (SELECT move_id AS id FROM creature_move UNION ALL SELECT other_id FROM {_loaded_rows_sql("creature_move")})
            USING (id)
        GROUP BY name)""",
    f"SELECT *, {gaps_sql('creature_count', 'move_name')} FROM counts",
)

STREAM_STAT_TOTALS = _feed_query(
    f"""SELECT c.name, count(DISTINCT c.id) AS creatures, CAST(sum(s.base_stat) AS BIGINT) AS stat_sum
        FROM (SELECT * FROM {_loaded_rows_sql("dim_creature")}
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY amnd_date DESC, change_id DESC) = 1) c
        JOIN {_loaded_rows_sql("creature_stat")} s USING (change_id) GROUP BY c.name"""
)

STREAM_TYPE_GENERATION_COUNTS = _feed_query(
    f"""members AS (
        SELECT t.name AS type, g.name AS generation, c.id FROM {_loaded_rows_sql("dim_creature")} c
        JOIN {_loaded_rows_sql("creature_type")} ct ON ct.creature_id = c.id JOIN {_loaded_rows_sql("dim_type")} t ON t.id = ct.other_id
        JOIN {_loaded_rows_sql("creature_generation")} cg ON cg.creature_id = c.id
        JOIN {_loaded_rows_sql("dim_generation")} g ON g.id = cg.other_id),
    grid AS (
        SELECT DISTINCT t.name AS type, g.name AS generation
        FROM {_loaded_rows_sql("dim_type")} t, {_loaded_rows_sql("dim_generation")} g)""",
    """SELECT type, generation, count(DISTINCT id) AS creature_count
       FROM grid LEFT JOIN members USING (type, generation) GROUP BY ALL""",
)

STREAM_STAGING_VOLUME = """
SELECT entity, time_bucket(INTERVAL 5 MINUTES, amnd_date) AS interval_start,
       count(*) FILTER (change_type = 'INSERT') AS inserts, count(*) FILTER (change_type = 'DELETE') AS deletes,
       count(DISTINCT filename) FILTER (change_type = 'INSERT') AS files
FROM staged_docs GROUP BY ALL"""

STREAM_EARLY_LINKS = _feed_query(
    f"""early AS (
        SELECT other_id AS move_id, creature_id, min(amnd_date) AS linked_at FROM {_loaded_rows_sql("creature_move")}
        WHERE creature_id NOT IN (SELECT id FROM dim_creature) GROUP BY ALL),
    arrivals AS (SELECT id AS creature_id, min(amnd_date) AS creature_at FROM {_loaded_rows_sql("dim_creature")} GROUP BY id)""",
    """SELECT move_id, creature_id, linked_at, creature_at,
              CASE WHEN creature_at <= linked_at THEN 'ready' WHEN creature_at > linked_at THEN 'waited'
                   ELSE 'pending' END AS status
       FROM early LEFT JOIN arrivals USING (creature_id)""",
)

STREAM_CRAWL_PROGRESS = statement(
    USABLE_PAGES,
    f"""urls AS (SELECT DISTINCT run_id, {string("element", "url")} AS url FROM {elements("usable", "results")}),
    answered AS (
        SELECT run_id, url, min(fetched_at) AS first_at FROM api_responses WHERE http_status = 200 GROUP BY ALL)""",
    """SELECT run_id, count(url) AS listed, count(first_at) AS fetched, max(first_at) AS last_progress_at,
              count(url) = count(first_at) AS done
       FROM (SELECT DISTINCT run_id FROM usable WHERE run_id IS NOT NULL)
       LEFT JOIN urls USING (run_id) LEFT JOIN answered USING (run_id, url) GROUP BY ALL""",
)

STREAM_CRAWL_SESSIONS = statement(
    _REQUESTS,
    """marked AS (
        SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
            PARTITION BY run_id ORDER BY fetched_at) > 60000000 AS opens
        FROM requests),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY fetched_at) AS spell FROM marked)""",
    """SELECT run_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS requests,
              count(*) FILTER (failed) AS failures
       FROM numbered GROUP BY run_id, spell""",
)

STREAM_FETCH_ERRORS = statement(
    _REQUESTS,
    """SELECT endpoint, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(back) AS interval_start,
              count(*) AS requests, count(*) FILTER (failed) AS failures,
              count(*) FILTER (failed) / count(*) AS failure_share
       FROM requests, (VALUES (0), (5)) shifts(back) GROUP BY ALL""",
)

STREAM_GENERATION_ALERTS = statement(
    USABLE_PAGES,
    """SELECT page_id, site, fetched_at AS changed_at,
              lag(declared) OVER (PARTITION BY site ORDER BY fetched_at, page_id) AS old_count, declared AS new_count
       FROM usable WHERE run_id IS NULL AND endpoint = 'generation' QUALIFY old_count <> new_count""",
)
