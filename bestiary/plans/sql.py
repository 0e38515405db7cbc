"""Reference DuckDB SQL query that computes the result of the warehouse build from the input tables."""

from __future__ import annotations

from bestiary.plans.marts.sql import MART_AMOUNTS
from bestiary.plans.sql_fragments import FILE_WRITES, STORAGE_ROWS, gaps_sql, statement

# CTEs built from the landed files shadow the stored tables of the same name.
BUILD_WAREHOUSE = statement(
    FILE_WRITES,
    "docs AS (SELECT entity, unnest(json_extract(items, '$[*]')) AS doc FROM writes WHERE file_id = first_id)",
    STORAGE_ROWS,
    *(
        f"dim_{entity} AS (SELECT id, name FROM loaded WHERE table_name = 'dim_{entity}')"
        for entity in ("creature", "generation", "move", "type")
    ),
    *(
        f"""creature_{entity} AS (
            SELECT creature_id, other_id AS {entity}_id, base_stat FROM loaded WHERE table_name = 'creature_{entity}')"""
        for entity in ("generation", "move", "stat", "type")
    ),
    MART_AMOUNTS,
    f"""SELECT *, {gaps_sql("amount", "name", "mart")} FROM amounts WHERE mart IN ('a', 'b')
        UNION ALL SELECT *, NULL, NULL FROM amounts WHERE mart IN ('c', 'd')""",
)
