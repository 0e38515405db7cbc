"""Expected results of the extraction jobs, expressed as DuckDB SQL over the input tables."""

from __future__ import annotations

from bestiary.plans.sql_fragments import (
    LATEST_RESPONSES,
    USABLE_PAGES,
    parse_digits_sql,
    elements,
    newest,
    parse_json_sql,
    statement,
    string,
)

_LISTINGS = f"""{USABLE_PAGES},
listings AS (SELECT DISTINCT run_id, endpoint FROM listing_pages WHERE run_id IS NOT NULL),
counted AS (
    SELECT * FROM usable WHERE run_id IS NOT NULL {newest("run_id, endpoint, page_offset", "fetched_at", "page_id")}),
resources AS (
    SELECT run_id, endpoint, page_offset, position, {string("element", "name")} AS name,
           {string("element", "url")} AS url
    FROM {elements("counted", "results")} WHERE url IS NOT NULL)"""

FETCH_MANIFESTS = statement(_LISTINGS, "SELECT * FROM resources")

MISSING_DOCUMENTS = statement(
    _LISTINGS,
    """SELECT run_id, listed.endpoint, url, count(DISTINCT response_id) AS attempts,
              last(http_status ORDER BY fetched_at, response_id) AS last_status
       FROM (SELECT DISTINCT run_id, endpoint, url FROM resources) listed LEFT JOIN api_responses USING (run_id, url)
       GROUP BY ALL HAVING count(*) FILTER (http_status = 200) = 0""",
)

DAILY_GENERATION_CHECK = statement(
    USABLE_PAGES,
    """SELECT p.site, CAST(p.fetched_at AS DATE) AS check_date,
              last(declared ORDER BY p.fetched_at, page_id) FILTER (declared IS NOT NULL) AS generation_count
       FROM listing_pages p LEFT JOIN usable USING (page_id)
       WHERE p.run_id IS NULL AND p.endpoint = 'generation' GROUP BY ALL""",
)

PLAN_LISTING_PAGES = statement(
    _LISTINGS,
    f"""planned AS (
        SELECT run_id, endpoint, declared, page_limit, unnest(range(0, declared, page_limit)) AS page_offset
        FROM (SELECT * FROM counted {newest("run_id, endpoint", "fetched_at", "page_id")})
        WHERE declared >= 1 AND page_limit >= 1)""",
    """SELECT run_id, endpoint, page_offset, CAST(page_offset // p.page_limit % 2 AS INTEGER) AS worker,
              least(p.page_limit, p.declared - page_offset) AS expected, page_id IS NOT NULL AS fetched
       FROM planned p LEFT JOIN counted USING (run_id, endpoint, page_offset)""",
)

LISTING_COMPLETENESS = statement(
    _LISTINGS,
    """summary AS (
        SELECT run_id, endpoint, count(page_id) AS pages, min(declared) AS declared_min, max(declared) AS declared_max,
               CAST(coalesce(sum(length), 0) AS BIGINT) AS elements, coalesce(max(urls), 0) AS distinct_urls,
               coalesce(bool_or(is_last), false) AS reached_end
        FROM listings LEFT JOIN counted USING (run_id, endpoint)
        LEFT JOIN (SELECT run_id, endpoint, count(DISTINCT url) AS urls FROM resources GROUP BY ALL)
            USING (run_id, endpoint)
        GROUP BY ALL)""",
    """SELECT *, reached_end AND declared_min = declared_max AND declared_max = distinct_urls AS complete
       FROM summary""",
)

URL_IDS = statement(
    USABLE_PAGES,
    f"""ids AS (
        SELECT url, {parse_digits_sql("string_split(url, '/')[-2]")} AS segment_id,
               TRY_CAST(regexp_extract_all(url, '[0-9]+')[2] AS BIGINT) AS digit_run_id
        FROM (SELECT DISTINCT {string("element", "url")} AS url FROM {elements("usable", "results")})
        WHERE url IS NOT NULL)""",
    "SELECT *, coalesce(segment_id = digit_run_id, false) AS agree FROM ids",
)

CRAWL_DIFF = statement(
    USABLE_PAGES,
    f"""counted AS (
        SELECT * FROM usable WHERE run_id IS NOT NULL
        {newest("site, endpoint, run_id, page_offset", "fetched_at", "page_id")}),
    resources AS (
        SELECT site, endpoint, run_id, {string("element", "url")} AS url, min({string("element", "name")}) AS name
        FROM {elements("counted", "results")} WHERE url IS NOT NULL GROUP BY ALL),
    complete AS (
        SELECT site, endpoint, run_id, lag(run_id) OVER (PARTITION BY site, endpoint ORDER BY run_id) AS previous_run_id
        FROM (SELECT site, endpoint, run_id, max(declared) AS declared FROM counted GROUP BY ALL)
        LEFT JOIN (SELECT site, endpoint, run_id, count(*) AS urls FROM resources GROUP BY ALL)
            USING (site, endpoint, run_id)
        WHERE coalesce(urls, 0) = declared),
    newer AS (
        SELECT c.*, url, name AS new_name, true AS in_new FROM complete c JOIN resources USING (site, endpoint, run_id)
        WHERE previous_run_id IS NOT NULL),
    older AS (
        SELECT c.*, url, name AS old_name, true AS in_old
        FROM complete c
        JOIN resources r ON (r.site, r.endpoint, r.run_id) = (c.site, c.endpoint, c.previous_run_id))""",
    """SELECT site, endpoint, run_id, url, previous_run_id,
              CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'renamed' END AS change,
              old_name, new_name
       FROM newer FULL JOIN older USING (site, endpoint, run_id, previous_run_id, url)
       WHERE change <> 'renamed' OR old_name IS DISTINCT FROM new_name""",
)

FOLLOW_NEXT_LINKS = statement(
    _LISTINGS,
    f"""linked AS (
        SELECT *, TRY_CAST(regexp_extract({string("doc", "next")}, 'offset=([0-9]*)', 1) AS BIGINT) AS target
        FROM counted),
    walk AS (
        SELECT run_id, endpoint, CAST([] AS BIGINT[]) AS visited, CAST(0 AS BIGINT) AS elements,
               CAST(0 AS BIGINT) AS target, false AS is_last
        FROM listings
        UNION ALL
        SELECT w.run_id, w.endpoint, list_append(visited, page_offset), elements + length, p.target, p.is_last
        FROM walk w JOIN linked p ON p.run_id = w.run_id AND p.endpoint = w.endpoint AND p.page_offset = w.target
        WHERE NOT list_contains(visited, page_offset))""",
    f"""SELECT run_id, endpoint,
               CASE WHEN is_last THEN 'end' WHEN list_contains(visited, target) THEN 'loop'
                    ELSE 'broken' END AS outcome,
               len(visited) AS pages, elements, visited[-1] AS last_offset
        FROM walk {newest("run_id, endpoint", "len(visited)")}""",
    recursive=True,
)

CRAWL_RATE_AUDIT = statement(
    """loads AS (
        SELECT *, count(*) OVER (
            PARTITION BY run_id ORDER BY epoch_us(fetched_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS weight
        FROM (SELECT DISTINCT response_id, run_id, fetched_at, http_status FROM api_responses))""",
    """SELECT run_id, count(*) AS requests, max(weight) AS peak_load, count(*) FILTER (weight > 10) AS over_limit,
              count(*) FILTER (http_status = 429) AS throttled
       FROM loads GROUP BY ALL""",
)

RETRY_OUTCOMES = statement(
    """tried AS (
        SELECT endpoint, count(DISTINCT response_id) AS attempts,
               first(http_status ORDER BY fetched_at, response_id) AS first_status,
               epoch_us(min(fetched_at) FILTER (http_status = 200)) - epoch_us(min(fetched_at)) AS wait
        FROM api_responses GROUP BY run_id, endpoint, url)""",
    """SELECT endpoint, first_status, count(*) AS urls, count(*) FILTER (attempts > 1) AS retried,
              count(wait) AS recovered, max(wait) / 1e6 AS longest_wait_seconds
       FROM tried WHERE coalesce(first_status, 0) <> 200 GROUP BY ALL""",
)

LINK_CROSS_CHECK = statement(
    LATEST_RESPONSES,
    f"""claims AS (
        SELECT run_id, 'type' AS relation, url AS creature_url, {string("element", "type.url")} AS other_url, endpoint
        FROM {elements("answers", "types", "endpoint = 'creature'")}
        UNION SELECT run_id, 'move', url, {string("element", "move.url")}, endpoint
        FROM {elements("answers", "moves", "endpoint = 'creature'")}
        UNION SELECT run_id, 'type', {string("element", "creature.url")}, url, endpoint
        FROM {elements("answers", "creature", "endpoint = 'type'")}
        UNION SELECT run_id, 'move', {string("element", "url")}, url, endpoint
        FROM {elements("answers", "learned_by_creature", "endpoint = 'move'")})""",
    """SELECT c.run_id, relation, creature_url, other_url, min(c.endpoint) AS claimed_by
       FROM claims c
       JOIN answers a ON a.run_id = c.run_id AND a.url = creature_url AND a.endpoint = 'creature' AND a.doc IS NOT NULL
       JOIN answers b ON b.run_id = c.run_id AND b.url = other_url AND b.endpoint = relation AND b.doc IS NOT NULL
       GROUP BY ALL HAVING count(*) = 1""",
)

SPECIES_ANCESTRY = statement(
    f"""species AS (
        SELECT run_id, url, {string("doc", "evolves_from_species.url")} AS parent
        FROM (SELECT *, {parse_json_sql("body")} AS doc FROM api_responses
              WHERE http_status = 200 AND endpoint = 'creature-species'
              {newest("run_id, url", "fetched_at", "response_id")})
        WHERE doc IS NOT NULL),
    descent AS (
        SELECT run_id, url, if(parent IS NULL, 'rooted', 'broken') AS status, if(parent IS NULL, url, NULL) AS root_url,
               if(parent IS NULL, 0, NULL) AS depth
        FROM species s WHERE NOT EXISTS (SELECT 1 FROM species p WHERE p.run_id = s.run_id AND p.url = s.parent)
        UNION ALL
        SELECT s.run_id, s.url, status, root_url, depth + 1
        FROM descent d JOIN species s ON s.run_id = d.run_id AND s.parent = d.url)""",
    """SELECT run_id, url, coalesce(status, 'loop') AS status, root_url, depth
       FROM species LEFT JOIN descent USING (run_id, url)""",
    recursive=True,
)

SCHEMA_PROFILE = statement(
    f"""nodes AS (
        SELECT * FROM (
            SELECT DISTINCT response_id, endpoint, fetched_at, CAST(NULL AS VARCHAR) AS path, {parse_json_sql("body")} AS node
            FROM api_responses WHERE http_status = 200)
        UNION ALL
        SELECT response_id, endpoint, fetched_at,
               if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)), child.value
        FROM nodes, json_each(node) child WHERE json_type(node) IN ('ARRAY', 'OBJECT'))""",
    """SELECT endpoint, path,
              CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS kind,
              count(*) AS occurrences, count(DISTINCT response_id) AS documents,
              min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
       FROM nodes WHERE path IS NOT NULL GROUP BY ALL""",
    recursive=True,
)
