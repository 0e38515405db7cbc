"""A small edge-case dataset covering every kind of bad input that the jobs must handle.

All data, including the deliberately corrupted documents, is synthetic. Corruptions are generated
systematically: each field of a valid document is dropped, or replaced with each edge-case value, in turn.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import count

from tests.support.plain import loads, offered_rows

# Just before North American daylight saving time starts, which must not affect timezone-naive timestamps.
START_TIME = dt.datetime(2024, 3, 10, 1, 50)
BASE_URL = "https://fauna.example/api/v2/"

# Names that differ only in case, whitespace or Unicode normalization, and two that sort incorrectly as UTF-16.
EDGE_CASE_NAMES = [
    "ash",
    "Ash",
    "ash ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    'say "hi"\\',
    "a\tb\n",
    "～",
    "\U0001f409",
    "7",
]

EDGE_CASE_VALUES = [
    *(None, True, -7, 2**63, 7.0, Decimal("7"), Decimal("0.12345678901234567890123")),
    *("7", "007", "-7", " 7", "7\n", "٧", "", "x", "/a/5", f"/{2**63}/"),
    *([], [None], [7], [[]], [{}], {}),
]
LARGE_INTEGERS = [2**31 - 1, 2**31, str(2**31), 2**63 - 1]

# Synthetic response bodies that are not valid JSON objects.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "<html>",
    '{"id": 1, "na',
    "{'id': 1}",
    '{"id": 1, "name": "a"} x',
]


def dumps(value: object) -> str:
    """Serialize to JSON, preserving decimal precision and writing integral decimals in exponent notation."""
    if isinstance(value, Decimal):
        return f"{value:e}" if value == int(value) else f"{value:f}"
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {dumps(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(dumps, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def generate_corrupted_copies(
    value: object, replacements: Sequence[object]
) -> Iterator[object]:
    """Yield copies of a document, each with one field dropped or one value replaced."""
    if isinstance(value, dict):
        for key, member in value.items():
            yield {
                other_key: other_value
                for other_key, other_value in value.items()
                if other_key != key
            }
            yield from (
                {**value, key: replacement}
                for replacement in [
                    *replacements,
                    *generate_corrupted_copies(member, replacements),
                ]
            )
    elif isinstance(value, list) and value:
        yield value[0]
        yield from (
            [replacement, *value[1:]]
            for replacement in [
                *replacements,
                *generate_corrupted_copies(value[0], replacements),
            ]
        )


def url(endpoint: str, resource_id: int, base_url: str = BASE_URL) -> str:
    return f"{base_url}{endpoint}/{resource_id}/"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "listing_pages": _add_duplicates(rng, _make_listing_pages(rng)),
        "api_responses": _add_duplicates(rng, _make_api_responses(rng)),
        "landed_files": _add_duplicates(rng, _make_landed_files(rng)),
        "staged_docs": _make_staged_docs(rng),
        **_make_storage_tables(rng),
    }
    return tables | {
        "repaired_docs": _add_duplicates(
            rng, _make_repaired_docs(rng, tables["staged_docs"])
        ),
        **_make_audit_tables(rng, tables),
    }


_IDS = {
    "creature": [*range(1, 31), 5_000_000_001],
    "creature-species": list(range(1, 21)),
    "generation": [1, 2, 10],
    "move": list(range(1, 13)),
    "stat": list(range(1, 7)),
    "type": list(range(1, 6)),
}


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _make_document(
    rng: random.Random, endpoint: str, resource_id: int, full: bool
) -> dict:
    """Build a valid document, in raw API form if ``full`` is set and in reduced form otherwise."""

    def sample_refs(target_endpoint: str, min_count: int, max_count: int) -> list[dict]:
        ids = rng.choices(
            [*_IDS[target_endpoint], 99], k=rng.randint(min_count, max_count)
        )
        return [
            {"url": url(target_endpoint, ref_id)} if full else {"id": ref_id}
            for ref_id in ids
        ]

    document = {"id": resource_id, "name": rng.choice(EDGE_CASE_NAMES)}
    if endpoint == "creature":
        document["stats"] = [
            {"base_stat": rng.randrange(4), "stat": stat}
            for stat in sample_refs("stat", 2, 4)
        ]
        if full:
            document["types"] = [
                {"slot": 1, "type": type_ref} for type_ref in sample_refs("type", 1, 2)
            ]
            document["moves"] = [
                {"move": move, "details": [{"level": 5}, {"level": 9}]}
                for move in sample_refs("move", 1, 2)
            ]
            document["images"] = {"front view": "front.png"}
    elif endpoint == "creature-species":
        document["generation"] = sample_refs("generation", 1, 1)[0]
        document["varieties"] = [
            {"creature": creature} for creature in sample_refs("creature", 1, 3)
        ]
        if full:
            document["evolves_from_species"] = rng.choice(
                [None, *sample_refs("creature-species", 5, 5)]
            )
    elif endpoint == "move":
        document["learned_by_creature"] = sample_refs("creature", 2, 9)
    elif endpoint == "type":
        document["creature"] = [
            {"creature": creature} for creature in sample_refs("creature", 2, 9)
        ]
    return document


def _make_corrupted_json(rng: random.Random, endpoint: str, full: bool) -> list[str]:
    valid_document = _make_document(rng, endpoint, 1, full)
    return [
        dumps(document)
        for document in generate_corrupted_copies(
            valid_document, [*EDGE_CASE_VALUES, *LARGE_INTEGERS]
        )
    ]


def _make_listing_pages(rng: random.Random) -> list[tuple]:
    rows, page_ids, limit = [], count(1), 4

    def add_page(
        run_id: int | None,
        base_url: str,
        endpoint: str,
        offset: int,
        body: str | None,
        status: int | None = 200,
    ) -> None:
        fetched_at = START_TIME + dt.timedelta(hours=rng.choice([0, 0, 1, 30, 80]))
        rows.append(
            (
                next(page_ids),
                run_id,
                base_url,
                endpoint,
                offset,
                limit,
                fetched_at,
                status,
                body,
            )
        )

    def make_page(base_url: str, endpoint: str, ids: list[int], offset: int) -> dict:
        next_url = (
            f"{base_url}{endpoint}?offset={offset + limit}&limit={limit}"
            if offset + limit < len(ids)
            else None
        )
        results = [
            {"name": rng.choice(EDGE_CASE_NAMES[:2]), "url": url(endpoint, n, base_url)}
            for n in ids[offset : offset + limit]
        ]
        return {"count": len(ids), "next": next_url, "results": results}

    base_urls = [BASE_URL, "https://flora.example:8443/api/"]
    for run_id in range(1, 9):
        base_url = base_urls[run_id > 5]
        for endpoint, all_ids in _IDS.items():
            ids = [n for n in all_ids if rng.random() < 0.9]
            for offset in range(0, len(ids) + limit, limit):
                for _ in range(rng.choice([0] + [1] * 14 + [2] * 3)):
                    status = rng.choice([200] * 18 + [500, None])
                    add_page(
                        run_id,
                        base_url,
                        endpoint,
                        offset,
                        dumps(make_page(base_url, endpoint, ids, offset)),
                        status,
                    )

    first_page, second_page = (
        make_page(BASE_URL, "move", _IDS["move"][:6], offset) for offset in (0, limit)
    )
    next_links = [
        "?offset=0",
        "?offset=4&offset=0",
        "?offset=&offset=4",
        "?offset=004",
        "?offset=8",
        f"?offset={2**63}",
    ]
    first_page_variants = [
        *generate_corrupted_copies(first_page, EDGE_CASE_VALUES),
        *({**first_page, "next": link} for link in next_links),
    ]
    for run_id, body in enumerate(
        [*map(dumps, first_page_variants), *MALFORMED_BODIES], start=100
    ):
        add_page(run_id, BASE_URL, "move", 0, body)
        add_page(
            run_id,
            BASE_URL,
            "move",
            limit,
            dumps({**second_page, "next": rng.choice([None, None, "?offset=0"])}),
        )
        add_page(
            None,
            rng.choice(base_urls),
            "generation",
            0,
            body,
            rng.choice([200, 200, 200, None]),
        )
    add_page(9, BASE_URL, "stat", 0, dumps(make_page(BASE_URL, "stat", [], 0)))
    add_page(10, BASE_URL, "stat", 0, None, 503)
    add_page(None, "https://silent.example/", "generation", 0, None, None)
    # One listing that references another endpoint's resources, and one that references the corrupted documents.
    add_page(
        1, BASE_URL, "berry", 0, dumps(make_page(BASE_URL, "move", _IDS["move"], 0))
    )
    add_page(
        50,
        BASE_URL,
        "move",
        0,
        dumps({"count": 1, "results": [{"url": url("move", n)} for n in range(300)]}),
    )
    return rows


def _make_api_responses(rng: random.Random) -> list[tuple]:
    rows = []
    response_ids = count(1)
    fetched_at_by_run = {}
    # Request gaps on both sides of the one-second rate limit window and the one-minute session timeout.
    gaps_micros = [0] * 6 + [50_000] * 12 + [999_999, 1_000_000, 60_000_000, 60_000_001]

    def add_response(
        run_id: int,
        endpoint: str,
        resource_id: int,
        body: str | None,
        status: int | None = 200,
    ) -> None:
        fetched_at_by_run[run_id] = fetched_at_by_run.get(
            run_id, START_TIME
        ) + dt.timedelta(microseconds=rng.choice(gaps_micros))
        rows.append(
            (
                next(response_ids),
                run_id,
                endpoint,
                url(endpoint, resource_id),
                fetched_at_by_run[run_id],
                status,
                body,
            )
        )

    for endpoint, ids in _IDS.items():
        for run_id in (1, 2, 3):
            for resource_id in ids:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                    valid_body = dumps(
                        _make_document(rng, endpoint, resource_id, full=True)
                    )
                    body = (
                        valid_body
                        if rng.random() < 0.9
                        else rng.choice(MALFORMED_BODIES)
                    )
                    add_response(
                        run_id,
                        endpoint,
                        resource_id,
                        body,
                        rng.choice([200] * 9 + [404, 429, None]),
                    )
        for resource_id, body in enumerate(
            [*_make_corrupted_json(rng, endpoint, full=True), *MALFORMED_BODIES]
        ):
            add_response(50, endpoint, resource_id, body)
    add_response(
        1,
        "prototype",
        1,
        '{"id": 1, "name": "no type", "a.b": 1, "a": {"b": [[1.5]], "": false}}',
    )
    return rows


def _make_landed_files(rng: random.Random) -> list[tuple]:
    def make_valid_content(entity: str) -> str:
        return json.dumps(
            [_make_document(rng, entity, n, full=False) for n in _IDS[entity]],
            indent=rng.choice([None, 2]),
        )

    files = []
    for entity in _IDS:
        first_content = make_valid_content(entity)
        files += [
            (f"a/{entity}.json", content)
            for content in (
                first_content,
                first_content,
                make_valid_content(entity),
                None,
            )
        ]
        files += [(f"copy-{entity}.json", first_content)]
        files += [
            (
                f"odd/{entity}.json",
                f"[{','.join(_make_corrupted_json(rng, entity, full=False))}]",
            )
        ]
    scalars = dumps([*EDGE_CASE_VALUES, '{"id": 1, "name": "only a string"}'])
    for index, content in enumerate(
        [*MALFORMED_BODIES, "{}", "[{}] []", "[1], [2]", '[{"id": 1', scalars]
    ):
        files += [
            (f"{index}/move.json", content),
            (f"{index}/move.json", rng.choice([None, make_valid_content("move")])),
        ]
    files += [
        (path, make_valid_content("type"))
        for path in ("prototype.json", "Type.json", "type.json.bak", "typexjson", "")
    ]
    return [
        (file_id, path, START_TIME, content)
        for file_id, (path, content) in enumerate(files, start=1)
    ]


def _make_staged_docs(rng: random.Random) -> list[tuple]:
    payloads = [("berry", '{"id": 1, "name": "of no table"}')]
    for entity, ids in _IDS.items():
        for resource_id in rng.choices(ids, k=3 * len(ids)):
            document = _make_document(rng, entity, resource_id, full=False)
            payloads += [
                (entity, dumps(document)),
                (entity, json.dumps(document, sort_keys=True, indent=1)),
            ]
        payloads += [
            (entity, payload)
            for payload in [
                *_make_corrupted_json(rng, entity, full=False),
                *MALFORMED_BODIES,
            ]
        ]
    rng.shuffle(payloads)
    delays = [0, 0, 299.999999, 300, 1800, 86_400, 5 * 86_400]
    return [
        (
            3 * index,
            entity,
            rng.choice(["INSERT"] * 12 + ["DELETE"]),
            payload,
            rng.choice([None, "", "a.json", "A.json", "b.json"]),
            rng.choice([None, "loader"]),
            START_TIME
            + dt.timedelta(
                seconds=rng.choice(delays) + 600 * rng.choice([0] * 9 + [index])
            ),
        )
        for index, (entity, payload) in enumerate(payloads)
    ]


def _make_storage_tables(rng: random.Random) -> dict[str, list[tuple]]:
    creature_ids = [*range(-3, 25), *range(40, 70), 5_000_000_001]
    links = {"move": [], "type": [], "stat": [], "generation": []}
    for creature_id in creature_ids:
        shared_move_ids = random.Random(creature_id // 3).sample(range(1, 12), 6)
        move_ids = [
            *shared_move_ids[rng.randrange(2) :],
            *rng.sample(range(12, 60), rng.randrange(3)),
        ]
        links["move"] += [
            (creature_id, move_id)
            for move_id in (range(1, 400) if creature_id == 2 else move_ids)
        ]
        links["type"] += [
            (creature_id, type_id)
            for type_id in rng.sample([1, 1, 1, 2, 2, 3, 99], rng.randrange(4))
        ]
        links["generation"] += [
            (creature_id, generation_id)
            for generation_id in rng.sample([1, 2, 99], rng.choice([0, 1, 1, 2]))
        ]
        for stat_id in rng.sample([*range(1, 8)] * 3, rng.choice([0, 4, 16, 16])):
            links["stat"].append(
                (creature_id, stat_id, rng.choice([0, 5, 5, 9, -4, 2**31 - 1]))
            )
    tables = {
        f"creature_{entity}": [
            (2**33 + 2 * index, *row)
            for index, row in enumerate(_add_duplicates(rng, rows))
        ]
        for entity, rows in links.items()
    }
    dimension_ids = {
        "creature": [*creature_ids[4:], 98],
        "move": range(1, 40),
        "type": range(1, 6),
        "generation": [1, 2, 10],
    }
    for entity, ids in dimension_ids.items():
        dimension_rows = [
            (resource_id, rng.choice(EDGE_CASE_NAMES))
            for resource_id in _add_duplicates(rng, list(ids))
        ]
        tables[f"dim_{entity}"] = _add_duplicates(rng, dimension_rows)
    return tables


def _make_repaired_docs(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    """Build valid, invalid and malformed repairs for all change types: several for most changes, plus one orphan."""
    rows = [(0, -1, START_TIME, "{}")]
    known_entity_changes = [change for change in changes if change[1] in _IDS]
    for repair_id, (change_id, entity, *_) in enumerate(
        rng.choices(known_entity_changes, k=2 * len(known_entity_changes)), start=1
    ):
        valid_json = dumps(_make_document(rng, entity, 1, full=False))
        data = rng.choice(
            [
                valid_json,
                valid_json,
                valid_json,
                rng.choice(known_entity_changes)[3],
                rng.choice(MALFORMED_BODIES),
            ]
        )
        rows.append((repair_id, change_id, START_TIME, data))
    return rows


def _make_audit_tables(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    """Build audit tables from the dataset's requests and files, injecting occasional staging and load errors."""
    crawl_rows = [
        (n, "request", run_id, endpoint, timestamp, request_url, *response)
        for n, run_id, endpoint, request_url, timestamp, *response in tables[
            "api_responses"
        ]
    ]
    crawl_rows += [
        (n, "write", n % 2 + 1, "move", timestamp, path, None, content)
        for n, path, timestamp, content in tables["landed_files"]
    ]
    crawl_rows += [(1, "note", 1, "move", START_TIME, "move.json", 200, "[{}]")]
    staged_rows = []
    loaded_rows = [
        (0, "storage", "dim_move", -1, 0, 1, None, "of no change", None, None)
    ]
    for _, path, _, content in sorted(set(tables["landed_files"])):
        entity = next((name for name in _IDS if path.endswith(f"{name}.json")), "move")
        for position, element in enumerate(loads(content, list) or []):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                data = rng.choice([dumps(element)] * 8 + [rng.choice(MALFORMED_BODIES)])
                source = rng.choice(
                    [(path, position)] * 9 + [(None, None), (path, 10_000)]
                )
                staged_rows.append(
                    (
                        len(staged_rows),
                        rng.choice([entity] * 9 + ["stat"]),
                        data,
                        *source,
                        None,
                        START_TIME,
                    )
                )
    for change_id, entity, data, *_ in staged_rows:
        for (table, position), values in offered_rows(entity, data).items():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                written_values = rng.choice([values] * 8 + [None, (0, None, "", None)])
                target = "storage" if written_values else "quarantine"
                loaded_rows.append(
                    (
                        len(loaded_rows),
                        target,
                        table,
                        change_id,
                        position,
                        *(written_values or [None] * 4),
                        None,
                    )
                )
    return {
        "audit_crawl": crawl_rows,
        "audit_staged": staged_rows,
        "audit_loaded": loaded_rows,
    }
