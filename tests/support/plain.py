"""Plain Python reference implementations of the jobs that can't be expressed in SQL."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from types import SimpleNamespace

from bestiary.model import DECLARED_PATHS
from tests.support.tables import read_rows

ERROR_PRECEDENCE = [
    "unreadable",
    "missing_key",
    "bad_element",
    "path_too_short",
    "bad_url",
]

# Each entity's link table and the array field that populates it.
ARRAY_FIELDS_BY_ENTITY = {
    "creature": ("creature_stat", "stats"),
    "creature-species": ("creature_generation", "varieties"),
    "move": ("creature_move", "learned_by_creature"),
    "type": ("creature_type", "creature"),
}


def loads(text: str | None, expected_type: type = dict) -> object:
    """Parse JSON with floats as exact decimals. Return None if it is malformed or not of the expected type."""
    try:
        value = json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def get_nested_value(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_integer(value: object, bits: int = 64) -> int | None:
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def parse_list(value: object, parse_element: Callable[[object], object]) -> list | None:
    return list(map(parse_element, value)) if isinstance(value, list) else None


def reduce_document(
    body: str | None, paths: Sequence[str]
) -> tuple[dict | None, str | None]:
    """Project a JSON body onto ``paths``, returning ``(document, None)``, or ``(None, reason)`` if it is rejected."""
    document, errors = loads(body), set()
    if document is None:
        return None, "unreadable"

    def project(node: object, key_paths: list[list[str]]) -> dict:
        if not isinstance(node, dict):
            errors.add("bad_element")
            return {}
        projected = {}
        for key in dict.fromkeys(key_path[0] for key_path in key_paths):
            subpaths = [key_path[1:] for key_path in key_paths if key_path[0] == key]
            value = node.get(key)
            if key not in node:
                errors.add("missing_key")
            elif [] in subpaths and isinstance(value, (dict, list)) and value != []:
                errors.add("path_too_short")
            elif key == "url":
                projected["id"] = parse_integer(f"/{string(value)}".split("/")[-2])
                errors.update(["bad_url"] if projected["id"] is None else [])
            elif isinstance(value, list):
                projected[key] = [project(element, subpaths) for element in value]
            else:
                projected[key] = (
                    project(value, subpaths) if isinstance(value, dict) else value
                )
        return projected

    reduced = project(document, [path.split(".") for path in paths])
    errors.update("missing_key" for key in ("id", "name") if key not in document)
    if errors:
        return None, min(errors, key=ERROR_PRECEDENCE.index)
    return {"id": document["id"], "name": document["name"], **reduced}, None


def offered_rows(entity: str, data: str | None) -> dict[tuple[str, int], tuple | None]:
    """Map each ``(table, position)`` of a document to ``(ref_id, creature_id, name, base_stat)``, or None if invalid."""
    document, rows = loads(data), {}
    doc_id = parse_integer(get_nested_value(document, "id"))
    name = string(get_nested_value(document, "name"))
    if entity in ("creature", "generation", "move", "stat", "type"):
        rows[f"dim_{entity}", 0] = (
            None if None in (doc_id, name) else (doc_id, None, name, None)
        )
    table, array_field = ARRAY_FIELDS_BY_ENTITY.get(entity, ("", ""))
    for position, element in enumerate(
        parse_list(get_nested_value(document, array_field), lambda element: element)
        or []
    ):
        creature_id = parse_integer(get_nested_value(element, "creature", "id"))
        link = {
            "creature_stat": (
                parse_integer(get_nested_value(element, "stat", "id")),
                doc_id,
                parse_integer(get_nested_value(element, "base_stat"), bits=32),
            ),
            "creature_generation": (
                parse_integer(get_nested_value(document, "generation", "id")),
                creature_id,
            ),
            "creature_move": (doc_id, parse_integer(get_nested_value(element, "id"))),
            "creature_type": (doc_id, creature_id),
        }[table]
        rows[table, position] = (
            None if None in link else (*link[:2], None, *(link[2:] or [None]))
        )
    return rows


def get_latest_successful_responses(
    responses: Iterable[SimpleNamespace],
) -> dict[tuple, SimpleNamespace]:
    ordered = sorted(responses, key=lambda row: (row.fetched_at, row.response_id))
    return {(row.run_id, row.url): row for row in ordered if row.http_status == 200}


def reduce_responses(
    data_dir: str,
) -> Iterator[tuple[SimpleNamespace, dict | None, str | None]]:
    """Yield the latest successful response per run and URL, with its reduced document or rejection reason."""
    for row in get_latest_successful_responses(
        read_rows(data_dir, "api_responses")
    ).values():
        yield row, *reduce_document(row.body, DECLARED_PATHS.get(row.endpoint, ()))


def expected_processed_documents(data_dir: str) -> Iterator[tuple]:
    linked_id_paths = {
        "creature": ("stats", "stat", "id"),
        "creature-species": ("varieties", "creature", "id"),
        "move": ("learned_by_creature", "id"),
        "type": ("creature", "creature", "id"),
    }

    def extract_linked_ids(
        document: dict, array_field: str = "", *path: str
    ) -> list | None:
        return parse_list(
            document.get(array_field),
            lambda element: parse_integer(get_nested_value(element, *path)),
        )

    for row, document, _ in reduce_responses(data_dir):
        if document:
            yield (
                *(
                    row.run_id,
                    row.url,
                    row.endpoint,
                    parse_integer(document["id"]),
                    string(document["name"]),
                ),
                parse_integer(get_nested_value(document, "generation", "id")),
                extract_linked_ids(document, *linked_id_paths.get(row.endpoint, ())),
                parse_list(
                    document.get("stats"),
                    lambda element: parse_integer(element["base_stat"], bits=32),
                ),
            )


def creature_details(data_dir: str, paths: Sequence[str]) -> Iterator[tuple]:
    def parse_ref(value: object) -> tuple | None:
        return (parse_integer(value["id"]),) if isinstance(value, dict) else None

    def parse_move(entry: dict) -> tuple:
        return parse_ref(entry["move"]), parse_list(
            entry["details"], lambda detail: (parse_integer(detail["level"]),)
        )

    creature_responses = (
        row
        for row in read_rows(data_dir, "api_responses")
        if row.endpoint == "creature"
    )
    for row in get_latest_successful_responses(creature_responses).values():
        if document := reduce_document(row.body, paths)[0]:
            yield (
                *(
                    row.run_id,
                    row.url,
                    parse_integer(document["id"]),
                    string(document["name"]),
                ),
                parse_list(
                    document["types"],
                    lambda entry: (
                        parse_integer(entry["slot"]),
                        parse_ref(entry["type"]),
                    ),
                ),
                parse_list(document["moves"], parse_move),
                string(get_nested_value(document, "images", "front view")),
            )


def expected_reconciliation(data_dir: str) -> Iterator[tuple]:
    listings = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "listing_pages"),
        key=lambda row: (row.fetched_at, row.page_id),
    ):
        if row.run_id is not None:
            pages = listings[row.run_id, row.endpoint]
            page = loads(row.body)
            urls = parse_list(
                get_nested_value(page, "results"),
                lambda element: string(get_nested_value(element, "url")),
            )
            if (
                row.http_status == 200
                and parse_integer(get_nested_value(page, "count")) is not None
                and urls is not None
            ):
                pages[row.page_offset] = urls
    responses = get_latest_successful_responses(read_rows(data_dir, "api_responses"))
    for (run_id, endpoint), pages in listings.items():
        listed_urls = set().union(*pages.values()) - {None}
        bodies = [
            responses[run_id, url].body
            for url in listed_urls
            if (run_id, url) in responses
        ]
        counts_by_validity = Counter(
            reduce_document(body, DECLARED_PATHS.get(endpoint, ()))[1] is None
            for body in bodies
        )
        yield run_id, endpoint, len(listed_urls), counts_by_validity[
            True
        ], counts_by_validity[False], len(listed_urls) - len(bodies)


def expected_staged_elements(data_dir: str) -> dict[tuple, object]:
    """Return the elements expected in staging, keyed by file name, position, entity and document ID."""
    writes = sorted(read_rows(data_dir, "landed_files"), key=lambda row: -row.file_id)
    return {
        (
            path,
            position,
            entity,
            parse_integer(get_nested_value(element, "id")),
        ): element
        for path, content in {row.path: row.content for row in writes}.items()
        for entity in DECLARED_PATHS
        if path.endswith(f"{entity}.json")
        for position, element in enumerate(loads(content, list) or [])
    }


def frozen(value: object) -> object:
    """Convert a JSON value to a hashable form that distinguishes ``true`` from ``1``."""
    if isinstance(value, dict):
        return frozenset((key, frozen(member)) for key, member in value.items())
    return (
        ("list", *map(frozen, value))
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def distinct_documents(data_dir: str) -> Iterator[tuple]:
    change_ids_by_document = defaultdict(list)
    for row in read_rows(data_dir, "staged_docs"):
        document = loads(row.data)
        if (
            row.change_type == "INSERT"
            and (doc_id := parse_integer(get_nested_value(document, "id"))) is not None
        ):
            change_ids_by_document[row.entity, doc_id, frozen(document)].append(
                row.change_id
            )
    for (entity, doc_id, _), change_ids in change_ids_by_document.items():
        yield min(change_ids), entity, doc_id, len(change_ids)
