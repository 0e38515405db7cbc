"""Project nested documents onto declared paths with a single Spark SQL expression.

A path is a dot-separated list of keys. At an array, the rest of the path applies to each element. Paths with a common
prefix are merged, a null or scalar found before the end of a path is copied, and a ``url`` is replaced by its ``id``.

The expression builds the projected JSON string in one traversal and emits a control character as an error marker
wherever projection fails. Valid JSON never contains unescaped control characters, so the output alone shows whether
the document was valid and, if not, which errors it has.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from bestiary.functions.json_values import (
    has_elements,
    is_object,
    to_json_text,
    build_struct_type,
)
from bestiary.functions.sql_text import case_when, quote_identifier, literal
from bestiary.functions.urls import segment_id

# Reasons a projection can fail, in priority order. If several apply, the first is reported.
ERROR_REASONS = ("missing_key", "bad_element", "path_too_short", "bad_url")
_ERROR_MARKERS = {
    reason: f"chr({code})" for code, reason in enumerate(ERROR_REASONS, start=1)
}


@dataclass
class _PathNode:
    """A node in the path trie, recording whether a path ends here and its children by key."""

    ends_path: bool = False
    below: dict[str, _PathNode] = field(default_factory=dict)


class Projection:
    """A projection onto ``paths`` that also copies the top-level ``keep`` keys unchanged."""

    def __init__(self, paths: Iterable[str], keep: Sequence[str] = ("id", "name")):
        self._keep = list(keep)
        self._root = _PathNode()
        for path in paths:
            keys = path.split(".")
            if not all(keys):
                raise ValueError(f"path {path!r} has an empty key")
            if keys[0] not in keep:
                node = self._root
                for key in keys:
                    node = node.below.setdefault(key, _PathNode())
                node.ends_path = True

    @property
    def keys(self) -> list[str]:
        """The top-level keys that the projection reads."""
        return self._keep + list(self._root.below)

    def text(self, document: str) -> str:
        """Return SQL for the projected JSON of ``document``, a struct with a variant field for each of :attr:`keys`.

        Validate the result with :func:`error_reason_sql` before using it.
        """
        return f"if({document} IS NULL, NULL, {_project_object(document, self._root, 0, self._keep)})"


def error_reason_sql(text: str) -> str:
    """Return SQL that evaluates to the error reason for a projected ``text``, or NULL if it is valid."""
    error_branches = [
        (f"contains({text}, {_ERROR_MARKERS[reason]})", literal(reason))
        for reason in ERROR_REASONS
    ]
    return case_when([(f"{text} IS NULL", "'unreadable'"), *error_branches])


def _project_object(
    struct: str, node: _PathNode, depth: int, keep: Sequence[str] = ()
) -> str:
    if "url" in node.below and "id" in (*node.below, *keep):
        raise ValueError(
            "a url becomes id, so one object can't keep both its url and its id"
        )
    field_exprs = {
        key: f"{struct}.{quote_identifier(key)}" for key in (*keep, *node.below)
    }
    members = []
    for key, value in field_exprs.items():
        member = (
            _copy_member(key, value)
            if key in keep
            else _project_member(key, value, node.below[key], depth)
        )
        members.append(
            f"if({value} IS NULL, {_ERROR_MARKERS['missing_key']}, {member})"
        )
    return f"concat('{{', concat_ws({', '.join([literal(','), *members])}), '}}')"


def _project_member(key: str, value: str, node: _PathNode, depth: int) -> str:
    member = _url_as_id(value) if key == "url" else _copy_member(key, value)
    if node.below:
        member = f"coalesce({_project_nested(key, value, node, depth)}, {member})"
    if node.ends_path:
        member = f"if({is_object(value)} OR {has_elements(value)}, {_ERROR_MARKERS['path_too_short']}, {member})"
    return member


def _project_nested(key: str, value: str, node: _PathNode, depth: int) -> str:
    """Project an object or array member, treating an object as a single-element array. Scalars yield NULL."""
    schema = build_struct_type(dict.fromkeys(node.below, "variant"))
    is_obj, item = is_object(value), f"item{depth}"
    items = f"if({is_obj}, array(try_cast({value} AS {schema})), try_cast({value} AS array<{schema}>))"
    projected_item = f"if({item} IS NULL, {_ERROR_MARKERS['bad_element']}, {_project_object(item, node, depth + 1)})"
    joined = f"array_join(transform({items}, {item} -> {projected_item}), ',')"
    return f"concat({_json_key_prefix(key)}, if({is_obj}, '', '['), {joined}, if({is_obj}, '', ']'))"


def _copy_member(key: str, value: str) -> str:
    return f"concat({_json_key_prefix(key)}, {to_json_text(value)})"


def _url_as_id(value: str) -> str:
    resource_id = segment_id(f"CAST({value} AS string)")
    return f"concat({_json_key_prefix('id')}, coalesce(CAST({resource_id} AS string), {_ERROR_MARKERS['bad_url']}))"


def _json_key_prefix(key: str) -> str:
    return literal(json.dumps(key) + ":")
