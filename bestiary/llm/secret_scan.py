"""Detect and redact credentials in text.

Three regexes cover the simple cases. Each text is also lexed into assignments (:mod:`bestiary.llm.assignments`).
Forward constant propagation resolves the full value of every target, which is scored by the sensitivity of the
target's name. The score is then propagated back to each literal that contributed to the value, even if that literal
was first assigned to a non-sensitive name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.assignments import Assignment, parse_assignments
from bestiary.llm.corpus import repartition_small_input, text_or_empty

REDACTED = "[REDACTED]"

_PLAIN_ASSIGNMENT = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind of secret to its regex, the capture group holding the secret, and that group's minimum length.
_PATTERNS = {
    "assign": (re.compile(_PLAIN_ASSIGNMENT), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
_KINDS = (*PATTERN_KINDS, "literal")

# Texts without a match can be skipped, since neither the regexes nor the lexer would find anything in them.
_PREFILTER_PATTERN = r"""[:=>(]|--|#define|ENV[ \t]|AKIA|[0-9a-f]{24}"""

# Patterns over the words of a target's name, with the likelihood that it holds a secret. The first match is used.
_SENSITIVITY_WEIGHTS = (
    (
        re.compile(
            r"\b(id|name|path|file|dir|url|type|length|size|count|field|label|header|prompt|hint)$"
        ),
        0.0,
    ),
    (
        re.compile(
            r"\b(public|primary|foreign|sort|cache|partition) key|tokeniz|^key$"
        ),
        0.0,
    ),
    (re.compile(r"pass ?(word|wd|phrase)|\bpwd\b|(secret|token|credential)s?\b"), 1.0),
    (
        re.compile(
            r"(api|access|private|signing|encryption|master|auth) ?key|\bauthorization\b"
        ),
        1.0,
    ),
    (re.compile(r"\b(key|pass|auth|salt|bearer|dsn)\b"), 0.6),
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|%\(?\w*\)?s?|[x*.#_-]+|none|null|nil|true|false|undefined|(your|my)[ _-].*"
    r"|(change|replace)[ _-]?me|example|placeholder|password|secret|required|optional"
)
_MIN_SECRET_LENGTH = 6

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class _ValueFeatures(NamedTuple):
    """The features used to score a constant. They stay small no matter how often constants are concatenated."""

    length: int
    characters: frozenset[str]
    quoted: bool


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` found in its full text, without a shuffle.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, and a ``score``.
    Secrets are ordered by start, then by kind: ``assign``, ``access`` and ``hex`` for regex matches, which score 1,
    and ``literal`` for additional lexer findings that score at least ``min_score``. With ``whole_matches``, an
    ``assign`` span covers the full regex match, from the keyword to the end of the value.

    Null and empty texts have no secrets. Rows are processed independently: duplicate rows produce duplicate results,
    null ids are preserved, and empty input returns no rows.
    """
    return repartition_small_input(docs).select(
        "doc_id",
        _secret_spans(text_or_empty(), min_score, whole_matches).alias("secrets"),
    )


def redact_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with :data:`REDACTED`, preserving all rows, columns and nulls."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        is_candidate = _may_contain_secrets(texts)
        redacted = [
            _redact_spans(text, find_secrets(text, min_score))
            for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))

    return repartition_small_input(docs).withColumn(
        "text", redact(F.make_valid_utf8("text"))
    )


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Span]:
    """Return the secrets in a single text, as described in :func:`scan_secrets`."""
    matches = [
        (kind, match.span(), match.span(group))
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    spans = [
        Span(kind, *(match_range if whole_matches else value_range), 1.0)
        for kind, match_range, value_range in matches
    ]
    matched_ranges = {value_range for _, _, value_range in matches}
    literals = {
        (span.start, span.end): span
        for span in _score_literals(text)
        if span.score >= min_score
    }
    spans += [
        span
        for value_range, span in literals.items()
        if value_range not in matched_ranges
    ]
    return sorted(
        spans, key=lambda span: (span.start, _KINDS.index(span.kind), span.end)
    )


def _secret_spans(text: Column, min_score: float, whole_matches: bool) -> Column:
    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _may_contain_secrets(texts).to_pylist())
        spans = [
            find_secrets(text.as_py(), min_score, whole_matches) if is_candidate else []
            for text, is_candidate in rows
        ]
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return scan(text)


def _may_contain_secrets(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _score_literals(text: str) -> Iterator[Span]:
    features: dict[Assignment, _ValueFeatures] = {}
    for assignment in parse_assignments(text):
        assignment.literals = [
            span
            for span in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        parts = [
            _ValueFeatures(
                len(literal_text), frozenset(literal_text), assignment.quoted
            ),
            *map(features.get, assignment.sources),
        ]
        lengths, characters, quoted = zip(*parts)
        features[assignment] = _ValueFeatures(
            min(sum(lengths), len(text)), frozenset().union(*characters), any(quoted)
        )

    scores = {
        assignment: _score_sensitivity(assignment.target) * _score_plausibility(value)
        for assignment, value in features.items()
    }
    for assignment in reversed(features):
        for source in assignment.sources:
            scores[source] = max(scores[source], scores[assignment])
        for start, end in assignment.literals:
            yield Span("literal", start, end, scores[assignment])


def _score_sensitivity(target: str) -> float:
    words = " ".join(_NAME_WORDS.findall(target)).lower()
    return next(
        (weight for pattern, weight in _SENSITIVITY_WEIGHTS if pattern.search(words)),
        0.0,
    )


def _score_plausibility(features: _ValueFeatures) -> float:
    """Score how much a value resembles a secret. Unquoted words may be prose, so they need digits or symbols to qualify."""
    if features.length < _MIN_SECRET_LENGTH:
        return 0.0
    characters = features.characters - frozenset(" .!?:_-")
    char_classes = {
        (character.isalpha(), character.isdigit()) for character in characters
    }
    diversity = max(len(char_classes) - 1, 0) / 2
    return 0.7 + 0.3 * diversity if features.quoted else 0.3 + 0.7 * diversity


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], REDACTED]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
