"""A lexer for assignments in source code and configuration files.

It is language-agnostic because snippets are embedded in prose. It finds an assignment target, then parses the terms
that follow it: strings, unquoted values and references, joined by concatenation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      (?<![\w.$-]) ([\w.$-]++) ["']? \]? (?: :[ ]?[\w&.]++ (?=[ ]=[ ]) )?   # name, "name", a["name"], name: type
        [ \t]*+ (?: := | => | =(?!=) | :(?![:/]) )
    | < ([\w.:-]++) > (?=[^<\s])                                            # <name>value</name>
    | (?: (?<!\S)-- | \#define[ \t]++ | \bENV[ \t]++ ) (\w[\w-]*+) [ \t]++ (?![-=])
    | \( [ \t]*+ ["'] ([\w.-]++) ["'] [ \t]*+ , (?=[ \t]*+["'])             # getenv("name", "default")
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [ \t]*+ (?: \(\s*+ | \\\r?\n[ \t]*+ )?
    (?: [rbfuRBFU@]{0,2} (?P<quote> "{3} | '{3} ) (?P<block> (?s:.*?) ) (?P=quote)
      | [rbfuRBFU@]{0,2} (?P<mark> ["'`] ) (?P<string> (?: \\. | (?!(?P=mark)) [^\\\n] )*+ ) (?P=mark)
      | (?P<inner> \\["'] ) (?P<escaped> .*? ) (?P=inner)
      | \$ [{(]? (?P<variable> [A-Za-z_][\w.]*+ ) [})]? (?![^\s,;)\]}])
      | (?P<bare> [^\s"'`,;&(){}\[\]<>]++ ) (?P<call> [(\[] )?
    )
    """,
    re.VERBOSE,
)
_QUOTED = ("block", "string", "escaped")
_CONCATENATION = re.compile(
    r"""\s*+(?:\+|\.\.?(?=[\s"'$])|\|\|)\s*+ | (?<!\\)[ \t]*+(?=["'])""", re.VERBOSE
)
_INTERPOLATION = re.compile(
    r"[$#]?\{\{?[ ]*+([A-Za-z_][\w.]*+)[ ]*+\}\}?|^\$([A-Za-z_]\w*+)$"
)
_ATTRIBUTE = re.compile(r"[A-Za-z_]++(?:\.[A-Za-z_]\w*+)++")

# Config lists define each setting as two key-value pairs: one of these fields holds its name, followed by ``value``.
_NAME_FIELDS = {"name", "key"}


@dataclass(eq=False)
class Assignment:
    """An assignment target, the spans of the literals in its value, and the earlier assignments it references."""

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    quoted: bool = False


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` from left to right, including those inside strings and comments.

    A reference resolves to the most recent earlier assignment to that name. Unresolved references are ignored.
    """
    symbols: dict[str, Assignment] = {}
    parsed_by: dict[int, Assignment] = {}
    previous, position = None, 0
    while target := _TARGET.search(text, position):
        assignment = Assignment(target[target.lastindex].lstrip("$-"))
        if (
            assignment.target.lower() == "value"
            and previous
            and previous.target.lower() in _NAME_FIELDS
        ):
            assignment.target = "".join(
                text[start:end] for start, end in previous.literals
            )
        position = _parse_value(text, target.end(), assignment, symbols, parsed_by)
        symbols[_unqualified_name(assignment.target)] = previous = assignment
        yield assignment


def _parse_value(
    text: str,
    start: int,
    assignment: Assignment,
    symbols: dict[str, Assignment],
    parsed_by: dict[int, Assignment],
) -> int:
    """Parse the terms at ``start`` into ``assignment`` and return the offset at which to resume scanning for targets.

    Scanning resumes at the value itself, since strings can contain assignments. Two rules keep the run time linear.
    First, only the last name in an unquoted term is rescanned. Second, ``parsed_by`` maps each term's end offset to the
    assignment that parsed past it, so a value that overlaps an earlier one adds it as a source instead of reparsing it.
    """
    resume_position = position = start
    while term := _TERM.match(text, position):
        kind = term.lastgroup
        names, is_literal = _classify_term(kind, term[kind], symbols)
        assignment.sources += [
            symbols[name] for name in map(_unqualified_name, names) if name in symbols
        ]
        assignment.quoted |= kind in _QUOTED
        if is_literal:
            assignment.literals.append(term.span(kind))
        if term["bare"] and position == start:
            resume_position = (
                term.start("bare") + max(map(term["bare"].rstrip(":=").rfind, ":=")) + 1
            )
        if not (concat_match := _CONCATENATION.match(text, term.end())):
            break
        if (
            first_assignment := parsed_by.setdefault(term.end(), assignment)
        ) is not assignment:
            assignment.sources.append(first_assignment)
            break
        position = concat_match.end()
    return resume_position


def _classify_term(
    kind: str, content: str, symbols: dict[str, Assignment]
) -> tuple[list[str], bool]:
    """Return the names that a term references and whether it contains literal text."""
    if kind in _QUOTED:
        placeholders = _INTERPOLATION.finditer(content)
        return [match[match.lastindex] for match in placeholders], bool(
            _INTERPOLATION.sub("", content)
        )
    if kind == "variable" or _is_reference(content, symbols):
        return [content], False
    return [], kind != "call"


def _is_reference(token: str, symbols: dict[str, Assignment]) -> bool:
    return (
        _unqualified_name(token) in symbols or _ATTRIBUTE.fullmatch(token) is not None
    )


def _unqualified_name(name: str) -> str:
    """Strip the qualifier, so that ``self.key`` and ``config.key`` resolve to the same name."""
    return name.rpartition(".")[2]
