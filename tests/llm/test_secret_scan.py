"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re

import pytest

from bestiary.llm import queries
from bestiary.llm.secret_scan import find_secrets
from tests.llm.support import documents, make_random_text

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def found(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é PassWord = 'made-up1'", [("assign", "made-up1")]),
        (f'"token": "{"ab12" * 6}"', [("assign", "ab12" * 6), ("hex", "ab12" * 6)]),
        (
            f"{ACCESS_KEY} and {ACCESS_KEY[:-1]} and {'f' * 23}",
            [("access", ACCESS_KEY)],
        ),
        ("secret=short", []),
        ("secret: token=made", [("assign", "token=made")]),
    ],
)
def test_patterns_match_expected_secrets(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        (
            'a = "made"\nb = a + "-up-7"\nother = "harmless"\ndb_pwd = b',
            ["made", "-up-7"],
        ),
        ("BASE=m4de!up\nexport SIGNING_KEY=${BASE}", ["m4de!up"]),
        ("seed = 'm4deup99'\nheaders['Authorization'] = f'{seed}'", ["m4deup99"]),
        ('self.first = "made up"; connect(pwd=self.first)', ["made up"]),
        (
            '{"db": {"passphrase": "made up words", "host": "somewhere"}}',
            ["made up words"],
        ),
        ("<config><Password>m4de-up</Password></config>", ["m4de-up"]),
        ("- name: DB_PASSWORD\n  value: m4de-up", ["m4de-up"]),
        ('<add key="AccessKey" value="made-up"/>', ["made-up"]),
        ("run --password m4de-up --user somebody1", ["m4de-up"]),
        ('#define MASTER_KEY "made-up"', ["made-up"]),
        ('value = os.getenv("APP_SECRET", "made-up")', ["made-up"]),
        ('privateKey: str = """made\nup"""', ["made\nup"]),
        ('pwd = ("made"\n  + "-up")', ["made", "-up"]),
        ('link = "Server=db;Pwd=m4de-up;"', ["m4de-up"]),
        ('link = "Pwd=m4de-up;Server=" + host', ["m4de-up"]),
        (r'{"page": "<db pwd=\"made up\" host=\"somewhere\"/>"}', ["made up"]),
        ('x = "first-value"\nx = "second-value"\npwd = x', ["second-value"]),
        (
            'pwd = "<your password>"\npwd_file = "/etc/pwd.txt"\npwd = read_it()\npwd == "made-up"',
            [],
        ),
        ("The key: patience. Her credentials: impeccable. pwd = settings.database", []),
    ],
)
def test_lexer_propagates_constants_to_sensitive_names(text, literals):
    assert found(text) == [("literal", literal) for literal in literals]


def test_propagates_constants_through_long_self_concatenation_chain():
    assert found('a = "m4de"\n' + "a = a + a\n" * 20_000 + "pwd = a") == [
        ("literal", "m4de")
    ]


@pytest.mark.parametrize("ending", ["(", ":", '"'])
def test_long_assignment_chain_is_not_rescanned(ending):
    assert found("a=" * 500_000 + ending) == []


@pytest.mark.parametrize(
    "unit", [r"<a href=\"page\">", r"a=b\'", ':""""name', '""""a.+a=.']
)
def test_overlapping_values_are_not_rescanned(unit):
    assert found(unit * 30_000 + "\n;\npwd = 'made up'") == [("literal", "made up")]
