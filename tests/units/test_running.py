"""Tests for the CLI, session configuration and consumer supervision."""

from __future__ import annotations

import datetime as dt

import pytest

from bestiary.cli import build_parser


def test_cli_options_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(
        ["daily_generation_check", "data", "--day", "2024-03-10"]
    ).day == dt.date(2024, 3, 10)
    assert parse(["move_pair_counts", "data", "--min-shared", "3"]).min_shared == 3
    assert parse(["refresh_storage", "data"]).every is None
