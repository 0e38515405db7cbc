"""Test data, pure-Python reference implementations of the jobs, and result comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
