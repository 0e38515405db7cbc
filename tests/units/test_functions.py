"""Tests for JSON, URL and timestamp parsing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import strategies as st

from bestiary.functions import urls
from bestiary.functions.projection import Projection
from bestiary.operators.frames import create_local_df
from bestiary.plans.extraction.documents import reduce_documents
from tests.support import plain


def make_text_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "text string")


def collect_reduced_documents(
    spark, bodies: list[str], paths: list[str]
) -> list[tuple]:
    responses_df = make_text_df(spark, bodies).selectExpr(
        "'any' AS endpoint", "text AS body"
    )
    return [
        (plain.loads(row.document), row.reason)
        for row in reduce_documents(responses_df, {"any": paths}).collect()
    ]


@pytest.mark.parametrize("paths", [["a..b"], [""], ["a.url", "a.id"]])
def test_projection_rejects_invalid_paths(paths):
    with pytest.raises(ValueError):
        Projection(paths).text("doc")


_VALUES = st.recursive(
    st.sampled_from([None, True, 3, "x", "/a/5/"]),
    lambda children: st.lists(children, max_size=2)
    | st.fixed_dictionaries({"a": children}, optional={"b": children, "url": children}),
    max_leaves=8,
)
_PATHS = st.sampled_from(["a", "a.a", "a.b", "a.url", "a.a.a", "a.a.url", "a.b.a"])
