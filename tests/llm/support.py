"""Helpers for building synthetic test documents."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.frames import create_local_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "ordinal",
    "variant",
    "row",
    "score",
    "size",
    "start",
    "position",
    "count",
    "guess",
    "block",
    "part",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, a duplicate row, two texts with one ID, and null or extreme IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (904, make_random_text(904, 40_000)),
        (905, make_random_text(905, 40)),
        (905, make_random_text(905, 40)),
        (906, make_random_text(906, 30)),
        (906, make_random_text(907, 30)),
        (None, make_random_text(908, 30)),
        (-(2**62), "Ünï 日本語 \U0001f600 \x00 mixed Case"),
        (2**62 + 1, "x" * 700),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add every column in ``CONFLICTING_COLUMN_NAMES``."""
    return create_local_df(spark, rows, schema).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_CASE))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
