"""Profile the JSON paths and value types in the raw documents, at any nesting depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.frames import repartition_small_scan
from bestiary.operators.json_profile import profile_json
from bestiary.plans.extraction.documents import filter_successful
from bestiary.sources.inputs import read_input


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first-seen time of each JSON path and value type per endpoint, to detect schema drift.

    Paths use dot notation with ``[]`` for each array level, as in ``stats[].stat.url``. Log rows are
    deduplicated so that each successful response is counted once; retries are counted separately.
    """
    responses = filter_successful(read_input(spark, data_dir, "api_responses"))
    documents = responses.select(
        "response_id", "endpoint", "fetched_at", "body"
    ).distinct()
    return profile_json(
        repartition_small_scan(documents, responses), "endpoint", "body", "fetched_at"
    )
