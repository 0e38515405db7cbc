"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
the columns of ``docs``, including extra ones. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm.corpus import read_table
from bestiary.llm.decontamination import drop_contaminated
from bestiary.llm.language import filter_by_language_score, train_language_model
from bestiary.llm.near_duplicates import drop_near_duplicates
from bestiary.llm.packing import pack_documents
from bestiary.llm.queries import END_ID, load_training_vocabulary
from bestiary.llm.secret_scan import redact_secrets
from bestiary.llm.workspace import limit_buffer_sizes
from bestiary.sources.scratch import IterationState, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on rows with a ``lang`` label, and drop texts that clearly match none of its languages.

    Texts that are null, empty, have no letters or tie between languages are dropped. Ids are ignored, and
    duplicate rows get the same result. If no row has a ``lang``, every text containing a letter is kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Identical rows collapse into one, null ids sort last, and a text that is null or has no words is its own cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Each row is checked by its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and a null text has a null length."""
    return _compute_in_small_batches(
        redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, and add a checksum of each segment's token ids.

    Duplicate rows and rows without an id are packed too. A null text produces only the end token.
    """
    segments = _compute_in_small_batches(
        pack_documents(docs, load_training_vocabulary(), END_ID)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


def _compute_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a step that sends the corpus through Python workers, with limited buffer sizes.

    If evaluated lazily, the step would use the caller's batch size instead.
    """
    with limit_buffer_sizes(df.sparkSession):
        return materialize(df)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared checkpoint folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs, _ = state.advance(stage(spark, docs, sf_dir), rows_written="count(*)")
    return docs
