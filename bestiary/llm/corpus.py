"""Helpers for reading a corpus and keying its documents, even when ids are missing or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite key that identifies and orders documents. Rows with the same key are the same document.
KEY = ["ordinal", "variant"]

# Minimum on-disk size that justifies a separate task, and Spark's default input split size.
_MIN_TASK_BYTES = 2**20
_SPLIT_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def key_columns() -> list[Column]:
    """Return the :data:`KEY` columns. A text hash distinguishes different texts that share an id.

    Any number of rows may have a null id. A second hash distributes them over the last 2**32 ordinals, so they
    sort last and are distinguished by 64 hash bits in total.
    """
    text = F.coalesce("text", F.lit(""))
    surrogate_id = 2**63 - 1 - F.shiftrightunsigned(F.xxhash64(text), 32)
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id).alias("ordinal"),
        F.hash(text).alias("variant"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :data:`KEY` columns and a non-null ``text``."""
    return docs.select("doc_id", *key_columns(), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the :data:`KEY` columns and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive per-row work. Other inputs are unchanged."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if size_bytes < n_cores * _SPLIT_BYTES
        and 0 < len(df.inputFiles()) < n_partitions
        else df
    )
