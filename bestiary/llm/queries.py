"""Report queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm.chat import format_conversations
from bestiary.llm.corpus import in_fold, read_table
from bestiary.llm.decontamination import find_contamination
from bestiary.llm.language import identify_languages, train_language_model
from bestiary.llm.licenses import scan_licenses
from bestiary.llm.near_duplicates import group_near_duplicates
from bestiary.llm.packing import pack_documents
from bestiary.llm.repeats import remove_repeats
from bestiary.llm.scoring import score_documents
from bestiary.llm.secret_scan import PATTERN_KINDS, scan_secrets
from bestiary.llm.tokenizing import Vocabulary

# Tokenizer file for the training sequences (relative to TOKENIZER_DIR) and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def load_training_vocabulary() -> Vocabulary:
    return Vocabulary.from_file(TOKENIZER_FILE, word_by_word=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text in spans of 100+ bytes, with a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a hash of the full-match spans for the base patterns."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter(secrets, span -> span.kind IN {PATTERN_KINDS})"
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document segment's position in the 2,048-token training sequences, with a checksum of its ids."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), load_training_vocabulary(), END_ID
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the number of matched items and the overlapping spans."""
    results = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return results.selectExpr(
        "doc_id",
        "contaminated",
        "size(array_distinct(overlaps.item_id)) AS n_items",
        "overlaps",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses named or quoted in each document, with their match positions."""
    results = scan_licenses(read_table(spark, data_dir, "documents"))
    return results.selectExpr("doc_id", "matches.license AS licenses", "matches")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained with 20% of the documents held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard similarity threshold on five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with valid roles, and report the repairs applied."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
