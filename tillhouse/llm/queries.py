"""Queries that apply each operator to a full table, exposed as functions of (spark, data_dir).

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text), each as NAME.parquet.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    chat,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    pseudonyms,
    repeats,
    search,
    toxicity,
)
from tillhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.policy import MB
from tillhouse.session import configure_session
from tillhouse.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "piece_bpe_32k.model"

KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
DEMONSTRATION_KEY = "public key for trying out pseudonyms"

# Text rows are wide, so the default batch sizes would use too much memory.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * MB,
    "spark.sql.parquet.columnarReaderBatchSize": 1024,
}

log = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, tuning the session for text without overriding user settings."""
    return read_table(configure_for_text(spark), data_dir, table_name)


def configure_for_text(spark: SparkSession) -> SparkSession:
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark)


def read_reference_sql(query_name: str) -> str:
    """Read a query's DuckDB reference SQL from this module's directory."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return DEMONSTRATION_KEY


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 100th document."""
    docs = read_corpus_table(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % 100 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and with which items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.mark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a major license family, and all licenses detected."""
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    family_matches = F.filter("matches", lambda match: match.template.isin(family_ids))
    return licenses.scan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches.first_word).alias("first_word"),
        F.array_max(family_matches.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(family_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = mixing.measured(read_corpus_table(spark, data_dir))
    allocations = mixing.allocate_copies(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out())
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its PII findings."""
    masked = pseudonyms.pseudonymize(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )
    return masked.select(
        "doc_id", "text", F.size("findings").alias("n_findings"), "findings"
    )


def formatted_conversations(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format text conversations and compute digests from the formatted output.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return chat.compute_conversation_digests(
        chat.format_conversations(chat.with_text_parts(turns), tokenizer_path)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated spans of 50 or more words, and its text with copies removed."""
    cleaned = repeats.remove_copied_spans(
        repeats.mark_repeats(read_corpus_table(spark, data_dir))
    )
    span_cols = ["repeated_spans", "copied_spans"]
    return cleaned.select("doc_id", "n_repeated", "n_copied", *span_cols, "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    groups = near_duplicates.find_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(4, 80)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
