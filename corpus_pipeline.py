"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and resample.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, mixing, near_duplicates, pseudonyms, toxicity
from tillhouse.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    held_out,
    get_pseudonym_key,
    configure_for_text,
)
from tillhouse.storage.scratch import ScratchDirectory, materialize


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def _unwrap_rows(docs: DataFrame) -> DataFrame:
    """Flatten `row` with the new text, updating `n_chars` (if present) where the text changed."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.schema["row"].dataType.names:
        text_changed = F.col("text") != F.col("row.text")
        n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return docs.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop the documents it predicts to be toxic.

    All documents are kept if there are no usable labels.
    """
    model = toxicity.fit(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        toxicity.score(_wrap_rows(docs), model).filter("predicted = 0").select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group.

    Null and empty texts are not grouped.
    """
    configure_for_text(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% `benchmark` overlap and strip smaller overlaps from the rest.

    Null and empty texts are kept. Nothing is removed if the benchmark is empty.
    """
    overlap_df = decontamination.mark_overlap(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(decontamination.remove_overlap(overlap_df))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in the text with pseudonyms. All rows are kept and null texts remain null."""
    return _unwrap_rows(
        pseudonyms.pseudonymize(
            _wrap_rows(docs), get_pseudonym_key(configure_for_text(spark))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy, numbered in `copy`.

    Documents with no words are never sampled.
    """
    configure_for_text(spark)
    sized_df = mixing.measured(docs)
    mix_df = mixing.explode_copies(
        mixing.allocate_copies(
            sized_df, mixing.assign_cyclic_weights(sized_df, SOURCE_WEIGHTS)
        )
    )
    return mix_df.drop("source_size", "target", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDirectory(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
