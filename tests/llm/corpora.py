"""Helpers for building small synthetic corpora, plus reference word tokenizers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Record, make_df, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Ünï çödé 漢字 😀",
    "nul\x00byte",
    "x" * 5000,
]


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def unpunctuated_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def generate_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"e{rng.randrange(50)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential `doc_id` values starting at 0."""
    return make_docs_df(spark, enumerate(texts)).repartition(partitions)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def find_colliding_texts(spark: SparkSession, suffix: str = "") -> list[str]:
    """Return two texts that differ in their first word but have the same 32-bit Spark hash."""
    text = F.concat(F.md5(F.col("id").cast("string")), F.lit(suffix))
    by_hash = spark.range(400_000).groupBy(F.hash(text))
    collisions_df = by_hash.agg(
        F.sort_array(F.collect_list(text)).alias("texts")
    ).filter("size(texts) = 2")
    return collisions_df.agg(F.min("texts")).first()[0]


def with_extra_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in column_names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Record]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
