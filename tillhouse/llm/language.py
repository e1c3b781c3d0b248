"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. Other words
get the mean score of their longest in-vocabulary n-grams. The language with the highest total is
predicted. This is the HeLI method (Jauhiainen et al., VarDial 2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    count_pairs,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.batches import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    rebatch_by_size,
    valid_utf8_text,
)
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.words import ALPHABETIC_RULE, TokenizedTexts, hash_bytes
from tillhouse.policy import MB
from tillhouse.storage.scratch import ScratchDirectory, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Sentinel value of `n` for whole-word features.
WHOLE_WORD_N = 0

MAX_LANGUAGES = 2_000
MAX_FEATURES = 6_000_000
# Smoothing: a feature unseen in a language gets the cutoff frequency divided by this factor.
UNSEEN_FACTOR = 4
COUNT_BATCH_BYTES = 8 * MB


def fit(docs: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """Fit the model on every word of the documents with non-null `text` and `lang`.

    Each output row has a `lang`, a `feature` of `n` characters (0 for a whole word) and its `gain`:
    the log ratio of its frequency to that of an unseen feature. Words are padded with spaces before
    extracting n-grams. A relative frequency cutoff limits the model to at most `max_features`
    features; words below the cutoff are scored by their n-grams.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), valid_utf8_text()).dropna()
    partial_counts_df = map_arrow_partitions(
        labelled_df, _count_words, "lang string, word string, uses bigint"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
            F.sum("uses").alias("uses")
        )
        feature_counts_df = scratch.keep(_count_features(word_counts_df))
        totals_df = feature_counts_df.groupBy("lang", "n").agg(
            F.sum("uses").alias("total")
        )
        n_languages, max_total = totals_df.agg(
            F.count_if(F.col("n") == WHOLE_WORD_N), F.max("total")
        ).first()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values; {MAX_LANGUAGES} are possible"
            )
        min_frequency = max(
            n_languages * (MAX_NGRAM_LENGTH + 1) / max_features, 1 / (max_total or 1)
        )
        frequency = F.col("uses") / F.col("total")
        gain = F.log(frequency) - math.log(min_frequency / UNSEEN_FACTOR)
        frequent_df = feature_counts_df.join(
            F.broadcast(totals_df), ["lang", "n"]
        ).where(frequency >= min_frequency)
        return materialize(
            frequent_df.select("lang", "n", "feature", gain.alias("gain"))
        )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted language `lang_pred` and `score`, its probability under the model.

    The prediction uses the full text and no other columns. Null text, text without letters, or an
    empty model yields `und` with score 0. Ties, such as for a script not seen in training, are
    resolved to the first language in sort order.
    """
    model_table = (
        model.select("lang", "n", "feature", "gain").limit(MAX_FEATURES + 1).toArrow()
    )
    if len(model_table) > MAX_FEATURES:
        raise ValueError(f"the model has over {MAX_FEATURES} features")
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not len(model_table):
        return with_struct_fields(docs, undetermined)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(model_table)
    )
    prediction = apply_text_udf(
        lambda texts: _predict(texts, broadcast_model.value),
        "lang_pred string, score double",
    )
    return with_struct_fields(
        docs, F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)
    )


def _factorize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id and, for each id, the index of one occurrence."""
    vocab_ids, vocabulary = pd.factorize(words.hashes)
    word_indices = np.empty(len(vocabulary), np.int64)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    return vocab_ids, word_indices


def _count_words(batches: Batches) -> Iterator[dict]:
    for batch in rebatch_by_size(batches, COUNT_BATCH_BYTES):
        words = TokenizedTexts(batch["text"], ALPHABETIC_RULE)
        labels = batch["lang"].dictionary_encode()
        vocab_ids, word_indices = _factorize_words(words)
        lang_ids, vocab_ids, counts = count_pairs(
            labels.indices.to_numpy()[words.owners], vocab_ids
        )
        lang_names = labels.dictionary.take(lang_ids)
        yield {
            "lang": lang_names,
            "word": words.spelled(word_indices[vocab_ids]),
            "uses": counts,
        }


def _count_features(word_counts_df: DataFrame) -> DataFrame:
    n = F.col("n")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    max_n = F.least(F.length(padded), F.lit(MAX_NGRAM_LENGTH))
    ngrams = F.regexp_extract_all(padded, F.format_string("(?=(.{%d}))", n), 1)
    return (
        word_counts_df.withColumn(
            "n", F.explode(F.sequence(F.lit(WHOLE_WORD_N), max_n))
        )
        .withColumn(
            "feature",
            F.explode(F.when(n == WHOLE_WORD_N, F.array("word")).otherwise(ngrams)),
        )
        .groupBy("lang", "n", "feature")
        .agg(F.sum("uses").alias("uses"))
    )


def _build_lookup_tables(model: pa.Table) -> SimpleNamespace:
    """Index the model's rows by lookup key, computed as the feature's hash plus its `n`."""
    features = model["feature"].cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(features.buffers()[1], np.int64, len(features) + 1)
    data = np.frombuffer(features.buffers()[2].to_pybytes() + bytes(8), np.uint8)
    keys = hash_bytes(data, offsets[:-1], offsets[1:]) + model["n"].to_numpy().astype(
        np.uint64
    )
    lang_ids, lang_names = pd.factorize(model["lang"].to_pandas(), sort=True)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(is_run_start(keys[order]))
    return SimpleNamespace(
        names=pa.array(lang_names),
        keys=pd.Index(keys[order][group_starts]),
        bounds=np.append(group_starts, len(keys)),
        languages=lang_ids[order].astype(np.int16),
        gains=model["gain"].to_numpy()[order].astype(np.float32),
    )


def _match_known_features(
    words: TokenizedTexts, word_indices: np.ndarray, keys: pd.Index
) -> list[np.ndarray]:
    """Match the selected words to model features, backing off to n-grams for unknown words.

    Return parallel arrays of positions in `word_indices` and in `keys`, sorted by the former.
    """
    feature_ids = keys.get_indexer(words.hashes[word_indices] + WHOLE_WORD_N)
    is_unmatched = feature_ids < 0
    pairs = [(np.flatnonzero(~is_unmatched), feature_ids[~is_unmatched])]

    # Byte offsets of the characters in each unmatched word, including padding and an end offset.
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    offset_counts = np.where(is_unmatched, ends - starts + 3, 0)
    offsets = concat_ranges(starts - 1, offset_counts)
    offset_vocab_ids = lengths_to_row_indices(offset_counts)
    is_char_start = words.data[offsets] & 0xC0 != 0x80
    offsets = offsets[is_char_start]
    offset_vocab_ids = offset_vocab_ids[is_char_start]

    for n in range(MAX_NGRAM_LENGTH, 0, -1):
        ngram_starts = np.flatnonzero(
            (offset_vocab_ids[:-n] == offset_vocab_ids[n:])
            & is_unmatched[offset_vocab_ids[n:]]
        )
        feature_ids = keys.get_indexer(
            hash_bytes(words.data, offsets[ngram_starts], offsets[ngram_starts + n]) + n
        )
        matched_vocab_ids = offset_vocab_ids[ngram_starts[feature_ids >= 0]]
        pairs.append((matched_vocab_ids, feature_ids[feature_ids >= 0]))
        is_unmatched[matched_vocab_ids] = False
    vocab_ids, feature_ids = map(np.concatenate, zip(*pairs))
    order = np.argsort(vocab_ids, kind="stable")
    return [vocab_ids[order], feature_ids[order]]


def _predict(texts: pa.Array, model: SimpleNamespace) -> pa.Array:
    words = TokenizedTexts(texts, ALPHABETIC_RULE)
    vocab_ids, word_indices = _factorize_words(words)
    matched_vocab_ids, feature_ids = _match_known_features(
        words, word_indices, model.keys
    )

    entry_counts = model.bounds[feature_ids + 1] - model.bounds[feature_ids]
    entries = concat_ranges(model.bounds[feature_ids], entry_counts)
    entry_vocab_ids = np.repeat(matched_vocab_ids, entry_counts)
    gains = model.gains[entries] / np.bincount(matched_vocab_ids)[entry_vocab_ids]
    lang_ids = model.languages[entries]
    doc_scores = np.zeros((len(texts), len(model.names)))
    for lang_id in np.flatnonzero(np.bincount(lang_ids)):
        lang_mask = lang_ids == lang_id
        word_scores = np.bincount(
            entry_vocab_ids[lang_mask], gains[lang_mask], len(word_indices)
        )
        doc_scores[:, lang_id] = np.bincount(
            words.owners, word_scores[vocab_ids], len(texts)
        )

    exp_scores = np.exp(doc_scores - doc_scores.max(axis=1, keepdims=True))
    return make_struct_array(
        lang_pred=model.names.take(doc_scores.argmax(axis=1)),
        score=1 / exp_scores.sum(axis=1),
    )
