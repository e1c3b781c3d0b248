"""Tests for the toxicity model on held-out documents. The toxic terms are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_words,
    with_extra_columns,
)
from tests.support import make_df, values
from tillhouse.llm import toxicity
from tillhouse.llm.toxicity import Ftrl, TrainingConfig


def examples(seed, count):
    """Yield (text, label) pairs. Every third text has a toxic unigram, bigram or skip-gram."""
    rng = Random(seed)
    for i in range(count):
        label = int(i % 3 == 0)
        filler = generate_words(rng, 1)
        toxic_phrases = [["grok"], ["go", "away"], ["you", *filler, "fool"]]
        benign_phrases = [[], ["away", "go"], ["fool", *filler, "you"]]
        phrase = rng.choice(toxic_phrases if label else benign_phrases)
        yield " ".join(
            generate_words(rng, 15, 300) + phrase + generate_words(rng, 15, 300)
        ), label


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def taught(spark):
    texts, labels = zip(*examples(1, toxicity.SHARD_EXAMPLES + 500))
    return documents(spark, texts), make_labels_df(spark, enumerate(labels))


@pytest.fixture(scope="module")
def model(taught):
    return toxicity.fit(*taught)


def test_weight_stays_zero_until_accumulated_gradient_exceeds_l1():
    optimizer = Ftrl(2, TrainingConfig(alpha=0.5, beta=1, l1=3, l2=0))
    indices = np.arange(2)
    optimizer.update(indices, optimizer.weights(), np.array([-3.0, 1.0]))
    assert optimizer.weights().tolist() == [0, 0]
    optimizer.update(indices, optimizer.weights(), np.array([-4.0, 1.0]))
    assert optimizer.weights().tolist() == pytest.approx([(7 - 3) / ((1 + 5) / 0.5), 0])


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*examples(2, 600))
    predictions = values(
        toxicity.score(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert sum(predicted == labels[doc_id] for doc_id, predicted in predictions) >= 594
    assert model.count() < 500


def test_generalizes_to_unseen_inflections(spark):
    rng = Random(4)
    labels = [int(i % 3 == 0) for i in range(600)]
    stems = ("friendl", "grokkel")
    suffixes = ("e", "en", "er", "ig", "ung")
    texts = [
        " ".join([*generate_words(rng, 30, 300), stems[label] + rng.choice(suffixes)])
        for label in labels
    ]
    inflection_model = toxicity.fit(
        documents(spark, texts), make_labels_df(spark, enumerate(labels))
    )
    unseen_df = documents(
        spark, [" ".join([*generate_words(rng, 30, 300), f"{s}ast"]) for s in stems]
    )
    assert values(
        toxicity.score(unseen_df, inflection_model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_fit_is_invariant_to_partitioning_and_duplicate_rows(taught, model):
    docs_df, labels_df = taught
    refit_model = toxicity.fit(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)
    )
    assert values(refit_model) == values(model)


def test_scoring_does_not_truncate_long_texts(spark, model):
    benign_text = " ".join(generate_words(Random(3), 100_000, 10**6))
    docs_df = documents(spark, [benign_text, benign_text + " grok" * 4000])
    assert values(toxicity.score(docs_df, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    docs_df = with_extra_columns(
        make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS]), "score", "x"
    )
    predictions = values(toxicity.score(docs_df, model), "score", "predicted", "x")
    assert len(predictions) == len(EDGE_CASE_TEXTS)
    assert all(0 < score < 0.5 and rest == [0, "extra"] for score, *rest in predictions)


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (99, 1)], [(0, 0)], [(1, 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = with_extra_columns(documents(spark, ["some words", None]), "toxic")
    model = toxicity.fit(docs_df, make_labels_df(spark, labels))
    assert values(toxicity.score(docs_df, model), "predicted") == [0, 0]
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_training_set_is_capped_at_max_examples(spark):
    docs_df = documents(spark, [""] * 500)
    labels_df = make_labels_df(spark, [(n, 0) for n in range(500)])
    untrained_model = toxicity.fit(
        docs_df, labels_df, TrainingConfig(max_examples=40, epochs=0)
    )
    assert values(untrained_model) == [
        (toxicity.INTERCEPT, pytest.approx(np.log(0.5 / 40.5)))
    ]


def test_duplicate_doc_ids_do_not_exceed_max_examples(spark):
    docs_df = make_docs_df(
        spark, [(1, " " * length) for length in range(500)] + [(2, "")]
    )
    labels_df = make_labels_df(spark, [(1, 0), (2, 0)])
    untrained_model = toxicity.fit(
        docs_df, labels_df, TrainingConfig(max_examples=2, epochs=0)
    )
    assert values(untrained_model) == [
        (toxicity.INTERCEPT, pytest.approx(np.log(0.5 / 2.5)))
    ]
