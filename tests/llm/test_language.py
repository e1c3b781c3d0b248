"""Tests for language identification, checked against a per-word reference scorer."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpora import collect_by_id, documents, make_docs_df, with_extra_columns
from tests.support import make_df, records, values
from tillhouse.llm import language

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ki ko na ta ra",
    "bb": "é è ou ta ment ra",
    "cc": "ж да ли ko 漢",
}


def generate_text(rng, lang, n_words):
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(n_words)
    )
    return " ".join(words)


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [(generate_text(rng, lang, 30), lang) for lang in [*SYLLABLES] * 20]
    return language.fit(
        make_labelled_df(spark, [*rows, (None, "xx"), ("ka ki", None), ("12 !", "yy")])
    )


def test_scores_match_reference_ngram_backoff(spark, model):
    gains = defaultdict(dict)
    for row in records(model):
        gains[row["n"], row["feature"]][row["lang"]] = row["gain"]

    def iter_backoff_features(word):
        yield [(0, word)]
        for n in range(language.MAX_NGRAM_LENGTH, 0, -1):
            yield [(n, f" {word} "[i : i + n]) for i in range(len(word) + 3 - n)]

    rng = Random(7)
    texts = [generate_text(rng, lang, rng.randint(1, 3)) for lang in [*SYLLABLES] * 50]
    texts += ["ta ra ta", "xkox", "qéq", "zzz"]
    predictions = collect_by_id(
        language.identify_language(documents(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        totals = Counter(dict.fromkeys(SYLLABLES, 0.0))
        for word in text.split():
            matched_gains = next(
                filter(
                    None,
                    (
                        [gains[f] for f in features if f in gains]
                        for features in iter_backoff_features(word)
                    ),
                )
            )
            for gain_by_lang in matched_gains:
                totals.update(
                    {
                        lang: gain / len(matched_gains)
                        for lang, gain in gain_by_lang.items()
                    }
                )
        max_total = max(totals.values())
        expected_score = 1 / sum(
            math.exp(total - max_total) for total in totals.values()
        )
        assert totals[predictions[doc_id]["lang_pred"]] == pytest.approx(max_total)
        assert predictions[doc_id]["score"] == pytest.approx(expected_score, abs=1e-5)


def test_classifies_unseen_texts_using_all_words(spark, model):
    rng, langs = Random(8), [*SYLLABLES] * 30
    texts = [generate_text(rng, lang, 6).upper() for lang in langs]
    texts.append(
        f"{generate_text(rng, 'aa', 20_000)} {generate_text(rng, 'cc', 60_000)}"
    )
    predictions = values(
        language.identify_language(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
    )
    assert predictions == list(enumerate([*langs, "cc"]))


def test_fit_uses_corpus_wide_counts_and_respects_max_features(spark):
    docs = make_labelled_df(spark, [("A a, a", "x"), ("a b", "x")])
    gain_by_word = dict(values(language.fit(docs).filter("n = 0"), "feature", "gain"))
    assert gain_by_word["a"] - gain_by_word["b"] == pytest.approx(math.log(4))
    assert values(language.fit(docs, max_features=12).filter("n = 0"), "feature") == [
        "a"
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 € 😀 ́")]
    docs = with_extra_columns(make_docs_df(spark, rows), "score", "lang_pred", "n")
    predictions = values(
        language.identify_language(docs, model), "lang_pred", "score", "n"
    )
    assert predictions == [("und", 0.0, "extra")] * 4


def test_handles_empty_tables(spark, model):
    assert language.identify_language(documents(spark, []), model).isEmpty()
    predictions_df = language.identify_language(
        documents(spark, ["word"]), language.fit(make_labelled_df(spark, []))
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0.0)]
