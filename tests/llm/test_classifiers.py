"""Tests for the toxicity, quality and language classifiers on synthetic labeled corpora. The toxic words are invented."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from snapdiff.llm.language import CharNgramHasher, train_language_model
from snapdiff.llm.learning import bounded_sample
from snapdiff.llm.quality_classifier import estimate_prior, train_quality_model
from snapdiff.llm.toxicity import train_toxicity_model
from snapdiff.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)
from tests.support import to_multiset

TOXIC_WORDS = ("grxzl", "pfutch", "zqwörk")
SYLLABLES_BY_LANGUAGE = {
    "ka": ("ka", "lo", "mi"),
    "ru": ("ру", "са", "ти"),
    "lo": ("lo", "ak", "im"),
}


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id BIGINT, label INT")


def make_language_df(spark, rows):
    return create_literal_df(spark, rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def rude_corpus(spark):
    texts = [
        f"{generate_text(40, n)} {'' if n % 4 else TOXIC_WORDS[n % 3]} {generate_text(40, -n)}"
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (240, 1),
    ]
    return make_documents_df(spark, texts + EDGE_CASE_TEXTS), make_labels_df(
        spark, labels
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, rude_corpus):
    toxic_sentence = "Ka ZQWÖRK lo"
    texts = [
        f"\U0001f600 é. {generate_text(4000, 'a')}\n{toxic_sentence}! {generate_text(16, 'b')}",
        generate_text(4000, "c"),
        *EDGE_CASE_TEXTS[:4],
    ]

    model = train_toxicity_model(*rude_corpus)
    (score, [sentence]), clean, *empty = collect_sorted(
        model.score(make_documents_df(spark, texts)), "score", "toxic_sentences"
    )

    assert texts[0][sentence.start : sentence.end] == toxic_sentence
    assert score >= sentence.score > 0.9
    assert clean[0] < 0.2
    assert empty == [(0, [])] * 4


def test_document_score_is_noisy_or_of_sentence_scores(spark, rude_corpus):
    sentences = ["ka grxzl", "lo mi", "pfutch"]

    model = train_toxicity_model(
        *rude_corpus, max_examples=100, max_terms=3, max_mentions=10
    )
    *sentence_scores, doc_score = collect_sorted(
        model.score(make_documents_df(spark, [*sentences, "? ".join(sentences)])),
        "score",
    )

    assert len(model.weights) <= 3
    assert doc_score == pytest.approx(
        1 - np.prod([1 - score for score in sentence_scores])
    )


def test_toxicity_scores_are_near_zero_without_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)

    assert (
        max(
            collect_sorted(
                train_toxicity_model(docs, make_labels_df(spark, [])).score(docs),
                "score",
            )
        )
        < 0.001
    )


def test_learns_prior_and_quality_from_positive_and_unlabeled_examples(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:40] * 12,
    ]
    texts = [
        (
            corruptions[n % 3](generate_text(90, n))
            if n % 10 < 3
            else generate_text(60 + n % 70, n)
        )
        for n in range(1000)
    ]
    trusted_df = make_documents_df(
        spark, [generate_text(60 + n % 70, -n) for n in range(1, 400)] + [None]
    )

    model = train_quality_model(
        trusted_df,
        make_documents_df(spark, texts[:700] + EDGE_CASE_TEXTS),
        max_examples=500,
    )
    *holdout_scores, null_score = collect_sorted(
        model.score(make_documents_df(spark, [*texts[700:], None])), "score"
    )

    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert (
        fmean((score >= 0.7) == (n % 10 >= 3) for n, score in enumerate(holdout_scores))
        > 0.98
    )
    assert null_score == 0


def test_quality_model_uses_all_unlabeled_texts_regardless_of_max_examples(spark):
    # The texts with numeric suffixes are synthetic junk, too rare to appear in a small sample.
    texts = [generate_text(60 + n % 70, n) for n in range(600)] + [
        generate_text(90, n).upper() for n in range(200)
    ]
    texts += [
        " ".join(f"{word}{n}" for word in generate_text(90, n).split())
        for n in range(3)
    ]
    trusted_df = make_documents_df(
        spark, [generate_text(60 + n, -n) for n in range(1, 51)]
    )
    docs = make_documents_df(spark, texts)

    capped_model = train_quality_model(trusted_df, docs.repartition(3), max_examples=50)
    full_model = train_quality_model(trusted_df, docs, max_examples=len(texts))

    assert capped_model.prior == pytest.approx(full_model.prior)
    assert capped_model.weights == pytest.approx(full_model.weights, rel=1e-4, abs=1e-4)


def test_prior_is_estimated_from_high_score_bins():
    trusted_counts = np.array([0, 0, 500, 1000, 500])

    assert estimate_prior(
        trusted_counts, 3 * trusted_counts + [3000, 1000, 0, 0, 0]
    ) == pytest.approx(0.6)


def test_quality_score_is_neutral_without_trusted_texts(spark):
    docs = make_documents_df(spark, ["a text", ""])

    assert collect_sorted(
        train_quality_model(docs.limit(0), docs).score(docs), "score"
    ) == [0.5, 0]


def test_distinguishes_languages_with_same_alphabet(spark):
    rows = [
        (lang, generate_text(50, n, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(10)
    ]
    texts = [
        generate_text(8, "new", syllables).upper()
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]

    model = train_language_model(
        make_language_df(spark, [*rows, (None, "unlabelled"), ("xx", None)])
    )
    non_alphabetic_texts = [*EDGE_CASE_TEXTS[:4], "12 \U0001f600"]
    predicted = collect_sorted(
        model.predict(make_documents_df(spark, texts + non_alphabetic_texts)),
        "lang_pred",
        "score",
    )

    assert (
        predicted
        == [(lang, pytest.approx(1)) for lang in SYLLABLES_BY_LANGUAGE]
        + [("und", 0)] * 5
    )


def test_posterior_matches_naive_bayes_and_ties_break_by_name(spark):
    train_df = make_language_df(spark, [("y", "abb"), ("x", "aab")])

    model = train_language_model(train_df, CharNgramHasher(longest=1), smoothing=1)

    predicted = collect_sorted(
        model.predict(make_documents_df(spark, ["bb", "ab", "unknown"])),
        "lang_pred",
        "score",
    )
    assert predicted == [
        ("y", pytest.approx(9 / 13)),
        ("x", pytest.approx(0.5)),
        ("x", 0.5),
    ]


def test_sparse_counts_match_per_text_ngram_counts():
    texts = ["Abab", None, "b", "é\U0001f600é\U0001f600"]

    offsets, _, counts = CharNgramHasher().sparse_counts(pa.array(texts))

    for text, actual in zip(texts, np.split(counts, offsets[1:-1])):
        padded = f"  {text or ''}".lower()
        ngram_counts = Counter(
            padded[end - length : end]
            for end in range(3, len(padded) + 1)
            for length in (1, 2, 3)
        )
        assert sorted(actual) == sorted(ngram_counts.values())


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(make_language_df(spark, []))

    assert collect_sorted(
        model.predict(make_documents_df(spark, ["text"])), "lang_pred", "score"
    ) == [("und", 0)]


@pytest.mark.parametrize(
    ("train", "apply"),
    [
        (train_toxicity_model, "score"),
        (
            lambda docs, _: train_quality_model(docs.filter("doc_id < 100"), docs),
            "score",
        ),
        (
            lambda docs, _: train_language_model(
                docs.withColumn("lang", docs.doc_id % 2)
            ),
            "predict",
        ),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_save_and_load_preserves_predictions(
    spark, tmp_path, rude_corpus, train, apply
):
    model = train(*rude_corpus)
    path = str(tmp_path / "model")

    model.save(spark, path)

    loaded = type(model).load(spark, path)
    docs = rude_corpus[0]
    assert (
        getattr(loaded, apply)(docs).collect() == getattr(model, apply)(docs).collect()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_multiset(bounded_sample(spark.range(5000, numPartitions=n), 200, "id"))
        for n in (1, 7)
    )

    assert first == second
    assert 150 < len(first) <= 200
