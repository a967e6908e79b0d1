"""Test language identification on synthetic languages with overlapping alphabets and on the sample tables."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from kintrace.llm import blocks
from kintrace.llm.hashing import mix64
from kintrace.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from kintrace.llm.queries import document_languages
from tests.comparison import collect_row_counts, table
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aeobcdrsñ", "east": "аеиклмнст"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, make_random_text(rng, 300, alphabet), lang)
        for n in range(20)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (1, "unlabelled", None),
        (2, None, "north"),
        (3, "12345", "numbers"),
        (4, "undetermined", "und"),
    ]
    return train_language_model(documents(spark, rows, "lang string"))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("east", "north", "south")


def test_estimates_mixture_proportions_and_penalty_suppresses_outlier_word(
    spark, model
):
    mixtures = [
        {"north": 400},
        {"south": 280, "north": 120},
        {"east": 250, "north": 150, "south": 100},
        {"north": 950, "south": 50},
    ]
    rng = Random(2)
    texts = [
        " ".join(
            make_random_text(rng, n_words, ALPHABETS[lang])
            for lang, n_words in word_counts.items()
        )
        for word_counts in mixtures
    ]
    docs = documents(spark, enumerate([*texts, f"{texts[0]} o".upper()]))
    *results, outlier_result = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    for row, word_counts in zip(results, mixtures, strict=True):
        proportions = {
            lang: n_words / sum(word_counts.values())
            for lang, n_words in word_counts.items()
        }
        assert [entry.lang for entry in row.languages] == list(word_counts)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert (row.lang_pred, row.score) == (
            next(iter(word_counts)),
            pytest.approx(max(proportions.values()), abs=0.03),
        )
    assert outlier_result.languages == [("north", 1.0)]
    assert {
        len(row.languages)
        for row in identify_languages(docs, model, penalty=1e6).collect()
    } == {1}


def reference_language_mixture(text, model, penalty=2.0):
    """Estimate a text's language proportions with explicit loops over n-grams, words and languages."""
    likelihoods = []
    for word in text.split():
        padded = f" {word} ".encode()
        ngrams = [
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        ]
        keys = [
            int.from_bytes(ngram.rjust(8, b"\0"), "little") | len(ngram)
            for ngram in ngrams
        ]
        log_probs = (
            model.log_probabilities[:, mix64(np.array(keys, np.uint64)) >> 47].sum(
                axis=1
            )
            / 4
        )
        likelihoods.append(
            {
                lang: max(math.exp(log_prob - max(log_probs)), 1e-9)
                for lang, log_prob in zip(model.languages, log_probs)
            }
        )

    def fit_mixture(languages):
        proportions = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(10):
            totals = [
                sum(proportions[lang] * word[lang] for lang in proportions)
                for word in likelihoods
            ]
            proportions = {
                lang: sum(
                    proportion * word[lang] / total
                    for word, total in zip(likelihoods, totals)
                )
                / len(totals)
                for lang, proportion in proportions.items()
            }
        return sum(map(math.log, totals)), proportions

    (_, full_mixture), (best_log_likelihood, proportions) = fit_mixture(
        model.languages
    ), max((fit_mixture([lang]) for lang in model.languages))
    for lang in sorted(
        full_mixture.keys() - proportions.keys(), key=full_mixture.get, reverse=True
    ):
        candidate_fit = fit_mixture([*proportions, lang])
        if candidate_fit[0] - best_log_likelihood > penalty * math.log1p(
            len(likelihoods)
        ):
            best_log_likelihood, proportions = candidate_fit
    return proportions


@pytest.mark.parametrize("piece_bytes", [blocks.PIECE_BYTES, 100])
def test_random_mixtures_match_reference_expectation_maximisation(
    spark, model, monkeypatch, piece_bytes
):
    monkeypatch.setattr(blocks, "PIECE_BYTES", piece_bytes)
    rng = Random(5)
    segments_by_doc = [
        [
            make_random_text(rng, rng.choice([0, 1, 3, 9, 40]), alphabet)
            for alphabet in ALPHABETS.values()
        ]
        for _ in range(60)
    ]
    texts = [" ".join(["kalt", *segments]) for segments in segments_by_doc]
    results = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [dict(row.languages) for row in results] == [
        pytest.approx(reference_language_mixture(t, model), abs=1e-4) for t in texts
    ]
    assert {len(row.languages) for row in results} == {1, 2, 3}


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = make_edge_case_rows()
    results = identify_languages(documents(spark, rows), model).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.lang_pred == "und") for row in results) == expected
    assert all(
        0 < row.score <= 1
        or (row.lang_pred, row.score, row.languages) == ("und", 0, [])
        for row in results
    )


def test_tolerates_invalid_utf8(spark, model):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = table(spark, [(1, b"kalte \xff\xc3 nistel")], "doc_id long, text binary")
    assert identify_languages(docs, model).first().lang_pred == "north"


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [
            (1, "kalte nistel silken"),
            (1, "kalte nistel silken"),
            (2, "..."),
            (None, None),
        ],
    )
    assert collect_row_counts(
        filter_by_language_score(docs, model)
    ) == collect_row_counts(docs.where("doc_id = 1"))


def test_training_handles_empty_table_and_rejects_too_many_languages(spark):
    empty_df = documents(spark, [], "lang string")
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], "lang string"),
            max_languages=1,
        )


def test_held_out_accuracy_on_the_sample(spark, sample):
    true_labels = dict(
        read_sample_rows(sample("sf0.01"), "documents", "doc_id", "lang")
    )
    results = document_languages(spark, sample("sf0.01")).collect()
    held_out = [row for row in results if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
