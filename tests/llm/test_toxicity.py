"""Tests for toxicity feature values and model accuracy on held-out texts. All abusive text is synthetic."""

import math
import re
import string
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from kintrace.llm import toxicity
from kintrace.llm.queries import toxicity_scores
from kintrace.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from kintrace.llm.toxicity_features import (
    FEATURE_NAMES,
    SECOND_PERSON_WORDS,
    Lexicon,
    PlainWords,
    compute_dense_features,
)
from tests.comparison import table
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_normalizes_obfuscated_words():
    words = PlainWords.of(
        pa.array(["Gr0bn1k, $nurf grooooobnik!", "", "good 2024 gr*bnik Élan"])
    )
    assert words.vocabulary.take(words.uses).to_pylist() == [
        "grobnik",
        "snurf",
        "grobnik",
        "good",
        "gr*bnik",
        "élan",
    ]
    assert words.disguised.tolist() == [3, 0, 1]


def test_features_do_not_leak_between_adjacent_texts():
    texts = pa.array(["you", "Grobnik! You old snurfing gr0bnik?", "", "you"])
    features = compute_dense_features(
        texts, Lexicon(strong=["grobnik"], weak=["snurf*"])
    )
    assert dict(zip(FEATURE_NAMES, features[1], strict=True)) == pytest.approx(
        {
            "strong_word_density": 2 / 5,
            "weak_word_density": 2 / 5,
            "strong_stem_density": 2 / 5,
            "weak_stem_density": 3 / 5,
            "strong_hits": 2,
            "second_person_density": 1 / 5,
            "second_person_proximity": (1 + 1 / 2 + 1 / 3) / 5,
            "capital_rate": 2 / 34,
            "exclamation_rate": 2 / 5,
            "punctuation_rate": 2 / 34,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert not features[2].any()


def expand_terms(word):
    return [word, *(f"{word[:length]}*" for length in range(4, min(len(word), 7) + 1))]


def reference_features(text, lexicon):
    """Compute the expected features of an ASCII text word by word in pure Python."""
    raw_words = re.findall(
        r"(?:[a-z]|[013457@$](?=[a-z])|(?<=[a-z])\*(?=[a-z]))+", text.lower()
    )
    words = [
        re.sub(r"([a-z])\1{2,}", r"\1", word).translate(
            str.maketrans("013457@$", "oieastas")
        )
        for word in raw_words
    ]
    term_sets = [set(lexicon.strong), {*lexicon.strong, *lexicon.weak}]
    hits = [[word in terms for word in words] for terms in term_sets]
    hits += [
        [not terms.isdisjoint(expand_terms(word)) for word in words]
        for terms in term_sets
    ]
    second_person_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON_WORDS
    ]
    proximities = [
        [1 / abs(pos - i) for pos in second_person_positions if 1 <= abs(pos - i) <= 5]
        for i in range(len(words))
    ]
    per_word = 1 / max(len(words), 1)
    per_byte = 1 / max(len(text), 1)
    return [
        *[sum(mask) * per_word for mask in hits],
        sum(hits[2]),
        len(second_person_positions) * per_word,
        sum(
            max(weights, default=0) for weights, hit in zip(proximities, hits[3]) if hit
        )
        * per_word,
        sum(map(str.isupper, text)) * per_byte,
        sum(map(text.count, "!?")) * per_word,
        sum(map(text.count, string.punctuation)) * per_byte,
        sum(raw_word != word or "*" in word for raw_word, word in zip(raw_words, words))
        * per_word,
    ]


def test_features_match_reference_on_random_texts():
    rng = Random(8)
    lexicon = Lexicon(strong=["grobnik", "snurf*"], weak=["old", "grob*"])
    fragments = [
        "grobnik",
        "Gr0b",
        "snurf",
        "you",
        "UR",
        "old",
        "ooo",
        "7",
        "$",
        "*",
        "!",
        "?",
        ",",
        "\n",
        *" " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    assert compute_dense_features(pa.array(texts), lexicon).tolist() == [
        pytest.approx(reference_features(t, lexicon)) for t in texts
    ]


def test_lexicon_includes_all_predictive_terms_without_size_limit(spark):
    rng = Random(9)
    toxic_text = make_random_text(rng, 9000, "abcdefghijklmnop")
    shared_words = make_random_text(rng, 300, "qrstuvw").split()
    texts = [
        " ".join([toxic_text * (n % 2), *rng.sample(shared_words, 60 + n % 2 * 90)])
        for n in range(40)
    ]
    rows = [(n % 2, n // 2 % 4, text) for n, text in enumerate(texts)]
    term_counts = Counter(
        (term, label)
        for label, _, text in rows
        for word in set(re.sub(r"(\w)\1{2,}", r"\1", text).split())
        for term in expand_terms(word)
    )

    def compute_wilson_lift(num_toxic, num_clean, z=1.96):
        toxic_rate = num_toxic / (num_toxic + num_clean)
        n = num_toxic + num_clean
        margin = z * math.sqrt((toxic_rate * (1 - toxic_rate) + z**2 / (4 * n)) / n)
        return 2 * (toxic_rate + z**2 / (2 * n) - margin) / (1 + z**2 / n) - 1

    lifts = {
        term: compute_wilson_lift(term_counts[term, 1], term_counts[term, 0])
        for term, _ in term_counts
    }
    lexicon = toxicity._build_fold_lexicons(
        table(spark, rows, "label int, fold int, text string"), 0.5, TrainingConfig()
    )[-1]
    assert set(lexicon.strong) == {term for term in lifts if lifts[term] >= 0.5}
    assert (
        set(lexicon.weak)
        == {term for term in lifts if 0.25 <= lifts[term] < 0.5}
        != set()
    )
    assert len(lexicon.strong) > 20_000


def test_sample_limit_ignores_unmatched_labels_and_rare_class_spans_two_folds(spark):
    docs_df = documents(spark, [(n, f"text {n % 10}") for n in range(12)])
    labels_df = table(spark, [(n, int(n % 10 < 2)) for n in range(500)], LABELS_SCHEMA)
    examples_df = toxicity._sample_examples(docs_df, labels_df, limit=12)
    expected = {(1, 0): 2, (1, 1): 2, **{(0, fold): 2 for fold in range(4)}}
    assert Counter((row.label, row.fold) for row in examples_df.collect()) == expected


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts where two made-up words are toxic if and only if they follow "you"."""
    rng = Random(6)
    phrases = rng.choices(
        ["", "you", "grobnik", "you grobnik", "you snurfer"], [50, 15, 5, 15, 15], k=600
    )
    texts = [
        f"{make_random_text(rng, rng.randint(5, 40))} {phrase} {make_random_text(rng, 9)}"
        for phrase in phrases
    ]
    labels = [(doc_id, int(" " in phrase)) for doc_id, phrase in enumerate(phrases)]
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (5000, 1),
        *labels[:9],
        *[(n, 0) for n in (-1, -2, -5, -8, -9)],
    ]
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    return train_toxicity_model(
        docs_df,
        table(spark, labels + edge_case_labels, LABELS_SCHEMA),
        TrainingConfig(trees=10),
    )


def test_detects_second_person_abuse_in_unseen_texts_despite_obfuscation_and_inflection(
    spark, model
):
    phrase_labels = {
        "": 0,
        "you": 0,
        "grobnik": 0,
        "you grobnik": 1,
        "you gr0bn1k": 1,
        "you snurfing": 1,
    }
    rng = Random(7)
    docs_df = documents(
        spark,
        enumerate(
            f"{make_random_text(rng, 20)} {phrase} {make_random_text(rng, 9)}"
            for phrase in phrase_labels
        ),
    )
    scores = [
        row.score for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(list(phrase_labels.values()), abs=0.2)


def test_scoring_handles_edge_cases_and_empty_input(spark, model):
    scores = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 0), (1, 1)], 1), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), TrainingConfig(trees=2)
    )
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [
        score
    ] * 2


def test_held_out_accuracy_and_calibration_on_sample(spark, sample):
    true_labels = dict(read_sample_rows(sample("sf0.1"), "labels", "doc_id", "toxic"))
    predictions = [
        row
        for row in toxicity_scores(spark, sample("sf0.1")).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    confusion = Counter((true_labels[row.doc_id], row.predicted) for row in predictions)
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
    assert sum(row.score for row in predictions) == pytest.approx(
        confusion[1, 1] + confusion[1, 0], rel=0.1
    )
