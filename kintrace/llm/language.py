"""Language identification for texts that may mix languages (after Lui, Lau and Baldwin, 2014).

Each language is a distribution over byte n-grams, and each word of a text comes from one language. Expectation-
maximisation estimates the text's language proportions. Starting from the best single language, another is added
only if it raises the log-likelihood by more than a penalty that grows with the text's length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from kintrace.llm import blocks
from kintrace.llm.blocks import Words
from kintrace.llm.corpus import doc_id, doc_key, to_keyed_rows, valid_utf8_text
from kintrace.llm.hashing import read_uint64_windows, mix64
from kintrace.llm.key_filter import sparse_join
from kintrace.storage.workspace import materialize

UNDETERMINED = "und"

_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Weight of the pooled distribution in each language's distribution, so that no n-gram has zero probability.
_SMOOTHING = 0.02
_EM_ITERATIONS = 10
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The learned `languages`, and for each one the log-probabilities of hashed n-grams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model from the n-gram counts of every full `text` that has a `lang`. Duplicate rows count each time.

    Counts are pre-aggregated per task before the shuffle. The model has a fixed size per language, and more than
    `max_languages` raises `ValueError`. `und` and languages whose texts have no letters are excluded.
    """
    labelled = docs.select(col("lang").cast("string"), valid_utf8_text()).where(
        col("lang") != UNDETERMINED
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS + 1))
        for rows in blocks.row_blocks(batches, 2 * blocks.BLOCK_BYTES):
            for language in rows["lang"].unique():
                vocabulary, word_ids, word_counts, _ = _count_words(
                    rows["text"].filter(pc.equal(rows["lang"], language))
                )
                buckets, bounds = _ngram_buckets(vocabulary)
                weights = np.tile(
                    np.repeat(np.bincount(word_ids, word_counts), np.diff(bounds)),
                    len(_ORDERS),
                )
                counts[languages.index(language.as_py())] += np.bincount(
                    buckets.ravel(), weights, _BUCKETS + 1
                )
        counts = counts[:, :_BUCKETS].ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, grams double")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    count_matrix = np.zeros((len(languages), _BUCKETS))
    count_matrix.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    return _build_smoothed_model(languages, count_matrix)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return each row's `doc_id` with its `languages` and their shares of its words, largest first.

    `lang_pred` is the top language. `score` is its share, times the probability that it fits the text better than
    every unselected language. Each additional language must raise the log-likelihood by `penalty` * log(word count).

    A text that is null or has no letters is `und`, with score 0 and no languages; so is every text if the model is
    empty. Ties go to the first language in code point order. Null and duplicate ids pass through. A long text is
    read in chunks, and then takes about 20 bytes per language and distinct word.
    """
    return docs.select(
        doc_id(), _predict_language(model, penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Return the rows, unchanged, to which `identify_languages` assigns a language with at least `min_score`.

    The texts are scored eagerly, and only the keys of rejected rows are materialized.
    """
    prediction = _predict_language(model, penalty)
    rejected = docs.where(
        (prediction["lang_pred"] == UNDETERMINED) | (prediction["score"] < min_score)
    ).select(doc_key())
    return sparse_join(to_keyed_rows(docs), materialize(rejected), "left_anti").select(
        "row.*"
    )


def _build_smoothed_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    pooled = (frequencies.sum(axis=0) + 1 / _BUCKETS) / (len(observed) + 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING * pooled
    ).astype(np.float32)
    return LanguageModel(
        tuple(languages[index] for index in observed),
        np.pad(log_probabilities, ((0, 0), (0, 1))),
    )


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Count the words (lowercased runs of letters) in each text. Return the vocabulary, the word ids and their counts
    ordered by text, and the number of distinct words per text.
    """
    chunk_vocabularies, chunk_counts = [], []
    for chunk in blocks.iter_chunks(texts):
        data, bounds = blocks.flatten_strings(pc.utf8_lower(chunk))
        words = Words.find(data, bounds, blocks.is_letter(data))
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + sum(map(len, chunk_vocabularies))
        chunk_counts.append(
            np.unique(
                blocks.segment_ids(words.bounds) << 32 | word_ids, return_counts=True
            )
        )
        chunk_vocabularies.append(encoded.dictionary)
    vocabulary, (keys, counts) = chunk_vocabularies[0], chunk_counts[0]
    if len(chunk_vocabularies) > 1:
        encoded, (keys, counts) = pa.concat_arrays(
            chunk_vocabularies
        ).dictionary_encode(), np.hstack(chunk_counts)
        keys, inverse = np.unique(
            keys >> 32 << 32 | encoded.indices.to_numpy()[keys & 0xFFFFFFFF],
            return_inverse=True,
        )
        vocabulary = encoded.dictionary
        counts = np.bincount(inverse, counts)
    return (
        vocabulary,
        keys & 0xFFFFFFFF,
        counts.astype(np.float32),
        np.bincount(keys >> 32, minlength=len(texts)),
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash bucket for each order and byte offset of the space-padded words, and the word bounds.

    An n-gram that would cross a word boundary maps to the extra sentinel bucket `_BUCKETS`.
    """
    data, bounds = blocks.flatten_strings(
        pc.binary_join_element_wise(" ", " ", vocabulary)
    )
    windows = read_uint64_windows(data)[:-1]
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    buckets = np.empty((len(_ORDERS), len(data)), np.int64)
    for row, order in zip(buckets, _ORDERS):
        row[:] = mix64(windows << 8 * (8 - order) | order) >> (64 - _BUCKET_BITS)
        row[remaining_bytes < order] = _BUCKETS
    return buckets, bounds


def _predict_language(model: LanguageModel, penalty: float) -> Column:
    # A block's arrays hold one value per word and language, so use smaller blocks when there are more languages.
    block_bytes = 8 * blocks.BLOCK_BYTES // max(len(model.languages), 8)

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        slices = blocks.block_slices(texts, block_bytes)
        return pa.concat_arrays(
            [
                _identify_block(texts[block_slice], model, penalty)
                for block_slice in slices
            ]
        )

    return identify(valid_utf8_text())


def _identify_block(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(labels), len(texts)))
    scores = np.zeros(len(texts))
    vocabulary, word_ids, word_counts, sizes = _count_words(texts)
    if model.languages and len(word_ids):
        evidence = _Evidence(
            np.take(_word_likelihoods(vocabulary, model), word_ids, axis=1),
            word_counts,
            sizes[sizes > 0],
        )
        shares[1:, sizes > 0], scores[sizes > 0] = _select_languages(evidence, penalty)
    ranked = np.argsort(-shares, axis=0, kind="stable").T
    ranked_shares = np.take_along_axis(shares.T, ranked, axis=1)
    present = ranked_shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(ranked[present]), ranked_shares[present]], ["lang", "share"]
    )
    columns = [
        labels.take(ranked[:, 0]),
        scores,
        blocks.to_list_array(entries, blocks.sizes_to_bounds(present.sum(axis=1))),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])


def _word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, relative to its best one. N-gram orders overlap, so are averaged."""
    buckets, bounds = _ngram_buckets(vocabulary)
    log_likelihoods = np.stack(
        [
            blocks.segment_sums(row[buckets].mean(axis=0), bounds)
            for row in model.log_probabilities
        ]
    )
    return np.maximum(np.exp(log_likelihoods - log_likelihoods.max(axis=0)), 1e-9)


@dataclass(frozen=True)
class _Evidence:
    """The `likelihoods` by language and word for a batch of consecutive texts. `sizes` holds each text's number of
    distinct words (at least one), and `times` holds each word's count in its text.
    """

    likelihoods: np.ndarray
    times: np.ndarray
    sizes: np.ndarray

    def of(self, text_indices: np.ndarray) -> "_Evidence":
        word_indices = blocks.concat_ranges(
            blocks.sizes_to_bounds(self.sizes)[text_indices], self.sizes[text_indices]
        )
        return _Evidence(
            np.take(self.likelihoods, word_indices, axis=1),
            self.times[word_indices],
            self.sizes[text_indices],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return blocks.segment_sums(
            values * self.times, blocks.sizes_to_bounds(self.sizes)
        )

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shares of its `allowed` languages, by expectation-maximisation, and its log-likelihood."""
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(_EM_ITERATIONS):
            joint = self.likelihoods * np.repeat(shares, self.sizes, axis=1)
            mixture = joint.sum(axis=0)
            expected_words = self.per_text(joint / mixture)
            shares = expected_words / expected_words.sum(axis=0)
        return shares, self.per_text(np.log(mixture))


def _select_languages(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages greedily, and return the shares by language and text, and each text's score.

    Languages are tried in order of their share in the mixture of all languages. That mixture also gives an upper bound
    on the log-likelihood, which lets single-language texts stop early.
    """
    single_loglik = evidence.per_text(np.log(evidence.likelihoods)).astype(float)
    languages = np.arange(len(single_loglik))[:, None]
    selected = languages == single_loglik.argmax(axis=0)
    shares = selected.astype(float)
    best_loglik = single_loglik.max(axis=0)
    full_shares, upper_bound = evidence.fit(np.ones_like(selected))
    min_gain = penalty * np.log1p(evidence.per_text(1.0).astype(float))
    for candidate in np.argsort(
        np.where(selected, 1, -full_shares), axis=0, kind="stable"
    )[:-1]:
        active = np.flatnonzero(upper_bound - best_loglik > min_gain)
        if not len(active):
            break
        trial = (selected | (languages == candidate))[:, active]
        trial_shares, trial_loglik = evidence.of(active).fit(trial)
        improved = trial_loglik - best_loglik[active] > min_gain[active]
        updated = active[improved]
        selected[:, updated], shares[:, updated] = (
            trial[:, improved],
            trial_shares[:, improved],
        )
        best_loglik[updated] = trial_loglik[improved]
    unselected_odds = np.where(selected, 0, np.exp(single_loglik - best_loglik)).sum(
        axis=0
    )
    return shares, shares.max(axis=0) / (1 + unselected_odds)
