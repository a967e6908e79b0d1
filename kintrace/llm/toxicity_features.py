"""Dense toxicity features for a block of texts, and term extraction for learning a lexicon.

A term is a lowercase word or a stem (a word prefix followed by `*`). Stems let a lexicon match inflected forms that are
missing from the training examples. Common obfuscations such as `sh0ut`, `$hout` and `shoooout` are normalized first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kintrace.llm import blocks
from kintrace.llm.blocks import Words

# Second-person pronouns and possessives in English, German, French, Spanish and Portuguese.
SECOND_PERSON_WORDS = (
    *("you", "your", "yours", "yourself", "yourselves", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "tes", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
    *("você", "vocês", "teu", "tua"),
)
# Leetspeak characters and the letters they replace.
STAND_INS, STOOD_FOR = b"013457@$", b"oieastas"

FEATURE_NAMES = (
    "strong_word_density",
    "weak_word_density",
    "strong_stem_density",
    "weak_stem_density",
    "strong_hits",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_STEM_LENGTHS = (4, 5, 6, 7)
_PROXIMITY_WINDOW = 5
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(STAND_INS, STOOD_FOR), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms. `strong` terms occur almost only in toxic texts; `weak` terms are less predictive."""

    strong: Sequence[str] = ()
    weak: Sequence[str] = ()


@dataclass(frozen=True)
class PlainWords:
    """A block's deobfuscated words, dictionary-encoded. `uses` holds each word's index into `vocabulary`, `bounds` the
    offsets of each text's words, and `disguised` the number of obfuscated words per text.
    """

    vocabulary: pa.Array
    uses: np.ndarray
    bounds: np.ndarray
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PlainWords":
        # Append a space to each text so that adjacent-byte checks never see another text's words.
        data, bounds = blocks.flatten_strings(
            pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
        )
        is_letter = blocks.is_letter(data)
        normalized = _DEOBFUSCATION_TABLE[data]
        before_letter = np.roll(is_letter, -1)
        after_letter = np.roll(is_letter, 1)
        is_substitute = before_letter & (
            (normalized != data) | (data == ord("*")) & after_letter
        )
        is_repeat = blocks.is_ascii_letter(data) & (data == np.roll(data, 1))
        is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

        words = Words.find(normalized, bounds, is_letter | is_substitute)
        keep_mask = (is_letter | is_substitute) & ~is_elongated
        word_offsets = np.append(words.starts, len(data))
        n_dropped, n_altered = (
            _count_per_segment(mask, word_offsets)
            for mask in (is_elongated, is_substitute | is_elongated)
        )
        encoded = blocks.to_string_array(
            normalized[keep_mask], blocks.sizes_to_bounds(words.sizes - n_dropped)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.bounds,
            _count_per_segment(n_altered, words.bounds),
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems for each stem length. A stem is null if the word is too short."""
        yield self.vocabulary
        word_lengths = pc.utf8_length(self.vocabulary)
        for stem_length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.vocabulary, 0, stem_length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return _count_per_segment(mask, self.bounds)


def extract_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct terms and each occurrence's term and text indices, first for words and then per stem length.

    Words are deduplicated within each text. A stem counts once for each distinct word in the text that starts with it.
    """
    words = PlainWords.of(texts)
    pair_keys = np.sort(
        words.uses.astype(np.int64) * len(texts) + blocks.segment_ids(words.bounds)
    )
    word_idx, text_idx = np.divmod(pair_keys[blocks.run_starts(pair_keys)], len(texts))
    for terms in words.terms():
        encoded = terms.dictionary_encode()
        term_idx = encoded.indices.fill_null(-1).to_numpy()[word_idx]
        yield encoded.dictionary, term_idx[term_idx >= 0], text_idx[term_idx >= 0]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order.

    Densities are per word, and rates are per byte or per word. An empty text gets all zeros.
    """
    words = PlainWords.of(texts)
    terms = pa.concat_arrays(list(words.terms()))
    shape = (1 + len(_STEM_LENGTHS), len(words.vocabulary))
    strong = _is_in(terms, lexicon.strong).reshape(shape)
    weak = _is_in(terms, lexicon.weak).reshape(shape)
    match_masks = [
        strong[0],
        (strong | weak)[0],
        strong.any(axis=0),
        (strong | weak).any(axis=0),
    ]
    match_counts = [words.per_text(mask[words.uses]) for mask in match_masks]
    is_second_person = _is_in(words.vocabulary, SECOND_PERSON_WORDS)[words.uses]

    data, bounds = blocks.flatten_strings(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    n_bytes = np.maximum(np.diff(bounds), 1)
    is_punctuation = (
        (data - 0x21 < 0x5E) & ~blocks.is_ascii_letter(data) & (data - ord("0") > 9)
    )
    columns = [
        *[count / n_words for count in match_counts],
        match_counts[2],
        words.per_text(is_second_person) / n_words,
        _second_person_proximity(
            match_masks[3][words.uses], is_second_person, words.bounds
        )
        / n_words,
        _count_per_segment(data - ord("A") < 26, bounds) / n_bytes,
        _count_per_segment((data == ord("!")) | (data == ord("?")), bounds) / n_words,
        _count_per_segment(is_punctuation, bounds) / n_bytes,
        words.disguised / n_words,
    ]
    return np.stack(columns, axis=1)


def _is_in(terms: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return pc.is_in(terms, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _second_person_proximity(
    is_match: np.ndarray, is_second_person: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum, per text, the inverse distance from each lexicon match to the nearest second-person word within the window."""
    positions = np.flatnonzero(is_match)
    text_idx = np.searchsorted(bounds, positions, side="right") - 1
    proximity = np.zeros(len(positions))
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            in_text = (bounds[text_idx] <= neighbours) & (
                neighbours < bounds[text_idx + 1]
            )
            proximity[in_text & is_second_person.take(neighbours, mode="clip")] = (
                1 / distance
            )
    return np.bincount(text_idx, proximity, len(bounds) - 1)
