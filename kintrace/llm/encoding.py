"""Tokenize blocks of texts using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kintrace.llm import blocks
from kintrace.llm.hashing import span_hashes
from kintrace.storage.files import SharedPath

_CUT_SEARCH_BYTES = 1 << 16
# Options that make matching an added token depend on the surrounding text.
_MATCHING_OPTIONS = ("lstrip", "rstrip", "single_word")


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory given by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class EncodingConfig:
    """Encoder settings. As in `tokenizers`, special token strings encode as tokens unless `specials_as_text` is set.

    Each Python worker caches the ids of up to `remembered_pieces` words, at 27 bytes each. This only affects speed.
    """

    specials_as_text: bool = False
    remembered_pieces: int = 3 << 20


@dataclass(frozen=True)
class TokenSpans:
    """The character offsets of each token within its text, and the `bounds` of each text's tokens."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encodes texts without truncating, padding or adding special tokens."""

    def __init__(self, definition: str, config: EncodingConfig = EncodingConfig()):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = config.specials_as_text

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and their bounds."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        ), _token_bounds(encodings)

    def spans(self, texts: pa.Array) -> TokenSpans:
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        offsets = np.fromiter(
            chain.from_iterable(encoding.offsets for encoding in encodings),
            (np.int64, 2),
        )
        return TokenSpans(offsets[:, 0], offsets[:, 1], _token_bounds(encodings))

    def next_cut(self, data: np.ndarray, start: int) -> int:
        """Return a byte offset at or after `start` where `data` can be split without changing its tokenization."""
        return len(data)


class CachingEncoder(Encoder):
    """Byte-level BPE encoder that caches common words. It matches `Encoder`'s output and is several times faster.

    Byte-level BPE never merges across matches of its pre-tokenizer regex. Texts are split into pieces at guaranteed
    match boundaries, and only pieces that miss the fixed-size cache are passed to the tokenizer.
    """

    def __init__(self, definition: str, config: EncodingConfig = EncodingConfig()):
        super().__init__(definition, config)
        num_slots = config.remembered_pieces
        pool_capacity = config.remembered_pieces * 8 // 3
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [
            re.compile(re.escape(token.content.encode())) for token in special_tokens
        ]
        self._table = np.zeros(
            num_slots, [("tag", np.uint64), ("start", np.int32), ("size", np.int32)]
        )
        self._pool = np.empty(pool_capacity, np.uint32)
        self._used = 0
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)

    @staticmethod
    def suits(definition: str) -> bool:
        settings = json.loads(definition)
        pre_tokenizer = settings["pre_tokenizer"] or {}
        model = settings["model"]
        unsupported_options = [
            settings["normalizer"],
            settings["post_processor"],
            pre_tokenizer.get("add_prefix_space"),
        ]
        unsupported_options += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported_options += [
            not token["special"]
            or not token["content"].isascii()
            or any(map(token.get, _MATCHING_OPTIONS))
            for token in settings["added_tokens"]
        ]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or model.get("type") != "BPE" or any(unsupported_options):
            return False
        ids = {
            *model["vocab"].values(),
            *(token["id"] for token in settings["added_tokens"]),
        }
        return len(ids) == max(ids) + 1

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = blocks.flatten_strings(texts)
        split_points = _find_safe_split_points(data, bounds, self._specials)
        pieces = blocks.to_string_array(data, split_points).dictionary_encode()
        entries = self._entries(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = entries["start"].take(piece_indices)
        sizes = entries["size"].take(piece_indices)
        return (
            self._pool.take(blocks.concat_ranges(starts, sizes)),
            blocks.sizes_to_bounds(sizes)[np.searchsorted(split_points, bounds)],
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Derive character offsets from contiguous token byte ranges. A token spans every character it overlaps."""
        ids, bounds = self.ids(texts)
        data, text_bounds = blocks.flatten_strings(texts)
        cumulative_chars = blocks.sizes_to_bounds(data & 0xC0 != 0x80)
        byte_offsets = blocks.sizes_to_bounds(self._token_bytes[ids])
        text_offsets = np.repeat(cumulative_chars[text_bounds[:-1]], np.diff(bounds))
        starts = cumulative_chars[byte_offsets[:-1] + 1] - 1
        ends = cumulative_chars[byte_offsets[1:]]
        return TokenSpans(starts - text_offsets, ends - text_offsets, bounds)

    def next_cut(self, data: np.ndarray, start: int) -> int:
        lookahead = data[start : start + _CUT_SEARCH_BYTES]
        # Skip both ends of the lookahead buffer, where a special token may be truncated.
        margin = 1 + max((len(regex.pattern) for regex in self._specials), default=0)
        split_points = _find_safe_split_points(lookahead, np.array([0]), self._specials)
        return next(
            (
                start + int(offset)
                for offset in split_points
                if margin < offset < len(lookahead) - margin
            ),
            len(data),
        )

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache entry locating each distinct piece's ids in the pool. One hash is the slot, another the tag."""
        data, bounds = blocks.flatten_strings(pieces)
        if self._used + len(data) > len(self._pool):
            self._table.fill(0)
            self._pool, self._used = (
                np.empty(max(len(self._pool), len(data)), np.uint32),
                0,
            )
        tags, slots = (
            span_hashes(data, bounds[:-1], np.diff(bounds), seed) for seed in (0, 1)
        )
        slots = (slots % len(self._table)).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["tag"] != tags)
        ids, id_bounds = super().ids(pieces.take(misses))
        entries[misses] = np.rec.fromarrays(
            [tags[misses], self._used + id_bounds[:-1], np.diff(id_bounds)],
            entries.dtype,
        )
        self._table[slots[misses]] = entries[misses]
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries


def broadcast_encoder(
    spark: SparkSession, path: str, config: EncodingConfig = EncodingConfig()
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their Python worker's encoder. Each
    worker reuses one encoder for all of its tasks in the job.

    A `path` without a URI scheme refers to a local file on the machine that submits the job.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    definition = SharedPath(spark, uri).read_text()
    encoder_cls = CachingEncoder if CachingEncoder.suits(definition) else Encoder
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = encoder_cls(worker_state["definition"], config)
        return worker_state["encoder"]

    return get_encoder


def _token_bounds(encodings: Iterable) -> np.ndarray:
    return blocks.sizes_to_bounds(np.fromiter(map(len, encodings), np.int64))


def _find_safe_split_points(
    data: np.ndarray, text_bounds: np.ndarray, special_patterns: Iterable[re.Pattern]
) -> np.ndarray:
    """Return byte offsets that no match of the byte-level pre-tokenizer regex can span, in any Unicode version.

    These are text boundaries, transitions from an ASCII letter to an ASCII non-letter, and the position before a space
    with non-whitespace on at least one side. Offsets inside or just before a special token are excluded.
    """
    is_letter = blocks.is_ascii_letter(data)
    is_printable = data - 0x21 < 0x5E
    # Lead bytes C3 through DF begin the characters U+00C0 to U+07FF, none of which is whitespace.
    is_non_whitespace = np.append(is_printable | (data - 0xC3 < 0x1D), False)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | (
        data[1:] == 0x20
    ) & (is_printable[:-1] | is_non_whitespace[2:])
    for match in chain.from_iterable(
        pattern.finditer(data) for pattern in special_patterns
    ):
        # `finditer` skips overlapping occurrences, so also mask one token length past the match.
        is_split[max(match.start() - 1, 0) : match.end() + len(match[0])] = False
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
