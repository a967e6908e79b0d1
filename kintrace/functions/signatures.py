"""Blocking signatures and similarity measures for fuzzy matching. Input words must contain only a-z."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    arrow_udf,
    length,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    transform,
)


def deletion_variants(word: Column) -> Column:
    """Return the word and all its single-character deletions. Words within edit distance 1 share a variant."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(word, lit(""), pos, lit(1)))
    )


def trigrams(word: Column) -> Column:
    """Return the distinct three-letter substrings of a word."""
    return array_distinct(regexp_extract_all(word, lit("(?=(...))")))


def trigram_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two words' `trigrams`."""
    left, right = trigrams(left), trigrams(right)
    return size(array_intersect(left, right)) / size(array_union(left, right))


def trigram_bands(
    word: Column, group: Column, num_bands: int, hashes_per_band: int
) -> Column:
    """Compute MinHash LSH bands of a word's `trigrams`, seeded by `group`. Words must have at least three letters.

    Two words with similarity s collide in each band with probability s ** hashes_per_band. Spark interprets
    higher-order array functions element by element, so the hundreds of hash lookups per trigram are vectorized
    over Arrow batches instead.
    """

    @arrow_udf("array<bigint>")
    def band_hashes(words: pa.Array, groups: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        end_offsets = lengths.cumsum()
        letters = np.frombuffer(
            "".join(words.to_pylist()).encode("ascii"), np.uint8
        ).astype(np.intp) - ord("a")
        trigram_ids = (letters * 26 + np.roll(letters, -1)) * 26 + np.roll(letters, -2)
        # Trigrams at a word's last two positions overlap the next word. Replace them with the word's first
        # trigram, since duplicates do not change the minimum hash.
        trigram_ids[end_offsets - 1] = trigram_ids[end_offsets - 2] = trigram_ids[
            end_offsets - lengths
        ]
        hash_tables = np.random.RandomState(0).randint(
            2**31, size=(num_bands, hashes_per_band, 26**3), dtype=np.int32
        )
        signatures = np.tile(groups.to_numpy(), (num_bands, 1))
        for band, band_tables in zip(signatures, hash_tables):
            for table in band_tables:
                band *= 1_000_003
                band += np.minimum.reduceat(table[trigram_ids], end_offsets - lengths)
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * num_bands, signatures.T.ravel()
        )

    return band_hashes(word, group.cast("long"))
