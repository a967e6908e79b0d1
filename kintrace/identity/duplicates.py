"""Fuzzy matching of likely duplicate person records, ignoring case, spacing, punctuation and accents."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    levenshtein,
    struct,
    transform,
    when,
    xxhash64,
)

from kintrace.functions.signatures import (
    trigram_bands,
    trigram_similarity,
    trigrams,
    deletion_variants,
)
from kintrace.functions.text import match_key
from kintrace.operators.similarity import prefix_filter_subkeys, find_similar_records
from kintrace.plans.people import NAME_PARTS, get_current_names
from kintrace.schemas import PERSON_KEY
from kintrace.sources.records import Records

# Shorter names are not distinctive enough to match on.
MIN_LETTERS = 6

_HASHES_PER_BAND = 7
# False-negative rate for pairs exactly at the similarity threshold. The rate is lower for more similar pairs.
_MISS_RATE = 0.004


def _name_keys(person_name: DataFrame, *name_columns: str) -> DataFrame:
    keys_df = get_current_names(person_name).select(
        *PERSON_KEY, match_key(concat_ws("", *name_columns)).alias("name")
    )
    return keys_df.where(length("name") >= MIN_LETTERS)


def duplicate_person_candidates(records: Records) -> DataFrame:
    """Find pairs of people in any facility with the same birthdate and given + family names within edit distance 1."""
    people_df = (
        records.person.where(col("birthdate").isNotNull())
        .join(_name_keys(records.person_name, "given_name", "family_name"), PERSON_KEY)
        .select(
            struct("us", "person_id").alias("record"),
            struct("birthdate", "name").alias("value"),
        )
    )
    value = col("value")
    pairs_df = find_similar_records(
        people_df,
        signatures=transform(
            deletion_variants(value["name"]),
            lambda variant: xxhash64(value["birthdate"], variant),
        ),
        score=lambda a, b: when(
            a["birthdate"] == b["birthdate"], levenshtein(a["name"], b["name"], 1)
        ),
        accept=lambda distance: distance >= 0,
    )
    return pairs_df.select("a.*", "b.*", "value.birthdate", "score").toDF(
        "us_a", "person_a", "us_b", "person_b", "birthdate", "edit_distance"
    )


def similar_names(person_name: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of people within a facility whose full names have a trigram similarity of at least `threshold`.

    Scores are exact, there are no false positives, and identical names always match. Other pairs are found with
    MinHash LSH, which has a false-negative rate below 0.5%.
    """
    people_df = _name_keys(person_name, *NAME_PARTS).select(
        col("person_id").alias("record"), struct("us", "name").alias("value")
    )
    value = col("value")
    band_collision_prob = min(threshold**_HASHES_PER_BAND, 1 - _MISS_RATE)
    num_bands = math.ceil(math.log(_MISS_RATE, 1 - band_collision_prob))
    pairs_df = find_similar_records(
        people_df,
        signatures=trigram_bands(
            value["name"], xxhash64(value["us"]), num_bands, _HASHES_PER_BAND
        ),
        score=lambda a, b: when(
            a["us"] == b["us"], trigram_similarity(a["name"], b["name"])
        ),
        accept=lambda similarity: similarity >= threshold,
        subkeys=lambda values: prefix_filter_subkeys(
            values, trigrams(value["name"]), threshold
        ),
    )
    return pairs_df.select("value.us", "a", "b", "score").toDF(
        "us", "person_a", "person_b", "similarity"
    )
