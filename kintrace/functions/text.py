"""String expressions for names, labels and normalized match keys derived from manually entered text."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    split,
    translate,
    trim,
    when,
)

from kintrace.functions import ColumnOrName, as_column


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is not null, empty or all spaces. Never null."""
    return coalesce(trim(text) != "", lit(False))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def full_name(
    given: ColumnOrName, middle: ColumnOrName, family: ColumnOrName
) -> Column:
    """Join the three name parts with spaces. Null parts become empty strings, so their separators remain."""
    return concat_ws(
        " ", null_to_empty(given), null_to_empty(middle), null_to_empty(family)
    )


def code_to_label(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map a code to its label. Null or unmapped codes return null."""
    code = as_column(code)
    return coalesce(*[when(code == value, label) for value, label in labels.items()])


def join_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in mapping order, or null if none is true."""
    joined_names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(joined_names, lit(""))


def true_names_array(conditions: Mapping[str, Column]) -> Column:
    """Return the result of `join_true_names` as an array."""
    return split(join_true_names(conditions), ",")


def collation_key(text: ColumnOrName) -> Column:
    """Normalize text to emulate a database collation that ignores case, accents and trailing spaces."""
    return rtrim(translate(text, *_build_ascii_folding_map()))


def match_key(text: ColumnOrName, allowed_chars: str = "a-z") -> Column:
    """Fold case and accents (based on Unicode NFD), then drop characters outside the regex class `allowed_chars`."""
    return regexp_replace(
        translate(text, *_build_ascii_folding_map()), f"[^{allowed_chars}]", ""
    )


def is_valid_card(identifier: ColumnOrName) -> Column:
    """Check for a digit 1-9, which rules out the placeholders that clerks enter when there is no card."""
    return as_column(identifier).rlike("[1-9]")


def card_key(identifier: ColumnOrName) -> Column:
    """Normalize a card number to uppercase ASCII letters and digits, or null if it fails `is_valid_card`."""
    alphanumeric = regexp_replace(identifier, "[^A-Za-z0-9]+", "")
    return when(
        is_valid_card(identifier),
        translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase),
    )


@cache
def _build_ascii_folding_map() -> tuple[str, str]:
    """Build the `translate` arguments that map uppercase and accented letters to their lowercase ASCII base."""
    folding_map = {}
    for character in map(chr, range(0x10000)):
        base = unicodedata.normalize("NFD", character)[0].lower()
        if base != character and base.isascii() and base.isalpha():
            folding_map[character] = base
    return "".join(folding_map), "".join(folding_map.values())
