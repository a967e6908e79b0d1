"""Demographic dimensions for grouping people in aggregations."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, translate, trim, when

from kintrace import codes
from kintrace.functions import ColumnOrName, as_column

# Inclusive lower bound of each age band.
AGE_BANDS = (0, 5, 15, 25, 50)


def sex(gender: ColumnOrName) -> Column:
    """Normalize gender to 'F' or 'M', ignoring case and padding. Any other value becomes 'unknown'."""
    normalized = translate(trim(gender), "fm", "FM")
    return when(normalized.isin("F", "M"), normalized).otherwise("unknown")


def age_band(age: ColumnOrName) -> Column:
    """Bucket an age into a band such as '15-24' or '50+'. Null or negative ages become 'unknown'."""
    age = as_column(age)
    band = when(age >= AGE_BANDS[-1], f"{AGE_BANDS[-1]}+")
    for lower, upper in pairwise(AGE_BANDS):
        band = band.when(age.between(lower, upper - 1), f"{lower}-{upper - 1}")
    return band.otherwise("unknown")


def contact_groups() -> dict[str, Column]:
    """Return the line-list grouping columns: relationship type (`link`) and the contact's `sex` and `age_band`."""
    return {
        "link": when(col("relationship") == codes.PARTNER_LINK, "partner").otherwise(
            "family"
        ),
        "sex": sex("personContactGender"),
        "age_band": age_band("personContactAge"),
    }
