"""Contact outcome predicates and metrics derived from line-list columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, try_divide

from kintrace import codes


def allocated() -> Column:
    """Check whether the contact's index patient was allocated to a field worker."""
    return col("allocationDate").isNotNull()


def offered() -> Column:
    """Check whether the contact was offered a test."""
    return col("testOferred").eqNullSafe(codes.YES_LABEL)


def accepted() -> Column:
    """Check whether the contact accepted a test."""
    return col("testAccepted").eqNullSafe(codes.YES_LABEL)


def positive() -> Column:
    """Check whether the contact's follow-up test was positive."""
    return col("hivTestResultIdAfter").eqNullSafe(codes.POSITIVE)


def tested() -> Column:
    """Check whether the contact's follow-up test was positive or negative."""
    return positive() | col("hivTestResultIdAfter").eqNullSafe(codes.NEGATIVE)


def not_found() -> Column:
    """Check whether a visit to the contact has failed since the allocation."""
    return col("notFoundReason").isNotNull()


def result_counts() -> list[Column]:
    """Return aggregate expressions that count the `tested` and `positive` rows."""
    return [count_if(tested()).alias("tested"), count_if(positive()).alias("positive")]


def positivity() -> Column:
    """Return the ratio of `positive` to `tested`, or null if nobody was tested."""
    return try_divide("positive", "tested")
