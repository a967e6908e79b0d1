"""Column functions for arrays of spans. A span is a struct with a zero-based `start` and an exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from kintrace.llm.corpus import eval_once


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return eval_once(
        sorted_starts,
        lambda starts: eval_once(sorted_ends, lambda ends: merge(starts, ends)),
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove `spans` from a binary value. The spans must be sorted and disjoint, as returned by `merge_spans`."""
    starts = array_prepend(spans["end"], 0)
    ends = concat(spans["start"], array(length(data)))
    slices = zip_with(
        starts, ends, lambda start, end: slice_bytes(data, start, end).cast("string")
    )
    return concat_ws("", slices).cast("binary")
