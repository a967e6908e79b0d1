"""Quality filtering based on cross-document line frequency, using only built-in Spark functions.

Lines shared by many documents from the same host, such as menus, footers and notices, are removed as boilerplate.
Documents with too little remaining content are rejected. Lines are shuffled as hashes and pre-aggregated within each
task, so large hosts and frequent lines do not cause partition skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kintrace.functions import ColumnOrName, as_column
from kintrace.llm.corpus import (
    doc_id,
    doc_key,
    has_word,
    eval_once,
    text_or_empty,
    word_count,
    words,
)
from kintrace.operators.joins import skew_join
from kintrace.storage.workspace import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `max_documents` of its host's documents. To cover small hosts, it is
    also removed if it appears in more than `max_host_percent` of the host's documents and in at least `min_documents`.

    A document is depleted if removing those lines leaves fewer than `min_words` words, or less than `min_left_percent`
    of its words. It fails the base rules if it starts with fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are covered by n-grams of `repeat_window` words that repeat within the document.
    """

    max_documents: int = 20
    max_host_percent: int = 50
    min_documents: int = 5
    min_left_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    symbols: str = "[#*$%&|<>]"


def apply_quality_rules(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, filter flags and `text` with the host's frequent lines removed.

    Computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line), `n_repeat_words` and `base_failed`. Computed from line removal: `n_removed_lines`,
    `n_removed_words` and `depleted`. A row is `kept` unless it fails the base rules or is depleted. Texts are shuffled
    only if the caller selects `text`.

    Lines are compared after normalizing case, whitespace and numbers; blank lines are never removed. A null host is
    treated as a regular host. Null text is treated as empty and fails the base rules. Rows with the same id, text and
    host count as one document.
    """
    host = struct(as_column(host).cast("string").alias("name")).alias("host")
    texts = docs.select(doc_id(), doc_key(), host, text_or_empty())
    with_metrics = texts.select(
        "*", inline(array(_compute_quality_metrics(col("text"), rules)))
    )
    with_removals = skew_join(
        with_metrics, _find_frequent_lines(texts, rules), ["doc_key", "host"], "left"
    )
    with_removals = with_removals.fillna(0, ["n_removed_lines", "n_removed_words"])

    total_words = col("n_words")
    remaining_words = col("n_words") - col("n_removed_words")
    base_failed = (total_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * total_words
    )
    depleted = (remaining_words < total_words) & (
        (remaining_words < rules.min_words)
        | (100 * remaining_words < rules.min_left_percent * total_words)
    )
    return with_removals.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        "n_removed_lines",
        "n_removed_words",
        _remove_lines(col("text"), col("removed")).alias("text"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `removed` line indices and removed line and word counts for each document with frequent lines."""
    lines = texts.select(
        "doc_key", "host", posexplode(_split_lines(col("text"))).alias("number", "line")
    )
    normalized_line = regexp_replace(
        lower(array_join(words(col("line")), " ")), "[0-9]+", "0"
    )
    line_columns = [
        xxhash64(normalized_line).alias("line"),
        word_count(col("line")).alias("words"),
    ]
    lines = materialize(
        lines.where(has_word(col("line"))).select(
            "doc_key", "host", "number", *line_columns
        )
    )

    doc_frequency = col("documents")
    host_counts = lines.groupBy("host").agg(
        count_distinct("doc_key").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("doc_key").alias("documents")
    )
    line_counts = line_counts.where(
        doc_frequency >= min(rules.min_documents, rules.max_documents)
    )
    scaled_host_limit = rules.max_host_percent * col("host_documents")
    exceeds_host_percent = (doc_frequency >= rules.min_documents) & (
        100 * doc_frequency > scaled_host_limit
    )
    frequent_lines = skew_join(line_counts, host_counts, ["host"]).where(
        (doc_frequency > rules.max_documents) | exceeds_host_percent
    )

    removed_lines = skew_join(
        lines,
        materialize(frequent_lines.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    removed_lines = removed_lines.groupBy("doc_key", "host").agg(
        collect_set(struct("number", "words")).alias("lines")
    )
    return removed_lines.select(
        "doc_key",
        "host",
        col("lines.number").alias("removed"),
        size("lines").cast("long").alias("n_removed_lines"),
        _array_sum(col("lines.words")).alias("n_removed_words"),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_indices.isNull(), text).otherwise(
        eval_once(_split_lines(text), join_remaining_lines)
    )


def _compute_quality_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(word_array: Column) -> Column:
        metrics = {
            "n_words": size(word_array),
            "word_chars": length(concat_ws("", word_array)),
            "n_symbols": regexp_count(text, lit(rules.symbols)),
            "n_dup_lines": eval_once(
                F.filter(_split_lines(text), has_word), _count_duplicates
            ),
            "n_repeat_words": eval_once(
                _window_hashes(word_array, rules.repeat_window), count_repeated_words
            ),
        }
        return struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    def count_repeated_words(ngram_hashes: Column) -> Column:
        covered_count = eval_once(
            _repeated_positions(ngram_hashes),
            lambda starts: _count_covered_positions(starts, rules.repeat_window),
        )
        return when(_count_duplicates(ngram_hashes) > 0, covered_count).otherwise(0)

    return eval_once(words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _window_hashes(values: Column, width: int, current_width: int = 1) -> Column:
    """Hash every n-gram of `width` words by recursive doubling. Each element of `values` spans `current_width` words."""
    if current_width == width:
        return values
    step = min(current_width, width - current_width)

    def combine_hashes(hashes: Column) -> Column:
        count = greatest(size(hashes) - step, lit(0))
        return zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, 1 + step, count),
            lambda a, b: xxhash64(a, b),
        )

    return _window_hashes(
        eval_once(values, combine_hashes), width, current_width + step
    )


def _repeated_positions(values: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""

    def find_duplicate_positions(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["value"].isin(
                get(sorted_items, i - 1)["value"], get(sorted_items, i + 1)["value"]
            )

        return F.filter(sorted_items, is_duplicate)["position"]

    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("position"))
    )
    return sort_array(eval_once(sort_array(indexed_values), find_duplicate_positions))


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by windows of length `width` at `starts`, which must be in ascending order."""
    return _array_sum(
        transform(
            starts, lambda start, i: least(lit(width), get(starts, i + 1) - start)
        )
    )
