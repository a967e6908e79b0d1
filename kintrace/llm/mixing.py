"""Sample sources to target weights with exact word counts, using only built-in Spark functions.

Each source's budget is a number of full epochs plus a remainder. Documents get a pseudo-random hash, and the final,
partial epoch selects them in hash order until the remainder is used up. Hashes are uniform, so their leading bits
range-partition each source evenly without sampling. A document's prefix sum is the total of the preceding ranges plus
the running total within its own range, so no task holds an entire source and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    shiftright,
    split,
    struct,
    try_divide,
    xxhash64,
)

from kintrace.llm.corpus import (
    WHITESPACE,
    doc_id,
    doc_key,
    has_word,
    text_or_empty,
    word_count,
)
from kintrace.operators.joins import skew_join
from kintrace.operators.numbering import add_row_number
from kintrace.storage.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The target size is `total_share` times the corpus word count, with each source capped at `max_epochs` epochs.
    `seed` controls the sample. Each source is sorted in 2 ** `range_bits` ranges, which does not affect the result.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    range_bits: int = 10


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = add_row_number(
        docs.select(_null_safe_source_key()["name"].alias("source")).distinct(),
        [asc_nulls_last("source")],
        "n",
    )
    weight = array(*map(lit, weight_cycle))[
        ((col("n") - 1) % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words of each document to include in the mix.

    Returns each row's `doc_id`, `size` in words, `source_size`, source `target`, words `taken` and `source`.

    `weights` maps each `source` to a `weight`. Targets are proportional to the weights but capped at `max_epochs`,
    and the excess is redistributed to the other sources by weight. A source's `taken` words, including repetitions,
    sum exactly to its rounded target.

    A null source is treated as a regular source, and sources without a positive weight contribute nothing. Null text
    has size 0. Duplicate rows count separately, both in the source size and in the mix.
    """
    return _with_budget_offsets(docs, weights, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (
            col("epochs") * col("size")
            + _clamp_to_size(col("remainder") - col("before"))
        ).alias("taken"),
        col("source.name").alias("source"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows selected by `plan_mix` with their original columns, once per time they are sampled.

    Rows without words are dropped. In the one row per source that exhausts the budget, `text` is truncated after the
    last selected word and `n_chars` is updated if present. The plan is first reduced to one cutoff per source to
    avoid shuffling the texts.
    """
    hash_groups = _with_budget_offsets(docs, weights, config).groupBy(
        "source", "range", "draw", "epochs"
    )
    hash_groups = hash_groups.agg(
        F.max(col("remainder") - col("before")).alias("left"),
        F.sum("size").alias("size"),
    )
    over_budget = hash_groups.where(col("size") > col("left"))
    cutoffs = over_budget.groupBy("source", "epochs").agg(
        F.min("draw").alias("cut"), F.max("left").alias("left")
    )
    rows = docs.select(
        _null_safe_source_key(),
        _sampling_hash(config),
        text_or_empty(),
        struct("*").alias("row"),
    ).where(has_word(col("text")))
    rows = skew_join(rows, materialize(cutoffs), ["source"])

    num_copies = col("epochs").cast("int") + (col("draw") < col("cut")).cast("int")
    full_docs = rows.select("row", explode(array_repeat(lit(0), num_copies))).select(
        "row.*"
    )

    tiebreak_window = Window.partitionBy("source").orderBy("text")
    cutoff_rows = rows.where(col("draw") == col("cut")).withColumn(
        "size", word_count(col("text"))
    )
    cutoff_rows = cutoff_rows.withColumn(
        "taken",
        _clamp_to_size(col("left") - _exclusive_cumsum("size", tiebreak_window)),
    )
    truncated_text = _truncate_to_words(col("text"), col("taken"))
    row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length(truncated_text))
    return full_docs.union(
        cutoff_rows.where(col("taken") > 0).select(row.alias("row")).select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(doc_key(), lit(config.seed)).alias("draw")


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def _clamp_to_size(available: Column) -> Column:
    return greatest(lit(0), least(col("size"), available))


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    word_chunks = split(text, f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])")
    return array_join(F.slice(word_chunks, 1, num_words.cast("int")), "")


def _with_budget_offsets(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document with its source's budget and its word offset (`before`) in that source's sampling order."""
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            _null_safe_source_key(),
            _sampling_hash(config),
            word_count(text_or_empty()).alias("size"),
        )
    )
    doc_sizes = doc_sizes.withColumn(
        "range", shiftright("draw", 64 - max(config.range_bits, 1))
    )
    ranges = materialize(
        doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    budgets = _compute_source_budgets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights,
        config,
    )
    ranges = ranges.withColumn(
        "words",
        _exclusive_cumsum("words", Window.partitionBy("source").orderBy("range")),
    )
    range_window = Window.partitionBy("source", "range").orderBy(
        "draw", "doc_id", "size"
    )
    joined = doc_sizes.join(ranges.join(budgets, "source"), ["source", "range"])
    return joined.withColumn(
        "before", col("words") + _exclusive_cumsum("size", range_window)
    )


def _compute_source_budgets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` and split it into full `epochs` and a `remainder` in words.

    Uses water-filling: sources saturate in order of cap / weight. Capping any prefix of that order and distributing
    the remaining budget never overestimates the level (words per unit weight), and the correct prefix gives the exact
    level. Redistributing until no source exceeds its cap therefore yields the maximum level over all prefixes.

    Sources with equal weight and size saturate together, so the single-partition window runs over (weight, size)
    groups. Each weight has fewer than sqrt(2 * corpus word count) such groups.
    """
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weight = col("weight")
    cap = col("source_size") * config.max_epochs
    sources = materialize(sources.join(weights.where(weight > 0), "source", "left"))

    source_groups = sources.groupBy("weight", "source_size").agg(
        F.sum(weight).alias("weights"), F.sum(cap).alias("caps")
    )
    saturation_window = Window.partitionBy(lit(0)).orderBy(
        asc_nulls_last(cap / weight), weight, cap
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = sources.agg(
        F.sum("source_size")
    ).scalar() * config.total_share - _exclusive_cumsum("caps", saturation_window)
    remaining_weight = F.sum("weights").over(full_window) - _exclusive_cumsum(
        "weights", saturation_window
    )
    words_per_weight = (
        source_groups.select(
            try_divide(remaining_budget, remaining_weight).alias("level")
        )
        .agg(F.max("level"))
        .first()[0]
    )
    target = least(cap, coalesce(weight * lit(words_per_weight), lit(0.0)))

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    return sources.select("source", "source_size", target.alias("target")).withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "remainder": budget % epoch_size,
        }
    )
